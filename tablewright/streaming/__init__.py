"""Structured Streaming jobs over the event feed and the sales feed.

Every job keeps its progress in a checkpoint folder, so a stopped job restarted on the same
folders resumes where it stopped: each input file is read once, and outputs are written
either by Spark's file sink (which records committed files) or per micro-batch into a
folder named after the batch, which a replayed batch simply overwrites.
"""
