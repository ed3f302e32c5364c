"""Jobs that prepare text, pages and vectors for training language models.

Each module holds one operator, a function of DataFrames, and the job that applies it to a
stored table. Operators read the columns they name and ignore all others.
"""
