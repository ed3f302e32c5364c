"""The shop's batch jobs. Each ``name(spark, base_dir)`` reads the raw tables stored under
``base_dir`` and returns a lazy DataFrame; the DataFrame-level function it wraps is public
too, for callers that already hold the tables."""
