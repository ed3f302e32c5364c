"""tablewright: batch and streaming table jobs for a small online shop, built on Spark.

The package is organised by what each layer does:

* ``sources``   - schema-first readers and writers (CSV, JSON, Parquet, ORC), the shop's
  declared table schemas, and inline lookup tables.
* ``functions`` - column expressions: JSON parsing and validation, bands, casts, checks.
* ``operators`` - reusable ``DataFrame -> DataFrame`` building blocks: projections, null
  handling, joins (size-checked broadcast, adaptive skew, salted), aggregates, windows,
  ordering, partition control and sketches.
* ``plans``     - the shop's batch jobs, each a function of ``(spark, base_dir)`` that reads
  the raw tables and returns a lazy DataFrame.
* ``streaming`` - Structured Streaming jobs over the same feeds, restartable from their
  checkpoints.

All transforms are lazy and use Spark's built-in expressions, so Catalyst can push filters
into the scans, prune columns and pick join strategies. Nothing is collected to the driver
except values with a proven small bound (a partition count, a handful of candidate keys).
"""

__version__ = "0.1.0"
