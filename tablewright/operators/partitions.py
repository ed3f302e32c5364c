"""Partition control and partition profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def repartition_table(df: DataFrame, n: int) -> DataFrame:
    """Spread rows evenly over ``n`` partitions (round-robin, a full shuffle).

    Spark sorts each task's rows before dealing them out, so a retried task sends every row
    to the same partition again.
    """
    if n < 1:
        raise ValueError("n must be at least 1")
    return df.repartition(n)


def coalesce_partitions(df: DataFrame, n: int) -> DataFrame:
    """Merge partitions down to at most ``n`` without a shuffle; never adds partitions."""
    if n < 1:
        raise ValueError("n must be at least 1")
    return df.coalesce(n)


def partition_profile(df: DataFrame) -> DataFrame:
    """One row per non-empty partition of ``df``: its index and its row count."""
    return (df.select(F.spark_partition_id().alias("partition_id"))
            .groupBy("partition_id")
            .agg(F.count(F.lit(1)).alias("rows")))
