"""Bounded-memory summaries: frequent keys, distinct counts and quantiles."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.operators.joins import frequent_keys


def heavy_hitters(df: DataFrame, key: str, min_share: float, slack: float = 0.01,
                  name: str = "est_rows") -> DataFrame:
    """Keys holding at least ``min_share`` of the rows, with their row counts.

    Pass one runs Spark's frequent-items sketch a little below ``min_share``: every key
    at or above ``min_share`` is among its candidates, and memory per task is bounded by
    the number of counters, not the number of keys. Pass two counts the candidates - at
    most ``2 / min_share`` of them - and puts every other row in one bucket, so
    the same aggregate yields the table total; the reported counts are exact and exactly
    the keys at or above the share come back.
    """
    support = max(min_share - slack, min_share / 2)
    if support < 1e-4:
        raise ValueError("min_share must be at least 0.0002, the least the sketch can tell apart")
    candidates = frequent_keys(df, key, support)
    bucket = F.when(F.col(key).isin(candidates), F.col(key))
    counts = df.groupBy(bucket.alias(key)).agg(F.count(F.lit(1)).alias(name))
    total = counts.agg(F.sum(name)).scalar()
    return counts.filter(F.col(key).isNotNull() & (F.col(name) >= F.lit(min_share) * total))


def quantiles(df: DataFrame, column: str, probabilities: Sequence[float],
              accuracy: int = 10_000) -> DataFrame:
    """One row per probability with an approximate quantile of ``column`` (NULLs ignored).

    Each task keeps a Greenwald-Khanna summary whose size depends on ``accuracy``, not on
    the data; the rank error is at most ``n / accuracy``. Every answer is a value that
    occurs in the column.
    """
    probs = [float(p) for p in probabilities]
    q = df.agg(F.percentile_approx(column, probs, accuracy).alias("q"))
    return q.select(F.posexplode("q").alias("i", column)).select(
        F.element_at(F.array(*[F.lit(p) for p in probs]), F.col("i") + 1).alias("probability"),
        F.col(column))
