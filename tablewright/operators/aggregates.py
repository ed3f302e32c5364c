"""Grouped totals, row counts and key-skew profiles.

Every aggregate here is decomposable, so Spark computes a partial result in each task
before the shuffle: a key holding a third of the table leaves each task as one row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def exact_sum(column: str | Column, scale: int | None = None) -> Column:
    """Sum of a column; with ``scale``, summed as an exact decimal and returned as double.

    Double addition depends on the order of the rows, which varies with partitioning and
    retries; summing money with two decimals as ``decimal(38, scale)`` gives the same
    result every run.
    """
    col = F.col(column) if isinstance(column, str) else column
    if scale is None:
        return F.sum(col)
    return F.sum(col.cast(f"decimal(38,{scale})")).cast("double")


def grouped_sum(df: DataFrame, keys: str | Sequence[str], value: str, name: str,
                scale: int | None = None) -> DataFrame:
    """One row per key with the sum of ``value`` (NULL when the group has no value)."""
    return df.groupBy(keys).agg(exact_sum(value, scale).alias(name))


def row_count(df: DataFrame, name: str = "row_count") -> DataFrame:
    """The number of rows as a one-row table."""
    return df.agg(F.count(F.lit(1)).alias(name))


def key_skew_profile(df: DataFrame, keys: str | Sequence[str], factor: float = 5.0,
                     min_share: float = 0.01) -> DataFrame:
    """Rows per key, the key's share of the table and whether it is hot.

    A key is hot when it holds more than ``factor`` times the median rows per key and at
    least ``min_share`` of all rows; the median alone would flag keys with a handful of
    rows in a table of mostly single-row keys. The table total and the median are scalar
    subqueries over the per-key counts, whose shuffle Spark reuses, so the table is read
    once; they are evaluated once and attached as constants. The exact median only keeps one
    counter per distinct rows-per-key value, which stays small however many keys there are.
    """
    counts = df.groupBy(keys).agg(F.count(F.lit(1)).alias("rows"))
    total = counts.agg(F.sum("rows")).scalar()
    median = counts.agg(F.median("rows")).scalar()
    share = F.col("rows") / total
    return counts.select(
        *([keys] if isinstance(keys, str) else list(keys)),
        F.col("rows"),
        share.alias("share"),
        ((F.col("rows") > F.lit(factor) * median) & (share >= F.lit(min_share)))
        .alias("is_hot"),
    )


def totals_through_lookup(facts: DataFrame, lookup: DataFrame, key: str, group: str,
                          count_name: str, amount: Column, total_name: str) -> DataFrame:
    """Row count and total of ``amount`` per ``group`` value of ``lookup``, reached from
    ``facts`` through ``key`` (facts with no match form the NULL group).

    The facts are reduced to one row per key inside each task before any shuffle, so a
    hot key costs one row per task, and the lookup join sees one row per key rather than
    one per fact. ``lookup`` must be unique on ``key``.
    """
    per_key = facts.groupBy(key).agg(F.count(F.lit(1)).alias(count_name),
                                     F.sum(amount).alias(total_name))
    return (per_key.join(lookup, key, "left")
            .groupBy(group)
            .agg(F.sum(count_name).alias(count_name), F.sum(total_name).alias(total_name)))
