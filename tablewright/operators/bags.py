"""Comparison of tables as bags of rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def bag_difference(before: DataFrame, after: DataFrame, before_name: str = "rows_before",
                   after_name: str = "rows_after") -> DataFrame:
    """Rows that two tables with the same columns do not hold equally often.

    Returns each such row once, with its number of copies in either table. Rows are equal when all
    columns are, NULL being equal to NULL; their order does not matter. Copies are counted inside
    each task before the shuffle, so a row repeated many times costs no more than any other.
    """
    sides = [df.select("*", F.lit(a).cast("long").alias(before_name), F.lit(b).cast("long").alias(after_name))
             for df, a, b in ((before, 1, 0), (after, 0, 1))]
    counted = sides[0].unionByName(sides[1]).groupBy(*before.columns).agg(
        F.sum(before_name).alias(before_name), F.sum(after_name).alias(after_name))
    return counted.where(F.col(before_name) != F.col(after_name))
