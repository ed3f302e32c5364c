"""Global sorts and top-k."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


_ROW = "_tw_row"


def sort_desc(df: DataFrame, column: str, tie_break: Sequence[Column | str] = ()) -> DataFrame:
    """The whole table in descending ``column`` order, NULLs last, then ``tie_break``.

    A global sort range-partitions the rows on the sort key, and rows with equal keys
    always share a range. One value held by a third of the rows - or a third of the rows
    being copies of one row - would then be sorted by a single task. The sort key ends
    with a per-row id taken when the rows are read, so ties and copies spread over
    ranges; copies still come out next to each other.
    """
    keyed = df.withColumn(_ROW, F.monotonically_increasing_id())
    return keyed.orderBy(F.col(column).desc_nulls_last(), *tie_break, F.col(_ROW)).drop(_ROW)


def first_rows(df: DataFrame, order_by: Sequence[Column | str], n: int = 20) -> DataFrame:
    """The first ``n`` rows under ``order_by`` (top-k).

    Planned as a per-task top-k followed by a merge of at most ``n`` rows per task, so no
    full sort or shuffle of the table happens.
    """
    return df.orderBy(*order_by).limit(n)
