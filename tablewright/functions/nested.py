"""Flattening structs and exploding arrays."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def flatten(df: DataFrame, *paths: str, **aliases: str) -> DataFrame:
    """Select nested fields as top-level columns.

    Each of ``paths`` (``"address.city"``) becomes a column named after its leaf; each
    ``new_name="a.b"`` of ``aliases`` becomes ``new_name``. A NULL parent gives NULL.
    """
    return df.select(*[F.col(p).alias(p.rsplit(".", 1)[-1]) for p in paths],
                     *[F.col(p).alias(n) for n, p in aliases.items()])


def explode_array(df: DataFrame, column: str, name: str, keep: tuple[str, ...] = (),
                  outer: bool = False) -> DataFrame:
    """One row per element of array ``column``, with the ``keep`` columns repeated.

    An empty or NULL array gives no row, or with ``outer=True`` one row holding NULL.
    Elements keep their list order and repeats. From a plain ``explode`` Spark derives a filter
    on the array and computes it once more below the shuffle, which for parsed JSON is costly;
    so empty arrays are dropped after the outer form.
    """
    rows = df.select(*keep, F.posexplode_outer(column).alias("_tw_place", name))
    return (rows if outer else rows.where("_tw_place IS NOT NULL")).drop("_tw_place")
