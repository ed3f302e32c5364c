"""Small lookup tables declared inline in job code."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Country codes and names used to label web orders.
COUNTRY_NAMES = (("IN", "India"), ("US", "United States"), ("UK", "United Kingdom"))
COUNTRY_NAME_SCHEMA = "country string, country_name string"


def literal_lookup(df: DataFrame, rows: Sequence[tuple], schema: T.StructType | str,
                   on: str) -> DataFrame:
    """Left join ``df`` to a few inline rows on column ``on``.

    The inline table's size is fixed by the code, so it is always broadcast: the large
    table is never shuffled. Keys compare exactly; a NULL key matches nothing. The inline
    keys must be unique, so the row count of ``df`` is kept.
    """
    lookup = df.sparkSession.createDataFrame(list(rows), schema)
    return df.join(F.broadcast(lookup), on, "left")
