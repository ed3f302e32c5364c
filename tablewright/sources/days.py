"""Stored Parquet tables with a folder for each day, of which single days can be replaced."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def _by_day(df: DataFrame, day: str):
    """A writer that gives each day few files, and a day with very many rows several."""
    return df.hint("rebalance", day).write.partitionBy(day)


def write_days(df: DataFrame, table: str, day: str) -> None:
    """Store ``df`` as a new table with a folder for each value of the column ``day``.

    Folder names cannot tell an empty text from NULL, so an empty ``day`` is read back as NULL.
    """
    _by_day(df, day).mode("error").parquet(table)


def replace_days(delivery: DataFrame, table: str, day: str) -> None:
    """Replace the days that occur in ``delivery`` by its rows; all other days keep their files.

    All stored rows of a delivered day give way, also those that the delivery lacks. Replacing the
    same days again changes nothing. The new files are written beside the table and moved in
    when all are complete, so a failed job leaves the stored days as they were.
    """
    _by_day(delivery, day).mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(table)


def read_days(spark: SparkSession, table: str, schema: T.StructType) -> DataFrame:
    """The stored table under its schema; a filter on the day reads only the folders it needs."""
    return spark.read.schema(schema).parquet(table).select(*schema.names)
