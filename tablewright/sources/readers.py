"""Schema-first file readers.

Every reader takes a schema: inferring one costs an extra scan of the input and can
change with the data, so production jobs declare it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# CSV options that make a write followed by a read return the same rows: NULL is written
# as \N (distinct from an empty string), quotes are escaped by doubling and surrounding
# spaces are kept.
CSV_ROUND_TRIP = {
    "nullValue": "\\N",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


# How ``write_csv`` writes the characters that would end a line or start the NULL marker. The
# backslash comes first in writing and last in reading, so no text is taken for an escape.
CSV_ESCAPES = (("\\", "\\b"), ("\n", "\\n"), ("\r", "\\r"))


def _texts(df: DataFrame, convert) -> DataFrame:
    return df.select(*(convert(F.col(f"`{f.name}`")).alias(f.name) if isinstance(f.dataType, T.StringType)
                       else F.col(f"`{f.name}`") for f in df.schema))


def csv_escaped(df: DataFrame) -> DataFrame:
    """``df`` with its texts on one line each and none equal to the NULL marker."""
    def convert(text: Column) -> Column:
        for plain, escape in CSV_ESCAPES:
            text = F.replace(text, F.lit(plain), F.lit(escape))
        return text
    return _texts(df, convert)


def csv_unescaped(df: DataFrame) -> DataFrame:
    """The texts that ``csv_escaped`` was given."""
    def convert(text: Column) -> Column:
        for plain, escape in reversed(CSV_ESCAPES):
            text = F.replace(text, F.lit(escape), F.lit(plain))
        return text
    return _texts(df, convert)


def read_csv(spark: SparkSession, path: str, schema: T.StructType | str, header: bool = True,
             escaped: bool = True, **options: str) -> DataFrame:
    """Read CSV files with a header line under ``schema``; columns bind by position.

    By default the files are read as ``write_csv`` writes them, one row a line, so that large
    files are split over many tasks. For files of other programs pass ``escaped=False``, which
    leaves backslashes alone, and ``multiLine="true"`` if quoted values span lines; each file
    is then read by one task.
    """
    opts = {**CSV_ROUND_TRIP, "mode": "FAILFAST", **options}
    rows = spark.read.schema(schema).option("header", str(header).lower()).options(**opts).csv(path)
    return csv_unescaped(rows) if escaped else rows


def read_json(spark: SparkSession, path: str, schema: T.StructType, *, multiline: bool,
              **options: str) -> DataFrame:
    """Read JSON under ``schema``.

    ``multiline=True`` reads files that each hold one JSON document or array of documents,
    possibly spread over many lines; ``False`` reads JSON Lines. The choice is required:
    reading JSON Lines in multi-line mode silently returns one record per file.
    """
    return (spark.read.schema(schema).option("multiLine", str(multiline).lower())
            .options(**options).json(path))


def read_parquet(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read Parquet under ``schema``; columns bind by name."""
    return spark.read.schema(schema).parquet(path)


def read_orc(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read ORC under ``schema``; columns bind by name."""
    return spark.read.schema(schema).orc(path)


def range_table(spark: SparkSession, start: int, end: int,
                partitions: int | None = None) -> DataFrame:
    """A distributed bigint ``id`` column over ``[start, end)``."""
    return spark.range(start, end, numPartitions=partitions)
