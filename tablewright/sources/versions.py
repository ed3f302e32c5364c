"""Stored Parquet tables that are changed by writing their next version.

A table is a folder that holds ``version=1``, ``version=2`` and so on. Readers take the newest
finished version, so a change that fails or is still being written disturbs nobody. Versions
that are no longer needed can be deleted by whoever owns the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.operators import joins, windows


def _newest(spark: SparkSession, table: str, finished: bool) -> int:
    """Number of the newest version, 0 if there is none."""
    pattern = spark._jvm.org.apache.hadoop.fs.Path(f"{table}/version=*" + ("/_SUCCESS" if finished else ""))
    found = pattern.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).globStatus(pattern) or []
    folders = [f.getPath().getParent() if finished else f.getPath() for f in found]
    return max((int(f.getName().split("=")[1]) for f in folders), default=0)


def write_version(df: DataFrame, table: str) -> None:
    """Make ``df``, which may read the table itself, its next version."""
    df.write.parquet(f"{table}/version={_newest(df.sparkSession, table, finished=False) + 1}")


def read_version(spark: SparkSession, table: str) -> DataFrame:
    """The newest finished version of the table."""
    return spark.read.parquet(f"{table}/version={_newest(spark, table, finished=True)}")


def merge_batch(batch: DataFrame, table: str, key: str) -> DataFrame:
    """Merge a delivered batch into a stored table by ``key`` and return the table read back.

    A stored row whose key is in the batch is replaced by the batch's whole row, NULLs included;
    new keys are added and all other rows stay. Of repeated keys in the batch one row counts.
    Merging a batch again changes nothing.
    """
    spark = batch.sparkSession
    once = windows.dedup_keep_first(batch, key, [F.col(c).asc() for c in batch.columns if c != key])
    untouched = joins.anti_join(read_version(spark, table), batch, key)
    write_version(untouched.unionByName(once), table)
    return read_version(spark, table)
