"""File writers with explicit save modes and the checks Spark leaves out.

Save modes: ``append`` adds files next to the existing ones, ``overwrite`` replaces the
folder, ``ignore`` does nothing when the folder exists, and ``error`` (the default) fails
when it exists. On top of Spark's behaviour these writers

* refuse to append a batch whose schema differs from the stored one (Spark would write it
  and leave a folder that no longer reads back under one schema), and
* refuse to overwrite a folder that the batch itself reads from (Spark would delete the
  input before reading it, failing the job and leaving the folder empty).
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tablewright.sources.readers import CSV_ROUND_TRIP, csv_escaped

SAVE_MODES = ("append", "overwrite", "ignore", "error")


class SchemaMismatchError(ValueError):
    """An appended batch does not have the stored table's schema."""


class SelfOverwriteError(ValueError):
    """A batch would overwrite the folder it is read from."""


def _check_mode(mode: str) -> str:
    mode = "error" if mode == "errorifexists" else mode
    if mode not in SAVE_MODES:
        raise ValueError(f"mode must be one of {SAVE_MODES}, not {mode!r}")
    return mode


def _source_folders(df: DataFrame) -> list[str]:
    """Full paths of the files and folders that a plan reads, persisted or not."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    relations = [leaves.apply(i).relation() for i in range(leaves.size())
                 if leaves.apply(i).getClass().getSimpleName() == "LogicalRelation"]
    roots = [r.location().rootPaths() for r in relations if r.getClass().getSimpleName() == "HadoopFsRelation"]
    return [paths.apply(i).toUri().getPath() for paths in roots for i in range(paths.size())]


def _guard_self_overwrite(df: DataFrame, path: str) -> None:
    """Refuse if the folder holds, or is part of, what the batch reads.

    Hadoop completes the path the way the write will, so relative paths, spaces and missing
    schemes compare alike. Equal paths in different stores are refused as well.
    """
    spark = df.sparkSession
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    store = target.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    own = store.makeQualified(target).toUri().getPath().rstrip("/") + "/"
    for source in _source_folders(df):
        source = source.rstrip("/") + "/"
        if source.startswith(own) or own.startswith(source):
            raise SelfOverwriteError(f"batch reads from {path}, which it would overwrite")


def stored_schema(spark: SparkSession, path: str, fmt: str,
                  options: dict[str, str] | None = None) -> T.StructType | None:
    """Schema stored at ``path`` (a Parquet/ORC footer or a CSV header), None if absent."""
    try:
        reader = spark.read.options(**(options or {}))
        if fmt == "csv":
            reader = reader.option("header", "true").option("inferSchema", "false")
        return reader.format(fmt).load(path).schema
    except AnalysisException:
        return None


def _same_columns(a: T.StructType, b: T.StructType, types: bool) -> bool:
    if types:
        return [(f.name, f.dataType) for f in a] == [(f.name, f.dataType) for f in b]
    return [f.name for f in a] == [f.name for f in b]


def write_parquet(df: DataFrame, path: str, mode: str = "error", partition_by: str | None = None) -> None:
    """Write ``df`` as Parquet under ``mode``; see the module notes for the added checks.

    ``partition_by`` names the last column, each value of which gets a folder of its own.
    """
    mode = _check_mode(mode)
    if mode == "overwrite":
        _guard_self_overwrite(df, path)
    if mode == "append":
        stored = stored_schema(df.sparkSession, path, "parquet")
        if stored is not None and not _same_columns(stored, df.schema, types=True):
            raise SchemaMismatchError(f"batch schema {df.schema.simpleString()} differs "
                                      f"from stored {stored.simpleString()}")
    df.write.mode(mode).partitionBy(*([partition_by] if partition_by else [])).parquet(path)


def write_csv(df: DataFrame, path: str, mode: str = "error", header: bool = True,
              **options: str) -> None:
    """Write ``df`` as CSV under ``mode``, with a header line in each file by default.

    Values are written so that ``read_csv`` under the same schema returns them unchanged: a
    backslash in a text becomes ``\\b``, a line feed ``\\n`` and a carriage return ``\\r``.
    Appends must carry the stored header's column names in the same order, since CSV
    binds columns by position.
    """
    mode = _check_mode(mode)
    if mode == "overwrite":
        _guard_self_overwrite(df, path)
    if mode == "append" and header:
        stored = stored_schema(df.sparkSession, path, "csv", CSV_ROUND_TRIP)
        if stored is not None and stored.fields and not _same_columns(
                stored, df.schema, types=False):
            raise SchemaMismatchError(f"batch columns {df.columns} differ from stored "
                                      f"{[f.name for f in stored]}")
    (csv_escaped(df).write.mode(mode).option("header", str(header).lower())
     .options(**{**CSV_ROUND_TRIP, **options}).csv(path))


def write_orc(df: DataFrame, path: str, mode: str = "error") -> None:
    """Write ``df`` as ORC under ``mode``."""
    mode = _check_mode(mode)
    if mode == "overwrite":
        _guard_self_overwrite(df, path)
    df.write.mode(mode).orc(path)
