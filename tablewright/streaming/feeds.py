"""Streaming sources and sink helpers."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tablewright.operators import windows


def read_stream(spark: SparkSession, folder: str, schema: T.StructType,
                file_glob: str | None = None, max_files_per_trigger: int | None = None,
                fmt: str = "parquet") -> DataFrame:
    """Files arriving in ``folder`` (optionally only names matching ``file_glob``) as a
    stream under ``schema``, oldest first."""
    reader = spark.readStream.schema(schema).format(fmt)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(folder)


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to process everything and stop; re-raise its error."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def batch_folder(folder: str, batch_id: int) -> str:
    """Folder for one micro-batch's output; replaying the batch overwrites it."""
    return f"{folder}/batch_id={batch_id}"


def write_batches(stream: DataFrame, checkpoint: str,
                  handle: Callable[[DataFrame, int], None], output_mode: str = "append",
                  available_now: bool = True, query_name: str | None = None) -> StreamingQuery:
    """Start ``stream`` with ``handle(batch_df, batch_id)`` called per micro-batch."""
    writer = (stream.writeStream.outputMode(output_mode)
              .option("checkpointLocation", checkpoint).foreachBatch(handle))
    if query_name:
        writer = writer.queryName(query_name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def latest_rows(spark: SparkSession, changelog: str, keys: Sequence[str],
                snapshot: str | None = None) -> DataFrame:
    """The latest row of every key in a change log written per batch folder.

    With a ``snapshot`` written by ``write_snapshot``, only the batch folders after the
    snapshot's last batch are read - the ``batch_id`` folder names prune the scan - so the
    cost of a read stays bounded as the log grows.
    """
    log = spark.read.parquet(changelog)
    if snapshot is not None:
        snap = spark.read.parquet(snapshot)
        upto = snap.agg(F.max("batch_id")).first()[0]
        if upto is not None:
            log = log.filter(F.col("batch_id") > F.lit(upto)).unionByName(snap)
    return windows.dedup_keep_first(log, list(keys), [F.col("batch_id").desc()])


def write_snapshot(spark: SparkSession, changelog: str, keys: Sequence[str], snapshot: str,
                   previous: str | None = None) -> None:
    """Write the latest row of every key (with its ``batch_id``) to the new folder
    ``snapshot``, starting from an older ``previous`` snapshot when given. Nothing is
    deleted; batch folders already covered by a snapshot may be retired by the operator."""
    latest_rows(spark, changelog, keys, previous).write.mode("error").parquet(snapshot)
