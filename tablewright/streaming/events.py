"""Streaming jobs over the JSON event feed.

The feed arrives in order of ``received_at``. Documents are parsed and normalised exactly
as the batch jobs do (``tablewright.plans.events``), so a stream that has read the whole
feed holds the same rows as the batch job over it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablewright.plans import events as batch_events
from tablewright.session import run_folder, stream_path
from tablewright.sources import schemas
from tablewright.streaming.feeds import (batch_folder, latest_rows, read_stream, run_to_end,
                                        write_batches)

WINDOW_COLUMNS = ["city", "window_start", "window_end", "events", "total_amount"]


MARKED_SCHEMA = T.StructType([
    T.StructField("feed_id", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("event_time", T.TimestampType()),
    T.StructField("is_late", T.BooleanType()),
])


def feed_stream(spark: SparkSession, folder: str, file_glob: str | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """The event feed files in ``folder`` as a stream."""
    return read_stream(spark, folder, schemas.JSON_FEED, file_glob, max_files_per_trigger)


def normalize_stream(feed: DataFrame, output: str, checkpoint: str):
    """Start normalising the event stream into ``output``, where each micro-batch has a folder
    with its events and its quarantined documents. ``read_events`` and ``read_quarantine`` of
    ``tablewright.plans.events`` read what was written so far."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        batch_events.write_sorted_out(batch, batch_folder(output, batch_id))

    return write_batches(feed, checkpoint, handle)


def timed_events(feed: DataFrame) -> DataFrame:
    """Normalised events with their UTC ``event_time``; rows without one are dropped."""
    parsed = batch_events.event_times(batch_events.parse_feed(feed))
    return (batch_events.normalize_parsed(parsed, also=F.col("event_time").isNotNull())
            .select("feed_id", "city", "amount", "event_time"))


def _hourly(events: DataFrame) -> DataFrame:
    return (events.groupBy(F.window("event_time", "1 hour").alias("w"), "city")
            .agg(F.count(F.lit(1)).alias("events"), F.sum("amount").alias("total_amount"))
            .select("city", F.col("w.start").alias("window_start"),
                    F.col("w.end").alias("window_end"), "events", "total_amount"))


def city_windows_stream(feed: DataFrame, changelog: str, checkpoint: str):
    """Start counting events and amounts per city and event-time hour.

    Late events are counted in their own hour however late they arrive, so windows are
    never closed: every micro-batch writes the new totals of the windows it changed to
    its own folder of ``changelog`` (update mode), and ``read_city_windows`` keeps the
    latest total of each window.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("batch_id", F.lit(batch_id))
         .write.mode("overwrite").parquet(batch_folder(changelog, batch_id)))

    return write_batches(_hourly(timed_events(feed)), checkpoint, handle, output_mode="update")


def read_city_windows(spark: SparkSession, changelog: str,
                      snapshot: str | None = None) -> DataFrame:
    """The latest total of every (city, hour) window in a ``city_windows_stream`` log,
    reading only the batches after ``snapshot`` when one is given (see
    ``feeds.write_snapshot``)."""
    return latest_rows(spark, changelog, ["city", "window_start"], snapshot).select(*WINDOW_COLUMNS)


def watermarked_city_windows_stream(feed: DataFrame, output: str, checkpoint: str,
                                    lateness: str = "1 hour"):
    """Start hourly city totals that close each window once the event-time watermark -
    the latest event time seen minus ``lateness`` - passes its end. Closed windows are
    appended to ``output`` once, final; events arriving after their window closed are
    dropped. State holds only the open windows."""
    events = timed_events(feed).withWatermark("event_time", lateness)
    return (_hourly(events).writeStream.outputMode("append").format("parquet")
            .option("checkpointLocation", checkpoint).trigger(availableNow=True)
            .start(output))


def late_split_stream(feed: DataFrame, output: str, checkpoint: str,
                      lateness: str = "1 hour"):
    """Start marking each arriving event late when its event time is more than
    ``lateness`` before its arrival. In the folder of each micro-batch in ``output``, late
    events have the folder ``is_late=true`` to themselves."""
    parsed = batch_events.event_times(batch_events.parse_feed(feed))
    marked = parsed.select(
        "feed_id", "received_at", "event_time",
        (F.col("event_time") < F.col("received_at") - F.expr(f"INTERVAL {lateness}"))
        .alias("is_late"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").partitionBy("is_late").parquet(batch_folder(output, batch_id))

    return write_batches(marked, checkpoint, handle)


_FIRST_SCHEMA = T.StructType([
    T.StructField("feed_id", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("raw_json", T.StringType()),
])


def feed_dedup_stream(feed: DataFrame, output: str, checkpoint: str):
    """Start passing each distinct document text once, on its first arrival.

    A streaming aggregation keyed by the text keeps, in the checkpointed state store, the
    earliest copy (``received_at``, then ``feed_id``) and the timestamps of the first and
    the latest micro-batch that carried the text. In update mode each batch reports only
    the texts it touched; a text is new exactly when both timestamps are this batch's, and
    only those rows are written. Copies are combined inside each task before the shuffle,
    so a document re-sent many times costs no more than one sent once.
    """
    seen = (feed.filter(F.col("raw_json").isNotNull())
            .withColumn("batch_time", F.current_timestamp())
            .groupBy("raw_json")
            .agg(F.min(F.struct("received_at", "feed_id")).alias("first"),
                 F.min("batch_time").alias("first_batch"),
                 F.max("batch_time").alias("last_batch")))

    def handle(batch: DataFrame, batch_id: int) -> None:
        (batch.filter(F.col("first_batch") == F.col("last_batch"))
         .select("first.feed_id", "first.received_at", "raw_json")
         .write.mode("overwrite").parquet(batch_folder(output, batch_id)))

    return write_batches(seen, checkpoint, handle, output_mode="update")


def _run_paths(spark: SparkSession, job: str, work_dir: str | None) -> dict[str, str]:
    """Output and checkpoint folders of a job: under ``work_dir``, where a later run goes on, or new."""
    root = work_dir or run_folder(spark, job)
    return {name: f"{root}/{name}" for name in
            ("output", "checkpoint")}


def stream_normalize_events(spark: SparkSession, base_dir: str, work_dir: str | None = None) -> DataFrame:
    """Normalise the event feed as a stream and return the normalised table it wrote."""
    p = _run_paths(spark, "stream-normalize-events", work_dir)
    run_to_end(normalize_stream(feed_stream(spark, stream_path(base_dir, "json_feed")), p["output"], p["checkpoint"]))
    return batch_events.read_events(spark, p["output"])


def stream_event_city_windows(spark: SparkSession, base_dir: str, work_dir: str | None = None) -> DataFrame:
    """Hourly event counts and amounts per city over the event stream, late events
    included in their own hour."""
    p = _run_paths(spark, "stream-city-windows", work_dir)
    run_to_end(city_windows_stream(feed_stream(spark, stream_path(base_dir, "json_feed")), p["output"], p["checkpoint"]))
    return read_city_windows(spark, p["output"])


def stream_watermarked_city_windows(spark: SparkSession, base_dir: str, work_dir: str | None = None,
                   lateness: str = "1 hour") -> DataFrame:
    """Hourly city totals closed after ``lateness``; later events are dropped."""
    p = _run_paths(spark, "stream-watermarked-city-windows", work_dir)
    run_to_end(watermarked_city_windows_stream(feed_stream(spark, stream_path(base_dir, "json_feed")), p["output"],
                                               p["checkpoint"], lateness))
    return spark.read.parquet(p["output"]).select(*WINDOW_COLUMNS)


def stream_late_event_split(spark: SparkSession, base_dir: str, work_dir: str | None = None,
                   lateness: str = "1 hour") -> DataFrame:
    """Every arriving event marked late or not; late ones are written to their own folders."""
    p = _run_paths(spark, "stream-late-split", work_dir)
    run_to_end(late_split_stream(feed_stream(spark, stream_path(base_dir, "json_feed")), p["output"], p["checkpoint"],
                                 lateness))
    return spark.read.schema(MARKED_SCHEMA).parquet(p["output"]).select(*MARKED_SCHEMA.names)


def stream_feed_dedup(spark: SparkSession, base_dir: str, work_dir: str | None = None) -> DataFrame:
    """The event stream without re-sent documents, each text passed once."""
    p = _run_paths(spark, "stream-feed-dedup", work_dir)
    run_to_end(feed_dedup_stream(feed_stream(spark, stream_path(base_dir, "json_feed")), p["output"], p["checkpoint"]))
    return spark.read.schema(_FIRST_SCHEMA).parquet(p["output"]).select(*_FIRST_SCHEMA.names)


# Expected-result SQL: what each stream holds once the whole feed has streamed.
STREAM_NORMALIZE_EVENTS_SQL = batch_events.NORMALIZE_EVENTS_SQL

STREAM_FEED_DEDUP_SQL = batch_events.DEDUP_FEED_DOCUMENTS_SQL

STREAM_EVENT_CITY_WINDOWS_SQL = f"""
WITH parsed AS ({batch_events.PARSED_FEED_SQL}),
t AS (SELECT city, COALESCE(CAST(amount_text AS DOUBLE), 0.0) AS amount,
             try_strptime(event_time_text, '%Y-%m-%dT%H:%M:%SZ') AS event_time
      FROM parsed WHERE amount_ok)
SELECT city, date_trunc('hour', event_time) AS window_start,
       date_trunc('hour', event_time) + INTERVAL 1 HOUR AS window_end,
       COUNT(*) AS events, SUM(amount) AS total_amount
FROM t WHERE event_time IS NOT NULL GROUP BY 1, 2, 3
"""

STREAM_LATE_EVENT_SPLIT_SQL = f"""
WITH parsed AS ({batch_events.PARSED_FEED_SQL}),
t AS (SELECT feed_id, CAST(received_at AT TIME ZONE 'UTC' AS TIMESTAMP) AS received_at,
             try_strptime(event_time_text, '%Y-%m-%dT%H:%M:%SZ') AS event_time
      FROM parsed)
SELECT feed_id, received_at, event_time,
       event_time < received_at - INTERVAL 1 HOUR AS is_late
FROM t
"""
