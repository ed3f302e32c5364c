"""Visits of users from a stream of web events.

``collect_events_stream`` keeps events for visits that must be right however late an event
arrives. ``closed_visits_stream`` instead passes each visit on once, when it can no longer change.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.plans.visits import IDLE_SECONDS, from_micros, micros, purchases_with_clicks, user_visits
from tablewright.session import run_folder, stream_path
from tablewright.sources import schemas
from tablewright.streaming.feeds import batch_folder, read_stream, run_to_end, write_batches


def events_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The web event files in ``folder`` as a stream."""
    return read_stream(spark, folder, schemas.EVENTS, max_files_per_trigger=max_files_per_trigger)


def collect_events_stream(events: DataFrame, output: str, checkpoint: str):
    """Start adding the user, id and time of arriving events to ``output``, once for each batch.

    ``read_visits`` finds the visits in what was written so far. A late event may join two of
    them, so none is ever final and no state is kept between batches.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        (batch.where("user_id IS NOT NULL AND ts IS NOT NULL").select("user_id", "event_id", "ts").distinct()
         .write.mode("overwrite").parquet(batch_folder(output, batch_id)))

    return write_batches(events, checkpoint, handle)


def read_visits(spark: SparkSession, output: str, idle_seconds: int = IDLE_SECONDS) -> DataFrame:
    """The visits in all events that ``collect_events_stream`` has written."""
    return user_visits(spark.read.parquet(output), idle_seconds)


def closed_visits_stream(events: DataFrame, output: str, checkpoint: str, idle_seconds: int = IDLE_SECONDS,
                         lateness: str = "1 hour"):
    """Start passing each visit on once it is closed, with the columns of ``user_visits``.

    State holds the open visits only and merges those that an event joins. A visit is closed when
    the latest time seen is ``lateness`` and the idle time past its last event; events that arrive
    later than that are dropped.
    """
    # A window covers its end, so an event exactly one idle time later would still join.
    gap = f"{idle_seconds * 1_000_000 - 1} microseconds"
    return (events.where("user_id IS NOT NULL").withColumn("at", F.timestamp_micros(micros("ts"))).withWatermark("at", lateness)
            .groupBy(F.session_window("at", gap), "user_id")
            .agg(from_micros(F.unix_micros(F.min("at"))).alias("session_start"),
                 from_micros(F.unix_micros(F.max("at"))).alias("session_end"),
                 F.size(F.collect_set("event_id")).cast("long").alias("events")).drop("session_window")
            .writeStream.outputMode("append").format("parquet").option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start(output))


def stream_user_sessions(spark: SparkSession, base_dir: str, work_dir: str | None = None) -> DataFrame:
    """Read the stored web events as a stream and return the visits of every user.

    Run again on the same ``work_dir``, it goes on where it stopped.
    """
    root = work_dir or run_folder(spark, "stream-user-sessions")
    run_to_end(collect_events_stream(events_stream(spark, stream_path(base_dir, "events")), f"{root}/output", f"{root}/checkpoint"))
    return read_visits(spark, f"{root}/output")


def collect_purchases_stream(events: DataFrame, output: str, checkpoint: str):
    """Start adding the purchases and clicks among arriving events to ``output``, once for each batch.

    ``read_purchases`` matches them. A click may arrive long after the purchase it led to, so
    the latest click before a purchase is told when the result is read.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        (batch.where("event_type IN ('purchase', 'click')").select("event_id", "user_id", "ts", "event_type").distinct()
         .write.mode("overwrite").parquet(batch_folder(output, batch_id)))

    return write_batches(events, checkpoint, handle)


def read_purchases(spark: SparkSession, output: str) -> DataFrame:
    """Each purchase in ``output`` with the user's latest click in the hour before it."""
    return purchases_with_clicks(spark.read.parquet(output))


def stream_purchase_clicks(spark: SparkSession, base_dir: str, work_dir: str | None = None) -> DataFrame:
    """Read the stored web events as a stream and match purchases with the clicks before them.

    Run again on the same ``work_dir``, it goes on where it stopped.
    """
    root = work_dir or run_folder(spark, "stream-purchase-clicks")
    run_to_end(collect_purchases_stream(events_stream(spark, stream_path(base_dir, "events")), f"{root}/output", f"{root}/checkpoint"))
    return read_purchases(spark, f"{root}/output")
