"""Streaming jobs over the sales feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.operators import aggregates
from tablewright.session import run_folder, stream_path
from tablewright.sources import readers, schemas, tables
from tablewright.streaming.feeds import (batch_folder, latest_rows, read_stream, run_to_end,
                                        write_batches)


def sales_stream(spark: SparkSession, folder: str, file_glob: str | None = None,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """The sales feed files in ``folder`` as a stream under the declared schema."""
    return read_stream(spark, folder, schemas.DAILY_SALES, file_glob, max_files_per_trigger)


def ingest_stream(sales: DataFrame, output: str, checkpoint: str):
    """Start appending the sales stream to the Parquet folder ``output``.

    Spark's file sink records every committed file under ``output``, so a restarted job
    neither loses nor repeats rows, and readers of the folder see committed files only.
    """
    return (sales.writeStream.outputMode("append").format("parquet")
            .option("checkpointLocation", checkpoint).trigger(availableNow=True)
            .start(output))


def region_totals_stream(sales: DataFrame, changelog: str, checkpoint: str):
    """Start keeping running sales totals, per customer, for the region totals.

    The running sum of each customer lives in the stream's checkpointed state store and is
    combined inside each task before the state shuffle, so a hot customer costs one row
    per task and micro-batch. No lookup join runs in the stream: each micro-batch writes
    the customers whose totals changed to its own folder of ``changelog``, and
    ``read_region_totals`` joins the latest total of every customer to the lookup once.
    """
    per_customer = sales.groupBy("customer_id").agg(F.sum("amount").alias("amount"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("batch_id", F.lit(batch_id))
         .write.mode("overwrite").parquet(batch_folder(changelog, batch_id)))

    return write_batches(per_customer, checkpoint, handle, output_mode="update")


def read_region_totals(spark: SparkSession, changelog: str, dim: DataFrame,
                       snapshot: str | None = None) -> DataFrame:
    """Sales totals per customer region from a ``region_totals_stream`` log: the latest
    running total of each customer, joined to the lookup and summed per region (NULL
    region for unknown or NULL customers). With a ``snapshot`` (``feeds.write_snapshot``)
    only later batches are read."""
    latest = latest_rows(spark, changelog, ["customer_id"], snapshot)
    return aggregates.grouped_sum(latest.join(dim, "customer_id", "left"), "region",
                                  "amount", "total_sales")


def stream_sales_ingest(spark: SparkSession, base_dir: str, work_dir: str | None = None) -> DataFrame:
    """Stream the sales feed into a Parquet folder and return the folder's rows."""
    root = work_dir or run_folder(spark, "stream-sales-ingest")
    run_to_end(ingest_stream(sales_stream(spark, stream_path(base_dir, "daily_sales")), f"{root}/output",
                             f"{root}/checkpoint"))
    return readers.read_parquet(spark, f"{root}/output", schemas.DAILY_SALES)


def stream_region_totals(spark: SparkSession, base_dir: str, work_dir: str | None = None) -> DataFrame:
    """Running sales totals per region after the whole sales feed has streamed."""
    root = work_dir or run_folder(spark, "stream-region-totals")
    run_to_end(region_totals_stream(sales_stream(spark, stream_path(base_dir, "daily_sales")), f"{root}/output",
                                    f"{root}/checkpoint"))
    return read_region_totals(spark, f"{root}/output", tables.customer_dim(spark, base_dir))


# Expected-result SQL: what each stream holds once the whole sales feed has streamed.
STREAM_SALES_INGEST_SQL = "SELECT sale_id, customer_id, sale_date, amount FROM daily_sales"

STREAM_REGION_TOTALS_SQL = """
SELECT d.region, CAST(SUM(s.amount) AS BIGINT) AS total_sales
FROM daily_sales s LEFT JOIN customer_dim d ON s.customer_id = d.customer_id
GROUP BY d.region
"""
