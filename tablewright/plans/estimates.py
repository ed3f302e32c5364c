"""Approximate summaries of the sales and orders, for capacity and band reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions import scalars
from tablewright.operators import sketches
from tablewright.session import run_folder
from tablewright.sources import tables

SKETCH_BITS = 14  # a sketch has two to this power registers
QUANTILE_PROBABILITIES = (0.25, 0.5, 0.75, 0.9, 0.99)


def approx_hot_customers(spark: SparkSession, base_dir: str,
                         min_share: float = 0.05) -> DataFrame:
    """Customers holding at least ``min_share`` of sales rows, found with bounded memory."""
    sales = tables.daily_sales(spark, base_dir).select("customer_id")
    return sketches.heavy_hitters(sales, "customer_id", min_share)


def approx_distinct_customers_by_region(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct buying customers per region.

    Each customer has one region, so the distinct customers of the sales are found first
    (reduced inside each task, which also absorbs the hot customer) and joined to the
    lookup; counting them per region is then exact, and cheaper than sketching every sale
    row after joining it to the lookup.
    """
    buyers = tables.daily_sales(spark, base_dir).select("customer_id").distinct()
    return (buyers.join(tables.customer_dim(spark, base_dir), "customer_id", "left")
            .groupBy("region")
            .agg(F.count("customer_id").alias("distinct_customers")))


def approx_order_amount_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quantiles of web order amounts at 25, 50, 75, 90 and 99 percent."""
    return sketches.quantiles(tables.web_orders(spark, base_dir), "amount",
                              QUANTILE_PROBABILITIES).select(
        "probability", F.col("amount").cast("double").alias("amount"))


def save_daily_buyers(sales: DataFrame, table: str) -> None:
    """Write a summary of each day's buying customers to the new folder ``table``.

    A summary is a HyperLogLog sketch of at most 16 KB, whatever the number of customers. Sales
    without a customer or a real date play no part. Columns: ``day`` and ``buyers``. Later days can
    be added by writing them into the same table.
    """
    day = F.when(scalars.is_iso_date("sale_date"), F.try_to_date("sale_date", "yyyy-MM-dd"))
    (sales.select("customer_id", day.alias("day")).where("customer_id IS NOT NULL AND day IS NOT NULL")
     .groupBy("day").agg(F.hll_sketch_agg("customer_id", SKETCH_BITS).alias("buyers"))
     .write.mode("append").parquet(table))


def buyers_by_week(daily: DataFrame) -> DataFrame:
    """Distinct buying customers of each week (from Monday), estimated from daily summaries alone.

    The standard error is below one percent, and small weeks are counted exactly. A day may have
    several summaries; customers who buy on several days count once.
    """
    return (daily.groupBy(F.date_sub("day", F.weekday("day")).alias("week_start"))
            .agg(F.hll_sketch_estimate(F.hll_union_agg("buyers")).alias("customers")))


def weekly_buyers(spark: SparkSession, base_dir: str, work_dir: str | None = None) -> DataFrame:
    """Summarise each day's buying customers in a table, and estimate each week's from it."""
    table = f"{work_dir or run_folder(spark, 'weekly-buyers')}/daily_buyers"
    save_daily_buyers(tables.daily_sales(spark, base_dir), table)
    return buyers_by_week(spark.read.parquet(table))
