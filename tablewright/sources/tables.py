"""Loading the shop's raw tables under their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablewright.session import table_path
from tablewright.sources.schemas import TABLES


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read raw table ``name`` from ``base_dir`` as Parquet under its declared schema.

    Parquet binds columns by name, so the declared schema also prunes the scan to the
    shop's columns; filters and projections added later are pushed into the scan.
    """
    return spark.read.schema(TABLES[name]).parquet(table_path(base_dir, name))


def daily_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "daily_sales")


def web_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "web_orders")


def customer_dim(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "customer_dim")


def employees(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "employees")


def employee_profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "employee_profiles")


def json_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "json_feed")


def events(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "events")


def lineitem(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "lineitem")
