"""Employee register files: typed reads, batch loads under a save mode, and the cleaned
Parquet table loaded from the CSV export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tablewright.plans.employees import clean
from tablewright.session import table_path
from tablewright.sources import readers, schemas, writers

CLEAN_EMPLOYEES = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("employee_name", T.StringType()),
    T.StructField("salary", T.DoubleType()),
    T.StructField("department", T.StringType()),
])

READERS = {
    "csv": lambda spark, path: readers.read_csv(spark, path, schemas.EMPLOYEES),
    "json": lambda spark, path: readers.read_json(spark, path, schemas.EMPLOYEES,
                                                  multiline=True),
    "parquet": lambda spark, path: readers.read_parquet(spark, path, schemas.EMPLOYEES),
    "orc": lambda spark, path: readers.read_orc(spark, path, schemas.EMPLOYEES),
}

WRITERS = {
    "csv": writers.write_csv,
    "parquet": writers.write_parquet,
    "orc": writers.write_orc,
}


def read_employees(spark: SparkSession, path: str, fmt: str) -> DataFrame:
    """Employee files at ``path`` in ``fmt`` (csv with a header line, json files holding
    documents or arrays over many lines, parquet or orc) under the declared schema."""
    return READERS[fmt](spark, path)


def read_employees_parquet(spark: SparkSession, base_dir: str) -> DataFrame:
    """The raw employees table read as Parquet under the declared schema."""
    return read_employees(spark, table_path(base_dir, "employees"), "parquet")


def save_employee_batch(batch: DataFrame, folder: str, fmt: str, mode: str) -> DataFrame:
    """Write an employee batch to ``folder`` under ``mode``, then return the folder's
    contents read back under the declared schema.

    ``append`` keeps the stored rows (a batch with another schema is refused),
    ``overwrite`` replaces them (a batch read from the folder itself is refused),
    ``ignore`` leaves an existing folder alone, and ``error`` raises when it exists.
    """
    WRITERS[fmt](batch.select(*schemas.EMPLOYEES.names), folder, mode)
    return read_employees(batch.sparkSession, folder, fmt)


def csv_export_to_table(spark: SparkSession, csv_path: str, table_folder: str) -> DataFrame:
    """Load the employee CSV export into a cleaned Parquet table, replacing the previous
    load, and return the table read back. Running it twice gives the same contents."""
    cleaned = clean(read_employees(spark, csv_path, "csv"))
    writers.write_parquet(cleaned, table_folder, "overwrite")
    return readers.read_parquet(spark, table_folder, CLEAN_EMPLOYEES)
