"""Jobs over the web orders: filters, bands, sorts, validation and region summaries.

Country codes arrive dirty (``in``, `` IN``, ``u.s.``); every job compares them exactly as
stored, and ``validate_orders`` is where dirty rows are caught before loading.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablewright.functions import scalars
from tablewright.operators import aggregates, columns, joins, ordering, windows
from tablewright.session import run_folder
from tablewright.sources import lookup, readers, schemas, tables, writers

ORDER_COLUMNS = ["order_id", "customer_id", "country", "amount", "order_date"]
VALIDATED_ORDERS = T.StructType([*schemas.WEB_ORDERS.fields, T.StructField("reject_reason", T.StringType()),
                                 T.StructField("outcome", T.StringType())])
ORDER_TABLE = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("order_date", T.DateType()),
    T.StructField("amount", T.DoubleType()),
    T.StructField("order_size", T.StringType()),
])


COUNTRY_ORDERS_SQL = """
SELECT order_id, customer_id, amount AS amount_inr FROM web_orders
WHERE country = 'IN' ORDER BY amount_inr DESC NULLS LAST
"""


def orders_of_country(orders: DataFrame, country: str) -> DataFrame:
    """One country's orders as order, customer and ``amount_inr``, largest amount first.

    The equality filter reaches the Parquet scan, so row groups of other countries are
    skipped where statistics allow. ``amount_inr`` is a rename, not a conversion.
    """
    picked = columns.project(columns.filter_equals(orders, "country", country),
                             "order_id", "customer_id", amount_inr="amount")
    return ordering.sort_desc(picked, "amount_inr", tie_break=[F.col("order_id").asc()])


def country_orders(spark: SparkSession, base_dir: str, country: str = "IN") -> DataFrame:
    """One country's web orders, largest amount first."""
    return orders_of_country(tables.web_orders(spark, base_dir), country)


def order_size(column: str = "amount") -> Column:
    """'small' below 100, 'medium' below 300, else 'large' (NULL amounts too)."""
    return scalars.band(column, scalars.ORDER_SIZE_BOUNDS, scalars.ORDER_SIZE_DEFAULT)


ORDER_SIZE_BANDS_SQL = """
SELECT *, CASE WHEN amount < 100 THEN 'small' WHEN amount < 300 THEN 'medium'
               ELSE 'large' END AS order_size
FROM web_orders
"""


def order_size_bands(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every web order labelled small, medium or large by amount."""
    return tables.web_orders(spark, base_dir).withColumn("order_size", order_size())


def high_value(orders: DataFrame, min_amount: float = 100) -> DataFrame:
    """Orders whose amount is at least ``min_amount``; NULL amounts are dropped."""
    return columns.filter_at_least(orders, "amount", min_amount)


HIGH_VALUE_ORDERS_SQL = "SELECT * FROM web_orders WHERE amount >= 100"


def high_value_orders(spark: SparkSession, base_dir: str,
                      min_amount: float = 100) -> DataFrame:
    """Web orders with amount at least ``min_amount``."""
    return high_value(tables.web_orders(spark, base_dir), min_amount)


ORDERS_BY_AMOUNT_SQL = """
SELECT * FROM web_orders ORDER BY amount DESC NULLS LAST, order_id
"""


def orders_by_amount(spark: SparkSession, base_dir: str) -> DataFrame:
    """The whole web orders table, largest amount first, NULL amounts last, then by id."""
    return ordering.sort_desc(tables.web_orders(spark, base_dir), "amount",
                              tie_break=[F.col("order_id").asc()])


COUNTRY_NAME_LOOKUP_SQL = """
SELECT o.*, l.country_name FROM web_orders o
LEFT JOIN (VALUES ('IN', 'India'), ('US', 'United States'), ('UK', 'United Kingdom'))
  AS l(country, country_name) ON o.country = l.country
"""


def country_name_lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Web orders with the country name from a few inline lookup rows (NULL if unknown)."""
    orders = tables.web_orders(spark, base_dir)
    named = lookup.literal_lookup(orders, lookup.COUNTRY_NAMES, lookup.COUNTRY_NAME_SCHEMA,
                                  "country")
    return named.select(*ORDER_COLUMNS, "country_name")


def reject_reason() -> Column:
    """The first rule a web order breaks, in order, or NULL when it breaks none.

    ``missing_customer``, ``missing_amount``, ``bad_date`` (not a real date written
    exactly YYYY-MM-DD) and ``bad_country`` (not two upper-case letters). Zero and
    negative amounts are valid.
    """
    return (F.when(F.col("customer_id").isNull(), F.lit("missing_customer"))
            .when(F.col("amount").isNull(), F.lit("missing_amount"))
            .when(F.col("order_date").isNull() | ~scalars.is_iso_date("order_date"),
                  F.lit("bad_date"))
            .when(F.col("country").isNull() | ~scalars.is_country_code("country"),
                  F.lit("bad_country")))


def validate_orders(orders: DataFrame) -> DataFrame:
    """Orders with ``reject_reason`` attached; see ``reject_reason``."""
    return orders.withColumn("reject_reason", reject_reason())


ORDER_VALIDATION_SQL = """
SELECT *, CASE
  WHEN customer_id IS NULL THEN 'missing_customer'
  WHEN amount IS NULL THEN 'missing_amount'
  WHEN order_date IS NULL OR NOT regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
       OR try_strptime(order_date, '%Y-%m-%d') IS NULL THEN 'bad_date'
  WHEN country IS NULL OR NOT regexp_full_match(country, '[A-Z]{2}') THEN 'bad_country'
  END AS reject_reason
FROM web_orders
"""


def outcome() -> Column:
    """The folder an order belongs in: ``clean``, or ``rejected`` if it has a reason."""
    return F.when(F.col("reject_reason").isNull(), F.lit("clean")).otherwise(F.lit("rejected"))


def load_validated_orders(orders: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write clean orders to ``outcome=clean`` and rejected ones, with their reason, to
    ``outcome=rejected`` below ``path``, in one pass over the orders."""
    writers.write_parquet(validate_orders(orders).withColumn("outcome", outcome()), path, mode, partition_by="outcome")


def order_validation(spark: SparkSession, base_dir: str, work_dir: str | None = None) -> DataFrame:
    """Check the web orders before loading: clean ones go to a clean orders table, the
    others to a quarantine with the first rule they break. Returns both, read back, as
    every order with its ``reject_reason`` (NULL when clean). Both lie in ``work_dir/orders``
    (see ``load_validated_orders``), by default in a new folder."""
    path = f"{work_dir or run_folder(spark, 'order-validation')}/orders"
    load_validated_orders(tables.web_orders(spark, base_dir), path)
    return columns.drop_columns(readers.read_parquet(spark, path, VALIDATED_ORDERS), "outcome")


LOAD_WEB_ORDERS_SQL = f"""
WITH v AS ({ORDER_VALIDATION_SQL}),
o AS (SELECT DISTINCT * FROM v WHERE reject_reason IS NULL)
SELECT o.order_id, o.customer_id, d.region, o.country, CAST(o.order_date AS DATE) AS order_date, o.amount,
       CASE WHEN o.amount < 100 THEN 'small' WHEN o.amount < 300 THEN 'medium' ELSE 'large' END AS order_size
FROM o LEFT JOIN customer_dim d ON o.customer_id = d.customer_id
"""


def typed_orders(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Each order id once: typed, with its size band and its customer's region, and with
    ``delivered_date`` (the date as it came), ``reject_reason`` and ``outcome``.

    Among the copies of an order a valid one wins, so no id is both clean and rejected.
    """
    by_rest = [F.col(c).asc() for c in ("customer_id", "country", "amount", "order_date")]
    once = windows.dedup_keep_first(validate_orders(orders), "order_id",
                                    [F.col("reject_reason").asc_nulls_first(), *by_rest])
    placed = joins.broadcast_join(once, customers, "customer_id", "left")
    typed = columns.derive(placed, delivered_date=F.col("order_date"), order_size=order_size(), outcome=outcome(),
                           order_date=F.try_to_date("order_date", "yyyy-MM-dd"))
    return typed.select(*ORDER_TABLE.names, "delivered_date", "reject_reason", "outcome")


def load_web_orders(spark: SparkSession, base_dir: str, work_dir: str | None = None) -> DataFrame:
    """Load the delivered web orders into a typed order table, each valid order once, and return
    the table. It replaces the previous load as ``outcome=clean`` in ``work_dir/orders``, by
    default in a new folder; rejected orders lie beside it with their reason."""
    path = f"{work_dir or run_folder(spark, 'web-orders')}/orders"
    writers.write_parquet(typed_orders(tables.web_orders(spark, base_dir), tables.customer_dim(spark, base_dir)),
                          path, "overwrite", partition_by="outcome")
    stored = readers.read_parquet(spark, path, T.StructType([*ORDER_TABLE.fields, VALIDATED_ORDERS["outcome"]]))
    return columns.drop_columns(columns.filter_equals(stored, "outcome", "clean"), "outcome")


COUNTRY_BAND_SUMMARY_SQL = """
SELECT country, CASE WHEN amount < 100 THEN 'small' WHEN amount < 300 THEN 'medium'
                     ELSE 'large' END AS order_size,
       COUNT(*) AS orders, SUM(amount) AS total_amount
FROM web_orders GROUP BY 1, 2
"""


def country_band_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order count and total amount per country and size band."""
    return (tables.web_orders(spark, base_dir)
            .groupBy("country", order_size().alias("order_size"))
            .agg(F.count(F.lit(1)).alias("orders"), F.sum("amount").alias("total_amount")))


ORDERS_WITH_REGION_SQL = """
SELECT o.*, d.region FROM web_orders o
LEFT JOIN customer_dim d ON o.customer_id = d.customer_id
"""


def orders_with_region(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each web order with its customer's region (NULL when unknown).

    The lookup is broadcast when proven small; otherwise the shuffled left join keeps the
    orders on the side adaptive execution may split, which absorbs the hot customer.
    """
    joined = joins.broadcast_join(tables.web_orders(spark, base_dir),
                                  tables.customer_dim(spark, base_dir), "customer_id", "left")
    return joined.select(*ORDER_COLUMNS, "region")


HIGH_VALUE_ORDERS_BY_REGION_SQL = """
SELECT d.region, COUNT(*) AS orders, SUM(o.amount) AS total_amount
FROM web_orders o LEFT JOIN customer_dim d ON o.customer_id = d.customer_id
WHERE o.amount >= 100 GROUP BY d.region
"""


def high_value_orders_by_region(spark: SparkSession, base_dir: str,
                                min_amount: float = 100) -> DataFrame:
    """Count and total of orders of at least ``min_amount`` per customer region.

    Orders are first reduced to one row per customer, so the join to the lookup handles
    one row per customer whatever the skew of the orders.
    """
    orders = high_value(tables.web_orders(spark, base_dir), min_amount)
    return aggregates.totals_through_lookup(
        orders, tables.customer_dim(spark, base_dir), "customer_id", "region", "orders",
        F.col("amount"), "total_amount")


ORDER_REJECTIONS_BY_COUNTRY_SQL = f"""
WITH v AS ({ORDER_VALIDATION_SQL})
SELECT country, reject_reason, COUNT(*) AS orders FROM v GROUP BY 1, 2
"""


def order_rejections_by_country(spark: SparkSession, base_dir: str) -> DataFrame:
    """Web orders per country and validation outcome (NULL reason: clean), to watch the
    quality of each country's feed before loading."""
    return (validate_orders(tables.web_orders(spark, base_dir))
            .groupBy("country", "reject_reason").agg(F.count(F.lit(1)).alias("orders")))
