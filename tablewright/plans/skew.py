"""Join strategies for a skewed fact table, skew profiling and partition control.

Each join returns the same rows as the plain equi-join of sales to the customer lookup -
inner for the broadcast and adaptive joins, left for the salted one; they differ in how the
work is spread when one customer holds a large share of the sales.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablewright.operators import aggregates, joins, partitions
from tablewright.sources import tables

JOINED_COLUMNS = ["customer_id", "sale_id", "sale_date", "amount", "region"]

SALES_JOIN_CUSTOMERS_SQL = """
SELECT s.customer_id, s.sale_id, s.sale_date, s.amount, d.region
FROM daily_sales s JOIN customer_dim d ON s.customer_id = d.customer_id
"""

SALES_LEFT_JOIN_CUSTOMERS_SQL = """
SELECT s.customer_id, s.sale_id, s.sale_date, s.amount, d.region
FROM daily_sales s LEFT JOIN customer_dim d ON s.customer_id = d.customer_id
"""

# Share of all rows from which a key is treated as hot when salting.
HOT_KEY_SHARE = 0.01


def broadcast_customer_join(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each sale with its customer's region, the lookup sent to every task while it is
    under Spark's size threshold (else a shuffled join)."""
    joined = joins.broadcast_join(tables.daily_sales(spark, base_dir),
                                  tables.customer_dim(spark, base_dir), "customer_id",
                                  "inner")
    return joined.select(*JOINED_COLUMNS)


def adaptive_skew_join(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each sale with its customer's region through a sort-merge join in which adaptive
    execution splits the hot customer's oversized partition over several tasks."""
    joined = joins.adaptive_skew_join(tables.daily_sales(spark, base_dir),
                                      tables.customer_dim(spark, base_dir), "customer_id")
    return joined.select(*JOINED_COLUMNS)


def salted_join(spark: SparkSession, base_dir: str, buckets: int = 4) -> DataFrame:
    """Each sale with its customer's region (NULL when unknown) through a left join that
    spreads every hot customer over ``buckets`` sub-keys.

    Hot customers are found with a bounded-memory frequent-items pass; at most
    ``1 / HOT_KEY_SHARE`` candidates come back, and only their lookup rows are repeated.
    """
    sales = tables.daily_sales(spark, base_dir)
    hot = joins.frequent_keys(sales, "customer_id", HOT_KEY_SHARE)
    joined = joins.salted_join(sales, tables.customer_dim(spark, base_dir), "customer_id",
                               buckets=buckets, how="left", hot_keys=hot,
                               salt_by=["sale_id"])
    return joined.select(*JOINED_COLUMNS)


HOT_CUSTOMER_PROFILE_SQL = """
WITH c AS (SELECT customer_id, COUNT(*) AS n FROM daily_sales GROUP BY customer_id),
     t AS (SELECT COUNT(*) AS total FROM daily_sales),
     m AS (SELECT MEDIAN(n) AS med FROM c)
SELECT c.customer_id, c.n AS "rows", CAST(c.n AS DOUBLE) / t.total AS share,
       (c.n > 5.0 * m.med AND CAST(c.n AS DOUBLE) / t.total >= 0.01) AS is_hot
FROM c CROSS JOIN t CROSS JOIN m
"""


def hot_customer_profile(spark: SparkSession, base_dir: str, factor: float = 5.0,
                         min_share: float = 0.01) -> DataFrame:
    """Rows per customer, share of all sales and a flag for keys that would overload a task."""
    return aggregates.key_skew_profile(tables.daily_sales(spark, base_dir), "customer_id",
                                       factor, min_share)


def repartition_sales(spark: SparkSession, base_dir: str, n: int = 8) -> DataFrame:
    """Rows per partition after spreading the sales evenly over ``n`` partitions."""
    return partitions.partition_profile(
        partitions.repartition_table(tables.daily_sales(spark, base_dir), n))


def coalesce_sales(spark: SparkSession, base_dir: str, n_from: int = 8,
                   n_to: int = 2) -> DataFrame:
    """Rows per partition after merging ``n_from`` partitions into at most ``n_to``."""
    spread = partitions.repartition_table(tables.daily_sales(spark, base_dir), n_from)
    return partitions.partition_profile(partitions.coalesce_partitions(spread, n_to))
