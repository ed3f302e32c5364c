"""What customers put into one order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablewright.operators import item_sets
from tablewright.sources import tables

PARTS_ORDERED_TOGETHER_SQL = """
WITH RECURSIVE held AS (SELECT DISTINCT l_orderkey, l_partkey FROM lineitem WHERE l_partkey IS NOT NULL),
shared AS (SELECT * FROM held WHERE l_orderkey IN (
    SELECT a.l_orderkey FROM held a JOIN held b USING (l_partkey) JOIN held c ON c.l_orderkey = a.l_orderkey
    JOIN held d ON d.l_orderkey = b.l_orderkey AND d.l_partkey = c.l_partkey
    WHERE a.l_orderkey <> b.l_orderkey AND a.l_partkey < c.l_partkey)),
subsets AS (
    SELECT l_orderkey, [l_partkey] AS parts FROM shared
    UNION ALL SELECT h.l_orderkey, list_append(parts, l_partkey) FROM subsets s
    JOIN shared h ON h.l_orderkey = s.l_orderkey AND l_partkey > parts[-1])
SELECT parts, count(*) AS orders FROM subsets WHERE len(parts) > 1 GROUP BY parts HAVING count(*) > 1
"""


def parts_ordered_together(spark: SparkSession, base_dir: str, min_orders: int = 2) -> DataFrame:
    """Sets of parts that at least ``min_orders`` orders hold completely, with the number of these orders."""
    lines = tables.lineitem(spark, base_dir)
    return item_sets.frequent_sets(lines, "l_orderkey", "l_partkey", min_orders).toDF("parts", "orders")
