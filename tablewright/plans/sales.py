"""Jobs over the daily sales facts and the customer-to-region lookup.

Shape of the data these jobs are planned for: ``daily_sales`` is the large fact table and
one customer may hold a large share of it (a tenth here; plan for a third).
``customer_dim`` is unique on ``customer_id`` and grows with the business, so it is only
broadcast behind a size check: the planner's own, from the files' statistics and, at
run time, from the measured shuffle size. Totals per region are computed per customer first: that
aggregate is combined inside each task before any shuffle, so the hot customer leaves every
task as a single row, and the join to the lookup then sees one row per customer instead of
one per sale.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewright.functions import scalars
from tablewright.operators import aggregates, columns, joins, ordering, windows
from tablewright.sources import tables

SALE_COLUMNS = ["sale_id", "customer_id", "sale_date", "amount"]

def best_sale_first() -> list:
    """Order for choosing one sale per customer and date: highest amount first, NULL
    amounts after every other, ties to the smallest sale id."""
    return [F.col("amount").desc_nulls_last(), F.col("sale_id").asc()]


def region_totals(sales: DataFrame, dim: DataFrame) -> DataFrame:
    """Sum of sale amounts per customer region (NULL region: unknown or NULL customer,
    or NULL region in the lookup); regions without sales are absent."""
    per_customer = aggregates.grouped_sum(sales, "customer_id", "amount", "amount")
    return aggregates.grouped_sum(joins.left_join(per_customer, dim, "customer_id"), "region",
                                  "amount", "total_sales")


def period_region_totals(sales: DataFrame, dim: DataFrame, period: Column,
                         name: str) -> DataFrame:
    """Sale count (``sales``) and total (``total_sales``) per ``period`` value, stored as
    column ``name``, and customer region. Sales are first reduced per customer and period
    inside each task, so the lookup join sees one row per customer and period."""
    per_customer = sales.groupBy("customer_id", period.alias(name)).agg(
        F.count(F.lit(1)).alias("sales"), F.sum("amount").alias("amount"))
    return (joins.left_join(per_customer, dim, "customer_id")
            .groupBy(name, "region")
            .agg(F.sum("sales").alias("sales"), F.sum("amount").alias("total_sales")))


SALES_BY_REGION_SQL = """
SELECT d.region, CAST(SUM(s.amount) AS BIGINT) AS total_sales
FROM daily_sales s LEFT JOIN customer_dim d ON s.customer_id = d.customer_id
GROUP BY d.region
"""


def sales_by_region(spark: SparkSession, base_dir: str) -> DataFrame:
    """Total sales amount per customer region; the flagship job."""
    return region_totals(tables.daily_sales(spark, base_dir), tables.customer_dim(spark, base_dir))


def keep_best_daily_sale(sales: DataFrame) -> DataFrame:
    """One sale per (customer, date): the highest amount, ties to the smallest sale id.

    Identical re-delivered rows collapse to one, and running it again changes nothing.
    """
    return windows.dedup_keep_first(sales,
                                    ["customer_id", "sale_date"], best_sale_first())


DEDUP_DAILY_SALES_SQL = """
SELECT sale_id, customer_id, sale_date, amount FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY customer_id, sale_date
                               ORDER BY amount DESC NULLS LAST, sale_id) AS rn
  FROM daily_sales) WHERE rn = 1
"""


def dedup_daily_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keep one sale per customer and date: the one with the highest amount."""
    return keep_best_daily_sale(tables.daily_sales(spark, base_dir))


DEDUP_SALES_BY_REGION_SQL = """
WITH kept AS (
  SELECT * FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY customer_id, sale_date
                                 ORDER BY amount DESC NULLS LAST, sale_id) AS rn
    FROM daily_sales) WHERE rn = 1)
SELECT d.region, CAST(SUM(k.amount) AS BIGINT) AS total_sales
FROM kept k LEFT JOIN customer_dim d ON k.customer_id = d.customer_id
GROUP BY d.region
"""


def dedup_sales_by_region(spark: SparkSession, base_dir: str) -> DataFrame:
    """Region totals after keeping one sale per customer and date, of which only the amount,
    the highest of the day, matters here."""
    best = tables.daily_sales(spark, base_dir).groupBy("customer_id", "sale_date").agg(F.max("amount").alias("amount"))
    return region_totals(best, tables.customer_dim(spark, base_dir))


def number_sales_per_day(sales: DataFrame) -> DataFrame:
    """Number each customer's sales of one date from 1, largest amount first.

    Numbered over balanced ranges of the sorted sales, so neither a hot customer-day nor
    a mass of re-delivered copies lands in one task.
    """
    return windows.number_rows_balanced(
        sales, ["customer_id", "sale_date"], best_sale_first(), "row_number"
    ).select(*SALE_COLUMNS, "row_number")


NUMBER_DAILY_SALES_SQL = """
SELECT sale_id, customer_id, sale_date, amount,
       CAST(ROW_NUMBER() OVER (PARTITION BY customer_id, sale_date
                               ORDER BY amount DESC NULLS LAST, sale_id) AS INTEGER) AS row_number
FROM daily_sales
"""


def number_daily_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number the sales of each customer and date, largest amount first."""
    return number_sales_per_day(tables.daily_sales(spark, base_dir))


def sale_changes_from(sales: DataFrame) -> DataFrame:
    """Each sale with the customer's previous sale amount and the change from it.

    "Previous" follows the customer's sales by date (NULL dates first) then sale id, so it
    may be a sale of the same day. Computed over balanced ranges of the sorted sales, so a
    hot customer is spread over tasks.
    """
    prev = windows.previous_value_balanced(
        sales, "customer_id", [F.col("sale_date").asc_nulls_first(), F.col("sale_id").asc()],
        "amount", "previous_amount")
    return (windows.change_from_previous(prev, "amount", "previous_amount",
                                         "day_over_day_change")
            .select(*SALE_COLUMNS, "previous_amount", "day_over_day_change"))


SALE_CHANGES_SQL = """
SELECT sale_id, customer_id, sale_date, amount,
       LAG(amount) OVER w AS previous_amount,
       amount - LAG(amount) OVER w AS day_over_day_change
FROM daily_sales
WINDOW w AS (PARTITION BY customer_id ORDER BY sale_date ASC NULLS FIRST, sale_id)
"""


def sale_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each sale with the previous sale amount of its customer and the change from it."""
    return sale_changes_from(tables.daily_sales(spark, base_dir))


SALES_BY_CUSTOMER_SQL = """
SELECT customer_id, COUNT(*) AS sales, CAST(SUM(amount) AS BIGINT) AS total_amount
FROM daily_sales GROUP BY customer_id
"""


def sales_by_customer(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sale count and total amount per customer (NULL customer is one row)."""
    return (tables.daily_sales(spark, base_dir).groupBy("customer_id")
            .agg(F.count(F.lit(1)).alias("sales"), F.sum("amount").alias("total_amount")))


COUNT_SALES_ROWS_SQL = "SELECT COUNT(*) AS row_count FROM daily_sales"


def count_sales_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """The number of sales rows, repeats and NULLs included, as a one-row table."""
    return aggregates.row_count(tables.daily_sales(spark, base_dir), "row_count")


TOP_SALES_SQL = """
SELECT sale_id, customer_id, sale_date, amount FROM daily_sales
ORDER BY amount DESC NULLS LAST, sale_id LIMIT 20
"""


def top_sales(spark: SparkSession, base_dir: str, n: int = 20) -> DataFrame:
    """The ``n`` largest sales, NULL amounts last, ties by sale id, in order."""
    return ordering.first_rows(tables.daily_sales(spark, base_dir),
                               [F.col("amount").desc_nulls_last(), F.col("sale_id").asc()], n)


DAILY_REGION_SALES_SQL = """
SELECT s.sale_date, d.region, COUNT(*) AS sales, CAST(SUM(s.amount) AS BIGINT) AS total_sales
FROM daily_sales s LEFT JOIN customer_dim d ON s.customer_id = d.customer_id
GROUP BY s.sale_date, d.region
"""


def daily_region_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sale count and total per date and region, pre-aggregated per customer and date."""
    return period_region_totals(tables.daily_sales(spark, base_dir),
                                tables.customer_dim(spark, base_dir), F.col("sale_date"),
                                "sale_date")


def customers_with_sales_from(dim: DataFrame, sales: DataFrame) -> DataFrame:
    """Every lookup customer with each of its sales; customers without sales once.

    Written as an inner join plus the customers without sales, rather than as a left
    join from the lookup: in a left join the hot customer's sales sit on the side that
    adaptive execution may not split, while an inner join can be split or broadcast.
    Both branches read the lookup's non-NULL keys the same way, so its shuffle is done
    once and reused; lookup rows with a NULL key, which match nothing, are added back
    from a filtered scan.
    """
    keyed = dim.filter(F.col("customer_id").isNotNull())
    matched = keyed.join(sales, "customer_id", "inner")
    unmatched = joins.anti_join(keyed, sales, "customer_id").unionByName(
        dim.filter(F.col("customer_id").isNull()))
    no_sale = [F.lit(None).cast("bigint").alias("sale_id"),
               F.lit(None).cast("string").alias("sale_date"),
               F.lit(None).cast("bigint").alias("amount")]
    cols = ["customer_id", "region", "sale_id", "sale_date", "amount"]
    return matched.select(*cols).unionByName(
        unmatched.select("customer_id", "region", *no_sale))


CUSTOMERS_WITH_SALES_SQL = """
SELECT d.customer_id, d.region, s.sale_id, s.sale_date, s.amount
FROM customer_dim d LEFT JOIN daily_sales s ON s.customer_id = d.customer_id
"""


def customers_with_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every lookup customer with each of its sales, customers without sales once."""
    return customers_with_sales_from(tables.customer_dim(spark, base_dir),
                                     tables.daily_sales(spark, base_dir))


CUSTOMERS_WITHOUT_SALES_SQL = """
SELECT d.customer_id, d.region FROM customer_dim d
WHERE NOT EXISTS (SELECT 1 FROM daily_sales s WHERE s.customer_id = d.customer_id)
"""


def customers_without_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lookup customers with no sale at all."""
    return joins.anti_join(tables.customer_dim(spark, base_dir),
                           tables.daily_sales(spark, base_dir), "customer_id")


INACTIVE_CUSTOMERS_BY_REGION_SQL = """
SELECT d.region, COUNT(*) AS customers FROM customer_dim d
WHERE NOT EXISTS (SELECT 1 FROM daily_sales s WHERE s.customer_id = d.customer_id)
GROUP BY d.region
"""


def inactive_customers_by_region(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number of lookup customers without any sale, per region."""
    return (customers_without_sales(spark, base_dir).groupBy("region")
            .agg(F.count(F.lit(1)).alias("customers")))


MONTHLY_REGION_SALES_SQL = """
SELECT CASE WHEN regexp_full_match(s.sale_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            THEN substr(s.sale_date, 1, 7) END AS month,
       d.region, COUNT(*) AS sales, CAST(SUM(s.amount) AS BIGINT) AS total_sales
FROM daily_sales s LEFT JOIN customer_dim d ON s.customer_id = d.customer_id
GROUP BY 1, 2
"""


def monthly_region_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sale count and total per month (``YYYY-MM``; NULL for a missing or malformed date)
    and customer region, reduced per customer and month before the join."""
    month = F.when(scalars.is_iso_date("sale_date"),
                   F.substring("sale_date", 1, 7))
    return period_region_totals(tables.daily_sales(spark, base_dir),
                                tables.customer_dim(spark, base_dir), month, "month")


TOP_CUSTOMERS_BY_REGION_SQL = """
SELECT region, customer_id, total_sales, CAST(rank AS INTEGER) AS rank FROM (
  SELECT d.region, t.customer_id, t.total_sales,
         ROW_NUMBER() OVER (PARTITION BY d.region
                            ORDER BY t.total_sales DESC NULLS LAST, t.customer_id) AS rank
  FROM (SELECT customer_id, CAST(SUM(amount) AS BIGINT) AS total_sales FROM daily_sales
        WHERE customer_id IS NOT NULL GROUP BY customer_id) t
  JOIN customer_dim d ON t.customer_id = d.customer_id)
WHERE rank <= 3
"""


def top_customers_by_region(spark: SparkSession, base_dir: str, n: int = 3) -> DataFrame:
    """The ``n`` customers with the largest sales total in each region, ranked 1..n (ties
    by customer id; customers of unknown region are left out).

    A region holds a large share of all customers, so ranking inside one task per region
    would not scale; Spark keeps each region's top ``n`` inside every task before the
    shuffle, so the final ranking sees at most ``n`` rows per region and task.
    """
    totals = (tables.daily_sales(spark, base_dir).filter(F.col("customer_id").isNotNull())
              .groupBy("customer_id").agg(F.sum("amount").alias("total_sales")))
    ranked = windows.number_rows(
        totals.join(tables.customer_dim(spark, base_dir), "customer_id", "inner"), "region",
        [F.col("total_sales").desc_nulls_last(), F.col("customer_id").asc()], "rank")
    return ranked.filter(F.col("rank") <= n).select("region", "customer_id", "total_sales", "rank")


WEEKLY_REGION_SALES_SQL = """
SELECT CAST(date_trunc('week', try_strptime(s.sale_date, '%Y-%m-%d')) AS DATE) AS week_start,
       d.region, COUNT(*) AS sales, CAST(SUM(s.amount) AS BIGINT) AS total_sales
FROM daily_sales s LEFT JOIN customer_dim d ON s.customer_id = d.customer_id
GROUP BY 1, 2
"""


def weekly_region_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sale count and total per week (the Monday that starts it; NULL for a missing or
    malformed date) and customer region, reduced per customer and week before the join."""
    week = F.date_trunc("week", F.try_to_date("sale_date", "yyyy-MM-dd")).cast("date")
    return period_region_totals(tables.daily_sales(spark, base_dir),
                                tables.customer_dim(spark, base_dir), week, "week_start")


RETURNING_CUSTOMERS_SQL = """
WITH days AS (
  SELECT DISTINCT customer_id, substr(sale_date, 1, 7) AS month, sale_date
  FROM daily_sales
  WHERE customer_id IS NOT NULL AND regexp_full_match(sale_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')),
repeat_buyers AS (
  SELECT customer_id, month FROM days GROUP BY 1, 2 HAVING COUNT(*) >= 2)
SELECT r.month, d.region, COUNT(*) AS customers
FROM repeat_buyers r LEFT JOIN customer_dim d ON r.customer_id = d.customer_id
GROUP BY 1, 2
"""


def returning_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers who bought on at least two different dates of a month, counted per month
    and customer region (NULL region for customers missing from the lookup).

    Each customer's sales are first reduced to distinct (customer, month, date) rows
    inside every task, so the hot customer leaves each task as one row per day.
    """
    sales = tables.daily_sales(spark, base_dir).filter(
        F.col("customer_id").isNotNull()
        & scalars.is_iso_date("sale_date"))
    days = sales.select("customer_id", F.substring("sale_date", 1, 7).alias("month"),
                        "sale_date").distinct()
    returning = (days.groupBy("customer_id", "month").agg(F.count(F.lit(1)).alias("days"))
                 .filter(F.col("days") >= 2))
    return (returning.join(tables.customer_dim(spark, base_dir), "customer_id", "left")
            .groupBy("month", "region").agg(F.count(F.lit(1)).alias("customers")))


CUSTOMER_LIFETIME_SQL = """
SELECT customer_id, MIN(sale_date) AS first_sale_date, MAX(sale_date) AS last_sale_date,
       COUNT(*) AS sales, CAST(SUM(amount) AS BIGINT) AS total_amount,
       AVG(amount) AS average_amount
FROM daily_sales WHERE customer_id IS NOT NULL GROUP BY customer_id
"""


def customer_lifetime(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per customer: first and latest sale date (ISO text, NULL dates ignored), number of
    sales, total amount and average amount (NULL amounts ignored); sales without a
    customer are left out. One aggregate, combined inside each task before the shuffle."""
    return (tables.daily_sales(spark, base_dir).filter(F.col("customer_id").isNotNull())
            .groupBy("customer_id")
            .agg(F.min("sale_date").alias("first_sale_date"),
                 F.max("sale_date").alias("last_sale_date"),
                 F.count(F.lit(1)).alias("sales"),
                 F.sum("amount").alias("total_amount"),
                 F.avg("amount").alias("average_amount")))


REGION_GROWTH_SQL = """
WITH m AS (
  SELECT d.region, substr(s.sale_date, 1, 7) AS month, CAST(SUM(s.amount) AS BIGINT) AS total_sales
  FROM daily_sales s LEFT JOIN customer_dim d ON s.customer_id = d.customer_id
  WHERE regexp_full_match(s.sale_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
    AND try_strptime(s.sale_date, '%Y-%m-%d') IS NOT NULL
  GROUP BY 1, 2)
SELECT *, LAG(total_sales) OVER w AS previous_total,
       total_sales - LAG(total_sales) OVER w AS month_over_month_change
FROM m WINDOW w AS (PARTITION BY region ORDER BY month)
"""


def region_growth(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each region's sales total per month and its change from the month before that has sales.

    The window runs over the monthly totals, of which there are few, not over the sales.
    """
    dated = tables.daily_sales(spark, base_dir).where(scalars.is_iso_date("sale_date"))
    totals = columns.drop_columns(period_region_totals(
        dated, tables.customer_dim(spark, base_dir), F.substring("sale_date", 1, 7), "month"), "sales")
    before = windows.previous_value(totals, "region", ["month"], "total_sales", "previous_total")
    return windows.change_from_previous(before, "total_sales", "previous_total", "month_over_month_change").select(
        "region", "month", "total_sales", "previous_total", "month_over_month_change")


def recent_totals(sales: DataFrame, days: int = 7) -> DataFrame:
    """Add to each sale its customer's sales over the last ``days`` calendar days, its own included.

    ``recent_sales`` counts the sales and ``recent_total`` adds their amounts (NULL if none has one). NULL
    customers form one group. A sale without a real date has NULL in both and counts for no other.

    The sales are first added up by customer and day inside each task. What is put in order is one
    row for each day a customer bought on, and adaptive execution can split the hot customer
    when the totals are joined back to the sales.
    """
    day = F.when(scalars.is_iso_date("sale_date"), F.unix_date(F.try_to_date("sale_date", "yyyy-MM-dd")))
    daily = (sales.withColumn("day", day).where("day IS NOT NULL").groupBy("customer_id", "day", "sale_date")
             .agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("total")))
    recent = Window.partitionBy("customer_id").orderBy("day").rangeBetween(1 - days, 0)
    totals = daily.select(F.col("customer_id").alias("buyer"), F.col("sale_date").alias("bought_on"),
                          F.sum("n").over(recent).alias("recent_sales"), F.sum("total").over(recent).alias("recent_total"))
    same = sales["customer_id"].eqNullSafe(totals["buyer"]) & (sales["sale_date"] == totals["bought_on"])
    return sales.join(totals, same, "left").drop("buyer", "bought_on")


RECENT_CUSTOMER_SALES_SQL = r"""
WITH dated AS (SELECT *, CASE WHEN regexp_full_match(sale_date, '\d{4}-\d{2}-\d{2}') THEN try_cast(sale_date AS DATE) END AS d FROM daily_sales),
daily AS (SELECT customer_id, d, count(*) AS n, sum(amount) AS total FROM dated WHERE d IS NOT NULL GROUP BY 1, 2),
recent AS (SELECT customer_id, d, sum(n) OVER w AS recent_sales, sum(total) OVER w AS recent_total FROM daily
           WINDOW w AS (PARTITION BY customer_id ORDER BY d RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW))
SELECT sale_id, s.customer_id, sale_date, amount, recent_sales::BIGINT, recent_total::BIGINT
FROM dated s LEFT JOIN recent r ON s.customer_id IS NOT DISTINCT FROM r.customer_id AND s.d = r.d
"""


def recent_customer_sales(spark: SparkSession, base_dir: str, days: int = 7) -> DataFrame:
    """Each sale with its customer's sales count and total over the last seven days."""
    return recent_totals(tables.daily_sales(spark, base_dir), days)


def retention(sales: DataFrame) -> DataFrame:
    """Of the customers who first bought in each month, how many bought in each month since.

    Returns ``first_month`` (``YYYY-MM``), ``months_later`` (0 for the first month), ``customers`` and ``share``, their part of all
    customers with that first month. Sales without a customer or a real date play no part. Each
    customer is reduced to its months of buying inside each task, so none is ever large.
    """
    day = F.when(scalars.is_iso_date("sale_date"), F.try_to_date("sale_date", "yyyy-MM-dd"))
    bought = (sales.select("customer_id", (F.year(day) * 12 + F.month(day) - 1).alias("m"))
              .where("customer_id IS NOT NULL AND m IS NOT NULL")
              .groupBy("customer_id").agg(F.min("m").alias("first"), F.collect_set("m").alias("months")))
    counted = (bought.select("first", F.explode("months").alias("m")).groupBy("first", (F.col("m") - F.col("first")).alias("months_later"))
               .agg(F.count(F.lit(1)).alias("customers")))
    everyone = F.max("customers").over(Window.partitionBy("first"))  # all of them bought in the first month
    month = F.format_string("%04d-%02d", F.floor(F.col("first") / 12), F.col("first") % 12 + 1)
    return counted.select(month.alias("first_month"), "months_later", "customers", (F.col("customers") / everyone).alias("share"))


CUSTOMER_RETENTION_SQL = r"""
WITH bought AS (SELECT DISTINCT customer_id, date_trunc('month', try_cast(sale_date AS DATE)) AS m FROM daily_sales
                WHERE customer_id IS NOT NULL AND regexp_full_match(sale_date, '\d{4}-\d{2}-\d{2}') AND try_cast(sale_date AS DATE) IS NOT NULL),
since AS (SELECT *, min(m) OVER (PARTITION BY customer_id) AS f FROM bought)
SELECT strftime(f, '%Y-%m') AS first_month, date_diff('month', f, m)::INT AS months_later, count(*) AS customers,
       count(*) / (SELECT count(DISTINCT customer_id) FROM since s WHERE s.f = since.f) AS share
FROM since GROUP BY f, m
"""


def customer_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers by month of first purchase who bought again in each later month."""
    return retention(tables.daily_sales(spark, base_dir))
