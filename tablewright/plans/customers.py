"""Jobs that bring a customer's sales, web orders and events together."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewright.functions import scalars
from tablewright.operators import columns, joins, windows
from tablewright.plans import events
from tablewright.sources import tables


def city_periods(feed: DataFrame) -> DataFrame:
    """For each customer the cities named by its events, in order of event time, each with the
    time from which and until which it held (``valid_to`` is NULL for the last).

    Events without a customer, city or event time play no part; of those at one time, the
    one with the smallest ``feed_id`` counts. Both steps through the events run over balanced
    ranges, so a customer with a large share of them loads no single task.
    """
    timed = events.event_times(events.parse_feed(feed)).select("feed_id", "customer_id", "city", "event_time")
    told = columns.drop_null_rows(timed, ["customer_id", "city", "event_time"])
    at_once = told.groupBy("customer_id", "event_time").agg(F.min_by("city", "feed_id").alias("city"))
    moves = (windows.previous_value_balanced(at_once, "customer_id", [F.col("event_time").asc()], "city", "before")
             .where("before IS NULL OR before != city")
             .select("customer_id", "city", F.col("event_time").alias("valid_from")))
    return windows.previous_value_balanced(moves, "customer_id", [F.col("valid_from").desc()], "valid_from", "valid_to")


CUSTOMER_CITY_HISTORY_SQL = f"""
WITH parsed AS ({events.PARSED_FEED_SQL}),
timed AS (SELECT feed_id, customer_id, city, try_strptime(event_time_text, '%Y-%m-%dT%H:%M:%SZ') AS told_at FROM parsed),
told AS (SELECT customer_id, told_at, arg_min(city, feed_id) AS city FROM timed
         WHERE customer_id IS NOT NULL AND city IS NOT NULL AND told_at IS NOT NULL GROUP BY 1, 2),
steps AS (SELECT *, LAG(city) OVER (PARTITION BY customer_id ORDER BY told_at) AS city_before FROM told)
SELECT customer_id, city, told_at AS valid_from,
       LEAD(told_at) OVER (PARTITION BY customer_id ORDER BY told_at) AS valid_to
FROM steps WHERE city_before IS NULL OR city_before <> city
"""


def customer_city_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """The city of each customer over time, from the event feed."""
    return city_periods(tables.json_feed(spark, base_dir))


SALES_BY_CITY_SQL = f"""
WITH history AS ({CUSTOMER_CITY_HISTORY_SQL}),
dated AS (SELECT customer_id, amount,
                 CASE WHEN regexp_full_match(sale_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                      THEN try_strptime(sale_date, '%Y-%m-%d') + INTERVAL 1 DAY END AS day_end FROM daily_sales)
SELECT h.city, COUNT(*) AS sales, CAST(SUM(s.amount) AS BIGINT) AS total_sales
FROM dated s ASOF LEFT JOIN history h ON s.customer_id = h.customer_id AND s.day_end > h.valid_from
GROUP BY h.city
"""


def totals_by_city(sales: DataFrame, periods: DataFrame) -> DataFrame:
    """Count and total of the sales in each city, taken as of the day of each sale.

    Sales are summed up per customer and day, and periods cut to the last one that began on a
    day, so that the walk through a customer's days is short however many sales it has.
    """
    day = F.when(scalars.is_iso_date("sale_date"), F.try_to_date("sale_date", "yyyy-MM-dd"))
    sold = (sales.groupBy("customer_id", day.alias("day"))
            .agg(F.count(F.lit(1)).alias("sales"), F.sum("amount").alias("total_sales")))
    moved = (periods.groupBy("customer_id", F.date_from_unix_date(F.floor(F.unix_seconds("valid_from") / 86400).cast("int")).alias("day"))
             .agg(F.max_by("city", "valid_from").alias("city")))
    so_far = Window.partitionBy("customer_id").orderBy("day")
    return (sold.unionByName(moved, allowMissingColumns=True)
            .withColumn("city", F.last("city", ignorenulls=True).over(so_far))
            .where("sales IS NOT NULL").groupBy("city")
            .agg(F.sum("sales").alias("sales"), F.sum("total_sales").alias("total_sales")))


def sales_by_city(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sales per city, each counted where its customer lived on that day."""
    return totals_by_city(tables.daily_sales(spark, base_dir), customer_city_history(spark, base_dir))


CUSTOMER_OVERVIEW_SQL = f"""
WITH n AS ({events.NORMALIZE_EVENTS_SQL}),
s AS (SELECT customer_id, COUNT(*) AS c, CAST(SUM(amount) AS BIGINT) AS t FROM daily_sales GROUP BY 1),
o AS (SELECT customer_id, COUNT(*) AS c, SUM(amount) AS t FROM web_orders GROUP BY 1),
e AS (SELECT customer_id, COUNT(*) AS c, SUM(amount) AS t FROM n GROUP BY 1)
SELECT d.customer_id, d.region, COALESCE(s.c, 0) AS sales, s.t AS total_sales, COALESCE(o.c, 0) AS orders,
       o.t AS total_order_amount, COALESCE(e.c, 0) AS events, e.t AS total_event_amount
FROM customer_dim d LEFT JOIN s ON d.customer_id = s.customer_id
LEFT JOIN o ON d.customer_id = o.customer_id LEFT JOIN e ON d.customer_id = e.customer_id
"""


def customer_overview(spark: SparkSession, base_dir: str) -> DataFrame:
    """Region, sales, web orders and events of every customer of the lookup, in one row each.

    Each source is reduced to one row per customer before it is joined.
    """
    sources = [("sales", "total_sales", tables.daily_sales(spark, base_dir)),
               ("orders", "total_order_amount", tables.web_orders(spark, base_dir)),
               ("events", "total_event_amount", events.normalize(tables.json_feed(spark, base_dir)))]
    overview = tables.customer_dim(spark, base_dir)
    for count, total, rows in sources:
        per_customer = rows.groupBy("customer_id").agg(F.count(F.lit(1)).alias(count), F.sum("amount").alias(total))
        overview = joins.left_join(overview, per_customer, "customer_id")
    return columns.fill_nulls(overview, {count: 0 for count, _, _ in sources})


UNKNOWN_CUSTOMERS_SQL = f"""
WITH parsed AS ({events.PARSED_FEED_SQL}),
named AS (SELECT customer_id, 1 AS s, 0 AS o, 0 AS e FROM daily_sales
          UNION ALL SELECT customer_id, 0, 1, 0 FROM web_orders UNION ALL SELECT customer_id, 0, 0, 1 FROM parsed)
SELECT customer_id, SUM(s) AS sales, SUM(o) AS orders, SUM(e) AS events FROM named
WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM customer_dim) GROUP BY 1
"""


def unknown_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers named by sales, web orders or events that the lookup lacks, and how often."""
    sources = {"sales": tables.daily_sales(spark, base_dir), "orders": tables.web_orders(spark, base_dir),
               "events": events.parse_feed(tables.json_feed(spark, base_dir))}
    named = [rows.select("customer_id", *(F.lit(int(name == own)).cast("long").alias(name) for name in sources))
             for own, rows in sources.items()]
    counted = (named[0].union(named[1]).union(named[2]).groupBy("customer_id")
               .agg(*(F.sum(name).alias(name) for name in sources)))
    return joins.anti_join(columns.drop_null_rows(counted, ["customer_id"]), tables.customer_dim(spark, base_dir),
                           "customer_id")


def residents(stays: DataFrame) -> DataFrame:
    """How many customers lived in each city in each month, and how many at most at one time.

    ``stays`` has ``customer_id``, ``city``, ``valid_from`` and ``valid_to``, as from ``city_periods``. A stay
    ends just before ``valid_to``; without one it lasts to the end of the latest month in which
    any stay began. Returns ``city``, ``month`` (``YYYY-MM``, UTC), ``customers`` and ``most_at_once``.

    Stays are cut at the turn of the month, so every overlap lies in one month and is met once.
    Arrivals and departures are added up by the second before they are put in order: however many
    customers a city has, a month of it is no more than 2.7 million rows.
    """
    def month_of(at: Column) -> Column:
        day = F.date_from_unix_date(F.floor(at / 86400).cast("int"))
        return F.year(day) * 12 + F.month(day) - 1

    def begin_of(month: Column) -> Column:
        return F.unix_date(F.make_date(F.floor(month / 12).cast("int"), F.pmod(month, F.lit(12)) + 1, F.lit(1))).cast("long") * 86400

    stays = stays.select("customer_id", "city", F.unix_seconds("valid_from").alias("begin"), F.unix_seconds("valid_to").alias("end"))
    latest = stays.agg(month_of(F.max("begin"))).first()[0]
    if latest is None:
        latest = 0
    end = F.coalesce("end", begin_of(F.lit(latest + 1)))
    parts = (stays.withColumn("end", end)
             .withColumn("m", F.explode(F.sequence(month_of(F.col("begin")), month_of(F.col("end") - 1))))
             .withColumns({"begin": F.greatest("begin", begin_of(F.col("m"))), "end": F.least("end", begin_of(F.col("m") + 1))}))
    moves = parts.select("city", "m", F.inline(F.array(F.struct(F.col("begin").alias("at"), F.lit(1).alias("move")),
                                                       F.struct(F.col("end").alias("at"), F.lit(-1).alias("move")))))
    there = F.sum("move").over(Window.partitionBy("city", "m").orderBy("at"))
    most = (moves.groupBy("city", "m", "at").agg(F.sum("move").alias("move")).withColumn("there", there)
            .groupBy("city", "m").agg(F.max("there").alias("most_at_once")))
    month = F.date_format(F.make_date(F.floor(F.col("m") / 12).cast("int"), F.pmod("m", F.lit(12)) + 1, F.lit(1)), "yyyy-MM")
    return (parts.groupBy("city", "m").agg(F.countDistinct("customer_id").alias("customers")).join(most, ["city", "m"])
            .select("city", month.alias("month"), "customers", "most_at_once"))


CITY_RESIDENTS_SQL = f"""
WITH stays AS ({CUSTOMER_CITY_HISTORY_SQL}),
last AS (SELECT date_trunc('month', max(valid_from)) + INTERVAL 1 MONTH AS done FROM stays),
held AS (SELECT customer_id, city, valid_from, coalesce(valid_to, done) AS valid_to FROM stays, last),
months AS (SELECT unnest(generate_series((SELECT date_trunc('month', min(valid_from)) FROM stays),
                                         (SELECT done - INTERVAL 1 MONTH FROM last), INTERVAL 1 MONTH)) AS m),
parts AS (SELECT customer_id, city, m, greatest(valid_from, m) AS f, least(valid_to, m + INTERVAL 1 MONTH) AS t
          FROM held JOIN months ON valid_from < m + INTERVAL 1 MONTH AND valid_to > m),
levels AS (SELECT a.city, a.m, a.f, count(*) AS there FROM parts a JOIN parts b
           ON a.city = b.city AND a.m = b.m AND b.f <= a.f AND b.t > a.f GROUP BY a.city, a.m, a.f, a.customer_id)
SELECT p.city, strftime(p.m, '%Y-%m') AS month, count(DISTINCT customer_id) AS customers,
       (SELECT max(there) FROM levels l WHERE l.city = p.city AND l.m = p.m) AS most_at_once
FROM parts p GROUP BY p.city, p.m
"""


def city_residents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Residents of each city by month, from the city history of the event feed."""
    return residents(customer_city_history(spark, base_dir).checkpoint())
