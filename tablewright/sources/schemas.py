"""Declared schemas of the shop's raw tables and of the JSON event documents.

Every reader in this package takes a schema, so no job pays for, or depends on, a
schema-inference scan of its input.
"""

from __future__ import annotations

from pyspark.sql import types as T

DAILY_SALES = T.StructType([
    T.StructField("sale_id", T.LongType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("sale_date", T.StringType()),
    T.StructField("amount", T.LongType()),
])

WEB_ORDERS = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("amount", T.DoubleType()),
    T.StructField("order_date", T.StringType()),
])

CUSTOMER_DIM = T.StructType([
    T.StructField("customer_id", T.StringType()),
    T.StructField("region", T.StringType()),
])

EMPLOYEES = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("salary", T.DoubleType()),
    T.StructField("department", T.StringType()),
])

ADDRESS = T.StructType([
    T.StructField("city", T.StringType()),
    T.StructField("pin", T.StringType()),
])

EMPLOYEE_PROFILES = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("address", ADDRESS),
    T.StructField("skills", T.ArrayType(T.StringType())),
])

JSON_FEED = T.StructType([
    T.StructField("feed_id", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("raw_json", T.StringType()),
])

EVENTS = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("ts", T.TimestampNTZType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("props", T.StringType()),
])

LINEITEM = T.StructType([
    T.StructField("l_orderkey", T.LongType()),
    T.StructField("l_partkey", T.LongType()),
])

# Shape of one customer event document. Fields outside it are ignored; names are
# case-sensitive. The amount is text because senders quote it, leave it empty or write
# "n/a"; it is validated and converted after parsing.
EVENT_DOCUMENT = T.StructType([
    T.StructField("customer_id", T.StringType()),
    T.StructField("profile", T.StructType([
        T.StructField("city", T.StringType()),
        T.StructField("age", T.IntegerType()),
    ])),
    T.StructField("tags", T.ArrayType(T.StringType())),
    T.StructField("amount", T.StringType()),
    T.StructField("event_time", T.StringType()),
])

TABLES = {
    "daily_sales": DAILY_SALES,
    "web_orders": WEB_ORDERS,
    "customer_dim": CUSTOMER_DIM,
    "employees": EMPLOYEES,
    "employee_profiles": EMPLOYEE_PROFILES,
    "json_feed": JSON_FEED,
    "events": EVENTS,
    "lineitem": LINEITEM,
}
