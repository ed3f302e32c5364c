"""Frequent item sets and the erasure of customers; all rows are made up."""

import itertools
import random
import re

import pytest
from pyspark.sql import functions as F

from tablewright.operators.item_sets import frequent_sets
from tablewright.plans import erasure
from tablewright.session import table_path

from .conftest import bag


@pytest.mark.parametrize("min_groups", [1, 2, 4])
def test_sets_against_all_subsets(spark, min_groups):
    rng = random.Random(min_groups)
    baskets = {b: rng.sample(range(9), rng.randint(0, 6)) for b in range(25)}
    rows = [(b, i) for b, items in baskets.items() for i in [*items, *items[:2], None]] + [(None, 1), (None, 2)]
    counts = {}
    for items in baskets.values():
        for size in range(2, len(items) + 1):
            for s in itertools.combinations(sorted(items), size):
                counts[s] = counts.get(s, 0) + 1
    got = frequent_sets(spark.createDataFrame(rows, "basket long, item long"), "basket", "item", min_groups).collect()
    assert bag(got) == bag((s, n) for s, n in counts.items() if n >= min_groups)


def test_no_common_sets(spark):
    rows = spark.createDataFrame([(1, 1), (2, 1), (2, 2)], "basket long, item long")
    assert frequent_sets(rows, "basket", "item", 2).count() == 0
    assert frequent_sets(rows.limit(0), "basket", "item", 2).count() == 0


def test_erasure_by_hand(spark, scratch):
    texts = {'{"customer_id": "C7"}': True, '{"customer_id": "C77"}': False, "{broken C7": True, "xC7 C7x éC7 C7é": False,
             "C-12 and c7": False, "a C-1.5(b)": True, "C 1": False, "friend:C7,C7": True, r"q\Eq 1": True, "q q 1": False, "": False, None: False}
    tables = {
        "customer_dim": ([("C7", "East"), ("C77", None), ("C-1", "West")], "customer_id string, region string"),
        "daily_sales": ([(1, "C7"), (1, "C7"), (2, "C77"), (2, "C77"), (3, None), (4, "c7")], "sale_id long, customer_id string"),
        "web_orders": ([], "order_id long, customer_id string"),
        "json_feed": ([(i, t) for i, t in enumerate([*texts, *texts])], "feed_id long, raw_json string"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(table_path(f"{scratch}/stored", name))
    requested = spark.createDataFrame([("C7",), ("C7",), (None,), ("C-1",), (r"q\Eq 1",)], "customer_id string")
    report = erasure.erase_customers(spark, f"{scratch}/stored", requested, f"{scratch}/kept")
    gone = 2 * sum(texts.values())
    assert bag(report.collect()) == bag([("customer_dim", 2, 1), ("daily_sales", 2, 4), ("web_orders", 0, 0), ("json_feed", gone, 2 * len(texts) - gone)])
    assert bag(spark.read.parquet(table_path(f"{scratch}/kept", "daily_sales")).collect()) == bag(tables["daily_sales"][0][2:])
    feed = spark.read.parquet(table_path(f"{scratch}/kept", "json_feed"))
    assert bag(feed.collect()) == bag((i, t) for i, t in tables["json_feed"][0] if not texts[t])
    again = erasure.erase_customers(spark, f"{scratch}/kept", requested, f"{scratch}/again")
    assert {r.removed_rows for r in again.collect()} == {0}


def test_words_that_fill_the_feed(spark):
    """Only those that end a requested id are joined with the ids."""
    texts = [f'{{"customer_id": "C{i % 10}", "friend": "{"C-7" if i % 2 else "C-8"}"}}' for i in range(100)]
    feed = spark.createDataFrame(list(enumerate([*texts, None])), "feed_id long, raw_json string")
    requested = spark.createDataFrame([("C-7",), ("C2",), ("C-customer",)], "customer_id string")
    kept = erasure.without_mentions(feed, requested)
    assert {r.feed_id for r in kept.collect()} == {i for i in range(101) if i == 100 or i % 10 in (0, 4, 6, 8)}
    left_out = re.search(r"NOT word#\d+ IN.*? AND", kept._jdf.queryExecution().optimizedPlan().toString())[0]
    assert {"friend", "id", "C", "8", "C1"} <= set(re.findall(r"\w+", left_out))
    assert not {"7", "customer", "C2"} & set(re.findall(r"\w+", left_out))


def test_rows_of_a_very_common_customer_are_split(spark, scratch):
    for name in erasure.KEYED_TABLES:
        rows = spark.range(200_000 if name == "daily_sales" else 10)
        (rows.select("id", F.when(F.col("id") % 2 == 0, "C1").otherwise(F.concat(F.lit("C"), "id")).alias("customer_id"))
         .write.parquet(table_path(scratch, name)))
    spark.createDataFrame([], "feed_id long, raw_json string").write.parquet(table_path(scratch, "json_feed"))
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
                "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "50k"}
    before = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        requested = spark.createDataFrame([("C3",)], "customer_id string")
        report = erasure.erase_customers(spark, scratch, requested, f"{scratch}/kept")
        assert ("daily_sales", 1, 199_999) in bag(report.collect())
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    rows = spark.read.parquet(table_path(f"{scratch}/kept", "daily_sales")).where("customer_id = 'C1'")
    assert rows.select(F.input_file_name()).distinct().count() > 1
