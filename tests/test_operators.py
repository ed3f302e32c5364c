"""Edge cases of the operators and functions, and equivalence of the skew-aware forms
with their plain counterparts or a brute-force answer."""

import collections
import os
import random

import pytest
from pyspark.sql import functions as F

from tablewright.functions import json, scalars
from tablewright.operators import aggregates, joins, partitions, sketches, windows
from tablewright.plans import events
from tablewright.sources import readers, schemas, versions, writers

from .conftest import bag

SALE_SCHEMA = "sale_id bigint, customer_id string, sale_date string, amount bigint"


def _skewed_sales(spark, n=3000, seed=7):
    """Made-up sales for the test: one hot customer with a third of the rows, many
    ordinary customers, NULL customers, dates and amounts, and re-delivered copies."""
    rng = random.Random(seed)
    customers = [None, "a", "b", "c", "d", "e"] + [f"k{i:03d}" for i in range(200)]
    rows = []
    for i in range(n):
        cust = "HOT" if i % 3 == 0 else rng.choice(customers)
        date = rng.choice([None, "2024-01-01", "2024-01-02", "2024-01-03"])
        amount = rng.choice([None, 0, -5, 10, 20, 20, 30])
        rows.append((i, cust, date, amount))
    rows += rows[:40]
    return spark.createDataFrame(rows, SALE_SCHEMA)


def test_band_boundaries(spark):
    df = spark.createDataFrame([(99.99,), (100.0,), (299.99,), (300.0,), (-1.0,), (None,)], "amount double")
    got = [r.b for r in df.select(scalars.band("amount", scalars.ORDER_SIZE_BOUNDS, "large").alias("b")).collect()]
    assert got == ["small", "medium", "medium", "large", "small", "large"]


def test_iso_date_and_country_checks(spark):
    dates = ["2024-02-29", "2023-02-29", "2023-02-30", "2024-13-01", "2024/01/05", "05-01-2024", "", "2024-1-05",
             "2024-01-05\n"]
    df = spark.createDataFrame([(d,) for d in dates], "d string")
    assert [r.ok for r in df.select(scalars.is_iso_date("d").alias("ok")).collect()] == [
        True, False, False, False, False, False, False, False, False]
    codes = spark.createDataFrame([("IN",), ("in",), (" IN",), ("IND",), ("u.s.",), ("IN\n",)], "c string")
    assert [r.ok for r in codes.select(scalars.is_country_code("c").alias("ok")).collect()] == [
        True, False, False, False, False, False]
    times = spark.createDataFrame([("2024-01-05T10:00:00Z",), ("2024-01-05T10:00:00+05:30",), ("",)], "t string")
    assert [r.ok for r in times.select(scalars.utc_timestamp("t").isNotNull().alias("ok")).collect()] == [True, False, False]


def test_json_checks(spark):
    # Made-up documents for the test, most of them deliberately broken.
    docs = ['{"a":1}', ' {"a":1} ', '{"a":', '{"a":1', '[1,2]', '', '{"a":1} x', None, '"text"',
            '{"a":1} {"b":2}', '{"a":1}{"b":2}', '{"a":1} x}', "{'a':1}", '{"a":NaN}',
            '{"s":"} {"}', '{}', '{"a":1}]', '{"a":1}] junk', '{"a":1}, "b":2']
    df = spark.createDataFrame([(d,) for d in docs], "d string")
    got = [r.ok for r in df.select(json.is_json_object("d").alias("ok")).collect()]
    assert got == [True, True, False, False, False, False, False, None, False,
                   False, False, False, False, False, True, True, False, False, False]
    shape = schemas.EVENT_DOCUMENT
    tricky = docs + ["{'customer_id':'x'}", '{"amount":NaN}', '{"profile":{"age":"3"}}']
    df = spark.createDataFrame([(d,) for d in tricky], "d string")
    both = df.select(json.is_json_object("d").alias("plain"),
                     json.is_json_object("d", json.parse_json("d", shape)).alias("after_parse"))
    assert all(r.plain == r.after_parse for r in both.collect())
    nums = ["1", "-2.50", "+3e5", "1.5E-2", "", "n/a", "1.", ".5", "1,5", " 1", "100\n"]
    df = spark.createDataFrame([(n,) for n in nums], "n string")
    assert [r.ok for r in df.select(json.is_decimal_text("n").alias("ok")).collect()] == [
        True, True, True, True, False, False, False, False, False, False, False]


def test_parse_keeps_good_fields_of_mistyped_documents(spark):
    # Made-up event documents for the test.
    feed = spark.createDataFrame([
        (1, None, '{"customer_id":"x","profile":{"city":"Pune","age":"30"},"amount":12.50}'),
        (2, None, '{"customer_id":"y","profile":{"city":"Pu'),
        (3, None, '{"customer_id":"z","amount":"n/a","tags":["a","a"]}'),
        (4, None, None),
        (5, None, '{"Customer_ID":"w","amount":""}'),
    ], schemas.JSON_FEED)
    parsed = {r.feed_id: r for r in events.parse_feed(feed).collect()}
    assert (parsed[1].customer_id, parsed[1].city, parsed[1].age) == ("x", "Pune", None)
    assert parsed[1].amount_text == "12.5" and parsed[1].amount_ok
    assert parsed[2].customer_id is None and parsed[2].well_formed is False
    assert parsed[3].amount_ok is False and parsed[3].tags == ["a", "a"]
    assert parsed[4].well_formed is None and parsed[4].amount_ok
    assert parsed[5].customer_id is None and parsed[5].amount_ok is False
    status = dict(map(tuple, events.parse_status(feed).collect()))
    assert status == {1: "ok", 2: "malformed", 3: "bad_amount", 4: "null_document", 5: "bad_amount"}
    assert sorted(r.feed_id for r in events.normalize(feed).collect()) == [1, 2, 4]
    assert sorted(r.feed_id for r in events.quarantined(feed).collect()) == [3, 5]


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("buckets", [1, 3, 8])
def test_salted_join_equals_plain_join(spark, how, buckets):
    sales = _skewed_sales(spark)
    dim = spark.createDataFrame([("HOT", "East"), ("a", None), ("b", "West"), ("zz", "North")],
                                "customer_id string, region string")
    hot = joins.frequent_keys(sales, "customer_id", 0.2)
    assert "HOT" in hot and len(hot) <= 5
    salted = joins.salted_join(sales, dim, "customer_id", buckets, how, hot_keys=hot, salt_by=["sale_id"])
    plain = sales.join(dim, "customer_id", how)
    assert salted.columns == plain.columns
    assert bag(salted.collect()) == bag(plain.collect())
    every = joins.salted_join(sales, dim, "customer_id", buckets, how)
    assert bag(every.collect()) == bag(plain.collect())


def test_salted_join_rejects_outer(spark):
    df = spark.createDataFrame([("a", 1)], "k string, v int")
    with pytest.raises(ValueError):
        joins.salted_join(df, df, "k", how="full")


# Made-up shapes for the test: one key for everything, nothing but copies, two rows,
# NULL keys and values, and a hot key with a mass of copies.
SHAPES = {
    "one_key": [(i, "X", "d", i % 3) for i in range(2000)],
    "all_copies": [(1, "X", "d", 5)] * 2000,
    "tiny": [(1, None, None, None), (2, None, None, 3)],
    "empty": [],
    "nulls": [(i, None if i % 3 else "a", None if i % 5 else "d", None if i % 7 == 0 else i % 4)
              for i in range(1500)],
}


@pytest.mark.parametrize("shape", sorted(SHAPES))
@pytest.mark.parametrize("ranges", [1, 3, 64])
def test_balanced_windows_equal_plain_windows(spark, shape, ranges):
    df = spark.createDataFrame(SHAPES[shape], SALE_SCHEMA)
    by_date = [F.col("sale_date").asc_nulls_first(), F.col("sale_id").asc()]
    got = windows.previous_value_balanced(df, "customer_id", by_date, "amount", "p", ranges)
    want = windows.previous_value(df, "customer_id", by_date, "amount", "p")
    assert bag(got.collect()) == bag(want.select(*got.columns).collect())
    by_amount = [F.col("amount").desc_nulls_last(), F.col("sale_id").asc()]
    got = windows.number_rows_balanced(df, ["customer_id", "sale_date"], by_amount, "rn", ranges)
    want = windows.number_rows(df, ["customer_id", "sale_date"], by_amount, "rn")
    assert bag(got.collect()) == bag(want.select(*got.columns).collect())


def test_balanced_windows_on_a_hot_key(spark):
    sales = _skewed_sales(spark)
    by_date = [F.col("sale_date").asc_nulls_first(), F.col("sale_id").asc()]
    got = windows.previous_value_balanced(sales, "customer_id", by_date, "amount", "p")
    want = windows.previous_value(sales, "customer_id", by_date, "amount", "p")
    assert bag(got.collect()) == bag(want.select(*got.columns).collect())
    by_amount = [F.col("amount").desc_nulls_last(), F.col("sale_id").asc()]
    got = windows.number_rows_balanced(sales, ["customer_id", "sale_date"], by_amount, "rn")
    want = windows.number_rows(sales, ["customer_id", "sale_date"], by_amount, "rn")
    assert bag(got.collect()) == bag(want.select(*got.columns).collect())


def test_dedup_keep_first_is_idempotent(spark):
    sales = _skewed_sales(spark)
    order = [F.col("amount").desc_nulls_last(), F.col("sale_id")]
    once = windows.dedup_keep_first(sales, ["customer_id", "sale_date"], order)
    twice = windows.dedup_keep_first(once, ["customer_id", "sale_date"], order)
    assert bag(once.collect()) == bag(twice.collect())
    assert once.count() == sales.select("customer_id", "sale_date").distinct().count()


def test_key_skew_profile_flags_only_the_hot_key(spark):
    sales = _skewed_sales(spark)
    prof = {r.customer_id: r for r in aggregates.key_skew_profile(sales, "customer_id").collect()}
    assert [k for k, r in prof.items() if r.is_hot] == ["HOT"]
    assert sum(r.rows for r in prof.values()) == sales.count()
    assert abs(sum(r.share for r in prof.values()) - 1.0) < 1e-9


def test_heavy_hitters_match_brute_force(spark):
    sales = _skewed_sales(spark)
    rows = [r.customer_id for r in sales.collect()]
    counts = collections.Counter(c for c in rows if c is not None)
    want = {k: v for k, v in counts.items() if v >= 0.05 * len(rows)}
    got = {r.customer_id: r.est_rows for r in sketches.heavy_hitters(sales, "customer_id", 0.05).collect()}
    assert got == want


def test_quantiles_are_values_near_their_rank(spark):
    rng = random.Random(3)
    values = [float(rng.randint(-50, 5000)) for _ in range(5000)] + [None] * 50
    df = spark.createDataFrame([(v,) for v in values], "amount double")
    got = sketches.quantiles(df, "amount", [0.25, 0.5, 0.99]).collect()
    data = sorted(v for v in values if v is not None)
    n = len(data)
    for r in got:
        assert r.amount in data
        lo, hi = data.index(r.amount) + 1, n - data[::-1].index(r.amount)
        target = r.probability * n
        assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_partition_profiles(spark):
    df = spark.range(0, 10_000)
    prof = partitions.partition_profile(partitions.repartition_table(df, 8)).collect()
    assert len(prof) == 8 and sum(r.rows for r in prof) == 10_000
    assert all(abs(r.rows - 1250) <= 125 for r in prof)
    merged = partitions.partition_profile(
        partitions.coalesce_partitions(partitions.repartition_table(df, 8), 2)).collect()
    assert len(merged) <= 2 and sum(r.rows for r in merged) == 10_000


def test_csv_round_trip_keeps_text(spark, scratch):
    # Made-up employee rows for the test, chosen to break naive CSV handling.
    rows = [(1, "  padded  ", 1.5, "a,b"), (2, "", None, 'say "hi"'), (3, None, 0.0, "multi\nline"),
            (4, "Zoë Ångström", 2.25, None), (5, "x" * 500, -1.0, "\\t"), (6, "\\N", 1.0, "\\n\\b\r\n\\"),
            (7, "\\\\N", 1.0, '"\\')]
    df = spark.createDataFrame(rows, schemas.EMPLOYEES)
    writers.write_csv(df, f"{scratch}/csv")
    back = readers.read_csv(spark, f"{scratch}/csv", schemas.EMPLOYEES)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(rows, key=str)


def test_large_csv_files_are_split(spark, scratch):
    writers.write_csv(spark.range(0, 50_000, 1, 1).select("id", F.lit("a\nb").alias("name")), f"{scratch}/csv")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "100000")
    try:
        back = readers.read_csv(spark, f"{scratch}/csv", "id bigint, name string")
        assert back.rdd.getNumPartitions() > 3
        assert back.distinct().count() == 50_000 and back.where("name = 'a\nb'").count() == 50_000
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_csv_files_of_other_programs(spark, scratch):
    with open(f"{scratch}/other.csv", "w") as file:
        file.write('id,name\n1,"two\nlines"\n2,C:\\new\n')
    back = readers.read_csv(spark, f"{scratch}/other.csv", "id bigint, name string", escaped=False, multiLine="true")
    assert sorted(map(tuple, back.collect())) == [(1, "two\nlines"), (2, "C:\\new")]


def test_merge_replaces_adds_and_keeps(spark, scratch):
    shape = "id bigint, name string"
    versions.write_version(spark.createDataFrame([(1, "old"), (2, "old"), (3, None)], shape), f"{scratch}/t")
    batch = spark.createDataFrame([(2, None), (2, None), (4, "new")], shape)
    for _ in range(2):
        merged = versions.merge_batch(batch, f"{scratch}/t", "id")
        assert sorted(map(tuple, merged.collect())) == [(1, "old"), (2, None), (3, None), (4, "new")]
    os.makedirs(f"{scratch}/t/version=9")  # left by a write that did not finish
    assert versions.read_version(spark, f"{scratch}/t").count() == 4
    assert versions.merge_batch(batch, f"{scratch}/t", "id").count() == 4


def test_append_refuses_another_schema(spark, scratch):
    df = spark.createDataFrame([(1, "a")], "id bigint, name string")
    writers.write_parquet(df, f"{scratch}/p")
    with pytest.raises(writers.SchemaMismatchError):
        writers.write_parquet(df.withColumn("id", F.col("id").cast("int")), f"{scratch}/p", "append")
    writers.write_csv(df, f"{scratch}/c")
    with pytest.raises(writers.SchemaMismatchError):
        writers.write_csv(df.select("name", "id"), f"{scratch}/c", "append")
    assert spark.read.parquet(f"{scratch}/p").count() == 1


@pytest.mark.parametrize("fmt", ["parquet", "csv"])
@pytest.mark.parametrize("form", ["plain", "relative", "space", "persisted", "scheme", "part"])
def test_self_overwrite_refused_without_loss(spark, scratch, fmt, form):
    path = f"{scratch}/a table" if form == "space" else f"{scratch}/table"
    write = writers.write_parquet if fmt == "parquet" else writers.write_csv
    write(spark.createDataFrame([(1, "a"), (2, "b")], "id bigint, name string"), f"{path}/part=1" if form == "part" else path)
    same = spark.read.option("header", "true").format(fmt).load(path)
    if form == "persisted":
        same = same.persist()
        same.count()
    target = {"relative": os.path.relpath(path), "scheme": f"file://{path}", "part": f"{path}/part=1"}.get(form, path)
    with pytest.raises(writers.SelfOverwriteError):
        write(same.filter("id = 1"), target, "overwrite")
    assert spark.read.option("header", "true").format(fmt).load(path).count() == 2


def test_json_reader_needs_multiline_for_arrays(spark, scratch):
    with open(f"{scratch}/arr.json", "w") as fh:
        fh.write('[\n {"id": 1,\n  "name": "a"},\n {"id": 2, "salary": null}\n]\n')
    back = readers.read_json(spark, f"{scratch}/arr.json", schemas.EMPLOYEES, multiline=True)
    assert sorted(map(tuple, back.collect())) == [(1, "a", None, None), (2, None, None, None)]


def test_large_cluster_conf_bounds_shuffle_partitions():
    from tablewright.session import large_cluster_conf
    big = large_cluster_conf(100 * 1024 ** 4, executor_cores=8, executors=1000)
    assert big["spark.sql.shuffle.partitions"] == "100000"
    small = large_cluster_conf(10 * 1024 ** 3, executor_cores=8, executors=4)
    assert small["spark.sql.shuffle.partitions"] == "96"
    assert int(big["spark.sql.files.maxPartitionBytes"]) == 256 * 1024 ** 2


def test_keep_where_drops_rows_once(spark):
    from tablewright.operators import columns
    df = spark.createDataFrame([(1, True), (2, False), (3, None)], "id int, ok boolean")
    kept = columns.keep_where(df, F.col("ok"))
    assert kept.columns == ["id", "ok"] and [r.id for r in kept.collect()] == [1]


def test_projection_helpers(spark):
    from tablewright.operators import columns, ordering
    df = spark.createDataFrame([(1, "a", None), (2, None, 2.5), (3, "c", float("nan"))],
                               "id int, name string, v double")
    assert columns.project(df, "id", label="name").columns == ["id", "label"]
    assert columns.derive(df, twice=F.col("id") * 2).columns == ["id", "name", "v", "twice"]
    filled = {r.id: r.v for r in columns.fill_nulls(df, {"v": 0.0}).collect()}
    assert filled[1] == 0.0 and filled[2] == 2.5 and filled[3] != filled[3]
    assert [r.id for r in columns.drop_null_rows(df, ["name"]).collect()] == [1, 3]
    assert [r.id for r in ordering.sort_desc(df, "v", [F.col("id")]).collect()] == [3, 2, 1]
    assert [r.id for r in ordering.first_rows(df, [F.col("id").desc()], 2).collect()] == [3, 2]


def test_grouped_sum_exact_decimal(spark):
    df = spark.createDataFrame([("x", 0.1)] * 10 + [("y", None)], "k string, v double")
    got = {r.k: r.total for r in aggregates.grouped_sum(df, "k", "v", "total", scale=2).collect()}
    assert got == {"x": 1.0, "y": None}


def test_sort_spreads_copies_over_ranges(spark):
    from tablewright.operators import ordering
    # Made-up rows for the test: a third of them are copies of one row.
    rows = [(7, 100.0)] * 3000 + [(i, float(i % 500)) for i in range(6000)]
    df = spark.createDataFrame(rows, "id long, amount double").repartition(4)
    out = ordering.sort_desc(df, "amount", [F.col("id")])
    got = [(r.id, r.amount) for r in out.collect()]
    assert got == sorted(rows, key=lambda r: (-r[1], r[0]))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        sizes = [r.rows for r in
                 ordering.sort_desc(df, "amount", [F.col("id")])
                 .groupBy(F.spark_partition_id().alias("p")).agg(F.count(F.lit(1)).alias("rows"))
                 .collect()]
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert max(sizes) < 3000


def test_normalize_writes_events_and_quarantine(spark, scratch, odd):
    from tablewright.sources import tables
    feed = tables.json_feed(spark, odd)
    events.write_sorted_out(feed, f"{scratch}/events")
    written = events.read_events(spark, f"{scratch}/events")
    assert bag(written.collect()) == bag(events.normalize(feed).collect())
    quarantine = events.read_quarantine(spark, f"{scratch}/events")
    assert quarantine.columns == ["feed_id", "raw_json"]
    assert bag(quarantine.collect()) == bag(events.quarantined(feed).collect())
    assert written.count() + quarantine.count() == feed.count()


def test_validated_orders_split_into_clean_and_quarantine(spark, scratch, odd):
    from tablewright.plans import orders
    from tablewright.sources import tables
    web = tables.web_orders(spark, odd)
    orders.load_validated_orders(web, f"{scratch}/orders")
    clean = spark.read.parquet(f"{scratch}/orders/outcome=clean")
    rejected = spark.read.parquet(f"{scratch}/orders/outcome=rejected")
    assert clean.where("reject_reason IS NOT NULL").count() == 0
    assert rejected.filter("reject_reason IS NULL").count() == 0
    assert clean.count() + rejected.count() == web.count()
    assert clean.filter("customer_id IS NULL OR amount IS NULL").count() == 0


def test_totals_through_lookup(spark):
    # Made-up facts for the test: a hot key, an unknown key, a NULL key, NULL amounts.
    facts = spark.createDataFrame(
        [("hot", 5), ("hot", 7), ("hot", None), ("a", 1), ("zz", 2), (None, 3), ("b", None)],
        "customer_id string, amount int")
    dim = spark.createDataFrame([("hot", "East"), ("a", "East"), ("b", "West"), ("c", None)],
                                "customer_id string, region string")
    got = {r.region: (r.n, r.total) for r in aggregates.totals_through_lookup(
        facts, dim, "customer_id", "region", "n", F.col("amount"), "total").collect()}
    assert got == {"East": (4, 13), "West": (1, None), None: (2, 5)}


@pytest.mark.parametrize("reuse", ["true", "false"])
@pytest.mark.parametrize("ranges", [1, 7, 40])
def test_balanced_windows_without_exchange_reuse(spark, reuse, ranges):
    sales = _skewed_sales(spark)
    order = [F.col("sale_date").asc_nulls_first(), F.col("sale_id").asc()]
    spark.conf.set("spark.sql.exchange.reuse", reuse)
    try:
        got = windows.previous_value_balanced(sales, "customer_id", order, "amount", "before", ranges)
        want = windows.previous_value(sales, "customer_id", order, "amount", "before")
        assert bag(got.collect()) == bag(want.select(*got.columns).collect())
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")


def test_shares_below_the_sketch_are_refused(spark):
    with pytest.raises(ValueError):
        sketches.heavy_hitters(spark.range(5), "id", 1e-4)
