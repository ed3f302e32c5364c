"""Worked examples: small inline tables with hand-derived answers."""

import pytest
from pyspark.sql import functions as F

from tablewright.operators import columns, joins, partitions, windows
from tablewright.plans import employees, events, orders, sales
from tablewright.sources import readers, schemas, writers

ORDER_SCHEMA = "order_id bigint, customer_id string, country string, amount double, order_date string"
# All rows here are made up for the tests.
ORDERS = [
    (7, "ada", "DE", 99.99, "2023-03-01"),
    (8, "bo", "FR", 100.0, "2023-03-01"),
    (9, "ada", "DE", 812.4, "2023-03-04"),
    (10, "cy", "DE", 299.5, "2023-04-11"),
    (11, "bo", "IT", 300.0, "2023-04-12"),
]
SALES = [("ada", "2023-03-01", 7), ("ada", "2023-03-09", 4), ("bo", "2023-03-02", 31), ("bo", "2023-03-02", 31),
         ("bo", "2023-05-20", 12), ("cy", "2023-03-02", 5), ("dee", "2023-06-01", 90)]
DIM = [("ada", "North"), ("bo", "South"), ("cy", "North"), ("eli", "Central")]


@pytest.fixture
def order_df(spark):
    return spark.createDataFrame(ORDERS, ORDER_SCHEMA)


@pytest.fixture
def sales_df(spark):
    rows = [(i + 1, c, d, a) for i, (c, d, a) in enumerate(SALES)]
    return spark.createDataFrame(rows, "sale_id bigint, customer_id string, sale_date string, amount bigint")


@pytest.fixture
def dim_df(spark):
    return spark.createDataFrame(DIM, "customer_id string, region string")


def test_country_orders_largest_first(order_df):
    got = orders.orders_of_country(order_df, "DE").collect()
    assert [tuple(r) for r in got] == [(9, "ada", 812.4), (10, "cy", 299.5), (7, "ada", 99.99)]


def test_order_size_bands_boundaries(order_df):
    got = {r.order_id: r.order_size for r in order_df.withColumn("order_size", orders.order_size()).collect()}
    assert got == {7: "small", 8: "medium", 9: "large", 10: "medium", 11: "large"}


def test_high_value_orders_keeps_the_minimum(order_df):
    assert sorted(r.order_id for r in orders.high_value(order_df, 300).collect()) == [9, 11]


def test_normalize_json_events(spark):
    raw = spark.createDataFrame([
        (1, None, '{"profile":{"age":61,"city":"Oslo"},"customer_id":"ada","amount":12.75,"tags":["gift"]}'),
        (2, None, '{"customer_id":"bo","profile":null,"amount":"","tags":["late","late"]}'),
        (3, None, '{"customer_id":"cy","profile":{"city":"Turku"}}'),
    ], "feed_id bigint, received_at timestamp, raw_json string")
    got = {r.customer_id: r for r in events.normalize(raw).collect()}
    assert set(got) == {"ada", "cy"}
    assert (got["ada"].city, got["ada"].age, got["ada"].amount, got["ada"].tags) == ("Oslo", 61, 12.75, ["gift"])
    assert (got["cy"].city, got["cy"].age, got["cy"].amount, got["cy"].tags) == ("Turku", None, 0.0, None)


def test_clean_employees(spark):
    staff = spark.createDataFrame([(4, "Ines", None, "Legal"), (5, None, 10.0, "Legal"), (6, "Olu", 0.005, None)],
                                  schemas.EMPLOYEES)
    assert [tuple(r) for r in employees.clean(staff).orderBy("id").collect()] == [
        (4, "Ines", 0.0, "Legal"), (6, "Olu", 0.005, None)]


def test_nested_people(spark):
    people = spark.createDataFrame([(4, {"city": "Graz", "pin": "08010"}, ["welding"]), (5, None, []),
                                    (6, {"city": None, "pin": "N5 5LL"}, ["law", "law", "chess"])], schemas.EMPLOYEE_PROFILES)
    assert {tuple(r) for r in employees.addresses(people).collect()} == {
        (4, "Graz", "08010"), (5, None, None), (6, None, "N5 5LL")}
    assert employees.skills(people).count() == 4


def test_region_totals(sales_df, dim_df):
    got = {r.region: r.total_sales for r in sales.region_totals(sales_df, dim_df).collect()}
    assert got == {"North": 16, "South": 74, None: 90}


def test_customers_with_and_without_sales(sales_df, dim_df):
    assert sales.customers_with_sales_from(dim_df, sales_df).count() == 7
    assert [tuple(r) for r in joins.anti_join(dim_df, sales_df, "customer_id").collect()] == [("eli", "Central")]


def test_previous_amount_and_change(sales_df):
    got = {r.sale_id: (r.previous_amount, r.day_over_day_change) for r in sales.sale_changes_from(sales_df).collect()}
    assert got == {1: (None, None), 2: (7, -3), 3: (None, None), 4: (31, 0), 5: (31, -19), 6: (None, None), 7: (None, None)}


def test_dedup_customer_date(sales_df):
    kept = sales.keep_best_daily_sale(sales_df)
    assert sorted(r.sale_id for r in kept.collect()) == [1, 2, 3, 5, 6, 7]


@pytest.mark.parametrize("mode,expected", [("append", [1, 2, 3, 4]), ("overwrite", [3, 4]),
                                           ("ignore", [1, 2])])
def test_save_modes(spark, scratch, mode, expected):
    path = f"{scratch}/people"
    old = spark.createDataFrame([(1, "Ines"), (2, "Olu")], "id bigint, name string")
    new = spark.createDataFrame([(3, "Pia"), (4, "Raj")], "id bigint, name string")
    writers.write_parquet(old, path)
    writers.write_parquet(new, path, mode)
    assert sorted(r.id for r in spark.read.parquet(path).collect()) == expected


def test_error_mode_raises_and_keeps_rows(spark, scratch):
    path = f"{scratch}/people"
    old = spark.createDataFrame([(1, "Ines"), (2, "Olu")], "id bigint, name string")
    writers.write_csv(old, path)
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        writers.write_csv(old.withColumn("id", F.col("id") + 2), path, "error")
    assert sorted(r.id for r in readers.read_csv(spark, path, "id bigint, name string").collect()) == [1, 2]


def test_repartition_and_merge(spark):
    wide = partitions.repartition_table(readers.range_table(spark, 5, 905), 6)
    assert wide.rdd.getNumPartitions() == 6
    assert partitions.coalesce_partitions(wide, 4).rdd.getNumPartitions() == 4
    assert partitions.coalesce_partitions(wide, 9).rdd.getNumPartitions() == 6


def test_column_helpers_reject_unknown_names(order_df):
    with pytest.raises(ValueError):
        columns.rename(order_df, {"nope": "x"})
    with pytest.raises(ValueError):
        columns.drop_columns(order_df, "nope")
    assert columns.filter_equals(order_df, "country", "DE").count() == 3
    assert windows.number_rows(order_df, "country", [F.col("amount").desc()], "rn").filter("rn = 1").count() == 3


def test_command_line_runner_writes_a_job(spark, sf, scratch):
    from tablewright.__main__ import main, resolve
    assert resolve("plans.sales.sales_by_region") is sales.sales_by_region
    main(["plans.sales.sales_by_region", sf, "--output", f"{scratch}/out"])
    written = {r.region: r.total_sales for r in spark.read.parquet(f"{scratch}/out").collect()}
    assert written == {r.region: r.total_sales for r in sales.sales_by_region(spark, sf).collect()}
    with pytest.raises(SystemExit):
        resolve("sales_by_region")


def test_customers_with_sales_keeps_null_key_lookup_rows(spark, sales_df):
    dim = spark.createDataFrame(DIM + [(None, "South")], "customer_id string, region string")
    got = sales.customers_with_sales_from(dim, sales_df)
    want = dim.join(sales_df, "customer_id", "left").select(*got.columns)
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, want.collect()), key=str)
    assert got.count() == 8
