"""Property tests: the skew-handling operators equal their plain forms on random tables
with NULLs, repeated rows and skewed keys."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tablewright.operators import joins, windows

from .conftest import bag

SCHEMA = "sale_id bigint, customer_id string, sale_date string, amount bigint"

# Made-up sales for the test, drawn from tiny domains so that keys collide often.
rows = st.lists(
    st.tuples(st.integers(0, 30), st.sampled_from([None, "a", "b", "hot", "hot", "hot"]),
              st.sampled_from([None, "d1", "d2"]), st.sampled_from([None, -1, 0, 5, 5])),
    min_size=1, max_size=120)

SETTINGS = settings(max_examples=12, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(data=rows, copies=st.integers(0, 40), ranges=st.sampled_from([1, 2, 5, 16]))
def test_balanced_previous_value(spark, data, copies, ranges):
    df = spark.createDataFrame(data + [data[0]] * copies, SCHEMA)
    order = [F.col("sale_date").asc_nulls_first(), F.col("sale_id").asc()]
    got = windows.previous_value_balanced(df, "customer_id", order, "amount", "p", ranges)
    want = windows.previous_value(df, "customer_id", order, "amount", "p")
    assert bag(got.collect()) == bag(want.select(*got.columns).collect())


@SETTINGS
@given(data=rows, copies=st.integers(0, 40), ranges=st.sampled_from([1, 2, 5, 16]))
def test_balanced_row_numbers(spark, data, copies, ranges):
    df = spark.createDataFrame(data + [data[-1]] * copies, SCHEMA)
    order = [F.col("amount").desc_nulls_last(), F.col("sale_id").asc()]
    got = windows.number_rows_balanced(df, ["customer_id", "sale_date"], order, "rn", ranges)
    want = windows.number_rows(df, ["customer_id", "sale_date"], order, "rn")
    assert bag(got.collect()) == bag(want.select(*got.columns).collect())


@SETTINGS
@given(data=rows, buckets=st.integers(1, 6), how=st.sampled_from(["inner", "left"]))
def test_salted_join(spark, data, buckets, how):
    sales = spark.createDataFrame(data, SCHEMA)
    dim = spark.createDataFrame([("a", "East"), ("hot", None), ("zz", "West")],
                                "customer_id string, region string")
    got = joins.salted_join(sales, dim, "customer_id", buckets, how, hot_keys=["hot"],
                            salt_by=["sale_id"])
    want = sales.join(dim, "customer_id", how)
    assert bag(got.collect()) == bag(want.collect())


def _best_per_day(data):
    """Brute force: per (customer, date), the row with the highest amount (NULL lowest),
    ties to the smallest sale id."""
    best = {}
    for row in data:
        key = (row[1], row[2])
        rank = (row[3] is not None, row[3] if row[3] is not None else 0, -row[0])
        if key not in best or rank > best[key][0]:
            best[key] = (rank, row)
    return sorted((r for _, r in best.values()), key=str)


@SETTINGS
@given(data=rows)
def test_dedup_keep_first_matches_brute_force(spark, data):
    df = spark.createDataFrame(data, SCHEMA)
    order = [F.col("amount").desc_nulls_last(), F.col("sale_id").asc()]
    got = windows.dedup_keep_first(df, ["customer_id", "sale_date"], order)
    assert got.columns == df.columns
    assert sorted(map(tuple, got.collect()), key=str) == _best_per_day(data)


@SETTINGS
@given(data=rows)
def test_keep_where_equals_filter(spark, data):
    from tablewright.operators import columns
    df = spark.createDataFrame(data, SCHEMA)
    cond = (F.col("amount") > 0) | F.col("customer_id").isNull()
    assert bag(columns.keep_where(df, cond).collect()) == bag(df.filter(cond).collect())
