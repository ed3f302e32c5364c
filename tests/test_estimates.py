"""Jobs without one exact answer, checked against brute force on the tables."""

import pytest

from tablewright.plans import estimates, skew

from .conftest import duck


@pytest.mark.parametrize("data", ["sf", "odd"])
def test_hot_customers_match_exact_counts(spark, data, request):
    base = request.getfixturevalue(data)
    con = duck(base)
    n = con.execute("SELECT COUNT(*) FROM daily_sales").fetchone()[0]
    counts = dict(con.execute("SELECT customer_id, COUNT(*) FROM daily_sales "
                              "WHERE customer_id IS NOT NULL GROUP BY 1").fetchall())
    got = {r.customer_id: r.est_rows for r in estimates.approx_hot_customers(spark, base).collect()}
    assert {k for k, c in counts.items() if c >= 0.05 * n} <= set(got)
    assert all(counts[k] >= 0.04 * n and abs(got[k] - counts[k]) <= 0.01 * n for k in got)
    assert "C0000000007" in got


@pytest.mark.parametrize("data", ["sf", "odd"])
def test_distinct_customers_within_tolerance(spark, data, request):
    base = request.getfixturevalue(data)
    exact = dict(duck(base).execute(
        "SELECT d.region, COUNT(DISTINCT s.customer_id) FROM daily_sales s "
        "LEFT JOIN customer_dim d ON s.customer_id = d.customer_id GROUP BY 1").fetchall())
    got = {r.region: r.distinct_customers
           for r in estimates.approx_distinct_customers_by_region(spark, base).collect()}
    assert set(got) == set(exact)
    for region, count in exact.items():
        assert got[region] == count if count < 20 else abs(got[region] - count) <= 0.05 * count


@pytest.mark.parametrize("data", ["sf", "odd"])
def test_amount_quantiles_near_their_rank(spark, data, request):
    base = request.getfixturevalue(data)
    amounts = sorted(a for (a,) in duck(base).execute(
        "SELECT amount FROM web_orders WHERE amount IS NOT NULL").fetchall())
    n = len(amounts)
    got = estimates.approx_order_amount_quantiles(spark, base).collect()
    assert [r.probability for r in got] == [0.25, 0.5, 0.75, 0.9, 0.99]
    for r in got:
        lo = next(i for i, a in enumerate(amounts) if a == r.amount) + 1
        hi = n - next(i for i, a in enumerate(reversed(amounts)) if a == r.amount)
        assert lo - 0.01 * n <= r.probability * n <= hi + 0.01 * n


def test_partition_profiles_of_the_sales(spark, sf):
    total = duck(sf).execute("SELECT COUNT(*) FROM daily_sales").fetchone()[0]
    spread = skew.repartition_sales(spark, sf).collect()
    assert len(spread) == 8 and sum(r.rows for r in spread) == total
    assert all(abs(r.rows - total / 8) <= 0.1 * total / 8 for r in spread)
    merged = skew.coalesce_sales(spark, sf).collect()
    assert 1 <= len(merged) <= 2 and sum(r.rows for r in merged) == total


def test_watermarked_windows_are_final_and_bounded(spark, odd):
    from tablewright.streaming import events as stream_events
    closed = [tuple(r) for r in stream_events.stream_watermarked_city_windows(spark, odd).collect()]
    every = {(r.city, r.window_start): r.events
             for r in stream_events.stream_event_city_windows(spark, odd).collect()}
    keys = [(c, start) for c, start, *_ in closed]
    assert len(keys) == len(set(keys))
    assert closed and all(every[(c, start)] >= n for c, start, _, n, _ in closed)
    assert all((end - start).total_seconds() == 3600 for _, start, end, _, _ in closed)


def test_weekly_buyers_stay_close_to_exact_counts(spark, sf, odd, scratch):
    for base in (sf, odd, sf.replace("sf0.01", "sf0.1")):
        exact = dict(duck(base).execute("""
            SELECT date_trunc('week', d)::DATE, count(DISTINCT customer_id) FROM (SELECT customer_id, CASE WHEN
            regexp_full_match(sale_date, '\\d{4}-\\d{2}-\\d{2}') THEN try_cast(sale_date AS DATE) END AS d FROM daily_sales)
            WHERE d IS NOT NULL AND customer_id IS NOT NULL GROUP BY 1""").fetchall())
        got = {r.week_start: r.customers for r in estimates.weekly_buyers(spark, base).collect()}
        assert set(got) == set(exact)
        assert all(abs(got[w] - n) <= (0.05 * n if n >= 20 else 0) for w, n in exact.items())


def test_daily_buyers_can_be_added_to(spark, scratch):
    """The sales are made up."""
    for rows in ([("A", "2024-01-01"), ("B", "2024-01-01"), (None, "2024-01-02")], [("A", "2024-01-07"), ("A", "2024-01-01"), ("A", "2024-01-08")]):
        estimates.save_daily_buyers(spark.createDataFrame(rows, "customer_id string, sale_date string"), f"{scratch}/daily")
    got = estimates.buyers_by_week(spark.read.parquet(f"{scratch}/daily")).collect()
    assert sorted((str(r.week_start), r.customers) for r in got) == [("2024-01-01", 2), ("2024-01-08", 1)]
