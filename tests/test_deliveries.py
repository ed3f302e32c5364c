"""Comparing deliveries, replacing days and repairing spellings; all rows are made up."""

import os

import pytest

from tablewright.operators.bags import bag_difference
from tablewright.plans import spellings
from tablewright.sources import days, schemas

from .conftest import bag


def test_bag_difference_by_hand(spark):
    kind = "order_id long, country string, amount double"
    before = spark.createDataFrame([(1, "IN", 1.0), (1, "IN", 1.0), (2, None, 2.0), (3, "US", None), (4, "", 0.0)], kind)
    after = spark.createDataFrame([(3, "US", None), (2, None, 2.0), (1, "IN", 1.0), (4, None, 0.0), (5, "UK", 5.0)], kind)
    want = [(1, "IN", 1.0, 2, 1), (4, "", 0.0, 1, 0), (4, None, 0.0, 0, 1), (5, "UK", 5.0, 0, 1)]
    assert bag(bag_difference(before, after).collect()) == bag(want)
    assert bag(bag_difference(after, before).collect()) == bag((*r[:3], r[4], r[3]) for r in want)
    assert bag_difference(before, before.repartition(3)).count() == 0


def test_only_delivered_days_get_new_files(spark, scratch):
    def files():
        return {os.path.join(f, n): os.stat(os.path.join(f, n)).st_mtime_ns for f, _, names in os.walk(f"{scratch}/sales")
                for n in names if n.endswith(".parquet")}

    rows = [(i, f"C{i % 3}", d, i) for i, d in enumerate(["2024-01-01", "2024-01-02", "2024-01-02", "2024-01-03", None])]
    days.write_days(spark.createDataFrame(rows, schemas.DAILY_SALES), f"{scratch}/sales", "sale_date")
    before = files()
    delivery = spark.createDataFrame([(7, None, "2024-01-02", None), (7, None, "2024-01-02", None), (8, "C1", "2024-02-01", 1)], schemas.DAILY_SALES)
    want = bag([*(r for r in rows if r[2] != "2024-01-02"), *delivery.collect()])
    for _ in range(2):
        days.replace_days(delivery, f"{scratch}/sales", "sale_date")
        stored = days.read_days(spark, f"{scratch}/sales", schemas.DAILY_SALES)
        assert stored.schema == schemas.DAILY_SALES and bag(stored.collect()) == want
    after = files()
    assert {f for f in before if before[f] == after.get(f)} == {f for f in before if "2024-01-02" not in f}


def test_spellings_by_hand(spark):
    proper = {"country": {"IN": 9, "US": 5, "UK": 5}, "region": {"South": 1, "North": 1, "East": 0}}
    dirty = {("country", " IN"): "IN", ("country", "IND"): "IN", ("country", "u.s."): "US", ("country", "UX"): "UK", ("country", "X"): None,
             ("country", "I"): "IN", ("country", "??"): None, ("country", "West"): None, ("region", "Sóuth"): "South", ("region", "orth"): "North",
             ("region", "EASTT "): "East", ("region", ""): None}
    rows = [(f, s, n, True) for f, known in proper.items() for s, n in known.items()] + [(f, s, 2, False) for f, s in dirty]
    counts = spark.createDataFrame(rows, "field string, spelling string, rows long, is_proper boolean")
    assert {(r.field, r.spelling): r.proper for r in spellings.nearest_spellings(counts).collect()} == dirty


@pytest.mark.parametrize("data", ["sf", "odd"])
def test_stored_spellings(spark, data, request):
    got = {r.spelling: r.proper for r in spellings.repair_spellings(spark, request.getfixturevalue(data)).collect()}
    assert got == {"IN ": "IN", " IN": "IN", "in": "IN", "IND": "IN", "Uk": "UK", "us": "US", "u.s.": "US", "east": "East", " west": "West"}
