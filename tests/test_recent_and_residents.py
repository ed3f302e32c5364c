"""Recent totals and residents by hand; all rows are made up."""

import datetime

from tablewright.plans import customers, sales
from tablewright.sources import schemas

from .conftest import bag


def test_recent_totals_by_hand(spark):
    rows = [(1, "A", "2024-02-28", 5), (2, "A", "2024-03-05", 7), (3, "A", "2024-03-06", None), (3, "A", "2024-03-06", None),
            (4, None, "2024-03-06", 2), (5, None, "2024-03-01", 1), (6, "B", "2024-02-30", 9), (7, "B", None, 9), (8, "B", "2024-03-06", None)]
    got = sales.recent_totals(spark.createDataFrame(rows, schemas.DAILY_SALES)).collect()
    assert bag((r.sale_id, r.recent_sales, r.recent_total) for r in got) == bag(
        [(1, 1, 5), (2, 2, 12), (3, 3, 7), (3, 3, 7), (4, 2, 3), (5, 1, 1), (6, None, None), (7, None, None), (8, 1, None)])


def test_residents_by_hand(spark):
    def at(month, day, hour=0):
        return datetime.datetime(2024, month, day, hour)

    stays = [("a", "Rom", at(1, 5), at(2, 1)), ("b", "Rom", at(1, 9), at(1, 20)), ("c", "Rom", at(1, 20), None),
             ("b", "Ulm", at(1, 20), at(3, 2)), ("b", "Rom", at(3, 2), None), ("a", "Ulm", at(2, 1), None)]
    got = customers.residents(spark.createDataFrame(stays, "customer_id string, city string, valid_from timestamp, valid_to timestamp"))
    assert bag(got.collect()) == bag([("Rom", "2024-01", 3, 2), ("Rom", "2024-02", 1, 1), ("Rom", "2024-03", 2, 2),
                                      ("Ulm", "2024-01", 1, 1), ("Ulm", "2024-02", 2, 2), ("Ulm", "2024-03", 2, 2)])
    assert customers.residents(spark.createDataFrame([], "customer_id string, city string, valid_from timestamp, valid_to timestamp")).count() == 0
