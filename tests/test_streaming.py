"""Stream jobs stopped and restarted between input files end with exactly the batch answer."""

import datetime as dt
import os

import pytest
import pyarrow as pa
import pyarrow.parquet as pq

from tablewright.plans import events as batch_events
from tablewright.plans import sales as batch_sales
from tablewright.sources import schemas
from tablewright.streaming import events as stream_events
from tablewright.streaming import feeds
from tablewright.streaming import sales as stream_sales

from .conftest import bag

UTC = dt.timezone.utc


def _doc(cust, city, amount, event_time, tags=None):
    tag_text = "" if tags is None else ',"tags":[' + ",".join(f'"{t}"' for t in tags) + "]"
    return (f'{{"customer_id":"{cust}","profile":{{"city":"{city}","age":30}}{tag_text},'
            f'"amount":{amount},"event_time":"{event_time}"}}')


# Made-up feed documents for the test: re-sent copies, a late event, a broken document,
# a non-numeric amount and a NULL document.
FIRST = [
    (1, dt.datetime(2024, 3, 1, 10, 6, tzinfo=UTC), _doc("c1", "Pune", '"10.5"', "2024-03-01T10:05:00Z", ["a"])),
    (2, dt.datetime(2024, 3, 1, 10, 21, tzinfo=UTC), _doc("c2", "Delhi", '"4"', "2024-03-01T10:20:00Z")),
    (3, dt.datetime(2024, 3, 1, 11, 11, tzinfo=UTC), _doc("c1", "Pune", "7", "2024-03-01T11:10:00Z", ["a", "b"])),
    (4, dt.datetime(2024, 3, 1, 13, 31, tzinfo=UTC), _doc("c3", "Pune", '"n/a"', "2024-03-01T13:30:00Z")),
    (5, dt.datetime(2024, 3, 1, 13, 40, tzinfo=UTC), '{"customer_id":"c9","prof'),
    (6, dt.datetime(2024, 3, 1, 13, 41, tzinfo=UTC), _doc("c2", "Delhi", '"2"', "2024-03-01T10:20:00Z")),
]
SECOND = [
    (7, dt.datetime(2024, 3, 1, 14, 0, tzinfo=UTC), _doc("c1", "Pune", '"10.5"', "2024-03-01T10:05:00Z", ["a"])),
    (8, dt.datetime(2024, 3, 1, 14, 5, tzinfo=UTC), _doc("c4", "Goa", "null", "2024-03-01T09:10:00Z")),
    (9, dt.datetime(2024, 3, 1, 14, 6, tzinfo=UTC), None),
    (10, dt.datetime(2024, 3, 1, 14, 7, tzinfo=UTC), _doc("c2", "Delhi", '"1"', "2024-03-01T12:40:00Z")),
]


def _write_feed(folder, name, rows):
    table = pa.table({
        "feed_id": pa.array([r[0] for r in rows], pa.int64()),
        "received_at": pa.array([r[1] for r in rows], pa.timestamp("us", tz="UTC")),
        "raw_json": pa.array([r[2] for r in rows], pa.string()),
    })
    pq.write_table(table, f"{folder}/{name}.parquet")


def _source(scratch):
    """A new landing folder for stream input files."""
    folder = f"{scratch}/src"
    os.makedirs(folder)
    return folder


def _feed(spark, folder):
    return stream_events.feed_stream(spark, folder, file_glob="*.parquet")


def _all_rows(spark):
    return spark.createDataFrame([(a, b, c) for a, b, c in FIRST + SECOND], schemas.JSON_FEED)


def test_normalize_and_dedup_resume_after_restart(spark, scratch):
    src = _source(scratch)
    out, ck = f"{scratch}/out", f"{scratch}/ck"
    dedup_out, dedup_ck = f"{scratch}/dedup", f"{scratch}/dck"
    _write_feed(src, "part-1", FIRST)
    feeds.run_to_end(stream_events.normalize_stream(_feed(spark, src), out, ck))
    feeds.run_to_end(stream_events.feed_dedup_stream(_feed(spark, src), dedup_out, dedup_ck))
    _write_feed(src, "part-2", SECOND)
    feeds.run_to_end(stream_events.normalize_stream(_feed(spark, src), out, ck))
    feeds.run_to_end(stream_events.feed_dedup_stream(_feed(spark, src), dedup_out, dedup_ck))
    feeds.run_to_end(stream_events.normalize_stream(_feed(spark, src), out, ck))

    whole = _all_rows(spark)
    got = batch_events.read_events(spark, out)
    assert bag(got.collect()) == bag(batch_events.normalize(whole).collect())
    assert sorted(r.feed_id for r in batch_events.read_quarantine(spark, out).collect()) == [4]
    firsts = spark.read.parquet(dedup_out).select("feed_id", "received_at", "raw_json")
    assert bag(firsts.collect()) == bag(batch_events.first_arrivals(whole).collect())
    assert 7 not in [r.feed_id for r in firsts.collect()]


def test_city_windows_count_late_events_in_their_hour(spark, scratch):
    src = _source(scratch)
    log, ck = f"{scratch}/log", f"{scratch}/ck"
    _write_feed(src, "part-1", FIRST)
    feeds.run_to_end(stream_events.city_windows_stream(_feed(spark, src), log, ck))
    _write_feed(src, "part-2", SECOND)
    feeds.run_to_end(stream_events.city_windows_stream(_feed(spark, src), log, ck))
    got = {(r.city, r.window_start.hour): (r.events, r.total_amount)
           for r in stream_events.read_city_windows(spark, log).collect()}
    assert got == {("Pune", 10): (2, 21.0), ("Delhi", 10): (2, 6.0), ("Pune", 11): (1, 7.0),
                   ("Goa", 9): (1, 0.0), ("Delhi", 12): (1, 1.0)}


def test_watermark_closes_windows_and_drops_later_events(spark, scratch):
    src = _source(scratch)
    out, ck = f"{scratch}/out", f"{scratch}/ck"
    _write_feed(src, "part-1", FIRST)
    feeds.run_to_end(stream_events.watermarked_city_windows_stream(_feed(spark, src), out, ck))
    _write_feed(src, "part-2", SECOND)
    feeds.run_to_end(stream_events.watermarked_city_windows_stream(_feed(spark, src), out, ck))
    got = {(r.city, r.window_start.hour): r.events for r in spark.read.parquet(out).collect()}
    assert ("Goa", 9) not in got
    assert all(hour < 13 for _, hour in got)
    assert got.get(("Pune", 10)) in (None, 2)


def test_late_split_routes_late_rows(spark, scratch):
    src = _source(scratch)
    out, ck = f"{scratch}/out", f"{scratch}/ck"
    _write_feed(src, "part-1", FIRST)
    feeds.run_to_end(stream_events.late_split_stream(_feed(spark, src), out, ck))
    _write_feed(src, "part-2", SECOND)
    feeds.run_to_end(stream_events.late_split_stream(_feed(spark, src), out, ck))
    rows = {r.feed_id: r.is_late for r in spark.read.schema(stream_events.MARKED_SCHEMA).parquet(out).collect()}
    assert rows == {1: False, 2: False, 3: False, 4: False, 5: None, 6: True, 7: True, 8: True,
                    9: None, 10: True}
    assert sorted(r.feed_id for r in spark.read.parquet(f"{out}/*/is_late=true").collect()) == [6, 7, 8, 10]


def test_sales_ingest_and_region_totals_resume(spark, scratch):
    src = _source(scratch)
    # Made-up sales for the test, with a re-delivered row and NULLs.
    first = [(1, "c1", "2024-01-01", 100), (2, "c1", "2024-01-02", 150), (2, "c1", "2024-01-02", 150)]
    second = [(3, "c2", None, None), (4, None, "2024-01-03", 5), (5, "c9", "2024-01-03", 7)]
    dim = spark.createDataFrame([("c1", "East"), ("c2", "West")], "customer_id string, region string")

    def write(name, rows):
        pq.write_table(pa.table({
            "sale_id": pa.array([r[0] for r in rows], pa.int64()),
            "customer_id": pa.array([r[1] for r in rows], pa.string()),
            "sale_date": pa.array([r[2] for r in rows], pa.string()),
            "amount": pa.array([r[3] for r in rows], pa.int64())}), f"{src}/{name}.parquet")

    def run():
        feeds.run_to_end(stream_sales.ingest_stream(
            stream_sales.sales_stream(spark, src, "*.parquet"), f"{scratch}/table", f"{scratch}/ck1"))
        feeds.run_to_end(stream_sales.region_totals_stream(
            stream_sales.sales_stream(spark, src, "*.parquet"), f"{scratch}/totals", f"{scratch}/ck2"))

    write("a", first)
    run()
    write("b", second)
    run()
    run()
    whole = spark.createDataFrame(first + second, schemas.DAILY_SALES)
    table = spark.read.schema(schemas.DAILY_SALES).parquet(f"{scratch}/table")
    assert bag(table.collect()) == bag(whole.collect())
    totals = stream_sales.read_region_totals(spark, f"{scratch}/totals", dim)
    assert bag(totals.collect()) == bag(batch_sales.region_totals(whole, dim).collect())


def test_one_file_per_batch_gives_the_batch_answer(spark, scratch):
    src = _source(scratch)
    everything = FIRST + SECOND
    for i in range(0, len(everything), 3):
        _write_feed(src, f"part-{i:02d}", everything[i:i + 3])
    feed = stream_events.feed_stream(spark, src, file_glob="*.parquet", max_files_per_trigger=1)
    feeds.run_to_end(stream_events.feed_dedup_stream(feed, f"{scratch}/dedup", f"{scratch}/ck1"))
    feeds.run_to_end(stream_events.city_windows_stream(feed, f"{scratch}/log", f"{scratch}/ck2"))
    whole = _all_rows(spark)
    firsts = spark.read.parquet(f"{scratch}/dedup").select("feed_id", "received_at", "raw_json")
    assert bag(firsts.collect()) == bag(batch_events.first_arrivals(whole).collect())
    batches = {r.batch_id for r in spark.read.parquet(f"{scratch}/log").select("batch_id").collect()}
    assert len(batches) >= 3
    got = {(r.city, r.window_start.hour): (r.events, r.total_amount)
           for r in stream_events.read_city_windows(spark, f"{scratch}/log").collect()}
    assert got == {("Pune", 10): (2, 21.0), ("Delhi", 10): (2, 6.0), ("Pune", 11): (1, 7.0),
                   ("Goa", 9): (1, 0.0), ("Delhi", 12): (1, 1.0)}


def test_reads_from_a_snapshot_equal_full_reads(spark, scratch):
    src = _source(scratch)
    log, ck = f"{scratch}/log", f"{scratch}/ck"
    _write_feed(src, "part-1", FIRST)
    feeds.run_to_end(stream_events.city_windows_stream(_feed(spark, src), log, ck))
    feeds.write_snapshot(spark, log, ["city", "window_start"], f"{scratch}/snap1")
    _write_feed(src, "part-2", SECOND)
    feeds.run_to_end(stream_events.city_windows_stream(_feed(spark, src), log, ck))
    full = stream_events.read_city_windows(spark, log)
    from_snapshot = stream_events.read_city_windows(spark, log, f"{scratch}/snap1")
    assert bag(from_snapshot.collect()) == bag(full.collect())
    feeds.write_snapshot(spark, log, ["city", "window_start"], f"{scratch}/snap2",
                         previous=f"{scratch}/snap1")
    assert bag(stream_events.read_city_windows(spark, log, f"{scratch}/snap2").collect()) == bag(
        full.collect())


@pytest.mark.parametrize("job,table", [
    (stream_events.stream_normalize_events, "json_feed"), (stream_events.stream_event_city_windows, "json_feed"),
    (stream_events.stream_watermarked_city_windows, "json_feed"), (stream_events.stream_late_event_split, "json_feed"),
    (stream_events.stream_feed_dedup, "json_feed"), (stream_sales.stream_sales_ingest, "daily_sales"),
    (stream_sales.stream_region_totals, "daily_sales")])
def test_stored_jobs_read_folders_and_go_on(spark, sf, scratch, job, table):
    """A table of part files gives the rows of a single file, and a second run adds nothing."""
    for name in {table, "customer_dim"}:
        spark.read.parquet(f"{sf}/{name}.parquet").repartition(3).write.parquet(f"{scratch}/{name}.parquet")
    want = bag(job(spark, sf).collect())
    assert want and bag(job(spark, scratch, f"{scratch}/work").collect()) == want
    assert bag(job(spark, scratch, f"{scratch}/work").collect()) == want
