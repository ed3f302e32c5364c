"""Visits and funnels against plain Python; all events are made up."""

import datetime
import random

import pytest

from tablewright.plans import visits
from tablewright.sources import schemas
from tablewright.streaming import feeds
from tablewright.streaming import visits as stream_visits

from .conftest import bag, duck

START = datetime.datetime(2024, 3, 30, 22)


def table(spark, rows):
    """Events from (event_id, minutes after the start, user_id, event_type)."""
    return spark.createDataFrame(
        [(i, None if m is None else START + datetime.timedelta(minutes=m), u, t, 1.0, None) for i, m, u, t in rows], schemas.EVENTS)


def made_events(seed, n=900):
    rng = random.Random(seed)
    rows = [(rng.randrange(n), rng.choice([None, *range(0, 6000, 5)]) if rng.random() < 0.9 else rng.randrange(60),
             rng.choice([None, 1, 1, 1, 2, 3, 4]), rng.choice([*visits.FUNNEL, "error", None])) for _ in range(n)]
    return rows + rows[:50]


def plain_visits(rows, idle=30):
    times = {}
    for i, m, u, _ in rows:
        if m is not None and u is not None:
            times.setdefault(u, {}).setdefault(m, set()).add(i)
    for u, seen in times.items():
        visit = []
        for m in [*sorted(seen), None]:
            if visit and (m is None or m - visit[-1] >= idle):
                yield u, *(START + datetime.timedelta(minutes=x) for x in (visit[0], visit[-1])), len(set().union(*(seen[x] for x in visit)))
                visit = []
            visit.append(m)


@pytest.mark.parametrize("seed", [1, 2])
def test_visits_match_plain_python(spark, seed):
    rows = made_events(seed)
    assert bag(visits.user_visits(table(spark, rows)).collect()) == bag(plain_visits(rows))


def test_visits_at_the_idle_time_and_with_repeated_ids(spark):
    rows = [(1, 0, 7, "a"), (2, 29, 7, "a"), (3, 59, 7, "a"), (1, 60, 7, "a"), (1, 61, 7, "a"), (4, 89, 7, "a"), (3, 89, 7, "a")]
    got = sorted((r.session_start, r.session_end, r.events) for r in visits.user_visits(table(spark, rows)).collect())
    at = {m: START + datetime.timedelta(minutes=m) for m in (0, 29, 59, 89)}
    assert got == [(at[0], at[29], 2), (at[59], at[89], 3)]
    assert visits.user_visits(table(spark, [])).count() == 0


@pytest.mark.parametrize("data", ["sf", "odd"])
def test_sessions_match_sql(spark, data, request):
    base = request.getfixturevalue(data)
    want = bag(duck(base).execute(visits.USER_SESSIONS_SQL).fetchall())
    assert bag(visits.user_sessions(spark, base).collect()) == want


def test_stream_goes_on_after_a_stop(spark, scratch):
    rows = made_events(3)
    random.Random(0).shuffle(rows)
    landing, output, checkpoint = (f"{scratch}/{x}" for x in ("landing", "output", "checkpoint"))
    for part in (rows[:400], rows[400:]):
        table(spark, part).coalesce(2).write.mode("append").parquet(landing)
        for _ in range(2):  # the second time there is nothing new
            feeds.run_to_end(stream_visits.collect_events_stream(stream_visits.events_stream(spark, landing, 1), output, checkpoint))
    assert bag(stream_visits.read_visits(spark, output).collect()) == bag(plain_visits(rows))


def test_closed_visits_are_passed_on_once(spark, scratch):
    rows = [(1, 0, 7, "a"), (2, 29, 7, "a"), (3, 59, 7, "a"), (4, 60, 8, "a"), (5, 70, 7, "a"), (6, 65, 7, "a"), (7, 900, 8, "a")]
    landing, output, checkpoint = (f"{scratch}/{x}" for x in ("landing", "output", "checkpoint"))
    for row in rows:
        table(spark, [row]).coalesce(1).write.mode("append").parquet(landing)
        feeds.run_to_end(stream_visits.closed_visits_stream(stream_visits.events_stream(spark, landing), output, checkpoint))
    got = spark.read.parquet(output).select("user_id", "session_start", "session_end", "events").collect()
    assert bag(got) == bag(v for v in plain_visits(rows) if v[1] < START + datetime.timedelta(minutes=900))


def plain_funnel(rows, steps, limit):
    reached = {}
    for user in {u for _, _, u, _ in rows if u is not None}:
        own = sorted((m, t) for _, m, u, t in rows if u == user and m is not None and t in steps)
        best = 0
        for start, kind in own:
            at, k = start, 1
            if kind != steps[0]:
                continue
            for m, t in own:
                if k < len(steps) and t == steps[k] and m > at and m - start <= limit:
                    at, k = m, k + 1
            best = max(best, k)
        reached[user] = best
    return [(k, s, sum(r >= k for r in reached.values()), sum(r == k for r in reached.values())) for k, s in enumerate(steps, 1)]


@pytest.mark.parametrize(("minutes", "span", "users"), [(60, 1500, 9), (1440, 20_000, 12)])
def test_funnel_matches_trying_every_start(spark, minutes, span, users):
    rng = random.Random(minutes)
    rows = [(i, rng.choice([None, *range(0, span, 5)]), rng.choice([None, *range(users)]), rng.choice([*visits.FUNNEL, None, "View"]))
            for i in range(900)]
    got = [tuple(r) for r in visits.funnel(table(spark, rows), limit_seconds=60 * minutes).orderBy("step").collect()]
    assert got == plain_funnel(rows, visits.FUNNEL, minutes)
    assert 0 < got[3][2] < got[0][2]


def test_funnel_by_hand(spark):
    day = 24 * 60
    rows = [(1, 0, 1, "signup"), (2, 5, 1, "view"), (3, 5, 1, "click"), (4, day, 1, "click"), (5, day + 1, 1, "purchase"),
            (6, 0, 2, "signup"), (7, 3, 2, "signup"), (8, 9, 2, "view"), (9, 10, 2, "click"), (10, day + 3, 2, "purchase"),
            (11, 4, 3, "view")]
    assert [tuple(r) for r in visits.funnel(table(spark, rows)).collect()] == [
        (1, "signup", 2, 0), (2, "view", 2, 0), (3, "click", 2, 1), (4, "purchase", 1, 1)]
    assert [(r.users, r.stopped) for r in visits.funnel(table(spark, [])).collect()] == [(0, 0)] * 4


def test_purchases_by_hand(spark):
    rows = [(1, 0, 1, "click"), (2, 60, 1, "purchase"), (3, 61, 1, "purchase"), (4, 61, 1, "click"), (5, 70, 1, "click"), (6, 70, 1, "click"),
            (7, 80, 1, "purchase"), (7, 80, 1, "purchase"), (7, 130, 1, "purchase"), (8, None, 1, "purchase"), (9, 71, None, "purchase"),
            (10, 72, 2, "purchase"), (11, 70, None, "click")]
    got = [(r.event_id, r.click_id) for r in visits.purchases_with_clicks(table(spark, rows)).collect()]
    assert bag(got) == bag([(2, 1), (3, None), (7, 6), (7, 6), (8, None), (9, None), (10, None)])


@pytest.mark.parametrize("data", ["sf", "odd"])
def test_streamed_purchases_match_sql(spark, data, request, scratch):
    base = request.getfixturevalue(data)
    want = bag(duck(base).execute(visits.PURCHASE_CLICKS_SQL).fetchall())
    for _ in range(2):  # the second run finds nothing new
        assert bag(stream_visits.stream_purchase_clicks(spark, base, f"{scratch}/{data}").collect()) == want
