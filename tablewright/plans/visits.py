"""Jobs over the web events of users: their visits, and how far they get towards a purchase.

One user - a robot, say - may cause a large share of all events. Both jobs therefore cut time
into slots and never sort all events of a user in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewright.sources import tables

IDLE_SECONDS = 30 * 60
FUNNEL = ("signup", "view", "click", "purchase")
FUNNEL_SECONDS = 24 * 60 * 60
CLICK_SECONDS = 60 * 60
MICROS = 1_000_000
EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def micros(ts: Column | str) -> Column:
    """Microseconds since 1970 of a timestamp without time zone."""
    return F.timestamp_diff("MICROSECOND", F.expr(EPOCH), F.col(ts) if isinstance(ts, str) else ts)


def from_micros(at: Column) -> Column:
    """The timestamp without time zone that ``micros`` turns into ``at``."""
    return F.timestamp_add("MICROSECOND", at, F.expr(EPOCH))


def _slot(at: Column, length: int) -> Column:
    """Number of the slot of ``length`` microseconds that holds ``at``, also before 1970."""
    return ((at - F.pmod(at, F.lit(length))) / length).cast("long")


def user_visits(events: DataFrame, idle_seconds: int = IDLE_SECONDS) -> DataFrame:
    """Group each user's events into visits, which end when ``idle_seconds`` pass without an event.

    Returns ``user_id``, ``session_start`` and ``session_end`` (times of the first and last event)
    and ``events``, the distinct ``event_id`` of the visit. Events without user or time play no part.

    Events that share a slot as long as the idle time always belong to one visit. So a user's
    events are first reduced, inside each task, to one row a slot, and only these rows are
    put in order. An event id that occurs again in a later slot is counted again only if a new
    visit has begun since.
    """
    seen = (events.where("user_id IS NOT NULL AND ts IS NOT NULL")
            .select("user_id", "event_id", "ts", _slot(micros("ts"), idle_seconds * MICROS).alias("slot")))
    ids = (seen.groupBy("user_id", "event_id").agg(F.array_sort(F.collect_set("slot")).alias("slots"))
           .select("user_id", "slots", F.posexplode("slots").alias("i", "slot"))
           .select("user_id", "slot", (F.col("i") == 0).cast("long").alias("n"),
                   F.when(F.col("i") > 0, F.try_element_at("slots", "i")).alias("earlier")))
    slots = (seen.select("user_id", "slot", "ts").unionByName(ids, allowMissingColumns=True)
             .groupBy("user_id", "slot").agg(F.min("ts").alias("first"), F.max("ts").alias("last"),
                                             F.sum("n").alias("n"), F.collect_list("earlier").alias("earlier")))
    in_order = Window.partitionBy("user_id").orderBy("slot")
    idle = F.col("first") - F.lag("last").over(in_order)
    begins = F.coalesce(idle >= F.expr(f"INTERVAL '{idle_seconds}' SECOND"), F.lit(True))
    again = F.filter(F.flatten("earlier"), lambda slot: slot < F.col("since"))
    return (slots.withColumn("begins", begins.cast("int")).withColumn("visit", F.sum("begins").over(in_order))
            .groupBy("user_id", "visit")
            .agg(F.min("first").alias("session_start"), F.max("last").alias("session_end"), F.sum("n").alias("n"),
                 F.collect_list("earlier").alias("earlier"), F.min("slot").alias("since"))
            .select("user_id", "session_start", "session_end", (F.col("n") + F.size(again)).alias("events")))


USER_SESSIONS_SQL = """
WITH seen AS (SELECT DISTINCT user_id, event_id, ts FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL),
marked AS (SELECT *, coalesce(ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts) >= INTERVAL 30 MINUTE, true) AS begins FROM seen),
numbered AS (SELECT *, sum(begins::INT) OVER (PARTITION BY user_id ORDER BY ts) AS visit FROM marked)
SELECT user_id, min(ts) AS session_start, max(ts) AS session_end, count(DISTINCT event_id) AS events
FROM numbered GROUP BY user_id, visit
"""


def user_sessions(spark: SparkSession, base_dir: str, idle_seconds: int = IDLE_SECONDS) -> DataFrame:
    """Every visit of every user, ended by 30 idle minutes."""
    return user_visits(tables.events(spark, base_dir), idle_seconds)


def funnel(events: DataFrame, steps: Sequence[str] = FUNNEL, limit_seconds: int = FUNNEL_SECONDS) -> DataFrame:
    """Count the users who do ``steps`` in order within a time limit, and those who stop at each.

    A user reaches a step with a series of events of the types up to it, each later than the
    one before and the last at most ``limit_seconds`` after the first; other events may lie
    between them. Returns one row a step, also for an empty table: ``step`` (from 1), ``event_type``,
    ``users`` who reach it and ``stopped``, those of them who reach no later one.

    Each event of a step takes over the latest start among the events of the step before that
    precede it: if any series keeps the limit, the one that started last does. A series lies in
    the slot of its start and the next one, slots being as long as the limit. So a user's events are
    put in order slot by slot, each event once with its own slot and once with the one before.
    """
    limit = limit_seconds * MICROS
    at, step = F.col("at"), F.array_position(F.array(*map(F.lit, steps)), F.col("event_type"))
    rows = (events.where(F.col("user_id").isNotNull() & F.col("ts").isNotNull() & F.col("event_type").isin(*steps))
            .select("user_id", micros("ts").alias("at"), step.alias("step")).distinct()
            .withColumn("own", _slot(at, limit)))
    both = F.when(F.col("step") == 1, F.array("own")).otherwise(F.array(F.col("own"), F.col("own") - 1))
    rows = (rows.withColumn("slot", F.explode(both))
            .withColumn("start", F.when(F.col("step") == 1, at)))
    earlier = Window.partitionBy("user_id", "slot").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    for k in range(2, len(steps) + 1):
        start = F.max(F.when(F.col("step") == k - 1, F.col("start"))).over(earlier)
        rows = rows.withColumn("before", start).withColumn("start", F.when(
            F.col("step") != k, F.col("start")).when(at - F.col("before") <= limit, F.col("before")))
    reached = rows.where("start IS NOT NULL").groupBy("user_id").agg(F.max("step").alias("reached"))
    counts = [F.struct(F.lit(k).alias("step"), F.lit(name).alias("event_type"), F.count_if(F.col("reached") >= k).alias("users"),
                       F.count_if(F.col("reached") == k).alias("stopped")) for k, name in enumerate(steps, 1)]
    return reached.agg(F.array(*counts).alias("steps")).select(F.inline("steps"))


def event_funnel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Users who go from signup over view and click to purchase within a day."""
    return funnel(tables.events(spark, base_dir))


def purchases_with_clicks(events: DataFrame, within_seconds: int = CLICK_SECONDS) -> DataFrame:
    """Match each purchase with the same user's latest click in the time before it.

    Returns one row for each distinct purchase: ``event_id``, ``user_id``, ``purchased_at``, and ``click_id`` and
    ``clicked_at`` of the latest click that is earlier by at most ``within_seconds``; of clicks at one
    time, the one with the largest id. Without such a click, user or time both are NULL.

    Pairs of purchases and clicks are never formed. Each click is entered in its own slot of
    ``within_seconds`` and in the next one, where one pass in order of time carries the latest along.
    """
    length = within_seconds * MICROS
    told = F.col("user_id").isNotNull() & F.col("ts").isNotNull()
    rows = (events.where("event_type IN ('purchase', 'click')").select("event_type", "event_id", "user_id", "ts").distinct()
            .withColumn("at", micros("ts")).withColumn("own", _slot(F.col("at"), length)))
    is_click = F.col("event_type") == "click"
    slots = F.when(is_click, F.array(F.col("own"), F.col("own") + 1)).otherwise(F.array("own"))
    before = Window.partitionBy("user_id", "slot").orderBy("at").rangeBetween(-length, -1)
    click = F.max(F.when(is_click, F.struct("ts", "event_id"))).over(before)
    matched = rows.where(told).withColumn("slot", F.explode(slots)).withColumn("click", click).where(~is_click)
    unmatched = rows.where(~told & ~is_click)
    return matched.unionByName(unmatched, allowMissingColumns=True).select(
        "event_id", "user_id", F.col("ts").alias("purchased_at"), F.col("click.event_id").alias("click_id"),
        F.col("click.ts").alias("clicked_at"))


PURCHASE_CLICKS_SQL = """
WITH purchases AS (SELECT DISTINCT event_id, user_id, ts FROM events WHERE event_type = 'purchase'),
clicks AS (SELECT DISTINCT event_id, user_id, ts FROM events WHERE event_type = 'click'),
near AS (SELECT p.event_id, p.user_id, p.ts, max({'ts': c.ts, 'event_id': c.event_id}) AS click FROM purchases p JOIN clicks c
         ON p.user_id = c.user_id AND c.ts < p.ts AND c.ts >= p.ts - INTERVAL 1 HOUR GROUP BY ALL)
SELECT p.event_id, p.user_id, p.ts AS purchased_at, click.event_id AS click_id, click.ts AS clicked_at
FROM purchases p LEFT JOIN near n ON p.event_id = n.event_id AND p.user_id = n.user_id AND p.ts = n.ts
"""
