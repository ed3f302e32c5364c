"""Interleave document sources at target weights by Pfair scheduling."""

from __future__ import annotations

import heapq
import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewright.session import table_path

BLOCK_CHARS = 65_536
CYCLE = 1_000
LONGEST_CYCLE = 100_000
SPLIT_BITS = 10  # each source is summed up in 2^10 parts


def pfair_slots(shares: dict[str | None, int]) -> dict[str | None, list[int]]:
    """The slots of each source in one cycle of ``sum(shares)`` slots.

    A source with share ``s`` of a cycle of ``c`` gets ``s`` blocks. Its block ``k`` is released
    at slot ``floor(k c / s)`` and due by ``ceil((k + 1) c / s)``; in every slot the released
    block that is due first runs. So after any slot, each source has had its exact share of
    the slots so far to within less than one block.
    """
    cycle = sum(shares.values())
    if any(s < 1 for s in shares.values()) or cycle > LONGEST_CYCLE:
        raise ValueError(f"shares must be positive integers with a sum up to {LONGEST_CYCLE}")
    names = sorted(shares, key=lambda n: (n is None, n))
    slots: dict[str | None, list[int]] = {n: [] for n in names}
    waiting, ready = [(0, i) for i in range(len(names))], []
    for slot in range(cycle):
        while waiting and waiting[0][0] <= slot:
            _, i = heapq.heappop(waiting)
            done, share = len(slots[names[i]]), shares[names[i]]
            heapq.heappush(ready, (-(-(done + 1) * cycle // share), i))
        _, i = heapq.heappop(ready)
        own = slots[names[i]]
        own.append(slot)
        if len(own) < shares[names[i]]:
            heapq.heappush(waiting, (max(slot + 1, len(own) * cycle // shares[names[i]]), i))
    return slots


def tempered_shares(docs: DataFrame, power: float = 0.5, cycle: int = CYCLE) -> dict[str | None, int]:
    """Shares that grow with the characters of each source to ``power``, at least 1 of ``cycle``.

    Below 1, small sources get more than their part of the text. Brings one number per
    source to the caller. With many sources the cycle grows to four slots each, so that their shares
    still differ; ``pfair_slots`` limits it, and so the sources to about ``LONGEST_CYCLE / 5``.
    """
    sizes = docs.groupBy("source").agg(F.sum(F.length("text")).alias("chars")).limit(LONGEST_CYCLE).collect()
    cycle = max(cycle, 4 * len(sizes))
    weights = {r.source: max(r.chars or 0, 1) ** power for r in sizes}
    total = math.fsum(weights.values())
    return {n: max(1, round(cycle * w / total)) for n, w in weights.items()}


def scheduled(docs: DataFrame, shares: dict[str | None, int], block_chars: int = BLOCK_CHARS,
              keep: str = "*") -> DataFrame:
    """Give every document its block and the slot in which that block is read.

    Reads ``doc_id``, ``source`` and ``text``. Returns ``row`` (a struct of all columns,
    or of the one in ``keep``), ``source``, ``chars``, ``block`` (counted in each source), ``release``, ``deadline``, ``slot`` and
    ``offset`` (the source's characters before the document). Documents of a source follow
    each other in a fixed random order and fill blocks of ``block_chars`` characters; one that is
    longer takes the place of several blocks. NULL is a source like others; NULL and empty
    texts have no length. Sources without a share have no slot. Every row is kept; when a
    source runs out, the others go on in proportion to their shares.

    Sources are summed up in parts, so that one source with most of the rows loads no task.
    """
    rows = (docs.select(F.struct(keep).alias("row"), "source", "doc_id",
                        F.coalesce(F.length("text"), F.lit(0)).cast("long").alias("chars"),
                        F.xxhash64("doc_id", "text").alias("shuffled"))
            .withColumn("part", F.shiftright("shuffled", 64 - SPLIT_BITS)))
    before = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (rows.groupBy("source", "part").agg(F.sum("chars").alias("all"))
             .select(F.col("source").alias("of"), F.col("part").alias("at"),
                     F.coalesce(F.sum("all").over(before), F.lit(0)).alias("base")))
    inside = Window.partitionBy("source", "part").orderBy("shuffled", "doc_id").rowsBetween(Window.unboundedPreceding, 0)
    placed = (rows.withColumn("inside", F.sum("chars").over(inside) - F.col("chars"))
              .join(parts, F.col("source").eqNullSafe(F.col("of")) & (F.col("part") == F.col("at")))
              .withColumn("offset", F.col("base") + F.col("inside"))
              .withColumn("block", F.floor(F.col("offset") / block_chars)))
    plan = pfair_slots(shares or {None: 1})
    targets = docs.sparkSession.range(1).select(F.inline(F.array(*(
        F.struct(F.lit(name).cast("string").alias("name"), F.lit(len(slots)).cast("long").alias("share"),
                 F.split(F.lit(",".join(map(str, slots))), ",").cast("array<int>").alias("slots")) for name, slots in plan.items()))))
    cycle = sum(map(len, plan.values()))
    return (placed.join(F.broadcast(targets), F.col("source").eqNullSafe(F.col("name")), "left")
            .select("row", "source", "chars", "block",
                    F.expr(f"(block * {cycle}) div share").alias("release"),
                    F.expr(f"((block + 1) * {cycle} + share - 1) div share").alias("deadline"),
                    F.expr(f"(block div share) * {cycle} + slots[cast(block % share AS INT)]").alias("slot"), "offset"))


def mixed(docs: DataFrame, shares: dict[str | None, int], block_chars: int = BLOCK_CHARS) -> DataFrame:
    """All documents, with their columns, in the order in which their blocks are scheduled.

    Written to files and read in order, any stretch of the table holds the sources at their
    target weights to within a block each. Sources without a share come last.
    """
    return (scheduled(docs, shares, block_chars)
            .orderBy(F.col("slot").asc_nulls_last(), "offset").select("row.*"))


def mixing_schedule(spark: SparkSession, base_dir: str) -> DataFrame:
    """When each document of the whole table is read, with sources weighted by the root of their size."""
    docs = spark.read.parquet(table_path(base_dir, "documents")).select("doc_id", "source", "text")
    return (scheduled(docs, tempered_shares(docs), keep="doc_id")
            .select("row.doc_id", "source", "chars", "block", "release", "deadline", "slot", "offset"))
