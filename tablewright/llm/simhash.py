"""Near-duplicate documents by SimHash fingerprints a few bits apart."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from tablewright.llm.components import connected_components
from tablewright.session import table_path

BITS = 64
SEED = 42
CROWD = 1_000  # fingerprints with one segment in common that are looked up one by one
CHUNK = 1 << 16  # shingles hashed at a time, which bounds the memory a long text takes


def fingerprint(text: str | None, words: int) -> int:
    """The 64-bit SimHash of a text's word shingles, as an unsigned integer.

    Letters A-Z are lower-cased and words are separated by ASCII white space. Each shingle
    counts as often as it occurs; a text with fewer words is one shingle, and one without
    any word has fingerprint 0. A bit is set if it is set in over half the hashes.
    """
    parts = (text or "").encode().lower().split()
    if not parts:
        return 0
    width = min(words, len(parts))
    shingles = map(b" ".join, zip(*(islice(parts, i, None) for i in range(width)), strict=False))
    total = len(parts) - width + 1
    ones = np.zeros(BITS, np.int64)
    for start in range(0, total, CHUNK):
        n = min(CHUNK, total - start)
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, islice(shingles, n), repeat(SEED)), "<u8", n)
        ones += np.unpackbits(hashes.view(np.uint8).reshape(n, 8), axis=1, bitorder="little").sum(0, np.int64)
    return int(np.packbits(2 * ones > total, bitorder="little").view("<u8")[0])


def fingerprints(text: F.Column, words: int) -> F.Column:
    """``fingerprint`` of a text column, as a signed long with the same bits."""

    @pandas_udf("long")
    def of_batches(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series(np.array([fingerprint(t, words) for t in batch], np.uint64).view(np.int64))

    return of_batches(text)


def flips(low: int, high: int) -> F.Column:
    """Longs with one of the bits from ``low`` to below ``high`` set, after one without any."""
    return F.array(F.lit(0).cast("long"), *(F.lit(1 << b if b < BITS - 1 else -(1 << b)) for b in range(low, high)))


def met_at_neighbours(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links between fingerprints that meet under a value half way between them.

    Each is entered under every value within half of ``max_bits``. However many are alike, an entry
    holds no more than there are such values, and all are linked to the smallest in reach.
    """
    entries = prints.select(F.col("print").alias("here"), F.col("print").alias("entry"))
    for _ in range(-(-max_bits // 2)):
        entries = entries.select("here", F.explode(flips(0, BITS)).alias("flip"), "entry").select(
            "here", F.col("entry").bitwiseXOR(F.col("flip")).alias("entry")).distinct()
    met = entries.groupBy("entry").agg(F.collect_list("here").alias("met")).where(F.size("met") > 1)
    if max_bits % 2:  # two that meet may be one bit too far apart, so the smallest may miss some
        return met.select(F.explode("met").alias("there"), "met").select("there", F.explode("met").alias("here"))
    return met.select(F.array_min("met").alias("there"), F.explode("met").alias("here"))


def near_fingerprints(prints: DataFrame, max_bits: int, crowd: int = CROWD) -> DataFrame:
    """Links that join all fingerprints within ``max_bits`` differing bits, directly or in steps.

    ``prints`` has one column of distinct longs. This is multi-index hashing (Norouzi et al., 2012):
    fingerprints are filed by each of their segments. Of two that are near, one segment differs in
    so few bits that a small Hamming ball around it, one flipped bit at most, holds the other's. So
    each fingerprint looks up the balls around its segments, and complete distances are verified.

    Where over ``crowd`` fingerprints share a segment, looking all of them up would take the square
    of their number. Those who would are matched by ``met_at_neighbours`` instead.
    """
    if not 0 <= max_bits <= 8:
        raise ValueError("max_bits must be from 0 to 8")

    def ball(i: int, segment: F.Column):
        return lambda flip: F.struct(F.lit(i).alias("segment"), segment.bitwiseXOR(flip).alias("value"))

    prints = prints.toDF("print")
    number = max(2, max_bits // 2 + 1)
    borders = [BITS * i // number for i in range(number + 1)]
    filed, balls = [], []
    for i, (low, high) in enumerate(zip(borders, borders[1:], strict=False)):
        segment = F.shiftrightunsigned("print", low).bitwiseAND(F.lit((1 << (high - low)) - 1))
        filed.append(F.struct(F.lit(i).alias("segment"), segment.alias("value")))
        # If the first segments all differ in more bits than their radius, the others have fewer left.
        radius = max_bits // number - (i > max_bits % number)
        if radius >= 0:
            near = flips(0, high - low) if radius else F.array(F.lit(0).cast("long"))
            balls.append(F.transform(near, ball(i, segment)))
    table = prints.select(F.col("print").alias("there"), F.inline(F.array(*filed)))
    asked = prints.select(F.col("print").alias("here"), F.inline(F.concat(*balls)))
    crowded = table.groupBy("segment", "value").agg(F.count("*").alias("n")).where(F.col("n") > crowd).drop("n").checkpoint()
    # Spark judges the balls by the size of ``prints``, of which they are many times the rows, and would send them all to the driver.
    found = (table.join(crowded, ["segment", "value"], "left_anti").join(asked.hint("merge"), ["segment", "value"])
             .select("there", "here"))
    if not crowded.isEmpty():
        inside = asked.join(crowded, ["segment", "value"], "left_semi").select(F.col("here").alias("print")).distinct()
        found = found.union(met_at_neighbours(inside, max_bits))
    return (found.where((F.col("there") < F.col("here")) & (F.bit_count(F.col("there").bitwiseXOR(F.col("here"))) <= max_bits))
            .select(F.col("there").alias("low"), F.col("here").alias("high")))


def simhash_groups(docs: DataFrame, words: int = 3, max_bits: int = 2) -> DataFrame:
    """Group documents whose fingerprints are linked by at most ``max_bits`` differing bits.

    Reads ``doc_id`` and ``text`` and returns, for every row, ``doc_id``, ``fingerprint`` (16
    hex digits) and ``component_id``, the smallest ``doc_id`` of its group. NULL and empty
    texts have fingerprint zero and are grouped like any other; a NULL ``doc_id`` keeps its
    row and never names a group that has another id. Repeated rows stay repeated. An empty
    table gives an empty table. Groups are joined by merging, so that none pass through the driver.
    """
    prints = docs.select("doc_id", fingerprints(F.col("text"), words).alias("print")).checkpoint()
    distinct = prints.groupBy("print").agg(F.min("doc_id").alias("first"))
    groups = connected_components(near_fingerprints(distinct.select("print"), max_bits))
    rooted = distinct.join(groups.hint("merge"), distinct["print"] == groups["node"], "left").select(
        "print", "first", F.coalesce("component", "print").alias("root"))
    smallest = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    named = rooted.join(smallest.hint("merge"), "root").select("print", "component_id")
    return prints.join(named.hint("merge"), "print").select(
        "doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """SimHash groups of the whole documents table: three-word shingles, two bits."""
    return simhash_groups(spark.read.parquet(table_path(base_dir, "documents")), words=3, max_bits=2)
