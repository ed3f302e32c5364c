"""Passages that repeat across documents, by MinHash banding of paragraphs."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby, islice
from operator import itemgetter
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from xxhash import xxh64_intdigest

from tablewright.llm.components import connected_components
from tablewright.session import table_path

SHINGLE = 5
MIN_SIMILARITY = 0.8
BANDS, ROWS = 6, 3  # finds 98 % of the pairs at a similarity of 0.8, and 5 % of those at 0.2
PARAGRAPH_WORDS = 8
PASSAGE_WORDS = 20
BAND_NAMES = [f"band{i}" for i in range(BANDS)]
PORTION = 1 << 19  # characters of text that are cut into paragraphs at a time
BLOCK = 2_048  # paragraphs of one bucket compared with as many others at a time

MULTIPLIERS = np.random.default_rng(0).integers(1 << 62, size=BANDS * ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def split_words(texts: list[str | None]) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """The words of some texts in lower case, where their paragraphs end, and where each text ends.

    A paragraph ends with its line or with a sentence of at least ``PARAGRAPH_WORDS`` words. So the
    ends inside a passage depend on nothing around it, and copies are cut alike wherever they stand.
    """
    words: list[bytes] = []
    lines, borders = [], [0]
    for text in texts:
        for line in (text or "").lower().encode("utf-8", "surrogatepass").split(b"\n"):
            words += line.split()
            lines.append(len(words))
        borders.append(len(words))
    last = np.frombuffer(b"".join([w[-1:] for w in words]), np.uint8)
    stops = np.flatnonzero((last == ord(".")) | (last == ord("!")) | (last == ord("?"))) + 1
    begin = np.asarray(borders)[np.searchsorted(borders, stops) - 1]
    stops = stops[stops - np.maximum(begin, np.append(0, stops[:-1])) >= PARAGRAPH_WORDS]
    return words, np.setdiff1d(np.union1d(stops, lines), [0]), np.asarray(borders[1:])


def spans(ends: np.ndarray, borders: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the paragraphs that are compared start and end.

    One of fewer than ``PARAGRAPH_WORDS`` words, say a line of a list, takes the short ones after it
    along until it is long enough. Paragraphs may so overlap, but each depends only on the words it
    holds. What is still too short is left out. No paragraph goes beyond its text, which ends at one
    of the ``borders``.
    """
    if not len(ends):
        return ends, ends
    starts = np.append(0, ends[:-1])
    long = ends - starts >= PARAGRAPH_WORDS
    joined = ends[np.minimum(np.searchsorted(ends, starts + PARAGRAPH_WORDS), len(ends) - 1)]
    end_of_short = np.append(starts[long], ends[-1])[np.searchsorted(np.flatnonzero(long), np.arange(len(ends)))]
    end_of_text = borders[np.searchsorted(borders, ends)]
    ends = np.where(long, ends, np.minimum(np.minimum(joined, end_of_short), end_of_text))
    kept = ends - starts >= PARAGRAPH_WORDS
    return starts[kept], ends[kept]


def min_hashes(words: list[bytes], starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """For each paragraph, one number a band, made of ``ROWS`` least hashes of its shingles."""
    single = np.fromiter(map(crc32, words), np.uint64, len(words))
    shingles = single[:len(words) - SHINGLE + 1].copy()
    for k in range(1, SHINGLE):
        shingles = shingles * np.uint64(0x9E3779B97F4A7C15) + single[k:len(words) - SHINGLE + 1 + k]
    shingles ^= shingles >> np.uint64(29)
    within = np.stack([starts, ends - SHINGLE + 1], 1).ravel()
    shingles = np.append(shingles, np.uint64(0))  # so that the last span may end with the text
    bands = np.zeros((len(starts), BANDS), np.uint64)
    for k, factor in enumerate(MULTIPLIERS):
        mixed = shingles * factor
        mixed ^= mixed >> np.uint64(32)
        bands[:, k % BANDS] = bands[:, k % BANDS] * np.uint64(31) + np.minimum.reduceat(mixed, within)[::2] * factor
    return bands.view(np.int64)


def in_portions(batch: pa.RecordBatch) -> Iterator[tuple[list[int | None], list[str | None]]]:
    """Ids and texts of a batch, in portions that end with the text that makes them ``PORTION`` long."""
    ids, texts, size = [], [], 0
    for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True):
        ids.append(doc_id)
        texts.append(text.as_py())
        size += len(texts[-1] or "")
        if size >= PORTION:
            yield ids, texts
            ids, texts, size = [], [], 0
    if ids:
        yield ids, texts


def paragraphs(docs: DataFrame, what: str) -> DataFrame:
    """The paragraphs of the whole texts, each of at least ``PARAGRAPH_WORDS`` words (see ``spans``).

    Returns ``content`` (a hash of the words) and what is asked for: the ``place`` (``doc_id``, ``start``
    and ``words``, counted in words of the document), or the ``text`` or ``bands``. The last two depend on
    the content alone, so copies that are read together give one row.
    """
    names = ["content", *{"text": ["text"], "place": ["doc_id", "start", "words"], "bands": BAND_NAMES}[what]]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts in (portion for batch in batches for portion in in_portions(batch)):
            words, ends, borders = split_words(texts)
            starts, ends = spans(ends, borders)
            if not len(starts):
                continue
            parts = [b" ".join(words[a:b]) for a, b in zip(starts.tolist(), ends.tolist(), strict=True)]
            content = np.fromiter(map(xxh64_intdigest, parts), np.uint64, len(parts)).view(np.int64)
            if what == "place":
                text = np.searchsorted(borders, ends)
                columns = [[ids[t] for t in text.tolist()], starts - np.append(0, borders)[text], ends - starts]
            else:
                one = np.sort(np.unique(content, return_index=True)[1])
                content = content[one]
                columns = [[parts[i] for i in one.tolist()]] if what == "text" else min_hashes(words, starts[one], ends[one]).T
            kind = pa.binary() if what == "text" else pa.int64()
            yield pa.RecordBatch.from_arrays([pa.array(content), *(pa.array(c, kind) for c in columns)], names)

    return docs.select("doc_id", "text").mapInArrow(cut, ", ".join(f"{n} {'binary' if n == 'text' else 'long'}" for n in names))


def shingles(text: bytes) -> set[tuple[bytes, ...]]:
    words = text.split()
    return set(zip(*(words[k:] for k in range(SHINGLE)), strict=False))


def similarity(one: F.Column, other: F.Column) -> F.Column:
    """Exact Jaccard similarity of the five-word shingles of two paragraphs."""

    @pandas_udf("double")
    def of_batch(left: pd.Series, right: pd.Series) -> pd.Series:
        pairs = ((shingles(a), shingles(b)) for a, b in zip(left, right, strict=True))
        return pd.Series([len(a & b) / len(a | b) for a, b in pairs], dtype=float)

    return of_batch(one, other)


def links_between_groups(block: list[tuple], min_similarity: float) -> Iterator[tuple[int, int]]:
    """One link for every two groups that hold similar paragraphs, one of them marked ``asks``."""
    rows = [(content, root, shingles(text), asks) for content, root, text, asks in block]
    others = [r for r in rows if not r[3]]
    joined: set[tuple[int, int]] = set()
    for content, root, own, _ in (r for r in rows if r[3]):
        least, most = min_similarity * len(own), len(own) / min_similarity
        for other, there, its, _ in others:
            if root != there and least <= len(its) <= most and (min(root, there), max(root, there)) not in joined:
                both = len(own & its)
                if both >= min_similarity * (len(own) + len(its) - both):
                    joined.add((min(root, there), max(root, there)))
                    yield content, other


def remaining_links(shared: DataFrame, texts: DataFrame, groups: DataFrame, min_similarity: float) -> DataFrame:
    """Links between paragraphs that share a band but not yet a group.

    In each bucket, all paragraphs outside its largest group are compared with all others, in
    blocks. So a bucket of many alike paragraphs costs little more than one pass over them.
    """
    placed = (shared.select("band", "content").join(groups, F.col("content") == F.col("node"), "left")
              .select("band", "content", F.coalesce("component", "content").alias("root")))
    buckets = (placed.groupBy("band", "root").agg(F.count("*").alias("n")).groupBy("band")
               .agg(F.max_by("root", "n").alias("main"), F.sum("n").alias("all"), F.max("n").alias("most"))
               .where(F.col("all") > F.col("most"))
               .select("band", "main", F.ceil(F.col("all") / BLOCK).cast("int").alias("blocks"),
                       F.ceil((F.col("all") - F.col("most")) / BLOCK).cast("int").alias("ask_blocks")))
    members = placed.join(buckets, "band").join(texts, "content")

    def dealt(number: str) -> F.Column:
        return F.pmod(F.xxhash64("content"), number).cast("int")

    def every(number: str) -> F.Column:
        return F.explode(F.sequence(F.lit(0), F.col(number) - 1))

    columns = ["band", "content", "root", "text"]
    asking = members.where("root != main").select(
        *columns, F.lit(True).alias("asks"), dealt("ask_blocks").alias("ask_block"), every("blocks").alias("block"))
    asked = members.select(*columns, F.lit(False), every("ask_blocks"), dealt("blocks"))

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns), strict=True))
        blocks = groupby(rows, key=itemgetter(0, 1, 2))
        links = (link for _, block in blocks for link in links_between_groups([r[3:] for r in block], min_similarity))
        while some := list(islice(links, 10_000)):
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*some, strict=True)], ["content", "other"])

    # Most blocks are tiny, so a task reads many of them one after the other from its sorted rows.
    key = ["band", "ask_block", "block"]
    return (asking.union(asked).repartition(*key).sortWithinPartitions(*key)
            .select(*key, "content", "root", "text", "asks").mapInArrow(linked, "content long, other long"))


def alike_paragraphs(docs: DataFrame, min_similarity: float = MIN_SIMILARITY) -> DataFrame:
    """Links that join all paragraphs that share a band and are verified as similar.

    Equal paragraphs are merged before they are banded. In each band, a paragraph is first
    compared with the one before it and with the first, which joins most of what is alike
    at a cost that grows with the number of paragraphs. Paragraphs of a band that are in
    different groups after that are compared with each other.
    """
    distinct = paragraphs(docs, "bands").groupBy("content").agg(*(F.min(b).alias(b) for b in BAND_NAMES))
    in_order = Window.partitionBy("band").orderBy("content")
    shared = (distinct.select("content", F.posexplode(F.array(*BAND_NAMES)).alias("number", "band"))
              .select("content", F.col("band").bitwiseXOR(F.col("number")).alias("band"))
              .select("content", "band", F.lag("content").over(in_order).alias("before"),
                      F.first("content").over(in_order).alias("first"), F.lead("content").over(in_order).alias("after"))
              .where("before IS NOT NULL OR after IS NOT NULL").drop("after").checkpoint())
    texts = (paragraphs(docs, "text").join(shared.select("content").distinct(), "content", "left_semi")
             .groupBy("content").agg(F.min("text").alias("text")).checkpoint())
    met = (shared.select("content", F.explode(F.array("before", "first")).alias("other"))
           .where("other != content").distinct())
    links = (met.join(texts, "content").withColumnRenamed("text", "one")
             .join(texts.select(F.col("content").alias("other"), F.col("text").alias("two")), "other")
             .where(similarity(F.col("one"), F.col("two")) >= min_similarity).select("content", "other").checkpoint())
    return links.union(remaining_links(shared, texts, connected_components(links), min_similarity))


def repeated(docs: DataFrame, min_similarity: float = MIN_SIMILARITY, min_words: int = PASSAGE_WORDS) -> DataFrame:
    """Passages of at least ``min_words`` words made of paragraphs that occur more than once.

    Reads ``doc_id`` and ``text``. Returns one row per paragraph of such a passage: ``doc_id``, ``start`` and
    ``words`` (counted in words of the document), ``component_id`` (the group of equal and similar
    paragraphs), ``first_doc_id`` (the smallest id in the group) and ``removed``, which is false in
    that document only. NULL and short texts have no paragraphs. A repeated row repeats all of its
    paragraphs. Rows with a NULL ``doc_id`` are compared, and are removed if the group has an id.
    """
    groups = connected_components(alike_paragraphs(docs, min_similarity)).checkpoint()
    places = paragraphs(docs, "place")
    counts = (places.groupBy("content").agg(F.count("*").alias("copies"), F.min("doc_id").alias("first"))
              .join(groups, F.col("content") == F.col("node"), "left")
              .where("copies > 1 OR node IS NOT NULL")
              .select("content", "first", F.coalesce("component", "content").alias("component_id")).checkpoint())
    first = counts.groupBy("component_id").agg(F.min("first").alias("first_doc_id"))
    found = places.join(counts.join(first, "component_id").drop("first"), "content")
    in_order = Window.partitionBy("doc_id").orderBy("start")
    end = F.col("start") + F.col("words")
    apart = F.lag(end).over(in_order) + PARAGRAPH_WORDS <= F.col("start")  # less is a heading or the like
    passage = Window.partitionBy("doc_id", "passage")
    return (found.withColumn("gap", F.coalesce(apart.cast("int"), F.lit(1))).withColumn("passage", F.sum("gap").over(in_order))
            .withColumn("length", F.max(end).over(passage) - F.min("start").over(passage))
            .where(F.col("length") >= min_words)
            .select("doc_id", "start", "words", "component_id", "first_doc_id",
                    (~F.col("doc_id").eqNullSafe(F.col("first_doc_id"))).alias("removed")))


def repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The repeated passages of the whole documents table."""
    return repeated(spark.read.parquet(table_path(base_dir, "documents")))
