"""Toxicity scores from the nearest labelled documents by TF-IDF cosine."""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from tablewright.session import table_path

EXAMPLES = 30_000  # labelled documents that terms and neighbours are taken from
TERMS = 5_000
MIN_DEVIATION = 6.0
MIN_ODDS = 4.0
NEIGHBOURS = 25
EVIDENCE = 5
BLOCK = 128


def words(text: str | None) -> Iterator[str]:
    """The words of a text in lower case, one by one."""
    return (m[0] for m in re.finditer(r"\w+", (text or "").lower()))


def telling_terms(examples: DataFrame, most: int = TERMS, least: float = MIN_DEVIATION) -> list[str]:
    """Words that toxic examples use more often than chance explains, most telling first.

    Reads ``text`` and ``toxic`` (0 or 1). Compares the toxic documents that hold a word
    with the number expected of it, in standard deviations. Common words that are merely
    somewhat more frequent in toxic examples say little about a text: a document that holds
    the word must have at least ``MIN_ODDS`` times the usual odds of being toxic.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, toxic = Counter(), Counter()
        for batch in batches:
            for text, label in zip(batch["text"], batch["toxic"].to_pylist(), strict=True):
                found = set(words(text.as_py()))
                held.update(found)
                if label:
                    toxic.update(found)
        yield pa.RecordBatch.from_pydict({"term": pa.array(held, pa.string()), "n": pa.array(held.values(), pa.int64()),
                                          "hits": pa.array([toxic[t] for t in held], pa.int64())})

    total, hits = examples.agg(F.count("*"), F.sum("toxic")).first()
    if not hits or hits == total:
        return []
    share = hits / total
    deviation = (F.col("hits") - share * F.col("n")) / F.sqrt(share * (1 - share) * F.col("n"))
    odds = F.col("hits") * (1 - share) / ((F.col("n") - F.col("hits") + 0.5) * share)
    return [r.term for r in examples.select("text", "toxic").mapInArrow(count, "term string, n long, hits long")
            .groupBy("term").agg(F.sum("n").alias("n"), F.sum("hits").alias("hits"))
            .withColumn("deviation", deviation).where((F.col("deviation") >= least) & (odds >= MIN_ODDS))
            .orderBy(F.desc("deviation"), "term").limit(most).collect()]


class BlockMaxIndex:
    """Exact nearest examples by cosine, from postings with the largest weight of each block.

    Examples are numbered and stored in blocks. For a query, the largest weights bound the
    cosine any example of a block can reach; blocks are read from the highest bound down, until
    none left can hold a nearer example than those found.
    """

    def __init__(self, vectors: list[dict[int, float]], terms: int):
        self.size = len(vectors)
        self.blocks = max(1, -(-self.size // BLOCK))
        self.largest = np.zeros((terms, self.blocks))
        self.postings: dict[tuple[int, int], tuple[list[int], list[float]]] = {}
        for example, vector in enumerate(vectors):
            norm = math.sqrt(sum(w * w for w in vector.values()))
            for term, weight in vector.items():
                block, weight = example // BLOCK, weight / norm
                at, weights = self.postings.setdefault((term, block), ([], []))
                at.append(example % BLOCK)
                weights.append(weight)
                self.largest[term, block] = max(self.largest[term, block], weight)

    def nearest(self, query: dict[int, float], k: int) -> list[tuple[float, int]]:
        """Up to ``k`` pairs of cosine and example number with a cosine over 0, nearest first."""
        norm = math.sqrt(sum(w * w for w in query.values()))
        bounds = sum((self.largest[t] * (w / norm) for t, w in query.items()), np.zeros(self.blocks))
        best: list[tuple[float, int]] = []
        for block in np.argsort(-bounds, kind="stable").tolist():
            if bounds[block] <= 0 or len(best) == k and bounds[block] < best[-1][0] - 1e-9:
                break
            scores = np.zeros(BLOCK)
            for term, weight in query.items():
                if (term, block) in self.postings:
                    at, weights = self.postings[term, block]
                    scores[at] += np.multiply(weights, weight / norm)
            found = np.flatnonzero(scores).tolist()
            best = sorted([*best, *((float(scores[i]), block * BLOCK + i) for i in found)],
                          key=lambda x: (-round(x[0], 12), x[1]))[:k]
        return best


def term_counts(text: F.Column, terms: list[str]) -> F.Column:
    """How often each of ``terms`` occurs in the whole text, as a map from its number."""

    @pandas_udf("map<int, int>")
    def of_batches(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        number = {t: i for i, t in enumerate(terms)}
        for batch in batches:
            yield pd.Series([dict(Counter(number[w] for w in words(t) if w in number)) for t in batch], dtype=object)

    return of_batches(text)


def toxicity(docs: DataFrame, labels: DataFrame, neighbours: int = NEIGHBOURS, examples: int = EXAMPLES) -> DataFrame:
    """Score each document by the labels of the labelled documents nearest to it.

    Reads ``doc_id`` and ``text`` of ``docs``, and ``doc_id`` and ``toxic`` of ``labels``, of which at
    most ``examples`` rows, drawn by a hash of the id, serve as examples. Returns for every row
    ``doc_id``, ``score`` from 0 to 1, ``predicted`` (1 from 0.5) and ``evidence`` (ids of the nearest
    examples).

    Documents are compared by the terms that set toxic examples apart, weighted by their count
    and by their rarity among all documents. The labels of the nearest examples are averaged with
    their cosines as weights, together with one vote for the share of toxic examples. A text
    without any such term, also a NULL or empty one, gets the share among examples without one.
    Without labels every score is 0.
    """
    drawn = (labels.where("toxic IN (0, 1) AND doc_id IS NOT NULL").select(F.col("doc_id").alias("example"), "toxic")
             .orderBy(F.xxhash64("doc_id"), "doc_id").limit(examples).checkpoint())
    labelled = docs.select("doc_id", "text").join(F.broadcast(drawn), F.col("doc_id") == F.col("example"))
    terms = telling_terms(labelled)
    counted = docs.select("doc_id", term_counts(F.col("text"), terms).alias("terms")).checkpoint()

    held = counted.select(F.explode(F.map_keys("terms")).alias("term")).groupBy("term").count().collect()
    total = counted.count()
    rarity = {r.term: math.log(1 + total / r["count"]) for r in held}
    known = counted.join(F.broadcast(drawn), F.col("doc_id") == F.col("example"))
    votes = known.where(F.size("terms") > 0).select("doc_id", "toxic", "terms").orderBy("doc_id").collect()
    silent, silent_toxic = known.where(F.size("terms") == 0).agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    toxic = silent_toxic + sum(r.toxic for r in votes)
    base = toxic / max(1, silent + len(votes))
    without = (silent_toxic + base) / (silent + 1)
    ids, marks = [r.doc_id for r in votes], [r.toxic for r in votes]
    vectors = [r.terms for r in votes]

    @pandas_udf("score double, evidence array<long>")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        def weighted(counts: dict[int, int]) -> dict[int, float]:
            return {t: (1 + math.log(n)) * rarity[t] for t, n in counts.items()}

        index = BlockMaxIndex([weighted(v) for v in vectors], len(terms))

        @lru_cache(100_000)
        def score(counts: tuple) -> tuple[float, list[int]]:
            near = index.nearest(weighted(dict(counts)), neighbours) if counts else []
            if not near:
                return without, []
            return ((base + sum(c * marks[i] for c, i in near)) / (1 + sum(c for c, _ in near)),
                    [ids[i] for _, i in near[:EVIDENCE]])

        for batch in batches:
            yield pd.DataFrame([score(tuple(sorted(dict(c).items()))) for c in batch], columns=["score", "evidence"])

    return (counted.select("doc_id", scored("terms").alias("result"))
            .select("doc_id", "result.score", (F.col("result.score") >= 0.5).cast("int").alias("predicted"), "result.evidence"))


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of four fifths of them.

    ``held_out`` marks the fifth, by a checksum of the id, whose labels are not used.
    """
    docs = spark.read.parquet(table_path(base_dir, "documents"))
    labels = spark.read.parquet(table_path(base_dir, "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    return toxicity(docs, labels.where(~held_out)).select("doc_id", held_out.alias("held_out"), "score", "predicted", "evidence")
