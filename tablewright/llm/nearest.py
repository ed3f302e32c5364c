"""Approximate nearest neighbours through a learned partition of the vectors."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from tablewright.llm.vectors import comparable, matrix
from tablewright.session import table_path

NEIGHBOURS = 20
SAMPLE = 8_192  # vectors the partition and its classifier are learned from
PARTS = 16
TARGET_RECALL = 0.96
BLOCK = 4_096  # candidates, and queries, compared at a time


def neighbour_graph(rows: np.ndarray, k: int) -> np.ndarray:
    """The k rows with the largest inner product with each row."""
    out = np.empty((len(rows), k), int)
    for start in range(0, len(rows), 1024):
        scores = rows[start:start + 1024] @ rows.T
        scores[np.arange(len(scores)), np.arange(start, start + len(scores))] = -np.inf
        out[start:start + 1024] = np.argpartition(-scores, k - 1, axis=1)[:, :k]
    return out


def balanced_parts(graph: np.ndarray, parts: int, rounds: int = 30) -> np.ndarray:
    """Cut few edges of a graph into parts that differ by a few percent in size.

    From a random deal, nodes move to the part that holds most of their neighbours, largest
    gain first, as long as that part has room.
    """
    rng, n = np.random.default_rng(0), len(graph)
    room, part = n // parts + n // (20 * parts) + 1, rng.permutation(np.arange(n) % parts)
    ends = np.repeat(np.arange(n), graph.shape[1]), graph.ravel()
    for _ in range(rounds):
        votes = np.zeros((n, parts))
        for a, b in (ends, ends[::-1]):
            np.add.at(votes, (a, part[b]), 1)
        best, gain = votes.argmax(1), votes.max(1) - votes[np.arange(n), part]
        size, moving = np.bincount(part, minlength=parts), rng.random(n) < 0.7
        for i in np.argsort(-gain, kind="stable"):
            if gain[i] <= 0:
                break
            if moving[i] and size[best[i]] < room:
                size[part[i]] -= 1
                size[best[i]] += 1
                part[i] = best[i]
    return part


def fit_classifier(rows: np.ndarray, wanted: np.ndarray, steps: int = 300, rate: float = 2.0) -> np.ndarray:
    """Softmax regression of the parts in which a vector and its neighbours lie."""
    inputs = np.c_[rows, np.ones(len(rows))]
    weights = np.zeros((inputs.shape[1], wanted.shape[1]))
    push = np.zeros_like(weights)
    for _ in range(steps):
        odds = inputs @ weights
        odds = np.exp(odds - odds.max(1, keepdims=True))
        push = 0.9 * push + inputs.T @ (odds / odds.sum(1, keepdims=True) - wanted) / len(rows)
        weights -= rate * push
    return weights


def learn_index(sample: np.ndarray, neighbours: int, parts: int, target: float) -> tuple[np.ndarray, int]:
    """The classifier's weights, and how many parts a query must visit.

    That number is the smallest at which the sampled vectors find ``target`` of their neighbours.
    """
    if len(sample) <= 2 * parts:
        return np.zeros((sample.shape[1] + 1, 1)), 1
    scale = np.linalg.norm(sample, axis=1).mean()
    graph = neighbour_graph(sample, min(neighbours, len(sample) - 1))
    part = balanced_parts(graph, parts)
    wanted = np.zeros((len(sample), parts))
    np.add.at(wanted, (np.repeat(np.arange(len(sample)), graph.shape[1]), part[graph].ravel()), 0.5 / graph.shape[1])
    wanted[np.arange(len(sample)), part] += 0.5
    weights = fit_classifier(sample / scale, wanted)
    weights[:-1] /= scale
    odds = np.c_[sample, np.ones(len(sample))] @ weights
    place = np.argsort(np.argsort(-odds, axis=1, kind="stable"), axis=1)
    visits = np.take_along_axis(place, odds.argmax(1)[graph], 1)
    return weights, int(np.searchsorted([(visits < m).mean() for m in range(1, parts + 1)], target)) + 1


def likely_parts(vector: Column, weights: np.ndarray, number: int) -> Column:
    """The parts a vector most likely belongs to, likeliest first."""

    @pandas_udf("array<int>")
    def of_batch(vectors: pd.Series) -> pd.Series:
        odds = np.c_[matrix(vectors), np.ones(len(vectors))] @ weights
        return pd.Series(list(np.argsort(-odds, axis=1, kind="stable")[:, :number].astype(np.int32)))

    return of_batch(vector)


def best_in_block(rows: pd.DataFrame, neighbours: int) -> pd.DataFrame:
    """The nearest candidates of each query in one block, ties to the smaller id."""
    asks, there = rows[rows["query"]], rows[~rows["query"]].sort_values("vec_id")
    found = [pd.DataFrame({"query_id": [], "vec_id": [], "score": []})]
    if len(asks) and len(there):
        queries, candidates = matrix(asks["vector"]), matrix(there["vector"])
        query_ids, ids = asks["vec_id"].to_numpy(), there["vec_id"].to_numpy()
        slack = 1e-12 * np.abs(candidates).max() * np.abs(queries).sum(1)
        for start in range(0, len(asks), 256):
            own = slice(start, start + 256)
            rough = queries[own] @ candidates.T
            rough[query_ids[own, None] == ids] = -np.inf
            k = min(neighbours, rough.shape[1]) - 1
            least = -np.partition(-rough, k, axis=1)[:, k] - slack[own]
            q, c = np.nonzero((rough >= least[:, None]) & (rough > -np.inf))
            # Summed row by row, so that equal vectors have equal scores wherever they stand.
            exact = np.concatenate([np.zeros(0), *((queries[own][q[i:i + 50_000]] * candidates[c[i:i + 50_000]]).sum(1)
                                                   for i in range(0, len(q), 50_000))])
            order = np.lexsort((ids[c], -exact, q))
            q, c, exact = q[order], c[order], exact[order]
            top = np.arange(len(q)) - np.searchsorted(q, q) < neighbours
            found.append(pd.DataFrame({"query_id": query_ids[own][q[top]], "vec_id": ids[c[top]], "score": exact[top]}))
    return pd.concat(found).astype({"query_id": "int64", "vec_id": "int64"})


def scores_in_parts(filed: DataFrame, parts: int, neighbours: int) -> DataFrame:
    """Compare queries and candidates that meet in a part, in blocks of bounded size.

    Reads ``vec_id``, ``vector``, ``query`` and ``parts``: a candidate lies in the first of them, and a
    query visits all. Returns the nearest candidates of each block.
    """
    counts = filed.agg(F.count("*"), F.count_if("query")).first()
    candidate_blocks = -(-counts[0] // (BLOCK * parts)) or 1
    query_blocks = -(-counts[1] // BLOCK) or 1

    def block(part: Column, candidates: Column, queries: Column, query: bool) -> list[Column]:
        return ["vec_id", "vector", F.lit(query).alias("query"), part.alias("part"),
                candidates.alias("candidates"), queries.alias("queries")]

    def dealt(number: int) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(number)).cast("int")

    def every(number: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(number - 1)))

    candidates = filed.select(*block(F.col("parts")[0], dealt(candidate_blocks), every(query_blocks), False))
    queries = (filed.where("query").withColumn("part", F.explode("parts"))
               .select(*block(F.col("part"), every(candidate_blocks), dealt(query_blocks), True)))
    return (candidates.union(queries).groupBy("part", "candidates", "queries")
            .applyInPandas(lambda rows: best_in_block(rows, neighbours), "query_id long, vec_id long, score double"))


def nearest(vectors: DataFrame, is_query: Column, neighbours: int = NEIGHBOURS, parts: int = PARTS,
            target_recall: float = TARGET_RECALL) -> DataFrame:
    """The ``neighbours`` other vectors with the largest inner product with each query.

    Reads ``vec_id`` and ``embedding``; ``is_query`` selects the queries among the rows.
    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score`` in double precision, ties to
    the smaller id. Vectors that are NULL, zero or hold NULL or non-finite numbers take no
    part, nor do rows whose id is NULL. Vectors are compared with those of their own length.

    A neighbour graph of at most ``SAMPLE`` vectors is cut into balanced parts, and a classifier
    learns which parts hold a vector's neighbours. It files every vector under its likeliest part
    and sends each query to as many parts as reach ``target_recall`` on the sample. The most common
    length and all of more than ``SAMPLE`` vectors have such an index each; among the few vectors of
    any other length, a query is compared with all.
    """
    usable = (vectors.where(comparable(F.col("embedding")) & F.col("vec_id").isNotNull())
              .select("vec_id", F.col("embedding").alias("vector"), F.coalesce(is_query, F.lit(False)).alias("query")))
    size = F.size("vector")
    lengths = usable.groupBy(size.alias("size")).count()
    indexed = {r["size"] for r in [*lengths.orderBy(F.desc("count"), "size").take(1), *lengths.where(F.col("count") > SAMPLE).collect()]}
    others = usable.where(~size.isin(*indexed))
    found = scores_in_parts(others.withColumn("parts", F.array(size)), 1, neighbours)
    for length in sorted(indexed):
        same = usable.where(size == length)
        sample = same.select("vector").orderBy(F.xxhash64("vec_id")).limit(SAMPLE).toPandas()["vector"]
        weights, visits = learn_index(matrix(sample), neighbours, parts, target_recall)
        filed = same.withColumn("parts", likely_parts(F.col("vector"), weights, visits))
        found = found.union(scores_in_parts(filed, weights.shape[1], neighbours))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= neighbours)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 nearest neighbours of every twentieth vector among the whole embeddings table."""
    return nearest(spark.read.parquet(table_path(base_dir, "embeddings")), F.col("vec_id") % 20 == 0)
