"""Near-duplicate vectors by sorted projection passes."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm.components import connected_components
from tablewright.llm.vectors import comparable, unit_rows
from tablewright.session import table_path

MIN_COSINE = 0.95
LEAST_PASSES = 12
MISSED = 0.005  # share of lone pairs at the least cosine that no pass may bring together
WINDOW = 256
HASH_BITS = 63
BLOCK = 2_048  # vectors of one group compared with as many others at a time


def passes_needed(vectors: int, min_cosine: float, window: int) -> int:
    """How many passes leave at most ``MISSED`` of the pairs apart, whatever the number of vectors.

    A pair shares a window if no plane parts it among the first ones, which cut the vectors into
    cells of about ``window``. The more vectors there are, the more planes that takes.
    """
    parted = math.acos(min(1.0, max(0.0, min_cosine))) / math.pi
    met = (1 - parted) ** max(0.0, math.log2(max(1, vectors) / window))
    return LEAST_PASSES if met == 1 else max(LEAST_PASSES, math.ceil(math.log(MISSED) / math.log1p(-met)))


def sort_keys(vectors: DataFrame, passes: int) -> DataFrame:
    """One row per vector and pass, with the signs of random projections as one integer."""

    def project(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for size, same in batch.groupby(batch["vector"].map(len)):
                rows = unit_rows(same["vector"])
                for k in range(passes):
                    planes = np.random.default_rng([k, size]).standard_normal((size, HASH_BITS))
                    keys = (rows @ planes > 0) @ (1 << np.arange(HASH_BITS, dtype=np.int64)[::-1])
                    yield pd.DataFrame({"pass": k, "size": size, "key": keys, "id": same["id"].to_numpy(),
                                        "vector": same["vector"].to_numpy()})

    vector = vectors.schema["vector"].dataType.simpleString()
    return vectors.mapInPandas(project, f"pass int, size int, key long, id long, vector {vector}")


def window_links(batches: Iterator[pd.DataFrame], min_cosine: float, window: int) -> Iterator[pd.DataFrame]:
    """Links that connect all vectors found alike among each one and the ``window`` before it.

    Of the links in a window, one that follows from two others through a vector between its
    ends is left out, so that a group of alike vectors yields a chain and not all its pairs.
    """
    last = None
    for batch in batches:
        batch = batch if last is None else pd.concat([last, batch], ignore_index=True)
        begin = 0 if last is None else len(last)
        for _, run in batch.groupby(["size", "pass"], sort=False):
            rows, ids = unit_rows(run["vector"]), run["id"].to_numpy()
            for start in range(0, len(run), window):
                low, high = max(0, start - window), min(len(run), start + window)
                if run.index[high - 1] < begin:
                    continue
                alike = np.tril(rows[low:high] @ rows[low:high].T >= min_cosine, -1)
                if alike.sum() > high - low:
                    steps = alike.astype(np.float32)
                    alike &= steps @ steps == 0
                later, earlier = np.nonzero(alike)
                near = (later - earlier <= window) & (later >= start - low)
                if near.any():
                    yield pd.DataFrame({"a": ids[low:high][later[near]], "b": ids[low:high][earlier[near]]})
        last = batch.tail(window).reset_index(drop=True)


def count_links(pairs: pd.DataFrame, min_cosine: float) -> pd.DataFrame:
    """For two blocks of one group, or one block and itself, the vectors each one is linked with."""
    first = pairs["block"] == pairs["low"]
    one, two = pairs[first], pairs[~first] if (pairs["low"] != pairs["high"]).any() else pairs
    alike = unit_rows(one["vector"]) @ unit_rows(two["vector"]).T >= min_cosine
    out = [pd.DataFrame({"id": one["id"], "linked": alike @ two["copies"].to_numpy()})]
    if one is not two and len(two) and (pairs["low"] != pairs["high"]).any():
        out.append(pd.DataFrame({"id": two["id"], "linked": one["copies"].to_numpy() @ alike}))
    return pd.concat(out)


def near_duplicates(vectors: DataFrame, min_cosine: float = MIN_COSINE, passes: int | None = None,
                    window: int = WINDOW) -> DataFrame:
    """Link vectors whose cosine is at least ``min_cosine`` and name the groups they form.

    Reads ``vec_id`` and ``embedding`` and returns for every row ``vec_id``, ``n_links`` (other
    vectors linked directly), ``component_id`` (smallest id reachable) and ``kept`` (whether that is
    its own). Vectors that are NULL, zero or hold NULL or non-finite numbers, and those of
    another length, link with nothing. Equal vectors are compared once.

    Each pass sorts all vectors by other random hyperplanes and compares each with the
    ``window`` before it in its partition; a pair missed in one pass is met in others. With a
    million vectors a pair at cosine 0.95 shares a window in about a quarter of the passes, a
    pair at 0.99 in more than half. Unless ``passes`` is given, their number grows with the table so
    that the share of missed pairs does not. The groups joined from all passes are then compared
    block by block, so the links inside them are counted in full.
    """
    spark = vectors.sparkSession
    usable = vectors.where(comparable(F.col("embedding")) & F.col("vec_id").isNotNull())
    distinct = (usable.groupBy(F.col("embedding").alias("vector"))
                .agg(F.min("vec_id").alias("id"), F.count("*").alias("copies")).checkpoint())
    count = distinct.count()
    passes = passes or passes_needed(count, min_cosine, window)
    # Windows end with their partition, so a partition holds many of them.
    partitions = max(1, min(int(spark.conf.get("spark.sql.shuffle.partitions")), count * passes // (64 * window)))
    order = ["size", "pass", "key", "id"]
    links = (sort_keys(distinct.select("id", "vector"), passes).repartitionByRange(partitions, *order)
             .sortWithinPartitions(*order)
             .mapInPandas(lambda batches: window_links(batches, min_cosine, window), "a long, b long"))
    groups = connected_components(links).checkpoint()

    sizes = groups.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    members = (groups.join(sizes, "component").join(distinct, F.col("node") == F.col("id"))
               .withColumn("block", F.pmod(F.xxhash64("id"), "blocks").cast("int"))
               .select("component", "id", "copies", "vector", "block", other)
               .withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other")))
    linked = (members.groupBy("component", "low", "high")
              .applyInPandas(lambda pairs: count_links(pairs, min_cosine), "id long, linked long")
              .groupBy("id").agg(F.sum("linked").alias("linked")))
    known = (distinct.join(linked, "id", "left").join(groups, F.col("id") == F.col("node"), "left")
             .select("vector", F.coalesce("linked", "copies").alias("alike"), F.coalesce("component", "id").alias("group")))
    named = usable.join(known, F.col("embedding") == F.col("vector")).select(
        "vec_id", (F.col("alike") - 1).alias("n_links"), F.col("group").alias("component_id"))
    alone = vectors.where(~comparable(F.col("embedding")) | F.col("vec_id").isNull()).select(
        "vec_id", F.lit(0).cast("long"), F.col("vec_id"))
    return named.union(alone).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def near_duplicate_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Links and groups of the whole embeddings table at cosine 0.95."""
    return near_duplicates(spark.read.parquet(table_path(base_dir, "embeddings")))
