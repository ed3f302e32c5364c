import numpy as np
import pytest
from pyspark.sql import functions as F

from tablewright.llm.embedding_dedup import near_duplicates, passes_needed
from tablewright.llm.nearest import nearest, nearest_vectors

SCHEMA = "vec_id long, embedding array<float>, component string"
ODD = [(900, None), (901, [0.0] * 16), (902, [None, *[1.0] * 15]), (903, [float("nan")] * 16), (904, [float("inf")] * 16),
       (905, []), (906, [1.0, 2.0]), (907, [2.0, 4.0])]


def vectors(seed, groups=40, alone=400):
    """Made-up vectors: some far apart, and groups of up to 60 within a small angle."""
    rng = np.random.default_rng(seed)
    rows = [*rng.standard_normal((alone, 16))]
    for g in range(groups):
        centre = rng.standard_normal(16)
        rows += [centre + rng.uniform(0, 0.2) * rng.standard_normal(16) for _ in range(60 if g == 0 else 3)]
    return [r.astype(np.float32).tolist() for r in rng.permutation(rows)]


def test_links_and_groups_equal_brute_force(spark):
    rows = vectors(1)
    rows += rows[:25]
    table = spark.createDataFrame([(i, v, "x") for i, v in [*enumerate(rows), *ODD]], SCHEMA)
    got = {r.vec_id: r for r in near_duplicates(table).collect()}
    unit = np.array(rows, np.float64)
    unit /= np.linalg.norm(unit, axis=1)[:, None]
    linked = unit @ unit.T >= 0.95
    group = np.arange(len(rows))
    while ((lower := np.where(linked, group, len(rows)).min(1)) != group).any():
        group = lower
    assert [got[i].n_links for i in range(len(rows))] == (linked.sum(1) - 1).tolist()
    assert [got[i].component_id for i in range(len(rows))] == group.tolist()
    assert all(got[i].kept == (group[i] == i) for i in range(len(rows)))
    assert [(got[i].n_links, got[i].component_id) for i, _ in ODD] == [*((0, i) for i in range(900, 906)), (1, 906), (1, 906)]
    assert near_duplicates(table.limit(0)).count() == 0


@pytest.mark.parametrize("count", [1_000, 10**6, 10**8, 10**10])
def test_passes_keep_the_share_of_missed_pairs(count):
    """A pair at cosine 0.95 is on one side of a random plane in 89.9 % of cases."""
    together = 0.899 ** max(0, np.log2(count / 256))
    assert (1 - together) ** passes_needed(count, 0.95, 256) <= 0.006
    assert passes_needed(count, 0.95, 256) <= 80


def exact(rows, queries, k):
    """Brute force, with the ids of all rows."""
    return {q: sorted(((-float((np.float64(rows[q]) * np.float64(v)).sum()), i) for i, v in rows.items() if i != q))[:k]
            for q in queries}


def test_neighbours_of_odd_rows(spark):
    rows = dict(enumerate(vectors(2, 2, 10)[:30] + [[1.0] * 16] * 30))
    table = spark.createDataFrame([(i, v, "x") for i, v in [*rows.items(), *ODD]], SCHEMA)
    got = nearest(table, F.col("vec_id") % 4 == 0, neighbours=5, target_recall=1.0).collect()
    short = nearest(table, F.col("vec_id") >= 900, neighbours=5).collect()
    assert sorted((r.query_id, r["rank"], r.vec_id, r.score) for r in short) == [(906, 1, 907, 10.0), (907, 1, 906, 10.0)]
    want = exact(rows, range(0, 60, 4), 5)
    assert sorted((r.query_id, r["rank"], r.vec_id) for r in got) == [
        (q, k + 1, i) for q, own in want.items() for k, (_, i) in enumerate(own)]
    assert all(r.score == pytest.approx(-want[r.query_id][r["rank"] - 1][0], abs=1e-12) for r in got)
    assert nearest(table.limit(0), F.lit(True)).count() == 0


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_recall_on_stored_vectors(spark, sf, scale):
    folder = sf.replace("sf0.01", scale)
    rows = {r.vec_id: r.embedding for r in spark.read.parquet(f"{folder}/embeddings.parquet").collect()}
    found = {}
    for r in nearest_vectors(spark, folder).collect():
        found.setdefault(r.query_id, set()).add(r.vec_id)
    ids, all_rows = np.array(list(rows)), np.array(list(rows.values()), np.float64)
    hits = []
    for q in (i for i in rows if i % 20 == 0):
        scores = all_rows @ np.float64(rows[q])
        scores[ids == q] = -np.inf
        hits.append(len(found[q] & set(ids[np.argsort(-scores)[:20]].tolist())) / 20)
    assert np.mean(hits) >= 0.9
