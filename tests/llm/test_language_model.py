"""All texts in these tests are made up."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablewright.llm import language_model as lm


def test_trie_finds_each_key():
    rng = np.random.default_rng(1)
    keys = np.unique(np.concatenate([rng.integers(0, 1 << 64, 5000, np.uint64), (7 << 48) + rng.integers(0, 9000, 4000).astype(np.uint64)]))
    values = rng.integers(1, 255, len(keys)).astype(np.uint8)
    half = lm.TrieLevel(keys[::2], values[::2])
    assert (half.find(keys) == np.where(np.arange(len(keys)) % 2 == 0, values, 0)).all()
    assert (lm.TrieLevel(keys[:0], values[:0]).find(keys) == 0).all()


def test_quantised_counts_stay_close_and_in_order():
    counts = np.unique(np.geomspace(1, 1e12, 4000).astype(np.int64))
    back = lm.restored(lm.quantised(counts))
    assert (np.abs(back / counts - 1) < 0.07).all() and (np.diff(back) >= 0).all() and back[0] == 1


def plain_scores(rows, order):
    """Both probabilities of each text, from plain counts of word tuples."""
    def tokens(text):
        return [*"".join(c.lower() if c.isascii() else c for c in text or "").split(), "<end>"]

    counts, learned = Counter(), [tokens(t) for _, t, learn in rows if learn]
    for words in learned:
        for n in range(1, order + 1):
            counts.update(tuple(["<start>"] * (n - 1) + words)[i:i + n] for i in range(len(words)))
    total, distinct = sum(map(len, learned)), len({w for words in learned for w in words})
    for n in range(1, order):
        counts["<start>",] = counts["<start>", "<start>"] = len(learned)
    for doc, text, _ in rows:
        base = score = 0.0
        words = tokens(text)
        for i, word in enumerate(words):
            p = (counts[word,] + 0.1) / (total + 0.1 * (distinct + 1))
            base += math.log10(p)
            for n in range(2, order + 1):
                gram = tuple(["<start>"] * (n - 1) + words)[i:i + n]
                p = (counts[gram] + lm.WEIGHT * p) / (counts[gram[:-1]] + lm.WEIGHT)
            score += math.log10(p)
        yield doc, (len(words), sum(counts[w,] > 0 for w in words), total, base, score)


@pytest.mark.parametrize(("order", "block", "shard"), [(2, 1 << 21, 1 << 22), (3, 50, 300)])
def test_scores_match_plain_counts(spark, monkeypatch, order, block, shard):
    monkeypatch.setattr(lm, "BLOCK", block)
    monkeypatch.setattr(lm, "SHARD", shard)
    rng = random.Random(2)
    rows = [(i, rng.choice([" ", "\n"]).join(rng.choices(["The", "the", "cat", "É", "é", "sat", "on", "a", f"w{i}"], k=rng.randint(0, 30))), i % 4 > 0)
            for i in range(120)]
    rows += [(200, None, True), (201, "", False), (202, "a cat " * 3000, False)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, learns boolean").withColumn("score", F.lit("x")).repartition(3)
    got = {r.doc_id: (r.n_tokens, r.n_known, r.train_tokens, r.base_score, r.score)
           for r in lm.language_model_scores(docs, F.col("learns"), order).collect()}
    want = dict(plain_scores(rows, order))
    assert set(got) == set(want)
    for doc, values in want.items():
        assert got[doc][:3] == values[:3]
        assert got[doc][3] == pytest.approx(values[3], rel=1e-9)
        assert got[doc][4] == pytest.approx(values[4], rel=0.02)


def test_odd_tables(spark):
    docs = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, None)], "doc_id long, text string")
    assert lm.language_model_scores(docs.limit(0), F.lit(True)).count() == 0
    got = lm.language_model_scores(docs, F.lit(False)).collect()
    assert sorted((r.doc_id or 0, r.n_tokens, r.n_known, r.train_tokens) for r in got) == [(0, 1, 0, 0), (1, 3, 0, 0), (1, 3, 0, 0)]


def test_held_out_texts_are_likelier_than_by_single_words(spark, sf):
    held = [r for r in lm.document_scores(spark, sf).collect() if r.held_out]
    assert sum(r.score for r in held) > sum(r.base_score for r in held)
