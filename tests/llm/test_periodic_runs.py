import random

import numpy as np

from tablewright.llm.periodic_runs import SquareCatcher, runs_of, with_runs


def brute_runs(words):
    """Every maximal run by trying each period at each word."""
    found = []
    for q in range(1, len(words) // 4 + 1):
        start = 0
        while start + q < len(words):
            end = start
            while end + q < len(words) and words[end] == words[end + q]:
                end += 1
            length = end - start + q
            own = words[start:start + length]
            smallest = all(any(own[i] != own[i + d] for i in range(length - d)) for d in range(1, q))
            if length >= max(6, 4 * q) and smallest:
                found.append((start, length, q))
            start = end + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def sequences():
    rng = random.Random(5)
    for _ in range(1500):
        words = rng.choices("abcde"[:rng.randint(1, 5)], k=rng.randint(0, 60))
        for _ in range(rng.randint(0, 3)):
            part = rng.choices("abcde", k=rng.randint(1, 12))
            at = rng.randint(0, len(words))
            words[at:at] = (part * 9)[:rng.randint(1, 7 * len(part))]
        yield words


def test_runs_match_trying_every_period():
    for words in sequences():
        assert runs_of([w.encode() for w in words]) == brute_runs(words), words


def test_runs_do_not_depend_on_how_words_arrive():
    rng = random.Random(6)
    for words in list(sequences())[::5]:
        ids, catcher, at = np.array([ord(w) for w in words], np.int64), SquareCatcher(), 0
        while at < len(ids):
            n = rng.randint(1, 9)
            catcher.append(ids[at:at + n], last=at + n >= len(ids))
            at += n
        assert catcher.runs() == brute_runs(words), words


def test_long_text():
    words = [str(i).encode() for i in range(70_000)]
    words[65_000:65_000] = words[100:300] * 5
    assert runs_of(words) == [(65_000, 1000, 200)]
    assert runs_of([b"a"] * 200_000) == [(0, 200_000, 1)]


def test_odd_rows(spark):
    """The texts are made up for this test."""
    rows = [(1, None, "x"), (2, "", "x"), (3, " \n\t", "x"), (4, "no run here", "x"), (5, "a b\na\tb  a b a b c", "x"),
            (5, "a b\na\tb  a b a b c", "x"), (None, "la " * 6, "x"), (6, "a a a a a a", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    got = sorted(((r.doc_id or 0, [tuple(x) for x in r.runs], r.collapsed) for r in with_runs(docs).collect()))
    assert got == [(0, [(0, 6, 1)], "la"), (1, [], ""), (2, [], ""), (3, [], ""), (4, [], "no run here"),
                   (5, [(0, 8, 2)], "a b c"), (5, [(0, 8, 2)], "a b c"), (6, [], "a a a a a a")]
    assert with_runs(docs.limit(0)).count() == 0
