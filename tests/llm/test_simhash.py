import random

import pytest
import xxhash
from pyspark.sql import functions as F

from tablewright.llm.components import connected_components
from tablewright.llm.simhash import near_fingerprints, simhash_groups


def reference_print(text):
    """Bit by bit, as the definition reads."""
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    for white in "\t\n\x0b\x0c\r":
        lowered = lowered.replace(white, " ")
    words = [w for w in lowered.split(" ") if w]
    if not words:
        return 0
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def smallest_reachable(nodes, linked):
    root = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a in nodes:
            for b in nodes:
                if linked(a, b) and root[a] > root[b]:
                    root[a], changed = root[b], True
    return root


def test_groups_equal_brute_force(spark):
    long_text = " ".join(f"word{i % 977}" for i in range(150_000))
    texts = [None, "", " \t ", "One two", "one TWO", "É two three four", "é two three four", "a b c d e",
             "a b c d e", long_text, long_text + " end", "a\x0bb\x0cc d e", "x"]
    rows = [(i + 10, t, "clash", i) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id string, print int")
    got = {r.doc_id: r for r in simhash_groups(docs).collect()}
    prints = {i: reference_print(t) for i, t, *_ in rows}
    assert {i: r.fingerprint for i, r in got.items()} == {i: f"{p:016x}" for i, p in prints.items()}
    want = smallest_reachable(list(prints), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 2)
    assert {i: r.component_id for i, r in got.items()} == want


def test_repeated_rows_null_ids_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, "a b c"), (3, "a b c"), (3, "a b c")], "doc_id long, text string")
    assert sorted(r.component_id for r in simhash_groups(docs).collect()) == [3, 3, 3]
    assert simhash_groups(docs.limit(0)).count() == 0


def test_fingerprints_up_to_two_bits_apart_are_joined(spark):
    base = 0x0F0F_1234_5678_9ABC
    prints = [base, base ^ 1, base ^ 1 ^ (1 << 40), base ^ (7 << 20), base ^ (31 << 50), 0, -1, -1 ^ (1 << 62)]
    table = spark.createDataFrame([(p,) for p in prints], "p long")
    got = {r.node: r.component for r in connected_components(near_fingerprints(table, 2)).collect()}
    want = smallest_reachable(prints, lambda a, b: ((a ^ b) & (2 ** 64 - 1)).bit_count() <= 2)
    assert {p: got.get(p, p) for p in prints} == want


@pytest.mark.parametrize("max_bits, crowd", [(0, 1), (1, 6), (2, 1), (2, 6), (2, 1_000), (3, 6), (3, 1_000), (5, 1_000)])
def test_every_distance_against_brute_force(spark, max_bits, crowd):
    rng = random.Random(max_bits)
    prints = {0, -1}
    for _ in range(12):
        own = rng.getrandbits(64)
        for _ in range(8):
            prints.add((own ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, max_bits)))) - (1 << 63))
    table = spark.createDataFrame([(p,) for p in prints], "p long")
    got = {r.node: r.component for r in connected_components(near_fingerprints(table, max_bits, crowd)).collect()}
    want = smallest_reachable(prints, lambda a, b: ((a ^ b) & (2 ** 64 - 1)).bit_count() <= max_bits)
    assert {p: got.get(p, p) for p in prints} == want


def test_lookups_are_never_broadcast(spark):
    """Each of these fingerprints is looked up under 66 values, which takes some 20 MB for all of them."""
    docs = spark.range(5_000).select(F.col("id").alias("doc_id"), F.concat_ws(" ", F.sha2(F.col("id").cast("string"), 256), "id").alias("text"))
    spark.conf.set("spark.sql.maxBroadcastTableSize", "4m")
    try:
        assert simhash_groups(docs).count() == 5_000
    finally:
        spark.conf.unset("spark.sql.maxBroadcastTableSize")


def test_groups_are_never_broadcast(spark):
    """Even the smallest broadcast of links or groups takes a megabyte, so none may happen below that."""
    docs = spark.range(500).select(F.col("id").alias("doc_id"), F.concat(F.lit("one two three "), F.col("id") % 50).alias("text"))
    spark.conf.set("spark.sql.maxBroadcastTableSize", "1k")
    try:
        linked = connected_components(near_fingerprints(spark.range(500), 2)).collect()
        groups = simhash_groups(docs).collect()
    finally:
        spark.conf.unset("spark.sql.maxBroadcastTableSize")
    assert {r.node: r.component for r in linked} == dict.fromkeys(range(500), 0)
    assert {r.doc_id: r.component_id for r in groups} == {i: i % 50 for i in range(500)}


def test_components_of_chains_stars_and_pairs(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(5, i) for i in range(6, 40)] + [(9, 1), (70, 71), (80, 80)]
    table = spark.createDataFrame([*links, (None, 3)], "high long, low long")
    got = {r.node: r.component for r in connected_components(table).collect()}
    assert got == {**{i: 100 for i in range(100, 161)}, **{i: 1 for i in (1, *range(5, 40))}, 70: 70, 71: 70}
