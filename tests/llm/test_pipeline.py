import random
from collections import defaultdict

from pyspark.sql import functions as F

import corpus_pipeline
from tablewright.llm.mixing import tempered_shares


def test_odd_documents_pass_through_all_stages(spark):
    passage = "\n".join(f"this is line {i} of a passage that two of the documents share" for i in range(4))
    rows = [(1, "the first of all documents\n" + passage, "en", "a", 1), (2, passage + "\nsecond text", "en", "b", 1),
            (3, "123", None, "a", 1), (4, None, None, None, None), (5, "same words here now", "en", None, 1),
            (6, "same words here now", "en", "b", 1), (7, "", "en", "b", 1), (None, "no id at all", "en", "b", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars int")
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, "").checkpoint()
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        kept[name] = {r.doc_id: r.text for r in docs.collect()}
    assert list(kept["language identification"]) == [1, 2, 5, 6, None]
    assert kept["line de-duplication"][2] == "second text"
    assert set(kept["near-duplicate removal"]) == {1, 2, 5, None}
    assert kept["source mixing"] == kept["near-duplicate removal"]
    last = corpus_pipeline.STAGES[-1][1](spark, docs, "")
    assert {r.doc_id for r in last.collect()} == {1, 2, 5, None}


def test_documents_that_share_only_an_id_stay(spark):
    rows = [(1, "one two three four"), (1, "quite another text here"), (1, "one two three four"), (2, "quite another text here"),
            (None, "one two three four"), (None, "a text without an id"), (None, "a text without an id"), (3, None), (3, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = dict(corpus_pipeline.STAGES)["near-duplicate removal"](spark, docs, "").collect()
    assert sorted(((r.doc_id, r.text or "") for r in kept), key=str) == sorted(
        [(1, "one two three four"), (1, "quite another text here"), (None, "a text without an id"), (3, "")], key=str)


def test_near_duplicates_are_removed_without_large_broadcasts(spark):
    docs = spark.range(20_000).select(F.col("id").alias("doc_id"), F.concat_ws(" ", F.sha2(F.col("id").cast("string"), 256), "id").alias("text"))
    spark.conf.set("spark.sql.maxBroadcastTableSize", "40m")
    try:
        assert dict(corpus_pipeline.STAGES)["near-duplicate removal"](spark, docs, "").count() == 20_000
    finally:
        spark.conf.unset("spark.sql.maxBroadcastTableSize")


def test_whole_table(spark, sf):
    sequences = defaultdict(int)
    for r in corpus_pipeline.run(spark, sf).collect():
        sequences[r.sequence_id] += r.length
    assert max(sequences.values()) == 2048 and sum(sequences.values()) > 0.98 * 2048 * len(sequences)


def test_any_stretch_of_sequences_holds_the_target_weights(spark, scratch):
    rng = random.Random(3)
    source = {i: "small" if i % 11 == 0 else "large" for i in range(3_300)}
    docs = spark.createDataFrame([(i, "word " * rng.randint(50, 3_000), s) for i, s in source.items()],
                                 "doc_id long, text string, source string")
    shares = tempered_shares(docs)
    target = shares["small"] / sum(shares.values())
    (_, mix), (_, pack) = corpus_pipeline.STAGES[-2:]
    mix(spark, docs, "").write.parquet(f"{scratch}/mixed")
    sequences = defaultdict(lambda: defaultdict(int))
    for r in pack(spark, spark.read.parquet(f"{scratch}/mixed"), "").collect():
        sequences[r.sequence_id][source[r.doc_id]] += r.length
    in_order = [sequences[i] for i in sorted(sequences)]
    for at in range(0, 700, 100):  # the small source lasts for longer than this
        stretch = in_order[at:at + 100]
        small = sum(s["small"] for s in stretch)
        assert abs(small / sum(sum(s.values()) for s in stretch) - target) < 0.08
