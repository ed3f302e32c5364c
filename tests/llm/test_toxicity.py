import math
import random

from tablewright.llm.toxicity import BlockMaxIndex, document_toxicity, toxicity


def test_index_finds_the_nearest_examples():
    rng = random.Random(3)
    vectors = [{t: rng.random() + 0.1 for t in rng.sample(range(40), rng.randint(1, 6))} for _ in range(900)]
    vectors += vectors[:50]
    index = BlockMaxIndex(vectors, 40)
    norm = [math.sqrt(sum(w * w for w in v.values())) for v in vectors]
    for _ in range(40):
        query = {t: rng.random() + 0.1 for t in rng.sample(range(40), 4)}
        size = math.sqrt(sum(w * w for w in query.values()))
        all_scores = [(sum(w * v.get(t, 0) for t, w in query.items()) / n / size, i)
                      for i, (v, n) in enumerate(zip(vectors, norm, strict=True))]
        want = sorted(((c, i) for c, i in all_scores if c > 0), key=lambda x: (-round(x[0], 12), x[1]))[:10]
        assert [i for _, i in index.nearest(query, 10)] == [i for _, i in want]


def test_odd_rows(spark):
    """The words are made up for this test."""
    rng = random.Random(4)
    rows = [(i, " ".join(rng.choices("one two three four five six".split(), k=20)) + (" gnarf blurb" if i % 5 == 0 else ""),
             int(i % 5 == 0)) for i in range(200)]
    extra = [(1000, None), (1001, ""), (1002, "gnarf " * 50_000), (1003, "BLURB!"), (1003, "BLURB!"), (None, "one two")]
    docs = spark.createDataFrame([(i, t, "x") for i, t, _ in rows] + [(i, t, "x") for i, t in extra],
                                 "doc_id long, text string, score string")
    labels = spark.createDataFrame([(i, y) for i, _, y in rows] + [(1001, None), (None, 1)], "doc_id long, toxic int")
    got = [(r.doc_id, r.predicted, r.score, r.evidence) for r in toxicity(docs, labels).collect()]
    assert len(got) == 206
    assert {(i, p) for i, p, *_ in got if i is None or i >= 1000} == {(1000, 0), (1001, 0), (1002, 1), (1003, 1), (None, 0)}
    assert all(p == (i % 5 == 0) and 0 <= s <= 1 for i, p, s, _ in got if i is not None and i < 1000)
    assert all(e and all(k % 5 == 0 for k in e) for i, p, _, e in got if p)
    assert {r.score for r in toxicity(docs, labels.limit(0)).collect()} == {0.0}
    assert toxicity(docs.limit(0), labels).count() == 0


def test_held_out_accuracy(spark, sf):
    folder = sf.replace("sf0.01", "sf0.1")
    labels = {r.doc_id: r.toxic for r in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    rows = [(r.score, labels[r.doc_id]) for r in document_toxicity(spark, folder).where("held_out").collect() if r.doc_id in labels]
    toxic, clean = [s for s, y in rows if y], [s for s, y in rows if not y]
    ranked = sum((a > b) + (a == b) / 2 for a in toxic for b in clean) / (len(toxic) * len(clean))
    assert ranked > 0.9 and sum(s >= 0.5 for s in clean) < 0.02 * len(clean)
