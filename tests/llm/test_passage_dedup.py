import random
from itertools import combinations

from tablewright.llm.passage_dedup import repeated, shingles


def sentence(rng):
    return " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(rng.randint(3, 20))).capitalize() + "."


def passage(rng, least):
    out = ""
    while len(out.split()) < least:
        out = f"{out} {sentence(rng)}".strip()
    return out


def test_planted_passages_are_found_and_others_left_alone(spark):
    rng = random.Random(8)
    rows, planted = [], {}
    for i in range(400):
        before, after = passage(rng, 60), passage(rng, 60)
        if i % 4 < 2:  # two documents share a passage, the second with a few words changed
            shared = passage(rng, 51) if i % 4 == 0 else shared
            planted[i] = i - i % 4
            cut = rng.randint(1, 30)
            before = " ".join(before.split()[:-cut]) + (" " if i % 3 else "\n") + shared
        rows.append((i, f"{before} {after}", "x"))
    docs = spark.createDataFrame(rows, "doc_id long, text string, content string")
    found = {}
    for r in repeated(docs).collect():
        found.setdefault(r.doc_id, set()).add(r.first_doc_id)
        assert r.removed == (r.doc_id != r.first_doc_id)
    assert found.keys() <= planted.keys() and all(v == {planted[i]} for i, v in found.items())
    assert len(found) >= 0.9 * len(planted)


def test_no_link_is_lost_among_paragraphs_with_a_common_phrase(spark):
    rng = random.Random(10)

    def words(n):
        return ["".join(rng.choices("abcdefgh", k=6)) for _ in range(n)]

    phrase, texts = words(20), []
    for _ in range(60):
        own = words(12)
        texts += [" ".join([*phrase, *own]), " ".join([*phrase, *own[:-1], "changed"])]
    rng.shuffle(texts)
    sets = [shingles(t.encode()) for t in texts]
    alike = [(i, j) for i, j in combinations(range(len(texts)), 2)
             if len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j])]
    group = {r.doc_id: r.component_id
             for r in repeated(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert len(alike) == 60 and all(group[i] == group[j] for i, j in alike)
    assert len(set(group.values())) == 60


def test_similar_paragraphs_and_odd_rows(spark):
    rng = random.Random(9)
    words = ["".join(rng.choices("abcdefgh", k=6)) for _ in range(80)]
    changed = [*words[:40], "other", *words[41:]]
    half = [*words[:40], *("".join(rng.choices("xyz", k=6)) for _ in range(40))]
    texts = {1: " ".join(words), 2: " ".join(changed).upper(), 3: " ".join(half), 4: None, 5: "", 6: "too short",
             7: " ".join(words) + "\n" + " ".join(words), None: " ".join(changed), 8: "w " * 100_000}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = repeated(docs).collect()
    assert {(r.doc_id, r.first_doc_id, r.removed) for r in got} == {(1, 1, False), (2, 1, True), (7, 1, True), (None, 1, True)}
    assert sum(r.doc_id == 7 for r in got) == 2
    assert repeated(docs.limit(0)).count() == 0


def test_passages_in_short_lines_are_found(spark):
    rng = random.Random(11)
    lines = [" ".join("".join(rng.choices("abcdefgh", k=6)) for _ in range(6)) for _ in range(10)]
    verse = "\n".join(lines)
    split = f"{passage(rng, 12)}\nA heading\n{passage(rng, 12)}"
    texts = [f"One\n{verse}\n{passage(rng, 30)}", f"{passage(rng, 30)}\n{verse}\nTwo words", passage(rng, 60),
             f"{split} {passage(rng, 40)}", f"{passage(rng, 40)} {split}"]
    found = {}
    for r in repeated(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect():
        found.setdefault(r.doc_id, set()).update(range(r.start, r.start + r.words))
    assert set(found) == {0, 1, 3, 4}
    assert len(found[0]) >= 55 and len(found[1]) >= 55 and len(found[3]) >= 24
