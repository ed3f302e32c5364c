import random

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tablewright.llm.line_dedup import delete_later_copies


def brute_force(rows, min_chars):
    """Delete every run of lines of enough characters that starts later than an equal one."""
    texts = {(i, t): t.split("\n") for i, t in rows if t is not None}
    gone = set()
    places = [(key, at) for key in sorted(texts, key=lambda k: k[0]) for at in range(len(texts[key]))]
    for n, (key, at) in enumerate(places):
        lines = texts[key]
        for other, start in places[:n]:
            if lines[at] == texts[other][start]:
                same = [a == b for a, b in zip(lines[at:], texts[other][start:], strict=False)]
                end = at + (same.index(False) if False in same else len(same))
                if sum(map(len, lines[at:end])) >= min_chars:
                    gone |= {(key, k) for k in range(at, end)}
    return sorted((i, None if t is None else "\n".join(
        x for k, x in enumerate(t.split("\n")) if ((i, t), k) not in gone)) for i, t in rows)


def result(spark, rows, min_chars):
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    return sorted((r.doc_id, r.text) for r in delete_later_copies(docs, min_chars).collect())


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.lists(st.sampled_from(["", "a", "bb", "ccc", "dddd"]), max_size=9), min_size=1, max_size=5))
def test_equals_brute_force(spark, texts):
    rows = [(i, "\n".join(t)) for i, t in enumerate(texts)]
    assert result(spark, rows, 4) == brute_force(rows, 4)


def test_long_texts_and_shared_passages(spark):
    rng = random.Random(5)
    passage = [f"passage line {i}" for i in range(21)]
    rows = []
    for i in range(12):
        own = [f"doc {i} line {k} {rng.random()}" for k in range(rng.choice([0, 3, 700]))]
        at = rng.randint(0, len(own))
        rows.append((i, "\n".join([*own[:at], *passage[i % 3:], *own[at:]])))
    assert result(spark, rows, 100) == brute_force(rows, 100)


def test_the_minimum_counts_for_whole_runs(spark):
    lines = [c * 45 for c in "abc"]
    rows = [(1, "\n".join([*lines, "one"])), (2, "\n".join(["two", *lines])), (3, "x" * 120 + "\nend\nof 3"),
            (4, "x" * 120 + "\nend\nof 4"), (5, lines[0]), (6, "end")]
    assert result(spark, rows, 100) == [*rows[:1], (2, "two"), rows[2], (4, "of 4"), *rows[4:]]


def test_a_licence_line_stays_only_in_the_first_document(spark):
    licence = "Licensed under the terms that the file LICENSE states."
    rows = [(i, f"Summary\ntext {i}\n{licence}") for i in range(20)]
    out = delete_later_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.text) for r in out) == [rows[0], *((i, f"Summary\ntext {i}") for i in range(1, 20))]


def test_odd_rows_and_clashing_columns(spark):
    long = "x" * 120
    rows = [(None, long, 1), (1, long, 2), (1, long, 2), (2, None, 3), (3, "", 4), (4, "short", 5), (5, "short", 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, keeps int")
    out = delete_later_copies(docs)
    assert out.columns == docs.columns
    assert sorted(out.collect(), key=str) == sorted(
        [(None, long, 1), (1, "", 2), (1, "", 2), (2, None, 3), (3, "", 4), (4, "short", 5), (5, "short", 5)], key=str)
    assert delete_later_copies(docs.limit(0)).count() == 0
