import itertools

import pytest

from tablewright.llm.mixing import mixed, mixing_schedule, pfair_slots, scheduled, tempered_shares


@pytest.mark.parametrize("shares", [{"a": 1}, {"a": 50, **{str(i): 1 for i in range(50)}}, {"a": 7, "b": 11, None: 3},
                                    {str(i): i + 1 for i in range(30)}])
def test_every_source_stays_within_a_block_of_its_share(shares):
    slots = pfair_slots(shares)
    cycle = sum(shares.values())
    assert sorted(itertools.chain(*slots.values())) == list(range(cycle))
    for name, own in slots.items():
        taken = set(own)
        done = 0
        for t in range(cycle):
            done += t in taken
            assert abs(done - shares[name] * (t + 1) / cycle) < 1


def test_bad_shares_are_refused():
    for shares in ({"a": 0}, {"a": 10 ** 6}):
        with pytest.raises(ValueError):
            pfair_slots(shares)


def test_odd_rows_keep_their_columns(spark):
    rows = [(1, "a", "x" * 25, 1), (1, "a", "x" * 25, 1), (None, "a", None, 2), (2, None, "", 3), (3, "b", "y" * 300, 4),
            (4, "unlisted", "z", 5)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, slot int")
    out = mixed(docs, {"a": 2, "b": 1, None: 1}, block_chars=10)
    assert out.columns == docs.columns
    got = [tuple(r) for r in out.collect()]
    assert sorted(got, key=str) == sorted(rows, key=str) and got[-1][1] == "unlisted"
    assert mixed(docs.limit(0), tempered_shares(docs.limit(0))).count() == 0


def test_many_sources(spark):
    docs = spark.range(3_000).selectExpr("id AS doc_id", "concat('s', id % 1500) AS source", "repeat('x', 10 + int(id % 1500)) AS text")
    rows = scheduled(docs, tempered_shares(docs), block_chars=10, keep="doc_id").select("source", "block", "slot", "release", "deadline").collect()
    assert len(rows) == 3_000 and all(r.release <= r.slot < r.deadline for r in rows)
    assert len({(r.source, r.block) for r in rows}) == len({r.slot for r in rows})


def test_blocks_fill_up_and_interleave(spark, sf):
    docs = spark.read.parquet(f"{sf}/documents.parquet")
    shares = tempered_shares(docs)
    rows = scheduled(docs, shares, block_chars=2_000).select("source", "row.doc_id", "chars", "block", "slot", "release",
                                                             "deadline", "offset").collect()
    assert len(rows) == docs.count() == mixing_schedule(spark, sf).count()
    assert all(r.release <= r.slot < r.deadline for r in rows)
    for _, own in itertools.groupby(sorted(rows, key=lambda r: (r.source, r.offset, r.chars)), key=lambda r: r.source):
        at = 0
        for r in own:
            assert r.offset == at and r.block == at // 2_000
            at += r.chars
