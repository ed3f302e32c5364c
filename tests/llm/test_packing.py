import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from tablewright.llm.packing import Encoder, near_equal, packed_documents, packed_sequences

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def check(rows, texts, size):
    """Every id is in exactly one piece, and every sequence is gapless."""
    tokenizer = Tokenizer.from_file(FILE)
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append(r)
    assert pieces.keys() == texts.keys()
    for doc_id, own in pieces.items():
        ids = np.array([*tokenizer.encode(texts[doc_id] or "", add_special_tokens=False).ids, 1], "<u4").tobytes()
        at = 0
        for r in sorted(own, key=lambda r: r.start):
            assert r.start == at and r.doc_tokens == len(ids) // 4 and r.length > 0
            assert r.ids_crc32 == zlib.crc32(ids[4 * at:4 * (at + r.length)])
            at += r.length
        assert at == len(ids) // 4
    for own in sequences.values():
        at = 0
        for r in sorted(own, key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= size
    return sum(r.length for r in rows) / (size * len(sequences))


@pytest.mark.parametrize("text", ["", " ", "a", " a b ", "it's 'so' (fine)", "a  b\n\nc \td", "x<|endoftext|> y <|endoftext|>",
                                  "ça va?\nOui, 12,5 %", " a   b", "日本語 の text"])
def test_remembered_words_give_the_tokenizers_ids(text):
    own = Encoder(FILE)
    want = np.array(Tokenizer.from_file(FILE).encode(text, add_special_tokens=False).ids, "<u4").tobytes()
    assert own.encode(text) == want == own.encode(text)


def test_windows_are_near_equal():
    lengths = np.random.default_rng(1).integers(1, 2048, 600)
    windows = near_equal(lengths, 150)
    assert sorted(i for w in windows for i in w) == list(range(600))
    sums = [lengths[w].sum() for w in windows]
    assert max(sums) - min(sums) < 60


def test_odd_rows(spark):
    texts = {1: None, 2: "", 3: "word " * 700, 4: "long text, " * 9_000, 5: "  two  spaces ", 6: "a"}
    docs = spark.createDataFrame([(i, t, 0) for i, t in texts.items()], "doc_id long, text string, start int")
    check(packed_sequences(docs, FILE, 64).collect(), texts, 64)
    assert packed_sequences(docs.limit(0), FILE).count() == 0
    twice = docs.where("doc_id = 6").union(docs.where("doc_id = 6"))
    assert packed_sequences(twice, FILE).count() == 2


@pytest.mark.parametrize("in_order", [False, True])
def test_long_ids_beside_rows_without_an_id(spark, in_order):
    texts = {2 ** 60 + 1: "a " * 300, 2 ** 60 + 3: "b c", None: "no id " * 90}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    check(packed_sequences(docs, FILE, 64, in_order).collect(), texts, 64)


def test_whole_table_with_little_padding(spark, sf):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf}/documents.parquet").collect()}
    assert check(packed_documents(spark, sf).collect(), texts, 2048) > 0.99
