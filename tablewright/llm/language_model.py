"""Probabilities of texts under an n-gram model of the corpus, kept as Elias-Fano tries."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.session import run_folder, table_path

ORDER = 2  # words in the longest n-gram
BLOCK = 1 << 21  # tokens of the documents that are counted and scored together
SHARD = 1 << 22  # tokens for each part of a trie level
WEIGHT = 200.0  # how many observations the shorter n-grams' estimate counts for
EXTRA = 0.1  # added to the count of every word
STEPS = 6  # quantised counts for each doubling
END = b" "  # no word holds a blank
LOW = np.uint64(48)
LOW_MASK = np.uint64((1 << 48) - 1)


def mixed(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """One 64-bit hash for each pair of hashes, which tells the pairs' order."""
    both = (left * np.uint64(0x9E3779B97F4A7C15) + right) * np.uint64(0xD6E8FEB86659FD93)
    both = (both ^ both >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return both ^ both >> np.uint64(29)


def packed(values: np.ndarray) -> bytes:
    """Integers stored byte by byte, all lowest bytes first, which compresses well."""
    return np.ascontiguousarray(values.view(np.uint8).reshape(len(values), values.itemsize).T).tobytes()


def unpacked(data: bytes, kind: str) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(size, len(data) // size).T).view(kind).ravel()


class TrieLevel:
    """Counts of n-grams of one length, found by context and then by successor.

    The upper 16 bits of a key come from the n-gram's context, the lower 48 tell the successor
    relative to it. The sorted keys are an Elias-Fano sequence: the lower parts lie side by side in
    six bytes each, and the upper ones are a row of bits, a one for each key and a zero where the next
    value begins. Its zeros are the monotone pointers from a context to its successors.
    """

    def __init__(self, keys: np.ndarray, values: np.ndarray) -> None:
        self.low = np.ascontiguousarray(keys).view(np.uint8).reshape(-1, 8)[:, :6].copy()
        bits = np.zeros(len(keys) + (1 << 16), bool)
        bits[(keys >> LOW).astype(np.int64) + np.arange(len(keys))] = True
        self.high, self.values = np.packbits(bits), values

    def pointers(self) -> np.ndarray:
        """Where the successors of each context begin, and the end."""
        zeros = np.flatnonzero(np.unpackbits(self.high, count=len(self.low) + (1 << 16)) == 0)
        return np.concatenate([[0], zeros - np.arange(1 << 16)])

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The value of each key, 0 for unknown ones, by a search among its context's successors."""
        if not len(self.low):
            return np.zeros(len(keys), self.values.dtype)
        context, wanted, pointers = (keys >> LOW).astype(np.int64), keys & LOW_MASK, self.pointers()
        first, end = pointers[context], pointers[context + 1]
        last = end.copy()
        while (open_ := first < last).any():
            middle = np.where(open_, (first + last) // 2, 0)
            less = open_ & (self._lower(middle) < wanted)
            first, last = np.where(less, middle + 1, first), np.where(less | ~open_, last, middle)
        at = np.minimum(first, len(self.low) - 1)
        return np.where((first < end) & (self._lower(at) == wanted), self.values[at], 0)

    def _lower(self, at: np.ndarray) -> np.ndarray:
        whole = np.zeros((len(at), 8), np.uint8)
        whole[:, :6] = self.low[at]
        return whole.view(np.uint64).ravel()


def quantised(counts: np.ndarray) -> np.ndarray:
    """Counts from 1 on as one byte each, in even steps of their logarithm."""
    return np.minimum(255, np.rint(STEPS * np.log2(counts)) + 1).astype(np.uint8)


def restored(codes: np.ndarray) -> np.ndarray:
    return np.where(codes > 0, 2.0 ** ((codes.astype(float) - 1) / STEPS), 0.0)


def ngrams(words: np.ndarray, lengths: np.ndarray, order: int) -> Iterator[np.ndarray]:
    """For n from 1 to ``order``, the key of the n-gram that ends at each token.

    Before its first word a text has a start mark, so every token has an n-gram of each length.
    """
    starts = np.concatenate([[0], np.cumsum(lengths)[:-1]])
    grams = words
    yield mixed(np.zeros_like(words), words)
    for n in range(2, order + 1):
        context = np.roll(grams, 1)
        context[starts] = n
        grams = mixed(context, words)
        yield context & ~LOW_MASK | grams & LOW_MASK


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents as numbers into a list of their distinct words, the most frequent first."""
    ids: list = []
    learns: list[bool] = []
    lengths: list[int] = []
    numbers: dict[bytes, int] = {}
    tokens: list[np.ndarray] = []
    made = total = 0

    def block() -> pa.RecordBatch:
        all_tokens = np.concatenate(tokens)
        order = np.argsort(-np.bincount(all_tokens), kind="stable")
        place = np.empty(len(order), np.uint32)
        place[order] = np.arange(len(order))
        words = np.fromiter(map(xxhash.xxh64_intdigest, numbers), np.uint64, len(numbers))[order]
        known = int(np.array(lengths)[np.array(learns)].sum())
        return pa.RecordBatch.from_arrays([
            pa.array([(TaskContext.get().partitionId() << 32) + made]), pa.array([total]), pa.array([known]),
            pa.array([ids], pa.list_(batch.schema.field("doc_id").type)), pa.array([np.array(learns).tobytes()], pa.binary()),
            pa.array([np.array(lengths, np.int64).tobytes()], pa.binary()), pa.array([packed(words)], pa.binary()),
            pa.array([packed(place[all_tokens])], pa.binary())],
            ["block", "n", "n_learned", "ids", "learns", "lengths", "words", "tokens"])

    for batch in batches:
        for doc, learn, text in zip(batch["doc_id"].to_pylist(), batch["learns"].to_pylist(), batch["text"], strict=True):
            words = (text.as_py() or "").encode().lower().split()
            words.append(END)
            tokens.append(np.array([numbers.setdefault(w, len(numbers)) for w in words], np.uint32))
            ids.append(doc)
            learns.append(bool(learn))
            lengths.append(len(words))
            total += len(words)
            if total >= BLOCK:
                yield block()
                made, total = made + 1, 0
                for held in (ids, learns, lengths, numbers, tokens):
                    held.clear()
    if total:
        yield block()


def _asked(order: int, shards: int):
    """Each block's distinct n-grams with their counts in documents to learn from, by shard."""

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                lengths = np.frombuffer(row["lengths"], np.int64)
                learned = np.repeat(np.frombuffer(row["learns"], bool), lengths)
                words = unpacked(row["words"], "<u8")[unpacked(row["tokens"], "<u4")]
                for n, grams in enumerate(ngrams(words, lengths, order), 1):
                    keys, at = np.unique(grams, return_inverse=True)
                    counts = np.bincount(at, learned, len(keys)).astype(np.uint32)
                    shard = (keys & LOW_MASK) % np.uint64(shards)
                    for s in range(shards) if n == 1 else np.unique(shard).tolist():
                        own = shard == s
                        yield pa.RecordBatch.from_pydict({
                            "level": pa.array([n], pa.int32()), "shard": pa.array([s], pa.int64()), "block": [row["block"]],
                            "keys": pa.array([packed(keys[own])], pa.binary()), "counts": pa.array([packed(counts[own])], pa.binary())})
    return ask


def _answered(asked: pa.Table) -> pa.Table:
    """Build one shard of a trie level from all blocks' counts and look every block's n-grams up."""
    level = asked["level"][0].as_py()
    keys = [unpacked(k.as_py(), "<u8") for k in asked["keys"]]
    counts = np.concatenate([unpacked(c.as_py(), "<u4") for c in asked["counts"]])
    learned = counts > 0
    known, at = np.unique(np.concatenate(keys)[learned], return_inverse=True)
    sums = np.bincount(at, counts[learned], len(known)).astype(np.int64)
    trie = TrieLevel(known, sums if level == 1 else quantised(sums))
    return pa.table({"block": asked["block"], "level": asked["level"], "shard": asked["shard"],
                     "distinct": pa.array([len(known)] * len(keys), pa.int64()),
                     "found": pa.array([packed(trie.find(k)) for k in keys], pa.binary())})


def language_model_scores(docs: DataFrame, learns: F.Column, order: int = ORDER) -> DataFrame:
    """Score all texts by an n-gram model learned from the rows where ``learns`` holds.

    Reads ``doc_id`` and ``text``. Letters A-Z are lower-cased, words are separated by ASCII white space,
    and a text ends with a token of its own. Returns for every row ``doc_id``, ``learned``, ``n_tokens``,
    ``n_known`` (tokens seen in learning), ``train_tokens`` (all tokens learned from) and two log10
    probabilities of the text: ``base_score`` by single words, each count raised by 0.1, and ``score``
    by n-grams. The estimate for an n-gram is its share of its context's occurrences, together with
    ``WEIGHT`` observations that follow the estimate without the first word of the context.

    A NULL or empty text holds only its end. Repeated rows count as often as they occur. An empty
    table gives an empty one, and one without rows to learn from has N = V = 0.

    Documents are read in blocks of some two million tokens. The distinct n-grams of a block travel
    to the shards of the trie, dealt by a hash of the whole n-gram, so a frequent word loads no single
    task; each comes once a block however often it occurs. The counts found travel back.
    """
    spark = docs.sparkSession
    kind = docs.schema["doc_id"].dataType.simpleString()
    folder = run_folder(spark, "language-model-blocks")
    (docs.select("doc_id", "text", learns.alias("learns")).mapInArrow(
        _blocks, f"block long, n long, n_learned long, ids array<{kind}>, learns binary, lengths binary, words binary, tokens binary")
     .write.option("compression", "zstd").parquet(folder))
    blocks = spark.read.parquet(folder)
    tokens, known = blocks.agg(F.coalesce(F.sum("n"), F.lit(0)), F.coalesce(F.sum("n_learned"), F.lit(0))).first()
    learned_docs = docs.where(learns).count()
    shards = -(-tokens // SHARD) or 1
    answers = (blocks.select("block", "learns", "lengths", "words", "tokens")
               .mapInArrow(_asked(order, shards), "level int, shard long, block long, keys binary, counts binary")
               .groupBy("level", "shard").applyInArrow(_answered, "block long, level int, shard long, distinct long, found binary"))

    def score(block: pa.Table, found: pa.Table) -> pa.Table:
        row = block.to_pylist()[0]
        lengths = np.frombuffer(row["lengths"], np.int64)
        starts = np.concatenate([[0], np.cumsum(lengths)[:-1]])
        words = unpacked(row["words"], "<u8")[unpacked(row["tokens"], "<u4")]
        parts = {(r["level"], r["shard"]): r for r in found.to_pylist()}
        distinct = sum(r["distinct"] for (level, _), r in parts.items() if level == 1)
        seen = probability = base = None
        for n, grams in enumerate(ngrams(words, lengths, order), 1):
            keys, at = np.unique(grams, return_inverse=True)
            shard = (keys & LOW_MASK) % np.uint64(shards)
            counts = np.zeros(len(keys))
            for s in np.unique(shard).tolist():
                codes = unpacked(parts[n, s]["found"], "<i8" if n == 1 else "u1")
                counts[shard == s] = codes if n == 1 else restored(codes)
            counts = counts[at]
            if n == 1:
                probability = base = (counts + EXTRA) / (known + EXTRA * (distinct + 1))
                n_known = np.add.reduceat(counts > 0, starts, dtype=np.int64)
            else:
                context = np.roll(seen, 1)
                context[starts] = learned_docs
                probability = (np.minimum(counts, context) + WEIGHT * probability) / (context + WEIGHT)
            seen = counts
        return pa.table({
            "doc_id": pa.array(row["ids"], block.schema.field("ids").type.value_type),
            "learned": np.frombuffer(row["learns"], bool), "n_tokens": lengths, "n_known": n_known,
            "train_tokens": np.full(len(lengths), known), "base_score": np.add.reduceat(np.log10(base), starts),
            "score": np.add.reduceat(np.log10(probability), starts)})

    return blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(score, (
        f"doc_id {kind}, learned boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"))


def document_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Log probabilities of all documents, learned from nine tenths of them.

    ``held_out`` marks the tenth, by a checksum of the id, that the model did not learn from.
    """
    docs = spark.read.parquet(table_path(base_dir, "documents"))
    learns = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 != 0
    return language_model_scores(docs, learns).select(
        "doc_id", (~F.col("learned")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
