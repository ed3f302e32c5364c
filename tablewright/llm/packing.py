"""Pack tokenised documents into training sequences by Karmarkar-Karp differencing."""

from __future__ import annotations

import heapq
import os
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tablewright.session import table_path

SEQUENCE_TOKENS = 2048
GROUP_DOCUMENTS = 1_000  # documents whose ends are packed together
END_OF_DOCUMENT = 1
KNOWN_WORDS = 400_000  # words an executor's Python process remembers
YIELD_BYTES = 16 << 20

PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"
PACKED = f"{PIECES}, sequence_id long, offset long"


# How a byte-level BPE cuts a text before merging, and the bytes that its vocabulary writes as
# themselves; the others are written as the characters from 256 on, in order.
CUTS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PLAIN_BYTES = [*range(33, 127), *range(161, 173), *range(174, 256)]


class Encoder:
    """Token ids of whole texts as little-endian 32-bit integers.

    A byte-level BPE splits a text before each single space, so the ids of a text are those
    of its words, which are remembered. New words are encoded together from the tokenizer's
    own vocabulary. Texts with white space in a row or a special token go through the
    tokenizer whole.
    """

    def __init__(self, tokenizer_file: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.whole = re.compile("|".join([r"\s\s", *map(re.escape, special)]))
        others = [b for b in range(256) if b not in PLAIN_BYTES]
        written = {chr(b): b for b in PLAIN_BYTES} | {chr(256 + i): b for i, b in enumerate(others)}
        ranks = {bytes(written[c] for c in token): i for token, i in self.tokenizer.get_vocab(False).items()
                 if token not in special}
        self.merges = tiktoken.Encoding("words", pat_str=CUTS, mergeable_ranks=ranks, special_tokens={})
        self.line_end = ranks[b"\n"]
        self.known: dict[str, bytes] = {}

    def encode(self, text: str) -> bytes:
        if self.whole.search(text):
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        words = text.split(" ")
        words[0] = f" {words[0]}"  # no other word holds a blank: this one has none before it
        try:
            return b"".join(map(self.known.__getitem__, words))
        except KeyError:
            if len(self.known) > KNOWN_WORDS:
                self.known.clear()
            self.learn([w for w in set(words) if w not in self.known])
            return b"".join(map(self.known.__getitem__, words))

    def learn(self, words: list[str]) -> None:
        """Remember new words: one by one if they hold a line end, else joined by line ends."""
        joined = []
        for word in words:
            if "\n" in word or word[:1] in ("", " "):
                ids = self.merges.encode_ordinary(word[1:] if word[:1] == " " else f" {word}")
                self.known[word] = np.array(ids, "<u4").tobytes()
            else:
                joined.append(word)
        ids = np.array(self.merges.encode_ordinary("".join(f" {w}\n" for w in joined)), "<u4")
        ends, ids, start = np.flatnonzero(ids == self.line_end).tolist(), ids.tobytes(), 0
        for word, end in zip(joined, ends, strict=True):
            self.known[word] = ids[4 * start:4 * end]
            start = end + 1


@lru_cache(1)
def encoder(tokenizer_file: str) -> Encoder:
    """The process's encoder, which later tasks go on using."""
    return Encoder(tokenizer_file)


def with_position(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` with ``position``, the number of each row in the order of the table.

    A table read from files has the order of its part files and of the rows in them, however the
    files are dealt to tasks; any other has the order of its partitions.
    """
    columns = ["doc_id", "text"]
    try:
        name = F.col("_metadata.file_name")
        rows = docs.select(*columns, F.struct(F.length(name), name).alias("part"), F.col("_metadata.row_index").alias("row"))
    except AnalysisException:
        number = F.monotonically_increasing_id()
        rows = docs.select(*columns, F.shiftright(number, 33).alias("part"), number.bitwiseAND((1 << 33) - 1).alias("row"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row a part
    parts = rows.groupBy("part").agg(F.count("*").alias("n")).select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"))
    return rows.join(F.broadcast(parts), "part").select(*columns, (F.col("base") + F.col("row")).alias("position"))


def document_pieces(docs: DataFrame, tokenizer_file: str, size: int) -> DataFrame:
    """Cut each document into full sequences and one shorter end, which keep its ``position``.

    Only the end carries its token ids, so little more than metadata is shuffled.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer_file).encode
        names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "position", "ids"]
        types = [pa.int64()] * 6 + [pa.binary()]

        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names)

        rows, held = [], 0
        for batch in batches:
            for doc_id, text, position in zip(batch["doc_id"].to_pylist(), batch["text"], batch["position"].to_pylist(), strict=True):
                ids = encode(text.as_py() or "") + np.uint32(END_OF_DOCUMENT).tobytes()
                total = len(ids) // 4
                for start in range(0, total, size):
                    piece = ids[4 * start:4 * (start + size)]
                    end = len(piece) < 4 * size
                    rows.append((doc_id, start, len(piece) // 4, zlib.crc32(piece), total, position, piece if end else None))
                    held += len(piece) * end + 60
                if held > YIELD_BYTES:
                    yield batch_of(rows)
                    rows, held = [], 0
        if rows:
            yield batch_of(rows)

    return docs.select("doc_id", "text", "position").mapInArrow(cut, f"{PIECES}, position long, ids binary")


def near_equal(lengths: np.ndarray, windows: int) -> list[list[int]]:
    """Deal items to windows with near-equal sums, by Karmarkar-Karp multiway differencing.

    At first every item is a partition of its own, with all other windows empty. The two
    partitions with the largest difference between their fullest and emptiest window are merged
    again and again, fullest onto emptiest. Items of a window are chained through ``after``.
    """
    after = np.full(len(lengths), -1)
    heap = [(-int(n), i, np.array([n]), np.array([i]), np.array([i])) for i, n in enumerate(lengths)]
    heapq.heapify(heap)
    for made in range(len(lengths), 2 * len(lengths) - 1):
        (_, _, sums, heads, tails), (_, _, more, more_heads, more_tails) = heapq.heappop(heap), heapq.heappop(heap)
        width = min(windows, len(sums) + len(more))
        left, right = (0, width - len(sums)), (width - len(more), 0)
        total = np.pad(sums, left) + np.pad(more[::-1], right)
        head, tail = (np.pad(x, left, constant_values=-1) for x in (heads, tails))
        head2, tail2 = (np.pad(x[::-1], right, constant_values=-1) for x in (more_heads, more_tails))
        both = (head >= 0) & (head2 >= 0)
        after[tail[both]] = head2[both]
        order = np.argsort(-total, kind="stable")
        spread = total[order[0]] - (total[order[-1]] if width == windows else 0)
        heapq.heappush(heap, (-int(spread), made, total[order], np.where(head >= 0, head, head2)[order],
                              np.where(tail2 >= 0, tail2, tail)[order]))
    out = []
    for item in heap[0][3]:
        out.append([])
        while item >= 0:
            out[-1].append(int(item))
            item = after[item]
    return out


def filled(lengths: np.ndarray, size: int) -> Iterator[tuple[int, int, int, int, int]]:
    """Place items in as few windows of ``size`` as can hold them: item, from, length, window, offset.

    Windows start near-equal; what exceeds one is cut off and moved into the gaps of others.
    """
    windows = max(1, -(-int(lengths.sum()) // size))
    used, excess = np.zeros(windows, int), []
    for window, items in enumerate(near_equal(lengths, windows)):
        for item in items:
            fits = min(int(lengths[item]), size - used[window])
            if fits:
                yield item, 0, fits, window, used[window]
                used[window] += fits
            if fits < lengths[item]:
                excess.append((item, fits))
    gaps = iter(np.flatnonzero(used < size))
    window = next(gaps, None)
    for item, start in excess:
        while start < lengths[item]:
            if used[window] == size:
                window = next(gaps)
            fits = min(int(lengths[item]) - start, size - used[window])
            yield item, start, fits, window, used[window]
            used[window] += fits
            start += fits


def interleaved(full: int, packed: int) -> np.ndarray:
    """New numbers for ``full`` sequences followed by ``packed`` ones, which spread both evenly."""
    at = np.concatenate([(np.arange(n) + 0.5) / max(1, n) for n in (full, packed)])
    return np.argsort(np.argsort(at, kind="stable"), kind="stable")


def packed_sequences(docs: DataFrame, tokenizer_file: str, size: int = SEQUENCE_TOKENS, in_order: bool = False) -> DataFrame:
    """Pack all documents into sequences of at most ``size`` tokens, almost without padding.

    Reads ``doc_id`` and ``text``; NULL texts count as empty. Each document is its token ids
    and an end mark. Returns one row per piece: ``doc_id``, ``start`` (the document's ids before it),
    ``length``, ``ids_crc32``, ``doc_tokens``, ``sequence_id`` and ``offset`` in the sequence.
    Full sequences are cut from long documents first. The ends are dealt at random to groups
    of about ``GROUP_DOCUMENTS``, and each group leaves less than one sequence of padding.
    With ``in_order``, a group is made of documents that follow each other in the table, and
    ``sequence_id`` grows with their position, so sequences read in order keep a mix of sources.
    Every row of a repeated document is packed, and so are rows without an id, whose pieces have none
    either; an empty table gives an empty table.
    """

    def pack(key: tuple, pieces: pd.DataFrame) -> pd.DataFrame:
        pieces = pieces.sort_values(["length", "position", "doc_id", "start"], ascending=[False, True, True, True], ignore_index=True)
        whole = pieces["ids"].isna()
        full, ends = pieces[whole].copy(), pieces[~whole].reset_index(drop=True)
        full["sequence_id"], full["offset"], rows = np.arange(len(full)), 0, []
        if len(ends):
            for item, start, length, window, offset in filled(ends["length"].to_numpy(), size):
                rows.append((item, start, length, len(full) + window, offset))
        cut = pd.DataFrame(rows, columns=["item", "from", "length", "sequence_id", "offset"], dtype="int64")
        ids = ends["ids"].to_numpy()
        cut["ids_crc32"] = [zlib.crc32(ids[i][4 * a:4 * (a + n)]) for i, a, n in zip(cut["item"], cut["from"], cut["length"], strict=True)]
        for name in ("doc_id", "unnamed", "start", "doc_tokens"):
            cut[name] = ends[name].to_numpy()[cut["item"]]
        cut["start"] += cut["from"]
        out = pd.concat([full, cut] if len(full) and len(cut) else [full if len(full) else cut])
        out["doc_id"] = out["doc_id"].astype("Int64").mask(out["unnamed"].astype(bool))
        out = out[["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]]
        if in_order:
            numbers = interleaved(len(full), int(cut["sequence_id"].max()) + 1 - len(full) if len(cut) else 0)
            out["sequence_id"] = numbers[out["sequence_id"].to_numpy(int)]
        out["sequence_id"] += key[0] << 32
        return out

    total = docs.count()
    groups = max(1, round(total / GROUP_DOCUMENTS))
    group = (F.expr(f"position * {groups} div {max(1, total)}") if in_order else
             F.pmod(F.xxhash64("doc_id", "start", "ids_crc32"), F.lit(groups)))
    docs = with_position(docs) if in_order else docs.withColumn("position", F.lit(0).cast("long"))
    # A NULL among the ids of a group would turn the others into floats.
    return (document_pieces(docs, tokenizer_file, size).withColumn("group", group)
            .withColumn("unnamed", F.col("doc_id").isNull()).fillna(0, "doc_id")
            .groupBy("group").applyInPandas(pack, PACKED))


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The whole documents table in sequences of 2048 tokens of the 50k byte-level vocabulary."""
    docs = spark.read.parquet(table_path(base_dir, "documents"))
    return packed_sequences(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
