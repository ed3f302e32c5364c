"""Language identification by rank-order n-gram profiles (Cavnar and Trenkle, 1994)."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from tablewright.session import table_path

UNDETERMINED = "und"
PROFILE_SIZE = 400  # most frequent n-grams kept of a document and of a language
LONGEST = 3  # characters in the longest n-gram
SLICE = 1 << 20  # characters counted at a time, and the rest of the last word
NO_LETTER = re.compile(r"[\W\d_]")

# For each 16-bit character: itself in lower case if it is a letter, else 0.
LETTERS = np.array([ord(c.lower()) if c.isalpha() and len(c.lower()) == 1 else ord(c) * c.isalpha()
                    for c in map(chr, range(1 << 16))], np.uint64)


def ngrams(text: str) -> np.ndarray:
    """The n-grams of one to three characters inside a text's words, each as one integer.

    A word is a run of letters with one blank on either side; blanks alone are no n-gram.
    Letters beyond the 16-bit range are folded into it.
    """
    codes = np.frombuffer(f" {text} ".encode("utf-32-le", "surrogatepass"), "<u4")
    wide = codes >= 1 << 16
    chars = LETTERS[codes & 0xFFFF] if not wide.any() else np.where(
        wide & np.array([chr(c).isalpha() for c in codes]), codes & 0xFFFF | 0x8000, LETTERS[codes & 0xFFFF] * ~wide)
    chars = chars.astype(np.uint64)
    blank = chars == 0
    keep = np.ones(len(chars), bool)
    keep[1:] = ~(blank[1:] & blank[:-1])
    chars, blank = chars[keep], blank[keep]
    pairs = chars[:-1] << np.uint64(16) | chars[1:]
    triples = pairs[:-1] << np.uint64(16) | chars[2:]
    lead = [np.uint64(n) << np.uint64(48) for n in (1, 2, 3)]
    return np.concatenate([chars[~blank] | lead[0], pairs | lead[1], triples[~blank[1:-1]] | lead[2]])


def slices(text: str) -> Iterator[str]:
    """The text in slices that end between words, so that no n-gram is cut or made up."""
    start = 0
    while start < len(text):
        gap = NO_LETTER.search(text, start + SLICE)
        end = gap.start() if gap else len(text)
        yield text[start:end]
        start = end


def counted(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-grams of the whole text and how often each occurs."""
    if len(text) <= SLICE:
        return np.unique(ngrams(text), return_counts=True)
    return summed([np.unique(ngrams(part), return_counts=True) for part in slices(text)])


def summed(counts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    grams, at = np.unique(np.concatenate([g for g, _ in counts]), return_inverse=True)
    return grams, np.bincount(at, np.concatenate([n for _, n in counts])).astype(np.int64)


def ranked(grams: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The most frequent n-grams in order, ties to the smaller code."""
    return grams[np.argsort(-counts, kind="stable")[:PROFILE_SIZE]]


def language_profiles(docs: DataFrame) -> dict[str, list[int]]:
    """The ranked n-grams of each language, counted over every document that has one.

    Reads ``text`` and ``lang``. Tasks add up their own counts before the shuffle. What
    reaches the caller is ``PROFILE_SIZE`` integers a language, whatever the size of the table.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, list] = {}
        for batch in batches:
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist(), strict=True):
                held = totals.setdefault(lang, [])
                held.append(counted(text))
                if len(held) >= 256:
                    totals[lang] = [summed(held)]
        for lang, held in totals.items():
            grams, counts = summed(held)
            yield pa.RecordBatch.from_pydict({"lang": pa.array([lang] * len(grams), pa.string()),
                                              "gram": grams.astype(np.int64), "n": counts})

    best = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    rows = (docs.where("lang IS NOT NULL AND text IS NOT NULL").select("lang", "text")
            .mapInArrow(count, "lang string, gram long, n long")
            .groupBy("lang", "gram").agg(F.sum("n").alias("n"))
            .withColumn("place", F.row_number().over(best)).where(F.col("place") <= PROFILE_SIZE).collect())
    profiles: dict[str, list[int]] = {}
    for row in sorted(rows, key=lambda r: (r.lang, r.place)):
        profiles.setdefault(row.lang, []).append(row.gram)
    return profiles


def predictor(profiles: dict[str, list[int]]):
    """A function of a text that returns the nearest language and a score from 0 to 1."""
    langs = sorted(profiles)
    ordered = [np.array(profiles[k], np.uint64) for k in langs]
    grams = np.unique(np.concatenate([*ordered, np.zeros(1, np.uint64)]))
    places = np.full((len(grams), len(langs)), -1)
    for k, own in enumerate(ordered):
        places[np.searchsorted(grams, own), k] = np.arange(len(own))

    def predict(text: str | None) -> tuple[str, float]:
        own = ranked(*counted(text or ""))
        if not langs or not len(own):
            return UNDETERMINED, 0.0
        at = np.minimum(np.searchsorted(grams, own), len(grams) - 1)
        there = np.where((grams[at] == own)[:, None], places[at], -1)
        out_of_place = np.where(there < 0, PROFILE_SIZE, np.abs(there - np.arange(len(own))[:, None])).sum(0)
        near = np.argsort(out_of_place, kind="stable")
        best = out_of_place[near[0]]
        rival = out_of_place[near[1]] if len(langs) > 1 else PROFILE_SIZE * len(own)
        return langs[near[0]], float(1 - best / rival) if rival else 0.0

    return predict


def with_language(docs: DataFrame, profiles: dict[str, list[int]], into: str = "language") -> DataFrame:
    """Add a struct column ``into`` with ``lang_pred`` and ``score`` for each whole ``text``.

    The language is the one whose profile is least out of place. The score is how much
    nearer it is than the second, from 0 (a tie, which goes to the first by name) to 1. A NULL
    text, or one without a letter, is ``und`` with score 0, as is every text if no language was
    learned. A column of the name ``into`` is replaced; the others and repeated rows stay.
    """

    @pandas_udf("lang_pred string, score double")
    def of_batches(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        predict = predictor(profiles)
        for batch in batches:
            yield pd.DataFrame([predict(t) for t in batch], columns=["lang_pred", "score"])

    return docs.withColumn(into, of_batches("text"))


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The predicted language of every document, learned on three quarters of them.

    ``held_out`` marks the quarter, by a checksum of the id, that no profile was learned from.
    """
    docs = spark.read.parquet(table_path(base_dir, "documents"))
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    profiles = language_profiles(docs.where(~held_out))
    return (with_language(docs.select("doc_id", "text"), profiles)
            .select("doc_id", held_out.alias("held_out"), "language.lang_pred", "language.score"))
