"""The main text of web pages, by a linear-chain conditional random field over their blocks."""

from __future__ import annotations

import random
import re
from collections import Counter
from collections.abc import Iterator
from functools import cache
from html import unescape

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from tablewright.llm.labelled_pages import MARK, labelled_page
from tablewright.session import table_path

TRAINING_PAGES = 600

# Comments, elements without text of their own, and tags; what lies between is text.
MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)
    | <svg(?=[\s/]) [^>]* />
    | <(?P<skip>script|style|template|noscript|svg|iframe|textarea|select)(?=[\s/>]) [^>]* > .*? (?:</(?P=skip)\s*>|\Z)
    | <(?P<end>/?) (?P<tag>[a-z][^\s/>]*) (?P<rest>(?:[^'"<>]|"[^"<]*"|'[^'<]*')*+) >
    | <[!?/a-z][^>]*>""", re.I | re.S | re.X)
INLINE = set("a abbr b bdi bdo big cite code em font i ins kbd mark q s small span strike strong sub sup time tt u var wbr".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
CLOSED_BY_ITSELF = set("p li dt dd tr td th option".split())
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
WORD = re.compile(r"[a-z]+|[A-Z][a-z]*")


def blocks(html: str) -> Iterator[tuple[str, frozenset[str], float]]:
    """The leaf blocks of a page in order: text, names of the elements around it, share of linked text.

    Names are tags and the words in their classes, ids and roles. Character references are
    decoded and white space becomes single spaces; blocks without text are left out.
    """
    around: list[tuple[str, frozenset[str], bool]] = []  # tags; names and links of all around them
    opened: Counter[str] = Counter()
    parts: list[str] = []
    linked = at = 0

    def leaf() -> Iterator[tuple[str, frozenset[str], float]]:
        text = " ".join(unescape("".join(parts)).split())
        if text:
            yield text, around[-1][1] if around else frozenset(), min(1.0, linked / len(text))

    for found in [*MARKUP.finditer(html), None]:
        text = html[at:found.start() if found else len(html)]
        if text:
            parts.append(text)
            linked += len(text) * bool(around and around[-1][2])
        if not found:
            break
        at, tag = found.end(), (found["tag"] or "").lower()
        if tag in ("br", "wbr", "img"):
            parts.append(" " * (tag == "br"))
        if not tag or tag in VOID and tag != "hr":
            continue
        if tag not in INLINE:
            yield from leaf()
            parts, linked = [], 0
        if opened[tag] and (found["end"] or tag in CLOSED_BY_ITSELF):
            for i in range(len(around) - 1, -1, -1):
                if around[i][0] == tag:
                    opened.subtract(t for t, _, _ in around[i:])
                    del around[i:]
                    break
                if not found["end"] and around[i][0] not in INLINE:
                    break
        if not found["end"] and tag != "hr":
            names = {f".{w.lower()}" for m in NAMES.finditer(found["rest"] or "") for w in WORD.findall(m[1] or m[2] or m[3] or "")}
            outer, link = around[-1][1:] if around else (frozenset(), False)
            names |= {tag} - INLINE
            around.append((tag, outer if names <= outer else outer | names, link or tag == "a"))
            opened[tag] += 1
    yield from leaf()


def features(text: str, names: frozenset[str], linked: float) -> list[str]:
    """What the model sees of a block: the names around it, its length, links and ending."""
    return ["", *names, f"length {min(len(text), 2000).bit_length()}", f"linked {round(3 * linked)}",
            f"ends {text[-1] in '.!?:…'}", f"copyright {text[0] == '©'}"]


@cache
def trained_field(pages: int = TRAINING_PAGES, steps: int = 250, rate: float = 0.5) -> tuple[dict[str, float], np.ndarray]:
    """Weights of the features for main text, and of moves between other (0) and main text (1).

    Maximises the likelihood of the labels of invented pages by gradient ascent. All pages are
    worked on at once, padded to the longest.
    """
    rng = random.Random(0)
    found = [list(blocks(labelled_page(rng))) for _ in range(pages)]
    longest = max(map(len, found))
    number: dict[str, int] = {}
    truth, there = np.zeros((pages, longest), int), np.zeros((pages, longest), bool)
    row, column, at = [], [], []
    for p, page in enumerate(found):
        for t, (text, names, linked) in enumerate(page):
            truth[p, t], there[p, t] = text.startswith(MARK), True
            for name in features(text.removeprefix(MARK), names, linked):
                row.append(p)
                at.append(t)
                column.append(number.setdefault(name, len(number)))
    weights, moves = np.zeros(len(number)), np.zeros((2, 2))
    cell = np.array(row) * longest + np.array(at)
    push, push_moves = 0 * weights, 0 * moves
    pairs = there[:, 1:]
    seen = np.zeros((2, 2))
    np.add.at(seen, (truth[:, :-1][pairs], truth[:, 1:][pairs]), 1)
    for _ in range(steps):
        score = np.zeros((pages, longest, 2))
        score[..., 1] = np.bincount(cell, weights[column], pages * longest).reshape(pages, longest)
        local, step = np.exp(np.clip(score, -30, 30)), np.exp(moves)
        local[~there] = 1
        ahead, back = local.copy(), np.ones_like(local)
        ahead[:, 0] /= ahead[:, 0].sum(1, keepdims=True)
        for t in range(1, longest):
            ahead[:, t] *= ahead[:, t - 1] @ step
            ahead[:, t] /= ahead[:, t].sum(1, keepdims=True)
        for t in range(longest - 2, -1, -1):
            back[:, t] = np.where(pairs[:, t, None], (local[:, t + 1] * back[:, t + 1]) @ step.T, 1)
            back[:, t] /= back[:, t].sum(1, keepdims=True)
        chance = ahead * back
        chance /= chance.sum(2, keepdims=True)
        both = ahead[:, :-1, :, None] * step * (local * back)[:, 1:, None, :]
        both /= both.sum((2, 3), keepdims=True)
        error = (truth - chance[..., 1]) * there
        push = 0.9 * push + np.bincount(column, error.ravel()[cell], len(number)) / pages - 1e-4 * weights
        push_moves = 0.9 * push_moves + (seen - both[pairs].sum(0)) / pages
        weights, moves = weights + rate * push, moves + 0.1 * rate * push_moves
    return {n: float(weights[i]) for n, i in number.items()}, moves


def main_text(html: str | None, field: tuple[dict[str, float], np.ndarray]) -> str:
    """The blocks that the likeliest labelling of the page (Viterbi) calls main text, joined by spaces."""
    weights, ((stay_out, enter), (leave, stay_in)) = field[0], field[1].tolist()
    page, back = list(blocks(html or "")), []
    out = inside = 0.0
    for text, names, linked in page:
        score = sum(weights.get(f, 0.0) for f in features(text, names, linked))
        first = not back
        back.append((not first and inside + leave > out + stay_out, not first and inside + stay_in >= out + enter))
        out, inside = ((0.0, score) if first else
                       (max(out + stay_out, inside + leave), max(out + enter, inside + stay_in) + score))
    chosen, main = [], inside > out
    for (text, _, _), (from_out, from_in) in zip(reversed(page), reversed(back), strict=True):
        if main:
            chosen.append(text)
        main = from_in if main else from_out
    return " ".join(reversed(chosen))


def with_main_text(pages: DataFrame, into: str = "text") -> DataFrame:
    """Add the main text of each page as column ``into``, from the whole ``html``.

    Menus, headers, footers, sidebars, notices, adverts, forms and comments are left out. A NULL or
    empty page, or one without main text, gives an empty text. Other columns and repeated rows
    stay; a column of the name ``into`` is replaced.
    """
    field = trained_field()

    @pandas_udf("string")
    def of_batches(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([main_text(h, field) for h in batch], dtype=object)

    return pages.withColumn(into, of_batches("html"))


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main text of every page of the pages table and its length in characters."""
    pages = spark.read.parquet(table_path(base_dir, "pages"))
    return with_main_text(pages.select("page_id", "url", "html")).select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
