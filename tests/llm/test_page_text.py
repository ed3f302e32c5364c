import random
import re
from html import unescape

from tablewright.llm.labelled_pages import MARK, labelled_page
from tablewright.llm.page_text import blocks, main_text, page_texts, trained_field, with_main_text


def test_blocks_of_broken_markup():
    html = """<!DOCTYPE html><p title="a > b">One <b>t</b>wo<br>three &amp; &lt;four&gt;<p>five < six<!-- no > --><script>x = "<p>";</script>
        <ul><li><a href=x>seven</a><li>eight</ul><div class='side-Bar'>nine"""
    got = list(blocks(html))
    assert [t for t, *_ in got] == ["One two three & <four>", "five < six", "seven", "eight", "nine"]
    assert [share for *_, share in got] == [0, 0, 1, 0, 0]
    assert {"div", ".side", ".bar"} <= got[-1][1] and "li" not in got[-1][1]


def test_new_labelled_pages():
    rng, right, total = random.Random("unseen"), 0, 0
    for _ in range(300):
        html = labelled_page(rng)
        want = " ".join(t.removeprefix(MARK) for t, *_ in blocks(html) if t.startswith(MARK))
        right += main_text(html.replace(MARK, ""), trained_field()) == want
        total += 1
    assert right > 0.85 * total


def test_odd_pages(spark):
    nested = "<div>" * 3000 + "deep words in here, with some more to read." + "</div>" * 3000
    rows = [(1, None), (2, ""), (3, "<nav><a href='/'>Home</a></nav>"), (4, nested), (5, "<article><p>" + "long text. " * 50_000), (5, "<p>"),
            (None, "<article><p>A&nbsp;b  c.</p></article>"), (7, "<" * 5000)]
    pages = spark.createDataFrame([(i, h, 9) for i, h in rows], "page_id long, html string, text int")
    got = with_main_text(pages)
    assert got.columns == ["page_id", "html", "text"]
    texts = [r.text for r in got.collect()]
    assert texts[:3] == ["", "", ""] and len(texts[4]) == 549_999 and texts[5:7] == ["", "A b c."]
    assert with_main_text(pages.limit(0)).count() == 0


def test_stored_pages(spark, sf):
    """Their main text is what the article element holds."""
    pages = {r.page_id: r.html for r in spark.read.parquet(f"{sf}/pages.parquet").collect()}
    got = page_texts(spark, sf).collect()
    assert len(got) == len(pages) and all(r.n_chars == len(r.text) for r in got)
    wrong = 0
    for r in got:
        article = re.search(r"<article>(.*)</article>", pages[r.page_id] or "", re.S)
        plain = re.sub(r"<(?!/?b>)[^>]*>", " ", article[1] if article else "").replace("<b>", "").replace("</b>", "")
        wrong += " ".join(unescape(plain).split()) != r.text
    assert wrong <= 0.01 * len(got)


def test_tags_that_only_begin_like_hidden_ones_hide_nothing():
    for tag in ('<svg class="i"/>', "<template-card>", "<select-menu>", "<style-guide>", "<svg><path/></svg>", "<script>x</script>"):
        assert " ".join(t for t, _, _ in blocks(f"<p>One {tag} two</p><p>three</p>")) == "One two three", tag


def test_unclosed_elements_take_time_in_proportion():
    text = [t for t, _, _ in blocks("<div class='a'>x</i>" * 100_000)]
    assert len(text) == 100_000
