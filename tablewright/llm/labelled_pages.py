"""Invented web pages whose main text is known, to train the page text extractor.

Pages are put together from common layouts: a main text in one of several containers, with
menus, notices, adverts, forms and comments before, inside and after it.
"""

from __future__ import annotations

import random

MARK = "\ue000"  # leads every block of main text

CONTAINERS = [
    "<article>{}</article>", "<main>{}</main>", "<main><article>{}</article></main>", "{}",
    '<div id="content">{}</div>', '<div class="post-content">{}</div>', '<section class="entry-body">{}</section>',
    '<div class="article-text"><div>{}</div></div>', '<div id="main" role="main">{}</div>', "<div><div>{}</div></div>",
]
MAIN = ["<p>{}</p>", "<p>{}</p>", "<p>{}</p>", "<p>{}</p>", "<p>{}", "<p><b>{}</b>", "<h2>{}</h2>", "<h3>{}</h3>",
        "<ul><li>{}</li></ul>", "<blockquote><p>{}</p></blockquote>", "<table><tr><td>{}</td></tr></table>",
        "<div>{}</div>", "<pre>{}</pre>", "<figure><figcaption>{}</figcaption></figure>"]
AROUND = [
    '<nav><ul><li><a href="/a">{}</a></li><li><a href="/b">{}</a></li></ul></nav>', "<header><h2>{}</h2><p>{}</p></header>",
    '<div class="menu"><a href="/a">{}</a> <a href="/b">{}</a></div>', '<div id="header"><h1>{}</h1><span>{}</span></div>',
    '<ul class="breadcrumb"><li><a href="/">{}</a></li></ul>', '<div class="topbar navbar"><p>{}</p></div>',
    '<aside><h3>{}</h3><p>{}</p></aside>', '<div class="sidebar"><h3>{}</h3><ul><li><a href="/c">{}</a></li></ul></div>',
    '<footer><p>&copy; {}</p><a href="/legal">{}</a></footer>', '<footer>&copy; {} &middot; {}</footer>',
    '<div id="footer"><p>{}</p></div>', '<section class="related-posts"><h3>{}</h3><a href="/d">{}</a></section>',
    '<section id="comments"><h3>{}</h3><div class="comment"><p>{}</p></div><div class="comment"><p>{}</p></div></section>',
    '<div class="comment-list"><ol><li><p>{}</p></li><li><p>{}</p></li></ol></div>',
]
ANYWHERE = [
    '<div class="ad">{}</div>', '<div class="ads banner"><p>{}</p></div>', '<div class="advert"><a href="/x">{}</a></div>',
    '<div class="cookie-notice"><p>{}</p><button>{}</button></div>', '<div id="consent" role="dialog"><p>{}</p></div>',
    '<form action="/s"><label>{}</label><input name="q"><button>{}</button></form>',
    '<div class="newsletter subscribe"><p>{}</p><form><button>{}</button></form></div>',
    '<div class="share social"><a href="/s">{}</a></div>', '<aside class="promo sponsored"><p>{}</p></aside>',
    '<div class="notice alert" role="alert"><p>{}</p></div>',
]


def labelled_page(rng: random.Random) -> str:
    """One page, with ``MARK`` before each block that belongs to its main text."""

    def text(least: int, most: int) -> str:
        some = ("".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=rng.randint(2, 9))) for _ in range(rng.randint(least, most)))
        return " ".join(some).capitalize() + rng.choice([".", ".", ""])

    def filled(piece: str) -> str:
        most = rng.choice([4, 12, 40])
        return piece.format(*(text(1, most) for _ in range(piece.count("{}"))))

    def some(pieces: list[str], most: int) -> str:
        return "".join(filled(p) for p in rng.sample(pieces, rng.randint(0, most)))

    blocks = [f"<h1>{MARK}{text(2, 12)}</h1>"] * rng.randint(0, 1)
    for _ in range(rng.randint(1, 14)):
        blocks.append(rng.choice(MAIN).format(MARK + text(1, rng.choice([8, 60, 150]))))
        if rng.random() < 0.08:
            blocks.append(filled(rng.choice(ANYWHERE)))
    return (f"<html><head><title>{text(2, 9)}</title></head><body>{some(AROUND, 3)}{some(ANYWHERE, 2)}"
            f"{rng.choice(CONTAINERS).format(''.join(blocks))}{some(ANYWHERE, 1)}{some(AROUND, 4)}</body></html>")
