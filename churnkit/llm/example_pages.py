"""Labelled example pages for training the text extraction.

All pages are made up: layouts as they are common on the web, filled with
invented words. Capital marks stand for main text, small ones for the rest.
"""

from __future__ import annotations

import random
import re

#: [H] heading, [P] paragraph, [T] a few words, [Q] several paragraphs: main text.
#: [l] links in list items, [a] a link, [s] a few words, [b] a sentence or two, [c] several paragraphs: not main text.
LAYOUTS = (
    '<header><a href="/">[s]</a><nav><ul>[l]</ul></nav></header><main><article><h1>[H]</h1>[Q]<h2>[H]</h2>[Q]</article></main>'
    '<aside class="sidebar"><h3>[s]</h3><ul>[l]</ul></aside><footer><p>&copy; [b]</p><ul>[l]</ul></footer>',
    '<nav><ul>[l]</ul></nav><div class="ad">[b]</div><article><h1>[H]</h1><p><b>[P]<br>[Q]</article><footer>&copy; [s] &middot; [b]</footer>',
    '<div class="ads"><p>[b]</p></div><article><h1>[H]</h1>[Q]<p>[T]</p><p>[T]</p>[Q]</article><footer>&copy; [b]</footer>',
    '<div id="header"><div class="logo">[s]</div><ul class="menu">[l]</ul></div><div id="content"><div class="post"><h1>[H]</h1>'
    '[Q]<ul><li>[P]</li><li>[T]</li></ul>[Q]</div><div id="comments" class="comments"><h3>[s]</h3><div class="comment">[c]</div>'
    '<div class="comment">[c]</div></div></div><div id="sidebar"><h4>[s]</h4><ul>[l]</ul><p>[b]</p></div><div id="footer">[b]</div>',
    '<table><tr><td class="left"><a href="/">[s]</a><br>[a]<br>[a]<br>[a]</td><td><h2>[H]</h2>[Q]<blockquote><p>[P]</p></blockquote>'
    '[Q]</td></tr><tr><td colspan="2">[a] | [a] | &copy; [s]</td></tr></table>',
    '<form id="page"><div class="top-bar">[a] [a] <input name="q"><button>[s]</button></div><div class="body"><h1>[H]</h1>[Q]</div>'
    '<div class="bottom">[a] [a] [s]</div></form>',
    '<h1>[H]</h1>[Q]<h2>[H]</h2>[Q]<hr><p><a href="/">[s]</a> &copy; [s]</p>',
    '<div class="cookie-notice notice banner" role="dialog"><p>[b]</p><button>[s]</button></div><header><h2>[s]</h2></header>'
    '<section class="article-body"><h1>[H]</h1><p>[P]</p><div class="advertisement promo"><p>[b]</p></div>[Q]'
    '<div class="share social"><ul>[l]</ul></div><form class="newsletter subscribe"><label>[b]</label><input></form>[Q]</section>'
    '<section class="related"><h3>[s]</h3><ul>[l]</ul></section><footer><nav>[a] [a]</nav><small>[b]</small></footer>',
    '<div class="wrapper"><div class="breadcrumbs">[a] &gt; [a] &gt; [s]</div><article><header><h1>[H]</h1></header><div class="entry">[Q]'
    '<table><tr><th>[T]</th><th>[T]</th></tr><tr><td>[T]</td><td>[T]</td></tr></table><pre>[P]</pre></div>'
    '<section id="comments"><h2>[s]</h2><ol class="comment-list"><li>[c]</li><li>[b]</li><li>[c]</li></ol><form class="comment-form">'
    '<p>[b]</p><label>[s]</label></form></section></article><aside><p>[b]</p><ul>[l]</ul></aside></div>',
    '<nav>[a][a][a]</nav><div class="alert warning" role="alert">[b]</div><main>[Q]<figure><img><figcaption>[P]</figcaption></figure>'
    '[Q]<aside class="sponsored"><p>[b]</p></aside>[Q]</main><footer>[b]</footer>',
    '<header><h1>[s]</h1><p>[b]</p></header><nav><ul>[l]</ul></nav><ul class="listing">[l]</ul><form class="search"><p>[b]</p></form>'
    '<footer>[b]</footer>',
    '<div class="nav">[a][a]</div><div class="story"><div class="title">[H]</div><div>[P]</div><div>[P]</div><div>[P]</div><div>[T]</div></div>'
    '<div class="tags">[a][a]</div><div class="reviews replies discussion"><div>[c]</div><div>[b]</div></div><div class="legal">[b]</div>',
    '<header>[a]<p>[b]</p></header><article><h1>[H]</h1><p>[T]</p></article><aside><p>[b]</p></aside><footer>[b]</footer>',
)
_SEMANTIC = re.compile(r"<(/?)(?:article|main|section|aside|nav|header|footer)\b")


def labelled_pages(count: int, seed: int = 1) -> list[tuple[str, list[str]]]:
    """``count`` pages, each with the texts of its main blocks in order; the same seed gives the same pages."""
    rng = random.Random(seed)
    return [_page(LAYOUTS[k % len(LAYOUTS)], rng) for k in range(count)]


def _page(layout: str, rng: random.Random) -> tuple[str, list[str]]:
    if rng.random() < 0.25:
        layout = _SEMANTIC.sub(r"<\1div", layout)
    if rng.random() < 0.25:
        layout = re.sub(r'(class|id)="[^"]*"', lambda m: f'{m[1]}="{_text(rng, 1)}"', layout)
    main: list[str] = []

    def text(low: int, high: int, is_main: bool, end: str = "") -> str:
        made = _text(rng, rng.randint(low, high)) + end
        if is_main:
            main.append(made)
        return made

    def end() -> str:
        return rng.choice(["."] * 6 + ["", "!", "?", "***"])

    def fill(mark: re.Match) -> str:
        kind, is_main = mark[1].lower(), mark[1].isupper()
        if kind in "qc":
            return "".join(f"<p>{text(*rng.choice([(1, 5), (5, 40), (40, 150)]), is_main, end())}</p>"
                           for _ in range(rng.randint(1, 8 if is_main else 3)))
        if kind == "l":
            return "".join(f'<li><a href="/{k}">{text(1, 4, False)}</a></li>' for k in range(rng.randint(2, 9)))
        if kind == "a":
            return f'<a href="/">{text(1, 3, False)}</a>'
        low, high = {"h": (1, 12), "p": (5, 90), "t": (1, 4), "s": (1, 4), "b": (3, 25)}[kind]
        return text(low, high, is_main, end() if kind in "pb" else "")

    return f"<html><head><title>x</title></head><body>{re.sub(r'\[(\w)\]', fill, layout)}</body></html>", main


def _text(rng: random.Random, words: int) -> str:
    return " ".join("".join(rng.choices(("ba", "do", "mi", "ké", "sol", "ver", "pan", "tig"), k=rng.randint(1, 4)))
                    + ("," if rng.random() < 0.05 and k < words - 1 else "") for k in range(words))
