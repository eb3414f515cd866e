"""Main-text extraction: parsing, exact marginals, and pages the model hasn't seen. All pages are made up."""

from __future__ import annotations

import itertools

import numpy as np
import pytest

from churnkit.llm.example_pages import labelled_pages
from churnkit.llm.main_text import Forest, default_model, extract_main_text
from churnkit.llm.page_tree import PageTree


@pytest.mark.parametrize(("page", "texts"), [
    ("<p>one <b>two</b>&amp;three<br>four\n five<p>six &lt;b> &nbsp; seven &am", ["one two&three four five", "six <b> seven &am"]),
    ("a<!-- <p>no</p> -->b<script>var t='</p>'</script>c<STYLE>p{}</STYLE><title>no</title>", ["abc"]),
    ('<div title="a > b" class=\'x\'>in<div>deep</div>out</div>after', ["in", "deep", "out", "after"]),
    ("<table><tr><td>1<td>2<tr><td>3</div></table>4", ["1", "2", "3", "4"]),
    ("<ul><li>a<li>b<ul><li>c</ul>d</ul>", ["a", "b", "c", "d"]),
    ("3 < 4 </p> <script>never closed", ["3 < 4"]), ("<p", []), ("", []), ("<!-- open", []), ("&#0;&#x41;", ["�A"]),
])
def test_tree_texts(page, texts):
    assert [t for t in PageTree(page).texts if t] == texts


def test_tree_shape():
    tree = PageTree('<div id="topBar"><ul><li><a href=x>go</a> on<li>b</ul></div><p>c')
    assert tree.tags == ["page", "div", "ul", "li", "li", "li", "li", "p", "p"]
    assert tree.parents == [0, 0, 1, 2, 3, 2, 5, 0, 7]
    assert tree.names[1] == ("bar", "top") and tree.linked[4] == 2


def test_marginals_equal_sums_over_all_states():
    forest = Forest([PageTree("<div>a<ul><li>b<li>c</ul></div><p>d"), PageTree("<p>x")])
    rng = np.random.default_rng(0)
    scores, pairs = rng.normal(size=forest.size), rng.normal(size=(2, 2, 2))
    total = np.zeros(forest.size)
    below = [k for k in range(forest.size) if forest.parents[k] != k]
    mass = 0
    for states in itertools.product((0, 1), repeat=forest.size):
        weight = np.exp(scores @ states + sum(pairs[int(forest.leaf[k]), states[forest.parents[k]], states[k]] for k in below))
        mass += weight
        total += weight * np.array(states)
    np.testing.assert_allclose(forest.marginals(scores, pairs)[0], total / mass)


def test_held_out_pages():
    """On pages of other words and class names, nearly all blocks are judged rightly."""
    pages = labelled_pages(140, seed=2)
    found = default_model().main_blocks([page for page, _ in pages])
    right = sum(len(set(got) & set(main)) for got, (_, main) in zip(found, pages))
    assert right / sum(len(set(got)) for got in found) > 0.95
    assert right / sum(len(set(main)) for _, main in pages) > 0.95


def test_pages_table(spark):
    article = ('<nav><ul><li><a href="/a">Home</a></li><li><a href="/b">News</a></li></ul></nav><div class="ad">Buy this now, it is '
               'cheap.</div><article><h1>Title</h1><p>A first paragraph that tells what happened, and where it was seen.</p><p>Yes.</p>'
               '<p>Another   paragraph &amp; more of the same story for all readers.</p></article><footer>&copy; 2020 Us</footer>')
    main = ("Title\nA first paragraph that tells what happened, and where it was seen.\nYes.\n"
            "Another paragraph & more of the same story for all readers.")
    rows = [(1, "u", article), (1, "u", article), (2, None, None), (3, "v", ""), (None, "w", "<p>" * 3000),
            (4, "x", article.replace("<p>Yes.</p>", "<p>Yes.</p>" * 20_000))]
    pages = spark.createDataFrame([(*r, "extra", 7) for r in rows], "page_id bigint, url string, html string, text string, n_chars int")
    got = extract_main_text(pages)
    assert got.columns == ["page_id", "url", "text", "n_chars"]
    long = main.replace("Yes.", "\n".join(["Yes."] * 20_000))
    assert sorted(map(tuple, got.collect()), key=str) == sorted(
        [(1, "u", main, len(main))] * 2 + [(2, None, "", 0), (3, "v", "", 0), (None, "w", "", 0), (4, "x", long, len(long))], key=str)
    assert extract_main_text(pages.where("false")).collect() == []
