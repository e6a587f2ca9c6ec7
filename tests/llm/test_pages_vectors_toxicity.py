"""Page texts, nearest neighbours and toxicity scores on small made-up rows."""

from __future__ import annotations

import json
import time
from functools import reduce

import numpy as np
import pytest

from tillflow.llm import toxicity
from tillflow.llm.html import align, extract_text, main_text, tokens, tree, wrappers
from tillflow.llm.neighbours import chi_square_quantile, nearest_neighbours
from tillflow.session import work_folder


def page(i: int, links: int, notice: bool, body: str) -> str:
    menu = "".join(f"<li><a href='/{k}'>menu {k}</a></li>" for k in range(links))
    return (f"<html><head><title>t{i}</title><script>if (a<b) '</p>'</script></head><body><nav><ul>{menu}</ul></nav>"
            + "<div class='cookie-notice'>We use cookies</div>" * notice
            + f"<article>{body}</article><footer>&copy; us</footer></body></html>")


def test_article_text(spark):
    body = ("<h1>Head &amp;\n line</h1><p>One <b>bo</b>ld word<br>next<p>open <!-- no --> end"
            "<div class='ad'>Buy <div>this</div></div><form>name</form><ul><li>a</li><li>b</li></ul>"
            "<section id='comments'><p>First!</p></section>")
    rows = [(i, f"http://host/{i}", page(i, 1 + i % 4, i % 2 == 0, body)) for i in range(12)]
    rows += [(20, None, None), (21, "x", ""), (22, "http://host/a", "<p>plain text"), (23, "http://host/b", rows[0][2][:-60])]
    got = {r["page_id"]: r["text"] for r in extract_text(
        spark.createDataFrame(rows, "page_id int, url string, html string"), work_folder(spark, "pages")).collect()}
    want = "Head & line One bold word next open end a b"
    assert got == {**dict.fromkeys(range(12), want), 20: "", 21: "", 22: "plain text", 23: want}
    empty = spark.createDataFrame([], "page_id int, url string, html string")
    assert extract_text(empty, work_folder(spark, "pages")).count() == 0


def wrapper_of(*pages: str) -> str:
    return json.dumps(reduce(align, (tree(tokens(p)) for p in pages)))


def plain_page(i: int) -> tuple[str, str]:
    """A made-up page without article and main elements, and the text of its article."""
    body = [f"Paragraph {k} of {i}." for k in range(1 + i % 5)]
    parts = [f"<p>{x}</p>" for x in body]
    if i % 3 == 0:
        body.insert(1, f"quote {i}")
        parts.insert(1, f"<blockquote>quote {i}</blockquote>")
    notice = "<div class='box'>We changed our terms</div>" * (i % 2)
    return (f"<body class='page-{i}'><div class='top'>Site name</div><div class='links'><a href='/'>Home</a> | "
            f"<a href='/x'>About</a></div>{notice}<div class='text' id='post-{i}'><h1>Head {i}</h1>{''.join(parts)}"
            f"<div class='hint'>Tell your friends</div></div><div class='side'>Read {i + 1}</div>"
            "<div class='end'>All rights reserved</div></body>", " ".join([f"Head {i}", *body]))


def test_wrapper_has_slots_and_optional_and_repeated_groups():
    # first children, group of the children that differ, last children
    _, first, group, last, _ = json.loads(wrapper_of("<h1>a</h1><p>x</p><hr><div>end</div>",
                                                     "<h1>b</h1><p>y</p><p>z</p><ul><li>1</ul><div>end</div>"))
    assert [x[0] for x in first] == ["h1", "p"] and [x[0] for x in last] == ["div"]
    assert {k: x[4] for k, x in group.items()} == {"p": False, "ul": False}
    assert first[0][1][0][1] == 0 and last[0][1][0][1] != 0 and last[0][1][0][3] == 2
    group = json.loads(wrapper_of("<h1>a</h1>", "<p>x</p><p>y</p>"))[2]
    assert {k: x[4] for k, x in group.items()} == {"h1": False, "p": True}


def test_wrapper_finds_the_article_of_pages_without_article_elements(spark):
    rows = [(i, f"http://plain/{i}", plain_page(i)[0], i) for i in range(80)]
    table = spark.createDataFrame(rows, "page_id int, url string, html string, host int")
    got = {r["page_id"]: r["text"] for r in extract_text(table, work_folder(spark, "pages")).where("host = page_id").collect()}
    assert got == {i: plain_page(i)[1] for i in range(80)}
    assert main_text(plain_page(1)[0], None) != plain_page(1)[1]


def test_site_headers_are_left_out():
    for part in ("<header>Site name</header>", "<div class='header'>Site name</div>", "<div class='site-info'>Site</div>"):
        assert main_text(f"<main>{part}<p>text</p></main>", None) == "text"
        assert main_text(f"{part}<p>text</p>", None) == "text"
    assert main_text("<article><header><h1>Head</h1> by me</header><p>text</p></article>", None) == "Head by me text"


def test_copies_of_an_article_are_not_taken_for_the_template():
    pages = [f"<nav>menu {i}</nav><div><p>the same text</p></div>" for i in range(5)]
    assert main_text(pages[0], wrapper_of(*pages)) == "the same text"


def test_time_grows_with_the_length_of_a_page():
    start = time.monotonic()
    for part in ("<div><p>x", "<div class='ad'><i>x</i>", "<section><div>x</div>", "<li>x", "</p><main>x"):
        page = part * 20_000
        main_text(page, wrapper_of(page, page + "<p>y"))
    assert time.monotonic() - start < 30


def test_layout_around_an_article_is_not_an_aside():
    for opened, closed in (("<div class='content-sidebar-wrap'>", "</div>"), ("<div class='site has-sidebar'>", "</div>"),
                           ("<form id='page'>", "</form>"), ("<div class='sidebar'>", "</div>")):
        for tag in ("article", "main"):
            page = f"{opened}<nav>menu</nav><{tag}><p>text</p><div class='ad'>buy</div></{tag}>{closed}"
            assert main_text(page, None) == "text"
    assert main_text("<article>text</article><div class='related'><article>other</article></div>", None) == "text"


def test_all_articles_and_no_single_words_of_names():
    parts = "<h1 class='article-title'>Head</h1><div class='article-body'>body</div>"
    assert main_text(parts, None) == "Head body"
    link = "<a class='article-link article'>link</a>"
    assert main_text(f"{link}<article>{parts}</article>", None) == "Head body"
    several = f"<main>{link}<article>one</article><article>two</article><article class='comment'>me</article></main>"
    assert main_text(several, None) == main_text(several, wrapper_of(several, "<main><article>x</article></main>")) == "one two"
    assert main_text(f"{link}<div class='article'>one</div><div class='article'>two</div>", None) == "one two"


def test_numbered_pages_of_a_host_share_one_wrapper(spark):
    rows = [(f"http://host/{i}", f"<body class='page page-{i}'>{'<p>x</p><hr>' * (i % 50)}<article id='post-{i}'>text {i}</article>")
            for i in range(1100)]
    found = wrappers(spark.createDataFrame(rows, "url string, html string")).collect()
    assert [r["host"] for r in found] == ["host"]
    assert len(found[0]["wrapper"]) < 300 and "post" not in found[0]["wrapper"]


def test_neighbours(spark):
    rng = np.random.default_rng(3)
    centres = rng.standard_normal((20, 16))
    vectors = centres[rng.integers(0, 20, 1500)] + 0.3 * rng.standard_normal((1500, 16))
    vectors[100:140] = vectors[100]  # equal vectors: the smaller ids win
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)]
    odd = [(2000, None), (2001, [0.0] * 16), (2002, [float("nan")] * 16), (2003, [None] * 16), (None, rows[0][1]),
           (2005, [1.0, 2.0]), (2006, [1.0, 3.0])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    got = {}
    for r in nearest_neighbours(table, table.where("vec_id % 50 = 0 or vec_id > 1999"), 10, 400, 20).collect():
        got.setdefault(r["query_id"], []).append((r["rank"], r["vec_id"], r["score"]))
    hits = 0
    for i in range(0, 1500, 50):
        distance = np.sqrt(((vectors - vectors[i]) ** 2).sum(1))
        want = [j for j in np.lexsort((np.arange(1500), distance)) if j != i][:10]
        hits += len(set(want) & {v for _, v, _ in got[i]})
        assert all(abs(distance[v] - score) < 1e-12 for _, v, score in got[i])
    assert hits >= 0.9 * 300
    assert [v for _, v, _ in sorted(got[100])] == list(range(101, 111))
    assert got[2005] == [(1, 2006, 1.0)] and not {2000, 2001, 2002, 2003} & set(got)


def test_chi_square_quantile():
    assert chi_square_quantile(0.95, 8) == pytest.approx(15.507, abs=1e-3)


def test_toxicity_on_held_out_texts(spark):
    # Made-up words; "grumblefitz" stands for an insult.
    rng = np.random.default_rng(5)
    plain = ["".join(rng.choice(list("aeiounrst"), 5)) for _ in range(200)]
    rows = []
    for i in range(600):
        text = list(rng.choice(plain, 60))
        if i % 4 == 0:
            text[int(rng.integers(60))] = "Grumblefitz"
        rows.append((i, " ".join(text)))
    docs = spark.createDataFrame(rows + [(900, None), (901, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(400)] + [(401, None)], "doc_id long, toxic int")
    scores = {r["doc_id"]: r["score"] for r in toxicity.score(docs, toxicity.train(docs, labels)).collect()}
    assert np.mean([(scores[i] >= 0.5) == (i % 4 == 0) for i in range(400, 600)]) > 0.95
    assert all(0 <= s <= 1 for s in scores.values())
    unlabelled = toxicity.train(docs, labels.where("toxic = 7"))
    assert toxicity.score(docs, unlabelled).agg({"score": "max"}).first()[0] < 0.5
