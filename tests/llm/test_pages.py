"""Main text, archives and URL lists on made-up pages."""

import time
from datetime import datetime

import pytest
from pyspark.sql import functions as F
from cartlens.llm.main_text import extract_main_text, main_text
from cartlens.llm.url_filters import judge_captures
from tests.llm.texts import prose

PAGE = """<html><head><title>Site</title><style>p{}</style></head><body><header><a href=/>Home</a></header>
<nav><ul><li><a href=/a>One</a></li><li><a href=/b>Two</a></li></ul></nav><div class="cookie-notice">We use cookies</div>
<article><header><h1>A &amp; B</h1></header><p>First   <b>para</b>graph,<br>with some more text in it.<p>Short.</p>
<script>var t = "</p>";</script><form><input name=q>Search</form><div class="ad">Buy now</div><p>Last one &eacute;.</p></article>
<aside>Popular</aside><section id="comments"><p>A reader says that this is a long and thoughtful comment.</p></section><footer>&copy; us"""


def test_main_text_is_the_article():
    assert main_text(PAGE) == "A & B\nFirst paragraph, with some more text in it.\nShort.\nLast one é."


def test_without_an_article_prose_wins_over_links():
    links = "".join(f"<li><a href=/{i}>go {i}</a></li>" for i in range(30))
    body = "".join(f"<p>{prose(i, 40)}</p>" for i in range(6))
    page = f"<body><ul>{links}</ul><section><h2>Title</h2>{body}</section><ul>{links}</ul></body>"
    assert main_text(page).split("\n") == ["Title", *(prose(i, 40) for i in range(6))]


def test_without_an_article_lists_and_tables_stay():
    paragraphs = [prose(i, 60) for i in range(6)]
    items = [f"item {i}" for i in range(8)]
    body = "".join(f"<p>{p}</p>" for p in paragraphs) + "<ul>" + "".join(f"<li>{x}</li>" for x in items) + "</ul><table><tr><td>cell</table>"
    links = "".join(f"<li><a href=/{i}>go {i}</a></li>" for i in range(30))
    page = f"<body><ul>{links}</ul><div class=text>{body}</div><ul>{links}</ul></body>"
    assert main_text(page).split("\n") == [*paragraphs, *items, "cell"]


def test_only_whole_names_mark_what_is_left_out():
    page = "<div class='content has-sidebar'><article><p>Text</p></article></div><div class='site-footer'><p>Imprint</p></div>"
    assert main_text(page) == "Text"


def test_marked_blocks_go_and_end_where_the_next_begins():
    page = """<article><p>One<p class="ad">Buy<p>Two</p><p class=notice>Closed today</p><ul><li>a<li class=ad>Buy<li>b</ul>
    <table><tr><td>c<td class=ad>Buy<tr><td>d</table><div class=ad-slot>Buy</div><div class=newsletter-signup>Join</div>
    <div class=user-comments><p>Nice</div><p>Three</article>"""
    assert main_text(page).split("\n") == ["One", "Two", "a", "b", "c", "d", "Three"]


def test_many_rows_without_end_tags():
    started = time.process_time()
    assert main_text("<table>" + "<tr><td>x" * 20_000).count("x") == 20_000
    assert time.process_time() - started < 5


@pytest.mark.parametrize("start", ["<body><p>", "<p>", ""])
def test_a_head_ends_where_the_body_begins(start):
    assert main_text(f"<html><head><title>Site</title><meta charset=utf-8>{start}Text") == "Text"


@pytest.mark.parametrize("html", ["", "   ", "<p>", "<nav>only a menu</nav>", "<script>x"])
def test_pages_without_main_text(html):
    assert main_text(html) == ""


def test_null_pages_have_an_empty_text(spark):
    pages = spark.createDataFrame([(1, None, None, 5), (None, "u", "<p>x</p>", 5)], "page_id int, url string, html string, n_chars int")
    assert sorted((r.text, r.n_chars) for r in extract_main_text(pages).collect()) == [("", 0), ("x", 1)]


def test_captures_are_judged_by_the_list_of_their_day(spark):
    day = lambda n: datetime(2024, 1, n)
    entries = [(day(5), "add", "Bad.example", "spam"), (day(10), "remove", "Bad.example", "spam"), (day(20), "add", "Bad.example", "spam"),
               (day(1), "add", "ok.example/shop/", None), (None, "add", "ok.example", "x"), (day(2), "add", None, "x")]
    captures = [("http://www.bad.example/x", 4, 0), ("https://user@bad.example:80?q", 5, 1), ("bad.example", 10, 0), ("http://BAD.example/", 25, 1),
                ("http://notbad.example/", 25, 0), ("http://ok.example/shop/1", 3, 1), ("http://ok.example/shopping", 3, 0), (None, 3, 0)]
    found = judge_captures(
        spark.createDataFrame([(u, day(d), w, "own") for u, d, w in captures], "url string, fetched_at timestamp_ntz, expected int, host string"),
        spark.createDataFrame(entries, "listed_at timestamp_ntz, action string, pattern string, category string"),
    ).collect()
    assert len(found) == len(captures) and all(r.listed == bool(r.expected) and r.host == "own" for r in found)


def test_entries_of_a_shared_host_are_not_gathered(spark):
    day = datetime(2024, 1, 1)
    entries = spark.range(3000).select(
        F.lit(day).alias("listed_at"), F.lit("add").alias("action"), F.format_string("shared.example/%d/", "id").alias("pattern"), F.lit("x").alias("category")
    )
    captures = spark.range(6000).select(F.format_string("http://a.shared.example/%d/page", "id").alias("url"), F.lit(day).alias("fetched_at"), "id")
    judged = judge_captures(captures, entries)
    found = judged.collect()
    assert len(found) == 6000
    assert all([m.pattern for m in r.matches] == ([f"shared.example/{r.id}/"] if r.id < 3000 else []) for r in found)
    plan = judged._jdf.queryExecution().optimizedPlan().toString()
    gathered = [line for line in plan.splitlines() if "collect_list" in line]
    assert gathered and all("Aggregate [url#" in line for line in gathered)
