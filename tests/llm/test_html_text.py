"""Test main text extraction from HTML. All pages here are synthetic."""

import random
import re
from html import unescape

import pyarrow.parquet as pq
import pytest

from chalkline.llm.html_text import (
    NORMAL_WEIGHT,
    extract_main_text,
    page_texts,
    strip_markup,
)
from tests.llm.corpus import corpus, generate_text
from tests.tables import MEDIUM_SAMPLE, collect_sorted

FIRST = generate_text(1, 60)
SECOND = generate_text(2, 50)
LINKS = "<ul>" + "<li><a href='/x'>Another page of this site</a></li>" * 30 + "</ul>"


def assert_extracts(spark, cases):
    pages_df = corpus(spark, list(cases))
    actual = collect_sorted(
        extract_main_text(pages_df.withColumn("html", pages_df.text)), "doc_id", "text"
    )
    assert [text for _, text in actual] == list(cases.values())


def test_extracts_article_text_from_sample_pages(spark):
    expected = []
    for page in pq.read_table(f"{MEDIUM_SAMPLE}/pages.parquet").to_pylist():
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        text = " ".join(unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert collect_sorted(page_texts(spark, MEDIUM_SAMPLE)) == sorted(expected)


def test_stripping_markup_alone_leaves_ads_in_every_sample_page(spark):
    pages_df = spark.read.parquet(f"{MEDIUM_SAMPLE}/pages.parquet")
    actual = collect_sorted(extract_main_text(pages_df), "html", "text")
    assert all(
        text != " ".join(line for line, _ in strip_markup(html) if line)
        for html, text in actual
    )


def reference_main_text(lines, window, surge_chars):
    """Extract the main text in one pass, opening a block when the window weight rises and closing it at zero."""
    window_sums = [
        sum(weight for _, weight in lines[i : i + window])
        for i in range(len(lines) + 1)
    ]
    threshold = min(surge_chars * NORMAL_WEIGHT, 0.3 * max(window_sums))
    content_lines, start = [], None
    for i, total in enumerate(window_sums):
        if start is None and total and lines[i][1]:
            start = i
        elif start is not None and not total:
            content_lines += [
                text
                for text, _ in lines[start:i]
                if text and max(window_sums[start:i]) >= threshold
            ]
            start = None
    return " ".join(content_lines)


@pytest.mark.parametrize("window, surge_chars", [(3, 120), (2, 40), (5, 400)])
def test_generated_pages_match_reference_line_block_extraction(
    spark, window, surge_chars
):
    rng = random.Random(window)

    def generate_fragment(depth):
        if not depth or rng.random() < 0.4:
            text = generate_text(rng.random(), rng.choice([1, 2, 8, 40]))
            return rng.choice(
                [
                    "<p>{}</p>",
                    "<p>{}</p>",
                    "<h2>{}</h2>",
                    "<li><a href=x>{}</a></li>",
                    "{}",
                ]
            ).format(text)
        tag = rng.choice(
            [
                "div",
                "div",
                "div",
                "section",
                "article",
                "div class=ad",
                "div id=sidebar",
                "form",
            ]
        )
        return f"<{tag}>{''.join(generate_fragment(depth - 1) for _ in range(rng.randrange(5)))}</{tag.split()[0]}>"

    pages = ["".join(generate_fragment(3) for _ in range(5)) for _ in range(300)]
    extracted_df = extract_main_text(
        corpus(spark, pages).withColumnRenamed("text", "html"), window, surge_chars
    )
    expected = [
        reference_main_text(strip_markup(page), window, surge_chars) for page in pages
    ]
    assert collect_sorted(extracted_df, "doc_id", "text") == list(enumerate(expected))


def test_keeps_content_and_drops_menus_despite_misleading_wrappers(spark):
    body = f"<p>{FIRST}</p><p>{SECOND}</p>"
    text = f"{FIRST} {SECOND}"
    sidebar = f"<div class=sidebar><p>{generate_text(3, 40)}</div>"
    comments = f"<div id=userComments><p>{generate_text(4, 900)}</div>"
    assert_extracts(
        spark,
        {
            f"<div>Since 1999</div><div class=content-sidebar-wrap><article>{body}</article>{sidebar}</div>": text,
            f"<div class=content-sidebar-wrap><div>{body}</div>{sidebar}</div>{comments}": text,
            f"<form><article>{body}</article></form>": text,
            f"<article class='post topic-social'>{body}</article>": text,
            f"<article class='post sponsored'>{body}</article>": text,
            f"<article><h1>Title</h1><div class=widget-container><div>{body}</div></div></article>": f"Title {text}",
            f"<article><section><p>{FIRST}</section><section id=discussion><p>{SECOND}</section></article>": text,
            f"<main>{body}</main><article><p>Read next: cats</p></article>": text,
            f"<div>{body}</div><article><p>Read next: cats</p></article>": text,
            f"<article><p>{FIRST}</p>{LINKS}<p>{SECOND}</p></article>": text,
            f"<article>{body}<p><a href=a>Home</a> | <a href=b>Sport</a> | <a href=c>Login</a></p></article>": text,
            f"{body}{LINKS}{comments}": text,
            f"<div><p>{FIRST}</p></div>{LINKS}<div><p>Follow us</p></div>{LINKS}<div><p>{SECOND}</p></div>": text,
            f"<article><p>Brief.</p></article><div class=sidebar>{body}</div>": "Brief.",
        },
    )


def test_text_density_finds_article_without_semantic_markup(spark):
    template = (
        "<div><p>Since 1999</p></div><div>"
        + LINKS
        + "</div><div>{}</div><div><p>All rights reserved.</p></div>"
    )
    sections = f"<section><p>{FIRST}</p></section><section><p>Pause.</p></section><section><p>{FIRST}</p></section>"
    assert_extracts(
        spark,
        {
            template.format(
                f"<h1>Title</h1><p>{FIRST}</p><p></p><p>End.</p>"
            ): f"Title {FIRST} End.",
            template.format(
                f"<p>{FIRST}<ul><li>a<li>b</ul><table><tr><td>c<td>d</table>"
            ): f"{FIRST} a b c d",
            template.format(
                f"<p>Hi.</p><div class=ad><p>Buy!</p></div><p>{SECOND}</p>"
            ): f"Hi. {SECOND}",
            template.format(f"<div>{FIRST}</div><div>Short.</div>"): f"{FIRST} Short.",
            template.format(sections): f"{FIRST} Pause. {FIRST}",
        },
    )


def test_removes_boilerplate_regardless_of_length(spark):
    boilerplate = [
        *(
            f"<{tag}><p>{SECOND}</p></{tag}>"
            for tag in ("nav", "aside", "footer", "form", "script", "style")
        ),
        *(
            f"<div {attribute}><p>{SECOND}</div>"
            for attribute in (
                "id=comments",
                "class='Cookie-bar'",
                "role=alert",
                "hidden",
            )
        ),
        f"<!-- <p>{SECOND}</p> --><section class=comments><article>{SECOND}</article></section>",
    ]
    body = (
        "<h1>Title</h1>"
        + "".join(boilerplate)
        + "<p class=ad>Buy!<p>Brief <a href='>'>and</a> b<b>old</b>."
    )
    assert_extracts(
        spark,
        {
            f"<header>{FIRST}</header><div class=has-sidebar>{body}</div>": "Title Brief and bold.",
            f"<div>{FIRST}</div><article><header>By me</header>{body}</article>": "By me Title Brief and bold.",
            f"<form><main>{body}</main></form>": "Title Brief and bold.",
        },
    )


def test_handles_edge_cases_and_malformed_html(spark):
    assert_extracts(
        spark,
        {
            None: "",
            "": "",
            LINKS: "",
            "just text, 1 < 2": "just text, 1 < 2",
            "<P>a&nbsp;\n &amp;lt; &#x1F600;&eacute;<BR>b</i>": "a &lt; 😀é b",
            "<p>kept<script>never closed <p>lost": "kept",
            "<p>&#" + "9" * 5000 + ";": "�",
            "<p>word" * 50_000: " ".join(["word"] * 50_000),
            "<div>" * 20_000 + "deep" + "<a b='" * 20_000: "deep",
        },
    )


def test_handles_duplicate_rows_null_ids_and_empty_input(spark):
    pages_df = corpus(
        spark, [(None, "<p>a"), (1, "<p>b"), (1, "<p>b")]
    ).withColumnRenamed("text", "html")
    assert collect_sorted(extract_main_text(pages_df), "doc_id", "text") == [
        (None, "a"),
        (1, "b"),
        (1, "b"),
    ]
    assert extract_main_text(pages_df.limit(0)).collect() == []
