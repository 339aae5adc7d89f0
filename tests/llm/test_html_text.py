"""Tests for text block and main text extraction on hand-written HTML pages."""

import html
import re

import pytest

from raillake.llm.html_blocks import extract_text_blocks
from raillake.llm.html_examples import SITE, STORY, generate_labelled_pages
from raillake.llm.html_text import extract_main_text, fit_block_tree
from raillake.llm.queries import page_texts
from tests.llm.support import get_physical_plan, generate_text
from tests.support import read_raw_rows, collect_sorted_tuples

FIRST = generate_text(1, 50)
SECOND = generate_text(2, 35)
CHATTER = generate_text(3, 45)
MENU = '<ul><li><a href="/">Home</a><li><a href="/n">News</a><li><a href="/c">Contact us</a></ul>'
PAGES = {
    f"""<html><head><title>T</title><style>p {{}}</style></head><body class="has-sidebar"><header><h1>Site</h1></header>
    <nav>{MENU}</nav><div class="cookie-notice"><p>{CHATTER}</p></div><main><article><header><h1>Fish &amp; chips</h1>
    </header><p> {FIRST}<script>x = "</p>"</script></p><div class="ad">{CHATTER}</div><h2>Why?</h2><p>So.<ul><li>One
    <li>T<b>w</b>o&#33;</ul><p>{SECOND} <a href="/">see&nbsp;here</a></p><section id="comments"><article><p>{CHATTER}
    </article></section></article></main><aside><p>{CHATTER}</aside><form><label>Your name</label></form>
    <footer>{CHATTER}""": f"Fish & chips\n{FIRST}\nWhy?\nSo.\nOne\nTwo!\n{SECOND} see here",
    f"""<div>{MENU}</div><div>Buy two, get one free</div><div class="entry-content"><p>{FIRST}</p><p>Yes.</p></div>
    <div><p>{CHATTER}</p></div><div>All rights reserved</div>""": f"{FIRST}\nYes.",
    f"""<div>{MENU}</div><div><p>{FIRST}</p><p>{SECOND}</p><p>{FIRST}</p></div><div>{MENU}</div>
    <div>All rights reserved</div>""": f"{FIRST}\n{SECOND}\n{FIRST}",
    f"<nav>{MENU}</nav><footer>{CHATTER}</footer>": "",
    "<article><p>Only this.</p></article>": "Only this.",
    '<form><div class="sidebar">Menu</div><article><p>In a form.</p><form>Sign up</form></article>': "In a form.",
    f"<p>{FIRST}</p>": FIRST,
    FIRST: FIRST,
    f"<article>{f'<div><p>{FIRST}' * 5000}": "\n".join([FIRST] * 5000),
    "": "",
    None: "",
}


@pytest.fixture(scope="module")
def tree(spark):
    return fit_block_tree(generate_labelled_pages(spark))


def test_blocks_have_word_counts_and_link_densities():
    # The markup is intentionally malformed.
    page = '</div>a<br>b\t<a href="x">cd</a><![odd]><!-- <p>e --><p hidden>f<p>&lt;g&gt; <a name="h">i</p></p><hr>j < k'
    assert [block[:3] for block in extract_text_blocks(page)] == [
        ("a b cd", 3, 0.5),
        ("<g> i", 2, 0),
        ("j < k", 3, 0),
    ]


def test_keeps_articles_and_removes_boilerplate(spark, tree):
    rows = [(page_id, page, "clash", "clash") for page_id, page in enumerate(PAGES)]
    schema = "page_id bigint, html string, text string, blocks string"
    pages = spark.createDataFrame([*rows, (None, *rows[0][1:])], schema)
    extracted = extract_main_text(pages, tree)
    expected = [
        (page_id, text, len(text), "clash")
        for page_id, text in enumerate(PAGES.values())
    ]
    assert collect_sorted_tuples(extracted, "page_id", "text", "n_chars", "blocks") == [
        (None, *expected[0][1:]),
        *expected,
    ]
    assert (
        "Exchange" not in get_physical_plan(extracted)
        and extract_main_text(pages.limit(0), tree).isEmpty()
    )


def test_tree_uses_neighbouring_blocks_and_is_accurate_on_unseen_sites(spark, tree):
    assert re.search(r"at [+-] 1\)\.words", tree) and re.search(
        r"at [+-] 1\)\.link_density", tree
    )
    extracted = extract_main_text(generate_labelled_pages(spark, seed=1), tree)
    actual, expected = map(
        " ".join, zip(*collect_sorted_tuples(extracted, "text", "main_text"))
    )
    assert actual.count(STORY) > 0.99 * expected.count(STORY) and actual.count(
        SITE
    ) < 0.02 * actual.count(STORY)


def test_tree_depends_on_training_labels(spark):
    schema = "html string, main_text string"
    page = f"<p>{FIRST}</p>{MENU}"
    labelled = spark.createDataFrame(
        [(page, "Home\nNews\nContact us")] * 5 + [(None, None)], schema
    )
    assert collect_sorted_tuples(
        extract_main_text(labelled, fit_block_tree(labelled)), "text"
    )[-1] == ("Home\nNews\nContact us",)
    untrained_tree = fit_block_tree(labelled.limit(0))
    assert collect_sorted_tuples(extract_main_text(labelled, untrained_tree), "text")[
        -1
    ] == (f"{FIRST}\nHome\nNews\nContact us",)


def test_query_extracts_article_from_every_page(spark, larger_sample_dir):
    def extract_article(page):
        article_html = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        blocks = re.split("</?(?:p|h1)>", re.sub("<b>|<br>", " ", article_html))
        return "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )

    expected = [
        (row["page_id"], row["url"], extract_article(row["html"]))
        for row in read_raw_rows(larger_sample_dir, "pages")
    ]
    assert collect_sorted_tuples(page_texts(spark, larger_sample_dir)) == sorted(
        (*row, len(row[2])) for row in expected
    )
