"""Tests for HTML text extraction. All pages, including their reader comments, are synthetic."""

import html
import re

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from eventfeat.llm import jobs
from eventfeat.llm.extraction.blocks import extract_text_blocks
from eventfeat.llm.extraction.labelled_pages import generate_labelled_pages
from eventfeat.llm.extraction.main_text import BlockClassifier
from tests.llm.corpus import to_multiset, random_text, table

TITLE = random_text(6, 1)
FIRST = random_text(60, 2)
LAST = random_text(70, 3)
CHATTER = random_text(50, 4)
ARTICLE_HTML = f"<h1>{TITLE}</h1><p>{FIRST}</p><p>{LAST}</p>"
MENU_HTML = "<ul>" + '<li><a href="/">Home page</a>' * 5 + "</ul>"

LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1>{MENU_HTML}</header><main><article><header><h1>{TITLE}</h1>
        </header><p>{FIRST}<aside>{CHATTER}</aside><p>{LAST}</article></main><footer>{CHATTER}""",
    "named": f"""<div id="topNav">{MENU_HTML}</div><div class="cookie-bar">{CHATTER}</div>
        <div class="post">{ARTICLE_HTML}</div><div class="sidebar"><div class="content">{CHATTER}</div>""",
    "bare": f"<div>{MENU_HTML}</div><div>{ARTICLE_HTML}</div><div>{MENU_HTML}<p>All rights reserved</p></div>",
    "bare_comments": f"""<h1>Site</h1>{MENU_HTML}<div>{ARTICLE_HTML.replace("h1", "h2")}</div>
        <div>{f"<div><div><a href=/>Kim</a> wrote</div><p>{CHATTER}</div>" * 5}</div>""",
    "flagged": f'<div class="post has-comments">{ARTICLE_HTML.replace("h1", "h2")}</div>{MENU_HTML}',
    "table": f"<table><tr><td>{MENU_HTML}<td>{ARTICLE_HTML}<td>{MENU_HTML}</table>",
    "long_discussion": f"""<article>{ARTICLE_HTML}</article>
        <section id="comments">{f"<article><p>{CHATTER}</p></article>" * 30}</section>""",
    "wrapped": f"""<body class="nav-open"><form><div class="with-sidebar"><nav>{MENU_HTML}</nav>
        <div>{ARTICLE_HTML}</div><div class="ad">{CHATTER}</div></div></form>""",
    "hidden": f"""<title>No</title><script>if (a < b) write("<p>no</p>")</script><nav>{MENU_HTML}</nav>
        <article>{ARTICLE_HTML}<p hidden>{CHATTER}<p style="display: none">{CHATTER}<!-- <p>no --></p>""",
}


@pytest.fixture(scope="module")
def classifier(spark):
    return BlockClassifier.fit(generate_labelled_pages(spark))


def pages(spark, rows):
    rows = table(spark, rows, page_id=pa.int64(), url=pa.string(), html=pa.string())
    return rows.selectExpr(
        "*", "'extra' AS text", "'extra' AS blocks", "'extra' AS block"
    )


def test_extracts_exact_article_text_from_corpus(spark, corpus_dir):
    expected = []
    for page in pq.read_table(f"{corpus_dir}/pages.parquet").to_pylist():
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert to_multiset(jobs.html_extraction(spark, corpus_dir)) == to_multiset(expected)


def test_classifier_generalizes_to_unseen_layouts(spark, classifier):
    extracted_df = classifier.extract(
        pages(spark, [(1, name, page) for name, page in LAYOUTS.items()])
    )
    expected_text = f"{TITLE} {FIRST} {LAST}"
    assert dict(extracted_df.drop("page_id").collect()) == dict.fromkeys(
        LAYOUTS, expected_text
    )


def test_held_out_precision_and_recall(spark, classifier):
    held_out_df = generate_labelled_pages(spark, seed=1).selectExpr(
        "html", "main_blocks AS page_id", "'' AS url"
    )
    true_positives = n_predicted = n_expected = 0
    for main_blocks, _, text in classifier.extract(held_out_df).collect():
        expected = set(" ".join(main_blocks).split())
        predicted = set(text.split())
        true_positives = true_positives + len(expected & predicted)
        n_predicted = n_predicted + len(predicted)
        n_expected += len(expected)
    assert true_positives / n_predicted > 0.96 and true_positives / n_expected > 0.96


def test_classifier_uses_features_of_both_neighbouring_blocks(spark):
    """Only a block that has a link before it and two words after it is labelled as main text."""
    page = "".join(
        f"<p>{before}<p>{word} x y<p>{after}"
        for before, word, after in [
            ("<a href=/>k</a>", "main", "k k"),
            ("k", "other", "k k"),
            ("<a href=/>k</a>", "other", "k"),
        ]
    )
    train_df = pages(spark, [(1, "u", page * 20)]).selectExpr(
        "*", "array('main x y') main_blocks"
    )
    [row] = (
        BlockClassifier.fit(train_df).extract(pages(spark, [(1, "u", page)])).collect()
    )
    assert row.text == "main x y"


def test_handles_edge_case_rows(spark, classifier):
    long_page = f"<article>{f'<p>{FIRST}' * 5000}"
    rows = [
        (1, None, None),
        (2, "u", ""),
        (None, "u", MENU_HTML),
        (4, "u", long_page),
        (4, "u", long_page),
    ]
    texts = ["", "", "", *[" ".join([FIRST] * 5000)] * 2]
    expected = [(page_id, url, text) for (page_id, url, _), text in zip(rows, texts)]
    assert to_multiset(classifier.extract(pages(spark, rows))) == to_multiset(expected)


@pytest.mark.parametrize(
    ("page", "texts"),
    [
        ("<p> a\n\t<b>b</b>c<br>d </p>e", ["a bc d", "e"]),
        ("&lt;b&gt; &amp;amp; &#233;&#x1F600;&nbsp;&bogus;", ["<b> &amp; é😀 &bogus;"]),
        ('<P TITLE="a>b">1 < 2</i></div></P>', ["1 < 2"]),
        ("<![if IE]>a<![endif]><![? ]>b<?php x ?>", ["ab"]),
        ("<div>" * 20_000 + "deep" + "</span>" * 20_000, ["deep"]),
        ('<p>cut <a href="/' + "<a " * 50_000, ["cut"]),
        ("<!-- a --><p>cut<!-- <p>off", ["cut"]),
        ('<script>write("<!--")</script><p>kept', ["kept"]),
        (f"&#{'0' * 5000}65; &#{'9' * 5000};", ["A \N{REPLACEMENT CHARACTER}"]),
    ],
    ids=range(9),
)
def test_extracts_block_texts(page, texts):
    assert [block[0] for block in extract_text_blocks(page)] == texts


def test_word_count_and_link_density():
    [(_, word_count, density, *_)] = extract_text_blocks(
        '<p><a href="/">abcd</a> <a name="x">e</a> fgh'
    )
    assert (word_count, density) == (3, 0.4)


def test_fit_rejects_training_data_without_text(spark):
    with pytest.raises(ValueError, match="no text"):
        BlockClassifier.fit(generate_labelled_pages(spark, pages=1).filter("false"))
