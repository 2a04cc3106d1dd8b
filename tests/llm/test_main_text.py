"""Tests for main-text extraction. The pages are synthetic, and some are intentionally malformed."""

import html
import itertools
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from annals.llm.boosting import fit_trees
from annals.llm.corpus import read_table
from annals.llm.dom import Forest, Tree
from annals.llm.layouts import SyntheticPage
from annals.llm.main_text import (
    generate_synthetic_pages,
    decode,
    extract_main_text,
    fit_extractor,
    predict_main_texts,
    page_texts,
)
from annals.runtime import local_frame
from tests.compare import assert_same_rows, collect_sorted_rows

FIRST_PARAGRAPH = "The council voted on Monday to rebuild the old bridge, which has been closed since the flood."
SECOND_PARAGRAPH = "Work starts in May. It will cost four million, and most of that is to come from the region."
COMMENT_TEXT = (
    "I have lived here for thirty years, and I can tell you that this will never be finished on time. "
    * 3
)
ARTICLE_HTML = f"<h1>A new bridge</h1><p>{FIRST_PARAGRAPH}</p><h2>Costs</h2><p>{SECOND_PARAGRAPH}</p><p>More soon.</p>"
MENU_HTML = (
    "<ul>"
    + "".join(
        f'<li><a href="/{word}">{word}</a>'
        for word in ("Home", "News", "Sport", "Contact")
    )
    + "</ul>"
)
COMMENTS_HTML = "".join(
    f'<div class="comment"><b>reader{n}</b><p>{COMMENT_TEXT}</p></div>'
    for n in range(4)
)
LAYOUTS = [
    f"<header><h1>Daily</h1><nav>{MENU_HTML}</nav></header><main><article>{ARTICLE_HTML}</article><section id=comments>{COMMENTS_HTML}"
    f"</section></main><aside><p>{COMMENT_TEXT}</p></aside><footer>All rights reserved.</footer>",
    f'<div class="cookieBanner">We use cookies to improve this site.</div>'
    f'<div class="page has-sidebar"><div id="menu">{MENU_HTML}'
    f'</div><div class="post-body">{ARTICLE_HTML}<div class="ad-slot">Buy a new car today, at half the price.</div></div>'
    f'<div class="sidebar"><p>{COMMENT_TEXT}</p></div></div><div id="footer">Printed on recycled pixels.</div>',
    f"<nav>{MENU_HTML}</nav><article>{ARTICLE_HTML}<form><p>Sign up for our letter.</p><input></form>{COMMENTS_HTML}</article>",
    f"<table><tr><td>{MENU_HTML}<td>{ARTICLE_HTML}</table><div>{MENU_HTML}</div>",
]
MISLEADING_LAYOUTS = [
    '<article class="post has-comments">{title}<p>{first}</p><p>{second}</p></article>',
    '<article>{title}<p>{first}</p><section id="side-effects"><p>{second}</p></section></article>',
    '<article>{title}<p>{first}</p><ins class="ad">Buy a new car today, at half the price.</ins><p>{second}</article>',
    '<article>{title}<p>{first} <span class="advert">Try <span>our</span> app!</span></p><p>{second}</p></article>',
    '<div class="entry category-social tag-cookies no-sidebar">{title}<p>{first}</p><p>{second}</p></div>',
    '<main>{title}<div id="Legal_status"><p>{first}</p></div><div id="socialHistory"><p>{second}</p></div></main>',
    '<article>{title}<p><ins>{first}</ins></p><pre><span class="comment">{second}</span></pre></article>',
    '<article>{title}<p>{first}</p><a class="sponsored"><div>Ten tricks, tested.</div></a><p>{second}</p></article>',
    '<article>{title}<p><img class="ad"><span hidden>Read aloud: </span>{first}</p><p>{second}</p></article>',
    '<article>{title}<p>{first}</p><p>{second}</p><div class="share-buttons">Tell a friend, now.</div></article>',
]


@pytest.fixture(scope="module")
def model(spark):
    return fit_extractor(generate_synthetic_pages(spark))


@pytest.mark.parametrize("layout", range(len(LAYOUTS)))
def test_extracts_article_from_handwritten_layouts(model, layout):
    assert predict_main_texts([LAYOUTS[layout]], model) == [
        f"A new bridge\n{FIRST_PARAGRAPH}\nCosts\n{SECOND_PARAGRAPH}\nMore soon."
    ]


@pytest.mark.parametrize("case", range(len(MISLEADING_LAYOUTS)))
def test_extracts_article_despite_misleading_attributes_and_inline_ads(model, case):
    article = MISLEADING_LAYOUTS[case].format(
        title="<h1>A new bridge</h1>", first=FIRST_PARAGRAPH, second=SECOND_PARAGRAPH
    )
    pages = [
        article,
        f"<nav>{MENU_HTML}</nav>{article}<div id=comments>{COMMENTS_HTML}</div><footer>Imprint.</footer>",
    ]
    assert (
        predict_main_texts(pages, model)
        == [f"A new bridge\n{FIRST_PARAGRAPH}\n{SECOND_PARAGRAPH}"] * 2
    )


def test_precision_and_recall_on_held_out_synthetic_pages(model):
    pages = [SyntheticPage(seed) for seed in range(10_000, 10_300)]
    pairs = [
        (set(p.text.split("\n")), set(t.split("\n")))
        for p, t in zip(pages, predict_main_texts([p.html for p in pages], model))
    ]
    correct_chars = sum(
        len(line) for expected, predicted in pairs for line in expected & predicted
    )
    for side in (0, 1):
        assert correct_chars >= 0.97 * sum(
            len(line) for pair in pairs for line in pair[side]
        )


def test_extracts_articles_from_sample_data(spark, sample_dir, model):
    pages_df = read_table(spark, sample_dir, "pages")
    expected = []
    for page in pages_df.collect():
        blocks = re.split(
            "<[^>]*>", re.search("(?s)<article>(.*)</article>", page.html)[1]
        )
        expected.append(
            (
                page.page_id,
                "\n".join(
                    filter(None, (" ".join(html.unescape(b).split()) for b in blocks))
                ),
            )
        )
    assert_same_rows(
        collect_sorted_rows(extract_main_text(pages_df, model), "page_id", "text"),
        expected,
    )
    urls = dict(collect_sorted_rows(pages_df, "page_id", "url"))
    assert_same_rows(
        collect_sorted_rows(page_texts(spark, sample_dir)),
        [(page_id, urls[page_id], text, len(text)) for page_id, text in expected],
    )


def test_edge_case_pages(spark, model):
    cases = [
        (None, ""),
        ("", ""),
        (
            "<script>let a = '<p>x</p>'</script><style>p {}</style><!-- note --><![if x]>",
            "",
        ),
        (
            f"<article><p>{FIRST_PARAGRAPH} &amp;\n <i>caf&#233;</i>&nbsp;bar</p></span></div><p>{SECOND_PARAGRAPH}</p",
            f"{FIRST_PARAGRAPH} & café bar\n{SECOND_PARAGRAPH}",
        ),
        (
            "<div>" * 3000 + f"<article>{ARTICLE_HTML}",
            f"A new bridge\n{FIRST_PARAGRAPH}\nCosts\n{SECOND_PARAGRAPH}\nMore soon.",
        ),
        (
            "<article>" + f"<p>{FIRST_PARAGRAPH}" * 5000,
            "\n".join([FIRST_PARAGRAPH] * 5000),
        ),
    ] * 2
    pages_df = local_frame(
        spark,
        [(None, None, page) for page, _ in cases],
        "page_id long, url string, html string",
    )
    result_df = extract_main_text(pages_df.withColumn("text", F.lit(1)), model)
    assert_same_rows(
        collect_sorted_rows(result_df), [(None, None, text) for _, text in cases]
    )
    assert extract_main_text(pages_df.limit(0), model).collect() == []


def test_decode_finds_best_ancestor_closed_subset():
    tree = Tree(Forest(["<div><p>a</p><div>b<p>c</p></div></div>d"]))
    subsets = np.array(list(itertools.product([False, True], repeat=len(tree.parent))))
    closed_subsets = subsets[(subsets <= subsets[:, tree.parent]).all(axis=1)]
    for log_odds in np.random.default_rng(0).normal(size=(50, len(tree.parent))):
        assert (
            decode(tree, log_odds).tolist()
            == closed_subsets[(closed_subsets @ log_odds).argmax()].tolist()
        )


def test_boosted_trees_learn_feature_interaction():
    features = np.random.default_rng(0).random((6000, 5), np.float32)
    labels = (features[:, 0] > 0.3) ^ (features[:, 3] > 0.6)
    trees = fit_trees(features[:4000], labels[:4000].astype(int))
    assert np.mean((trees.log_odds(features[4000:]) > 0) == labels[4000:]) > 0.96
