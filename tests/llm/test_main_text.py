"""Tests for main text extraction. All pages are synthetic, and none is in the extractor's training set."""

import html
import re
import time
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.comparison import assert_same_rows
from tests.llm.corpus import generate_text, read_rows, with_conflicting_columns
from tillstream.llm import plans
from tillstream.llm.arrays import iter_timestep_indices
from tillstream.llm.chain_crf import ChainCrf, marginals
from tillstream.llm.html_blocks import extract_leaf_blocks
from tillstream.llm.main_text import (
    LABELLED_PAGE_SCHEMA,
    extract_block_features,
    extract_main_text,
    fit_extractor,
    label_by_markup,
    starter_pages,
)
from tillstream.llm.page_layouts import generate_labelled_layouts
from tillstream.operators.frames import create_local_df

TITLE = generate_text(6, 1)
FIRST = generate_text(70, 2) + "."
SECOND = "Yes."
THIRD = generate_text(45, 3) + "."
ARTICLE = f"<h1>{TITLE}</h1><p>{FIRST}<p>{SECOND}<p>{THIRD}</p>"
MENU = "<ul><li><a href=/>Home</a><li><a href=/news>World news</a><li><a href=/about>About</a></ul>"
ASIDE = generate_text(25, 4) + "."
REMARK = f"<div><b>{generate_text(2, 5)}</b><p>{generate_text(40, 6)}.</p></div>"

PAGES = {
    "semantic": f"<header><p>{ASIDE}</p><nav>{MENU}</nav></header><main><article>{ARTICLE}</article>"
    f"<section id=comments>{6 * REMARK}</section></main><aside><p>{ASIDE}</aside><footer>{ASIDE}</footer>",
    "named": f"<div id=topNav>{MENU}</div><div class='cookie-bar'>{ASIDE}</div><div class=post-body>{ARTICLE}</div>"
    f"<div class=sidebar><p>{ASIDE}</div><div class=comment-list>{6 * REMARK}</div><div id=footer>{ASIDE}</div>",
    "bare": f"<div class=x1>{MENU}</div><div class=x2><p>{ASIDE}</div><div class=x3>{ARTICLE}</div>"
    f"<div class=x4>{3 * REMARK}</div><form><p>{ASIDE}</p><input></form><div class=x5>{ASIDE}</div>",
    "table": f"<table><tr><td>{MENU}<td>{ARTICLE}<td>{ASIDE}</table><p>&copy; {ASIDE}",
    "interrupted": f"<nav>{MENU}</nav><article><h1>{TITLE}</h1><p>{FIRST}<div class=ad-slot>{ASIDE}</div><p>{SECOND}"
    f"<aside>{ASIDE}</aside><p hidden>{ASIDE}<p>{THIRD}<div class=comments>{2 * REMARK}</div></article>",
    "wrapped": f"<form><div class='page has-sidebar'><nav>{MENU}</nav><article>{ARTICLE}</article>"
    f"<div class=sidebar>{ASIDE}</div><footer>{ASIDE}</footer></div></form>",
    "line breaks": f"<div><div>{MENU}</div><div>{ASIDE}</div><div><h1>{TITLE}</h1>{FIRST}<hr>{SECOND}<hr>{THIRD}</div>"
    f"<div>{2 * REMARK}</div><div>{ASIDE}</div></div>",
    "long discussion": f"<div>{MENU}</div><div><div>{ARTICLE}</div><div><h3>{generate_text(2, 7)}</h3>{25 * REMARK}</div>",
    "discussion inside": f"<div>{MENU}</div><div>{ARTICLE}<div>{4 * REMARK}<form><input></form></div></div>",
    "teasers": f"<header><h1>{generate_text(2, 8)}</h1></header><main><article>{ARTICLE.replace('h1', 'h2')}</article></main>"
    f"<aside>{3 * f'<article><h3><a>{TITLE}</a></h3><p>{ASIDE}</article>'}</aside>",
    "chunks": f"<div>{MENU}</div><div><div><h1>{TITLE}</h1></div><div><p>{FIRST}<p>{SECOND}</div>"
    f"<div><a>{ASIDE}</a></div><div><p>{THIRD}</div></div><div>{ASIDE}</div>",
    "alone": f"<html><body>{ARTICLE}",
}


@pytest.fixture(scope="module")
def extractor(spark):
    return fit_extractor(starter_pages(spark))


def extract_block_texts(page):
    return [block.text for block in extract_leaf_blocks(page)]


def test_blocks_are_decoded_text_without_markup():
    page = """<title>t</title><script>var a = "</p>";</script><style>p {}</style><!-- note --><![if x]>
        <div>before<p>A<b>B</b> &amp;&#x20AC;\n\t<a href="a>b">c</a><br>d<p>&lt;e&gt;</div>after<select><option>x"""
    assert extract_block_texts(page) == ["before", "AB &€ c d", "<e>", "after"]


def test_handles_deep_nesting_and_unmatched_end_tags():
    assert extract_block_texts(
        "<div>" * 50_000 + "deep" + "</table>" * 50_000 + "</div>out"
    ) == ["deep", "out"]


@pytest.mark.parametrize(
    ("page", "texts"),
    [
        ("<p>un<script>a < b</SCRIPT >broken<p>next", ["unbroken", "next"]),
        (
            "<p>see <a>this<svg><title>icon</title><path/></svg></a>, then",
            ["see this, then"],
        ),
        (
            "<p>one <x-term>two</x-term>, <picture><source><img></picture>three",
            ["one two, three"],
        ),
        ("<x-card>one</x-card><x-card>two</x-card>", ["one", "two"]),
        ("<head><title>never closed<body><p>text", ["text"]),
        ("<script src='a.js'/><p>1 < 2 <3<!-->, 4", ["1 < 2 <3, 4"]),
        ('<p>cut off <a href="http://exa', ["cut off"]),
        (f"<p title='&#{'1' * 5000};'>&#{'0' * 5000}65;&#{'9' * 5000};", ["A\ufffd"]),
    ],
    ids=[
        "script",
        "icon",
        "inline",
        "custom blocks",
        "open title",
        "brackets",
        "cut off",
        "long references",
    ],
)
def test_edge_case_markup_does_not_split_or_corrupt_sentences(page, texts):
    assert extract_block_texts(page) == texts


@pytest.mark.parametrize(
    "unfinished",
    ["<a ", '<a b="', "<a b='c\"", "<!--", "</", "<?", "<![", "<style>", "<a b = "],
)
def test_unterminated_markup_parses_in_linear_time(unfinished):
    start_time = time.process_time()
    assert extract_block_texts("<p>text" + unfinished * 200_000) == ["text"]
    assert time.process_time() - start_time < 5


@given(
    st.lists(
        st.sampled_from(
            [
                *"<>/!-='\"& #;1ax",
                "<p>",
                "</p>",
                "<svg>",
                "</svg>",
                "<script>",
                "<body>",
                "<td>",
            ]
        )
    )
)
def test_arbitrary_input_parses_into_valid_blocks(fragments):
    blocks = extract_leaf_blocks("".join(fragments))
    assert len(extract_block_features(blocks)) == len(blocks)
    assert all(
        block.text.strip() and block.element.holds(i) for i, block in enumerate(blocks)
    )


def test_viterbi_and_marginals_match_brute_force():
    rng = np.random.default_rng(0)
    for _ in range(20):
        scores, transitions = rng.normal(size=6), rng.normal(size=(2, 2, 2))
        edge_types = rng.integers(0, 2, 6)
        labellings = np.array(list(product((0, 1), repeat=6)))
        path_scores = labellings @ scores + transitions[
            edge_types[1:], labellings[:, :-1], labellings[:, 1:]
        ].sum(axis=1)
        model = ChainCrf(
            {str(step): score for step, score in enumerate(scores)},
            transitions.tolist(),
        )
        chain = [([str(step)], edge_type) for step, edge_type in enumerate(edge_types)]
        assert model.decode(chain) == list(labellings[path_scores.argmax()])
        node_marginals, edge_marginals = marginals(
            scores,
            transitions,
            edge_types,
            list(iter_timestep_indices(np.array([0]), np.array([6]))),
        )
        probs = np.exp(path_scores) / np.exp(path_scores).sum()
        assert node_marginals == pytest.approx(probs @ labellings)
        assert edge_marginals[:, 1, 1].sum() == pytest.approx(
            probs @ (labellings[:, 1:] & labellings[:, :-1]).sum(axis=1)
        )


def test_unseen_layouts_are_labelled_accurately(extractor):
    is_correct = [
        prediction == label
        for page, labels in generate_labelled_layouts(200, seed=99)
        for prediction, label in zip(
            extractor.decode(extract_block_features(extract_leaf_blocks(page))),
            labels,
            strict=True,
        )
    ]
    assert np.mean(is_correct) > 0.97


@pytest.mark.parametrize("layout", PAGES)
def test_extracts_only_article_blocks(extractor, layout):
    blocks = extract_leaf_blocks(PAGES[layout])
    main_texts = [
        block.text
        for block, is_main in zip(
            blocks, extractor.decode(extract_block_features(blocks)), strict=True
        )
        if is_main
    ]
    assert main_texts == [TITLE, FIRST, SECOND, THIRD]


def test_returns_text_for_every_edge_case_page(spark, extractor):
    long_text = " ".join([FIRST] * 3000)
    cases = [
        (None, ""),
        ("", ""),
        ("<", "<"),
        (f"<nav>{MENU}</nav>", ""),
        (FIRST, FIRST),
        (FIRST, FIRST),
    ]
    cases.append((f"<article>{f'<p>{FIRST}' * 3000}</article>", long_text))
    table = pa.table({"html": [page for page, _ in cases], "text": range(len(cases))})
    pages_df = with_conflicting_columns(spark.createDataFrame(table))
    assert_same_rows(
        extract_main_text(pages_df, extractor).select("html", "text"), cases
    )
    assert extract_main_text(pages_df.limit(0), extractor).collect() == []


def test_invalid_utf8_does_not_fail_job(spark, extractor):
    pages_df = spark.range(1).select(
        F.lit(b"<article><p>caf\xe9 " + FIRST.encode()).cast("string").alias("html")
    )
    assert extract_main_text(pages_df, extractor).first().text == f"caf\ufffd {FIRST}"
    assert label_by_markup(pages_df).first().labels == [True]


def test_fit_extractor_rejects_label_count_mismatch(spark):
    with pytest.raises(ValueError, match="one label for each"):
        fit_extractor(
            create_local_df(spark, [("<p>one<p>two", [True])], LABELLED_PAGE_SCHEMA)
        )


def test_plan_extracts_full_article_text(spark, corpus_dir):
    expected = []
    for page_id, url, page in read_rows(corpus_dir, "pages", "page_id", "url", "html"):
        article = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page_id, url, text, len(text)))
    assert_same_rows(plans.page_main_texts(spark, corpus_dir), expected)
