"""All pages in these tests, including reader comments, are synthetic."""

import html
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from meterhouse.llm.bilstm import BiLstm, fit_bilstm
from meterhouse.llm.html_blocks import Page
from meterhouse.llm.html_extraction import (
    extract_main_text,
    fit_block_labeller,
    main_texts,
)
from meterhouse.llm.html_features import FEATURE_DIM, extract_block_features
from meterhouse.llm.queries import read_table
from tests.llm.corpus import random_text, collect_tuples

TITLE = "A day at the harbour"
FIRST = f"{random_text(1, 50)}."
SECOND = f"{random_text(2, 35)}."
OTHER = f"{random_text(3, 40)}."
STORY = f"<h1>{TITLE}</h1><p>{FIRST}</p><p>{SECOND}</p>"
LINKS = "<ul><li><a href=/>Start</a><li><a href=/a>Sport</a><li><a href=/b>Weather today</a></ul>"

LAYOUTS = {
    "semantic": f"""<header><h1>The Gazette</h1><nav>{LINKS}</nav></header><main><article>{STORY}</article>
        <section id="comments"><h2>2 comments</h2><article class="comment"><p>{OTHER}</article></section></main>
        <aside><p>{OTHER}</aside><footer>{OTHER}</footer>""",
    "named": f"""<div id="top-menu">{LINKS}</div><div class="cookieBanner"><p>{OTHER}</div>
        <div class="post-body">{STORY}</div><div class="sidebar"><h3>More</h3><p>{OTHER}</div>
        <div class="comment-list"><div><p>{OTHER}</div></div><div id="footer">{OTHER}</div>""",
    "interrupted": f"""<nav>{LINKS}</nav><article><header><h1>{TITLE}</h1></header><p>{FIRST}</p>
        <div class="advert">{OTHER}</div><aside><p>{OTHER}</aside><p>{SECOND}</p>
        <form><label>Your name</label><input><button>Send</button></form><footer>{LINKS}</footer></article>""",
    "table": f"<table><tr><td class=menu>{LINKS}<td class=content>{STORY}<td class=ads>{OTHER}</table>",
    "no hints": f"<div>{LINKS}</div><div>{STORY}</div><div>{LINKS}</div><div>© 2019 The Gazette</div>",
    "bare": STORY,
}


@pytest.fixture(scope="module")
def labeller(spark, sample_folder):
    return fit_block_labeller(read_table(spark, sample_folder, "pages"))


@pytest.mark.parametrize(
    "markup, texts",
    [
        (
            "<p>a <b>b</b>c<br>d\n\t e&nbsp;&amp;lt; &#x1F695;<p>f",
            ["a bc d e &lt; 🚕", "f"],
        ),
        (
            "<title>t</title><script>'</p>'</SCRIPT ><style>p{}</style><!-- <p>c --><p title='a>b'>1 < 2",
            ["1 < 2"],
        ),
        ("<div>a<div>b</div>c</div></span><li>d<li>e", ["a", "b", "c", "d", "e"]),
        (
            "<p hidden>a</p><p style='display: none'>b</p><svg/>c<select><option>d</select>",
            ["c"],
        ),
        ("a<script>never closed", ["a"]),
        ("<div>" * 5000 + "deep &#" + "9" * 5000 + ";", ["deep \ufffd"]),
    ],
    ids=range(6),
)
def test_parses_markup_into_text_blocks(markup, texts):
    assert [block.text for block in Page(markup).blocks] == texts


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from(
            "< > </ <p <a <li> </p> </a> <td> <!-- --> <script> = \" ' & # x é".split()
            + [" "]
        )
    )
)
def test_arbitrary_markup_yields_one_feature_vector_per_block(fragments):
    page = Page("".join(fragments))
    assert extract_block_features([page]).shape == (len(page.blocks), FEATURE_DIM)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    features = rng.normal(0, 9, (9, 5))
    offsets = np.array([0, 2, 2, 8, 9])
    labels = rng.integers(2, size=9)
    model = BiLstm.untrained(5, 3, np.float64)

    def loss(perturbed_model):
        return np.logaddexp(
            0, (1 - 2 * labels) * perturbed_model.log_odds(features, offsets)
        ).mean()

    for (name, values), gradient in zip(
        model._asdict().items(), model.gradients(features, offsets, labels)
    ):
        delta = rng.normal(0, 1e-6, values.shape)
        difference = loss(model._replace(**{name: values + delta})) - loss(
            model._replace(**{name: values - delta})
        )
        assert difference == pytest.approx(
            2 * (gradient * delta).sum(), rel=1e-4, abs=1e-15
        ), name


def test_bilstm_distinguishes_identical_inputs_by_bidirectional_context():
    """A timestep is positive if there is a start marker at or before it and an end marker at or after it."""
    markers = np.random.default_rng(0).random((1500, 12, 2)) < 0.15
    labels = (markers[:, :, 0].cumsum(axis=1) > 0) & (
        markers[:, ::-1, 1].cumsum(axis=1) > 0
    )[:, ::-1]
    features = markers.reshape(-1, 2).astype(np.float32)
    labels = labels.ravel()
    offsets = np.arange(1501) * 12
    model = fit_bilstm(features, offsets[:1201], labels)
    assert (
        np.mean(((model.log_odds(features, offsets) > 0) == labels)[offsets[1200] :])
        > 0.99
    )


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_unseen_layouts(labeller, layout):
    (text,) = main_texts(
        [f"<html><body class='has-sidebar'>{LAYOUTS[layout]}"], labeller
    )
    assert text.split("\n\n") == [TITLE, FIRST, SECOND]


def test_extracts_exact_article_text_from_larger_sample(spark, larger_folder, labeller):
    def extract_expected_text(page):
        blocks = re.split(
            "</?(?:p|h1)>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        texts = (
            " ".join(
                html.unescape(re.sub("</?b>", "", block).replace("<br>", " ")).split()
            )
            for block in blocks
        )
        return "\n\n".join(filter(None, texts))

    pages = collect_tuples(
        extract_main_text(read_table(spark, larger_folder, "pages"), labeller),
        "html",
        "text",
    )
    assert pages and all(text == extract_expected_text(page) for page, text in pages)


def test_handles_edge_case_pages(spark, labeller):
    long_page = f"<nav>{LINKS}</nav><article>{f'<p>{FIRST}' * 5000}</article><footer>{OTHER}</footer>"
    pages = [None, "", f"<nav>{LINKS}</nav>", long_page, STORY, STORY]
    pages_df = spark.createDataFrame(enumerate(pages), "n int, html string").selectExpr(
        "*", "'clash' AS text"
    )
    texts = [
        text
        for (text,) in collect_tuples(
            extract_main_text(pages_df, labeller).orderBy("n"), "text"
        )
    ]
    assert texts == [
        "",
        "",
        "",
        "\n\n".join([FIRST] * 5000),
        *[f"{TITLE}\n\n{FIRST}\n\n{SECOND}"] * 2,
    ]


def test_empty_input_returns_no_rows(spark):
    pages_df = spark.createDataFrame([], "html string")
    assert extract_main_text(
        pages_df, fit_block_labeller(pages_df, layouts=20)
    ).isEmpty()
