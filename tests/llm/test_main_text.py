"""Tests that HTML splits into blocks as a browser renders it and the CRF labels unseen pages."""

import random
from itertools import pairwise, product

import numpy as np
import pytest

from jobloom.llm.main_text import LinearChainCRF, extract_main_text, fit_block_crf
from jobloom.llm.page_blocks import NUM_EDGE_TYPES, Block, extract_blocks
from tests.llm.support import frame, sort_rows, generate_words, collect_tuples

LABELLED_SCHEMA = "page_id bigint, html string, text string"


def generate_page(seed: int) -> tuple:
    rng = random.Random(seed)

    def make_sentence() -> str:
        return " ".join(generate_words(rng, rng.randint(1, 30))) + "."

    def make_boilerplate() -> str:
        snippets = [
            f"<nav><a href=/>{make_sentence()}</a></nav>",
            f"<div class='ad-slot'><p>{make_sentence()}</div>",
            f"<aside><p>{make_sentence()}</p></aside>",
            f"<section id=comments><p>{make_sentence()}<p>{make_sentence()}</section>",
        ]
        return "".join(rng.sample(snippets, rng.randrange(3)))

    title, *lines = (make_sentence() for _ in range(rng.randint(2, 8)))
    tag = rng.choice(["article", "div"])
    body = "".join(
        f"<p>{line}</p>{make_boilerplate() if rng.random() < 0.2 else ''}"
        for line in lines
    )
    page = f"{make_boilerplate()}<{tag}><h1>{title}</h1>{body}</{tag}>{make_boilerplate()}<footer>{make_sentence()}"
    return seed, page, "\n".join([title, *lines])


@pytest.fixture(scope="module")
def model(spark):
    rows = [generate_page(seed) for seed in range(150)]
    return fit_block_crf(
        frame(spark, [*rows, rows[0], (1, None, "a"), (2, "", "")], LABELLED_SCHEMA)
    )


@pytest.mark.parametrize(
    ("page", "texts"),
    [
        (
            "<p>a\n <b>b</b>c&nbsp; &amp;lt; &#228;&euro;<p>d<br>e",
            ["a bc &lt; ä€", "d", "e"],
        ),
        (
            "<title>t</title><script>x='</p>'</SCRIPT >a<!-- <p>b --><style>p{}</style>c",
            ["ac"],
        ),
        ('<div title="a > b">1 < 2</div></span></p>x', ["1 < 2", "x"]),
        ("<ul><li>a<li>b<ul><li>c</ul>d</ul>", ["a", "b", "c", "d"]),
        ("<svg/>a<!-- never closed <p>b", ["a"]),
        ("a<script>never closed", ["a"]),
        ("a<p class='cut", ["a"]),
        pytest.param(f"&#{'9' * 5000};", ["\ufffd"], id="endless number"),
    ],
)
def test_extracts_blocks_from_malformed_html(page, texts):
    assert [block.text for block in extract_blocks(page)] == texts


def test_block_features_include_ancestors():
    inside, outside = extract_blocks(
        "<main><div class='userComments x'><p><a href=/>a</a></main><p>b"
    )
    assert {"tag=p", "in=main", "near=comment", "linked=4"} < set(inside.features)
    assert not {"in=main", "hint=comment"} & set(outside.features)


def test_block_features_include_region_structure():
    page = "<h1><a href=/>site</a></h1><div><h1>title</h1><div><p>boxed</div></div><div><h3>a<p>b"
    site, _, boxed, _, unclosed = (
        set(block.features) for block in extract_blocks(page)
    )
    assert {"titled=before", "opener=page"} < site
    assert {"titled=True", "opener=h1", "wrapped=2,True"} < boxed
    assert {"titled=False", "opener=h3", "wrapped=1,True"} < unclosed


@pytest.mark.parametrize("seed", range(40))
def test_viterbi_matches_brute_force(seed):
    rng = np.random.default_rng(seed)
    length = seed % 8
    emissions = rng.normal(size=length)
    transitions = rng.normal(size=(NUM_EDGE_TYPES, 2, 2))
    blocks = [Block("", [str(i)], rng.integers(NUM_EDGE_TYPES)) for i in range(length)]

    def score(labels: tuple) -> float:
        steps = zip(blocks, pairwise((0, *labels)), strict=True)
        return emissions @ labels + sum(
            transitions[block.edge][pair] for block, pair in steps
        )

    weights = {str(i): weight for i, weight in enumerate(emissions.tolist())}
    best_labels = max(product((0, 1), repeat=length), key=score)
    assert (
        tuple(LinearChainCRF(weights, transitions.tolist()).decode(blocks))
        == best_labels
    )


def test_extracts_exact_text_from_held_out_pages(spark, model):
    rows = [generate_page(seed) for seed in range(1000, 1200)]
    pages = frame(
        spark, [(page_id, page, "stale") for page_id, page, _ in rows], LABELLED_SCHEMA
    )
    result = set(
        collect_tuples(extract_main_text(pages, model), "page_id", "text", "n_chars")
    )
    assert (
        len(result & {(page_id, text, len(text)) for page_id, _, text in rows}) >= 196
    )


def test_edge_case_pages(spark, model):
    long_text = "\n".join(
        ["Title", *(f"Line 😀 {n} of the text." for n in range(30_000))]
    )
    rows = [
        (1, None, ""),
        (1, None, ""),
        (None, "", ""),
        (2, "<nav><a href=/>Home</a></nav>", ""),
        (3, "<article><h1>" + long_text.replace("\n", "<p>"), long_text),
        (4, "<div>" * 50_000 + "</b></table>" * 50_000 + "<a " * 50_000, ""),
    ]
    result = extract_main_text(frame(spark, rows, LABELLED_SCHEMA), model)
    assert collect_tuples(result, "page_id", "text", "n_chars") == sort_rows(
        (page_id, text, len(text)) for page_id, _, text in rows
    )


def test_empty_input(spark, model):
    empty_df = frame(spark, [], LABELLED_SCHEMA)
    assert extract_main_text(empty_df, model).collect() == []
    assert not any(fit_block_crf(empty_df).decode(extract_blocks(generate_page(1)[1])))
