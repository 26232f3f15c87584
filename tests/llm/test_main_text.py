"""Tests for main-text extraction and its tree CRF model, using synthetic pages."""

from __future__ import annotations

import html
import re
from itertools import product

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from plumbline.llm import main_text, queries
from plumbline.llm.page_layouts import generate_synthetic_pages
from plumbline.llm.page_tree import parse_page
from plumbline.llm.sparse import SparseRows
from plumbline.llm.tree_crf import TreeCrf, Trees
from tests.llm.corpus import create_test_df, generate_prose
from tests.llm.sites import ARTICLES, SITES
from tests.results import assert_rows_equal, collect_rows

PAGES_SCHEMA = "page_id bigint, url string, html string"
INLINE_TAGS = ["<span class=x>", "<span>", "</span>", "<my-box>", "</my-box>"]
MENU = "<ul><li><a href=/a>Home</a><li><a href=/b>World news</a></ul>"
BLOCKS = ["A short title", generate_prose(1, 60), "Brief.", generate_prose(2, 45)]
TITLE = f"<h1>{BLOCKS[0]}</h1>"
BODY = "".join(f"<p>{block}</p>" for block in BLOCKS[1:])
OTHER_TEXTS = [generate_prose(n, 40) for n in range(10, 20)]
THREAD = "".join(
    f"<article class=item><div class=content><p>{text}</p></div></article>"
    for text in OTHER_TEXTS
)
LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1>{MENU}</header><main><article><header>{TITLE}</header>{BODY}
        <aside><p>{OTHER_TEXTS[0]}</aside><footer>Filed under news</footer></article></main><footer>{OTHER_TEXTS[1]}""",
    "class names": f"""<div class="page has-sidebar"><div id=cookieNotice><p>{OTHER_TEXTS[0]}</div>
        <div class=post>{TITLE}<div class="ad">{OTHER_TEXTS[1]}</div>{BODY}</div>
        <div class=sidebar>{OTHER_TEXTS[2]}</div>""",
    "modifier classes": f"""<nav>{MENU}</nav><div class="wrap with-sidebar">
        <article class="post category-social has-comments"><h2>{BLOCKS[0]}</h2>{BODY}</article>
        <div class="sidebar no-print">{OTHER_TEXTS[0]}</div></div>""",
    "long comments": f"<main><article>{TITLE}{BODY}</article><section id=comments>{THREAD}</section></main>",
    "unmarked comments": f"<article>{TITLE}{BODY}</article><div>{THREAD}</div>",
    "a named header": f"""<div class=main-header><h1>Site</h1></div>
        <div class=entry><div class=entry-header>{TITLE}</div><div>{BODY}</div></div>""",
    "anonymous": f"<div>{MENU}</div><div><div>{TITLE}{BODY}</div><div>{MENU}</div></div><div>All rights",
    "table": f"<table><tr><td>{MENU}<td>{TITLE}{'<br><br>'.join(BLOCKS[1:])}<tr><td>Imprint</table>",
    "one large form": f"""<form>{MENU}<div>{TITLE}{BODY}<p hidden>{OTHER_TEXTS[0]}</p></div></form>
        <form><label>Your mail</label><textarea>{OTHER_TEXTS[1]}</textarea><button>Send</button></form>""",
}
LEAD = f"<p>{BLOCKS[1]}</p>"
HEADING = f"<h2>{BLOCKS[2]}</h2>"
LAST = f"<p>{BLOCKS[3]}</p>"
SITE_TEMPLATE = f"<header><h1>Site</h1><nav>{MENU}</nav></header>{{}}<footer>{OTHER_TEXTS[1]}</footer>"
# Articles whose IDs or class names only resemble boilerplate, and boilerplate with non-English or unknown names.
MISLEADING_LAYOUTS = {
    name: SITE_TEMPLATE.format(
        f"<article>{TITLE}{LEAD}<section id={name}>{HEADING}{LAST}</section></article>"
    )
    for name in (
        "side-effects",
        "legal-background",
        "social-security",
        "cookie-dough",
        "related-work",
    )
} | {
    "a slug on a heading": f"<article>{TITLE}{LEAD}<h2 id=binary-search>{BLOCKS[2]}</h2>{LAST}</article>",
    "a topic": SITE_TEMPLATE.format(
        f'<article class="post topic-social"><h2>{BLOCKS[0]}</h2>{BODY}</article>'
    ),
    "a topic below the site's name": f"""<div><h1>Site</h1></div>
        <article class="post topic-social"><h2>{BLOCKS[0]}</h2>{BODY}</article>""",
    "German clutter": SITE_TEMPLATE.format(
        f"""<article>{TITLE}{LEAD}<div class=werbung><a href=/x>Jetzt kaufen</a></div>{HEADING}{LAST}
        <div class=kommentare><p>{OTHER_TEXTS[2]}</p><p>{OTHER_TEXTS[3]}</p></div></article>"""
    ),
    "French comments": f"""<article>{TITLE}{BODY}<section class=commentaire-zone><h3>Avis</h3>
        {THREAD}</section></article>""",
    "an unknown advert": f"<article>{TITLE}{LEAD}<div class=xq7><a href=/x>Buy now</a></div>{HEADING}{LAST}",
    "a plain advert": f"<article>{TITLE}{LEAD}<div class=ad>{generate_prose(5, 9)}</div>{HEADING}{LAST}</article>",
    "comments by id": f"<article>{TITLE}{BODY}<section id=comments><h2>Yours</h2><p>{OTHER_TEXTS[0]}</section>",
}


def test_message_passing_matches_brute_force_enumeration():
    rng = np.random.default_rng(1)
    parents = np.array([0, 0, 1, 1, 0, 5, 5])
    depths = np.array([0, 1, 2, 2, 1, 0, 1])
    dense = rng.standard_normal((7, 4))
    features = SparseRows(7, *np.nonzero(dense), dense.ravel())
    trees = Trees(parents, depths, features, np.arange(21).reshape(7, 3) != 7)
    model = TreeCrf(rng.standard_normal((3, 4)), rng.standard_normal((3, 3)))
    node_potentials = np.exp(dense @ model.weights.T) * trees.allowed
    nodes = np.arange(7)
    children = depths > 0
    marginals = np.zeros((7, 3))
    transition_counts = np.zeros((3, 3))
    for states in map(np.array, product(range(3), repeat=7)):
        edges = states[parents[children]], states[children]
        weight = node_potentials[nodes, states].prod() * np.exp(
            model.transitions[edges].sum()
        )
        marginals[nodes, states] += weight
        np.add.at(transition_counts, edges, weight)
    for actual, unnormalized in zip(model.infer(trees), (marginals, transition_counts)):
        np.testing.assert_allclose(actual, unnormalized / marginals[0].sum())

    states = np.array([0, 1, 2, 1, 0, 2, 2])
    edges = states[parents[children]], states[children]
    log_likelihood, *gradient = model.likelihood(trees, states)
    weight = node_potentials[nodes, states].prod() * np.exp(
        model.transitions[edges].sum()
    )
    np.testing.assert_allclose(log_likelihood, np.log(weight / marginals[0].sum()))
    perturbed_models = (
        model.unpacked(model.packed() + 1e-6 * basis_vector)
        for basis_vector in np.eye(len(gradient))
    )
    finite_differences = [
        perturbed.likelihood(trees, states)[0] - log_likelihood
        for perturbed in perturbed_models
    ]
    np.testing.assert_allclose(gradient, np.array(finite_differences) / 1e-6, atol=1e-4)


@pytest.fixture(scope="module")
def trained(spark):
    return main_text.layout_extractor(spark)


@pytest.fixture(scope="module", params=["prior", "trained"])
def model(request):
    return (
        main_text.PRIOR
        if request.param == "prior"
        else request.getfixturevalue("trained")
    )


def extract_texts_by_layout(
    spark, model: TreeCrf, layouts: dict[str, str]
) -> dict[str, str]:
    pages = create_test_df(
        spark, PAGES_SCHEMA, [(1, *layout) for layout in layouts.items()]
    )
    return {
        layout: text
        for _, layout, text in collect_rows(main_text.extract_main_text(pages, model))
    }


@pytest.fixture(scope="module")
def extracted(spark, model):
    return extract_texts_by_layout(spark, model, LAYOUTS)


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_text(extracted, layout):
    assert extracted[layout].split("\n") == BLOCKS


def test_handles_misleading_ids_and_class_names(spark, trained):
    assert extract_texts_by_layout(spark, trained, MISLEADING_LAYOUTS) == dict.fromkeys(
        MISLEADING_LAYOUTS, "\n".join(BLOCKS)
    )


def test_extracts_exact_article_from_common_site_layouts(spark, trained):
    assert extract_texts_by_layout(spark, trained, SITES) == ARTICLES


@given(
    st.lists(
        st.sampled_from(
            [*INLINE_TAGS, *"<div> </div> <p> </p> <li> <br> a b".split(), " "]
        )
    )
)
def test_inline_elements_do_not_split_or_drop_blocks(markup):
    without_inline, with_inline = (
        parse_page("".join(parts))
        for parts in ([part for part in markup if part not in INLINE_TAGS], markup)
    )
    normalized_texts = [
        re.sub(" ", "", "".join(node.text for node in nodes))
        for nodes in (without_inline, with_inline)
    ]
    assert normalized_texts[0] == normalized_texts[1]
    assert all(
        node.depth == with_inline[node.parent].depth + 1 for node in with_inline[1:]
    )
    # A wrapper's closing tag also closes any block elements still open inside it.
    if not {"<div>", "<p>", "<li>"} & set(markup):
        assert [node.text for node in with_inline if node.text] == [
            node.text for node in without_inline if node.text
        ]


def test_trained_model_outperforms_prior_on_held_out_layouts(spark, trained):
    held_out_pages = generate_synthetic_pages(spark, 400, 10**6).selectExpr(
        "0 AS page_id", "main_text AS url", "html"
    )
    prior_accuracy, trained_accuracy = (
        main_text.extract_main_text(held_out_pages, model).filter("text = url").count()
        / 400
        for model in (main_text.PRIOR, trained)
    )
    assert trained_accuracy >= 0.85 and trained_accuracy >= prior_accuracy + 0.2


def test_training_labels_override_prior(spark):
    def build_labelled_page(seed: int) -> tuple[str, str]:
        links = [generate_prose(seed + n, 12) for n in range(3)]
        list_items = "".join(f"<li><a href=/x>{link}</a>" for link in links)
        return (
            f"<div>{generate_prose(seed + 5, 6)}</div><div><ul>{list_items}</ul></div>",
            "\n".join(links),
        )

    training_pages = create_test_df(
        spark,
        "html string, main_text string",
        [*map(build_labelled_page, range(0, 900, 10)), (None, None)],
    )
    held_out_html, expected_text = build_labelled_page(1_000)
    pages = create_test_df(spark, PAGES_SCHEMA, [(1, "u", held_out_html)])
    assert collect_rows(main_text.extract_main_text(pages, main_text.PRIOR)) != [
        (1, "u", expected_text)
    ]
    model = main_text.fit_extractor(
        training_pages, main_text.TrainingConfig(max_pages=100, steps=15)
    )
    assert_rows_equal(
        main_text.extract_main_text(pages, model), [(1, "u", expected_text)]
    )


def test_handles_edge_case_pages(spark, model):
    long_text = generate_prose(1, 60_000)
    malformed_html = "<article><p>a&amp;b&nbsp;&#233;\n <i>in</i>line<!-- c --><script>'</p>x'</script></b><p>next"
    cases = {
        None: "",
        "": "",
        f"<nav>{MENU}</nav>": "",
        malformed_html: "a&b é inline\nnext",
        "<article><p>So <math><mi>x</mi></math> is <relative-time>now</relative-time>.": "So x is now.",
        "<![odd[x]]></div><article>1 < 2": "1 < 2",
        "<nav><button><svg><path></button></nav><article>after an open drawing": "after an open drawing",
        "<div><select><option>one</div><article>after an open control": "after an open control",
        "<article><div>in<button><div>Share</div>now</button>side</div>": "inside",
        "<article><span class=lead>one<br>two</span> three": "one\ntwo three",
        f"<article>{'<div>' * 3_000}{long_text}": long_text,
    }
    rows = [(None, None, page) for page in cases] * 2
    actual = main_text.extract_main_text(
        create_test_df(spark, PAGES_SCHEMA, rows), model
    )
    assert_rows_equal(actual, [(None, None, cases[row[2]]) for row in rows])
    assert_rows_equal(
        main_text.extract_main_text(create_test_df(spark, PAGES_SCHEMA, []), model), []
    )


def test_extracts_article_blocks_from_sample_pages(
    spark, small_data, trained, monkeypatch
):
    def build_expected_row(page_id: int, url: str, page: str) -> tuple:
        article = re.search("<article>(.*)</article>", page, re.DOTALL)[1].replace(
            "<b>", ""
        )
        blocks = (
            " ".join(html.unescape(block).split())
            for block in re.split("<[^>]*>", article)
        )
        text = "\n".join(filter(None, blocks))
        return page_id, url, text, len(text)

    monkeypatch.setattr(main_text, "layout_extractor", lambda _: trained)
    pages = collect_rows(pq.read_table(f"{small_data}/pages.parquet"))
    assert_rows_equal(
        queries.page_main_texts(spark, small_data),
        [build_expected_row(*page) for page in pages],
    )
