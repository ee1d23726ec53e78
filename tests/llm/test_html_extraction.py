"""All pages here are made up for the tests, and some are broken on purpose."""

import numpy as np
import pytest

from quartier.llm.decision_tree import Split, classify, grow_tree
from quartier.llm.html_blocks import extract_text_blocks
from quartier.llm.html_extraction import (
    FEATURES,
    IN_ARTICLE,
    extract_main_text,
    extract_text_batch,
    train_block_tree,
)
from quartier.llm.page_examples import LABELLED_PAGES_SCHEMA, generate_example_pages
from tests.llm.corpus import get_executed_plan

FIRST_PARAGRAPH = "The river rose through the night and by morning the lower meadows were under a foot of brown water again."
SECOND_PARAGRAPH = "Farmers moved their sheep to the ridge, as they have done every spring for as long as anyone can remember."
BOILERPLATE_TEXT = "I have lived in this valley for forty years and I cannot agree with a single word of what is written here."
MENU = '<a href="/">Home</a> <a href="/n">News</a> <a href="/s">Sport</a>'

LAYOUTS = {
    "elements": f"""<header><h1>The Gazette</h1></header><nav>{MENU}</nav><div id="cookie-bar">{BOILERPLATE_TEXT}</div>
        <main><article><header><h1>Flood</h1></header><p>{FIRST_PARAGRAPH}<div class="ad">Buy boots</div><p>{SECOND_PARAGRAPH}
        <section id=comments><h2>Comments</h2><p>{BOILERPLATE_TEXT}</p></section></article><aside><p>{BOILERPLATE_TEXT}</aside></main>
        <form><p>{BOILERPLATE_TEXT}</p></form><footer>{BOILERPLATE_TEXT}""",
    "classes": f"""<BODY class="has-sidebar nav-open"><DIV CLASS='menu'>{MENU}</DIV><div class="post-content">
        <h2>Flood</h2><div>{FIRST_PARAGRAPH}</div><div>{SECOND_PARAGRAPH}</div></div><div class="sidebar">{BOILERPLATE_TEXT}</div><p>{BOILERPLATE_TEXT}</p>""",
    "nameless": f"""<div class=a>{MENU}</div><div class=b>{BOILERPLATE_TEXT}</div><div class=c><h1>Flood</h1><p>{FIRST_PARAGRAPH}</p>
        <div class=d>Buy boots today</div><p>{SECOND_PARAGRAPH}</p></div><div class=e><div><b>Ann</b><p>{BOILERPLATE_TEXT}</div>
        <div><b>Bob</b><p>{BOILERPLATE_TEXT}</div></div><div class=f><p>{BOILERPLATE_TEXT}</p></div>""",
    "bare": f"""<table><tr><td>{MENU}<tr><td><h1>Flood</h1><p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p><tr><td>{MENU}
        <tr><td>All rights reserved</table>""",
    "all in a form": f"""<form id=page><nav>{MENU}</nav><div class=content><h1>Flood</h1><p>{FIRST_PARAGRAPH}<p>{SECOND_PARAGRAPH}</div>
        <div class=sidebar>{BOILERPLATE_TEXT}</div><button>Send</button></form>""",
    "wrapper named like an aside": f"""<div class=sidebar-layout><article class="post tag-social"><h1>Flood</h1>
        <p>{FIRST_PARAGRAPH}<p>{SECOND_PARAGRAPH}</article><div id=comments>{f"<article><p>{BOILERPLATE_TEXT}</article>" * 9}</div></div>""",
    "titled pop-up": f"""<div class=modal-content><h1>Join us</h1><p>{BOILERPLATE_TEXT}<p>{BOILERPLATE_TEXT}<p>{BOILERPLATE_TEXT}</div>
        <article><h1>Flood</h1><p>{FIRST_PARAGRAPH}<p>{SECOND_PARAGRAPH}</article>""",
}


@pytest.fixture(scope="module")
def tree(spark):
    return train_block_tree(generate_example_pages(spark))


@pytest.mark.parametrize(
    "page, texts",
    [
        ("<p>a<b>b</b>\n c&nbsp;&amp;lt;&#233;<br>d</p>e", ["ab c &lt;é", "d", "e"]),
        (
            "<title>t</title><script>x='</p>'</script>a<!-- <p> -->b<STYLE>p{}</style ><script>open",
            ["ab"],
        ),
        ('<p title="a > b">1 < 2 <3</p></div></p><p', ["1 < 2 <3"]),
        ("<?xml?><!DOCTYPE html><![if x]>a<!-- open", ["a"]),
        ("<div>" * 20_000 + "deep" + "<a " * 20_000, ["deep"]),
        ("a&#" + "9" * 5000 + ";b", ["a�b"]),
    ],
    ids=range(6),
)
def test_extracts_blocks_from_malformed_html(page, texts):
    assert [block.text for block in extract_text_blocks(page)] == texts


def test_computes_block_word_count_and_link_density():
    (block,) = extract_text_blocks("<article><p>ab <a href=x>cd ef</a> <a name=y>g")
    assert (
        block[:3] == ("ab cd ef g", 4, 0.5)
        and block.is_prose
        and block.in_article
        and not block.aside
    )


def test_tree_learns_two_feature_rule():
    features = np.random.default_rng(0).integers(10, size=(600, 3)).astype(float)
    labels = (features[:, 2] > 4) & (features[:, 0] < 7)
    assert (
        classify(grow_tree(features[:400], labels[:400], 2, 1), features[400:])
        == labels[400:]
    ).all()


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_handwritten_layouts(tree, layout):
    assert extract_text_batch([LAYOUTS[layout]], tree) == [
        f"Flood\n{FIRST_PARAGRAPH}\n{SECOND_PARAGRAPH}"
    ]


def test_form_only_and_teaser_only_pages_have_no_main_text(tree):
    form = f"<main><form><h1>Sign in</h1><p>{BOILERPLATE_TEXT}"
    teaser = f"<aside><article><h1>More</h1><p>{BOILERPLATE_TEXT}"
    assert extract_text_batch([form, teaser], tree) == ["", ""]


def test_block_precision_and_recall_on_held_out_pages(spark, tree):
    rows = extract_main_text(
        generate_example_pages(spark, 200, seed=99), tree
    ).collect()
    actual, expected = (
        {line for row in rows for line in row[name].split("\n")}
        for name in ("text", "main_text")
    )
    assert len(actual & expected) >= 0.98 * max(len(actual), len(expected))


def test_tree_uses_adjacent_block_features(tree):
    def get_split_features(node):
        return (
            {FEATURES[node.feature]}
            | get_split_features(node.low)
            | get_split_features(node.high)
            if isinstance(node, Split)
            else set()
        )

    assert {"n_words", "link_density"} <= get_split_features(
        tree
    ) and get_split_features(tree) & {"previous_n_words", "next_n_words"}


def test_keeps_article_blocks_regardless_of_own_or_adjacent_block_length(tree):
    rng = np.random.default_rng(0)
    fixed_features = {"link_density": 0, "placement": IN_ARTICLE, "in_header": 0}
    sampled_features = {
        name: rng.choice(
            [0, 1, 3, 9, 20, 500] if "words" in name else [0, 0.8, 2], 9000
        )
        for name in FEATURES
    }
    assert classify(
        tree,
        np.column_stack(
            np.broadcast_arrays(*(sampled_features | fixed_features).values())
        ),
    ).all()


def test_handles_edge_case_rows_and_column_collisions(table, tree):
    pages = [
        None,
        "",
        "<nav>menu</nav>",
        "<article>" + f"<p>{FIRST_PARAGRAPH}" * 20_000,
        FIRST_PARAGRAPH,
        FIRST_PARAGRAPH,
    ]
    rows = [(None, page, 1) for page in pages]
    extracted_df = extract_main_text(
        table("page_id bigint, html string, text int", *rows), tree
    )
    assert "Exchange" not in get_executed_plan(extracted_df)
    assert [row.text for row in extracted_df.collect()] == [
        "",
        "",
        "",
        "\n".join([FIRST_PARAGRAPH] * 20_000),
        FIRST_PARAGRAPH,
        FIRST_PARAGRAPH,
    ]
    assert extract_main_text(table("html string"), tree).isEmpty()
    assert (
        train_block_tree(table(LABELLED_PAGES_SCHEMA, (None, "a"), ("<p>a", None)))
        is True
    )
