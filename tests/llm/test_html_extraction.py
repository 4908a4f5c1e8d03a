"""Tests for HTML leaf block parsing and a conditional random field (CRF) trained on synthetic pages."""

from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quartercast.llm.html_blocks import block_features, leaf_blocks
from quartercast.llm.html_extraction import (
    extract_main_text,
    fit_extractor,
    label_by_markup,
)
from tests.llm.corpora import to_multiset, random_text, with_conflicting_columns

PAGES = "page_id long, url string, html string"
LABELLED = "html string, text string"


@pytest.mark.parametrize(
    "html, blocks",
    [
        (
            "<title>t</title><script>x='</p><p>y'</script><style>p{}</style><!-- c --><p>a<p>b",
            ["a", "b"],
        ),
        (
            "<p> a\n\t<b>b</b>c<br>d &amp;lt; &#233;&copy </p>tail",
            ["a bc d &lt; é©", "tail"],
        ),
        ("<div>a<ul><li>b<li>c</ul>d</div></span></div>e", ["a", "b", "c", "d", "e"]),
        (
            "<p>a<span hidden>x</span>b<svg><g>y</g></svg>c</p><div style='display: none'><p>z</div>d",
            ["abc", "d"],
        ),
        ("<p>1 < 2 <![if x]><![bogus[ y ]]>ok", ["1 < 2 ok"]),
        (
            "".join(f"<div><t{i}>" for i in range(20_000)) + "deep" + "</p>" * 20_000,
            ["deep"],
        ),
    ],
    ids=["unseen", "inline", "nested", "hidden", "broken", "deep"],
)
def test_leaf_blocks(html, blocks):
    assert [block.text for block in leaf_blocks(html)] == blocks


@given(
    st.lists(
        st.sampled_from(
            '< > </ <! <![ <? -- / = " & &# ; p a td svg script class hidden x'.split()
            + [" "]
        )
    )
)
@settings(deadline=None, max_examples=500)
def test_handles_malformed_html(fragments):
    blocks = leaf_blocks("".join(fragments))
    assert len(block_features(blocks)) == len(blocks)


def generate_page(rng):
    """Return the HTML and article text of a synthetic page.

    Short lines look the same in the menu and the article, so they can only be classified by their neighbours.
    """

    def interleave_with_short_lines(make_line):
        return [
            make_line(),
            *(
                line
                for _ in range(rng.randint(1, 3))
                for line in (random_text(rng, 2), make_line())
            ),
        ]

    menu = interleave_with_short_lines(lambda: f'<a href="/">{random_text(rng, 2)}</a>')
    article = interleave_with_short_lines(
        lambda: random_text(rng, rng.randint(20, 80)) + "."
    )
    return "".join(f"<p>{line}</p>" for line in [*menu, *article, *menu]), "\n".join(
        article
    )


def test_extractor_learns_from_neighbouring_blocks_and_handles_edge_cases(spark):
    rng = Random(0)
    labelled_df = spark.createDataFrame(
        [generate_page(rng) for _ in range(150)] + [(None, None), ("", "x")], LABELLED
    )
    model = fit_extractor(with_conflicting_columns(labelled_df), max_blocks=1500)
    long_article = [random_text(rng, 40) + "."] * 5000
    edge_cases = [
        (None, ""),
        (None, ""),
        ("", ""),
        ("<p>" + "<p>".join(long_article), "\n".join(long_article)),
    ]
    held_out = [generate_page(rng) for _ in range(30)] + edge_cases
    pages_df = spark.createDataFrame(
        [(None, None, html) for html, _ in held_out], PAGES
    )
    extracted_df = extract_main_text(
        with_conflicting_columns(pages_df.withColumn("text", pages_df.url)), model
    )
    assert to_multiset(extracted_df.collect()) == to_multiset(
        (None, None, text, len(text)) for _, text in held_out
    )


def test_labels_only_pages_with_article_markup(spark):
    article_html = "<nav>n</nav><article><h1>t</h1><p>a<div class=share-bar>s</div><div id=comments><article>c</article>"
    pages_df = spark.createDataFrame(
        [(1, "u", article_html), (2, "u", "<p>a"), (3, "u", None)], PAGES
    )
    assert label_by_markup(pages_df).collect() == [(article_html, "t\na")]


def test_handles_empty_input(spark):
    untrained_model = fit_extractor(spark.createDataFrame([], LABELLED))
    pages_df = spark.createDataFrame([(1, "u", "a")], PAGES)
    assert extract_main_text(pages_df, untrained_model).collect() == [(1, "u", "", 0)]
    assert extract_main_text(pages_df.limit(0), untrained_model).collect() == []
