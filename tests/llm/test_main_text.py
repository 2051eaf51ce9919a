"""Tests for minimum cut against brute force, and for main text extraction on synthetic pages."""

from __future__ import annotations

import itertools

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from swimmable.llm.main_text import BlockWeights, extract, main_text
from swimmable.llm.min_cut import source_side
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    evaluate,
    make_pages_df,
    generate_text,
    with_conflicting_columns,
)
from tests.llm.layouts import FITTED, HELD_OUT, made_up_page

FIRST, SECOND, ASIDE = (generate_text(seed, 45) + "." for seed in range(3))
ARTICLE = f"<h1>Headline</h1><p>{FIRST}</p><h2>Part two</h2><p>{SECOND}</p><p>Yes.</p>"
ARTICLE_TEXT = f"Headline\n{FIRST}\nPart two\n{SECOND}\nYes."
LINKS = (
    "<ul>" + "".join(f'<li><a href="/{n}">Section {n}</a>' for n in range(5)) + "</ul>"
)
COMMENT = f"<article><h3>A reader</h3><p>{ASIDE * 3}</p></article>"

LAYOUTS = {
    "semantic tags": (
        f"<header><h1>Site</h1><p>{ASIDE}</p></header><nav>{LINKS}</nav><main><article>{ARTICLE}"
        f'<footer>{ASIDE}</footer></article><section id="comments">{COMMENT * 4}</section></main>'
        f"<aside><p>{ASIDE}</p></aside><form><p>{ASIDE}</p><button>Send</button></form>"
    ),
    "named divisions": (
        f'<div class="cookieNotice">{ASIDE}</div><div id="menu">{LINKS}</div>'
        f'<div class="post tag-social">{ARTICLE}<div class="share-bar">Tell a friend!</div></div>'
        f'<div class="comment-list">{COMMENT * 4}</div><div role="contentinfo">{ASIDE}</div>'
    ),
    "nameless divisions": (
        f'<div class="x1">{LINKS}</div><div class="x2"><div class="x3">{ARTICLE}</div>'
        f'<div class="x4"><p>{ASIDE}</p><p>{ASIDE}</p></div></div><div class="x5">{ASIDE}</div>'
    ),
    "a table": f"<table><tr><td>{LINKS}<td>{ARTICLE}<td>{ASIDE}<tr><td>Est. 1999.</table>",
    "a form around everything": f"<form>{LINKS}<div>{ARTICLE}</div><footer>{ASIDE}</footer></form>",
    "a misleading wrapper": (
        f'<div class="content-sidebar"><main>{ARTICLE}</main><div class="widget">{ASIDE * 9}</div>'
    ),
    "a header in the article": "<article>"
    + ARTICLE.replace("<h1>", "<header><h1>").replace(
        "</h1>", '</h1><p class="byline">Me</header>'
    )
    + "</article>",
    "a headline above the article": "<main>"
    + ARTICLE.replace("</h1>", "</h1><article>")
    + f"</article></main>{ASIDE}",
    "a header in a named division": f'{LINKS}<div class="entry">'
    + ARTICLE.replace("<h1>", '<div class="entry-header"><h1>').replace(
        "</h1>", "</h1></div>"
    ),
    "an article in two parts": f'{LINKS}<div class="x1">'
    + ARTICLE.replace(
        "<h2>", f'</div><div class="x2">{LINKS}</div><div class="x1"><h2>'
    ),
    "adverts and hidden text inside": "<article>"
    + ARTICLE.replace(
        "</p><h2>",
        f'</p><div class="ad-slot"><p>{ASIDE}</p></div>'
        '<p hidden>No.</p><p style="DISPLAY: none">No.</p>'
        '<script>w("</p><p>No.")</script><!-- <p>No. --><h2>',
    ),
}


@settings(max_examples=400, deadline=None)
@given(st.lists(st.integers(-9, 9), min_size=2, max_size=7), st.data())
def test_min_cut_matches_brute_force(terminals, data):
    pairs = st.sampled_from(list(itertools.combinations(range(len(terminals)), 2)))
    edges = data.draw(
        st.lists(st.builds(lambda pair, c: (*pair, c), pairs, st.integers(0, 6)))
    )

    def compute_cut_cost(labels: tuple[bool, ...]) -> tuple[int, int]:
        unary_cost = sum(
            abs(t)
            for t, label in zip(terminals, labels, strict=True)
            if label != (t > 0)
        )
        return unary_cost + sum(c for a, b, c in edges if labels[a] != labels[b]), sum(
            labels
        )

    expected = min(
        itertools.product([False, True], repeat=len(terminals)), key=compute_cut_cost
    )
    assert tuple(source_side(terminals, edges)) == expected


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_layout(layout):
    page = (
        f"<!DOCTYPE html><title>Site</title><style>p{{}}</style><body>{LAYOUTS[layout]}"
    )
    assert extract(page) == ARTICLE_TEXT


def test_keeps_inline_text_regardless_of_class_name():
    inline_html = 'The <mark class="search-hit">river</mark> is <span class="side-effect">clean</span>.'
    page = f"<article>{ARTICLE}<p>{inline_html}</article>"
    assert extract(page) == f"{ARTICLE_TEXT}\nThe river is clean."


@pytest.mark.parametrize("tag", ["section", "div"])
@pytest.mark.parametrize("name", ["discussion", "related-work", "social-impact"])
def test_keeps_content_section_with_boilerplate_like_id(tag, name):
    page = f'<article>{ARTICLE}<{tag} id="{name}"><h2>More</h2><p>{ASIDE}<p>So.</{tag}></article>'
    assert extract(page) == f"{ARTICLE_TEXT}\nMore\n{ASIDE}\nSo."


@pytest.mark.parametrize(
    "remarks", ["<p>Toller Artikel!</p>", f"<h3>Leser</h3><p>{ASIDE}</p>"]
)
def test_removes_comments_with_unknown_class_by_position(remarks):
    page = f'<article>{ARTICLE}<div class="kommentare">{remarks}</div></article>'
    assert extract(page) == ARTICLE_TEXT


def test_default_weights_match_fit_on_synthetic_layouts(spark):
    train_df = spark.createDataFrame(list(map(made_up_page, FITTED)), ["html", "text"])
    fitted = BlockWeights.fit(train_df)
    default = BlockWeights()
    expected = pytest.approx([fitted.bias, *fitted.features], abs=0.02)
    assert [default.bias, *default.features] == expected


def test_edge_weights_improve_held_out_accuracy():
    def compute_accuracy(weights: BlockWeights) -> float:
        examples = map(made_up_page, HELD_OUT)
        return sum(extract(html, weights) == text for html, text in examples) / len(
            HELD_OUT
        )

    assert (
        compute_accuracy(BlockWeights())
        > 0.6
        > compute_accuracy(BlockWeights(adjacency=0, same_parent=0))
    )


def test_title_distinguishes_headline_from_site_name():
    page = (
        f"<title>A long headline | Site</title><div><h1>Site</h1><p>{ASIDE}</div>"
        f"<div><h2>A long headline</h2><p>{FIRST}<p>{SECOND}</div><div>{f'<p>{ASIDE}' * 4}</div>"
    )
    assert extract(page) == f"A long headline\n{FIRST}\n{SECOND}"


def test_edge_weights_keep_single_link_but_not_link_list():
    page = f'<article><p>{FIRST}<p><a href="/r">The report</a><p>{SECOND}</p>{LINKS}</article>'
    assert extract(page) == f"{FIRST}\nThe report\n{SECOND}"
    assert (
        extract(page, BlockWeights(adjacency=0, same_parent=0)) == f"{FIRST}\n{SECOND}"
    )


def test_handles_html_entities_whitespace_and_malformed_markup():
    page = "<article><p><b> a &amp;amp;\n\t<i>b</i>c&nbsp;&#233;&am<br>d</span><p>1 < 2</p></p><p> "
    assert extract(page) == "a &amp; bc é&am\nd\n1 < 2"
    assert extract(f"&#{'0' * 5_000}65;&#{'9' * 5_000};") == "A\ufffd"


def test_excludes_boilerplate_when_article_is_short_or_missing():
    template = (
        f'<nav>{LINKS}</nav><div class="ad">{ASIDE}</div>%s<footer>{ASIDE}</footer>'
    )
    assert extract(template % "<article><h1>Hi</h1><p>Hi</p></article>") == "Hi\nHi"
    assert extract(template % "") == ""


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.sampled_from(
            '< </ > <p> </p> <li> <td> <div <a <![ <!-- &# = " x nav'.split()
        )
    )
)
def test_handles_arbitrary_malformed_markup(fragments):
    text = extract(" ".join(fragments))
    assert text == text.strip()


def test_classifier_learns_to_treat_link_lists_as_content(spark):
    def make_page(seed: int) -> tuple[str, str]:
        lines = [generate_text(seed, 30), *(f"Section {n}" for n in range(5))]
        html = f"<nav><a href=/>Home</a></nav><article><p>{lines[0]}{LINKS}</article><p>{ASIDE}"
        return html, "\n".join(lines)

    train_df = spark.createDataFrame(
        [*map(make_page, range(20)), (None, None)], ["html", "text"]
    )
    html, text = make_page(99)
    assert extract(html, BlockWeights.fit(train_df)) == text != extract(html)
    with pytest.raises(ValueError, match="both content and boilerplate"):
        BlockWeights.fit(train_df.limit(0))


def test_handles_edge_case_deeply_nested_and_long_pages_on_spark(spark):
    plain_texts = [text for text in EDGE_CASE_TEXTS if "<" not in (text or "")]
    nested_page = "<div>" * 20_000 + FIRST
    long_page = "<article>" + '<p>Kept.</p><div class="ad">Gone.</div>' * 20_000
    expected = [
        *(" ".join((t or "").split()) for t in plain_texts),
        FIRST,
        "\n".join(["Kept."] * 20_000),
    ]
    assert (
        evaluate(spark, [*plain_texts, nested_page, long_page], main_text("text"))
        == expected
    )


def test_handles_empty_input_duplicate_rows_and_conflicting_columns(spark):
    assert make_pages_df(spark, []).select(main_text("html")).collect() == []
    pages_df = with_conflicting_columns(
        make_pages_df(spark, [(None, None, ARTICLE)] * 2), "text n_chars"
    )
    assert [row[0] for row in pages_df.select(main_text("html")).collect()] == [
        ARTICLE_TEXT
    ] * 2
