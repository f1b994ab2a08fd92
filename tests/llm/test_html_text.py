"""Test minimum cut against brute force, and main text extraction on synthetic pages with varied markup."""

import html
import random
import re
from itertools import product

import pytest

from plumbline.llm.html_blocks import read_blocks
from plumbline.llm.html_text import (
    PRIOR_WEIGHTS,
    extract_main_text,
    fit_block_classifier,
    extract_main_blocks,
)
from plumbline.llm.min_cut import minimum_cut
from plumbline.llm.queries import page_main_text, read_corpus
from tests.helpers import multiset, frame, collect_rows
from tests.llm.corpus import (
    collect_ordered,
    make_prose,
    sample_rows,
    with_conflicting_columns,
)

PAGES_SCHEMA = "page_id long, url string, html string"

ARTICLE = [
    "A title",
    make_prose(40, 1) + ".",
    "Short.",
    make_prose(25, 2) + ".",
    "Last words.",
]
BODY = f"<h1>{ARTICLE[0]}</h1>" + "".join(f"<p>{text}</p>" for text in ARTICLE[1:])
BODY_WITHOUT_H1 = BODY.replace("h1>", "h2>")
LINKS = "".join(
    f'<li><a href="/{word}">{word}</a>' for word in ("Home", "News", "About us")
)
BOILERPLATE_TEXT = make_prose(60, 3) + "."

LAYOUTS = {
    "semantic tags": f"""<header><h1>Site</h1><nav><ul>{LINKS}</ul></nav></header><main><article>{BODY}
        <footer>Filed under things.</footer></article><aside><p>{BOILERPLATE_TEXT}</aside>
        <section id="comments"><h2>Comments</h2><article><p>{BOILERPLATE_TEXT}</p></article></section></main>
        <form><p>{BOILERPLATE_TEXT}</p><button>Send</button></form><footer><p>{BOILERPLATE_TEXT}</footer>""",
    "class names": f"""<div class="cookieBanner">{BOILERPLATE_TEXT}</div><div id="top-menu"><ul>{LINKS}</ul></div>
        <div class="page has-sidebar"><div class="post-content">{BODY}</div>
        <div class="sidebar"><p>{BOILERPLATE_TEXT}</div></div>
        <div class="comment"><div class="content"><p>{BOILERPLATE_TEXT}</div></div>""",
    "no hints": f"""<div class="a1"><ul>{LINKS}</ul></div><div class="b2">Buy more things today.</div>
        <div class="c3">{BODY}</div><div class="d4"><p>&copy; Some site. All rights reserved.</p></div>""",
    "table": f"<table><tr><td><ul>{LINKS}</ul><td>{BODY}<tr><td>Written by hand in 1999</table>",
    "wrapped in a form": f"<form><nav>{LINKS}</nav><article>{BODY}</article></form>",
    "advert in the article": "<article>"
    + BODY.replace(
        "<p>Short.</p>",
        f'<div class="ad">{BOILERPLATE_TEXT}</div><p>Short.</p><aside>{BOILERPLATE_TEXT}</aside>',
    )
    + f'<div style="display: none">{BOILERPLATE_TEXT}</div><p hidden>Unseen</p><ul>{LINKS}</ul></article>',
    "site name in a content box": f"""<header><div class="content"><h1>Site</h1><p>{BOILERPLATE_TEXT}</div></header>
        <div class="post"><div class="post-header">{BODY.replace("</h1>", "</h1></div>")}</div>""",
    "misleading wrappers": f"""<form><div class="sidebar-right"><article class="comments-open">{BODY}</article>
        <div class="sidebar"><article><h1>Teaser</h1><p>{BOILERPLATE_TEXT}</article></div></div></form>""",
    "sections without hints": f"""<div><ul>{LINKS}</ul></div><div><h1>{ARTICLE[0]}</h1>
        <section><p>{ARTICLE[1]}<p>{ARTICLE[2]}</section><section><p>{ARTICLE[3]}<p>{ARTICLE[4]}</section></div>
        <div>Terms of use</div>""",
    "bare body": f"<nav>{LINKS}</nav>{BODY}<footer>{BOILERPLATE_TEXT}</footer>",
    "lists and quotes": f"""<main><h2>{ARTICLE[0]}</h2><div>{ARTICLE[1]}</div><ul><li>{ARTICLE[2]}</ul>
        <blockquote><p>{ARTICLE[3]}</blockquote><table><tr><td>{ARTICLE[4]}</table></main>""",
    "heading beside the body": f"""<article><h2>{ARTICLE[0]}</h2>
        <div class="text">{BODY.partition("</h1>")[2]}</div></article>""",
    "title in a header": "<article><header>" + BODY.replace("</h1>", "</h1></header>"),
    "title in the header of main": "<main><header>"
    + BODY.replace("</h1>", "</h1></header>"),
    "site header in main": f"<main><header><h1>Site</h1><p>{BOILERPLATE_TEXT}</header><article>{BODY_WITHOUT_H1}</article></main>",
    "site header beside the text": f"<main><header><h1>Site</h1><p>{BOILERPLATE_TEXT}</header>{BODY}</main>",
    "site header with a menu": f"<main><header><h1>Site</h1><nav>{LINKS}</nav></header>{BODY_WITHOUT_H1}</main>",
    "site header by name": f'<main><header class="site-header"><h1>Site</h1></header>{BODY_WITHOUT_H1}</main>',
    "article open to comments": f"""<article class="post comments-open">{BODY_WITHOUT_H1}</article>
        <article class="comment"><p>{BOILERPLATE_TEXT * 3}</article>""",
    "layout named after its sidebar": f"""<div class="layout sidebar-right"><div id="content">{BODY_WITHOUT_H1}</div>
        <div class="sidebar"><p>{BOILERPLATE_TEXT * 3}</div></div><div>Made with care</div>""",
    "content in a form": f'<form><nav>{LINKS}</nav><div id="content">{BODY_WITHOUT_H1}</div></form>',
    "no hints in a form": f"<form><div>{BODY_WITHOUT_H1}</div><footer><p>{BOILERPLATE_TEXT}</footer></form>",
    "boxes in the article": f"""<article>{BODY}<div class="related-links"><p>{BOILERPLATE_TEXT}</div>
        <div class="ad-leaderboard">{BOILERPLATE_TEXT}</div><section id="comments"><p>{BOILERPLATE_TEXT}</section></article>""",
    "inline advert": "<article>"
    + BODY.replace(
        "Short.", f'Short.<ins class="advert"><b>{BOILERPLATE_TEXT}</b></ins>'
    ),
}


@pytest.fixture(scope="module")
def trained(spark, samples):
    return fit_block_classifier(read_corpus(spark, str(samples / "sf0.01"), "pages"))


def test_minimum_cut_returns_smallest_optimal_labelling():
    rng = random.Random(1)
    for _ in range(300):
        gains = [rng.randint(-6, 6) for _ in range(rng.randint(2, 8))]
        edges = [
            (*rng.sample(range(len(gains)), 2), rng.randint(0, 4))
            for _ in range(rng.randint(0, 12))
        ]

        def score_labels(labels: tuple[bool, ...]) -> tuple[int, int]:
            cut_weight = sum(
                weight for src, dst, weight in edges if labels[src] != labels[dst]
            )
            return sum(
                gain for gain, label in zip(gains, labels) if label
            ) - cut_weight, -sum(labels)

        assert tuple(minimum_cut(gains, edges)) == max(
            product([False, True], repeat=len(gains)), key=score_labels
        )


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_blocks(layout, trained):
    page = f"<!DOCTYPE html><html><head><title>Tab</title><style>p{{}}</style></head><body>{LAYOUTS[layout]}"
    assert extract_main_blocks(page) == extract_main_blocks(page, trained) == ARTICLE


def test_ambiguous_block_takes_label_of_neighbours(trained):
    link = '<p><a href="/source">See the full report</a>.</p>'
    prose_page = f"<article><p>{ARTICLE[1]}</p>{link}<p>{ARTICLE[3]}</p></article>"
    link_list_page = (
        f"<article><p>{ARTICLE[1]}</p><ul>{LINKS}<li>{link}{LINKS}</ul></article>"
    )
    assert "See the full report." in extract_main_blocks(prose_page, trained)
    assert extract_main_blocks(link_list_page, trained) == [ARTICLE[1]]


@pytest.mark.parametrize(
    "name", ["id=side-effects", "id=discussion", "id=cookies", "class=related-work"]
)
def test_prose_and_neighbours_override_misleading_id_or_class(
    name, trained, monkeypatch
):
    section = f"<section {name}><h2>More</h2><p>{BOILERPLATE_TEXT}</p></section>"
    article_with_section = f"<article>{BODY}{section}<p>{ARTICLE[1]}</p></article>"
    assert extract_main_blocks(article_with_section, trained) == [
        *ARTICLE,
        "More",
        BOILERPLATE_TEXT,
        ARTICLE[1],
    ]
    assert (
        extract_main_blocks(f"<article>{BODY}</article>{section}", trained) == ARTICLE
    )
    monkeypatch.setattr("plumbline.llm.html_text._smoothness_edges", lambda blocks: [])
    assert "More" not in extract_main_blocks(article_with_section, trained)


def test_excludes_long_boilerplate_when_article_is_short_or_empty(trained):
    boilerplate = f'<div class="ad"><p>{BOILERPLATE_TEXT}</div><footer><p>{BOILERPLATE_TEXT}</footer>'
    comments = f'<div id="comments"><article><p>{BOILERPLATE_TEXT * 9}</article></div>'
    assert extract_main_blocks(
        f"<article><h1>A</h1><p>a</article>{comments}{boilerplate}", trained
    ) == ["A", "a"]
    assert extract_main_blocks(f"<article></article>{boilerplate}", trained) == []


@pytest.mark.parametrize(
    "page, wanted",
    [
        (
            "<p>a &amp;lt; b&#233;&#x4E2D;&nbsp;\n c &copy 1 < 2",
            ["a &lt; bé中 c © 1 < 2"],
        ),
        (
            "<P>un<B>bro</B>ken<br>line<!-- <p>no --> on<p>next</i></div>last",
            ["unbroken line on", "next", "last"],
        ),
        (
            '<script>var t="</p>"</SCRIPT ><p title="a>b" x=it\'s>text<img alt=">">',
            ["text"],
        ),
        (
            "<svg><text>drawn</text></svg><select><option>one</select><svg/>kept<script>cut off",
            ["kept"],
        ),
        ("text<!-- never closed <p>more", ["text"]),
        ("<p>&#" + "9" * 5_000 + ";&#000000000065;<a href='cut", ["�A"]),
    ],
)
def test_parses_malformed_and_edge_case_markup(page, wanted):
    assert [block.text for block in read_blocks(page)] == wanted


def test_large_and_deeply_nested_pages_are_not_truncated():
    assert len(extract_main_blocks("<article>" + f"<p>{ARTICLE[1]}" * 20_000)) == 20_000
    assert (
        len(extract_main_blocks("<article>" + f"<div><b>{ARTICLE[1]}" * 20_000))
        == 20_000
    )
    assert extract_main_blocks('<a x="' * 20_000) == []


def test_query_extracts_article_from_each_sample_page(spark, samples):
    def extract_article(page: str) -> str:
        inner_html = re.sub(
            "</?b>", "", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", inner_html)).split())

    pages = sample_rows(samples, "pages")
    assert collect_ordered(
        page_main_text(spark, str(samples / "sf0.01")), "url", "text", "n_chars"
    ) == [
        (page["url"], extract_article(page["html"]), len(extract_article(page["html"])))
        for page in pages
    ]


def test_handles_edge_case_rows_and_empty_input(spark, trained):
    input_rows = [
        (1, None, None),
        (2, "u", ""),
        (3, "u", f"<nav>{LINKS}</nav>"),
        *[(None, "u", "<p>Only this.")] * 2,
    ]
    pages_df = with_conflicting_columns(
        frame(spark, PAGES_SCHEMA, input_rows), "Text", "page", "draw"
    )
    extracted_df = extract_main_text(pages_df, fit_block_classifier(pages_df))
    assert extracted_df.columns == [
        "page_id",
        "url",
        "text",
        "page",
        "draw",
        "odd.name",
    ]
    assert collect_rows(extracted_df, "page_id", "text") == multiset(
        (1, ""), (2, ""), (3, ""), *[(None, "Only this.")] * 2
    )
    empty_df = frame(spark, PAGES_SCHEMA, [])
    assert fit_block_classifier(empty_df) == PRIOR_WEIGHTS != trained
    assert extract_main_text(empty_df).count() == 0
