"""Test main-text extraction on synthetic pages, and the minimum cut against exhaustive search."""

import html
import re
from itertools import product

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from learnframe import InputError
from learnframe.llm import BlockLabeller, extract_main_text, jobs
from learnframe.llm.kernels.cuts import min_cut_source_side
from tests.helpers import collect_rows
from tests.llm import layouts
from tests.llm.corpora import by_id, frame, prose, with_conflicting_columns

ONE, TWO, OTHER = (f"{prose(seed, 45)}." for seed in range(3))
MENU = "<ul>" + "<li><a href='/x'>Section</a>" * 6 + "</ul>"
HYPOTHESIS_SETTINGS = settings(deadline=None, max_examples=300, database=None)

PAGES = {
    "semantic": (
        f"""<title>T</title><header><h1>Site</h1><nav>{MENU}</nav></header><main><article>
        <header><h1>Title</h1><span>By someone</span></header><p>{ONE}</p>
        <div class="ad-slot"><p>{OTHER}</p></div><p>Yes.</p><aside><p>{OTHER}</p></aside>
        <h2 id="comments-on-ads">Part</h2><p>{TWO}</p><form><label>Mail</label><input></form>
        <section id="comments"><article><p>{OTHER * 9}</p></article></section></article>
        <div><p>{OTHER}</p></div></main><footer><p>{OTHER}</p></footer>""",
        ["Title", ONE, "Yes.", "Part", TWO],
    ),
    "classes": (
        f"""<body class="has-sidebar"><div class="cookieBanner">We use cookies. {OTHER}</div>
        <div class="layout with-sidebar"><div class="post"><h1>Title</h1>
        <div class="entry-content">{ONE}<br><br>{TWO}<br>{ONE}</div></div>
        <div id=sidebar><p>About this site.</p></div></div>""",
        ["Title", ONE, TWO, ONE],
    ),
    "no hints": (
        f"""<div>{MENU}</div><div><h1>Title</h1><p>{ONE}<p>No.<ul><li>eggs<li>milk</ul><p>{TWO}
        </div><div><div>Buy now.</div>{MENU}</div><div>© Someone. All rights reserved.</div>""",
        ["Title", ONE, "No.", "eggs", "milk", TWO],
    ),
    "unnamed comments": (
        f"""<div><h1>Title</h1><div><p>{ONE}</p></div><div><p>{TWO}</p></div></div>
        <div><h3>Readers say</h3><p>{OTHER}</p><p>{OTHER}</p><p>{OTHER}</p></div>""",
        ["Title", ONE, TWO],
    ),
    "classes that name topics": (
        f"""<article class="post category-legal tag-social-media has-comments"><h1>Title</h1>
        <p>{ONE}</p></article><ol class="comment-list"><li><p>{OTHER * 9}</p></ol>""",
        ["Title", ONE],
    ),
    "unquoted paths": (
        f"""<article><p>{ONE}</p><script data-base=/js/>var no = 1;</script><div class=gap />
        <form action=/join/><p>{OTHER}</p></form><p>{TWO}</p></article>""",
        [ONE, TWO],
    ),
    "table in a form": (
        f"<form><table><tr><td>{MENU}<td><h1>Title</h1>{ONE}<p>{TWO}<td>{MENU}</table></form>",
        ["Title", ONE, TWO],
    ),
    "markup": (
        """<ARTICLE><p title="a>b">x &amp;lt; &#233;&nbsp;\n\t<b>bo</b>ld<!-- <p>no --> 1 < 2
        <span hidden>no <span>no</span> no</span><script>a = "</p>no";</script><style>no</style>
        <p><b>open<br><p>© Someone. All rights reserved.<p><a href="/">A link.</a><svg><text>no""",
        ["x &lt; é bold 1 < 2", "open", "© Someone. All rights reserved.", "A link."],
    ),
    "sections named after their headings": (
        f"""<article><h1>Title</h1><p>{ONE}</p><section id="related-work"><h2>Related work</h2>
        <p>{TWO}</p></section><section id="binary-search"><p>{OTHER}</p></section></article>""",
        ["Title", ONE, "Related work", TWO, OTHER],
    ),
    "a wrapper named after the sidebar": (
        f"""<div class="content-sidebar-wrap"><article><h2>Title</h2><p>{ONE}</p></article>
        <aside><p>{OTHER}</p></aside></div>""",
        ["Title", ONE],
    ),
    "a wrapper beside longer comments": (
        f"""<div class="content-sidebar-wrap"><main><h1>Title</h1><p>{ONE}</p></main></div>
        <div class="comments">{f"<article><p>{OTHER * 9}</p></article>" * 9}</div>""",
        ["Title", ONE],
    ),
    "a form around the page": (
        f"<form><article><h2>Title</h2><p>{ONE}</p></article></form>",
        ["Title", ONE],
    ),
    "teasers in a sidebar": (
        f"""<div><h1>Title</h1><p>{ONE}</p><p>{TWO}</p></div>
        <div class="sidebar"><article><p>{OTHER}</p></article></div>""",
        ["Title", ONE, TWO],
    ),
    "a comment in code": (
        f"""<article><p>{ONE}</p><div class=code>x = 1 <span class="comment"># one</span></div>""",
        [ONE, "x = 1 # one"],
    ),
    "comments under a heading": (
        f"""<article><h1>Title</h1><p>{ONE}</p><h2>Comments in code</h2><p>{TWO}</p></article>
        <section><h3>3 Comments</h3><article><p>{OTHER * 3}</p></article></section>""",
        ["Title", ONE, "Comments in code", TWO],
    ),
    "a formula": (
        """<article><p>So <math><semantics><mi>x</mi><mo>=</mo><mspace/><mn>1</mn>
        <annotation>x=1</annotation></semantics></math> holds.</p></article>""",
        ["So x=1 holds."],
    ),
    "menus only": (f"<nav>{MENU}</nav>{MENU}", []),
    "plain text": (ONE, [ONE]),
    "long": ("<article>" + f"<p>{ONE}<p>Hm" * 10_000, [ONE, "Hm"] * 10_000),
    "deep": (
        "<div>" * 20_000 + ONE + "</b>" * 20_000 + f"&#{'9' * 5000};",
        [ONE + "�"],
    ),
}


@pytest.mark.parametrize("name", PAGES)
def test_extracts_main_text(name):
    page, expected = PAGES[name]
    assert BlockLabeller().main_text(page) == "\n".join(expected)


def test_neighbouring_blocks_override_low_confidence_label():
    page = f"<div><p>{ONE}</p><p><a href='/'>See also the cookies</a> here</p><p>{TWO}</p></div>"
    assert "See also" in BlockLabeller().main_text(page)
    assert "See also" not in BlockLabeller(adjacency=0, proximity=0).main_text(page)


@HYPOTHESIS_SETTINGS
@given(
    st.lists(st.integers(-9, 9), min_size=7, max_size=7),
    st.lists(
        st.tuples(st.integers(0, 6), st.integers(0, 6), st.integers(0, 6)), max_size=12
    ),
)
def test_min_cut_finds_minimum_cost_labelling(terminal_weights, edges):
    def compute_cost(labels) -> tuple:
        unary_cost = sum(
            -weight for weight, label in zip(terminal_weights, labels) if label
        )
        return unary_cost + sum(
            capacity for a, b, capacity in edges if labels[a] != labels[b]
        ), sum(labels)

    assert tuple(min_cut_source_side(terminal_weights, edges)) == min(
        product([False, True], repeat=7), key=compute_cost
    )


@HYPOTHESIS_SETTINGS
@given(
    st.lists(
        st.sampled_from("< > </ p li td a b nav svg <!-- --> = \" ' & # ; / x".split())
    )
)
def test_malformed_html_does_not_raise(tokens):
    text = BlockLabeller().main_text("".join(tokens))
    assert text == text.strip()


def test_returns_text_for_every_input_row(spark):
    page, lines = PAGES["semantic"]
    rows = [(1, page), (1, page), (2, None), (None, "")]
    pages_df = with_conflicting_columns(
        frame(spark, rows, page_id=pa.int64(), html=pa.string())
    )
    actual = collect_rows(extract_main_text(pages_df.selectExpr("*", "1 AS text")))
    assert sorted(row["text"] for row in actual) == ["", "", *["\n".join(lines)] * 2]
    assert collect_rows(extract_main_text(pages_df.limit(0))) == []


def test_default_weights_match_fit_on_seen_layouts(spark):
    pages = [
        *layouts.make_labelled_pages(layouts.SEEN_LAYOUTS, 900),
        (None, None),
        ("", "no page"),
    ]
    train_df = with_conflicting_columns(
        frame(spark, pages, html=pa.string(), text=pa.string())
    )
    assert BlockLabeller.fit(train_df).weights == pytest.approx(
        BlockLabeller().weights, abs=0.03
    )


def test_min_cut_outperforms_classifier_alone_on_unseen_layouts():
    def compute_precision_recall(labeller: BlockLabeller) -> tuple[float, float]:
        predicted, expected = set(), set()
        for page_index, (page, text) in enumerate(
            layouts.make_labelled_pages(layouts.UNSEEN_LAYOUTS, 400)
        ):
            predicted |= {
                (page_index, line) for line in labeller.main_text(page).splitlines()
            }
            expected |= {(page_index, line) for line in text.splitlines()}
        return len(predicted & expected) / len(predicted), len(
            predicted & expected
        ) / len(expected)

    min_cut_scores = compute_precision_recall(BlockLabeller())
    baseline_scores = compute_precision_recall(BlockLabeller(adjacency=0, proximity=0))
    assert min(min_cut_scores) > 0.995
    assert (
        min_cut_scores[0] >= baseline_scores[0]
        and min_cut_scores[1] > baseline_scores[1]
    )


def test_fit_learns_weights_for_link_only_main_text(spark):
    def make_page(seed) -> tuple[str, str]:
        lines = [prose((seed * 10 + k), 4) for k in range(3)]
        links = "".join(f"<div><a href='/'>{line}</a></div>" for line in lines)
        boilerplate = f"<div><div><p>{prose(-seed, 60)}.</p></div></div>"
        return f"<div>{links}</div>{boilerplate}", "\n".join(lines)

    train_df = frame(
        spark, map(make_page, range(20)), html=pa.string(), text=pa.string()
    )
    held_out_page, expected = make_page(99)
    assert BlockLabeller().main_text(held_out_page) != expected
    assert BlockLabeller.fit(train_df).main_text(held_out_page) == expected
    with pytest.raises(InputError):
        BlockLabeller.fit(train_df.selectExpr("html", "'' AS text"))


def test_job_extracts_exact_article_text(large_tables):
    actual = by_id(large_tables.run(jobs.page_main_texts), "page_id")
    for page in large_tables["pages"]:
        article = "".join(
            re.findall("<article>(.*)</article>", page["html"] or "", re.DOTALL)
        )
        blocks = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article)
        )
        text = "\n".join(filter(None, blocks))
        expected = {"page_id": page["page_id"], "url": page["url"], "text": text}
        assert actual.pop(page["page_id"]) == expected | {"n_chars": len(text)}
    assert not actual
