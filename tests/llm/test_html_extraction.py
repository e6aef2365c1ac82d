"""Tests for main text extraction on pages with known article text. All pages are synthetic."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from basketlens.llm import queries
from basketlens.llm.html_extraction import (
    find_max_subarray,
    extract_main_text,
    learn_token_counts,
    token_weight,
)
from basketlens.llm.kernels.page_tokens import read_page
from tests.llm.corpora import make_documents, make_random_text, read_rows

TITLE = make_random_text(6, "title")
BLOCKS = [
    make_random_text(60, 0),
    "Yes.",
    make_random_text(45, 1),
    make_random_text(30, 2),
    "The end.",
]
ARTICLE = "\n".join([TITLE, *BLOCKS])
LINK_LIST_HTML = (
    "<ul>"
    + "".join(f'<li><a href="/{n}">{make_random_text(2, n)}</a>' for n in range(8))
    + "</ul>"
)
BOILERPLATE_TEXT = make_random_text(25, "noise")
MALFORMED_HTML_FRAGMENTS = (
    "< > </ <p> </p> <li> <a <!-- <script> <nav> = ' \" / x &#".split()
)


def render_paragraphs(blocks, tag="p"):
    return "\n".join(f"<{tag}>{block}</{tag}>" for block in blocks)


LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1><nav>{LINK_LIST_HTML}</nav></header>
        <div id="cookieNotice">{BOILERPLATE_TEXT}</div>
        <main><article class="post tag-ads"><header><h1>{TITLE}</h1></header>
        <div class="share">{LINK_LIST_HTML}</div>{render_paragraphs(BLOCKS[:2])}<aside>{BOILERPLATE_TEXT}</aside>
        <div class="ad-slot"><p>{BOILERPLATE_TEXT}</div><p hidden>{BOILERPLATE_TEXT}{render_paragraphs(BLOCKS[2:])}
        <section id="comments"><article>{make_random_text(900, 3)}</article></section></article>
        <article><a href="/more">More</a><p>{BOILERPLATE_TEXT}</article></main><footer>{BOILERPLATE_TEXT}</footer>""",
    "nameless divisions": f"""<div class="a">{LINK_LIST_HTML}</div>
        <div class="b"><div><span>{make_random_text(9, 4)}</span></div></div>
        <div class="c"><h1>{TITLE}</h1><div class="d">{render_paragraphs(BLOCKS, "div")}</div></div>
        <div class="e">{f"<div><div><b>Kim</b></div><p>{BOILERPLATE_TEXT}</p></div>" * 6}</div>{LINK_LIST_HTML}""",
    "table": f"""<TABLE><TR><TD>{LINK_LIST_HTML}<TD><H1>{TITLE}</H1>{"<BR><BR>".join(BLOCKS)}<TD>{LINK_LIST_HTML}
        <TR><TD><FONT>{make_random_text(5, 5)}</FONT></TABLE>""",
    "named divisions": f"""<div id="header"><h1>Site</h1></div><div class="wrap sidebar-left">
        <div class="sideBar"><p>{BOILERPLATE_TEXT}</div><div class="post"><header><h1>{TITLE}</h1></header>
        {render_paragraphs(BLOCKS[:1])}<ul>{render_paragraphs(BLOCKS[1:3], "li")}</ul><p class="promo">{BOILERPLATE_TEXT}
        <blockquote>{render_paragraphs(BLOCKS[3:])}</blockquote></div>
        <div class="comment-list"><p>{make_random_text(900, 3)}</div></div>""",
    "all in a form": f"""<form><nav>{LINK_LIST_HTML}</nav><article><h1>{TITLE}</h1><p>{"<p>".join(BLOCKS)}
        <form><label>Mail</label><button>Send</button></form></article>{BOILERPLATE_TEXT}</form>""",
    "teasers as articles": f"""{LINK_LIST_HTML}<main><h1>{TITLE}</h1>{render_paragraphs(BLOCKS)}</main>
        <div>{f'<article><h3><a href="/">More</a></h3><p>{BOILERPLATE_TEXT}</article>' * 3}</div>""",
    "comments as inner articles": f"""<article><article><h1>{TITLE}</h1>{render_paragraphs(BLOCKS)}
        <section>{f"<article><b>Kim</b><p>{BOILERPLATE_TEXT}</article>" * 3}</section></article></article>""",
    "comments under a heading": f"""<main><h1>{TITLE}</h1>{render_paragraphs(BLOCKS[:1])}
        <h3>Related posts</h3>{LINK_LIST_HTML}<h4>{BOILERPLATE_TEXT}</h4><h2>{BLOCKS[1]}</h2>{render_paragraphs(BLOCKS[2:])}
        <div><h3><b>12</b> Comments</h3>{BOILERPLATE_TEXT}<div><p>{make_random_text(900, 3)}</div></div></main>""",
    "title before the article": f"""{LINK_LIST_HTML}<div><h1>{TITLE}</h1></div>
        <article>{render_paragraphs(BLOCKS)}</article><div>{BOILERPLATE_TEXT}</div>""",
    "parted by an advert": f"""{LINK_LIST_HTML}<div class="x"><h1>{TITLE}</h1>{render_paragraphs(BLOCKS[:2])}</div>
        <div class="ad">{BOILERPLATE_TEXT}</div><div class="x">{render_paragraphs(BLOCKS[2:])}</div>{LINK_LIST_HTML}""",
    "wrapped paragraphs": f"""{LINK_LIST_HTML}<div><h1>{TITLE}</h1>
        {render_paragraphs([render_paragraphs([block]) for block in BLOCKS], "div")}</div>{LINK_LIST_HTML}""",
}


def make_html_pages(spark, sources):
    return make_documents(spark, sources).withColumnRenamed("text", "html")


def extract_texts(spark, sources, counts):
    rows = extract_main_text(
        make_html_pages(spark, sources).selectExpr("*", "0 AS text"), counts
    ).collect()
    assert all(row.n_chars == len(row.text) for row in rows)
    return [row.text for row in sorted(rows)]


@pytest.fixture(scope="module")
def counts(spark, sample_dir):
    return learn_token_counts(queries.load(spark, sample_dir, "pages"))


def article_of(source):
    blocks = re.split(
        "<[^>]*>", re.search("<article>(.*)</article>", source, re.DOTALL)[1]
    )
    return "\n".join(
        filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
    )


@settings(max_examples=200)
@given(st.lists(st.integers(-9, 9), max_size=15))
def test_max_subarray_matches_brute_force(scores):
    bounds = range(len(scores) + 1)
    max_sum = max(sum(scores[start:end]) for start in bounds for end in bounds)
    assert sum(scores[i] for i in find_max_subarray(scores)) == max_sum


@settings(max_examples=300)
@given(st.lists(st.sampled_from(MALFORMED_HTML_FRAGMENTS)))
def test_read_page_handles_malformed_html(fragments):
    page = read_page("".join(fragments))
    assert len(page.kinds) == len(page.texts) == len(page.sizes)


def test_query_extracts_articles_from_sample_pages(spark, sample_dir):
    expected = {
        row["page_id"]: article_of(row["html"])
        for row in read_rows(sample_dir, "pages")
    }
    actual = queries.html_extraction(spark, sample_dir)
    assert dict(actual.select("page_id", "text").collect()) == expected


def test_extracts_articles_from_unseen_pages_without_semantic_markup(
    spark, larger_sample_dir, counts
):
    sources = [row["html"] for row in read_rows(larger_sample_dir, "pages")[100:]]
    generic_pages = [
        re.sub(r'\b(article|nav|footer|div class="ad")>', "div>", page)
        for page in sources
    ]
    matches = map(
        str.__eq__,
        extract_texts(spark, generic_pages, counts),
        map(article_of, sources),
    )
    assert sum(matches) >= 0.97 * len(sources)


@pytest.mark.parametrize("is_trained", [True, False])
def test_extracts_article_from_each_layout(spark, counts, is_trained):
    actual = extract_texts(spark, [*LAYOUTS.values()], counts if is_trained else {})
    assert dict(zip(LAYOUTS, actual)) == dict.fromkeys(LAYOUTS, ARTICLE)


def test_training_labels_determine_token_weights(spark, counts):
    assert all(
        (token_weight(*feature, counts) < 0) == feature[0].startswith("<")
        for feature in counts
    )
    template = f"<div{{}}><h1>{TITLE}</h1>{render_paragraphs(BLOCKS)}</div><center>{make_random_text(90, 6)}</center>"
    labelled_counts = learn_token_counts(
        make_html_pages(spark, [template.format(" data-main-text")] * 5 + [None])
    )
    assert extract_texts(spark, [template.format("")], {}) == [
        f"{ARTICLE}\n{make_random_text(90, 6)}"
    ]
    assert extract_texts(spark, [template.format("")], labelled_counts) == [ARTICLE]


def test_handles_edge_case_pages(spark, counts):
    paragraphs = [make_random_text(20, n) for n in range(5000)]
    cases = {
        None: "",
        "": "",
        f"<nav>{LINK_LIST_HTML}</nav><article> </article>": "",
        "just  text < 3": "just text < 3",
        "<p>a&amp;lt;b &#x1F33F;&nbsp;\t&eacute; un<i>bro</i>ken": "a&lt;b 🌿 é unbroken",
        '<p title="a>b">one<script>"</p>"</script> <!-- <p>no --> two</b></div>': "one two",
        "<p>&#" + "9" * 5000 + ";": "\ufffd",
        "<div>" * 5000 + "deep": "deep",
        "<h2>" * 5000 + "deep": "deep",
        "<article><h1>Tax</h1><h2>Comments on it</h2><p>Few.": "Tax\nComments on it\nFew.",
        render_paragraphs(paragraphs): "\n".join(paragraphs),
    }
    assert extract_texts(spark, [*cases] * 2, counts) == [*cases.values()] * 2


def test_empty_input_returns_no_counts_or_rows(spark):
    assert learn_token_counts(make_html_pages(spark, [])) == {}
    assert extract_texts(spark, [], {}) == []
