"""Test main text extraction on synthetic pages in many layouts, including malformed HTML."""

import re
from html import unescape

import pytest
from hypothesis import given
from hypothesis import strategies as st

from fleetlens.llm.html_extraction import extract_main_text, extract_page_text
from tests.data import read_rows
from tests.llm.texts import random_prose

FIRST = random_prose(1, 30)
SECOND = random_prose(2, 30)
REMARK = random_prose(3, 30)
BLURB = random_prose(4, 14)
ARTICLE_TAIL = f"<p>Short.</p><p>{SECOND}</p><p>End.</p>"
ARTICLE = f"<h1>Title</h1><p>{FIRST}</p>{ARTICLE_TAIL}"
EXPECTED = f"Title\n{FIRST}\nShort.\n{SECOND}\nEnd."
MENU = "<ul>" + '<li><a href="/x">Some section</a></li>' * 9 + "</ul>"

LAYOUTS = {
    "semantic": f"<header>{BLURB}<nav>{MENU}</nav></header><article>{ARTICLE}</article><aside>{REMARK}</aside>",
    "classes": f'<div class="cookie-bar">{BLURB}</div><div>{ARTICLE}</div><div id="comments"><p>{REMARK * 9}</div>',
    "anonymous boxes": f"<div>{MENU}</div><div>{BLURB}</div><div>{ARTICLE}</div><div>{MENU}</div><div>{BLURB}</div>",
    "anonymous paragraphs": f"<div><p>{BLURB}</p></div><div>{ARTICLE}</div><div><p>{REMARK}</p></div><p>{BLURB}</p>",
    "teasers after the article": f"<main><article>{ARTICLE}</article><article><p>{REMARK}</article></main>",
    "unclosed anchor": f'<div><a name="top">{ARTICLE}</div>',
    "anonymous comments": f'<div class="a">{ARTICLE}</div><div class="b">'
    + f"<div><p>{REMARK}</p></div>" * 5,
    "comments within the article": f'<article>{ARTICLE}<section class="comments"><article><p>{REMARK}</article>',
    "boxes for paragraphs": f"<div>{ARTICLE.replace('p>', 'div>')}</div><div>{MENU}</div><div>{BLURB}</div>",
    "table": f"<table><tr><td>{MENU}<td>{ARTICLE.replace('<p>', '').replace('</p>', '<br><br>')}<td>{BLURB}</table>",
    "sections": f"<main><header><h1>Title</h1>By someone</header><section><p>{FIRST}</section><section><p>Short."
    f"</section><section><p>{SECOND}</section><section><p>End.</section></main>",
    "headline in its own box": f'<div><div class="post-header"><h1>Title</h1></div><div>{ARTICLE[14:]}</div></div>',
    "advert and form inside": ARTICLE.replace(
        "<p>Short", f'<div class="ad">{BLURB}</div><form>{BLURB}</form><p>Short'
    ),
    "link list inside": ARTICLE.replace("<p>Short", f"{MENU}<p>Short"),
    "boxed quote after links": f"<article><h1>Title</h1><p>{FIRST}{MENU}<p>Short.<div>{SECOND}</div><p>End.</article>",
    "form around the page": f'<form><div class="has-sidebar">{ARTICLE}</div><footer>{BLURB}</footer></form>',
    "unclosed menu": f"<nav>{MENU}<div>{ARTICLE}</div>",
    "hidden": f'<div>{ARTICLE}<p hidden>{BLURB}<p style="display: none">{BLURB}</div>',
    "lead and body": f'<div><h1>Title</h1><div class="a"><p>{FIRST}</div><div class="b">{ARTICLE_TAIL}</div></div><p>{BLURB}',
    "unlike sections": f'<article><h1>Title</h1><section class="a"><p>{FIRST}</section><section>{ARTICLE_TAIL}</section>',
    "section beside the article": f'<main><section class="a">{ARTICLE}</section><section><p>{REMARK}</section></main>',
    "comments under a heading": f"<article>{ARTICLE}<div><h3>2 Comments</h3><p>{REMARK}<p>{BLURB}</div></article>",
    "comments without a box": f'<div>{ARTICLE}<h2 id="comments">Kommentare (1)</h2><h3>Someone</h3><p>{REMARK}</div>',
    "teasers inside": ARTICLE.replace(
        "<p>Short", f"<div><h3>Related posts</h3><p>{BLURB}</div><p>Short"
    ),
    "wrapper with a furniture word": f'<div class="content-sidebar-wrap"><article>{ARTICLE.replace("h1", "h2")}',
    "wrapper named as furniture": f'<div class="sidebar-wrap"><div>{ARTICLE.replace("h1", "h2")}</div></div>',
    "headline before the article": f'<h1>Title</h1><article class="post comments-open">{ARTICLE[14:]}</article>{BLURB}',
    "section with a furniture word": f'<article>{ARTICLE.replace("<p>End", "<section id=side-effects><p>End")}',
    "span with a furniture word": ARTICLE.replace(
        "Short", 'Sh<span class="share-price">or</span>t'
    ),
    "faint suspect inside": ARTICLE.replace(
        "<p>Short", f'<div class="promo-xl">{BLURB}</div><p>Short'
    ),
    "suspect thread at the end": f'<article>{ARTICLE}<div class="acme-comments"><p>{REMARK}</div></article>',
    "raw text": f"<script>s = '</p>{BLURB}'</script><!-- <p>{BLURB} --><style>p {{}}</style>{ARTICLE}<script>cut off",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    assert (
        extract_page_text(
            f"<!DOCTYPE html><html><head><title>{BLURB}</title></head><body>{LAYOUTS[layout]}"
        )
        == EXPECTED
    )


@pytest.mark.parametrize("box", ["article", "div"])
@pytest.mark.parametrize(
    ("ending", "text"),
    [
        (
            '<table><tr><th>Tree<th>Age<tr><td>oak<td class="number">12</table>',
            "Tree\nAge\noak\n12",
        ),
        (
            '<div><div><pre>x = 1 <span class="comment"># one</span></pre></div></div>',
            "x = 1 # one",
        ),
        (
            '<h2 id="social-history">Social history</h2><p>None.',
            "Social history\nNone.",
        ),
        (
            '<h2 class="section-header">Comments on the law</h2><p>None.',
            "Comments on the law\nNone.",
        ),
        (
            f"<h2>Related stories</h2><p>{BLURB}<h2>Outlook</h2><p>None.",
            "Outlook\nNone.",
        ),
    ],
)
def test_keeps_trailing_table_code_block_or_section(box, ending, text):
    assert (
        extract_page_text(
            f"<body><div>{MENU}</div><{box}>{ARTICLE}{ending}</{box}><div>{MENU}"
        )
        == f"{EXPECTED}\n{text}"
    )


@pytest.mark.parametrize(
    "marker",
    ['class="ad"', "id=notice", 'role="banner"', "hidden", 'style="display: none"'],
)
@pytest.mark.parametrize("quote", ['"', "'"])
@pytest.mark.parametrize("filler", ["abc", "<b>x</b>"])
def test_detects_boilerplate_marker_after_long_attribute(marker, quote, filler):
    boilerplate = (
        f"<div data-state={quote}{filler * 1000}{quote} {marker}><p>{BLURB}</div>"
    )
    assert (
        extract_page_text(
            f"<article><h1>Title</h1><p>{FIRST}</p>{boilerplate}{ARTICLE_TAIL}</article>"
        )
        == EXPECTED
    )


@pytest.mark.parametrize("paragraphs", [1, 100])
def test_unclosed_attribute_quote_does_not_consume_article(paragraphs):
    html = (
        '<div class="text>'
        + f"<p>{FIRST}" * paragraphs
        + f'</div><div class="footer">{BLURB}</div>'
    )
    assert extract_page_text(html) == "\n".join([FIRST] * paragraphs)


@pytest.mark.parametrize(
    ("box", "body_size"), [("article", 10), ("article", 1), ("main", 10), ("div", 10)]
)
def test_extracts_both_multi_paragraph_intro_and_body(box, body_size):
    intro = [FIRST, SECOND]
    body = [random_prose(seed, 30) for seed in range(10, 10 + body_size)]
    sections = f'<div class="intro"><p>{"<p>".join(intro)}</div><div class="body"><p>{"<p>".join(body)}</div>'
    html = f"<body><{box}><h1>Title</h1>{sections}</{box}><div>{BLURB}</div>"
    assert extract_page_text(html) == "\n".join(["Title", *intro, *body])


def test_keeps_suspected_boilerplate_that_meets_density_threshold_at_half_weight():
    html = ARTICLE.replace(
        "<p>Short", f'<div class="social-history"><p>{REMARK}</div><p>Short'
    )
    assert extract_page_text(html) == EXPECTED.replace("Short", f"{REMARK}\nShort")


def test_breaks_layout_ties_by_document_order():
    assert (
        extract_page_text(
            f'<div class="a"><p>{FIRST}</div><div class="b"><p>{SECOND}</div>'
        )
        == FIRST
    )


@given(
    st.lists(st.sampled_from([0, 0, 0, 3, 20, 45, 90]), min_size=1), st.integers(1, 4)
)
def test_extracts_plain_lines_from_first_to_last_dense_region(lengths, window):
    html = "<br>".join("x" * length or '<a href="/">link</a>' for length in lengths)
    sums = [
        sum(lengths[max(end - window, 0) : end])
        for end in range(len(lengths) + window + 1)
    ]
    dense_ends = [
        end for end, total in enumerate(sums) if total and total >= min(80, max(sums))
    ] or [0]
    start = max(end for end in range(dense_ends[0] + 1) if not sums[end])
    stop = min(end for end in range(dense_ends[-1], len(sums)) if not sums[end])
    assert extract_page_text(html, window) == "\n".join(
        "x" * length for length in lengths[start:stop] if length
    )


def test_extracts_sample_articles_with_and_without_semantic_markup(sample_dir):
    pages = [row["html"] for row in read_rows(sample_dir, "pages")]
    hits = 0
    for html in pages:
        blocks = re.split(
            "</?(?:h1|p|br)>", html[html.index("<article>") : html.index("</article>")]
        )
        texts = (
            " ".join(unescape(re.sub("<[^>]*>", "", block)).split()) for block in blocks
        )
        expected = "\n".join(filter(None, texts))
        assert extract_page_text(html) == expected
        hits += (
            extract_page_text(
                re.sub(r"<(/?)(?:article|nav|footer|div)\b[^>]*>", r"<\1div>", html)
            )
            == expected
        )
    assert hits >= 0.97 * len(pages)


def test_decodes_entities_once_and_strips_inline_tags_without_adding_spaces():
    html = '<p title="a > b"> Fish &amp;amp;\n\tch<b>ip</b>s &lt;p&gt; &#233;&#x1F600; 1 < 2 <a href=x>here</a>. '
    assert extract_page_text(html) == "Fish &amp; chips <p> é😀 1 < 2 here."


@pytest.mark.parametrize(
    "html",
    ["", "<p></p>", f"<nav>{MENU}</nav><footer>{BLURB}</footer>", MENU, "<!-- cut"],
)
def test_returns_empty_text_for_page_without_article(html):
    assert extract_page_text(html) == ""


@pytest.mark.parametrize(
    "piece",
    [
        "<div>",
        "<b>",
        "</i>",
        '<a x="',
        "<",
        "<!--",
        "&#1",
        "<p>x",
        "<h1>x</h1>",
        "<a>x",
    ],
)
def test_pathological_markup_takes_linear_time(piece):
    extract_page_text(piece * 50_000)


@given(
    st.lists(
        st.sampled_from(
            [
                *"<div> </div> <p> </a> <h1> </h1> <nav> <main> <td> x".split(),
                "<a href>",
                FIRST,
            ]
        )
    )
)
def test_arbitrary_tag_order_yields_trimmed_non_empty_lines(fragments):
    text = extract_page_text("".join(fragments))
    assert not text or all(line and line == line.strip() for line in text.split("\n"))


def test_preserves_page_ids_and_does_not_truncate_long_articles(spark):
    rows = [(1, "u", "<p>😀 é"), (2, None, None), (3, "v", f"<p>{FIRST}" * 5000)]
    pages_df = spark.createDataFrame(rows, "page_id long, url string, html string")
    extracted = sorted(extract_main_text(pages_df).collect())
    assert extracted[:2] == [(1, "u", "😀 é", 3), (2, None, "", 0)]
    assert extracted[2].text == "\n".join([FIRST] * 5000)
