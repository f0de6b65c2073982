"""Tests for main text extraction across HTML layouts. All pages are synthetic."""

import html
import random
import re
from collections import Counter

import pytest

from celltrail.llm.main_text import main_text, with_main_text
from celltrail.llm.queries import extract_main_text
from tests.llm.support import generate_text, stored
from tests.support import collect_rows, make_df

_RNG = random.Random(1)
BLOCKS = [
    "A title",
    *(" ".join(generate_text(_RNG, n).split()) for n in (60, 2, 40, 90)),
]
HTML_FRAGMENTS = {
    "title": f"<h1>{BLOCKS[0]}</h1>",
    "start": "".join(f"<p>{block}</p>\n" for block in BLOCKS[1:3]),
    "rest": "".join(f"<p>{block}</p>\n" for block in BLOCKS[3:]),
    "links": "<ul>"
    + "<li><a href='/x'>Another page that you may like, too</a>" * 9
    + "</ul>",
    "remark": f"<p>{generate_text(_RNG, 12)}</p>",
    "talk": f"<p>{generate_text(_RNG, 120)}</p>" * 5,
}
LAYOUTS = [
    "<header><h1>Site</h1></header><nav>{links}</nav><article>{title}{start}{rest}</article>"
    "<aside>{talk}</aside><footer>{remark}</footer>",
    "<div>{links}</div><div><div>{title}{start}{rest}</div><div>{links}{remark}</div></div>",
    "<main><article><header>{title}</header><section>{start}</section><section>{rest}</section>"
    "<footer>{remark}</footer></article><section id='comments'>{talk}</section></main>",
    "<div class='post has-sidebar'>{title}<div class=part>{start}</div><div class='adSlot'>{remark}"
    "</div><div class=part>{rest}</div><div>{links}</div></div>"
    "<div class=userComments>{talk}</div>",
    "<form><table><tr><td>{links}<td>{title}{start}{rest}<tr><td>{remark}</table></form>",
    "<div class='sidebar-layout'><div role=dialog>{talk}</div><div id=story>{title}{start}"
    "<form>{remark}<button>Go</button></form><p hidden>no<p style='display: none'>no{rest}",
    "<HTML><HEAD><TITLE>no</TITLE><style>p{{}}</style><script>a='</p><p>no'</script><BODY>"
    "<!-- <p>no</p> -->{title}{start}<noscript><p>no</p></noscript>{rest}<script>cut off",
    "<div><div>{title}</div><div><div>{start}</div></div><div><div>{rest}</div></div></div>{links}",
    "<h1>Site</h1><main><header>{title}</header>{start}{rest}</main>",
    "<form><div>{links}</div><div><h2>A title</h2>{start}{rest}</div></form>",
    "<div class='sidebar-left'>{title}{start}{rest}</div><div class=comments>{talk}</div>",
    "<div id=a>{links}</div><div id=b>{title}{start}{rest}</div>"
    "<div id=c><h3>5 Comments</h3><div>{talk}</div></div>",
    # Comment sections longer than the article.
    "<article>{title}{start}{rest}<section><article>{talk}</article></section></article>",
    "<main><article>{title}{start}{rest}</article><article>{talk}{talk}{talk}</article></main>",
    "<div><div class=body>{title}{start}{rest}</div><div class=responses>{talk}{talk}{talk}</div>",
    "<div><div>{title}{start}{rest}</div><ol class=commentlist><li>{talk}<li>{talk}<li>{talk}</ol>",
    "<div>{title}{start}{rest}</div><div><h2>3 thoughts on “A title”</h2>{talk}{talk}{talk}</div>",
    "<div>{title}{start}{rest}<h3>12 Responses to A title</h3><div>{talk}</div></div>",
    # Articles nested in elements that look like boilerplate.
    "<div class='post comments-open'><h2>A title</h2>{start}{rest}</div><footer>{remark}</footer>",
    "<div class=content-sidebar-wrap><article><h2>A title</h2>{start}{rest}</article>"
    "<div class=sidebar>{remark}</div></div>",
    "<div class='widget Blog'><div class='post hentry'><h3>A title</h3><div class=entry-content>"
    "{start}{rest}</div></div></div><div class=widget>{links}</div>",
    "<div aria-hidden=true><main>{title}{start}{rest}</main></div><div role=dialog>{remark}</div>",
    "<nav>{links}<main>{title}{start}{rest}</main>",
    "<header>{links}<article>{title}{start}{rest}</article><footer>{remark}</footer>",
    "<article>{title}<svg><title/></svg>{start}<iframe src='a' />{rest}</article>",
    # Unhyphenated class names and IDs, and paragraphs without `<p>` tags.
    "<div>{title}{start}<div class=adbox>{remark}</div>{rest}<div id=sitefooter>{remark}</div>"
    "<div class=cookiebar>{remark}</div><div class=copyright>{remark}</div></div>",
    "{links}<div><h2>A title</h2>"
    + "".join(f"<div>{block}</div>" for block in BLOCKS[1:]),
]


@pytest.mark.parametrize("layout", LAYOUTS, ids=range(len(LAYOUTS)))
def test_extracts_article_without_boilerplate(layout):
    assert main_text(layout.format(**HTML_FRAGMENTS)).split("\n") == BLOCKS


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (
            "<p> a&amp;b &lt;p&gt;\n\t&#233;&eacute;&#x1F600; &amp;lt; </p>",
            "a&b <p> éé😀 &lt;",
        ),
        ("<p>in<b>li</b>ne <a href='a>b'>link</a> 1 < 2", "inline link 1 < 2"),
        ("<p><b>unclosed<p><i>next<br>line", "unclosed\nnext\nline"),
        ("<article><ul><li>a<li>b</ul><table><tr><td>c<td>d</table>e", "a\nb\nc\nd\ne"),
        (
            "<article>one<div class=ad>no</div>and <span class=ad>no</span>two",
            "one\nand two",
        ),
        ("<nav>menu</nav><div class=ad>buy</div><article><h1> </h1></article>", ""),
        ("</div></p>plain text<a href='", "plain text"),
        pytest.param("&#" + "9" * 5_000 + ";", "\ufffd", id="absurd character"),
        ("", ""),
        ("<main><h2 id=side-effects>Side effects</h2><p>none", "Side effects\nnone"),
        (
            "<article><section id=related-work><h2>Related work</h2><p>none",
            "Related work\nnone",
        ),
        (
            "<article><p>text<section id=related-posts><h2>Related posts</h2><p>no",
            "text",
        ),
        ("<article><h2>5 thoughts on tea</h2><p>hot", "5 thoughts on tea\nhot"),
        ("<article><p class=commentary>text", "text"),
        (
            "<pre><code>x = 1 <span class='token comment'># one</span></code></pre>",
            "x = 1 # one",
        ),
        (
            "<p>a <x-term>b</x-term> <math><mi>c</mi></math> <svg><path/></svg>d",
            "a b c d",
        ),
        ("<article><x-card><p>one</x-card>two", "one\ntwo"),
        (
            "<article><ul><li><a href=x>Oslo</a><li>a northern city",
            "Oslo\na northern city",
        ),
        (
            "<article><table><tr><td><a href=x>Oslo</a><td>a northern city",
            "Oslo\na northern city",
        ),
        pytest.param(
            f"<div id=comments><article>{HTML_FRAGMENTS['talk']}",
            "",
            id="comments alone",
        ),
        pytest.param(
            f"<aside><article>{HTML_FRAGMENTS['talk']}", "", id="a teaser alone"
        ),
    ],
)
def test_extracts_text_within_blocks(page, text):
    assert main_text(page) == text


@pytest.mark.parametrize(
    "unit",
    [
        "<div>",
        "<b>",
        "<p><b>",
        "<li>",
        "</b>",
        "<a href=x>",
        "<!--",
        "<x-y>",
        "<script ",
    ],
)
def test_parses_deeply_nested_or_malformed_html_in_linear_time(unit):
    assert main_text("<p>text</p>" + unit * 50_000) == "text"


def test_handles_null_duplicate_and_very_long_pages(spark):
    long_page = f"<p>{BLOCKS[1]}</p>" * 9_000
    rows = [(1, None, 5), (None, "<p>a", 5), (None, "<p>a", 5), (2, long_page, 5)]
    pages_df = with_main_text(
        make_df(spark, "page_id long, html string, text long", rows)
    )
    expected = {(1, ""): 1, (None, "a"): 2, (2, "\n".join([BLOCKS[1]] * 9_000)): 1}
    assert collect_rows(pages_df, "page_id", "text") == expected


def test_sample_pages_match_regex_extraction(spark, medium_tables):
    def build_expected_row(page_id: int, url: str, page: str) -> tuple:
        blocks = re.search("<article>(.*)</article>", page, re.DOTALL)[1].split("<p>")
        lines = (
            " ".join(html.unescape(re.sub("<.*?>", "", block)).split())
            for block in blocks
        )
        text = "\n".join(filter(None, lines))
        return page_id, url, text, len(text)

    pages = stored(medium_tables, "pages", "page_id", "url", "html")
    actual = collect_rows(extract_main_text(spark, medium_tables))
    assert actual == Counter(build_expected_row(*row) for row in pages)
