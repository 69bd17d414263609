"""Tests for main-text extraction across HTML layouts. All pages are synthetic."""

from math import e, log
from time import process_time

import hypothesis
import pytest
from hypothesis import strategies as st

from orderstar.llm.html_extraction import (
    composite_density,
    extract_pages,
    extract_main_text,
)
from tests.llm.corpora import generate_text, with_clashing_columns
from tests.support import collect_sorted_rows

BLOCKS = [
    "A headline",
    generate_text(1, 60),
    generate_text(2, 45),
    "Short.",
    generate_text(3, 80),
]
HEADLINE = f"<h1>{BLOCKS[0]}</h1>"
PARAGRAPHS = "".join(f"<p>{block}</p>" for block in BLOCKS[1:])
ARTICLE = HEADLINE + PARAGRAPHS
LINKS = (
    "<ul>"
    + "".join(f'<li><a href="/{n}">{generate_text(n, 2)}</a>' for n in range(8))
    + "</ul>"
)
READER_COMMENTS = "".join(
    f"<div><b>Reader {n}</b><p>{generate_text(n, 150)}</p></div>" for n in range(10, 16)
)
LAYOUTS = {
    "semantic": f"<header><h1>Site</h1></header><nav>{LINKS}</nav><main><article>{ARTICLE}</article>"
    f"<aside><p>{generate_text(4, 300)}</p></aside></main><footer>{generate_text(5, 30)}</footer>",
    "nameless": f"<div>{LINKS}</div><div>{generate_text(4, 25)}</div><div><div>{ARTICLE}</div>"
    f"<div><h3>More</h3>{LINKS}</div></div><div>{generate_text(5, 8)}</div>",
    "table": f"<table><tr><td>{LINKS}<td>{ARTICLE}<tr><td>{generate_text(5, 8)}</table>",
    "comments": f'<div>{ARTICLE}</div><div id="userComments">{READER_COMMENTS}</div>',
    "tagged": f'<article class="tag-social comments-open">{ARTICLE}</article>'
    f'<section class="comments"><article>{READER_COMMENTS}</article></section>',
    "wrapped": f'<form><div class="has-sidebar"><div>{ARTICLE}</div>'
    f'<div class="sidebar">{generate_text(4, 40)}</div></div></form>',
    "interrupted": f"<article><header>{HEADLINE}</header><div>{PARAGRAPHS}<div class='ad'>Buy</div>"
    f"<form>Sign up</form><p hidden>No</p><div style='display: none'>No</div>"
    f"{LINKS}</div></article>",
    "headline apart": f"<div>{LINKS}</div><div>{HEADLINE}<div>{PARAGRAPHS}</div></div>",
    "in parts": f"<div>{LINKS}</div><div class='part'>{HEADLINE}<p>{BLOCKS[1]}<p>{BLOCKS[2]}</div>"
    f"<div>Buy</div><div class='part'><p>{BLOCKS[3]}<p>{BLOCKS[4]}</div>",
    "titled comments": f"<div>{ARTICLE}</div><div> <h3>6 Comments</h3>{READER_COMMENTS}</div>",
    "comments inside": f"<article>{ARTICLE}<section><h2>Comments</h2><article>{READER_COMMENTS}</article>"
    "</section><div itemprop='comment'>First!</div></article>",
    "entry": f"<div>{LINKS}</div><div><header class='entry-header'>{HEADLINE}</header>"
    f"<div class='entry-content'>{PARAGRAPHS}</div></div>",
    "modifier": f"<div class='page with-sidebar'><div><h2>{BLOCKS[0]}</h2>{PARAGRAPHS}</div>"
    f"<div class='sidebar'>{generate_text(4, 40)}</div></div><footer>Imprint</footer>",
    "all in a form": f"<a href='#top'>Skip</a><form><div><h2>{BLOCKS[0]}</h2>{PARAGRAPHS}</div>",
    "line breaks": f"<div>{LINKS}</div><div>{'<br><br>'.join(BLOCKS)}</div>",
    "never closed": f"<nav>{LINKS}</nav><article>{ARTICLE.replace('</p>', '<b>')}<footer>Imprint",
}
HEAD = '<!DOCTYPE html><head><title>Site</title><style>p{}</style><script>"</p>"</script></head>'


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_text(layout):
    assert extract_main_text(
        f"{HEAD}<body><!-- note -->{LAYOUTS[layout]}</body>"
    ) == "\n".join(BLOCKS)


@pytest.mark.parametrize(
    "html, text",
    [
        ("just  text", "just text"),
        (
            "<p> a\n\t<b>b</b>c&amp;amp; &#233;&eacute; &lt;p&gt; </p>",
            "a bc&amp; éé <p>",
        ),
        (
            '<p>See <a href="x">this</a>, too.<ul><li>one<li>two</ul>',
            "See this, too.\none\ntwo",
        ),
        ("<div><p>tied</p></div><div><p>rows</p></div>", "tied\nrows"),
        ("<![odd[ x ]]></div></p><p>mended", "mended"),
        (f"<nav>{LINKS}</nav><script>alert(1)", ""),
        (
            "<P title='a > b' CLASS=x>1 < 2 <!--> <?php ?>holds</P><!-- never closed",
            "1 < 2 holds",
        ),
        (
            '<title>a <b c</TITLE><script src="x"/><div class="ad" /><p>seen<a href="cut',
            "seen",
        ),
        pytest.param(
            f"&#{'0' * 5000}65; &#{'9' * 5000};", "A \ufffd", id="endless references"
        ),
    ],
)
def test_text_blocks_are_decoded_and_normalized(html, text):
    assert extract_main_text(html) == text


@pytest.mark.parametrize(
    "opening, repeated",
    [
        ("", "<a "),
        ("", "<!--"),
        ("", "<script "),
        ("", "<b c='"),
        ("<b ", " "),
        ("<style>", "</styl"),
        ("<p><button>", "<div>a"),
        pytest.param("<ul><li><ul>" + "<span>" * 50_000, "<li></li>", id="deep list"),
    ],
)
def test_malformed_html_is_parsed_within_time_limit(opening, repeated):
    start = process_time()
    assert extract_main_text(
        f"<article>{ARTICLE}</article>{opening}{repeated * 50_000}"
    ) == "\n".join(BLOCKS)
    assert process_time() - start < 10


def test_composite_density_matches_published_formula():
    expected = 100 / 4 * log(100 / 20 * 4 / 2) / log(log(100 / 80 * 20 + 0.1 * 100 + e))
    assert composite_density(100, 4, 20, 2, 0.1) == pytest.approx(expected)
    assert composite_density(100, 2, 100, 2, 0.1) == 0


@hypothesis.settings(deadline=None, database=None, derandomize=True, max_examples=300)
@hypothesis.given(
    st.lists(
        st.sampled_from(
            "<p> </p> <a/href=x> </a> <div/class=ad> <div> </div> <article> </article> <li> <td> "
            "</table> <h1> </h2> <form> <br/> <svg> </body> <!-- <![ <? < "
            "&#x110000; & words".split()
        )
    )
)
def test_handles_arbitrary_malformed_html(fragments):
    assert "<p>" not in extract_main_text("".join(fragments))


def test_extract_pages_returns_full_text_for_every_row(spark):
    nested_html = "<div>" * 20_000 + "deep"
    long_html = "<article>" + "<p>more words" * 50_000
    rows = [
        (1, None, None),
        (2, "u", ""),
        (3, "u", nested_html),
        (4, "u", long_html),
        *[(None, "u", "x")] * 2,
    ]
    pages_df = spark.createDataFrame(rows, "page_id long, url string, html string")
    pages_df = with_clashing_columns(pages_df).selectExpr(
        "*", "'other' AS text", "'other' AS article"
    )
    assert collect_sorted_rows(extract_pages(pages_df)) == [
        *[(None, "u", "x")] * 2,
        *[(1, None, ""), (2, "u", ""), (3, "u", "deep")],
        (4, "u", "\n".join(["more words"] * 50_000)),
    ]
    assert extract_pages(pages_df.limit(0)).collect() == []
