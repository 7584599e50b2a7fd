"""Tests for main-text extraction, using one synthetic article in several HTML layouts."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from ringmeter.llm.pages.extraction import extract_main_text, with_main_text
from tests.compare import collect_tuples
from tests.llm.corpus import generate_prose


def generate_line(seed, num_words):
    return " ".join(generate_prose(seed, num_words).split())


LEAD, MIDDLE, END = (generate_line(seed, 70) for seed in ("lead", "middle", "end"))
HEADLINE = "<h1>Rock &amp; roll</h1>"
BODY = f"""<p>{LEAD}<h2>A
  part</h2><p><b>Yes.<p>{MIDDLE} <a href="/x">A link</a>, in<i>side</i>.</p><ul><li>one<li>two &#8211; three</ul>
  <blockquote><p>Quoted</p></blockquote><table><tr><td>cell<td>other cell</table><p>{END}</p>"""
BLOCKS = [
    "Rock & roll",
    LEAD,
    "A part",
    "Yes.",
    f"{MIDDLE} A link, inside.",
    "one",
    "two – three",
    "Quoted",
]
ARTICLE = "\n".join([*BLOCKS, "cell", "other cell", END])

HEAD = (
    '<head><title>Site</title><style>p{}</style><script>var a="</p>";</script></head>'
)
MENU = (
    "<ul>"
    + "".join(
        f'<li><a href="/{number}">Menu entry {number}</a>' for number in range(30)
    )
    + "</ul>"
)
SIDE, NOTE, SMALL_PRINT = (
    f"<p>{generate_line(seed, 30)}</p>" for seed in ("side", "note", "small print")
)
FRAGMENTS = "<p> </p> <div> </div> <li> <td> </tr> <svg> </svg> <h1> <br> </body> <![ <!-- < > & a. é".split()


def make_comments_html(attributes):
    return "".join(
        f"<div {attributes}><b>Reader</b><p>{generate_line(seed, 45)}</p></div>"
        for seed in range(12)
    )


LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1><nav>{MENU}</nav></header><div role="dialog">{NOTE}</div><main><article>
        <header>{HEADLINE}</header><div class="adSlot">{NOTE}</div>{BODY}<form>{NOTE}</form><footer>Tags</footer>
        <section id="comments">{make_comments_html("")}</section></article><aside>{SIDE * 9}</aside></main>
        <footer>{SMALL_PRINT}</footer>""",
    "named": f"""<div class="page has-sidebar"><div id="header"><h1>Site</h1>{MENU}</div><div class="post">
        {HEADLINE}<div class="entry">{BODY}<p style="display: none">hidden</p><span class="share">Share</span></div>
        </div><div class="sidebar">{SIDE * 9}</div>{make_comments_html('class="comment"')}<div id="footer">{SMALL_PRINT}""",
    "meaningless names": f"""<div class="a1">{MENU}</div><div class="b2">{NOTE}</div><div class="c3">
        <div class="d4">{HEADLINE}{BODY}</div><div class="e5"><h3>More</h3>{SIDE * 2}</div></div>
        <div class="f6">{make_comments_html('class="g7"')}</div><div class="h8">{SMALL_PRINT}</div>""",
    "no names": f"""<div>{MENU}</div><div>{NOTE}</div><div>{HEADLINE}{BODY}{MENU}</div><div>{SIDE * 2}</div>
        <div>{make_comments_html("")}</div><div>{generate_line("footer", 20)}</div>""",
    "sections": f"<section>{NOTE}</section><section>{HEADLINE}{BODY}</section><section>{make_comments_html('')}</section>",
    "table": f"""<table><tr><td>Welcome to the site.<tr><td>{MENU}<td>{HEADLINE}{BODY}<td>{SIDE * 2}
        <tr><td>{SMALL_PRINT}</table>""",
    "inside a form": f"<form><div>{MENU}</div><div>{HEADLINE}{BODY}</div><div>{SMALL_PRINT}</div></form>",
    "bare": f"{MENU}{HEADLINE}{BODY}<!-- <p>gone</p> --><![if old]>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    assert (
        extract_main_text(f"<!DOCTYPE html><html>{HEAD}<body>{LAYOUTS[layout]}")
        == ARTICLE
    )


@pytest.mark.parametrize(
    ("html", "text"),
    [
        (
            f"<div>{SIDE}</div><article>{HEADLINE}<p>Short.</article>",
            "Rock & roll\nShort.",
        ),
        (
            f'<nav>{MENU}</nav><div class="ad">{SIDE}</div><article></article><footer>{SMALL_PRINT}',
            "",
        ),
        (f"<div>{LEAD}<br>\n<br>one<br>line</div>", f"{LEAD}\none line"),
        (
            f"<div><div><p>{LEAD}</div><div><p>Yes.</div><div><p>{END}</div></div>",
            f"{LEAD}\nYes.\n{END}",
        ),
        (
            f"<article><section><h2>A</h2><p>{LEAD}</section><section><h2>B</h2><p>b</article>",
            f"A\n{LEAD}\nB\nb",
        ),
        (
            f'<div><div class="p">{LEAD}</div><h2>A</h2><div class="p">b</div></div><div>Small print.',
            f"{LEAD}\nA\nb",
        ),
        (
            f'<article class="social-life"><h1>A</h1>b</article><aside>{SIDE}</aside>',
            "A\nb",
        ),
        (
            "plain&nbsp;text &lt;b&gt; &amp &unknown; 1 < 2",
            "plain text <b> & &unknown; 1 < 2",
        ),
    ],
)
def test_extracts_text_from_edge_case_pages(html, text):
    assert extract_main_text(html) == text


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(st.lists(st.sampled_from(FRAGMENTS)))
def test_malformed_html_yields_trimmed_blocks(fragments):
    text = extract_main_text("".join(fragments))
    assert not text or all(
        block and block == " ".join(block.split()) for block in text.split("\n")
    )


def test_extracts_text_for_every_row_without_truncation(spark):
    nested_html = "<div>" * 20_000 + "𝄞 deep"
    long_html = f"<p>{LEAD}" * 3_000
    pages_df = spark.createDataFrame(
        [(1, None), (2, ""), (3, nested_html), (3, nested_html), (None, long_html)],
        "page_id long, html string",
    )
    extracted_df = with_main_text(pages_df.withColumn("text", lit(0)))
    full_length = 3_000 * (len(LEAD) + 1) - 1
    assert collect_tuples(extracted_df, "page_id", "n_chars") == [
        (None, full_length),
        (1, 0),
        (2, 0),
        (3, 6),
        (3, 6),
    ]
    assert with_main_text(pages_df.limit(0)).isEmpty()
