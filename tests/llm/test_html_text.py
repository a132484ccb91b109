"""Test main-text extraction on synthetic HTML pages with known article content."""

import html
import re

import numpy as np
import pytest

from tests.llm.support import create_documents_df, create_edge_case_documents_df
from tests.support import collect_by_key
from txnrisk.llm import queries
from txnrisk.llm.html_text import (
    compute_content_threshold,
    extract_main_text,
    extract_article_text,
    gaussian_smooth,
)

FIRST_PARAGRAPH = (
    "The river rose through the night and by morning the lower fields stood under a foot of water. "
    * 3
)
SECOND_PARAGRAPH = (
    "Nobody in the village could remember a spring like it, and the ferry stayed tied up for a week. "
    * 2
)
ASIDE_TEXT = "Something else entirely, written out as a full sentence that is long enough to pass for prose."
ARTICLE_BLOCKS = [
    "The flood",
    FIRST_PARAGRAPH.strip(),
    "Rain.",
    SECOND_PARAGRAPH.strip(),
    "End.",
]
TITLE = "<h1>The flood</h1>"
BODY = f"<p>{FIRST_PARAGRAPH}</p><p>Rain.</p>\n<p>{SECOND_PARAGRAPH}</p><p>End.</p>"
LINKS = (
    "<ul>"
    + "".join(f'<li><a href="/{i}">Section number {i}</a>' for i in range(9))
    + "</ul>"
)
READER_COMMENTS = f'<div class="x7"><b>reader</b><p>{ASIDE_TEXT}</p></div>' * 6

LAYOUTS = {
    "semantic": f"<header><h1>Site</h1></header><nav>{LINKS}</nav><main><article><header>{TITLE}</header>{BODY}"
    f"<aside>{ASIDE_TEXT}</aside><footer>{ASIDE_TEXT}</footer></article></main><footer>{ASIDE_TEXT}</footer>",
    "named": f'<div id="cookie-notice">{ASIDE_TEXT}</div><div class="page has-sidebar"><div class="post">{TITLE}{BODY}'
    f'<div class="adSlot">{ASIDE_TEXT}</div></div><div class="sidebar"><p>{ASIDE_TEXT}</p></div></div>',
    "unnamed": f'<div class="x1">{LINKS}</div><div class="x2">{ASIDE_TEXT}</div><div class="x3">{TITLE}{BODY}{LINKS}</div>'
    f'<div class="x4">{READER_COMMENTS}</div><div class="x5">{ASIDE_TEXT}</div>',
    "long comments": f'<article>{TITLE}{BODY}</article><div id="comments">{f"<article>{READER_COMMENTS}</article>" * 5}</div>',
    "table": f"<table><tr><td>{LINKS}<td>{TITLE}{BODY}<td>{ASIDE_TEXT}<tr><td>Imprint</table>",
    "inside a form": f"<form><div>{LINKS}</div><div>{TITLE}{BODY}</div></form>",
    "title apart": f'<div>{LINKS}</div>{TITLE}<div class="text">{BODY}</div><form><p>{ASIDE_TEXT}</p></form>',
    "title above comments": f'<div>{TITLE}<div class="x1">{BODY}</div><div class="x2">{READER_COMMENTS * 4}</div></div>',
    "outweighed wrapper": f'<div class="with-sidebar">{TITLE}{BODY}</div><div class="comments">{READER_COMMENTS * 9}</div>',
    "two parts": f'<div class="t">{TITLE}<p>{FIRST_PARAGRAPH}<p>Rain.</div><div>{ASIDE_TEXT}</div><div class="t"><p>{SECOND_PARAGRAPH}<p>End.',
    "wrapped blocks": f"<div>{LINKS}</div><div>{TITLE}{''.join(f'<div>{block}</div>' for block in ARTICLE_BLOCKS[1:])}</div>",
    "unseen": f'<title>{ASIDE_TEXT}</title><script>write("<p>{ASIDE_TEXT}</p>")</script><style>p {{}}</style>{TITLE}'
    f'<!-- {ASIDE_TEXT} -->{BODY}<p hidden>{ASIDE_TEXT}</p><div style="display: none"><p>{ASIDE_TEXT}</div><button>Send</button>',
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_without_boilerplate(layout):
    assert (
        extract_article_text(f"<!DOCTYPE html><html><body>{LAYOUTS[layout]}").split(
            "\n"
        )
        == ARTICLE_BLOCKS
    )


def test_decodes_entities_strips_inline_tags_and_normalizes_whitespace():
    page = '<p> Fish &amp;\n\tchips &#8211; <b>un</b>usual&#x21; <a href="/">a link</a> &lt;p&gt; caf&eacute;<br>next'
    assert extract_article_text(page) == "Fish & chips – unusual! a link <p> café\nnext"


def test_smoothing_applies_gaussian_kernel_and_threshold_separates_clusters():
    smoothed = gaussian_smooth(np.r_[np.zeros(5), 1, np.zeros(5)], deviation=1)
    assert smoothed.sum() == pytest.approx(1) and smoothed[4] / smoothed[
        5
    ] == pytest.approx(np.exp(-0.5))
    assert compute_content_threshold(np.array([0, 1, 1, 2, 9, 10, 11.0])) == 5


@pytest.mark.parametrize(
    "damage",
    ["<div>" * 20_000, "</p></div></b>", "<![bogus]>", "<p <", "<b><p></b>" * 5_000],
)
def test_extracts_text_from_malformed_html(damage):
    assert FIRST_PARAGRAPH.strip() in extract_article_text(
        f"{damage}<p>{FIRST_PARAGRAPH}</p><a href="
    )


def test_query_extracts_article_from_each_sample_page(spark, larger_sample_dir):
    actual = collect_by_key(queries.page_texts(spark, larger_sample_dir), "page_id")
    for page in queries.read_table(spark, larger_sample_dir, "pages").collect():
        blocks = re.split(
            r"<[^>]+>", re.search(r"(?s)<article>.*</article>", page.html)[0]
        )
        text = "\n".join(
            " ".join(html.unescape(block).split()) for block in blocks if block.strip()
        )
        assert actual[page.page_id] == {
            "page_id": page.page_id,
            "url": page.url,
            "text": text,
            "n_chars": len(text),
        }


def test_extracts_plain_text_from_edge_case_rows_and_preserves_columns(spark):
    docs = create_edge_case_documents_df(spark)
    result_df = extract_main_text(docs.withColumn("html", docs.text))
    assert result_df.columns == [*docs.columns, "html"]
    assert [row.text for row in result_df.collect()] == [
        " ".join((row.text or "").split()) for row in docs.collect()
    ]
    assert extract_main_text(
        create_documents_df(spark, []).toDF("page_id", "html")
    ).isEmpty()
