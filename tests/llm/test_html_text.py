"""Test main-text extraction across HTML layouts. All pages, notices and comments are synthetic."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.builders import physical_plan
from tests.comparison import assert_rows_equal
from tests.llm.corpus import prose, read_sample_rows, with_conflicting_columns
from tierhouse.llm import queries
from tierhouse.llm.html_blocks import split_blocks
from tierhouse.llm.html_text import (
    BlockRules,
    BlockLabel,
    classify_block,
    extract_text,
    extract_main_text,
)
from tierhouse.sources.frames import create_local_dataframe

PARAGRAPHS = ["Short lead.", prose(1, 80), "Yes.", prose(2, 80), "The end."]
TEXT = "\n\n".join(["A title", *PARAGRAPHS])
BODY = "".join(f"<p>{paragraph}</p>" for paragraph in PARAGRAPHS)
STORY = f"<h1>A title</h1>{BODY}"
NAV_HTML = '<ul><li><a href="/">Home</a><li><a href="/n">News</a></ul>'
BOILERPLATE_HTML = f"<p>{prose(3, 70)}</p>"
COMMENT_HTML = f"<div><b>reader7</b> on 3 May{BOILERPLATE_HTML}</div>"

LAYOUTS = {
    "semantic": f"<header><h1>Site</h1>{NAV_HTML}</header><main><article>{STORY}</article>"
    f"<aside>{BOILERPLATE_HTML}</aside></main><footer>{BOILERPLATE_HTML}</footer>",
    "class names": f'<div id="cookieNotice">{BOILERPLATE_HTML}</div><div class="x">{STORY}</div>'
    f'<div class="comment-list">{BOILERPLATE_HTML * 9}</div>',
    "no hints": f"<div>{NAV_HTML}</div><div>Buy now</div><div>{STORY}</div><div>{NAV_HTML}© Site</div>",
    "prose outside": f"<div>{BOILERPLATE_HTML}</div><div><div>{STORY}</div><div>{BOILERPLATE_HTML}</div></div>",
    "prose within main": f"<main><div>{STORY}</div><div><h3>Readers</h3>{BOILERPLATE_HTML}</div></main>",
    "site name as heading": f"<div><h1>Site</h1></div>{NAV_HTML}<article>{STORY}</article>{BOILERPLATE_HTML}",
    "flat": f"{NAV_HTML}{STORY}{NAV_HTML}<div>Imprint</div>",
    "table": f"<table><tr><td>{NAV_HTML}<td>{STORY}<tr><td>All rights reserved</table>",
    "wrapper": f'<form><div class="has-sidebar"><nav>{BOILERPLATE_HTML}</nav>'
    f"<div>{STORY}</div></div></form>",
    "furniture inside": f'<article><header><h1>A title</h1></header><div class="ad">{BOILERPLATE_HTML}</div>'
    f"{BODY}{NAV_HTML}<form>{BOILERPLATE_HTML}</form><p hidden>Hidden</p><footer>Tags</footer></article>",
    "comments as articles": f'<article>{STORY}</article><section id="comments">'
    f"<article>{BOILERPLATE_HTML * 5}</article></section>",
    "title apart": f"{NAV_HTML}<div><h1>A title</h1>"
    f'<div class="entry-content">{BODY}</div></div>{NAV_HTML}',
    "named wrapper": f'<div class="sidebar-left"><nav>{BOILERPLATE_HTML}</nav><div>{STORY}</div></div>',
    "topics as classes": f'<article class="tag-social has-comments">{STORY}</article>'
    f"<aside>{BOILERPLATE_HTML * 9}</aside>",
    "inline advert": f'<article>{STORY}<p><span class="sponsored">{prose(4, 50)}</span></article>',
    "comments under a heading": f"<div>{STORY}<h3>Comments (9)</h3>{BOILERPLATE_HTML * 9}</div>",
    "comments within the article": f"<article>{STORY}<div><h2>2 Kommentare</h2></div>{COMMENT_HTML * 2}",
    "unnamed thread": f"{NAV_HTML}<div>{STORY}</div><div><h3>Your say</h3>{COMMENT_HTML * 9}</div>{NAV_HTML}",
    "thread within main": f"<main>{STORY}<div>{COMMENT_HTML * 2}</div></main>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_text(layout):
    head = (
        '<head><title>T</title><style>p{}</style><script>a="</p><p>x"</script></head>'
    )
    assert (
        extract_main_text(
            f"<!DOCTYPE html><html>{head}<body>{LAYOUTS[layout]}</body></html>"
        )
        == TEXT
    )


def test_keeps_article_content_that_resembles_boilerplate():
    first_text = prose(1, 80)
    second_text = prose(2, 80)
    steps = f"<div><div><p>Step 1<p>{first_text}</div><div><p>Step 2<p>{second_text}</div></div>"
    code = '<pre><span class="comment"># a remark</span></pre>'
    page = f'<article><h1>Comments</h1><p>{first_text} <i class="legal">Act</i>{steps}{code}'
    page += f"<h2>Related posts</h2>{BOILERPLATE_HTML}<h2>Outlook</h2><p>{second_text}</article>"
    expected_blocks = [
        "Comments",
        f"{first_text} Act",
        "Step 1",
        first_text,
        "Step 2",
        second_text,
        "# a remark",
    ]
    assert extract_main_text(page).split("\n\n") == [
        *expected_blocks,
        "Outlook",
        second_text,
    ]


def test_labelled_columns_below_notice_are_not_treated_as_comments():
    article = f"<div><div>News</div><h2>A title</h2>{BODY}</div>"
    page = f"<div>{BOILERPLATE_HTML}</div><div>{article}<div><div>About</div><p>Since 1999</div></div>"
    assert TEXT in extract_main_text(page)


def test_drops_deeply_nested_replies():
    replies = '<div class="reply"><p>I agree' * 30_000
    assert extract_main_text(f"<article>{STORY}</article>{replies}") == TEXT


def test_classifies_blocks_by_length_link_density_and_stop_words():
    keywords = "shoes boots sandals " * 20
    page = f'<p>{prose(1, 80)}<p>{prose(1, 20)}<p>Hi<p>{keywords}<p><a href="/">{prose(1, 80)}</a>'
    labels = [classify_block(block, BlockRules()) for block in split_blocks(page)]
    assert labels == [
        BlockLabel.GOOD,
        BlockLabel.NEAR_GOOD,
        BlockLabel.SHORT,
        BlockLabel.BAD,
        BlockLabel.BAD,
    ]


def test_classifies_short_blocks_by_their_neighbours():
    first_text = prose(1, 80)
    second_text = prose(2, 80)
    page = f"{NAV_HTML}<div>Lost</div>{NAV_HTML}"
    page += (
        f"<div>{first_text}</div><div>Kept</div><div>{second_text}</div><div>Edge</div>"
    )
    assert extract_main_text(page) == f"{first_text}\n\nKept\n\n{second_text}"


def test_normalizes_entities_whitespace_and_line_breaks():
    page = "<article><p> a&amp;b &lt;p&gt;\n\t&#233;<b>x</b><!-- no -->y"
    page += "<br>z<br> <br>next<p></article>"
    assert extract_main_text(page) == "a&b <p> éxy z\n\nnext"


@given(
    st.lists(
        st.sampled_from(
            [
                *"<>&/ x",
                *re.findall("<[^>]*>", "".join(LAYOUTS.values())),
                "<![",
                "<!--",
                "&#",
            ]
        )
    )
)
@settings(deadline=None, max_examples=300)
def test_malformed_html_does_not_raise(fragments):
    text = extract_main_text("".join(fragments))
    assert text == text.strip()


def test_handles_edge_cases_and_empty_input(spark):
    deeply_nested_html = "<div>" * 20_000 + f"<article>{BOILERPLATE_HTML * 3000}"
    rows = [
        (1, None, None),
        (None, "u", ""),
        (2, "u", NAV_HTML),
        (3, "u", STORY),
        (3, "u", STORY),
        (4, "u", deeply_nested_html),
    ]
    schema = "page_id long, url string, html string"
    pages = with_conflicting_columns(
        create_local_dataframe(spark, rows, schema)
    ).selectExpr("*", "1 AS TEXT")
    expected_texts = ["", "", "", TEXT, TEXT, "\n\n".join([prose(3, 70)] * 3000)]
    assert_rows_equal(
        extract_text(pages).select("text", "n_chars", "row"),
        [(t, len(t), "mine") for t in expected_texts],
    )
    assert extract_text(create_local_dataframe(spark, [], schema)).count() == 0


def test_query_extracts_sample_articles_without_shuffle(spark, sample_dir):
    expected = []
    for page in read_sample_rows(sample_dir, "pages"):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = (
            re.sub("<b>|</b>", "", part).replace("<br>", " ")
            for part in re.split("</?(?:p|h1)>", article)
        )
        text = "\n\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )
        expected.append((page["page_id"], page["url"], text, len(text)))
    result = queries.html_main_text(spark, sample_dir)
    assert_rows_equal(result, expected)
    assert "Exchange" not in physical_plan(result)
