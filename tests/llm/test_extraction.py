"""Tests for article extraction from synthetic HTML pages."""

import html
import re

import pytest

from ripplekit.llm import jobs
from ripplekit.llm.html_page import Page
from tests.llm.corpus import generate_text
from tests.support import assert_same_rows

_PAGES_SCHEMA = "page_id BIGINT, url STRING, html STRING"


def _extract_single_page(source):
    page = Page(source)
    return page.text_at(page.best_path() or "")


def _make_templated_page(page_id, n_article_words, n_comment_words):
    """Return the HTML and article text of a page with uninformative CSS class names."""
    article = generate_text(n_article_words, page_id)
    comments_html = (
        f"<div class='zq'><p>{generate_text(n_comment_words, -page_id)}</p></div>"
    )
    return (
        f"<div class='w'><div class='kx item-{page_id}'><p>{article}</p></div>{comments_html}</div>",
        article,
    )


def test_extracts_article_blocks_from_sample_pages(spark, sample):
    expected = []
    for page in sample["pages"]:
        article = "".join(
            re.findall("<article>(.*)</article>", page["html"] or "", re.DOTALL)
        )
        blocks = re.split(r"</?(?:p|h1|b|br)>", article)
        text = "\n\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert_same_rows(jobs.page_texts(spark, sample.path), expected)


@pytest.mark.parametrize(
    ("source", "text"),
    [
        ("", ""),
        ("<nav>Home</nav><footer>Imprint</footer>", ""),
        ("just 1 < 2 text", "just 1 < 2 text"),
        (
            "<p>a &amp;lt; b&nbsp;&#233;\n\t&#x4e16;<P>un<b>bro</b>ken<br>line",
            "a &lt; b é 世\n\nunbroken line",
        ),
        (
            "<script>x='<p>no</p>'</script><p title='a>b'>yes<!-- <p>no --></p><style>p{}",
            "yes",
        ),
        (
            "<header><h1>Site</h1></header><article><header><h1>Title</h1></header><p>Body</article>",
            "Title\n\nBody",
        ),
        (
            "<div><h1>Title</h1><div class=body><p>A much longer body</p></div></div>",
            "Title\n\nA much longer body",
        ),
        (
            "<main><p>One<div class='top-ad'>Buy</div><p hidden>No<p>Two<form>Sign up</form></main>",
            "One\n\nTwo",
        ),
        (
            "<article><p>Short</p><section id=comments><p>A far longer remark</p></section></article>",
            "Short",
        ),
        (
            "<form><div class='page sidebar-left'><h1>Title</h1><p>All of it</p></div></form>",
            "Title\n\nAll of it",
        ),
        (
            "<pre>x = 1 <span class=comment># one</span></pre><span class=ad>Buy</span>",
            "x = 1 # one",
        ),
        (
            "<article><ul><li>a<li>b</ul><table><tr><td>c<td>d</table></div></article>",
            "a\n\nb\n\nc\n\nd",
        ),
        (
            "<div><a href=/>Home</a> <a href=/a>About all of us</a></div><div class=x>See <a>it</a></div>",
            "See it",
        ),
    ],
)
def test_extracts_text_from_single_page(source, text):
    assert _extract_single_page(source) == text


def test_long_and_deeply_nested_pages_are_not_truncated():
    assert _extract_single_page("<div>" * 20_000 + "deep") == "deep"
    assert _extract_single_page("<article>" + "<p><b>word" * 20_000) == "\n\n".join(
        ["word"] * 20_000
    )
    assert _extract_single_page(f"<p>&#{'9' * 5000};") == "\ufffd"
