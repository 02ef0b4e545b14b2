import html
import re

import pyarrow.parquet as pq
import pytest

from tests.llm.support import sort_rows, random_words, table
from tests.support import collect_sorted_rows, sample_dir
from tripmart.llm.html.dom import Page
from tripmart.llm.html.style_tree import (
    extract_main_text,
    html_extraction_query,
    extract_page_text,
)

PAGES_SCHEMA = "page_id long, url string, html string"

LONG_TEXT = "a much longer stretch of text than the article has " * 30

ARTICLE_HTML = "<h1>Title</h1><p>yes</p><div class='share'>no</div>"

# Synthetic HTML pages, some deliberately malformed, mapped to their expected main text.
MARKUP_CASES = {
    "plain  text\n": "plain text",
    "<p>a &amp;lt; &#233;&#xE9;&nbsp; b<br>c</p><p> </p>": "a &lt; éé b c",
    "<P><b>un<i>clo</b>sed<p>next<UL><li>a<li>b</ul>end": "unclosed\n\nnext\n\na\n\nb\n\nend",
    "<p title='a > b'>1 < 2</p></div><!-- <p>no</p> --><p>3<!-- open": "1 < 2\n\n3",
    '<title>no</title><style>p{}</style><script>"</p><p>no"</script>yes<script>no': "yes",
    "<table><tr><td>a<td>b<tr><td>c</table><a href=": "a\n\nb\n\nc",
    f"<header>no</header><nav>no</nav><p>yes</p><aside>{LONG_TEXT}</aside><footer>no": "yes",
    f'<p>yes<form>no</form><div id="readerComments"><article>{LONG_TEXT}</article></div>': "yes",
    '<div class="has-sidebar loaded"><p>yes<p class="cookie-notice">no<p hidden>no</div>': "yes",
    '<p>one <span class="ad">no <b>no</b></span>two <span>three</span>': "one two three",
    '<div><a href="/">Home</a> | <a href="/b">About</a></div><p>see <a href="/c">it</a>': "see it",
    "<p>no</p><article><header><h1>Title</h1></header><p>yes<button>no</button>": "Title\n\nyes",
    "<form><nav>no</nav><main><p>yes</p></main></form>": "yes",
    '<div id="header">no</div><div><div><h1>Top</h1></div><p>story</div>no': "Top\n\nstory",
    "<div><section><h1>Title</h1></section><section>yes</section></div>no": "Title\n\nyes",
    '<pre>x = 1 <span class="comment"># one</span></pre>': "x = 1 # one",
    '<ul><li><a href="/">never closed</ul><p>yes': "yes",
    f"&#{'9' * 5000};": "\N{REPLACEMENT CHARACTER}",
    f"<form><nav>no</nav><article>{ARTICLE_HTML}</article><p>no</form>": "Title\n\nyes",
    f'<div class="content-sidebar-wrap"><article>{ARTICLE_HTML}</article><aside>{LONG_TEXT}': "Title\n\nyes",
    f'<main><article class="post comments-open">{ARTICLE_HTML}</article></main>': "Title\n\nyes",
    f'<nav><a href="/">never closed</a><article>{ARTICLE_HTML}</article>': "Title\n\nyes",
    f'<div class="related"><article>{ARTICLE_HTML}</article></div><p>a longer story': "a longer story",
    f'<div class="related"><article>{ARTICLE_HTML}</article></div><article></article>': "",
    f"<aside><article>{ARTICLE_HTML}</article></aside><div hidden><article>{ARTICLE_HTML}": "",
    f"<article>{ARTICLE_HTML}<section><article><p>no</article></section></article>": "Title\n\nyes",
    '<p>one</p><svg><title/></svg><script src="a.js"/><p>two': "one\n\ntwo",
    "<nav>only furniture</nav>": "",
    "<div>" * 5000 + "deep" + "</p>" * 5000: "deep",
}


@pytest.mark.parametrize("markup", MARKUP_CASES, ids=range(len(MARKUP_CASES)))
def test_single_page_extraction_uses_markup_heuristics(markup):
    assert extract_page_text(Page(markup), {}) == MARKUP_CASES[markup]


def test_query_extracts_full_article_text(spark):
    def build_expected_row(page: dict) -> tuple:
        inner_html = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = (re.sub("<[^>]*>", "", block) for block in inner_html.split("<p>"))
        text = "\n\n".join(
            filter(None, (" ".join(html.unescape(b).split()) for b in blocks))
        )
        return page["page_id"], page["url"], text, len(text)

    data_dir = sample_dir("sf0.01")
    pages = pq.read_table(f"{data_dir}/pages.parquet").to_pylist()
    assert collect_sorted_rows(html_extraction_query(spark, data_dir)) == sorted(
        map(build_expected_row, pages)
    )


def test_detects_unlabelled_boilerplate_by_entropy(spark, any_route):
    def build_article(article_id: int) -> list[str]:
        paragraphs = [
            " ".join(random_words(100 * article_id + n, 12))
            for n in range(2 + article_id % 4)
        ]
        return [*paragraphs, "Thanks for reading."]

    def render_page(article_id: int) -> str:
        return f"""<div>Welcome to the site</div>
            <div><div><p>Offer number {article_id % 3}</p><p>{LONG_TEXT}</p></div>
                 <div><p>{"<p>".join(build_article(article_id))}</p><div>Tell a friend</div></div></div>
            <div><div>{LONG_TEXT}</div><div>Page made in {article_id} ms</div></div>"""

    rows = [(n, f"https://Site.invalid/{n}", render_page(n % 16)) for n in range(20)]
    other_host_row = (20, "https://other.invalid/", "<div>Welcome to the site</div>")

    actual = collect_sorted_rows(
        extract_main_text(table(spark, PAGES_SCHEMA, [*rows, other_host_row])),
        "page_id",
        "text",
    )

    articles = ["\n\n".join(build_article(n % 16)) for n in range(20)]
    assert actual == [*enumerate([*articles, "Welcome to the site"])]


def test_edge_case_rows(spark):
    long_page_words = random_words(1, 100_000)
    duplicate_html = (
        "<nav>no</nav><div><h1>Title</h1><div>the only article of its host</div></div>"
    )
    cases = [
        (1, "x://a/", None, ""),
        (2, "x://a/", "", ""),
        (3, None, "<p>no url", "no url"),
        (None, "no host", "<p>no id", "no id"),
        *[(4, "x://b/", duplicate_html, "Title\n\nthe only article of its host")] * 3,
        *[
            (
                5,
                "x://c/",
                f"<p>no<article>{duplicate_html}",
                "Title\n\nthe only article of its host",
            )
        ]
        * 3,
        *((7, "x://e/", f"<p>story number {n}", f"story number {n}") for n in range(5)),
        *[(8, "x://e/", "<p>a story with<ul><li>a list", "a story with\n\na list")] * 2,
        (6, "x://d/", "<p>".join(long_page_words), "\n\n".join(long_page_words)),
    ]
    extracted_df = extract_main_text(
        table(spark, PAGES_SCHEMA, [case[:3] for case in cases])
    )
    assert collect_sorted_rows(extracted_df) == sort_rows(
        (page_id, url, text) for page_id, url, _, text in cases
    )


def test_empty_table(spark):
    assert extract_main_text(table(spark, PAGES_SCHEMA, [])).isEmpty()
