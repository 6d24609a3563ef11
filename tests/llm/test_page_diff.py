"""Extraction from sites that are made up for the test, with and without telling markup."""

import re
from functools import cache
from html import unescape

import pytest
from hypothesis import given
from hypothesis import strategies as st

from starmill.llm import jobs
from starmill.llm.html_lines import extract_lines
from starmill.llm.page_diff import find_lcs_indices, extract_text
from starmill.session import changed_settings, create_local_dataframe
from tests.llm.support import generate_text
from tests.support import NO_BROADCAST_CONF, to_multiset


def paragraphs(seed: int) -> list[str]:
    return [" ".join(generate_text(10 * seed + n, 30).split()) for n in range(3)]


def build_plain_page(site: str, lines: list[str]) -> str:
    """Build a page whose markup does not distinguish boilerplate from article content."""
    blocks = [
        f"Welcome to {site}",
        lines[0],
        "Tell a friend",
        *lines[1:],
        f"All about {site}",
    ]
    return "".join(f"<div>{block}</div>" for block in blocks)


def collect_extracted_texts(spark, pages: list[tuple], **options) -> list[str]:
    rows = [(n, *page, "clash", "clash") for n, page in enumerate(pages)]
    schema = "row int, url string, html string, text string, address string"
    pages_df = create_local_dataframe(spark, rows, schema)
    return [row.text for row in sorted(extract_text(pages_df, **options).collect())]


@given(
    st.lists(st.integers(0, 4), max_size=14), st.lists(st.integers(0, 4), max_size=14)
)
def test_alignment_is_longest_common_subsequence(a, b):
    @cache
    def lcs_length(i: int, j: int) -> int:
        if i == len(a) or j == len(b):
            return 0
        return max(
            lcs_length(i + 1, j),
            lcs_length(i, j + 1),
            lcs_length(i + 1, j + 1) + (a[i] == b[j]),
        )

    indices, b_iter = find_lcs_indices(a, b), iter(b)
    assert indices == sorted(set(indices)) and all(
        a[index] in b_iter for index in indices
    )
    assert len(indices) == lcs_length(0, 0)


@pytest.mark.parametrize(
    "html, lines",
    [
        (
            "<P>a <b>b</B>c\n&amp;&nbsp; &#x41;<br>d<p>1 < 2 &lt;i&gt;",
            ["a bc & A d", "1 < 2 <i>"],
        ),
        (
            '<title>t</title><script>x="</p>"</script ><!-- <p>c --><a title="a>b">link',
            ["link"],
        ),
        (
            "<ul><li>one<li>two</ul></div></p>tail<style>never closed",
            ["one", "two", "tail"],
        ),
        (
            "<p>in <svg><path d='1'/><text>icon</text></svg>one<button>x</button> go",
            ["in one go"],
        ),
        ("&#" + "9" * 5000 + "; &#0000000065; <a href='cut off", ["� A"]),
    ],
)
def test_extract_lines_returns_visible_blocks(html, lines):
    assert [line.text for line in extract_lines(html)] == lines


@pytest.mark.parametrize(
    "run", ["<", "<a ", "<div>", "</p>", '<a b="', "<!--", "<script>", "&"]
)
def test_pathological_html_is_parsed_in_linear_time(run):
    assert len(extract_lines(run * 100_000)) <= 1


@pytest.mark.parametrize("use_markup", [True, False])
def test_removes_boilerplate_per_host_and_section(spark, hot_from, use_markup):
    sites = ["a.example/news"] * 60 + ["a.example/shop", "b.example/news"] * 4
    pages = [
        (f"https://{s}/{n}", build_plain_page(s, paragraphs(n)))
        for n, s in enumerate(sites)
    ]
    recrawled = [("http://WWW.A.example:80/news/7#top", pages[7][1])] * 20
    hot_from(10)
    with changed_settings(
        spark, NO_BROADCAST_CONF | {"spark.sql.adaptive.enabled": "false"}
    ):
        texts = collect_extracted_texts(spark, pages + recrawled, use_markup=use_markup)
    assert texts == ["\n".join(paragraphs(n)) for n in [*range(len(pages)), *[7] * 20]]


def test_detects_interleaved_templates_under_same_path(spark):
    pages = [
        (f"//a.example/{n:02}", build_plain_page(f"blog {n % 5}", paragraphs(n)))
        for n in range(20)
    ]
    texts = collect_extracted_texts(spark, pages, use_markup=False)
    assert texts == ["\n".join(paragraphs(n)) for n in range(20)]


def test_templates_are_not_shared_across_hosts(spark):
    pages = [
        (f"//{host}.example/1", build_plain_page("a", paragraphs(n)))
        for n, host in enumerate("ab")
    ]
    assert all(
        text.startswith("Welcome to a")
        for text in collect_extracted_texts(spark, pages)
    )


def test_preserves_article_when_revision_has_same_title(spark):
    articles = [
        ["Title", *paragraphs(0)],
        *map(paragraphs, (1, 2)),
        ["Title", *paragraphs(0)[:1]],
    ]
    articles[3] += paragraphs(3)
    pages = [
        (f"//a.example/{n}", "<p>".join([*lines, "End"]))
        for n, lines in enumerate(articles)
    ]
    assert collect_extracted_texts(spark, pages) == [
        "\n".join(lines) for lines in articles
    ]


def test_preserves_article_when_adjacent_page_is_duplicate(spark):
    seeds = [1, 2, 2, 3]
    pages = [
        (f"//a.example/{n}", build_plain_page("a", paragraphs(s)))
        for n, s in enumerate(seeds)
    ]
    assert collect_extracted_texts(spark, pages) == [
        "\n".join(paragraphs(seed)) for seed in seeds
    ]


def test_markup_resolves_cases_that_diffing_cannot(spark):
    def build_page(n: int) -> str:
        return f"""<body class="has-sidebar"><form><header>Site {n}</header><nav>Menu {n}</nav>
            <div class="cookie-notice">Notice {n}</div><div class="wrap with-sidebar"><article>
            <header><h1>Title {n}</h1></header><p class=ad>Advert {n}<p>{paragraphs(n)[0]}
            <p>A quoted line.</p><div>Print this page</div><p hidden>Hidden {n}</p>
            <section id="comments"><article><p>Comment {n}</p></article></section></article>
            <aside><article>Teaser {n}</article></aside></div><footer>End {n}</footer></form>"""

    assert collect_extracted_texts(
        spark, [(f"https://a.example/{n}", build_page(n)) for n in range(3)]
    ) == [f"Title {n}\n{paragraphs(n)[0]}\nA quoted line." for n in range(3)]


def test_preserves_text_of_pages_without_neighbours(spark):
    long_page_lines = [f"line {n}" for n in range(50_000)]
    expected_by_page = {
        (None, "<p>Same<p>One"): "Same\nOne",
        ("", "<p>Same<p>Two"): "Same\nTwo",
        ("https://a.example/1", None): "",
        ("https://a.example/2", ""): "",
        ("https://a.example/3", "<p>".join(long_page_lines)): "\n".join(
            long_page_lines
        ),
        ("https://alone.example", "<li><a href=/>Home</a></li><p>Same"): "Same",
    }
    assert (
        collect_extracted_texts(spark, [*expected_by_page, *expected_by_page])
        == [*expected_by_page.values()] * 2
    )
    assert collect_extracted_texts(spark, []) == []


def test_extracts_articles_from_sample_pages(spark, sample_dir):
    def extract_article(html: str) -> str:
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", html, re.DOTALL)[1]
        )
        return "\n".join(
            filter(None, (" ".join(unescape(block).split()) for block in blocks))
        )

    pages = jobs.read_table(spark, sample_dir, "pages").collect()
    assert to_multiset(
        jobs.main_texts(spark, sample_dir).drop("n_shared")
    ) == to_multiset(
        (
            page.page_id,
            page.url,
            extract_article(page.html),
            len(extract_article(page.html)),
        )
        for page in pages
    )
