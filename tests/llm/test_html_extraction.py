"""Test main-content extraction on synthetic sites."""

import html
import re

import pytest
from pyspark.sql.functions import lit

from tests.llm.corpus import collect_sorted, generate_text
from wiredesk.llm import plans
from wiredesk.llm.html_extraction import StyleTrees
from wiredesk.llm.html_outline import Outline

PAGE_SCHEMA = "page_id long, url string, html string"


def extract_texts(spark, pages):
    pages_df = spark.createDataFrame(
        [(n, *page) for n, page in enumerate(pages)], PAGE_SCHEMA
    ).coalesce(2)
    conflicting_df = pages_df.withColumns(
        dict.fromkeys(["text", "host", "template", "row"], lit(1))
    )
    return [
        row.text
        for row in collect_sorted(StyleTrees().extract(conflicting_df), "page_id")
    ]


def make_non_semantic_page(visitor_number, paragraphs):
    """Build a page whose markup doesn't distinguish the template from the article."""
    article_html = "".join(f"<p>{paragraph}</p>" for paragraph in paragraphs)
    return (
        f"<div><div>Welcome, visitor {visitor_number}</div><div>{article_html}</div>"
        "<div><p>Our shop is open.</p><p>Call us today.</p></div></div>"
    )


@pytest.mark.parametrize("limits", ["spark", "tiny_limits"])
def test_entropy_alone_removes_boilerplate_per_host(spark, request, limits):
    request.getfixturevalue(limits)
    articles = [
        [generate_text(n, 20), "A line that all stories share.", generate_text(-n, 9)]
        for n in range(1, 13)
    ]
    articles += articles[:1] * 30
    pages = [
        (f"https://Shop.example:80/{n}", make_non_semantic_page(n, text))
        for n, text in enumerate(articles)
    ]
    *shop_texts, other_host_text = extract_texts(
        spark, [*pages, ("http://other.example/", make_non_semantic_page(0, ["Story"]))]
    )
    assert shop_texts == ["\n".join(article) for article in articles]
    assert (
        other_host_text
        == "Welcome, visitor 0\nStory\nOur shop is open.\nCall us today."
    )


@pytest.mark.parametrize("limits", ["spark", "tiny_limits"])
def test_removes_boilerplate_from_small_section_of_large_host(spark, request, limits):
    request.getfixturevalue(limits)
    articles = [generate_text(n, 20) for n in range(403)]
    footer = "<div>" * 300 + "Printed from our archive."
    section_pages = [
        f"<section><p>{article}</p></section>{footer}" for article in articles[:3]
    ]
    other_pages = [
        make_non_semantic_page(n, [article]) for n, article in enumerate(articles[3:])
    ]
    assert (
        extract_texts(
            spark, [("//big.example", page) for page in section_pages + other_pages]
        )
        == articles
    )


def test_preserves_ancestor_text_of_content_in_rare_branches(spark):
    articles = [generate_text(n, 20) for n in range(16)]
    pages = [
        (
            "//a.example",
            f"<div>Filed today<p class={css_class}>{article}</div><div>We are open.</div>",
        )
        for css_class, article in zip("abcdefgh" * 2, articles)
    ]
    assert extract_texts(spark, pages) == [
        f"Filed today\n{article}" for article in articles
    ]


def test_markup_rules_remove_boilerplate_missed_by_entropy(spark):
    cases = {
        "<header>Site</header><main><article><h1>T</h1><div class='inline-ad'>Buy</div><p>A <a "
        "href=x>b</a>.</article><div id=comments><article>Nice</article></div></main>": "T\nA b.",
        "<div class='has-sidebar'><p>Story</p><aside>More</aside></div>": "Story",
        "<header>Site</header><form><h1>T</h1><p>The story</form>": "T\nThe story",
        "<article class=tag-social><p>Story<article>A reply</article></article>end": "Story",
        "<ul><li><a href=/>Home</a><li><a href=/a>About</a></ul><p>Story<form>Join</form>": "Story",
        "<nav>Only a menu</nav><article></article><footer>End</footer>": "",
        "<div>" * 5000 + "deep " * 50_000: ("deep " * 50_000).strip(),
        "plain text": "plain text",
        "": "",
        None: "",
    }
    assert extract_texts(spark, [(None, page) for page in cases]) == list(
        cases.values()
    )


def test_preserves_articles_on_host_with_near_duplicate_pages(spark):
    articles = [
        [*(generate_text(n, 9) for n in range(9)), generate_text(100 + page, 3)]
        for page in range(20)
    ]
    pages = [
        ("//a.example", f"<article><h1>T<p>{'<p>'.join(article)}</article>")
        for article in articles
    ]
    assert extract_texts(spark, pages) == [
        "\n".join(["T", *article]) for article in articles
    ]


def test_empty_input_returns_no_rows(spark):
    assert extract_texts(spark, []) == []


@pytest.mark.parametrize(
    ("page", "blocks"),
    [
        ("<P>a &amp;lt; <b>b</b>c\n\t&#233;<br>d<p>e", ["a &lt; bc é d", "e"]),
        (
            '<script>x="</p>"</script><!-- <p>no --><style>p{}</style><title>t</title>a',
            ["a"],
        ),
        ('<p title="a > b">1 < 2 <img alt=x src=y>ok', ["1 < 2 ok"]),
        (
            "<p>a<span hidden>x</span>b<div style='display: none'><p>x</div>c",
            ["ab", "c"],
        ),
        (
            "<table><tr><td>a<td>b<tr><td>c</table></div>d<a href='",
            ["a", "b", "c", "d"],
        ),
    ],
)
def test_malformed_html_yields_browser_visible_text(page, blocks):
    assert [block.text for block in Outline(page).blocks] == blocks


def test_extracts_exact_article_text_from_sample_pages(spark, sample_dir):
    def extract_article_text(page):
        blocks = re.search("<article>(.*)</article>", page, re.DOTALL)[1].split("<p>")
        texts = (
            " ".join(html.unescape(re.sub("<[^>]*>", "", b)).split()) for b in blocks
        )
        return "\n".join(filter(None, texts))

    pages = collect_sorted(spark.read.parquet(f"{sample_dir}/pages.parquet"), "page_id")
    actual = collect_sorted(plans.page_texts(spark, sample_dir), "page_id")
    assert [row.text for row in actual] == [
        extract_article_text(page.html) for page in pages
    ]
    assert all(row.n_chars == len(row.text) for row in actual)
