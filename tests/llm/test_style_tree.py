"""Test that entropy-based boilerplate removal preserves the full article text."""

import html
import re
from math import log
from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql.functions import asc_nulls_last, col, count, lit, regexp_replace

from recoup.llm.page_blocks import FURNITURE, parse_page
from recoup.llm.queries import page_main_text
from recoup.llm.style_tree import extract_main_text, style_trees
from recoup.llm.urls import extract_host
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    prose,
    with_conflicting_columns,
)

PAGES_SCHEMA = "page_id long, url string, html string"


def extract_content_blocks(markup: str) -> list[str]:
    nodes, blocks = parse_page("host", markup)
    boilerplate_nodes = {node for node, *_, role in nodes if role == FURNITURE}
    return [text for node, text, _ in blocks if node not in boilerplate_nodes]


@pytest.mark.parametrize(
    ("markup", "blocks"),
    [
        ("<p>a &amp;\n <b>b</b>c&#233;<br>d<p>e<hr>f", ["a & bcé d", "e", "f"]),
        ("<title>t</title><script>'</p>'</script><style>p{}</style>a<!-- b -->", ["a"]),
        ("<ul><li>a<li>b</ul><table><tr><td>c<td>d<tr><td>e</table>f", [*"abcdef"]),
        (
            "</div><p>a</span><p hidden>b<p style='display: none'>c<p>d <span class=ad>e",
            ["a", "d"],
        ),
        (
            "<header>a</header><nav>b</nav><div>c</div><form>d</form><p id=comment-7>e",
            ["c"],
        ),
        (
            "a<article><header><h1>b</h1></header><p>c</p><aside>d</aside></article>",
            ["b", "c"],
        ),
        (
            "<form><div class='page sidebar'><h1>a</h1><p>b</div><button>c</button>",
            ["a", "b"],
        ),
        (
            "<div class='has-sidebar'>a</div><div class=comments><article>b</article></div>",
            ["a"],
        ),
        (
            "<div>the long story</div><article>teaser</article>",
            ["the long story", "teaser"],
        ),
        ("<div>" * 20_000 + "deep" + "</i>" * 20_000, ["deep"]),
        ("<![bogus]><p a=>1 < 2 <", ["1 < 2 <"]),
        ("<P title='>' hidden=x><svg/>a</P>b<!-->c" + "<a " * 100_000, ["bc"]),
        (
            "&#" + "0" * 5000 + "65; &#" + "9" * 5000 + ";" + "<!--" * 100_000,
            ["A \ufffd"],
        ),
    ],
    ids=range(13),
)
def test_extracts_content_blocks_from_single_page(markup, blocks):
    assert extract_content_blocks(markup) == blocks


def test_importance_is_measured_by_entropy(spark):
    bodies = ["<p>a", "<p>b<p>c", "<p>d", "<p>d"]
    rows = [
        (n, "x://site/", f"<div>same</div><div>{text}</div>")
        for n, text in enumerate(bodies)
    ]
    template, article = (
        style_trees(spark.createDataFrame(rows, PAGES_SCHEMA))
        .sort("importance")
        .collect()
    )
    presentation = -(3 / 4 * log(3 / 4, 4) + 1 / 4 * log(1 / 4, 4))
    content = (4 ** (1 - (0 + 0 + 0 + log(2, 4)) / 4) - 1) / 3
    assert template[1:] == (4, len("same"), 0, 0, 0)
    importance = content + (1 - content) * presentation * (1 - 0.9**2)
    assert article[1:] == pytest.approx((4, 5 / 4, presentation, content, importance))


def test_removes_boilerplate_without_markup_hints(spark_at_scale):
    """The same DOM position holds the article on one host and a cookie notice on the other."""
    rng, rows, expected = Random(11), [], {}
    for page_id in range(24):
        article = [prose(rng, 12) for _ in range(rng.randint(1, 4))] + ["A refrain."]
        links = "".join(f"<a href=/>{prose(rng, 3)}</a> " for _ in range(4))
        parts = ["".join(f"<p>{block}" for block in article), "We use cookies.", links]
        parts[:2] = parts[:2] if page_id % 2 else parts[1::-1]
        body = "".join(
            f"<div>{part}</div>" for part in (*parts, f"Offer {page_id % 4}")
        )
        rows.append((page_id, f"http://site{page_id % 2}.org/{page_id}", body))
        expected[page_id] = "\n\n".join(article)
    extracted_df = extract_main_text(spark_at_scale.createDataFrame(rows, PAGES_SCHEMA))
    assert dict(extracted_df.select("page_id", "text").collect()) == expected


def test_removes_boilerplate_inside_article(spark):
    pages = [
        f"<article><h1>Title</h1><div>Read on!</div><p>Story {n}</article>"
        for n in range(3)
    ]
    rows = [(page_id, "x://site/", page) for page_id, page in enumerate(pages)]
    actual = (
        extract_main_text(spark.createDataFrame(rows, PAGES_SCHEMA))
        .sort("page_id")
        .collect()
    )
    assert [row.text for row in actual] == [f"Title\n\nStory {n}" for n in range(3)]


def test_prunes_unmarked_comment_branch(spark_at_scale):
    """Branches are weighted per host, so comments are removed even when longer than the article."""
    rng, rows, expected = Random(5), [], {}
    for page_id in range(8):
        title = prose(rng, 5)
        article = prose(rng, 300 if page_id else 10)
        comments = "".join(f"<div class=x><p>{prose(rng, 20)}</div>" for _ in range(3))
        body = f"<div class=y><h1>{title}</h1><p>{article}</div><div class=z>{comments}</div>"
        rows.append(
            (page_id, "x://site/", f"<div><div>{prose(rng, 9)}</div>{body}</div>")
        )
        expected[page_id] = f"{title}\n\n{article}"
    extracted_df = extract_main_text(spark_at_scale.createDataFrame(rows, PAGES_SCHEMA))
    assert dict(extracted_df.select("page_id", "text").collect()) == expected


def test_preserves_article_text_outside_headline_branch(spark):
    long_text = prose(Random(6), 200)
    pages = [
        f"<div class=top><h1>a</h1><p>b</div><div class=rest><p>{long_text}</div>",
        f"<section><h1>a</h1><p>{long_text}</section><section><p>b</section>",
        f"<article><div><h1>a</h1><p>{long_text}</div><div class=rest><p>b</div></article>",
        f"<div><h1>a</h1><p>{long_text}</div><div><h1>b</h1></div>",
        f"<h1>a</h1><div><h1>b</h1><p>{long_text}</div>",
        f"<div><h1>{long_text}</h1></div><div><p>a<p>b</div>",
    ]
    rows = [
        (page_id, f"x://site{page_id}/", page) for page_id, page in enumerate(pages)
    ]
    actual = (
        extract_main_text(spark.createDataFrame(rows, PAGES_SCHEMA))
        .sort("page_id")
        .collect()
    )
    assert [set(row.text.split("\n\n")) for row in actual] == [
        {"a", "b", long_text}
    ] * len(pages)


def test_preserves_text_of_duplicates_single_pages_and_edge_case_rows(spark):
    long_page_blocks = [prose(Random(seed), 30) for seed in range(5000)]
    rows = [
        *[(1, "x://copies/", "<div>copied 😀</div>")] * 3,
        (2, "x://single/", "<div>a</div><div>b</div>"),
        (3, "x://long/", "".join(f"<div>{block}</div>" for block in long_page_blocks)),
        (4, "x://single/", None),
        (5, None, ""),
        (None, "no host", "bare"),
    ]
    pages_df = with_conflicting_columns(
        spark.createDataFrame(rows, PAGES_SCHEMA)
    ).withColumn("Text", lit(0))
    actual = extract_main_text(pages_df).sort(asc_nulls_last("page_id")).collect()
    expected = [
        *["copied 😀"] * 3,
        "a\n\nb",
        "\n\n".join(long_page_blocks),
        "",
        "",
        "bare",
    ]
    assert [(row.text, row.n_chars) for row in actual] == [
        (text, len(text)) for text in expected
    ]
    assert_conflicting_columns_preserved(actual)


def extract_article_text(markup: str) -> str:
    parts = re.split(
        "<[^>]*>", re.search("<article>(.*)</article>", markup, re.DOTALL)[1]
    )
    return "\n\n".join(
        filter(None, (" ".join(html.unescape(part).split()) for part in parts))
    )


def test_extracts_articles_from_provided_pages(spark, given_dir):
    pages_df = spark.read.parquet(f"{given_dir}/pages.parquet")
    rows = page_main_text(spark, given_dir).join(pages_df, "page_id").collect()
    assert len(rows) == pages_df.count() and all(
        row.text == extract_article_text(row.html) for row in rows
    )


def strip_markup_hints(pages_df):
    stripped_html = regexp_replace(
        "html", "<(/?)(nav|article|footer|div)[^>]*>", "<$1div>"
    )
    return pages_df.withColumns({"original": col("html"), "html": stripped_html})


def test_entropy_alone_extracts_articles_on_large_hosts(spark, larger_dir):
    """Ads and footers rotate through pools of 60, so each must repeat on a host to be detected."""
    stripped_df = strip_markup_hints(spark.read.parquet(f"{larger_dir}/pages.parquet"))
    stripped_df = stripped_df.withColumn(
        "pages", count("*").over(Window.partitionBy(extract_host("url")))
    )
    rows = (
        extract_main_text(stripped_df, branch_share=1)
        .filter("pages >= 2 * 60")
        .collect()
    )
    assert len(rows) > 300 and all(
        row.text == extract_article_text(row.original) for row in rows
    )


def test_branch_weighting_extracts_articles_on_all_hosts(spark, larger_dir):
    stripped_df = strip_markup_hints(spark.read.parquet(f"{larger_dir}/pages.parquet"))
    rows = extract_main_text(stripped_df).collect()
    assert (
        sum(row.text == extract_article_text(row.original) for row in rows)
        == stripped_df.count()
    )


def test_empty_input_returns_no_rows(spark):
    assert extract_main_text(spark.createDataFrame([], PAGES_SCHEMA)).collect() == []
