"""Test the glob automaton against equivalent regexes, and longest-match precedence of URL rules."""

import re

import duckdb
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from recoup.definitions import build_sql_definition
from recoup.llm.queries import SITE_RULES, url_verdicts
from recoup.llm.urls import GlobRule, SiteRule, apply_url_rules
from recoup.llm.wildcards import GlobSet, escape
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    with_conflicting_columns,
)
from tests.support.compare import assert_same_rows

GLOB_TO_REGEX = {"**": ".*", "*": "[^/]*", "?": "[^/]"}


def matches_glob(pattern: str, text: str) -> bool:
    tokens = re.findall(r"\*\*|.", pattern)
    return bool(
        re.fullmatch(
            "".join(GLOB_TO_REGEX.get(token, re.escape(token)) for token in tokens),
            text,
        )
    )


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.text("ab😀/*?", max_size=7), max_size=60),
    st.lists(st.text("abc😀/*", max_size=8), max_size=20),
)
def test_finds_first_matching_pattern(patterns, texts):
    expected = [
        next((n for n, p in enumerate(patterns) if matches_glob(p, t)), -1)
        for t in texts
    ]
    assert GlobSet(patterns).first_matches(texts).tolist() == expected


def test_patterns_span_machine_words_and_support_escaping():
    patterns = [f"*.site{i}.org/**" for i in range(2000)]
    automaton = GlobSet([*patterns, "ab" * 100 + "*z", escape("a*?\\")])
    texts = [".www.site1999.org/x/y", ".site7.org", "ab" * 100 + "qz", "ab" * 99 + "z"]
    assert automaton.first_matches(texts).tolist() == [1999, -1, 2000, -1]
    assert automaton.first_matches(["a*?\\", "abc\\"]).tolist() == [2001, -1]


LONG_PATH = "/d" * 20_000 + "/f.zip"
CASES = {
    "x://WWW.Example.com/en/A?q=/x": (
        "www.example.com",
        "/en/A",
        "www.example.com/en/",
        "allow",
    ),
    "http://a.www.example.com/en/": (
        "a.www.example.com",
        "/en/",
        "www.example.com/en/",
        "allow",
    ),
    "http://m.example.com/en/1#top": (
        "m.example.com",
        "/en/1",
        "example.com/en/",
        "block",
    ),
    "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
    "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
    "http://casino.com/": ("casino.com", "/", "com/", "allow"),
    "http://example.com?x/en/": ("example.com", "", None, "allow"),
    "x://net/fr/://b/": ("net", "/fr/://b/", "net/fr/", "block"),
    "http://É.net:80/es/\n": ("É.net:80", "/es/\n", None, "allow"),
    "http://a.org/b.net/es/": ("a.org", "/b.net/es/", None, "allow"),
    "http://m.casino-win.org/en/": ("m.casino-win.org", "/en/", None, "block"),
    "http://a.org/casino": ("a.org", "/casino", None, "allow"),
    f"http://a.org{LONG_PATH}": ("a.org", LONG_PATH, None, "block"),
    "example.com/en/": ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
}


def test_hosts_paths_and_verdicts_for_edge_case_urls(spark):
    pages_df = spark.createDataFrame(
        [(url, "old") for url in CASES] * 2, "url string, Host string"
    )
    rows = apply_url_rules(with_conflicting_columns(pages_df), SITE_RULES).collect()
    assert [(row.host, row.path, row.rule, row.verdict) for row in rows] == [
        *CASES.values()
    ] * 2
    assert_conflicting_columns_preserved(rows)


def test_rule_order_breaks_ties_and_default_verdict_is_configurable(spark):
    pages_df = spark.createDataFrame(
        [("x://a.b/",), ("x://c/d",), ("x://e/",)], "url string"
    )
    site_rules = [SiteRule("allow", "A.b"), SiteRule("block", "a.b")]
    glob_rules = [GlobRule("allow", "**d"), GlobRule("block", ".c**")]
    verdicts_df = apply_url_rules(pages_df, site_rules, glob_rules, default="block")
    expected = [("A.b/", None, "allow"), (None, "**d", "allow"), (None, None, "block")]
    assert verdicts_df.select("rule", "glob", "verdict").collect() == expected
    assert apply_url_rules(pages_df.limit(0), site_rules).collect() == []
    with pytest.raises(ValueError, match="verdict"):
        apply_url_rules(pages_df, [SiteRule("deny", "a")])


def test_url_verdicts_matches_sql_definition(spark, given_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{given_dir}/pages.parquet").create_view("pages")
        expected = connection.sql(build_sql_definition("url_verdicts")).fetchall()
    assert_same_rows(map(tuple, url_verdicts(spark, given_dir).collect()), expected)
