"""URL filtering with allow and block rules.

A URL's canonical form is a dot, its lowercased host and its path, such as ``.example.com/en/``.
Site rules and glob rules are both compiled to patterns over that form, and one automaton matches
all of them in a single pass over each URL. No shuffle is required.
"""

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import concat, lit, regexp_extract, translate

from recoup.llm.carrying import restore_columns, stash_columns
from recoup.llm.texts import text_or_empty, map_text_slices
from recoup.llm.wildcards import GlobSet, escape

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH = r"://([^/?#]*+)([^?#]*+)"
_TO_LOWER = str.maketrans(ascii_uppercase, ascii_lowercase)


class SiteRule(NamedTuple):
    """A rule that allows or blocks paths starting with ``path`` on a host and its subdomains."""

    verdict: str
    host: str
    path: str = "/"


class GlobRule(NamedTuple):
    """A rule that allows or blocks canonical URLs matching a ``wildcards.GlobSet`` pattern."""

    verdict: str
    pattern: str


# Gambling, adult, pill, spam and tracking hosts, and paths that contain no prose.
DEFAULT_BLOCKLIST = tuple(
    GlobRule(BLOCK, pattern)
    for pattern in (
        "*casino**",
        "*.bets.**",
        "*-bets.**",
        "*.adult.**",
        "*.adult-**",
        "*porn**",
        "*-pills.**",
        "*.spam-**",
        "*.ads.**",
        "*.ads-**",
        "**/wp-admin/**",
        "**/cgi-bin/**",
        "**/login",
        "**/cart",
        "*/**.exe",
        "*/**.zip",
        "*/**.mp?",
    )
)


def extract_host(url: Column | str) -> Column:
    """Extract the host, from the first ``://`` up to ``/``, ``?`` or ``#``, and lowercase A-Z."""
    host = regexp_extract(text_or_empty(url), _HOST_AND_PATH, 1)
    return translate(host, ascii_uppercase, ascii_lowercase)


def extract_path(url: Column | str) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``."""
    return regexp_extract(text_or_empty(url), _HOST_AND_PATH, 2)


def apply_url_rules(
    pages: DataFrame,
    site_rules: Sequence[SiteRule] = (),
    glob_rules: Sequence[GlobRule] = DEFAULT_BLOCKLIST,
    default: str = ALLOW,
) -> DataFrame:
    """Add ``host``, ``path``, the matched site ``rule`` or ``glob``, and the ``verdict``.

    The longest matching site rule takes precedence, with ties broken by list order. If none
    matches, the first matching glob rule applies, falling back to ``default``. A null ``url``, or
    one without ``://``, has an empty host and path. No rows are dropped, and existing columns with
    any of the five output names are overwritten.
    """
    if any(not rule.path.startswith("/") for rule in site_rules):
        raise ValueError("the path of a site rule must start with /")
    if {default, *(rule.verdict for rule in (*site_rules, *glob_rules))} - {
        ALLOW,
        BLOCK,
    }:
        raise ValueError(f"a verdict must be {ALLOW} or {BLOCK}")

    sorted_site_rules = sorted(site_rules, key=lambda rule: -len(rule.host + rule.path))
    patterns = [
        f"*.{escape(rule.host.translate(_TO_LOWER) + rule.path)}**"
        for rule in sorted_site_rules
    ]
    automaton = GlobSet([*patterns, *(rule.pattern for rule in glob_rules)])
    outcomes = [
        *((rule.host + rule.path, None, rule.verdict) for rule in sorted_site_rules),
        *((None, rule.pattern, rule.verdict) for rule in glob_rules),
        (None, None, default),
    ]

    def match_rules(urls: list[str]) -> list[tuple]:
        return [outcomes[index] for index in automaton.first_matches(urls).tolist()]

    canonical_url = concat(lit("."), "host", "path")
    classified = stash_columns(
        pages, host=extract_host("url"), path=extract_path("url")
    ).withColumn(
        "outcome",
        map_text_slices(
            match_rules, "rule string, glob string, verdict string", canonical_url
        ),
    )
    outcome_cols = {name: f"outcome.{name}" for name in ("rule", "glob", "verdict")}
    return restore_columns(classified, pages, host="host", path="path", **outcome_cols)
