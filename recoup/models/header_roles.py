"""Infer which columns of a sheet hold the date, amount, name and handle.

Each column has two kinds of tokens: header character bigrams and cell value patterns. Token-role
frequencies are learned from layouts where the fixed rules match every required column. Each layout
is then scored using only the *other* layouts (leave-one-out), so incorrect rule-based labels cannot
leak into its own score.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat,
    count,
    explode,
    explode_outer,
    floor,
    get,
    greatest,
    inline,
    length,
    lit,
    log2,
    negative,
    octet_length,
    posexplode,
    product,
    sequence,
    size,
    sqrt,
    struct,
    substring,
    transform,
    when,
    year,
)

from recoup.functions.cells import cell_date, cell_text
from recoup.functions.columns import (
    first_matching_tag,
    deterministic_sum,
    matching_tags,
)
from recoup.operators.frames import union_by_name
from recoup.operators.joins import skew_join
from recoup.settings import PORTFOLIO_START
from recoup.sources.feeds import ALL_FEEDS, DISPATCH, NOVEL
from recoup.workspace import stage

ROLES = ("date", "amount", "name", "handle")

_LAYOUT_KEY = ["source", "headers"]
_COLUMN_KEY = [*_LAYOUT_KEY, "col_no", "header"]
_UNKNOWN_SOURCE = "unread"
_MIN_CONFIDENCE = 0.4
# The rules are usually right, so another column must outscore their match by this factor.
_RULE_ADVANTAGE = 1.5
# Smoothing prior and its weight. Tokens unseen in other layouts get this evidence for every role.
_PRIOR, _PRIOR_WEIGHT = 0.3, 0.2


def count_cell_patterns(topup_rows: DataFrame, workbook_rows: DataFrame) -> DataFrame:
    """Count cells by layout, column and value pattern. This is the only scan of the cell data."""
    topup_sources = {feed.name: feed.owns_row() for feed in (NOVEL, DISPATCH)}
    workbook_sources = {
        feed.name: feed.owns_file() & feed.sheets.selected() for feed in ALL_FEEDS
    }
    rows = union_by_name(
        _tag_source(topup_rows, topup_sources),
        _tag_source(workbook_rows, workbook_sources),
    )
    cells = rows.select(*_LAYOUT_KEY, posexplode("cells").alias("col_no", "cell"))
    return (
        cells.filter(cell_text("cell").isNotNull())
        .groupBy(*_LAYOUT_KEY, "col_no", _cell_pattern(col("cell")).alias("token"))
        .agg(count("*").alias("cells"))
    )


def _tag_source(df: DataFrame, source_predicates: Mapping[str, Column]) -> DataFrame:
    tagged = df.withColumn("source", explode_outer(matching_tags(source_predicates)))
    return tagged.select(
        coalesce("source", lit(_UNKNOWN_SOURCE)).alias("source"), "headers", "cells"
    )


def _cell_pattern(cell: Column) -> Column:
    kind, value = cell["kind"], cell["value"]
    year_offset = year(cell_date(cell)) - PORTFOLIO_START.year
    length_bucket = floor(log2(length(value) + 1)).cast("string")
    return (
        when((kind == "datetime") | year_offset.between(-2, 10), "day")
        .when((kind == "number") & value.contains("."), "fraction")
        .when(kind == "number", concat(lit("whole "), length_bucket))
        .when(length(value) == octet_length(value), concat(lit("code "), length_bucket))
        .otherwise(concat(lit("words "), length_bucket))
    )


def suggest_roles(pattern_counts: DataFrame) -> DataFrame:
    """Compare the rule-based header with the model's suggestion for each layout and role.

    ``verdict`` is ``confirmed`` if they agree, ``misread`` if they differ, ``missed`` if only the
    suggestion exists, ``doubtful`` if only the rule's header does, and ``absent`` if neither does.
    A suggestion for a sheet that no job reads is ``proposed``.
    """
    tokens = _extract_tokens(stage(pattern_counts, "cell-shapes")).select(
        "*", inline(_rule_based_headers())
    )
    mean_evidence = deterministic_sum(col("say") * col("evidence")) / deterministic_sum(
        "say"
    )
    column_scores = (
        _with_token_role_stats(tokens)
        .groupBy(*_COLUMN_KEY, "role", "rule_header", "aspect")
        .agg(mean_evidence.alias("evidence"))
        .groupBy(*_COLUMN_KEY, "role", "rule_header")
        .agg(sqrt(product("evidence")).alias("confidence"))
    )
    rule_header = col("rule_header")
    suggested_header = col("suggested_header")
    score = col("confidence") * when(
        col("header") == rule_header, _RULE_ADVANTAGE
    ).otherwise(1.0)
    best = F.max(
        struct(score.alias("merit"), negative("col_no"), "header", "confidence")
    )
    verdict = first_matching_tag(
        {
            "confirmed": suggested_header == rule_header,
            "misread": suggested_header != rule_header,
            "proposed": suggested_header.isNotNull()
            & (col("source") == _UNKNOWN_SOURCE),
            "missed": suggested_header.isNotNull(),
            "doubtful": rule_header.isNotNull(),
        },
        otherwise="absent",
    )
    meets_threshold = best["merit"] >= _MIN_CONFIDENCE
    return (
        column_scores.groupBy(*_LAYOUT_KEY, "role", "rule_header")
        .agg(
            when(meets_threshold, best["header"]).alias("suggested_header"),
            when(meets_threshold, best["confidence"]).alias("confidence"),
        )
        .withColumn("verdict", verdict)
    )


def _extract_tokens(pattern_counts: DataFrame) -> DataFrame:
    """Extract weighted tokens for each non-empty column. Weights sum to 1 per ``aspect``."""
    with_headers = pattern_counts.withColumn("header", get("headers", "col_no")).dropna(
        subset=["header"]
    )
    frequency = col("cells") / F.sum("cells").over(Window.partitionBy(*_COLUMN_KEY))
    cell_tokens = with_headers.select(
        *_COLUMN_KEY, lit("cells").alias("aspect"), "token", frequency.alias("weight")
    )

    starts = sequence(lit(1), greatest(length("header") - 1, lit(1)))
    bigrams = array_distinct(
        transform(starts, lambda start: substring("header", start, 2))
    )
    header_tokens = (
        with_headers.select(*_COLUMN_KEY)
        .distinct()
        .withColumns({"aspect": lit("header"), "weight": 1 / size(bigrams)})
        .withColumn("token", explode(bigrams))
    )
    return union_by_name(cell_tokens, header_tokens)


def _rule_based_headers() -> Column:
    """Return an array of the roles the layout's source needs, each with its rule-based header."""

    def role_struct(role: str, header: Column, is_training: Column) -> Column:
        return struct(
            lit(role).alias("role"),
            header.alias("rule_header"),
            is_training.alias("teaches"),
        )

    role_headers = array(
        *[role_struct(role, lit(None).cast("string"), lit(False)) for role in ROLES]
    )
    for feed in ALL_FEEDS:
        is_complete = size(feed.missing_columns()) == 0
        feed_headers = [
            role_struct(role, feed.header(role), is_complete)
            for role in ROLES
            if role in feed.columns
        ]
        role_headers = when(col("source") == feed.name, array(*feed_headers)).otherwise(
            role_headers
        )
    return role_headers


def _with_token_role_stats(tokens: DataFrame) -> DataFrame:
    """Add ``evidence``, a smoothed estimate of P(role | token) from all other layouts.

    Tokens that are rare in those layouts are less reliable, so they get a lower weight (``say``).
    """
    join_key = ["role", "aspect", "token"]
    token_weight = when(col("teaches"), col("weight")).otherwise(0.0)
    positive_weight = when(col("header") == col("rule_header"), token_weight).otherwise(
        0.0
    )
    global_totals = tokens.groupBy(*join_key).agg(
        deterministic_sum(token_weight).alias("seen"),
        deterministic_sum(positive_weight).alias("held"),
    )
    layout_window = Window.partitionBy(*_LAYOUT_KEY, *join_key)
    other_token_weight = col("seen") - F.sum(token_weight).over(layout_window)
    other_positive_weight = col("held") - F.sum(positive_weight).over(layout_window)
    support = other_token_weight + _PRIOR_WEIGHT
    return skew_join(
        tokens, global_totals, join_key, spread_by=_COLUMN_KEY
    ).withColumns(
        {
            "evidence": (other_positive_weight + _PRIOR * _PRIOR_WEIGHT) / support,
            "say": col("weight") * support / (support + 1),
        }
    )
