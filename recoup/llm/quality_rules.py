"""Rule-based quality filtering, with cutoffs calibrated to bound the false rejection rate.

Each rule limits one ratio in a text, such as symbols per word. The cutoffs are calibrated per
stratum, such as language, from labelled documents using Learn-then-Test (Angelopoulos et al.,
2021). The candidates are a fixed grid of multipliers of the nominal limits, so they do not depend
on the labels. From the loosest to the strictest, an exact binomial test checks each candidate's
false rejection rate, stopping at the first that cannot be certified. Fixed-sequence testing needs
no correction within a stratum; the Bonferroni correction is applied across strata.
"""

from collections import Counter
from collections.abc import Mapping
from dataclasses import dataclass, field
from math import lgamma, log, log1p

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, lit, size, struct, try_divide

from recoup.functions.columns import matching_tags
from recoup.llm.carrying import restore_columns, stash_columns
from recoup.llm.texts import map_texts
from recoup.operators.joins import skew_join
from recoup.workspace import stage

SYMBOLS = b"#*$%&|<>"
COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_EXTRA_COUNT_COLUMNS = ("n_lines", "n_upper_words")

# The (numerator, denominator) columns of each rule's ratio.
RULE_RATIOS = {
    "symbols": ("n_symbols", "n_words"),
    "duplicate_lines": ("n_dup_lines", "n_lines"),
    "repeated_words": ("n_repeat_words", "n_words"),
    "upper_case": ("n_upper_words", "n_words"),
    "long_words": ("word_chars", "n_words"),
}
NOMINAL_LIMITS = {
    "symbols": 0.1,
    "duplicate_lines": 0.3,
    "repeated_words": 0.3,
    "upper_case": 0.2,
    "long_words": 12.0,
}
# Candidate multipliers of the nominal limits, from 0.25x to 16x.
CUTOFF_MULTIPLIERS = tuple(2 ** (step / 4) for step in range(-8, 17))

_CUTOFF_SCHEMA = (
    "stratum string, multiple double, n_good long, n_bad long, good_rejected long, "
    "bad_rejected long, risk_bound double"
)


@dataclass(frozen=True)
class QualityRules:
    """Configuration for the quality rules and their false rejection guarantee.

    Attributes:
        min_words, max_repeat_percent: The fixed base rules. They are not calibrated, and the
            guarantee only covers documents that pass them.
        limits: The nominal limit of each enabled rule in ``RULE_RATIOS``.
        stratum: The column to stratify by; the guarantee holds per value. Null is treated as "".
        max_false_rejection: The maximum fraction of good documents rejected in each stratum.
        confidence: The probability that the guarantee holds in all strata simultaneously.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    limits: Mapping[str, float] = field(default_factory=NOMINAL_LIMITS.copy)
    stratum: str = "lang"
    max_false_rejection: float = 0.05
    confidence: float = 0.95

    def __post_init__(self):
        if not self.limits or self.limits.keys() - RULE_RATIOS.keys():
            raise ValueError(
                f"limits must name some of {list(RULE_RATIOS)}, got {list(self.limits)}"
            )
        if not (0 < self.max_false_rejection < 1 and 0 < self.confidence < 1):
            raise ValueError(
                "the false rejection share and the confidence lie between 0 and 1"
            )


def with_counts(docs: DataFrame) -> DataFrame:
    """Add the counts the rules use, computed over the full ``text``. Null text counts as empty.

    Words are split on ASCII whitespace. ``n_lines`` counts non-blank lines and ``n_dup_lines``
    those that duplicate an earlier one. ``n_repeat_words`` counts the words in trigrams that occur
    more than once. Existing columns with the same names are overwritten.
    """
    count_cols = (*COUNT_COLUMNS, *_EXTRA_COUNT_COLUMNS)
    counts = map_texts(
        _compute_text_counts, ", ".join(f"{name} long" for name in count_cols), "text"
    )
    counts_df = stash_columns(docs, counts=counts)
    return restore_columns(
        counts_df, docs, **{name: f"counts.{name}" for name in count_cols}
    )


def calibrate_cutoffs(
    counts_df: DataFrame, labels: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return each labelled stratum's limit multiplier (``multiple``) and calibration statistics.

    Selects the certified multiplier with the fewest misclassifications, preferring the loosest on
    a tie. ``risk_bound`` is the exact upper confidence bound on its false rejection rate. Both are
    null when there are too few labels to certify any multiplier.

    ``labels`` has ``doc_id`` and ``quality``, 1 for good. Null labels are ignored, and a document
    with conflicting labels is bad. Rows are deduplicated by ``doc_id``, keeping the worst.
    """
    severity = greatest(lit(0.0), *_severities(rules).values())
    eligible_df = counts_df.filter(~_base_failed(rules) & col("doc_id").isNotNull())
    severity_df = eligible_df.groupBy("doc_id", _stratum(rules).alias("stratum")).agg(
        F.max(severity).alias("severity")
    )
    doc_labels = (
        labels.groupBy("doc_id").agg((F.min("quality") == 1).alias("good")).dropna()
    )
    n_failed_cutoffs = size(
        F.filter(lit(list(CUTOFF_MULTIPLIERS)), lambda m: col("severity") > m)
    )
    histogram = (
        severity_df.join(doc_labels, "doc_id")
        .groupBy("stratum", "good", n_failed_cutoffs.alias("failed_rungs"))
        .count()
    )
    histogram = stage(histogram.hint("rebalance"), "rule-histogram")
    alpha = (1 - rules.confidence) / max(
        histogram.select("stratum").distinct().count(), 1
    )

    def calibrate_stratum(group: pa.Table) -> pa.Table:
        return _select_cutoff(group, rules.max_false_rejection, alpha)

    return stage(
        histogram.groupBy("stratum").applyInArrow(calibrate_stratum, _CUTOFF_SCHEMA),
        "rule-cutoffs",
    )


def apply_quality_rules(
    counts_df: DataFrame, cutoffs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add ``base_failed``, the calibrated ``failed_rules`` and the ``kept`` flag to every row.

    A ratio equal to its cutoff passes. In a stratum without a certified cutoff only the base
    rules apply, since any other rejection would void the guarantee. Existing columns with these
    three names are overwritten.
    """
    severities = [value.alias(rule) for rule, value in _severities(rules).items()]
    df = stash_columns(
        counts_df,
        doc_id="doc_id",
        stratum=_stratum(rules),
        base_failed=_base_failed(rules),
        severity=struct(*severities),
    )
    multipliers = cutoffs.select("stratum", "multiple")
    df = skew_join(df, multipliers, ["stratum"], "left", spread_by=["doc_id"])
    failed_rules = matching_tags(
        {r: col("severity")[r] > col("multiple") for r in rules.limits}
    )
    is_kept = ~col("base_failed") & (size(failed_rules) == 0)
    return restore_columns(
        df,
        counts_df,
        base_failed="base_failed",
        failed_rules=failed_rules,
        kept=is_kept,
    )


def binomial_upper_bound(failures: int, trials: int, alpha: float) -> float:
    """Return the Clopper-Pearson upper bound on the failure rate at confidence ``1 - alpha``."""
    if failures >= trials:
        return 1.0
    counts = np.arange(failures + 1)
    log_coeffs = np.array(
        [lgamma(trials + 1) - lgamma(k + 1) - lgamma(trials - k + 1) for k in counts]
    )
    low, high = 0.0, 1.0
    while high - low > 1e-12:
        rate = (low + high) / 2
        log_cdf = np.logaddexp.reduce(
            log_coeffs + counts * log(rate) + (trials - counts) * log1p(-rate)
        )
        low, high = (rate, high) if log_cdf > log(alpha) else (low, rate)
    return high


def _compute_text_counts(text: str) -> tuple[int, ...]:
    data = text.encode()
    words = data.split()
    lines = [line for line in data.split(b"\n") if line.strip()]
    n_whitespace = len(data) - sum(map(len, words))
    return (
        len(words),
        len(text) - n_whitespace,
        len(data) - len(data.translate(None, SYMBOLS)),
        len(lines) - len(set(lines)),
        _count_repeated_words(words),
        len(lines),
        sum(map(bytes.isupper, words)),
    )


def _count_repeated_words(words: list[bytes]) -> int:
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    if len(trigram_counts) == len(trigrams):
        return 0
    is_repeated = (
        np.fromiter(map(trigram_counts.__getitem__, trigrams), np.int64, len(trigrams))
        > 1
    )
    return int(np.count_nonzero(np.convolve(is_repeated, [1, 1, 1])))


def _base_failed(rules: QualityRules) -> Column:
    n_words = col("n_words")
    n_repeated = col("n_repeat_words")
    return (n_words < rules.min_words) | (
        100 * n_repeated > rules.max_repeat_percent * n_words
    )


def _severities(rules: QualityRules) -> dict[str, Column]:
    """Return each rule's ratio divided by its nominal limit."""
    return {
        rule: coalesce(try_divide(*RULE_RATIOS[rule]), lit(0.0)) / limit
        for rule, limit in rules.limits.items()
    }


def _stratum(rules: QualityRules) -> Column:
    return coalesce(col(rules.stratum).cast("string"), lit(""))


def _select_cutoff(
    histogram: pa.Table, max_false_rejection: float, alpha: float
) -> pa.Table:
    """Select one stratum's cutoff from its document counts by label and cutoffs failed."""
    counts = np.zeros((2, len(CUTOFF_MULTIPLIERS) + 1), np.int64)
    for row in histogram.to_pylist():
        counts[int(row["good"]), row["failed_rungs"]] = row["count"]
    n_bad, n_good = counts.sum(axis=1).tolist()
    bad_rejected, good_rejected = (
        counts.sum(axis=1)[:, None] - counts.cumsum(axis=1)
    ).tolist()

    certified: dict[int, float] = {}
    for idx in reversed(range(len(CUTOFF_MULTIPLIERS))):
        bound = binomial_upper_bound(good_rejected[idx], n_good, alpha)
        if bound > max_false_rejection:
            break
        certified[idx] = bound
    best_idx = min(
        certified,
        key=lambda i: good_rejected[i] - bad_rejected[i],
        default=len(CUTOFF_MULTIPLIERS),
    )
    return pa.table(
        {
            "stratum": histogram["stratum"][:1],
            "multiple": pa.array(
                [CUTOFF_MULTIPLIERS[best_idx] if certified else None], pa.float64()
            ),
            "n_good": [n_good],
            "n_bad": [n_bad],
            "good_rejected": [good_rejected[best_idx]],
            "bad_rejected": [bad_rejected[best_idx]],
            "risk_bound": pa.array([certified.get(best_idx)], pa.float64()),
        }
    )
