"""Corpus sampling that meets target token shares by source, language and topic simultaneously.

Token counts are aggregated into cells, one per combination of the three. Iterative proportional
fitting, or raking (Deming and Stephan, 1940), then fits one factor per source, language and topic
until all margins meet their targets. A cell's keep probability is the product of its factors,
capped at 1 because documents are never upsampled.

The number of sources is unbounded. Each source is one row holding its cells, so its factor can be
fitted within that row's partition; only the small grid of the other dimensions needs to pass
through the driver.
"""

from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from math import prod

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    greatest,
    least,
    lit,
    sort_array,
    struct,
    when,
)
from xxhash import xxh64_intdigest

from recoup.functions.columns import lookup_value
from recoup.llm.carrying import restore_columns, stash_columns
from recoup.llm.texts import limit_arrow_batch_size, map_texts, deterministic_uniform
from recoup.operators.joins import skew_join
from recoup.workspace import stage

MAX_GRID_CELLS = 1 << 16

_LOCAL_CELLS = 200_000
_KEYWORD_BYTES = 6
_FACTOR_RANGE = 1e12


@dataclass(frozen=True)
class Margin:
    """The target shares of one column's levels. Null is treated as the level "".

    Attributes:
        weights: The weight of each level. Unlisted levels are excluded from the sample.
        temperature: Without explicit weights, a level's weight is its token count raised to this
            power. 1 keeps the natural shares, and 0 makes them uniform.
    """

    column: str
    weights: Mapping[str, float] | None = None
    temperature: float = 0.7


@dataclass(frozen=True)
class Mixture:
    """Calibrated sampling probabilities.

    Attributes:
        cells: Rows of (levels, tokens, probability), with the levels in margin order.
        deviation: The largest gap between a level's expected and target token counts, as a fraction
            of the sample. It stays above the tolerance if the targets conflict.
    """

    margins: Sequence[Margin]
    cells: DataFrame
    sweeps: int
    deviation: float
    converged: bool


MARGINS = (Margin("source"), Margin("lang"), Margin("topic"))


def with_topics(docs: DataFrame, topics: int = 8) -> DataFrame:
    """Add heuristic ``n_tokens`` and ``topic`` columns, overwriting them if they exist.

    Tokens are whitespace-separated words. The topic is a stand-in for a topic model: the hash
    bucket of the text's most frequent long word (the first on a tie), or null if there is none.
    """

    def compute_features(text: str) -> tuple[int, int | None]:
        words = text.encode().lower().split()
        keywords = Counter(
            [word for word in words if len(word) >= _KEYWORD_BYTES]
        ).most_common(1)
        return len(words), (
            xxh64_intdigest(keywords[0][0]) % topics if keywords else None
        )

    limit_arrow_batch_size(docs.sparkSession)
    rows = stash_columns(
        docs, about=map_texts(compute_features, "n_tokens long, topic int", "text")
    )
    return restore_columns(rows, docs, n_tokens="about.n_tokens", topic="about.topic")


def rake(
    docs: DataFrame,
    margins: Sequence[Margin] = MARGINS,
    keep_share: float = 0.7,
    tolerance: float = 1e-6,
    max_sweeps: int = 1000,
) -> Mixture:
    """Fit sampling probabilities that keep ``keep_share`` of ``n_tokens`` at the target shares.

    A level with fewer tokens than its target is kept in full, and the shortfall is redistributed to
    the others by weight. Null and negative token counts are treated as 0. The first margin may have
    any number of levels; the others may have at most ``MAX_GRID_CELLS`` combinations in total.
    """
    if not margins or not 0 < keep_share <= 1:
        raise ValueError("need at least one margin and a share above 0 and at most 1")
    tokens = F.sum(greatest("n_tokens", lit(0))).alias("tokens")
    cells = docs.groupBy(_levels(margins).alias("levels")).agg(tokens)
    for margin_index, margin in enumerate(margins):
        if margin.weights is not None:
            included_levels = [
                level for level, weight in margin.weights.items() if weight > 0
            ]
            cells = cells.filter(col("levels")[margin_index].isin(included_levels))
    cells = stage(cells.hint("rebalance"), "mixture-cells")
    n_cells, total_tokens = cells.agg(count("*"), F.sum("tokens")).first()
    budget = keep_share * (total_tokens or 0)

    first, *others = [
        _allocate_quotas(cells, *pair, budget) for pair in enumerate(margins)
    ]
    axes = [
        dict(sorted(quotas.limit(MAX_GRID_CELLS + 1).collect())) for quotas in others
    ]
    if prod(map(len, axes)) > MAX_GRID_CELLS:
        raise ValueError(
            "too many combinations of levels; list the margin with the most first"
        )
    rows = stage(_group_cells_by_first_margin(cells, first, axes), "mixture-rows")
    local_batches = rows.toArrow().to_batches() if n_cells <= _LOCAL_CELLS else None

    quotas = [np.array([*axis.values()], float) for axis in axes]
    factors = np.ones([len(axis) for axis in axes])
    sweeps = 0
    while True:
        kept = (
            _sum_kept_tokens_distributed(rows, factors)
            if local_batches is None
            else _sum_kept_tokens(iter(local_batches), factors)
        )
        residuals = [
            np.abs(_marginal_sum(kept, axis) - quota)
            for axis, quota in enumerate(quotas)
        ]
        deviation = float(np.concatenate([[0.0], *residuals]).max()) / (budget or 1)
        sweeps += 1
        if deviation <= tolerance or sweeps >= max_sweeps:
            break
        factors = _rake_factors(factors, kept, quotas)
    return Mixture(
        margins,
        _calibrate_probabilities(rows, factors),
        sweeps,
        deviation,
        deviation <= tolerance,
    )


def sample(docs: DataFrame, mixture: Mixture, seed: int = 0) -> DataFrame:
    """Add each row's keep ``probability`` and sampled ``kept`` flag, overwriting existing ones.

    For a given seed, the draw depends only on ``doc_id`` and ``text``, so it is deterministic and
    identical for rows that match on both. Rows whose cell is not in the mixture get probability 0.
    """
    draw = deterministic_uniform("mixing", seed, "doc_id", "text")
    rows = stash_columns(docs, levels=_levels(mixture.margins), draw=draw)
    cell_probs = mixture.cells.select("levels", "probability")
    rows = skew_join(rows, cell_probs, ["levels"], "left", spread_by=["draw"])
    probability = coalesce("probability", lit(0.0))
    return restore_columns(
        rows, docs, probability=probability, kept=col("draw") < probability
    )


def _levels(margins: Sequence[Margin]) -> Column:
    return array(*[coalesce(col(m.column).cast("string"), lit("")) for m in margins])


def _allocate_quotas(
    cells: DataFrame, number: int, margin: Margin, budget: float
) -> DataFrame:
    """Split the budget by weight into (level, quota) rows, capped at each level's token count."""
    levels = cells.groupBy(col("levels")[number].alias("level")).agg(
        F.sum("tokens").alias("has")
    )
    if margin.weights:
        weight = lookup_value(
            "level", {level: float(w) for level, w in margin.weights.items()}
        )
    else:
        weight = F.pow("has", margin.temperature)

    # Raising the rate can only cap more levels, so stop once no new level is capped.
    rate, prev_n_capped = 0.0, -1
    while True:
        is_capped = col("has") <= rate * weight
        n_capped, capped_tokens, uncapped_weight = levels.agg(
            count_if(is_capped),
            F.sum(when(is_capped, col("has")).otherwise(0)),
            F.sum(when(~is_capped, weight).cast("decimal(38,18)")).cast("double"),
        ).first()
        if n_capped <= prev_n_capped or not uncapped_weight:
            return levels.select("level", least("has", rate * weight).alias("quota"))
        rate = (budget - capped_tokens) / uncapped_weight
        prev_n_capped = n_capped


def _group_cells_by_first_margin(
    cells: DataFrame, quotas: DataFrame, axes: list[dict]
) -> DataFrame:
    """Return one row per first-margin level, with its quota, cells and their flat grid indices."""
    grid_index = lit(0)
    for margin_index, axis in enumerate(axes, start=1):
        positions = {level: position for position, level in enumerate(axis)} or {"": 0}
        grid_index = grid_index * len(axis) + lookup_value(
            col("levels")[margin_index], positions
        )
    cell = struct(grid_index.alias("place"), "tokens", "levels")
    rows = cells.groupBy(col("levels")[0].alias("level")).agg(
        sort_array(collect_list(cell)).alias("cells")
    )
    return rows.join(quotas, "level").select("quota", "cells").hint("rebalance")


def _fit_rows(
    rows: pa.RecordBatch, factors: np.ndarray
) -> tuple[pa.StructArray, np.ndarray]:
    """Return the flattened cells and the keep probabilities that meet each row's quota."""
    cells = rows["cells"].flatten()
    row_indices = rows["cells"].value_parent_indices().to_numpy()
    tokens = cells.field("tokens").to_numpy()
    quotas = rows["quota"].to_numpy()
    weights = factors.ravel()[cells.field("place").to_numpy()]
    is_capped = np.zeros(len(cells), bool)
    while True:
        shortfall = quotas - np.bincount(row_indices, tokens * is_capped, len(rows))
        uncapped = np.bincount(row_indices, tokens * weights * ~is_capped, len(rows))
        scale = np.divide(
            shortfall, uncapped, out=np.full(len(rows), np.inf), where=uncapped > 0
        )
        probs = np.where(
            is_capped, 1.0, np.clip(scale[row_indices] * weights, 0.0, 1.0)
        )
        if np.array_equal(probs == 1, is_capped):
            return cells, probs
        is_capped = probs == 1


def _sum_kept_tokens(
    batches: Iterator[pa.RecordBatch], factors: np.ndarray
) -> np.ndarray:
    """Sum the expected kept tokens per grid cell after fitting the first margin."""
    kept = np.zeros(factors.size)
    for batch in batches:
        cells, probs = _fit_rows(batch, factors)
        tokens = cells.field("tokens").to_numpy() * probs
        kept += np.bincount(cells.field("place").to_numpy(), tokens, factors.size)
    return kept.reshape(factors.shape)


def _sum_kept_tokens_distributed(rows: DataFrame, factors: np.ndarray) -> np.ndarray:
    """Run ``_sum_kept_tokens`` as a Spark job."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = _sum_kept_tokens(batches, factors).ravel()
        yield pa.record_batch({"place": np.arange(len(kept)), "kept": kept})

    totals = (
        rows.mapInArrow(sum_partition, "place long, kept double")
        .groupBy("place")
        .sum("kept")
    )
    return totals.toArrow().sort_by("place").column(1).to_numpy().reshape(factors.shape)


def _marginal_sum(grid: np.ndarray, axis: int) -> np.ndarray:
    return grid.sum(axis=tuple(dim for dim in range(grid.ndim) if dim != axis))


def _rake_factors(
    factors: np.ndarray, kept: np.ndarray, quotas: list[np.ndarray]
) -> np.ndarray:
    """Run one raking sweep, scaling each margin of the grid to its quotas in turn."""
    for axis, quota in enumerate(quotas):
        marginal = _marginal_sum(kept, axis)
        ratio = np.divide(
            quota, marginal, out=np.ones(len(marginal)), where=marginal > 0
        )
        ratio = ratio.reshape([-1 if dim == axis else 1 for dim in range(kept.ndim)])
        factors, kept = factors * ratio, kept * ratio
    # Clip the factors, which would otherwise diverge when targets conflict.
    return np.clip(factors, 1 / _FACTOR_RANGE, _FACTOR_RANGE)


def _calibrate_probabilities(rows: DataFrame, factors: np.ndarray) -> DataFrame:
    def calibrate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells, probs = _fit_rows(batch, factors)
            columns = {name: cells.field(name) for name in ("levels", "tokens")}
            yield pa.record_batch({**columns, "probability": probs})

    schema = "levels array<string>, tokens long, probability double"
    return stage(rows.mapInArrow(calibrate_partition, schema), "mixture")
