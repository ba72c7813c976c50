"""Deterministic k-means clustering.

Spark's KMeans initializes by row position and sums doubles in task completion order, so its
clusters vary with partitioning. This implementation initializes by hash and uses exact sums.
"""

from math import dist

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    col,
    count,
    lit,
    posexplode,
    struct,
    transform,
    xxhash64,
    zip_with,
)

from recoup.functions.columns import deterministic_sum

Centres = list[list[float]]

_NUM_INITS = 8
_TRIAL_ITERATIONS = 5
_CONVERGENCE_TOLERANCE = 1e-3


def fit_centres(points: DataFrame, k: int) -> Centres:
    """Fit at most ``k`` clusters to a non-empty ``point`` column and return the sorted centres.

    The first iterations of Lloyd's algorithm run several initializations together. The best then
    runs to convergence, which is guaranteed because moving a centre always lowers the cost.
    """
    seed_points = points.select("point").distinct().orderBy(xxhash64("point"), "point")
    seed_points = [row.point for row in seed_points.limit(_NUM_INITS * k).collect()]
    trials = [seed_points[start : start + k] for start in range(0, len(seed_points), k)]
    for _ in range(_TRIAL_ITERATIONS):
        costs, trials = _run_lloyd_iteration(points, trials)
    _, centres = min(zip(costs, trials))
    while True:
        _, (new_centres,) = _run_lloyd_iteration(points, [centres])
        if max(map(dist, centres, new_centres)) < _CONVERGENCE_TOLERANCE:
            return sorted(new_centres)
        centres = new_centres


def nearest_centre(point: Column, centres: Centres) -> Column:
    """Return the index of the centre nearest to the point, breaking ties by lowest index."""
    return _nearest_distance_and_index(point, _array_literal(centres))["cluster"]


def _run_lloyd_iteration(
    points: DataFrame, trials: list[Centres]
) -> tuple[list[float], list[Centres]]:
    """Run one iteration for all trials and return each trial's cost and updated centres."""
    point = col("point")
    assignments = transform(
        _array_literal(trials),
        lambda centres: _nearest_distance_and_index(point, centres),
    )
    means = [
        deterministic_sum(point[axis]) / count("*") for axis in range(len(trials[0][0]))
    ]
    clusters = (
        points.select("point", posexplode(assignments).alias("trial", "choice"))
        .groupBy("trial", "choice.cluster")
        .agg(deterministic_sum("choice.cost"), array(*means))
    )
    costs = [0.0] * len(trials)
    new_centres = [list(centres) for centres in trials]
    for trial, cluster, cost, centre in sorted(clusters.collect()):
        costs[trial] += cost
        new_centres[trial][cluster] = centre
    return costs, new_centres


def _nearest_distance_and_index(point: Column, centres: Column) -> Column:
    def score_centre(centre: Column, cluster: Column) -> Column:
        squared_diffs = zip_with(point, centre, lambda a, b: (a - b) * (a - b))
        cost = aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x)
        return struct(cost.alias("cost"), cluster.alias("cluster"))

    return array_min(transform(centres, score_centre))


def _array_literal(values: list) -> Column:
    return array(
        *[
            _array_literal(item) if isinstance(item, list) else lit(item)
            for item in values
        ]
    )
