"""k-means that gives the same clusters however the rows are partitioned.

MLlib's seeding depends on the partitioning, so its clusters change with the cluster's size. Here
the starting centres come from k-means|| (Bahmani et al., 2012) over all rows, with draws that are
hashes of each row's key. Lloyd's algorithm then runs over all rows, one aggregation per pass.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendlake.operators.joins import join_lookup

# Seeding draws this many candidates per cluster in each of its rounds.
_OVERSAMPLING = 4
_SEED_ROUNDS = 3
_SEED_TRIALS = 10
_SEED_PASSES = 30

_MAX_PASSES = 300

# The share of rows that may still be nearer to another cluster's mean when the passes end.
_CONVERGENCE_TOLERANCE = 0.002

# Offsets from a centre are summed as whole multiples of this, which no order of rows can change.
_RESOLUTION = 1e-6


def _squared_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((points[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2)


def _reduce_candidates(
    candidates: np.ndarray, weights: np.ndarray, k: int
) -> np.ndarray:
    """Up to k centres: the best of several k-means++ fits to the weighted candidates."""
    random = np.random.default_rng(0)

    def costs(centres: np.ndarray) -> np.ndarray:
        return weights * _squared_distances(candidates, centres).min(axis=1)

    def fit() -> np.ndarray:
        centres = candidates[
            [random.choice(len(candidates), p=weights / weights.sum())]
        ]
        while len(centres) < k and (gaps := costs(centres)).any():
            centres = np.vstack(
                [
                    centres,
                    candidates[random.choice(len(candidates), p=gaps / gaps.sum())],
                ]
            )
        for _ in range(_SEED_PASSES):
            nearest = _squared_distances(candidates, centres).argmin(axis=1)
            clusters = (nearest == cluster for cluster in np.unique(nearest))
            centres = np.array(
                [np.average(candidates[own], 0, weights[own]) for own in clusters]
            )
        return centres

    return min(
        (fit() for _ in range(_SEED_TRIALS)), key=lambda centres: costs(centres).sum()
    )


def _centre_distances(point: Column, centres: np.ndarray) -> Column:
    """The squared distance from a point, given as an array, to each centre."""

    def distance(centre: Column) -> Column:
        return sum(
            F.pow(point[axis] - centre[axis], 2) for axis in range(centres.shape[1])
        )

    return F.transform(F.lit(centres.tolist()), distance)


def _nearest_centre(point: Column, centres: np.ndarray) -> Column:
    distances = _centre_distances(point, centres)
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")


class _LloydIteration(NamedTuple):
    """The centres that attracted rows, their clusters' sizes and means, and the rows that moved."""

    centres: np.ndarray
    sizes: np.ndarray
    means: np.ndarray
    n_moved: int


def _run_lloyd_iteration(
    points: DataFrame, centres: np.ndarray, previous: _LloydIteration | None
) -> _LloydIteration:
    """One pass of Lloyd's algorithm. Without a previous pass, every row counts as moved."""
    point, cluster = F.col("point"), F.col("cluster")
    own_centre = F.get(F.lit(centres.tolist()), cluster)
    offsets = (
        F.sum(F.round((point[axis] - own_centre[axis]) / _RESOLUTION).cast("bigint"))
        for axis in range(centres.shape[1])
    )
    has_moved = (
        cluster != _nearest_centre(point, previous.centres) if previous else F.lit(True)
    )
    clusters = points.withColumn("cluster", _nearest_centre(point, centres)).groupBy(
        "cluster"
    )
    totals = np.array(
        sorted(clusters.agg(F.count("*"), F.count_if(has_moved), *offsets).collect())
    )
    used, sizes = centres[totals[:, 0]], totals[:, 1]
    return _LloydIteration(
        used,
        sizes,
        used + totals[:, 3:] * _RESOLUTION / sizes[:, None],
        totals[:, 2].sum(),
    )


def _init_centres(points: DataFrame, k: int) -> np.ndarray | None:
    """Draw candidates from all rows by their squared distance, and weigh them by the rows they attract."""
    first = points.orderBy(F.xxhash64("key"), "key").first()
    if first is None:
        return None
    candidates = np.array([first.point])
    for seed_round in range(_SEED_ROUNDS):
        uniform = (
            F.pmod(F.xxhash64("key", F.lit(seed_round)), F.lit(2**52)) + 0.5
        ) / 2**52
        priority = F.array_min(_centre_distances(F.col("point"), candidates)) / -F.log(
            uniform
        )
        drawn = (
            points.orderBy(priority.desc(), "key").limit(_OVERSAMPLING * k).collect()
        )
        candidates = np.unique(
            np.vstack([candidates, [row.point for row in drawn]]), axis=0
        )
    weighed = _run_lloyd_iteration(points, candidates, None)
    return _reduce_candidates(weighed.means, weighed.sizes, k)


def _find_reseed_point(points: DataFrame, centres: np.ndarray) -> list[float] | None:
    """The most remote point among those that share their cluster with a different point."""
    point = F.col("point")
    different = (
        points.select("point")
        .distinct()
        .withColumn("cluster", _nearest_centre(point, centres))
    )
    mixed = different.groupBy("cluster").count().filter(F.col("count") > 1)
    remoteness = F.array_min(_centre_distances(point, centres))
    spare = (
        join_lookup(different, mixed, ["cluster"], "semi")
        .orderBy(remoteness.desc(), point)
        .first()
    )
    return spare.point if spare else None


def fit_cluster_column(
    rows: DataFrame, key: str, columns: Sequence[str], k: int
) -> Column:
    """An expression for each row's cluster, numbered from 1 by falling size.

    There are fewer than k clusters only if there are fewer distinct points. `rows` are read once
    per pass, so pass them stored; `key` must be unique.
    """
    points = rows.select(F.col(key).alias("key"), F.array(*columns).alias("point"))
    centres, previous = _init_centres(points, k), None
    if centres is None:
        return F.lit(None).cast("int")

    for _ in range(_MAX_PASSES):
        current = _run_lloyd_iteration(points, centres, previous)
        if current.n_moved <= _CONVERGENCE_TOLERANCE * current.sizes.sum():
            # This pass used the means of the previous clusters, and few rows preferred another.
            numbers = np.argsort(np.argsort(-previous.sizes, kind="stable")) + 1
            return F.get(
                F.lit(numbers.tolist()),
                _nearest_centre(F.array(*columns), previous.centres),
            )
        centres, previous = current.means, current
        if len(centres) < k and (spare := _find_reseed_point(points, centres)):
            centres = np.vstack([centres, spare])
            previous = None
    raise RuntimeError(f"Clusters did not settle in {_MAX_PASSES} passes")
