"""Batched k-means: many fits at once on the full dataset.

Choosing k and testing stability take over a hundred fits, and MLlib would scan the data for every iteration of each.
Here each start first converges on a small weighted sample, in its own task. All starts are then refined together on
the full dataset, one Lloyd iteration per scan, so a whole sweep costs about as many scans as a single fit.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from duskline.arrays import (
    map_in_tasks,
    paired_distances,
    squared_distances,
    squared_norms,
    to_matrix,
)
from duskline.frames import (
    collect_bounded,
    create_local_df,
    with_columns_evaluated_once,
)
from duskline.functions import sql
from duskline.functions.statistics import SEED
from duskline.functions.vectors import is_valid_vector, squared_distance
from duskline.operators.points import PointBlock, PointCloud

Centres = Mapping[int, Sequence[float]]
ClusterAssigner = Callable[[np.ndarray], np.ndarray]

MAX_ITERATIONS = 300
MAX_STORED_CENTRES = 1_000
# Convergence thresholds: a fit stops when updating its centres lowers the inertia by less than this fraction. They
# apply to micro-clusters, to any start, and to the best start of a final model, respectively.
MICRO_CLUSTER_MIN_GAIN = 0.05
SCREENING_MIN_GAIN = 1e-4
FINAL_MIN_GAIN = 1e-6
FAST_STATS_MIN_SHARE = 1e-4
# Point-to-centre distances per batch, sized to fit in a core's cache.
DISTANCES_PER_STEP = 1 << 17


@dataclass(frozen=True)
class IdentityView:
    """A view that returns the points unchanged."""

    def __call__(self, block: PointBlock) -> PointBlock:
        return block


@dataclass(frozen=True)
class KMeansProblem:
    """Settings for finding ``k`` clusters in a ``view`` of the points, keeping the best of several starts."""

    k: int
    starts: int
    view: Callable[[PointBlock], PointBlock] = IdentityView()
    min_gain: float = SCREENING_MIN_GAIN


@dataclass(frozen=True)
class KMeansFit:
    """A clustering by nearest centre in ``sites``, with its cluster ``sizes`` and ``means`` and its ``inertia``."""

    sites: np.ndarray
    sizes: np.ndarray
    means: np.ndarray
    inertia: float

    @classmethod
    def from_tally(
        cls,
        centres: np.ndarray,
        sizes: np.ndarray,
        offset_sums: np.ndarray,
        sse: np.ndarray,
    ) -> KMeansFit:
        """Build a fit from each cluster's size, sum of offsets from its centre and sum of squared offsets (``sse``)."""
        shifts = offset_sums / np.where(sizes > 0, sizes, 1)[:, None]
        return cls(
            centres,
            sizes,
            centres + shifts,
            float((sse - sizes * squared_norms(shifts)).clip(0).sum()),
        )

    @property
    def gain(self) -> float:
        """The reduction in inertia from moving the centres from ``sites`` to ``means``."""
        return float(self.sizes @ squared_norms(self.means - self.sites))

    def label(self, vectors: np.ndarray) -> np.ndarray:
        """Return the cluster label of each vector."""
        return _find_nearest_centres(vectors, self.sites)

    def select(self, clusters: np.ndarray) -> KMeansFit:
        """Return the same fit with its clusters in the given order, which may omit empty ones."""
        return KMeansFit(
            self.sites[clusters],
            self.sizes[clusters],
            self.means[clusters],
            self.inertia,
        )


@dataclass(frozen=True)
class NearestCentreAssigner:
    """Assigns each vector the label in ``clusters`` of its nearest centre in ``sites``."""

    sites: np.ndarray
    clusters: np.ndarray

    def label(self, vectors: np.ndarray) -> np.ndarray:
        """Return the cluster label of each vector."""
        return self.clusters[_find_nearest_centres(vectors, self.sites)]

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Convert to a DataFrame with one row per centre."""
        rows = zip(
            range(len(self.sites)),
            self.clusters.tolist(),
            self.sites.tolist(),
            strict=True,
        )
        return create_local_df(
            spark, rows, "site_no int, cluster bigint, site array<double>"
        )

    @classmethod
    def from_table(cls, table: DataFrame) -> NearestCentreAssigner:
        """Load an assigner from the output of ``to_table``."""
        rows = collect_bounded(table, MAX_STORED_CENTRES, "sites").sort_by("site_no")
        return cls(to_matrix(rows["site"]), rows["cluster"].to_numpy())


def fit_kmeans(
    cloud: PointCloud, problems: Sequence[KMeansProblem], seed: int = SEED
) -> list[KMeansFit]:
    """Return the lowest-inertia fit for each problem."""
    active_centres = _init_centres(cloud, problems, seed)
    fits: list[dict[int, KMeansFit]] = [{} for _ in problems]
    for _ in range(MAX_ITERATIONS):
        cluster_stats = cloud.fold(
            _make_cluster_stats_fn(
                [
                    (problems[p].view, centres)
                    for (p, _), centres in active_centres.items()
                ]
            )
        )
        for ((p, start), centres), stats in zip(
            active_centres.items(), cluster_stats, strict=True
        ):
            fits[p][start] = KMeansFit.from_tally(centres, *stats)
        best = [min(starts.values(), key=lambda fit: fit.inertia) for starts in fits]
        active_centres = {
            (p, start): fit.means
            for p, problem in enumerate(problems)
            for start, fit in fits[p].items()
            if fit.gain
            > fit.inertia
            * (
                problem.min_gain
                if fit is best[p]
                else max(problem.min_gain, SCREENING_MIN_GAIN)
            )
        }
        if not active_centres:
            break
    return best


def fit_micro_clusters(
    cloud: PointCloud, max_clusters: int, seed: int = SEED
) -> KMeansFit:
    """Fit up to ``max_clusters`` small, roughly converged clusters as a bounded-size summary of all points."""
    [fit] = fit_kmeans(
        cloud,
        [KMeansProblem(max_clusters, starts=1, min_gain=MICRO_CLUSTER_MIN_GAIN)],
        seed,
    )
    return fit.select(np.flatnonzero(fit.sizes))


def renumber_clusters(cloud: PointCloud, fit: KMeansFit) -> KMeansFit:
    """Drop empty clusters and renumber the rest from 0, ordered by their smallest ``record_id``."""
    order = cloud.first_record_order(fit.label, len(fit.sites))
    return fit.select(order[fit.sizes[order] > 0])


def with_cluster_and_distance(cloud: PointCloud, fit: KMeansFit) -> DataFrame:
    """Add each point's ``cluster`` and its ``distance`` to the cluster mean."""

    def assign_clusters(vectors: np.ndarray) -> list[np.ndarray]:
        labels = fit.label(vectors)
        return [labels.astype(np.int32), paired_distances(vectors, fit.means[labels])]

    return cloud.with_columns(assign_clusters, "cluster int, distance double")


def refine_centres(
    cloud: PointCloud, initial_centres: Centres, tolerance: float = 1e-4
) -> tuple[Centres, int]:
    """Run Lloyd's algorithm deterministically from the given centres; return the final centres and iteration count.

    Stops when the sum of squared centre shifts is at most ``tolerance`` times the mean feature variance.
    """
    ids = sorted(initial_centres)
    centres = np.array([initial_centres[centre_id] for centre_id in ids], float)
    threshold = tolerance * cloud.moments.variances.mean()
    squared_shift = math.inf
    iterations = 0
    while squared_shift > threshold and iterations < MAX_ITERATIONS:

        def compute_stats(
            block: PointBlock, current_centres: np.ndarray = centres
        ) -> tuple:
            return _compute_cluster_stats(
                block,
                current_centres,
                np.argmin(
                    [
                        paired_distances(block.vectors, centre)
                        for centre in current_centres
                    ],
                    axis=0,
                ),
            )

        means = KMeansFit.from_tally(centres, *cloud.fold(compute_stats)).means
        centres, squared_shift, iterations = (
            means,
            squared_norms(means - centres).sum(),
            iterations + 1,
        )
    return dict(zip(ids, centres.tolist(), strict=True)), iterations


def assign_to_centres(vectors: DataFrame, centres: Centres) -> DataFrame:
    """Add the id of the nearest centre as ``cluster``, and its ``distance``; both are null for invalid vectors.

    Also works on streaming DataFrames.
    """
    ids = sorted(centres)
    with_distances = vectors.withColumn(
        "_squares", expr(sql.double_array(squared_distance(centres[i]) for i in ids))
    )
    min_sq_distance = (
        f"if({is_valid_vector(len(centres[ids[0]]))}, array_min(_squares), NULL)"
    )
    cluster = f"get({sql.array(map(sql.literal, ids))}, int(array_position(_squares, {min_sq_distance})) - 1)"
    return with_columns_evaluated_once(
        with_distances, cluster=cluster, distance=f"sqrt({min_sq_distance})"
    ).drop("_squares")


def read_centres(table: DataFrame) -> Centres:
    """Collect the centres from a table of ``centre_id`` and ``features``."""
    rows = (
        collect_bounded(table, MAX_STORED_CENTRES, "cluster centres")
        .sort_by("centre_id")
        .to_pylist()
    )
    if not rows:
        raise ValueError("There are no cluster centres.")
    return {row["centre_id"]: row["features"] for row in rows}


def centres_to_df(spark: SparkSession, centres: Centres) -> DataFrame:
    """Convert centres to a DataFrame with the schema that ``read_centres`` expects."""
    return create_local_df(
        spark, centres.items(), "centre_id bigint, features array<double>"
    )


def fit_kmeans_on_sample(
    sample: PointBlock, k: int, rng: np.random.Generator, min_gain: float = 0.0
) -> KMeansFit:
    """Fit one start on a weighted sample: greedy k-means++ (Arthur and Vassilvitskii, 2007), then Lloyd's algorithm."""
    vectors, weights = sample.vectors, sample.weights
    median = np.median(vectors, axis=0)
    centre_indices = [rng.choice(len(vectors), p=weights / weights.sum())]
    costs = squared_norms(vectors - vectors[centre_indices[0]])
    while len(centre_indices) < k and costs.any():
        candidates = rng.choice(
            len(vectors), 2 + int(math.log(k)), p=weights * costs / (weights @ costs)
        )
        candidate_costs = (
            np.minimum(squared_distances(vectors[candidates], vectors, median), costs)
            @ weights
        )
        centre_indices.append(candidates[candidate_costs.argmin()])
        costs = np.minimum(costs, squared_norms(vectors - vectors[centre_indices[-1]]))
    centres = vectors[centre_indices]
    compute_stats = _make_fast_cluster_stats_fn(sample)
    for _ in range(MAX_ITERATIONS):
        fit = KMeansFit.from_tally(centres, *compute_stats(centres))
        if fit.gain <= fit.inertia * min_gain:
            break
        centres = fit.means
    return fit


def _init_centres(
    cloud: PointCloud, problems: Sequence[KMeansProblem], seed: int
) -> dict[tuple, np.ndarray]:
    """Initialise centres for each problem and start, deduplicating starts that reach the same solution on the sample."""
    sample = cloud.coreset(
        min_distinct=max(problem.k for problem in problems), seed=seed
    )
    starts = [
        (p, start)
        for p, problem in enumerate(problems)
        for start in range(problem.starts)
    ]

    def fit_start(key: tuple[int, int]) -> tuple[np.ndarray, float]:
        problem = problems[key[0]]
        sample_view = problem.view(sample)
        rng = np.random.default_rng([seed, *key])
        fit = fit_kmeans_on_sample(
            sample_view if len(sample_view.ids) else sample,
            problem.k,
            rng,
            problem.min_gain,
        )
        return fit.means, fit.inertia

    solutions = {}
    for key, (centres, inertia) in zip(
        starts, map_in_tasks(cloud.spark, fit_start, starts), strict=True
    ):
        solutions.setdefault((key[0], f"{inertia:.10e}"), (key, centres))
    return dict(solutions.values())


def _find_nearest_centres(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    slices = _batch_slices(len(vectors), len(centres))
    return np.concatenate(
        [
            squared_distances(vectors[batch_slice], centres).argmin(axis=1)
            for batch_slice in slices
        ]
    )


def _batch_slices(n_points: int, n_centres: int) -> list[slice]:
    """Split the points into one or more slices, each with at most ``DISTANCES_PER_STEP`` distances to the centres."""
    batch_size = max(DISTANCES_PER_STEP // n_centres, 1)
    return [
        slice(start, start + batch_size)
        for start in range(0, max(n_points, 1), batch_size)
    ]


def _compute_cluster_stats(
    block: PointBlock, centres: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each cluster's total weight and its weighted sums of offsets and squared distances from the centre."""
    offsets = block.vectors - centres[labels]
    terms = (1.0, *offsets.T, squared_norms(offsets))
    totals = np.array(
        [np.bincount(labels, term * block.weights, len(centres)) for term in terms],
        float,
    ).T
    return totals[:, 0], totals[:, 1:-1], totals[:, -1]


def _make_cluster_stats_fn(
    fits: Sequence[tuple[Callable[[PointBlock], PointBlock], np.ndarray]],
) -> Callable[[PointBlock], list]:
    """Build a function returning a block's cluster statistics per (view, centres) pair. Each view is computed once."""

    def summarise(block: PointBlock) -> list:
        stats_fns = {
            view: _make_fast_cluster_stats_fn(view(block))
            for view in {view for view, _ in fits}
        }
        return [stats_fns[view](centres) for view, centres in fits]

    return summarise


def _make_fast_cluster_stats_fn(block: PointBlock) -> Callable[[np.ndarray], tuple]:
    """Build a function that computes the block's cluster statistics by nearest centre with just two matrix products.

    Sums are taken around the block's mean instead of around each centre. Falls back to ``_compute_cluster_stats`` when
    clusters are so tight that this would lose precision, or when a point is tied between two centres.
    """
    mean = block.vectors.sum(axis=0) / max(len(block.ids), 1)
    centred = block.vectors - mean
    terms = np.vstack([np.ones(len(centred)), centred.T, squared_norms(centred)])
    weighted = (terms * block.weights).T

    def compute_stats(centres: np.ndarray) -> tuple:
        shifts = centres - mean
        coefficients = np.column_stack([-squared_norms(shifts) / 2, shifts])
        totals = np.zeros((len(centres), len(terms)))
        n_assignments = 0
        for batch_slice in _batch_slices(len(centred), len(centres)):
            scores = coefficients @ terms[:-1, batch_slice]
            is_nearest = scores == scores.max(axis=0)
            totals += is_nearest.astype(float) @ weighted[batch_slice]
            n_assignments += np.count_nonzero(is_nearest)
        sizes = totals[:, 0]
        sums = totals[:, 1:-1]
        sq_norm_sums = totals[:, -1]
        offset_sums = sums - sizes[:, None] * shifts
        sse = sq_norm_sums - np.einsum("ki,ki->k", sums + offset_sums, shifts)
        if (
            n_assignments > len(centred)
            or sse.sum() <= FAST_STATS_MIN_SHARE * sq_norm_sums.sum()
        ):
            return _compute_cluster_stats(
                block, centres, _find_nearest_centres(block.vectors, centres)
            )
        return sizes, offset_sums, sse

    return compute_stats
