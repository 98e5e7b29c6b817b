"""Deterministic k-means on sparse points, independent of row order and partitioning.

MLlib's initialization depends on the partitioning, it performs only one run, and it may leave a
cluster empty. Here many runs are initialized with k-means++ by hash-based sampling over all
points, and each Lloyd iteration updates all runs in one pass. Sums use fixed-point integers, so
summation order doesn't matter. Only centres are collected to the driver.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtime.scratch import materialize

NUM_STARTS = 24

# A run has converged when an iteration lowers its sum of squares by less than this fraction.
CONVERGENCE_TOLERANCE = 1e-6

# Fixed-point scale. Coordinates are summed as a high and a low part, each with this many steps.
_QUANTIZATION_STEPS = 2**26
_POINTS_PER_BATCH = 500

# A centre's non-zero coordinates, keyed by feature name.
Centre = dict[str, float]


def with_clusters(
    df: DataFrame, features_col: str, k: int, num_runs: int = NUM_STARTS
) -> DataFrame:
    """Add ``cluster_no`` and the ``distance`` from each point to its cluster's mean.

    ``features_col`` maps one or more feature names to fractions. No cluster is empty, and there
    are fewer than ``k`` only if there are too few distinct points. ``df`` is scanned twice.
    """
    entries = F.sort_array(F.map_entries(features_col))
    points = materialize(df.groupBy(entries.alias("point")).count(), "points")
    sq_norm = F.aggregate("point.value", F.lit(0.0), lambda acc, x: acc + x * x)
    exact_sum_sq = F.sum((sq_norm * F.col("count")).cast("decimal(38,18)")).cast(
        "double"
    )
    num_distinct, sum_sq = points.agg(F.count("*"), exact_sum_sq).first()
    if not num_distinct:
        return df.withColumns({"cluster_no": F.lit(0), "distance": F.lit(0.0)})
    centres, means = _fit_best_clustering(
        points, sum_sq, min(k, num_distinct), num_runs
    )
    centre_matrix = _CentreMatrix([centres, means])

    @F.arrow_udf("cluster_no int, distance double")
    def assign_cluster(column: pa.Array) -> pa.Array:
        sq_distances = centre_matrix.squared_distances(column)
        cluster_ids = sq_distances[:, 0].argmin(axis=1).astype(np.int32)
        distances = np.sqrt(sq_distances[np.arange(len(cluster_ids)), 1, cluster_ids])
        return pa.StructArray.from_arrays(
            [cluster_ids, distances], ["cluster_no", "distance"]
        )

    clustered = df.withColumn("nearest", assign_cluster(entries))
    return clustered.select(*df.columns, "nearest.*")


class _CentreMatrix:
    """Dense matrix of the centres of several runs. Runs may have different numbers of centres."""

    def __init__(self, runs: Sequence[Sequence[Centre]]):
        features = sorted(
            {name for centres in runs for centre in centres for name in centre}
        )
        indices = {name: i for i, name in enumerate(features)}
        self._axes = pa.array(features, pa.string())
        self._matrix = np.zeros((len(features) + 1, len(runs), max(1, *map(len, runs))))
        self._squares = np.full(self._matrix.shape[1:], np.inf)
        for run, centres in enumerate(runs):
            for cluster, centre in enumerate(centres):
                self._matrix[[indices[name] for name in centre], run, cluster] = [
                    *centre.values()
                ]
                self._squares[run, cluster] = np.square(
                    self._matrix[:, run, cluster]
                ).sum()

    def squared_distances(self, points: pa.Array) -> np.ndarray:
        """Return squared distances by (point, run, centre). Cost scales with features per point."""
        results = [np.empty((0, *self._squares.shape))]
        for start in range(0, len(points), _POINTS_PER_BATCH):
            batch = points.slice(start, _POINTS_PER_BATCH)
            features, values = batch.flatten().flatten()
            offsets = batch.offsets.to_numpy()[:-1] - batch.offsets[0].as_py()
            coords = self._matrix[
                pc.index_in(features, self._axes).fill_null(-1).to_numpy()
            ]
            active_sq = np.add.reduceat(
                np.square(coords - values.to_numpy()[:, None, None]), offsets
            )
            inactive_sq = self._squares - np.add.reduceat(np.square(coords), offsets)
            results.append(active_sq + np.where(inactive_sq > 1e-15, inactive_sq, 0))
        return np.concatenate(results)


def _fit_best_clustering(
    points: DataFrame, sum_sq: float, k: int, num_runs: int
) -> tuple[list[Centre], list[Centre]]:
    """Return the lowest-cost centres across all runs, and the means of the resulting clusters."""
    active_runs, best, seeds = [([], np.inf)] * num_runs, (np.inf, [], []), count()
    while active_runs:
        runs = [centres for centres, _ in active_runs]
        while any(len(centres) < k for centres in runs):
            sampled = _sample_next_centres(points, runs, next(seeds))
            runs = [
                [*centres, new_centre][:k] for centres, new_centre in zip(runs, sampled)
            ]
        prev_costs, active_runs = [cost for _, cost in active_runs], []
        for centres, prev_cost, stats in zip(
            runs, prev_costs, _compute_cluster_stats(points, runs)
        ):
            means = [mean for _, mean in stats]
            cost = sum_sq - sum(
                size * value**2 for size, mean in stats for value in mean.values()
            )
            if len(means) == k and cost < best[0]:
                best = cost, centres, means
            is_distinct = all(
                abs(cost - other) > 1e-12 * sum_sq for _, other in active_runs
            )
            if prev_cost - cost > CONVERGENCE_TOLERANCE * abs(cost) and is_distinct:
                active_runs.append((means, cost))
    return best[1:]


def _sample_next_centres(
    points: DataFrame, runs: Sequence[Sequence[Centre]], seed: int
) -> list[Centre]:
    """Sample a point per run, weighted by row count and squared distance to the nearest centre."""
    centre_matrix = _CentreMatrix(runs)

    @F.arrow_udf("array<double>")
    def min_squared_distances(column: pa.Array) -> pa.Array:
        minima = np.nan_to_num(
            centre_matrix.squared_distances(column).min(axis=2), posinf=1.0
        )
        return pa.array(list(minima), pa.list_(pa.float64()))

    uniform = (F.pmod(F.xxhash64("point", "start", F.lit(seed)), 2**52) + 0.5) / 2**52
    priority = F.col("count") * F.col("gap") / -F.log(uniform)
    sampled = (
        points.select(
            "*", F.posexplode(min_squared_distances("point")).alias("start", "gap")
        )
        .groupBy("start")
        .agg(F.max(F.struct(priority, "point"))["point"])
    )
    return [dict(map(tuple, point)) for _, point in sorted(sampled.collect())]


def _compute_cluster_stats(
    points: DataFrame, runs: Sequence[Sequence[Centre]]
) -> list[list[tuple[int, Centre]]]:
    """Return the row count and mean of each non-empty cluster in each run."""
    centre_matrix = _CentreMatrix(runs)

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cluster_ids = centre_matrix.squared_distances(batch["point"]).argmin(axis=2)
            features, values = batch["point"].flatten().flatten()
            # Append a null feature with value 1 to each point to count the rows per cluster.
            row_idx = np.append(
                pc.list_parent_indices(batch["point"]), np.arange(batch.num_rows)
            )
            features = pa.concat_arrays(
                [features, pa.nulls(batch.num_rows, features.type)]
            )
            high, low = np.divmod(
                np.append(values, np.ones(batch.num_rows)) * _QUANTIZATION_STEPS, 1
            )
            weights = batch["count"].to_numpy()[row_idx]
            parts = [
                np.rint(part).astype(np.int64) * weights
                for part in (high, low * _QUANTIZATION_STEPS)
            ]
            for run in range(cluster_ids.shape[1]):
                keys = [np.full(len(row_idx), run), cluster_ids[row_idx, run], features]
                table = pa.table(
                    [*keys, *parts], ["start", "number", "axis", "whole", "rest"]
                )
                grouped = table.group_by(["start", "number", "axis"], use_threads=False)
                yield from grouped.aggregate(
                    [("whole", "sum"), ("rest", "sum")]
                ).to_batches()

    schema = "start long, number long, axis string, whole_sum long, rest_sum long"
    grouped = points.mapInArrow(compute_partial_sums, schema).groupBy(
        "start", "number", "axis"
    )
    totals = [[{} for _ in centres] for centres in runs]
    for run, cluster, feature, high, low in grouped.sum(
        "whole_sum", "rest_sum"
    ).collect():
        totals[run][cluster][feature] = high * _QUANTIZATION_STEPS + low

    def to_size_and_mean(sums: dict) -> tuple[int, Centre]:
        size = sums.pop(None)
        return size // _QUANTIZATION_STEPS**2, {
            name: value / size for name, value in sorted(sums.items())
        }

    return [
        [to_size_and_mean(sums) for sums in run_totals if sums] for run_totals in totals
    ]
