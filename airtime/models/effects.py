"""Weighted least squares with one intercept per series and a few factors shared by all series.

There are too many series to solve for directly, and alternating between series and factors takes
many passes. Eliminating the intercepts (Frisch-Waugh-Lovell) leaves one equation per factor
value, such as an hour or a day. Spark aggregates these normal equations in one pass, and the
solution is the exact optimum.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The equations are solved as one dense matrix in memory. This limit fits ten years of day effects.
MAX_TERMS = 4000

_TARGET_TERM_ID = -(2**63)
_VECTORS_PER_BLOCK = 1000


@dataclass(frozen=True)
class EffectsModel:
    """Fitted model: ``shared`` sums a row's factor effects; ``levels`` holds series intercepts."""

    shared: Column
    levels: DataFrame


def fit_effects(
    df: DataFrame, series_key: Sequence[str], factors: Sequence[str], ridge: float = 0.0
) -> EffectsModel:
    """Fit ``target`` as a series intercept plus one effect per factor, weighted by ``weight``.

    Factors are low-cardinality integer columns. ``ridge`` is the L2 penalty on their effects, in
    the same units as ``weight``. Unseen factor values have zero effect. ``df`` is scanned several
    times, so it should be materialized.
    """
    # Assign a unique term ID to each (factor, value) pair.
    terms = [
        F.col(name).cast("bigint") * len(factors) + i for i, name in enumerate(factors)
    ]
    vectors = _build_weighted_vectors(
        df.withColumn("terms", F.array(*terms)), series_key, len(factors)
    )
    products = vectors.mapInArrow(
        _compute_outer_products, "row bigint, column bigint, product double"
    )
    equations = products.groupBy("row", "column").sum("product")
    effects = _solve_normal_equations(
        equations.limit(MAX_TERMS**2 + 1).toArrow(), ridge
    )
    effect_by_term = F.map_from_arrays(
        F.from_json(F.lit(str(list(effects))), "array<bigint>"),
        F.from_json(F.lit(str(list(effects.values()))), "array<double>"),
    )
    shared = sum(F.zeroifnull(F.try_element_at(effect_by_term, term)) for term in terms)
    intercept = _weighted_mean(F.col("target") - shared).alias("level")
    return EffectsModel(
        shared, df.groupBy(*series_key).agg(intercept, F.count("*").alias("cells"))
    )


def _weighted_mean(value: Column) -> Column:
    return F.sum(value * F.col("weight")) / F.sum("weight")


def _build_weighted_vectors(
    df: DataFrame, series_key: Sequence[str], num_factors: int
) -> DataFrame:
    """Build sparse vectors whose weighted outer products sum to the normal equations.

    Each combination of factor values has a positive weight, and each series mean has a negative
    weight, which demeans the series. The target is appended as an extra coordinate.
    """
    agg_exprs = [
        F.sum("weight").cast("double").alias("weight"),
        _weighted_mean(F.col("target")).alias("target"),
    ]

    def to_vectors(aggregated: DataFrame, term_values: Column, sign: int) -> DataFrame:
        return aggregated.select(
            F.array_append("terms", _TARGET_TERM_ID).alias("terms"),
            F.array_append(term_values, F.col("target")).alias("values"),
            (F.col("weight") * sign).alias("weight"),
        )

    combinations = df.groupBy("terms").agg(*agg_exprs)
    series_means = (
        df.withColumn("term", F.explode("terms"))
        .groupBy(*series_key, "term")
        .agg(*agg_exprs)
        .groupBy(*series_key)
        .agg(*agg_exprs, F.collect_list(F.struct("term", "weight")).alias("parts"))
        .withColumns(
            {"terms": F.col("parts.term"), "weight": F.col("weight") / num_factors}
        )
    )
    ones = F.array_repeat(F.lit(1.0), F.size("terms"))
    proportions = F.transform(
        "parts.weight", lambda term_weight: term_weight / F.col("weight")
    )
    return to_vectors(combinations, ones, 1).union(
        to_vectors(series_means, proportions, -1)
    )


def _compute_outer_products(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for offset in range(0, batch.num_rows, _VECTORS_PER_BLOCK):
            terms, values, weights = batch.slice(offset, _VECTORS_PER_BLOCK).columns
            term_ids, indices = np.unique(
                terms.flatten().to_numpy(), return_inverse=True
            )
            dense = np.zeros((len(terms), len(term_ids)))
            dense[terms.value_parent_indices().to_numpy(), indices] = (
                values.flatten().to_numpy()
            )
            products = (dense.T * weights.to_numpy()) @ dense
            rows, cols = np.nonzero(products)
            yield pa.record_batch(
                {
                    "row": term_ids[rows],
                    "column": term_ids[cols],
                    "product": products[rows, cols],
                }
            )


def _solve_normal_equations(equations: pa.Table, ridge: float) -> dict[int, float]:
    rows, cols, products = (column.to_numpy() for column in equations.columns)
    terms = np.unique(np.concatenate([[_TARGET_TERM_ID], rows, cols]))
    if len(terms) > MAX_TERMS:
        raise ValueError(
            f"the factors have over {MAX_TERMS} values; fit a shorter period"
        )
    matrix = np.zeros((len(terms), len(terms)))
    matrix[np.searchsorted(terms, rows), np.searchsorted(terms, cols)] = products
    normal_matrix = matrix[1:, 1:] + ridge * np.eye(len(terms) - 1)
    effects = np.linalg.lstsq(normal_matrix, matrix[1:, 0], rcond=1e-12)[0]
    return dict(zip(terms[1:].tolist(), effects.tolist()))
