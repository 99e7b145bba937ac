"""Exact-size sampling without replacement.

Each row gets a random sort key (``ticket``) from a seeded hash of its ``question_id``, and the rows
with the lowest keys are selected. Sampling is uniform and deterministic for a given seed,
regardless of storage layout, partitioning or task retries.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

from threadlens.config import DEFAULT_SEED, LanguageAxis, Settings
from threadlens.errors import DataQualityError
from threadlens.functions.scalars import deterministic_uniform
from threadlens.operators.points import decode_language, rows_per_language
from threadlens.operators.ranking import top_per_group
from threadlens.runtime import materialise_for_reuse

_SEED_COLUMNS = ("question_id", "x AS cx", "y AS cy")


def sample_rows(
    df: DataFrame,
    size: int,
    seed: int,
    supply: Sequence[int],
    stratum_col: str | None = None,
) -> DataFrame:
    """Sample ``size`` rows, per stratum if ``stratum_col`` is set, numbered from 1 in ``draw_no``.

    ``supply`` holds the row count of each stratum, indexed from 0. The counts set a threshold
    for pre-filtering on the sort key, so only slightly more than ``size`` rows are sorted. If
    this conservative filter leaves too few rows, sampling falls back to ranking all rows.
    """
    keyed_df = df.withColumn("ticket", deterministic_uniform(seed, "question_id"))
    oversample_size = size + 10 * math.sqrt(size) + 100
    thresholds = ", ".join(f"{oversample_size / max(count, 1)}D" for count in supply)
    filtered_df = keyed_df.filter(
        f"ticket <= get(array({thresholds}), try_cast({stratum_col or 0} AS INT))"
    )
    for candidates_df in (filtered_df, keyed_df):
        ranked_df = top_per_group(
            candidates_df,
            [stratum_col] if stratum_col else [],
            ["ticket", "question_id"],
            size,
        )
        sample_df = materialise_for_reuse(
            ranked_df.selectExpr("place AS draw_no", *df.columns)
        )
        if sample_df.count() == size * len(supply):
            break
    return sample_df


def sample_uniform(
    points: DataFrame,
    size: int,
    seed: int = DEFAULT_SEED,
    weighted_df: DataFrame | None = None,
) -> DataFrame:
    """Sample exactly ``size`` rows, raising ``DataQualityError`` if there are too few.

    Pass the deduplicated, weighted points as ``weighted_df`` to avoid a scan to count ``points``.
    """
    source_df, weight_expr = (
        (points, "1") if weighted_df is None else (weighted_df, "weight")
    )
    row_count = source_df.selectExpr(f"coalesce(sum({weight_expr}), 0)").first()[0]
    if row_count < size:
        raise DataQualityError(f"cannot draw {size} points from {row_count}")
    return sample_rows(points, size, seed, [row_count])


def sample_stratified(
    points: DataFrame,
    axis: LanguageAxis,
    size: int,
    seed: int = DEFAULT_SEED,
    weighted_df: DataFrame | None = None,
) -> DataFrame:
    """Sample exactly ``size`` points per language.

    Raises ``DataQualityError`` listing any languages with too few points.
    """
    source_df, weight_expr = (
        (points, "1") if weighted_df is None else (weighted_df, "weight")
    )
    row_counts = rows_per_language(
        decode_language(source_df, axis), axis.languages, weight_expr
    )
    errors = [
        f"{name} has {count}"
        for name, count in zip(axis.languages, row_counts)
        if count < size
    ]
    if errors:
        raise DataQualityError(
            f"cannot draw {size} points per language: {', '.join(errors)}"
        )
    candidates_df = decode_language(points, axis).filter("lang IS NOT NULL")
    return sample_rows(candidates_df, size, seed, row_counts, "lang_index")


def seed_centres(
    points: DataFrame, settings: Settings, weighted_df: DataFrame | None = None
) -> DataFrame:
    """Sample exactly ``k`` initial centres, each with its source ``question_id``.

    If the language spread is large enough, sampling is stratified by language and cluster ids
    follow language order.
    """
    quota = settings.centres_per_language()
    if not settings.stratified:
        return uniform_seeds(points, settings.k, settings.seed, weighted_df)
    sample_df = sample_stratified(
        points, settings.axis, quota, settings.seed, weighted_df
    )
    return sample_df.selectExpr(
        f"lang_index * {quota} + draw_no - 1 AS cluster_id", *_SEED_COLUMNS
    )


def uniform_seeds(
    points: DataFrame,
    k: int,
    seed: int = DEFAULT_SEED,
    weighted_df: DataFrame | None = None,
) -> DataFrame:
    """Sample ``k`` initial centres uniformly from all points, regardless of language."""
    sample_df = sample_uniform(points, k, seed, weighted_df)
    return sample_df.selectExpr("draw_no - 1L AS cluster_id", *_SEED_COLUMNS)
