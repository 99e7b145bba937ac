"""Split each language's high scores into three tiers that minimise the squared error.

With prefix sums, evaluating a pair of cut points takes constant time, but the number of pairs is
quadratic. The optimal second cut is non-decreasing in the first cut (the Monge property of
one-dimensional k-means). The search therefore runs coarse to fine: it solves a sparse set of
first cuts, and each finer level only tries second cuts between those of its solved neighbours.
The number of pairs per level is linear in the number of distinct scores, and an equi-join
distributes them across tasks.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from threadlens.operators.points import collapse_duplicates, with_language_name
from threadlens.operators.ranking import with_cumulative_sums
from threadlens.runtime import cut_lineage

_CHUNK_SIZE = 32


def optimal_tiers(
    scores: DataFrame, languages: Sequence[str], fan_out: int = 24
) -> DataFrame:
    """Compute optimal tiers from ``language_scores``, with one row per language and tier.

    Ties are broken by the lowest cut points. ``fan_out`` trades the number of search levels
    against the work per level and does not affect the result.
    """
    histogram = collapse_duplicates(scores, ["lang_index", "high_score"])
    weighted_score_expr = "cast(high_score AS DECIMAL(38, 0)) * weight"
    prefix_sums = cut_lineage(
        with_cumulative_sums(
            histogram, ["lang_index"], "high_score", place="1", mass=weighted_score_expr
        )
    )
    max_distinct_scores = prefix_sums.selectExpr(
        "coalesce(max(place_total), 1)"
    ).first()[0]

    coarse_cuts = None
    for level in range(int(math.log(max_distinct_scores, fan_out)), 0, -1):
        candidates_df = _candidate_cuts(
            prefix_sums, fan_out**level, coarse_cuts, fan_out
        )
        coarse_cuts = cut_lineage(_best_cuts(candidates_df, ["lang_index", "first"]))
    optimal_cuts = _best_cuts(
        _candidate_cuts(prefix_sums, 1, coarse_cuts, fan_out), ["lang_index"]
    )

    # A language with fewer than three distinct scores has no cuts and gets one tier per score.
    tier_expr = "coalesce(int(place_through > first) + int(place_through > second), place_through - 1)"
    tiers_df = (
        prefix_sums.join(broadcast(optimal_cuts), "lang_index", "left")
        .groupBy("lang_index", expr(f"int({tier_expr}) AS tier"))
        .agg(
            expr("min(high_score) AS min_score"),
            expr("max(high_score) AS max_score"),
            expr("sum(weight) AS n_questions"),
            expr(f"double(sum({weighted_score_expr})) / sum(weight) AS mean_score"),
        )
    )
    return with_language_name(tiers_df, languages)


def _candidate_cuts(
    prefix_sums: DataFrame, stride: int, coarse_cuts: DataFrame | None, fan_out: int
) -> DataFrame:
    """Pair every ``stride``-th first cut with the second cuts in the range ``coarse_cuts`` allows.

    A cut is identified by the 1-based rank of the last distinct score below it.
    """
    first_cuts = prefix_sums.filter(
        f"place_through % {stride} = 0 AND place_through <= place_total - 2"
    ).selectExpr(
        "lang_index",
        "place_through AS first",
        "through AS n0",
        "mass_through AS sum0",
        "place_through + 1 AS low",
        "place_total - 1 AS high",
    )
    if coarse_cuts is not None:
        coarse_stride = stride * fan_out
        for bound_col, clamp_fn, neighbour_expr in (
            ("low", "greatest", f"(first - 1) div {coarse_stride} * {coarse_stride}"),
            ("high", "least", f"(first div {coarse_stride} + 1) * {coarse_stride}"),
        ):
            neighbour_cuts = coarse_cuts.selectExpr(
                "lang_index", "first AS neighbour", "second AS known"
            )
            first_cuts = (
                first_cuts.selectExpr("*", f"{neighbour_expr} AS neighbour")
                .join(neighbour_cuts, ["lang_index", "neighbour"], "left")
                .withColumn(bound_col, expr(f"{clamp_fn}({bound_col}, known)"))
                .drop("neighbour", "known")
            )
    second_cuts = prefix_sums.selectExpr(
        "lang_index",
        f"place_through div {_CHUNK_SIZE} AS chunk",
        "place_through AS second",
        "through",
        "mass_through",
        "total - through AS n2",
        "mass_total - mass_through AS sum2",
    )
    return (
        first_cuts.selectExpr(
            "*",
            f"explode(sequence(low div {_CHUNK_SIZE}, high div {_CHUNK_SIZE})) AS chunk",
        )
        .join(second_cuts, ["lang_index", "chunk"])
        .filter("second BETWEEN low AND high")
        .selectExpr("*", "through - n0 AS n1", "mass_through - sum0 AS sum1")
    )


def _best_cuts(candidates_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Select the candidate per group that maximises ``sum^2 / n`` summed over its three tiers.

    This is equivalent to minimising the squared error. With doubles, one extreme score would mask
    all other differences through precision loss, so the objective is stored as an exact integer
    part and a fraction. With ``sum = q * n + r``, a tier contributes ``q * (sum + r) + r^2 / n``,
    and no intermediate value exceeds 38 digits.
    """
    tiers = range(3)
    integer_expr = " + ".join(
        f"(sum{t} div n{t}) * (sum{t} + r{t}) + r{t} * r{t} div n{t}" for t in tiers
    )
    numerator_expr = " + ".join(
        f"r{t} * r{t} % n{t} * n{(t + 1) % 3} * n{(t + 2) % 3}" for t in tiers
    )
    objective_expr = "whole + rest div common, double(rest % common) / double(common)"
    return (
        candidates_df.selectExpr("*", *(f"sum{t} % n{t} AS r{t}" for t in tiers))
        .selectExpr(
            "lang_index",
            "first",
            "second",
            f"{integer_expr} AS whole",
            f"{numerator_expr} AS rest",
            "cast(n0 AS DECIMAL(38, 0)) * n1 * n2 AS common",
        )
        .groupBy(*keys)
        .agg(
            expr(
                f"max(struct({objective_expr}, -first AS first, -second AS second)) AS best"
            )
        )
        .selectExpr("lang_index", "-best.first AS first", "-best.second AS second")
    )
