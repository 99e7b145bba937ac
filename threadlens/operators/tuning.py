"""Hyperparameter sweeps over initial centres, cluster count and language spread."""

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from threadlens.config import StopRule
from threadlens.operators import kmeans
from threadlens.operators.assignment import assign_runs
from threadlens.operators.centres import Centres
from threadlens.operators.evaluation import inertia
from threadlens.operators.points import collapse_duplicates
from threadlens.runtime import cut_lineage, create_small_dataframe


def compare_starts(
    weighted_df: DataFrame,
    centre_sets: Mapping[str, Centres],
    stop_rule: StopRule = StopRule(),
) -> tuple[DataFrame, dict[str, Centres]]:
    """Fit prepared points from each named set of initial centres.

    Returns the metrics and final centres of each fit.
    """
    fits = kmeans.fit_runs(
        weighted_df, dict(enumerate(centre_sets.values())), stop_rule
    )
    runs_df = create_small_dataframe(
        weighted_df.sparkSession,
        [
            (run, name, len(centre_sets[name]), fits[run].iteration)
            for run, name in enumerate(centre_sets)
        ],
        "run INT, set_name STRING, k INT, rounds INT",
    )
    inertia_df = inertia(assign_runs(weighted_df, kmeans.final_centres(fits)), ["run"])
    metrics_df = (
        runs_df.join(inertia_df, "run", "left").drop("run", "n_points").fillna(0)
    )
    return metrics_df, {name: fits[run].centres for run, name in enumerate(centre_sets)}


def elbow_sweep(
    weighted_df: DataFrame,
    centre_sets: Mapping[str, Centres],
    stop_rule: StopRule = StopRule(),
) -> DataFrame:
    """Fit centre sets of increasing ``k`` and compute each fit's inertia ratio to the previous."""
    metrics_df, _ = compare_starts(weighted_df, centre_sets, stop_rule)
    ratio_expr = (
        "try_divide(inertia, lag(inertia) OVER (ORDER BY k, set_name)) AS inertia_ratio"
    )
    return metrics_df.selectExpr("set_name", "k", "rounds", "inertia", ratio_expr)


def prepare_at_spreads(scores: DataFrame, spreads: Sequence[int]) -> DataFrame:
    """Build weighted points for one ``run`` per spread in one pass over ``language_scores``."""
    spreads_expr = f"cast(array({', '.join(map(str, spreads))}) AS ARRAY<BIGINT>)"
    return cut_lineage(
        collapse_duplicates(scores, ["lang_index", "high_score"])
        .selectExpr("*", f"posexplode({spreads_expr}) AS (run, spread)")
        .selectExpr("run", "lang_index * spread AS x", "high_score AS y", "weight")
    )


def spread_sweep(
    scores: DataFrame,
    spreads: Sequence[int],
    initial_centres: Centres,
    base_spread: int,
    stop_rule: StopRule = StopRule(),
) -> DataFrame:
    """Fit ``language_scores`` at each spread and measure the language purity of the clusters.

    ``initial_centres`` are defined at ``base_spread`` and rescaled to each run's spread.
    """
    weighted_df = prepare_at_spreads(scores, spreads)
    scales = (Fraction(spread, base_spread) for spread in spreads)
    centres_by_run = {
        run: {
            cluster_id: (int(cx * scale), cy)
            for cluster_id, (cx, cy) in initial_centres.items()
        }
        for run, scale in enumerate(scales)
    }
    fits = kmeans.fit_runs(weighted_df, centres_by_run, stop_rule, by="run")
    purity_df = (
        assign_runs(weighted_df, kmeans.final_centres(fits), by="run")
        .groupBy("run", "cluster_id", "x")
        .agg(expr("sum(weight) AS n"))
        .groupBy("run", "cluster_id")
        .agg(expr("max(n) AS dominant"), expr("sum(n) AS size"))
        .groupBy("run")
        .agg(
            expr("int(count(*)) AS n_clusters"),
            expr("int(count_if(dominant < size)) AS n_mixed"),
            expr("100D * sum(dominant) / sum(size) AS purity_percent"),
        )
    )
    runs_df = create_small_dataframe(
        scores.sparkSession,
        [(run, spread, fits[run].iteration) for run, spread in enumerate(spreads)],
        "run INT, spread INT, rounds INT",
    )
    return (
        runs_df.join(purity_df, "run", "left")
        .drop("run")
        .fillna(0, ["n_clusters", "n_mixed"])
    )
