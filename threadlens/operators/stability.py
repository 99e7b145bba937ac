"""Assess cluster stability by refitting on bootstrap resamples."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import cos, expr, ln, pi, sqrt

from threadlens.config import DEFAULT_SEED, StopRule
from threadlens.errors import SettingsError
from threadlens.functions.scalars import deterministic_uniform
from threadlens.operators import kmeans
from threadlens.operators.assignment import assign, assign_runs
from threadlens.operators.centres import Centres, centres_table
from threadlens.operators.ranking import top_per_group
from threadlens.runtime import cut_lineage, create_small_dataframe

# Hennig (2007): a cluster is stable if its mean Jaccard similarity is at least STABLE_JACCARD,
# and is dissolved in a resample if its best match scores at most DISSOLVED_JACCARD.
STABLE_JACCARD = 0.75
DISSOLVED_JACCARD = 0.5


def resample(
    weighted_df: DataFrame, resamples: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate Poisson bootstrap resamples of weighted points, numbered from 1 in ``run``.

    Sampling each of ``w`` identical points Poisson(1) times is equivalent to sampling their
    coordinate Poisson(w) times, so the original rows are not needed. Weights are drawn using the
    normal expansion of the Poisson quantile (Giles, 2016).
    """
    u1, u2 = (
        deterministic_uniform(seed, "run", "x", "y", str(salt)) for salt in (1, 2)
    )
    standard_normal = sqrt(-2 * ln(u1)) * cos(2 * pi() * u2)
    poisson_expr = "weight + sqrt(weight) * z + (2 + z * z) / 6 - z * (2 + z * z) / (72 * sqrt(weight))"
    return (
        weighted_df.selectExpr("*", f"explode(sequence(1, {resamples})) AS run")
        .withColumn("z", standard_normal)
        .selectExpr("run", "x", "y", f"floor({poisson_expr}) AS weight")
        .filter("weight > 0")
    )


def bootstrap_stability(
    weighted_df: DataFrame,
    initial_centres: Centres,
    resamples: int = 20,
    stop_rule: StopRule = StopRule(),
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Compute bootstrap stability metrics, with one row per fitted centre.

    The prepared points and all resamples are fitted from ``initial_centres`` in the same Spark
    jobs. Each original cluster is matched to the most similar cluster in each refit, by Jaccard
    similarity over the original points. The standard deviations and the 90% interval describe
    the matched centres. Metrics are null for empty clusters.
    """
    if resamples < 2:
        raise SettingsError(f"a bootstrap takes at least 2 resamples, got {resamples}")
    spark = weighted_df.sparkSession
    all_runs_df = weighted_df.selectExpr("0 AS run", "x", "y", "weight").union(
        resample(weighted_df, resamples, seed)
    )
    centres_by_run = dict.fromkeys(range(resamples + 1), initial_centres)
    refits = kmeans.final_centres(
        kmeans.fit_runs(cut_lineage(all_runs_df), centres_by_run, stop_rule, by="run")
    )
    original_centres = refits.pop(0)
    refit_centres_df = create_small_dataframe(
        spark,
        [
            (run, cluster_id, *coords)
            for run, centres in refits.items()
            for cluster_id, coords in centres.items()
        ],
        "run INT, cluster_id BIGINT, cx BIGINT, cy BIGINT",
    )
    metrics_df = (
        _best_matches(weighted_df, original_centres, refits)
        .join(refit_centres_df, ["run", "cluster_id"])
        .groupBy("original_id", "n_points")
        .agg(
            expr("avg(jaccard) AS mean_jaccard"),
            expr(f"avg(int(jaccard <= {DISSOLVED_JACCARD})) AS dissolved_share"),
            expr(f"avg(jaccard) >= {STABLE_JACCARD} AS stable"),
            expr("stddev(cx) AS cx_stddev"),
            expr("stddev(cy) AS cy_stddev"),
            expr("percentile(cy, 0.05) AS cy_low"),
            expr("percentile(cy, 0.95) AS cy_high"),
        )
        .withColumnRenamed("original_id", "cluster_id")
    )
    stability_df = centres_table(spark, original_centres).join(
        metrics_df, "cluster_id", "left"
    )
    return stability_df.fillna(0, ["n_points"])


def _best_matches(
    weighted_df: DataFrame, original_centres: Centres, refits: dict[int, Centres]
) -> DataFrame:
    """Match each original cluster to the cluster with the highest Jaccard similarity per refit."""
    labelled_df = assign(weighted_df, original_centres).withColumnRenamed(
        "cluster_id", "original_id"
    )
    overlaps_df = (
        assign_runs(labelled_df.drop("distance"), refits)
        .groupBy("run", "original_id", "cluster_id")
        .agg(expr("sum(weight) AS shared"))
        .selectExpr(
            "*",
            "sum(shared) OVER (PARTITION BY run, original_id) AS n_points",
            "sum(shared) OVER (PARTITION BY run, cluster_id) AS n_refit",
        )
        .selectExpr("*", "shared / (n_points + n_refit - shared) AS jaccard")
    )
    return top_per_group(
        overlaps_df, ["run", "original_id"], ["-jaccard", "cluster_id"], 1
    )
