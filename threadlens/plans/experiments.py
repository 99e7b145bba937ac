"""K-means experiments: parameter sweeps, initialisation strategies and coreset fits."""

import logging
from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col, lit

from threadlens.config import DEFAULT_SEED, StopRule
from threadlens.errors import SettingsError
from threadlens.operators import kmeans
from threadlens.operators.assignment import assign
from threadlens.operators.centres import (
    Centres,
    centres_table,
    fits_in_memory,
    collect_or_store_centres,
)
from threadlens.operators.coresets import build_coreset
from threadlens.operators.evaluation import inertia
from threadlens.operators.fitting import describe_fit, fit_any_k
from threadlens.operators.points import language_scores, rows_per_language
from threadlens.operators.run_settings import validate_runs, seed_runs
from threadlens.operators.sampling import uniform_seeds
from threadlens.operators.tuning import compare_starts, prepare_at_spreads
from threadlens.runtime import (
    cached,
    cut_lineage,
    create_small_dataframe,
    materialise_to_parquet,
)
from threadlens.sources.versions import VersionedTable

_FITTED_CENTRE_SCHEMA = (
    "cluster_id BIGINT, seed_question_id BIGINT, cx BIGINT, cy BIGINT, cluster_size BIGINT,"
    " rounds INT"
)

log = logging.getLogger(__name__)


def fit_each_setting(
    postings: DataFrame,
    run_configs: DataFrame,
    languages: Sequence[str],
    output: str,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Fit every valid run configuration with a single scan of the postings.

    Runs are batched so that each batch's centres fit in memory. A run that exceeds the limit is
    fitted separately, with its centres in a DataFrame. All centres are written to
    ``output/centres`` and the stored table is returned. Invalid runs are written to
    ``output/skipped`` with their validation result.
    """
    spark = postings.sparkSession
    results = [
        create_small_dataframe(spark, [], f"run_name STRING, {_FITTED_CENTRE_SCHEMA}")
    ]
    with cached(language_scores(postings, languages)) as scores:
        language_counts = rows_per_language(scores, languages)
        validated_runs = validate_runs(run_configs, language_counts)
        VersionedTable(spark, f"{output}/skipped").write(
            validated_runs.filter("verdict != 'ok'")
        )
        seeds = seed_runs(validated_runs, scores, language_counts, seed)
        for batch in _batch_runs_by_memory(
            validated_runs.filter("verdict = 'ok'").collect()
        ):
            weighted_points = prepare_at_spreads(scores, [run.spread for run in batch])
            batch_seeds = seeds.filter(
                col("run_name").isin([run.run_name for run in batch])
            )
            if fits_in_memory(batch[0].k):
                results.append(
                    materialise_to_parquet(
                        _fit_run_batch(weighted_points, batch, batch_seeds.collect())
                    )
                )
            else:
                results.append(_fit_single_run(weighted_points, batch[0], batch_seeds))
    return VersionedTable(spark, f"{output}/centres").write(
        reduce(DataFrame.union, results)
    )


def _batch_runs_by_memory(runs: Iterable[Row]) -> Iterator[list[Row]]:
    batch, centre_count = [], 0
    for run in sorted(runs, key=lambda run: (run.k, run.run_name)):
        if batch and not fits_in_memory(centre_count + run.k):
            yield batch
            batch, centre_count = [], 0
        batch.append(run)
        centre_count += run.k
    if batch:
        yield batch


def _fit_run_batch(
    weighted_points: DataFrame, runs: list[Row], seeds: list[Row]
) -> DataFrame:
    """Fit a batch and return one row per seed. The points' ``run`` column indexes into ``runs``."""
    run_indices = {run.run_name: index for index, run in enumerate(runs)}
    stop_rules = {
        index: StopRule(run.eta, run.max_iter) for index, run in enumerate(runs)
    }
    initial_centres: dict[int, Centres] = {index: {} for index in stop_rules}
    for seed in seeds:
        initial_centres[run_indices[seed.run_name]][seed.cluster_id] = (
            seed.cx,
            seed.cy,
        )

    fits = kmeans.fit_runs(weighted_points, initial_centres, stop_rules, by="run")
    sizes = kmeans.ClusterSums(weighted_points, by="run").sizes(
        kmeans.final_centres(fits)
    )

    def build_result_row(seed: Row) -> tuple:
        index = run_indices[seed.run_name]
        cluster_id = seed.cluster_id
        values = (
            *fits[index].centres[cluster_id],
            sizes[index][cluster_id],
            fits[index].iteration,
        )
        return seed.run_name, cluster_id, seed.question_id, *values

    rows = sorted(map(build_result_row, seeds))
    schema = f"run_name STRING, {_FITTED_CENTRE_SCHEMA}"
    return create_small_dataframe(weighted_points.sparkSession, rows, schema).coalesce(
        1
    )


def _fit_single_run(
    weighted_points: DataFrame, run: Row, seeds: DataFrame
) -> DataFrame:
    initial_centres = seeds.select("cluster_id", "cx", "cy")
    fit = fit_any_k(weighted_points, initial_centres, StopRule(run.eta, run.max_iter))
    return describe_fit(weighted_points, seeds, fit).select(
        lit(run.run_name).alias("run_name"), "*"
    )


def fit_from_uniform_sample(
    points: DataFrame,
    k: int,
    output: str,
    stop_rule: StopRule = StopRule(),
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Fit from ``k`` uniformly sampled points. Any ``k`` works if there are enough points.

    Writes all centres, including those of empty clusters, to ``output/centres`` and returns the
    stored table. ``k`` = 0 is valid only for empty input.
    """
    spark = points.sparkSession
    weighted_points = kmeans.prepare_points(points)
    target = VersionedTable(spark, f"{output}/centres")
    if k == 0 and weighted_points.isEmpty():
        return target.write(
            create_small_dataframe(
                spark, [], f"{_FITTED_CENTRE_SCHEMA}, converged BOOLEAN"
            )
        )
    if k <= 0:
        raise SettingsError(f"k must be positive, got {k}")
    seeds = uniform_seeds(points, k, seed, weighted_points)
    fit = fit_any_k(weighted_points, collect_or_store_centres(seeds), stop_rule)
    centres = describe_fit(weighted_points, seeds, fit)
    return target.write(centres.withColumn("converged", lit(fit.converged)))


def keep_best_start(
    points: DataFrame,
    initialisations: Mapping[str, Centres],
    output: str,
    stop_rule: StopRule = StopRule(),
) -> DataFrame:
    """Fit from each initialisation and write the lowest-inertia centres to ``output/centres``."""
    spark = points.sparkSession
    metrics, centres = compare_starts(
        kmeans.prepare_points(points), initialisations, stop_rule
    )
    is_best = "row_number() OVER (ORDER BY inertia, set_name) = 1 AS best"
    ranked = cut_lineage(
        metrics.selectExpr("set_name", "rounds", "n_clusters", "inertia", is_best)
    )
    for best in ranked.filter("best").take(1):
        log.info("start %s fits best, with inertia %.0f", best.set_name, best.inertia)
        best_centres = centres_table(spark, centres[best.set_name])
        VersionedTable(spark, f"{output}/centres").write(best_centres.coalesce(1))
    return ranked


def fit_on_coreset(
    points: DataFrame,
    initial_centres: Centres,
    output: str,
    size: int = 2000,
    stop_rule: StopRule = StopRule(),
) -> DataFrame:
    """Fit on a coreset of at most ``size`` weighted points and evaluate each centre on all points.

    The coreset is saved to ``output/summary`` for reuse by later fits.
    """
    spark = points.sparkSession
    with cached(kmeans.prepare_points(points)) as weighted_points:
        coreset = VersionedTable(spark, f"{output}/summary").write(
            build_coreset(weighted_points, initial_centres, size)
        )
    centres = kmeans.fit_coreset(coreset.toArrow(), initial_centres, stop_rule).centres
    metrics = inertia(assign(weighted_points, centres), ["cluster_id"]).drop(
        "n_clusters"
    )
    return centres_table(spark, centres).join(metrics, "cluster_id", "left").fillna(0)
