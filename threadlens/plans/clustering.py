"""Main clustering pipeline: from typed or raw postings to a report of question clusters.

The job publishes these datasets in its output folder::

    loaded/        typed postings and malformed lines (text dump input only)
    quarantine/    answers without a parent and answered questions without a language
    points/        one point per answered question
    model/         the fitted centres, with languages and spread
    fit/           fit settings and metrics: iteration count, final shift, outcome, inertia
    trace/         total shift and per-centre movement for each iteration
    summary/       one row per centre
    report/        the fixed-width text report
    store/         the postings with all change feeds merged (created by the first update)
"""

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession

from threadlens.config import Settings, StopRule
from threadlens.errors import SettingsError
from threadlens.operators import kmeans
from threadlens.operators.assignment import assign
from threadlens.operators.centres import (
    AnyCentres,
    centres_table,
    collect_or_store_centres,
)
from threadlens.operators.evaluation import inertia
from threadlens.operators.fitting import fit_any_k
from threadlens.operators.points import decode_language
from threadlens.operators.sampling import seed_centres
from threadlens.operators.summary import (
    label_with_language,
    report_lines,
    summarise_clusters,
)
from threadlens.plans.feed import PostingStore, apply_feed
from threadlens.plans.ingest import ingest_dump
from threadlens.plans.point_table import build_point_table, point_table
from threadlens.sources.models import ClusterModel
from threadlens.sources.text import write_report
from threadlens.sources.versions import VersionedDocument, VersionedTable


def cluster_postings(
    postings: DataFrame,
    output: str,
    settings: Settings = Settings(),
    *,
    start: AnyCentres | None = None,
    strict: bool = False,
    expected_points: int | None = None,
) -> DataFrame:
    """Cluster answered questions by language and highest answer score, and return the summary.

    Centres are initialised from ``start`` if given, otherwise from ``settings.k`` randomly sampled
    questions. The summary has one row per centre; empty clusters have size 0 and null statistics.
    """
    _validate_run_config(postings.sparkSession, output, settings, start)
    points = build_point_table(postings, output, settings.axis, strict, expected_points)
    return cluster_points(points, output, settings, start)


def cluster_points(
    points: DataFrame,
    output: str,
    settings: Settings = Settings(),
    start: AnyCentres | None = None,
) -> DataFrame:
    """Run the fit and publish stages of ``cluster_postings`` on stored points, for any ``k``."""
    weighted_points = kmeans.prepare_points(points)
    seeds = None
    if start is None:
        seeds = seed_centres(points, settings, weighted_points)
        start = collect_or_store_centres(seeds)
    return _fit_and_publish(weighted_points, start, settings, output, seeds)


def fit_record(spark: SparkSession, output: str) -> dict:
    """Read the settings and metrics of the latest fit in an output folder."""
    return VersionedDocument(spark, f"{output}/fit").read()


def cluster_dump(
    spark: SparkSession,
    dump_path: str,
    output: str,
    settings: Settings = Settings(),
    *,
    start: AnyCentres | None = None,
    strict: bool = False,
    expected_points: int | None = None,
) -> DataFrame:
    """Ingest a folder of headerless text files and run ``cluster_postings`` on the result."""
    _validate_run_config(spark, output, settings, start)
    postings = ingest_dump(spark, dump_path, f"{output}/loaded", strict).postings()
    return cluster_postings(
        postings,
        output,
        settings,
        start=start,
        strict=strict,
        expected_points=expected_points,
    )


def update_clusters(
    snapshot: DataFrame, feed: DataFrame, output: str, stop_rule: StopRule = StopRule()
) -> DataFrame:
    """Apply a change feed to a completed job on ``snapshot``, and return the new summary.

    The fit warm-starts from the saved centres, so cluster ids are stable.
    """
    spark = snapshot.sparkSession
    model = ClusterModel.load(spark, f"{output}/model")
    store = PostingStore(spark, f"{output}/store")
    points = point_table(spark, output)
    store.begin(snapshot)
    apply_feed(store, points, feed, model.axis)
    weighted_points = kmeans.prepare_points(points.read())
    return _fit_and_publish(
        weighted_points, model.centres, Settings(model.axis, stop=stop_rule), output
    )


def _validate_run_config(
    spark: SparkSession, output: str, settings: Settings, start: AnyCentres | None
) -> None:
    """Fail fast on an invalid run configuration, before any data is scanned."""
    if PostingStore(spark, f"{output}/store").exists():
        raise SettingsError(
            f"{output} follows a feed; cluster a new export into a new folder"
        )
    if start is None:
        settings.centres_per_language()
    elif start == {}:
        raise SettingsError("the set of starting centres is empty")


def _fit_and_publish(
    weighted_points: DataFrame,
    start: AnyCentres,
    settings: Settings,
    output: str,
    seeds: DataFrame | None = None,
) -> DataFrame:
    """Fit, publish the metadata, trace, model, summary and report, and return the stored summary."""
    spark = weighted_points.sparkSession
    axis = settings.axis
    fit = fit_any_k(weighted_points, start, settings.stop, traced=True)
    labelled_points = label_with_language(weighted_points, fit.centres, axis)
    metrics = inertia(labelled_points, []).fillna(0).first()
    VersionedTable(spark, f"{output}/trace").write(fit.trace)
    VersionedDocument(spark, f"{output}/fit").write(
        {
            **asdict(axis),
            **asdict(settings.stop),
            **({} if seeds is None else {"k": settings.k, "seed": settings.seed}),
            **metrics.asDict(),
            "rounds": fit.rounds,
            "shift": fit.shift,
            "outcome": "converged" if fit.converged else "round_limit",
        }
    )
    ClusterModel(fit.centres, axis).save(spark, f"{output}/model")

    centres = centres_table(spark, fit.centres)
    if seeds is None:
        centres = centres.selectExpr("*", "bigint(NULL) AS question_id")
    else:
        centres = centres.join(seeds.select("cluster_id", "question_id"), "cluster_id")
    summary = centres.join(
        summarise_clusters(labelled_points), "cluster_id", "left"
    ).selectExpr(
        "cluster_id",
        "question_id AS seed_question_id",
        "cx",
        "cy",
        "coalesce(cluster_size, 0) AS cluster_size",
        "lang",
        "lang_percent_exact",
        "lang_percent",
        "median_score",
        "position",
        f"{metrics.n_points}L AS total_points",
    )
    stored_summary = VersionedTable(spark, f"{output}/summary").write(summary)
    write_report(report_lines(stored_summary), f"{output}/report")
    return stored_summary


def label_questions(points: DataFrame, model_path: str, output: str) -> DataFrame:
    """Label points with a saved model, publish them to ``output`` and return the stored table."""
    spark = points.sparkSession
    model = ClusterModel.load(spark, model_path)
    labelled_points = decode_language(assign(points, model.centres), model.axis)
    return VersionedTable(spark, output).write(
        labelled_points.selectExpr(
            "question_id", "lang", "y AS high_score", "cluster_id"
        )
    )
