"""End-to-end tests for the batch jobs: outputs, data quality checks and restarts."""

from itertools import islice, pairwise
from pathlib import Path

import pytest

from tests import brute_force
from tests.compare import assert_close, rows, sql_rows
from tests.sites import answer, question
from threadlens import (
    DEFAULT_LANGUAGES,
    DataQualityError,
    LanguageAxis,
    Settings,
    SettingsError,
    StopRule,
)
from threadlens.operators.centres import centres_table, collect_centres
from threadlens.plans import experiments
from threadlens.plans.clustering import cluster_dump, cluster_points, fit_record
from threadlens.plans.ingest import LoadedDump, ingest_dump
from threadlens.plans.point_table import build_point_table, point_table
from threadlens.plans.releases import ModelRegistry
from threadlens.plans.resumable_fit import ResumableFit
from threadlens.queries import fits, jobs, quality, sql
from threadlens.sources.models import ClusterModel
from threadlens.sources.versions import VersionedTable

AXIS = LanguageAxis()
SQUARES = [(0, n * n) for n in range(40)]
LOW_INITIAL_CENTRES = {0: (0, 0), 1: (0, 1), 2: (0, 4)}


def points_by_question(site, postings, spread):
    statement = (
        f"SELECT question_id, lang_index, y FROM {sql.select_question_points(postings)}"
    )
    return {key: (index * spread, y) for key, index, y in sql_rows(site, statement)}


@pytest.fixture
def dump(tmp_path):
    """Write two synthetic files with a cross-file thread, a header row and two invalid postings."""
    dump_dir = tmp_path / "dump"
    dump_dir.mkdir()
    (dump_dir / "a.csv").write_text(
        "type,id\n1,1,,,0,Go\n1,2,,,0,Zig\n2,3,,2,8\n1,7,,,0,Nim\n"
    )
    (dump_dir / "b.csv").write_text("2,4,,1,5\n2,5,,,1\n4,6,,,0\n2,8,,7,1\n")
    return str(dump_dir)


@pytest.fixture(params=["small_site", "seedable_odd_site"])
def site(request):
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize(
    ("query", "postings", "spread"),
    [
        pytest.param(
            jobs.cluster_dump_to_report, sql.PARSED_POSTINGS, 50_000, id="dump"
        ),
        pytest.param(jobs.cluster_postings_to_report, "postings", 50_000, id="export"),
        pytest.param(jobs.cluster_postings_low_spread, "postings", 10, id="low spread"),
    ],
)
def test_report_matches_brute_force_from_sampled_seeds(
    spark, site, query, postings, spread
):
    actual = rows(query(spark, site))
    coords = points_by_question(site, postings, spread)
    seeds = [row[1] for row in actual]
    assert len(set(seeds)) == 45
    initial = {key: coords[seed] for key, seed in enumerate(seeds)}
    assert spread < 500 or all(
        x == key // 3 * spread for key, (x, _) in initial.items()
    )

    centres, _ = brute_force.fit(list(coords.values()), initial)
    members = brute_force.clusters(coords.values(), centres)
    axis = LanguageAxis(spread=spread)
    profiles = {
        key: brute_force.profile(cluster, axis) for key, cluster in members.items()
    }
    for position, key in enumerate(
        sorted(profiles, key=lambda key: (profiles[key][-1], key)), 1
    ):
        profiles[key] += (position,)
    empty_profile = (0, None, None, None, None, None)
    expected = [
        (key, seed, *centres[key], *profiles.get(key, empty_profile), len(coords))
        for key, seed in enumerate(seeds)
    ]
    assert_close(actual, expected)


def test_each_setting_is_fitted_independently(spark, site):
    assert_each_setting_matches_brute_force(spark, site)


def test_runs_exceeding_in_memory_centre_limit_are_fitted(
    spark, seedable_odd_site, monkeypatch
):
    monkeypatch.setattr("threadlens.operators.centres.MAX_CENTRES", 15)
    monkeypatch.setattr("threadlens.operators.assignment.TILE_ROWS", 12)
    assert_each_setting_matches_brute_force(spark, seedable_odd_site)


def assert_each_setting_matches_brute_force(spark, site):
    actual = rows(jobs.cluster_each_setting(spark, site))
    valid = (
        f"SELECT run_name FROM ({quality.CHECK_RUN_SETTINGS_SQL}) WHERE verdict = 'ok'"
    )
    expected = []
    for name, spread, k, *stop in sql_rows(
        site, f"FROM run_settings WHERE run_name IN ({valid})"
    ):
        coords = points_by_question(site, "postings", spread)
        seeds = [row[2] for row in actual if row[0] == name]
        assert len(set(seeds)) == k
        initial = {key: coords[seed] for key, seed in enumerate(seeds)}
        centres, iterations = brute_force.fit(list(coords.values()), initial, *stop)
        members = brute_force.clusters(coords.values(), centres)
        expected += [
            (name, key, seed, *centres[key], len(members.get(key, [])), iterations)
            for key, seed in enumerate(seeds)
        ]
    assert actual == expected


def test_skipped_runs_are_recorded_without_blocking_valid_runs(spark, table, output):
    postings = [
        row for key in range(50) for row in (question(key), answer(-1, key, key))
    ]
    run_settings = [
        ("fine", 10, 15, 20.0, 1),
        ("flat", 0, 15, 20.0, 1),
        ("huge", 10, 45, 20.0, 1),
        ("uneven", 10, 16, 20.0, 1),
        ("wide", 500, 15, 20.0, 1),
    ]
    fitted = experiments.fit_each_setting(
        table("postings", postings),
        table("run_settings", run_settings),
        DEFAULT_LANGUAGES,
        output,
    )
    assert rows(fitted.groupBy("run_name").count()) == [("fine", 15), ("huge", 45)]
    skipped = (
        VersionedTable(spark, f"{output}/skipped").read().select("run_name", "verdict")
    )
    assert rows(skipped) == [
        ("flat", "bad_spread"),
        ("uneven", "bad_k"),
        ("wide", "too_few_points"),
    ]


def test_job_publishes_all_outputs(spark, dump, output):
    axis = LanguageAxis(("Zig", "Go"), spread=1000)
    cluster_dump(spark, dump, output, Settings(axis, k=2), expected_points=2)

    malformed = LoadedDump.open(spark, f"{output}/loaded").quarantine()
    assert rows(malformed) == [("a.csv", "type,id", "too_few_fields")]
    invalid = (
        VersionedTable(spark, f"{output}/quarantine")
        .read()
        .select("id", "tag", "reason")
    )
    assert rows(invalid) == [
        (5, None, "answer_without_parent"),
        (7, "Nim", "question_without_language"),
    ]
    assert rows(point_table(spark, output).read()) == [(1, 1000, 5), (2, 0, 8)]
    model = ClusterModel.load(spark, f"{output}/model")
    assert model == ClusterModel({0: (0, 8), 1: (1000, 5)}, axis)
    (report,) = Path(output).glob("report/*/*.txt")
    clusters = [line.split()[:2] for line in report.read_text().splitlines()[3:]]
    assert clusters == [["5", "Go"], ["8", "Zig"]]


@pytest.mark.parametrize("most_centres", [250_000, 2], ids=["in memory", "on tables"])
def test_job_records_fit_trace_and_outcome(
    spark, points, output, monkeypatch, most_centres
):
    monkeypatch.setattr("threadlens.operators.centres.MAX_CENTRES", most_centres)
    settings = Settings(LanguageAxis(("Go",)), k=3, stop=StopRule(eta=0, max_iter=2))
    summary = rows(cluster_points(points(SQUARES), output, settings))
    history = [{key: SQUARES[seed] for key, seed, *_ in summary}]
    history += [
        brute_force.fit(SQUARES, history[0], 0, max_iter)[0] for max_iter in (1, 2)
    ]
    shifts = [
        (iteration, key, *old[key], *new[key], brute_force.distance(old[key], new[key]))
        for iteration, (old, new) in enumerate(pairwise(history), start=1)
        for key in old
    ]
    assert [
        row[:7] for row in rows(VersionedTable(spark, f"{output}/trace").read())
    ] == shifts
    assert {row[0]: row[2:4] for row in summary} == history[2]
    saved_centres = centres_table(
        spark, ClusterModel.load(spark, f"{output}/model").centres
    )
    assert rows(saved_centres) == [(key, *centre) for key, centre in history[2].items()]
    expected = {
        "k": 3,
        "max_iter": 2,
        "n_points": 40,
        "rounds": 2,
        "outcome": "round_limit",
        "shift": sum(shift[-1] for shift in shifts[3:]),
        "inertia": brute_force.inertia(SQUARES, history[2]),
    }
    assert expected.items() <= fit_record(spark, output).items()


def test_only_a_finished_and_converged_run_is_released(spark, points, output):
    registry = ModelRegistry(spark, output)
    points_df = points(SQUARES)
    registry.run(points_df, Settings(stop=StopRule(max_iter=1)), LOW_INITIAL_CENTRES)
    with pytest.raises(FileNotFoundError, match="no model is released"):
        registry.current_model()
    centres, iterations = brute_force.fit(SQUARES, LOW_INITIAL_CENTRES)
    registry.run(
        points_df, Settings(stop=StopRule(max_iter=iterations)), LOW_INITIAL_CENTRES
    )
    with pytest.raises(DataQualityError):
        registry.run(points_df, Settings())
    registry.run(points_df, Settings(stop=StopRule(max_iter=2)), LOW_INITIAL_CENTRES)
    assert rows(
        registry.history().select("run_no", "rounds", "outcome", "released_run_no")
    ) == [
        (1, 1, "round_limit", None),
        (2, iterations, "converged", 2),
        (3, 2, "round_limit", 2),
    ]
    assert ModelRegistry(spark, output).current_model().centres == centres
    assert len(list(Path(output).glob("*/report/*/*.txt"))) == 3


def test_kmeans_fit_any_k_fits_one_centre_per_ten_points(spark, site):
    actual = rows(fits.kmeans_fit_any_k(spark, site))
    coords = {key: (x, y) for key, x, y in sql_rows(site, "FROM points")}
    seeds = [row[1] for row in actual]
    assert len(set(seeds)) == -(-len(coords) // 10)
    initial = {key: coords[seed] for key, seed in enumerate(seeds)}
    centres, iterations = brute_force.fit(list(coords.values()), initial)
    members = brute_force.clusters(coords.values(), centres)
    assert actual == [
        (key, seed, *centres[key], len(members.get(key, [])), iterations, True)
        for key, seed in enumerate(seeds)
    ]


def test_k_is_validated_against_point_count(points, output):
    assert (
        experiments.fit_from_uniform_sample(points(SQUARES), 40, output).count() == 40
    )
    assert experiments.fit_from_uniform_sample(points([]), 0, output).count() == 0
    for k, error in ((41, DataQualityError), (0, SettingsError)):
        with pytest.raises(error):
            experiments.fit_from_uniform_sample(points(SQUARES), k, output)


def test_invalid_k_fails_before_reading_input(spark, dump, output):
    with pytest.raises(SettingsError):
        cluster_dump(spark, dump, output, Settings(k=44))
    assert not Path(output).exists()


def test_questions_and_answers_are_written_to_separate_partitions(spark, dump, output):
    loaded = ingest_dump(spark, dump, output)
    assert rows(loaded.postings("question").select("id")) == [(1,), (2,), (7,)]
    (partition_dir,) = Path(output).glob("*/section=postings/kind=answer")
    assert rows(spark.read.parquet(str(partition_dir)).select("id")) == [
        (3,),
        (4,),
        (5,),
        (8,),
    ]
    assert rows(loaded.audit()) == [("a.csv", 3, 1, 0, 1), ("b.csv", 0, 3, 1, 0)]


def test_ingest_is_atomic_and_idempotent(spark, dump, output):
    expected = rows(ingest_dump(spark, dump, output).postings())
    with pytest.raises(DataQualityError, match="a.csv"):
        ingest_dump(spark, f"{dump}/a.csv", output, strict=True)
    assert rows(LoadedDump.open(spark, output).postings()) == expected
    assert rows(ingest_dump(spark, dump, output).postings()) == expected


@pytest.mark.parametrize(
    ("extra", "options", "message"),
    [
        ([answer(5, None)], {"strict": True}, "answer_without_parent"),
        ([answer(5, 3)], {"strict": True}, "question_without_language"),
        ([question(5), answer(6, 5)], {"expected_points": 1}, "found 2"),
    ],
)
def test_failed_build_preserves_previous_points(
    spark, table, output, extra, options, message
):
    valid_rows = [question(1), answer(2, 1, 4), question(3, "unknown but unanswered")]
    build_point_table(
        table("postings", valid_rows), output, AXIS, strict=True, expected_points=1
    )
    invalid_df = table("postings", [*valid_rows, answer(4, 1, 9), *extra])
    with pytest.raises(DataQualityError, match=message):
        build_point_table(invalid_df, output, AXIS, **options)
    assert rows(point_table(spark, output).read()) == [(1, 50_000, 4)]
    build_point_table(invalid_df, output, AXIS)
    assert rows(point_table(spark, output).read())[0] == (1, 50_000, 9)


@pytest.mark.parametrize("limit", [2, 5, 120])
def test_resumed_fit_matches_uninterrupted_fit(spark, points, output, limit):
    first_run = ResumableFit(spark, output)
    first_run.begin(points(SQUARES), LOW_INITIAL_CENTRES, StopRule(max_iter=limit))
    list(islice(first_run.steps(), 3))
    # Simulate a checkpoint left partially written when the run was interrupted.
    partial_checkpoint = Path(output, "progress", "v0000000004-unfinished")
    partial_checkpoint.mkdir()
    (partial_checkpoint / "document.json").write_text('{"iteration": 4, "cen')

    second_run = ResumableFit(spark, output)
    second_run.begin(points([]), {0: (9, 9)})
    centres, n_iter = brute_force.fit(SQUARES, LOW_INITIAL_CENTRES, max_iter=limit)
    expected = [
        (key, *centre, n_iter, max(n_iter - 3, 0)) for key, centre in centres.items()
    ]
    assert rows(second_run.finish()) == expected


def test_best_fit_is_saved_with_ties_broken_by_name(spark, points, output):
    initial_sets = {
        "a": {0: (0, 0)},
        "c": LOW_INITIAL_CENTRES,
        "b": LOW_INITIAL_CENTRES,
    }
    metrics = experiments.keep_best_start(points(SQUARES), initial_sets, output)
    assert rows(metrics.select("set_name", "best")) == [
        ("a", False),
        ("b", True),
        ("c", False),
    ]
    saved_centres = collect_centres(VersionedTable(spark, f"{output}/centres").read())
    assert saved_centres == brute_force.fit(SQUARES, LOW_INITIAL_CENTRES)[0]
