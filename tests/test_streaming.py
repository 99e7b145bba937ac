"""Streaming jobs give the batch answer, whatever the batch boundaries, stops and replays."""

import random
from datetime import date
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests import sites
from tests.compare import assert_close, assert_matches_sql, rows, sql_rows
from tests.counters import measure_scan_and_shuffle
from tests.sites import answer, change, question
from threadlens import LanguageAxis, SettingsError
from threadlens.queries import sql, streams
from threadlens.sources import keyed_log
from threadlens.sources.dataset import SCHEMAS, Dataset
from threadlens.sources.text import read_dump_stream
from threadlens.streaming.aggregates import DailyActivity, HighScores, LatestPostings
from threadlens.streaming.clusters import ClusterTotals, LiveSummary, OnlineKMeans
from threadlens.streaming.ingest import DumpIngest
from threadlens.streaming.waits import FirstAnswerWait


class Delivery:
    """A site in which one table arrives file by file."""

    def __init__(self, spark, folder, name):
        tables = sites.odd_site()
        self.name = name
        self.pending = tables.pop(name)
        self.folder = sites.write_site(folder, tables)
        self.data = Dataset(spark, self.folder)

    def land(self, arriving):
        sites.land(self.folder, self.name, arriving)
        return self.data.stream(self.name)

    def check(self, new_job, statement, hidden=()):
        """Deliver in thirds to fresh jobs. The second third is stored, cut short and replayed."""
        for third in range(3):
            stream = self.land(self.pending[third::3])
            if third == 1:
                fail_after_write(new_job(), stream)
            assert_matches_sql(
                new_job().catch_up(stream).drop(*hidden), self.folder, statement
            )


def fail_after_write(job, stream):
    store = job.store

    def store_and_fail(batch, number):
        store(batch, number)
        raise InterruptedError("stopped before the batch was committed")

    job.store = store_and_fail
    with pytest.raises(StreamingQueryException, match="stopped before"):
        job.catch_up(stream)


@pytest.fixture
def delivery(spark, tmp_path):
    return partial(Delivery, spark, tmp_path / "site")


def test_high_scores(spark, delivery, output):
    delivery("postings").check(
        partial(HighScores, spark, output), streams.CURRENT_HIGH_SCORES_SQL
    )


def test_latest_postings(spark, delivery, output):
    job = partial(LatestPostings, spark, output)
    delivery("posting_feed").check(
        job, streams.LATEST_POSTINGS_SQL, hidden=["changed_at"]
    )


def test_daily_activity(spark, delivery, output):
    job = partial(DailyActivity, spark, output)
    delivery("posting_feed").check(job, streams.DAILY_ACTIVITY_SQL)


def test_first_answer_wait(spark, delivery, output):
    job = partial(FirstAnswerWait, spark, output)
    delivery("posting_feed").check(job, streams.FIRST_ANSWER_WAIT_SQL)


@pytest.mark.parametrize("large_batches", [False, True])
def test_live_summary(delivery, output, monkeypatch, large_batches):
    monkeypatch.setattr(keyed_log, "FILE_ROWS", 500)
    monkeypatch.setattr(keyed_log, "MAX_SOUGHT_KEYS", 0 if large_batches else 1000)
    feed = delivery("posting_feed")
    data = feed.data
    job = partial(
        LiveSummary, data.table("postings"), output, data.centres("tiers"), data.axis()
    )
    feed.check(job, streams.LIVE_SUMMARY_SQL, hidden=["lang_percent", "position"])


@pytest.fixture
def files_read(monkeypatch):
    """Collects the files that logs are asked for, and makes those files small."""
    found = []
    read_files = keyed_log.KeyedLog._read_files

    def record(log, *arguments):
        stored = read_files(log, *arguments)
        found.extend(stored.inputFiles())
        return stored

    monkeypatch.setattr(keyed_log, "FILE_ROWS", 100)
    monkeypatch.setattr(keyed_log.KeyedLog, "_read_files", record)
    return found


def list_output_files(output):
    return list(Path(output).glob("*/run-*/*.parquet"))


def test_one_change_to_the_summary_reads_few_files(table, delivery, output, files_read):
    export = [
        row for key in range(1000) for row in (question(key), answer(-1 - key, key, 1))
    ]
    job = LiveSummary(
        table("postings", export), output, {0: (0, 0), 1: (0, 99)}, LanguageAxis()
    )
    stream = delivery("posting_feed").land([change(1, 0, "edit", answer(-8, 500, 80))])
    assert rows(job.catch_up(stream).select("cluster_size", "median_score")) == [
        (1, 80),
        (998, 1),
    ]
    assert 0 < len(files_read) <= len(list_output_files(output)) / 8


def test_the_summary_stores_little_of_wide_and_much_repeated_rows(
    table, delivery, output
):
    # Made-up tags that do not compress.
    export = [
        question(key, random.Random(key).randbytes(500).hex()) for key in range(1, 1000)
    ]
    export += [
        question(0),
        *[answer(-1, 0, 7)] * 5000,
        answer(-1, 0, 9),
        answer(-2, 0, 3),
    ]
    job = LiveSummary(table("postings", export), output, {0: (0, 0)}, LanguageAxis())
    stream = delivery("posting_feed").land([change(1, 0, "edit", answer(-1, 0, 1))])
    assert rows(job.catch_up(stream).select("cluster_size", "median_score")) == [(1, 3)]
    assert sum(path.stat().st_size for path in list_output_files(output)) < 50_000


def test_the_summary_passes_over_the_export_and_its_logs_few_times(
    spark, tmp_path, output
):
    export = [
        row for key in range(1000) for row in (question(key), answer(-1 - key, key, 1))
    ]
    feed = [change(1, 0, "edit", answer(-8, 500, 80))]
    site = sites.write_site(
        tmp_path / "site", {"postings": export, "posting_feed": feed}
    )
    data = Dataset(spark, site)
    job = LiveSummary(
        data.table("postings"), output, {0: (0, 0), 1: (0, 99)}, LanguageAxis()
    )
    summary, scanned, _ = measure_scan_and_shuffle(
        spark, lambda: job.catch_up(data.stream("posting_feed"))
    )
    assert rows(summary.select("cluster_size", "median_score")) == [(1, 80), (998, 1)]
    assert len(export) < scanned < 8 * len(export)


def test_the_summary_of_nulls_and_copies_under_deletes_alone(table, delivery, output):
    export = [
        question(1),
        question(1),
        answer(2, 1, 9),
        answer(2, 1, 9),
        answer(None, 1, 4),
    ]
    export += [question(None), question(3, None), answer(4, 3, 1), answer(5, None, 7)]
    job = LiveSummary(table("postings", export), output, {0: (0, 0)}, LanguageAxis())
    stream = delivery("posting_feed").land(
        [change(1, 0, "delete", answer(2, 1, 9))] * 2
    )
    assert rows(job.catch_up(stream).select("cluster_size", "median_score")) == [(1, 4)]


def test_one_create_reads_few_of_the_earlier_ones(spark, delivery, output, files_read):
    feed = delivery("posting_feed")
    job = FirstAnswerWait(spark, output)
    job.catch_up(
        feed.land([change(key, key, "create", question(key)) for key in range(2000)])
    )
    files_read.clear()
    states = job.catch_up(feed.land([change(-1, 2000, "create", answer(-1, 1990))]))
    counts = dict(rows(states.groupBy("status").count()))
    assert counts == {"answered": 1, "overdue": 1976, "waiting": 23}
    assert 0 < len(files_read) <= len(list_output_files(output)) / 8


def test_jobs_have_a_result_before_any_file_has_landed(spark, odd_site, tmp_path):
    def nothing(name):
        return spark.readStream.schema(SCHEMAS[name]).parquet(str(tmp_path / "landing"))

    (tmp_path / "landing").mkdir()
    data = Dataset(spark, odd_site)
    tiers = data.centres("tiers")
    live = LiveSummary(data.table("postings"), f"{tmp_path}/live", tiers, data.axis())
    exported = sql.summarise_clusters(
        sql.nearest(sql.select_question_points(), sql.centres("tiers"))
    )
    assert_matches_sql(
        live.catch_up(nothing("posting_feed")), odd_site, f"FROM {exported}"
    )
    for job in (DailyActivity, FirstAnswerWait, LatestPostings):
        assert (
            job(spark, f"{tmp_path}/{job.__name__}")
            .catch_up(nothing("posting_feed"))
            .isEmpty()
        )
    for job in (ClusterTotals, OnlineKMeans):
        model = job(spark, f"{tmp_path}/{job.__name__}", tiers).catch_up(
            nothing("points")
        )
        assert rows(model.select("n_points")) == [(0,)] * 45


def test_cluster_totals_label_each_point_once(spark, delivery, output):
    arriving = delivery("points")
    job = partial(ClusterTotals, spark, output, arriving.data.centres("tiers"))
    arriving.check(job, streams.CLUSTER_TOTALS_SQL)
    assert rows(job().labelled_points().drop("cluster_id")) == sorted(
        sites.edge_case_points()
    )


def test_one_run_works_through_many_batches(spark, odd_site, output):
    job = HighScores(spark, output)
    query = job.start(Dataset(spark, odd_site).stream("postings", bytes_per_batch=1))
    query.awaitTermination()
    assert query.lastProgress.batchId == 2
    assert_matches_sql(job.result(), odd_site, streams.CURRENT_HIGH_SCORES_SQL)


def test_a_question_goes_from_waiting_to_overdue_and_is_corrected_late(
    spark, delivery, output
):
    feed = delivery("posting_feed")
    job = FirstAnswerWait(spark, output)
    too_early = answer(2, 1)
    elsewhere = answer(3, None)
    stages = [
        (
            [change(1, 10, "create", question(1)), change(2, 5, "create", too_early)],
            "waiting",
        ),
        (
            [change(3, 34, "create", elsewhere), change(4, 99, "edit", elsewhere)],
            "waiting",
        ),
        ([change(5, 34.001, "create", elsewhere)], "overdue"),
    ]
    for arriving, status in stages:
        assert rows(job.catch_up(feed.land(arriving))) == [(1, None, None, status)]
    asked_earlier = [change(6, 4.9999, "create", question(1))]
    assert rows(job.catch_up(feed.land(asked_earlier))) == [(1, 2, 0, "answered")]


def test_days_are_utc_in_any_session(spark, tmp_path, output):
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    sites.land(tmp_path, "posting_feed", [change(1, 0, "create", question(1))])
    stream = Dataset(session, str(tmp_path)).stream("posting_feed")
    days = DailyActivity(session, output).catch_up(stream)
    assert rows(days) == [(date(2024, 3, 4), "create", 1, 1, 0, 0)]


def test_landing_text_files_are_loaded_exactly_once(spark, tmp_path, output):
    landing = tmp_path / "landing"
    landing.mkdir()
    # Made-up dump files, with a repeated, a blank and a corrupt line.
    (landing / "a.csv").write_text("1,1,,,0,Go\n1,1,,,0,Go\n\n")
    DumpIngest(spark, output).catch_up(read_dump_stream(spark, str(landing)))
    (landing / "b.csv").write_text("+2,2,,1,3\n5,3,,,0\n")
    (landing / "c.csv").write_text("2;4;;1;3\n")
    for _ in range(2):
        job = DumpIngest(spark, output)
        audit = job.catch_up(read_dump_stream(spark, str(landing), files_per_batch=1))
        assert rows(audit) == [
            ("a.csv", 2, 0, 0, 1),
            ("b.csv", 0, 1, 1, 0),
            ("c.csv", 0, 0, 0, 1),
        ]
    assert rows(job.loaded().postings().select("id")) == [(1,), (1,), (2,), (3,)]
    assert rows(job.loaded().quarantine().select("value")) == [("",), ("2;4;;1;3",)]


@pytest.mark.parametrize(
    ("decay", "mean", "weight"), [(1, 20, 3), (0.5, 25, 2), (0, 40, 1)]
)
def test_the_online_model_forgets_at_its_rate(
    spark, delivery, output, decay, mean, weight
):
    arriving = delivery("points")
    job = partial(OnlineKMeans, spark, output, {0: (0, 0), 1: (9000, -7)}, decay)
    job().catch_up(arriving.land([(1, 0, 5), (2, 0, 15)]))
    stream = arriving.land([(3, 0, 40)])
    fail_after_write(job(), stream)
    assert_close(
        rows(job().catch_up(stream)),
        [(0, 0, mean, 0.0, mean, weight, 3, 2), (1, 9000, -7, 9000.0, -7.0, 0.0, 0, 2)],
    )


def test_the_online_model_rejects_a_growing_memory(spark, output):
    with pytest.raises(SettingsError, match="decay"):
        OnlineKMeans(spark, output, {0: (0, 0)}, decay=1.5)


def test_numbered_deliveries_reach_the_online_model_in_order(spark, odd_site):
    model = streams.stream_point_deliveries(spark, odd_site).collect()
    sizes = sql_rows(
        odd_site, "SELECT delivery_no, count(*) FROM point_feed GROUP BY ALL"
    )
    remembered = sum(size * 0.9**age for age, (_, size) in enumerate(reversed(sizes)))
    assert {row.batches for row in model} == {len(sizes)}
    assert sum(row.weight for row in model) == pytest.approx(remembered)


def test_a_replay_feeds_the_online_model_every_point_once(spark, site):
    model = streams.stream_online_kmeans(spark, site).collect()
    assert len(model) == 45 and {row.batches for row in model} == {4}
    assert sum(row.n_points for row in model) == len(sql_rows(site, "FROM points"))
