"""Streaming jobs that process all available files of a table and then stop."""

from pyspark.sql import Column, DataFrame, SparkSession

from threadlens.queries import sql
from threadlens.runtime import new_work_folder
from threadlens.sources.dataset import Dataset
from threadlens.sources.replay import compute_range_bucket, replay_as_stream
from threadlens.streaming.aggregates import DailyActivity, HighScores, LatestPostings
from threadlens.streaming.clusters import ClusterTotals, LiveSummary, OnlineKMeans
from threadlens.streaming.ingest import DumpIngest
from threadlens.streaming.waits import FirstAnswerWait


def stream_ingest_dump(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest dump lines exactly once as files arrive and return audit counts per dump file."""
    job = DumpIngest(spark, new_work_folder(spark, "dump-ingest"))
    return job.catch_up(Dataset(spark, data_dir).stream("posting_lines"))


LOAD_AUDIT_SQL = f"""
SELECT dump_file,
       count(*) FILTER (reason IS NULL AND posting_type = 1) AS n_questions,
       count(*) FILTER (reason IS NULL AND posting_type = 2) AS n_answers,
       count(*) FILTER (reason IS NULL AND posting_type NOT IN (1, 2)) AS n_other,
       count(reason) AS n_malformed
FROM {sql.CLASSIFIED_LINES_SQL} GROUP BY dump_file
"""


def stream_high_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each question's highest answer score, allowing for out-of-order postings."""
    job = HighScores(spark, new_work_folder(spark, "high-scores"))
    return job.catch_up(Dataset(spark, data_dir).stream("postings"))


CURRENT_HIGH_SCORES_SQL = f"""
SELECT question_id, tag, high_score FROM {sql.questions()} WHERE high_score IS NOT NULL
"""


def stream_cluster_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign incoming points to the 'tiers' centres and track each cluster's size and drift."""
    dataset = Dataset(spark, data_dir)
    job = ClusterTotals(
        spark, new_work_folder(spark, "cluster-totals"), dataset.centres("tiers")
    )
    return job.catch_up(dataset.stream("points"))


CLUSTER_TOTALS_SQL = f"""
SELECT cluster_id, count(x) AS n_points, (sum(x) // count(x))::BIGINT AS mean_x,
       (sum(y) // count(y))::BIGINT AS mean_y, (mean_x - cx) ** 2 + (mean_y - cy) ** 2 AS drift
FROM {sql.centres("tiers")}
LEFT JOIN {sql.nearest("points", sql.centres("tiers"))} USING (cluster_id, cx, cy)
GROUP BY cluster_id, cx, cy
"""


def stream_latest_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest state of each posting in the change feed, including deleted postings."""
    job = LatestPostings(spark, new_work_folder(spark, "latest-postings"))
    return job.catch_up(Dataset(spark, data_dir).stream("posting_feed")).drop(
        "changed_at"
    )


LATEST_POSTINGS_SQL = f"""
SELECT id, change_id, change_kind = 'delete' AS deleted, posting_type, accepted_answer, parent_id,
       score, tag
FROM {sql.LATEST_CHANGES_SQL}
"""


def stream_cluster_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the 'tiers' cluster summary up to date from the change feed."""
    dataset = Dataset(spark, data_dir)
    work_dir = new_work_folder(spark, "live-summary")
    job = LiveSummary(
        dataset.table("postings"), work_dir, dataset.centres("tiers"), dataset.axis()
    )
    return job.catch_up(dataset.stream("posting_feed")).drop("lang_percent", "position")


LIVE_SUMMARY_SQL = f"""
SELECT cluster_id, cluster_size, lang, lang_percent_exact, median_score
FROM {sql.summarise_clusters(sql.nearest(sql.select_question_points(sql.MERGED_POSTINGS), sql.centres("tiers")))}
"""


def stream_daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count deduplicated changes by event date and change kind, including all late arrivals."""
    job = DailyActivity(spark, new_work_folder(spark, "daily-activity"))
    return job.catch_up(Dataset(spark, data_dir).stream("posting_feed"))


DAILY_ACTIVITY_SQL = """
SELECT make_timestamp(epoch_us(changed_at))::DATE AS day, change_kind, count(*) AS n_changes,
       count(*) FILTER (posting_type = 1) AS n_questions,
       count(*) FILTER (posting_type = 2) AS n_answers,
       count(*) FILTER (epoch_us(arrived_at) - epoch_us(changed_at) > 3600000000) AS n_late
FROM (SELECT DISTINCT * FROM posting_feed) GROUP BY ALL
"""


def stream_first_answer_wait(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each new question's first answer within 24 hours, or mark it overdue or waiting."""
    job = FirstAnswerWait(spark, new_work_folder(spark, "first-answers"))
    return job.catch_up(Dataset(spark, data_dir).stream("posting_feed"))


FIRST_ANSWER_WAIT_SQL = """
WITH creates AS (
    SELECT *, epoch_us(changed_at) AS moment FROM posting_feed WHERE change_kind = 'create'),
asked AS (
    SELECT id AS question_id, min(moment) AS since, min(moment) + 86400000000 AS due
    FROM creates WHERE posting_type = 1 GROUP BY id)
SELECT question_id, id AS answer_id, (moment - since) // 1000000 AS wait_seconds,
       CASE WHEN id IS NOT NULL THEN 'answered'
            WHEN (SELECT max(moment) FROM creates) > due THEN 'overdue'
            ELSE 'waiting' END AS status
FROM asked LEFT JOIN (FROM creates WHERE posting_type = 2)
     ON parent_id = question_id AND moment >= since AND moment <= due
QUALIFY row_number() OVER (PARTITION BY question_id ORDER BY moment, id) = 1
"""


def stream_online_kmeans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit online k-means to all points, initialised from the 'tiers' centres.

    Points are replayed in four batches of ascending id ranges. Each batch is processed by a new
    run that resumes from the saved model.
    """
    dataset = Dataset(spark, data_dir)
    points = dataset.table("points")
    return _fit_online_kmeans(
        dataset, points, compute_range_bucket(points, "question_id", 4)
    )


def stream_point_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit online k-means from the 'tiers' centres, tracking drift over ``delivery_no`` batches."""
    dataset = Dataset(spark, data_dir)
    feed = dataset.table("point_feed")
    return _fit_online_kmeans(dataset, feed, feed["delivery_no"])


def _fit_online_kmeans(
    dataset: Dataset, points: DataFrame, batch_col: Column
) -> DataFrame:
    centres = dataset.centres("tiers")
    work_dir = new_work_folder(dataset.spark, "online-kmeans")
    for stream in replay_as_stream(points, batch_col, f"{work_dir}/landing"):
        OnlineKMeans(dataset.spark, work_dir, centres).catch_up(stream)
    return OnlineKMeans(dataset.spark, work_dir, centres).result()
