"""Queries that apply ``posting_feed`` changes to the exported postings, points and clusters."""

from pyspark.sql import DataFrame, SparkSession

from threadlens.operators import changes, kmeans
from threadlens.operators.points import build_points
from threadlens.plans.feed import (
    PostingStore,
    backfill_history,
    refit_model,
    refresh_points,
)
from threadlens.plans.point_table import point_table
from threadlens.queries import sql
from threadlens.runtime import new_work_folder, materialise_to_parquet
from threadlens.sources.dataset import Dataset
from threadlens.sources.models import ClusterModel

_POINTS_BEFORE = sql.select_question_points()
_POINTS_AFTER = sql.select_question_points(sql.MERGED_POSTINGS)


def _latest_changes(data: Dataset) -> DataFrame:
    return materialise_to_parquet(changes.latest_changes(data.table("posting_feed")))


def merge_posting_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the postings table, merge the change feed into it, and read back the result."""
    data = Dataset(spark, data_dir)
    store = PostingStore(spark, new_work_folder(spark, "merge"))
    store.begin(data.table("postings"))
    store.merge(data.table("posting_feed"))
    return store.read()


MERGED_POSTINGS_SQL = f"SELECT * FROM {sql.MERGED_POSTINGS}"


def refresh_point_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the point table, refresh it incrementally from the feed, and return the changes."""
    data = Dataset(spark, data_dir)
    postings = data.table("postings")
    axis = data.axis()
    target = point_table(spark, new_work_folder(spark, "refresh"))
    target.replace(build_points(postings, axis))
    return refresh_points(target, postings, _latest_changes(data), axis)


POINT_CHANGES_SQL = f"""
SELECT question_id,
       CASE WHEN old.x IS NULL THEN 'added' WHEN new.x IS NULL THEN 'removed'
            ELSE 'moved' END AS change,
       old.x AS old_x, old.y AS old_y, new.x, new.y
FROM {_POINTS_BEFORE} AS old FULL JOIN {_POINTS_AFTER} AS new USING (question_id)
WHERE old.x IS DISTINCT FROM new.x OR old.y IS DISTINCT FROM new.y
"""


def cluster_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count questions by their 'tiers' cluster before and after applying the change feed."""
    data = Dataset(spark, data_dir)
    latest_changes = _latest_changes(data)
    points = changes.points_before_and_after(
        data.table("postings"), latest_changes, data.axis()
    )
    return changes.cluster_migration(points, data.centres("tiers"))


CLUSTER_MIGRATION_SQL = f"""
WITH old AS {sql.nearest(_POINTS_BEFORE, sql.centres("tiers"))},
new AS {sql.nearest(_POINTS_AFTER, sql.centres("tiers"))}
SELECT old.cluster_id AS old_cluster_id, new.cluster_id AS new_cluster_id, count(*) AS n_questions
FROM old FULL JOIN new USING (question_id) GROUP BY ALL
"""


def backfill_cluster_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill each 'tiers' cluster's end-of-day size, median score and new member count."""
    data = Dataset(spark, data_dir)
    postings = data.table("postings")
    feed = data.table("posting_feed")
    output_dir = new_work_folder(spark, "history")
    return backfill_history(
        postings, feed, data.centres("tiers"), data.axis(), output_dir
    )


CLUSTER_HISTORY_SQL = f"""
WITH dated AS (SELECT *, make_timestamp(epoch_us(changed_at))::DATE AS since FROM posting_feed),
days AS (
    SELECT unnest(generate_series(min(since) - 1, max(since), INTERVAL 1 DAY))::DATE AS day
    FROM dated),
latest AS (
    SELECT * FROM days JOIN dated ON since <= day
    QUALIFY row_number() OVER (PARTITION BY day, id ORDER BY changed_at DESC, change_id DESC) = 1),
states AS (
    SELECT * FROM (SELECT *, unnest((SELECT list(day) FROM days)) AS day FROM postings)
    ANTI JOIN latest USING (day, id)
    UNION ALL BY NAME
    SELECT * FROM latest WHERE change_kind <> 'delete'),
scored AS MATERIALIZED (
    SELECT day, question_id, lang_index * 50000 AS x, greatest(best, 0)::BIGINT AS y
    FROM (SELECT day, if(posting_type = 1, id, parent_id) AS question_id,
                 min(coalesce(tag, '')) FILTER (posting_type = 1) AS lang,
                 max(score) FILTER (posting_type = 2) AS best
          FROM states GROUP BY ALL)
    JOIN languages USING (lang) WHERE best IS NOT NULL),
labelled AS MATERIALIZED {sql.nearest("scored", sql.centres("tiers"))}
SELECT day, cluster_id, count(*) AS cluster_size, trunc(median(y))::BIGINT AS median_score,
       count(*) - count(stayed) AS n_entered
FROM labelled
LEFT JOIN (SELECT day + 1 AS day, question_id, cluster_id, true AS stayed FROM labelled)
USING (day, question_id, cluster_id)
WHERE day > (SELECT min(day) FROM days) GROUP BY ALL
"""


def refit_after_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a model from 'tiers', refit after the feed, and report centroid drift."""
    data = Dataset(spark, data_dir)
    postings = data.table("postings")
    axis = data.axis()
    path = new_work_folder(spark, "model")
    initial = kmeans.fit(
        kmeans.prepare_points(build_points(postings, axis)), data.centres("tiers")
    )
    ClusterModel(initial.centres, axis).save(spark, path)
    merged_postings = changes.apply_changes(postings, _latest_changes(data))
    return refit_model(path, build_points(merged_postings, axis))


REFIT_AFTER_FEED_SQL = f"""
WITH old AS MATERIALIZED {sql.fit_from_stored_centres(_POINTS_BEFORE, "tiers")}
SELECT cluster_id, old.cx AS old_cx, old.cy AS old_cy, new.cx, new.cy,
       (new.cx - old.cx) ** 2 + (new.cy - old.cy) ** 2 AS drift, new.rounds AS refit_rounds
FROM old JOIN {sql.select_fitted_centres(sql.cross_join_runs(_POINTS_AFTER, "old"), "old")} AS new USING (cluster_id)
"""
