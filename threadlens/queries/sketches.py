"""Approximate queries backed by bounded-memory sketches."""

from pyspark.sql import DataFrame, SparkSession

from threadlens.operators.sketches import cluster_quantiles, heavy_threads
from threadlens.plans.feed import record_thread_activity
from threadlens.runtime import new_work_folder
from threadlens.sources.dataset import Dataset


def approx_cluster_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles and the 90th and 99th percentiles of each 'tiers' cluster's scores."""
    data = Dataset(spark, data_dir)
    return cluster_quantiles(data.table("points"), data.centres("tiers"))


def approx_distinct_threads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct active threads per day and trailing week from persisted daily sketches."""
    feed = Dataset(spark, data_dir).table("posting_feed")
    return record_thread_activity(feed, new_work_folder(spark, "thread-sketches"))


def approx_heavy_threads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter threads (more than 0.04% of all answers) that could cause join skew."""
    return heavy_threads(Dataset(spark, data_dir).table("postings"), share=0.0004)


HEAVY_THREADS_SQL = """
SELECT parent_id, count(*) AS answer_rows, (sum(count(*)) OVER ())::BIGINT AS total_answers
FROM postings WHERE posting_type = 2 AND parent_id IS NOT NULL
GROUP BY parent_id QUALIFY answer_rows > 0.0004 * total_answers
"""
