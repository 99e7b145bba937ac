"""Queries that encode questions as points, and decode and sample those points."""

from pyspark.sql import DataFrame, SparkSession

from threadlens.operators import points, sampling
from threadlens.operators.run_settings import validate_runs, seed_runs
from threadlens.operators.threads import select_questions
from threadlens.queries import sql
from threadlens.runtime import cached
from threadlens.sources.dataset import Dataset


def encode_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each question row with its tag's vocabulary index, or null if there is no match."""
    data = Dataset(spark, data_dir)
    question_tags = select_questions(data.table("postings")).select(
        "question_id", "tag"
    )
    return points.encode_language(question_tags, data.languages())


ENCODE_LANGUAGE_SQL = """
SELECT id AS question_id, tag, lang_index
FROM postings LEFT JOIN languages ON lang = tag WHERE posting_type = 1
"""


def vectorize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each scored question with a known language as a point, without writing output."""
    data = Dataset(spark, data_dir)
    return points.build_points(data.table("postings"), data.axis())


VECTORIZE_SQL = f"SELECT question_id, x, y FROM {sql.select_question_points()}"


def decode_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language behind each point's x; null outside the vocabulary."""
    data = Dataset(spark, data_dir)
    return points.decode_language(data.table("points"), data.axis()).drop(*points.AXES)


DECODE_LANGUAGE_SQL = """
SELECT question_id, x // 50000 AS lang_index, lang
FROM points LEFT JOIN languages ON lang_index = x // 50000
"""


def sample_stratified(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample exactly three random points per language."""
    data = Dataset(spark, data_dir)
    sampled_points = sampling.sample_stratified(
        data.table("points"), data.axis(), size=3
    )
    return sampled_points.select("lang", "draw_no", "question_id", "x", "y")


def sample_uniform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample exactly 45 points uniformly from the whole table."""
    return sampling.sample_uniform(Dataset(spark, data_dir).table("points"), size=45)


def seed_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample the initial centroids for each valid row of ``run_settings``."""
    data = Dataset(spark, data_dir)
    languages = data.languages()
    with cached(points.language_scores(data.table("postings"), languages)) as scores:
        row_counts = points.rows_per_language(scores, languages)
        return seed_runs(
            validate_runs(data.table("run_settings"), row_counts), scores, row_counts
        )
