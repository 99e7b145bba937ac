"""Machine learning models trained on the typed postings table."""

from pyspark.sql import DataFrame, SparkSession

from threadlens.learning import predictions
from threadlens.learning.mixture import fit_score_mixtures
from threadlens.learning.thread_kinds import cluster_threads
from threadlens.operators.points import language_scores
from threadlens.runtime import new_work_folder
from threadlens.sources.dataset import Dataset


def cluster_thread_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each answered question to one of eight clusters by its scores and answer count."""
    postings = Dataset(spark, data_dir).table("postings")
    return cluster_threads(postings, new_work_folder(spark, "thread-kinds"), kinds=8)


def score_mixture_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a three-component mixture model to each language's high scores."""
    data = Dataset(spark, data_dir)
    languages = data.languages()
    return fit_score_mixtures(
        language_scores(data.table("postings"), languages), languages
    )


def predict_question_answered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each question's held-out probability of having an answer."""
    data = Dataset(spark, data_dir)
    output_dir = new_work_folder(spark, "answered")
    return predictions.predict_answered(
        data.table("postings"), data.languages(), output_dir
    )


def predict_high_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the held-out prediction of ``ln(1 + high_score)`` for each answered question."""
    data = Dataset(spark, data_dir)
    output_dir = new_work_folder(spark, "high-score")
    return predictions.predict_high_score(
        data.table("postings"), data.languages(), output_dir
    )


def predict_accepted_answer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each candidate answer's held-out probability of being accepted."""
    postings = Dataset(spark, data_dir).table("postings")
    output_dir = new_work_folder(spark, "accepted")
    return predictions.predict_accepted(postings, output_dir).drop("n_answers")
