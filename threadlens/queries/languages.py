"""Queries that compare answer rates and scores across languages."""

from pyspark.sql import DataFrame, SparkSession

from threadlens.operators import language_stats
from threadlens.queries import sql
from threadlens.sources.dataset import Dataset


def language_answer_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the answer rate and the mean, median and maximum high score per language."""
    data = Dataset(spark, data_dir)
    return language_stats.answer_profile(data.table("postings"), data.languages())


LANGUAGE_ANSWER_PROFILE_SQL = f"""
SELECT lang, count(question_id) AS n_questions, count(high_score) AS n_answered,
       100 * n_answered / nullif(n_questions, 0) AS answered_percent,
       avg(high_score) AS mean_high_score, trunc(median(high_score))::BIGINT AS median_high_score,
       max(high_score) AS max_high_score
FROM languages LEFT JOIN {sql.questions()} ON lang = tag GROUP BY lang
"""


def top_questions_per_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten questions per language, ranked by highest answer score."""
    data = Dataset(spark, data_dir)
    return language_stats.top_questions(
        data.table("postings"), data.languages(), size=10
    )


TOP_QUESTIONS_PER_LANGUAGE_SQL = f"""
SELECT lang,
       row_number() OVER (
           PARTITION BY lang ORDER BY high_score DESC, question_id)::INTEGER AS place,
       question_id, high_score,
       (SELECT first(id ORDER BY score DESC, id) FROM postings
        WHERE posting_type = 2 AND parent_id = question_id) AS best_answer_id
FROM {sql.select_question_points()} QUALIFY place <= 10
"""


def high_score_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of high scores per language, using power-of-two buckets."""
    data = Dataset(spark, data_dir)
    return language_stats.score_histogram(data.table("postings"), data.languages())


HIGH_SCORE_HISTOGRAM_SQL = f"""
SELECT lang, bucket_low, count(*) AS n_questions,
       100 * sum(count(*)) OVER (PARTITION BY lang ORDER BY bucket_low)
           / sum(count(*)) OVER (PARTITION BY lang) AS cumulative_percent
FROM (SELECT lang, (SELECT coalesce(max(1::BIGINT << bits), 0) FROM range(32) AS powers(bits)
                    WHERE 1::BIGINT << bits <= high_score) AS bucket_low
      FROM {sql.select_question_points()})
GROUP BY lang, bucket_low
"""


def high_score_percentile_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each answered question's high score rank and percentile within its language."""
    data = Dataset(spark, data_dir)
    return language_stats.percentile_ranks(data.table("postings"), data.languages())


HIGH_SCORE_PERCENTILE_RANK_SQL = f"""
SELECT question_id, lang, high_score,
       rank() OVER (PARTITION BY lang ORDER BY high_score DESC) AS rank_in_lang,
       100 * cume_dist() OVER (PARTITION BY lang ORDER BY high_score) AS percentile
FROM {sql.select_question_points()}
"""


def question_answer_score_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Pearson and Spearman correlations of question and top answer scores per language."""
    data = Dataset(spark, data_dir)
    return language_stats.score_correlation(data.table("postings"), data.languages())


SCORE_CORRELATION_SQL = f"""
SELECT lang, count(*) AS n_questions,
       nullif(corr(question_score, high_score), 'nan') AS pearson,
       nullif(corr(question_rank, high_rank), 'nan') AS spearman
FROM (SELECT *,
             rank() OVER (PARTITION BY lang ORDER BY question_score)
                 + (count(*) OVER (PARTITION BY lang, question_score) - 1) / 2 AS question_rank,
             rank() OVER (PARTITION BY lang ORDER BY high_score)
                 + (count(*) OVER (PARTITION BY lang, high_score) - 1) / 2 AS high_rank
      FROM {sql.select_question_points()})
GROUP BY lang
"""


def derive_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the top 15 tags by answered question count with the configured vocabulary."""
    data = Dataset(spark, data_dir)
    return language_stats.derive_vocabulary(
        data.table("postings"), data.languages(), size=15
    )


DERIVE_VOCABULARY_SQL = f"""
WITH answered AS (SELECT tag FROM {sql.questions()} WHERE high_score IS NOT NULL)
SELECT (row_number() OVER in_order - 1)::INTEGER AS new_index, tag, n_questions,
       100 * sum(n_questions) OVER in_order / (SELECT count(*) FROM answered) AS covered_percent,
       lang_index AS old_index
FROM (SELECT tag, count(*) AS n_questions FROM answered WHERE tag <> '' GROUP BY tag)
LEFT JOIN languages ON lang = tag
WINDOW in_order AS (ORDER BY n_questions DESC, tag) QUALIFY new_index < 15
"""
