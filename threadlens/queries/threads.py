"""Queries for questions, answers and thread statistics."""

from pyspark.sql import DataFrame, SparkSession

from threadlens.operators import thread_stats, threads
from threadlens.operators.paging import thread_pages
from threadlens.queries import sql
from threadlens.sources.dataset import Dataset


def select_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select all question rows, keyed by question id."""
    return threads.select_questions(Dataset(spark, data_dir).table("postings"))


SELECT_QUESTIONS_SQL = """
SELECT id AS question_id, accepted_answer, score AS question_score, tag
FROM postings WHERE posting_type = 1
"""


def select_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select answer rows with a non-null parent id, keyed by that id."""
    return threads.select_answers(Dataset(spark, data_dir).table("postings"))


SELECT_ANSWERS_SQL = """
SELECT parent_id AS question_id, id AS answer_id, score AS answer_score
FROM postings WHERE posting_type = 2 AND parent_id IS NOT NULL
"""


def join_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join question rows to answer rows on question id."""
    return threads.join_answers(Dataset(spark, data_dir).table("postings"))


JOIN_ANSWERS_SQL = f"""
SELECT * FROM ({SELECT_QUESTIONS_SQL}) JOIN ({SELECT_ANSWERS_SQL}) USING (question_id)
"""


def group_threads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paginate each thread's sorted question-answer pairs into arrays of up to 500."""
    return thread_pages(Dataset(spark, data_dir).table("postings"), page_size=500)


GROUP_THREADS_SQL = f"""
SELECT question_id, ((place - 1) // 500)::INTEGER AS page,
       list(struct_pack(answer_id, answer_score, question_score, tag) ORDER BY place) AS pairs,
       thread_pairs
FROM (SELECT *, count(*) OVER (PARTITION BY question_id) AS thread_pairs,
             row_number() OVER (
                 PARTITION BY question_id
                 ORDER BY answer_id, answer_score, question_score, tag NULLS FIRST) AS place
      FROM ({JOIN_ANSWERS_SQL}))
GROUP BY ALL
"""


def high_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each thread's first tag in sort order and its highest answer score."""
    return question_high_scores(spark, data_dir).select(
        "question_id", "tag", "high_score"
    )


THREAD_HIGH_SCORES_SQL = f"""
SELECT question_id, tag, high_score FROM {sql.questions()} WHERE high_score IS NOT NULL
"""


def question_high_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each answered question with its highest answer score, floored at 0."""
    return threads.high_scores(Dataset(spark, data_dir).table("postings"))


QUESTION_HIGH_SCORES_SQL = (
    f"SELECT * FROM {sql.questions()} WHERE high_score IS NOT NULL"
)


def unanswered_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unanswered questions, which are excluded from clustering."""
    unanswered_df = threads.unanswered_questions(
        Dataset(spark, data_dir).table("postings")
    )
    return unanswered_df.select("question_id", "tag", "question_score")


UNANSWERED_QUESTIONS_SQL = f"""
SELECT question_id, tag, question_score FROM {sql.questions()} WHERE high_score IS NULL
"""


def top_answers_per_question(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three highest-scoring answers per question."""
    return thread_stats.top_answers(Dataset(spark, data_dir).table("postings"), size=3)


TOP_ANSWERS_PER_QUESTION_SQL = f"""
SELECT question_id,
       row_number() OVER (
           PARTITION BY question_id ORDER BY answer_score DESC, answer_id)::INTEGER AS place,
       answer_id, answer_score, count(*) OVER (PARTITION BY question_id) AS n_answers
FROM {sql.DISTINCT_ANSWERS_SQL} JOIN {sql.questions()} USING (question_id)
QUALIFY place <= 3
"""


def accepted_versus_best(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per language, how often the accepted answer is not the highest-scoring one."""
    dataset = Dataset(spark, data_dir)
    return thread_stats.accepted_versus_best(
        dataset.table("postings"), dataset.languages()
    )


ACCEPTED_VERSUS_BEST_SQL = f"""
SELECT lang, count(*) AS n_accepted, count(*) FILTER (n > 1) AS n_contested,
       count(*) FILTER (best > answer_score) AS n_beaten, avg(best - answer_score) AS mean_gap
FROM (SELECT *, count(*) OVER thread AS n, max(answer_score::BIGINT) OVER thread AS best
      FROM {sql.DISTINCT_ANSWERS_SQL} WINDOW thread AS (PARTITION BY question_id))
JOIN {sql.questions()} USING (question_id) JOIN languages ON lang = tag
WHERE answer_id = accepted_answer GROUP BY lang
"""


def thread_size_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of questions and their mean and median high score by answer count."""
    return thread_stats.thread_size_profile(Dataset(spark, data_dir).table("postings"))


THREAD_SIZE_PROFILE_SQL = f"""
SELECT n_answers, count(*) AS n_questions, avg(high_score) AS mean_high_score,
       trunc(median(high_score))::BIGINT AS median_high_score
FROM (SELECT question_id, high_score, count(answer_id) AS n_answers
      FROM {sql.questions()} LEFT JOIN {sql.DISTINCT_ANSWERS_SQL} USING (question_id) GROUP BY ALL)
GROUP BY n_answers
"""
