"""Select, deduplicate and join questions and answers into threads."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from threadlens.operators.gates import require_no_rows
from threadlens.operators.joins import HotKeys, salted_join, find_hot_join_keys

IS_QUESTION = "posting_type = 1"
IS_ANSWER = "posting_type = 2"
IS_PARENTLESS_ANSWER = f"{IS_ANSWER} AND parent_id IS NULL"

# The id of a posting's question; null for other posting types and for answers without a parent.
THREAD_ID = f"CASE WHEN {IS_QUESTION} THEN id WHEN {IS_ANSWER} THEN parent_id END"

THREAD_KEY = ("question_id",)

_HIGH_SCORE = "greatest(max(answer_score), 0L) AS high_score"


def select_questions(postings: DataFrame) -> DataFrame:
    """Select question rows, keyed by ``question_id``, without deduplicating."""
    return postings.filter(IS_QUESTION).selectExpr(
        "id AS question_id", "accepted_answer", "score AS question_score", "tag"
    )


def select_answers(postings: DataFrame, strict: bool = False) -> DataFrame:
    """Select answer rows, keyed by ``question_id``, without deduplicating.

    Answers with a null ``parent_id`` are dropped, or raise an error if ``strict`` is set.
    """
    if strict:
        require_no_rows(
            postings.filter(IS_PARENTLESS_ANSWER), "answer without a parent"
        )
    return postings.filter(f"{IS_ANSWER} AND parent_id IS NOT NULL").selectExpr(
        "parent_id AS question_id", "id AS answer_id", "score AS answer_score"
    )


def distinct_questions(postings: DataFrame) -> DataFrame:
    """Deduplicate questions by id.

    Keeps the first row ordered by tag, score and accepted answer (ascending, nulls first).
    """
    return (
        select_questions(postings)
        .groupBy("question_id")
        .agg(expr("min(struct(tag, question_score, accepted_answer)) AS least"))
        .select("question_id", "least.*")
    )


def distinct_answers(postings: DataFrame) -> DataFrame:
    """Deduplicate answers by question id and answer id, keeping the highest score."""
    return (
        select_answers(postings)
        .groupBy("question_id", "answer_id")
        .agg(expr("max(answer_score) AS answer_score"))
    )


def thread_sizes(postings: DataFrame) -> DataFrame:
    """Compute ``n_answers`` and ``high_score`` per parent id, even if the question is missing."""
    return (
        distinct_answers(postings)
        .groupBy("question_id")
        .agg(expr("count(*) AS n_answers"), expr(_HIGH_SCORE))
    )


def find_hot_threads(postings: DataFrame) -> tuple[HotKeys, HotKeys]:
    """Return question-side and answer-side salts for threads with skewed join input or output."""
    counts_df = postings.groupBy(expr(f"{THREAD_ID} AS question_id")).agg(
        expr(f"count_if({IS_QUESTION}) AS questions"),
        expr(f"count_if({IS_ANSWER}) AS answers"),
    )
    return find_hot_join_keys(counts_df.dropna(), THREAD_KEY, "questions", "answers")


def join_answers(postings: DataFrame, strict: bool = False) -> DataFrame:
    """Inner join question rows to their answer rows, salting hot keys to mitigate skew."""
    questions = select_questions(postings)
    answers = select_answers(postings, strict)
    return salted_join(
        questions, answers, THREAD_KEY, "inner", *find_hot_threads(postings)
    )


def high_scores(postings: DataFrame) -> DataFrame:
    """Return answered questions with ``high_score``, the maximum answer score floored at 0.

    Both sides are aggregated to one row per question first, so large threads cannot skew the join.
    """
    max_scores = select_answers(postings).groupBy("question_id").agg(expr(_HIGH_SCORE))
    return distinct_questions(postings).join(max_scores, "question_id")


def answered_ids(postings: DataFrame) -> DataFrame:
    """Return the distinct question ids referenced by at least one answer."""
    return select_answers(postings).select("question_id").distinct()


def unanswered_questions(postings: DataFrame) -> DataFrame:
    """Return the deduplicated questions that have no answers."""
    return distinct_questions(postings).join(
        answered_ids(postings), "question_id", "left_anti"
    )
