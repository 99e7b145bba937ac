"""Statistics of the answers within threads."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from threadlens.operators.joins import find_hot_keys, salted_join
from threadlens.operators.points import (
    collapse_duplicates,
    encode_language,
    with_language_name,
)
from threadlens.operators.ranking import (
    with_cumulative_sums,
    median_from_cumulative_sums,
    top_per_group,
)
from threadlens.operators.threads import (
    THREAD_KEY,
    distinct_answers,
    distinct_questions,
    select_answers,
    thread_sizes,
)


def top_answers(postings: DataFrame, size: int = 3) -> DataFrame:
    """The best answers of every question, by descending score and then id.

    Every task keeps only its own best few of a thread, so a huge thread is never sorted whole.
    """
    answers = distinct_answers(postings)
    best = top_per_group(
        answers, THREAD_KEY, ["-bigint(answer_score)", "answer_id"], size
    )
    # Counting the score column makes both branches alike, so that they share one scan.
    sizes = answers.groupBy("question_id").agg(expr("count(answer_score) AS n_answers"))
    asked = distinct_questions(postings).select("question_id")
    return (
        best.join(sizes, "question_id")
        .join(asked, "question_id")
        .select("question_id", "place", "answer_id", "answer_score", "n_answers")
    )


def accepted_versus_best(postings: DataFrame, languages: Sequence[str]) -> DataFrame:
    """Per language, how often and by how much another answer outscores the accepted one."""
    questions = encode_language(distinct_questions(postings), languages)
    decided = questions.select("question_id", "lang_index", "accepted_answer").dropna()
    answers = select_answers(postings)
    accepted_score = "max(answer_score) FILTER (WHERE answer_id = accepted_answer)"
    per_language = (
        salted_join(
            answers, decided, THREAD_KEY, "inner", find_hot_keys(answers, THREAD_KEY)
        )
        .groupBy("question_id", "lang_index")
        .agg(
            expr(f"bigint(max(answer_score)) - {accepted_score} AS gap"),
            expr("min(answer_id) != max(answer_id) AS contested"),
        )
        .filter("gap IS NOT NULL")
        .groupBy("lang_index")
        .agg(
            expr("count(*) AS n_accepted"),
            expr("count_if(contested) AS n_contested"),
            expr("count_if(gap > 0) AS n_beaten"),
            expr("avg(gap) AS mean_gap"),
        )
    )
    return with_language_name(per_language, languages)


def thread_size_profile(postings: DataFrame) -> DataFrame:
    """Per number of answers, 0 included: how many questions have it, and their high scores."""
    sized = distinct_questions(postings).join(
        thread_sizes(postings), "question_id", "left"
    )
    histogram = collapse_duplicates(
        sized.fillna(0, ["n_answers", "high_score"]), ["n_answers", "high_score"]
    )
    return (
        with_cumulative_sums(histogram, ["n_answers"], "high_score")
        .groupBy("n_answers")
        .agg(
            expr("sum(weight) AS n_questions"),
            expr("sum(double(high_score) * weight) / sum(weight) AS mean"),
            median_from_cumulative_sums("high_score").alias("median"),
        )
        .selectExpr(
            "n_answers",
            "n_questions",
            "if(n_answers > 0, mean, NULL) AS mean_high_score",
            "if(n_answers > 0, median, NULL) AS median_high_score",
        )
    )
