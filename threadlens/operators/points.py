"""Convert postings to points: ``x`` encodes a question's language, ``y`` its best answer score."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, when

from threadlens.config import LanguageAxis
from threadlens.errors import DataQualityError
from threadlens.functions.languages import (
    language_index,
    language_name,
    language_index_from_rank,
    tag_rank,
)
from threadlens.operators.gates import require_no_rows
from threadlens.operators.threads import IS_ANSWER, IS_QUESTION, THREAD_ID

AXES = ("x", "y")


def thread_contributions(postings: DataFrame, languages: Sequence[str]) -> DataFrame:
    """Filter to postings that belong to a thread and add the columns needed to compute its point.

    Adds ``question_id``, plus ``tag_rank`` for questions and ``floored_score`` for answers.
    A thread's point is derived from its minimum rank and maximum score.
    """
    return postings.filter(
        f"{IS_QUESTION} OR ({IS_ANSWER} AND parent_id IS NOT NULL)"
    ).withColumns(
        {
            "question_id": expr(THREAD_ID),
            "tag_rank": when(expr(IS_QUESTION), tag_rank("tag", languages)),
            "floored_score": expr(f"if({IS_ANSWER}, greatest(score, 0L), NULL)"),
        }
    )


def question_outcomes(postings: DataFrame, languages: Sequence[str]) -> DataFrame:
    """Return one row per question id with ``lang_index`` and ``high_score``.

    ``lang_index`` is null unless the id's minimum tag is a language, and ``high_score`` is null
    for unanswered questions. Using an aggregation instead of a join takes just one scan and one
    shuffle of three integers, and pre-aggregates hot threads on the map side.
    """
    return (
        thread_contributions(postings, languages)
        .groupBy("question_id")
        .agg(
            expr("min(tag_rank) AS tag_rank"), expr("max(floored_score) AS high_score")
        )
        .filter("tag_rank IS NOT NULL")
        .withColumn("lang_index", language_index_from_rank("tag_rank", languages))
        .select("question_id", "lang_index", "high_score")
    )


def answered_questions(postings: DataFrame, languages: Sequence[str]) -> DataFrame:
    """Return the ``question_outcomes`` that have an answer, with or without a language."""
    return question_outcomes(postings, languages).filter("high_score IS NOT NULL")


def language_scores(postings: DataFrame, languages: Sequence[str]) -> DataFrame:
    """Return the ``question_outcomes`` that have both an answer and a language."""
    return answered_questions(postings, languages).filter("lang_index IS NOT NULL")


def scores_to_points(
    answered_df: DataFrame, axis: LanguageAxis, strict: bool = False
) -> DataFrame:
    """Convert ``lang_index`` and ``high_score`` to points.

    Questions without a language are dropped, or raise an error if ``strict``.
    """
    if strict:
        require_no_rows(
            answered_df.filter("lang_index IS NULL"), "question without a language"
        )
    return answered_df.filter("lang_index IS NOT NULL").selectExpr(
        "question_id", f"lang_index * {axis.spread} AS x", "high_score AS y"
    )


def build_points(postings: DataFrame, axis: LanguageAxis) -> DataFrame:
    """Build one point per answered question whose minimum tag is a language."""
    return scores_to_points(answered_questions(postings, axis.languages), axis)


def encode_language(df: DataFrame, languages: Sequence[str]) -> DataFrame:
    """Add ``lang_index``: the position of ``tag`` in the vocabulary, or null."""
    return df.withColumn("lang_index", language_index("tag", languages))


def vectorize(
    scored_df: DataFrame, axis: LanguageAxis, strict: bool = False
) -> DataFrame:
    """Convert questions that already have ``tag`` and ``high_score`` to points."""
    return scores_to_points(encode_language(scored_df, axis.languages), axis, strict)


def with_language_name(df: DataFrame, languages: Sequence[str]) -> DataFrame:
    """Replace the ``lang_index`` column with ``lang``, the language name."""
    decoded_df = df.withColumn("lang_index", language_name("lang_index", languages))
    return decoded_df.withColumnRenamed("lang_index", "lang")


def decode_language(
    points: DataFrame, axis: LanguageAxis, strict: bool = False
) -> DataFrame:
    """Add ``lang_index`` (``x`` divided by the spread, truncated toward zero) and ``lang``.

    An index outside the vocabulary gives a null ``lang``, or raises an error if ``strict``.
    """
    decoded_df = points.selectExpr(
        "*", f"x div {axis.spread} AS lang_index"
    ).withColumn("lang", language_name("lang_index", axis.languages))
    if strict:
        require_no_rows(
            decoded_df.filter("lang IS NULL"), "point outside the vocabulary"
        )
    return decoded_df


def collapse_duplicates(df: DataFrame, columns: Sequence[str] = AXES) -> DataFrame:
    """Return one row per distinct value of ``columns``, with the row count as ``weight``.

    Billions of questions share a few thousand coordinates. Every fit and profile gives the same
    result on the weighted table, and frequent coordinates cannot skew downstream steps.
    """
    return df.groupBy(*columns).agg(expr("count(*) AS weight"))


def rows_per_language(
    df: DataFrame, languages: Sequence[str], weight_expr: str = "1"
) -> list[int]:
    """Return the sum of ``weight_expr`` for each ``lang_index``, in index order."""
    valid_df = df.filter(f"lang_index BETWEEN 0 AND {len(languages) - 1}")
    counts = dict(
        valid_df.groupBy("lang_index").agg(expr(f"sum({weight_expr})")).collect()
    )
    return [counts.get(index, 0) for index in range(len(languages))]


def count_points(answered_df: DataFrame, expected_count: int) -> DataFrame:
    """Return a one-row summary comparing the number of points with ``expected_count``."""
    return answered_df.selectExpr(
        "count(*) AS answered_questions",
        "count(lang_index) AS point_count",
        "count(*) - count(lang_index) AS without_language",
        f"{expected_count}L AS expected_count",
        f"count(lang_index) = {expected_count}L AS passed",
    )


def require_point_count(answered_df: DataFrame, expected_count: int) -> None:
    """Raise ``DataQualityError`` unless the questions yield exactly ``expected_count`` points."""
    result = count_points(answered_df, expected_count).first()
    if not result.passed:
        raise DataQualityError(
            f"expected {expected_count} points, found {result.point_count}"
        )
