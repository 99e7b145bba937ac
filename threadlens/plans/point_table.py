"""Build the stored point table used as clustering input."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from threadlens.config import LanguageAxis
from threadlens.operators.gates import require_no_rows
from threadlens.operators.joins import lookup_join
from threadlens.operators.parsing import POSTING_COLUMNS
from threadlens.operators.points import (
    answered_questions,
    encode_language,
    scores_to_points,
    require_point_count,
)
from threadlens.operators.threads import (
    IS_ANSWER,
    IS_PARENTLESS_ANSWER,
    IS_QUESTION,
    THREAD_KEY,
)
from threadlens.runtime import cached
from threadlens.sources.upserts import UpsertTable
from threadlens.sources.versions import VersionedTable


def point_table(spark: SparkSession, output: str) -> UpsertTable:
    """Return the point table in a job's output folder."""
    return UpsertTable(spark, f"{output}/points", THREAD_KEY)


def build_point_table(
    postings: DataFrame,
    output: str,
    axis: LanguageAxis,
    strict: bool = False,
    expected_points: int | None = None,
) -> DataFrame:
    """Write one point per answered question to ``output/points`` and return the stored table.

    Answers without a parent and answered questions without a language go to ``output/quarantine``.
    If ``strict``, they fail the job. A row count that differs from ``expected_points`` also fails
    it. A failed job leaves the previous point table in place.
    """
    spark = postings.sparkSession
    with cached(answered_questions(postings, axis.languages)) as answered:
        # Rejected rows are rare; without the rebalance every task would write a tiny file.
        rejected = _rejected_postings(postings, answered, axis.languages).hint(
            "rebalance"
        )
        quarantine = VersionedTable(spark, f"{output}/quarantine").write(rejected)
        if strict:
            require_no_rows(quarantine, "unusable posting")
        if expected_points is not None:
            require_point_count(answered, expected_points)
        return point_table(spark, output).replace(scores_to_points(answered, axis))


def _rejected_postings(
    postings: DataFrame, answered: DataFrame, languages: Sequence[str]
) -> DataFrame:
    """Return the postings to quarantine with a ``reason``. Unanswered questions are excluded."""
    candidates = encode_language(postings, languages).filter(
        f"({IS_PARENTLESS_ANSWER}) OR ({IS_QUESTION} AND lang_index IS NULL)"
    )
    missing_language = answered.filter("lang_index IS NULL").selectExpr(
        "question_id AS id", "true AS lost"
    )
    reason_expr = (
        f"if({IS_ANSWER}, 'answer_without_parent', 'question_without_language')"
    )
    return (
        lookup_join(candidates, missing_language, ["id"], "left")
        .filter(f"{IS_ANSWER} OR lost")
        .selectExpr(*POSTING_COLUMNS, f"{reason_expr} AS reason")
    )
