"""Clean and deduplicate a dump so that the clustering job accepts it in strict mode.

Each run publishes one version with two folders::

    clean/         headerless text files, one line per retained posting
    quarantine/    every other line, unchanged, with its source location and rejection reason
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr, when

from threadlens.errors import DataQualityError
from threadlens.functions.languages import suggested_language
from threadlens.operators.gates import require_no_rows
from threadlens.operators.joins import lookup_join
from threadlens.operators.parsing import POSTING_COLUMNS, classify_lines
from threadlens.operators.points import encode_language
from threadlens.operators.threads import (
    IS_ANSWER,
    IS_PARENTLESS_ANSWER,
    IS_QUESTION,
    THREAD_ID,
)
from threadlens.runtime import materialise_to_parquet
from threadlens.sources.text import read_dump, write_dump
from threadlens.sources.versions import VersionedTable

# Strict-mode rejection reason for a classified line; null if the line is valid.
_REJECT_REASON_EXPR = f"""
    CASE WHEN reason IS NOT NULL THEN reason
         WHEN {IS_PARENTLESS_ANSWER} THEN 'answer_without_parent'
         WHEN {IS_QUESTION} AND lang_index IS NULL THEN 'question_without_language' END"""


class RepairedDump(NamedTuple):
    """The path of the clean dump, and the quarantined lines."""

    folder: str
    quarantine: DataFrame

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "RepairedDump":
        """Open the latest committed version under ``path``."""
        table = VersionedTable(spark, path)
        version_dir = table.latest()
        return cls(
            f"{version_dir}/clean", table.read_folders(f"{version_dir}/quarantine")
        )


def repair_dump(lines: DataFrame, languages: Sequence[str], path: str) -> RepairedDump:
    """Repair lines (unique ``line_id``, ``dump_file``, ``value``) and publish them under ``path``.

    Tags are normalised where only case or padding is wrong. Deduplication keeps the first line in
    sort order for each question, and the highest-scoring line for each answer to a retained
    question. The version is committed only after the written text passes strict validation and
    the clean and quarantined line counts reconcile with the input.
    """
    spark = lines.sparkSession
    # Observe each count in the final stage of its job, where task retries are not double-counted.
    total_obs = Observation()
    clean_obs = Observation()
    rejected_obs = Observation()
    deduplicated = _deduplicate_postings(_clean_and_validate_lines(lines, languages))
    valid_postings = materialise_to_parquet(
        deduplicated.observe(total_obs, expr("coalesce(sum(n_lines), 0) AS lines"))
        .filter("id IS NOT NULL")
        .drop("n_lines")
    )
    question_ids = valid_postings.filter(IS_QUESTION).selectExpr(
        "question_id", "true AS asked"
    )
    joined_postings = materialise_to_parquet(
        lookup_join(valid_postings, question_ids, ["question_id"], "left")
    )
    line_statuses = joined_postings.selectExpr(
        "line_id", "if(asked, 'kept', 'orphan_answer') AS fate"
    )
    rejected_lines = _get_rejected_lines(lines, line_statuses, languages).observe(
        rejected_obs, expr("count(*) AS lines")
    )
    fields = ", ".join(f"coalesce(string({name}), '')" for name in POSTING_COLUMNS)
    clean_lines = joined_postings.filter("asked").selectExpr(
        f"concat_ws(',', {fields}) AS value"
    )

    target = VersionedTable(spark, path)
    with target.publishing() as version_dir:
        write_dump(clean_lines, f"{version_dir}/clean")
        quarantine = target.write_folder(rejected_lines, f"{version_dir}/quarantine")
        written_lines = read_dump(spark, f"{version_dir}/clean").observe(
            clean_obs, expr("count(*) AS lines")
        )
        reparsed = encode_language(classify_lines(written_lines), languages)
        require_no_rows(
            reparsed.filter(f"{_REJECT_REASON_EXPR} IS NOT NULL"),
            "flawed line after the repair",
        )
        count_diff = (
            total_obs.get["lines"] - clean_obs.get["lines"] - rejected_obs.get["lines"]
        )
        if count_diff:
            raise DataQualityError(
                f"kept and quarantined lines miss the total by {count_diff}"
            )
    return RepairedDump(f"{version_dir}/clean", quarantine)


def _clean_and_validate_lines(lines: DataFrame, languages: Sequence[str]) -> DataFrame:
    """Parse lines, normalise tags, and set ``reason`` on lines that fail row-level validation."""
    normalised_tag = when(expr(IS_QUESTION), suggested_language("tag", languages))
    other_type_expr = f"if({IS_QUESTION} OR {IS_ANSWER}, NULL, 'other_type')"
    encoded = encode_language(
        classify_lines(lines).withColumn("tag", normalised_tag), languages
    )
    return encoded.withColumn(
        "reason", expr(f"coalesce({_REJECT_REASON_EXPR}, {other_type_expr})")
    )


def _deduplicate_postings(validated_lines: DataFrame) -> DataFrame:
    """Keep the first line in sort order per question, and the top-scoring per answer and parent.

    ``n_lines`` is the size of each group. Invalid lines form one group with a null id, so that all
    lines are counted. Filtering on ``reason`` would also make Spark re-parse a field on each use.
    """
    group_keys = {
        name: expr(f"if(reason IS NULL, {name}, NULL)")
        for name in ("posting_type", "id")
    }
    score_sort_key = f"if({IS_ANSWER}, -bigint(score), score)"
    sort_fields = (
        f"tag, {score_sort_key} AS by_score, accepted_answer, parent_id, line_id"
    )
    return (
        validated_lines.withColumns(group_keys)
        .groupBy(*group_keys, expr(f"{THREAD_ID} AS question_id"))
        .agg(expr(f"min(struct({sort_fields})) AS least"), expr("count(*) AS n_lines"))
        .select("*", "least.*")
        .withColumn("score", expr(f"int(if({IS_ANSWER}, -by_score, by_score))"))
        .select("line_id", "question_id", *POSTING_COLUMNS, "n_lines")
    )


def _get_rejected_lines(
    lines: DataFrame, line_statuses: DataFrame, languages: Sequence[str]
) -> DataFrame:
    """Return the rejected lines, each with its ``reason``.

    A retained line is re-parsed only if its ``line_id`` is duplicated, as the other line with that
    id may be invalid.
    """
    candidates = (
        lines.join(line_statuses, "line_id", "left")
        .selectExpr("*", "count(*) OVER (PARTITION BY line_id) > 1 AS shared")
        .fillna("superseded", ["fate"])
        .filter("fate != 'kept' OR shared")
    )
    return (
        _clean_and_validate_lines(candidates, languages)
        .filter("fate != 'kept' OR reason IS NOT NULL")
        .selectExpr(*lines.columns, "coalesce(reason, fate) AS reason")
    )
