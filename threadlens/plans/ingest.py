"""Ingest a text dump into a typed postings table and a quarantine table.

One job writes both, so the text is read and parsed once and the outputs are always consistent::

    section=postings/kind=question|answer|other/    typed postings
    section=quarantine/kind=malformed/              raw malformed lines, with the rejection reason
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from threadlens.operators.gates import require_no_rows
from threadlens.operators.parsing import (
    POSTING_COLUMNS,
    classify_lines,
    malformed_lines,
)
from threadlens.operators.threads import IS_ANSWER, IS_QUESTION
from threadlens.sources.text import read_dump
from threadlens.sources.versions import VersionedTable

PARTITION_COLUMNS = ("section", "kind")


def route_lines(lines: DataFrame) -> DataFrame:
    """Parse a batch or stream of dump lines and add the section and kind partition columns."""
    kind_expr = f"if({IS_QUESTION}, 'question', if({IS_ANSWER}, 'answer', 'other'))"
    return classify_lines(lines.select("dump_file", "value")).selectExpr(
        "dump_file",
        *POSTING_COLUMNS,
        "if(reason IS NULL, NULL, value) AS value",
        "reason",
        "if(reason IS NULL, 'postings', 'quarantine') AS section",
        f"if(reason IS NULL, {kind_expr}, 'malformed') AS kind",
    )


class LoadedDump:
    """The stored output of an ingestion run."""

    def __init__(self, routed_lines: DataFrame) -> None:
        self._routed = routed_lines

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "LoadedDump":
        """Open the latest committed version under ``path``."""
        return cls(VersionedTable(spark, path).read())

    def postings(self, kind: str | None = None) -> DataFrame:
        """Return typed postings, optionally only the 'question', 'answer' or 'other' partition."""
        postings = self._routed.filter("section = 'postings'")
        return (postings.filter(col("kind") == kind) if kind else postings).select(
            *POSTING_COLUMNS
        )

    def quarantine(self) -> DataFrame:
        """The malformed lines, each with its file and reason."""
        return self._routed.filter("section = 'quarantine'").select(
            "dump_file", "value", "reason"
        )

    def audit(self) -> DataFrame:
        """Count questions, answers, other postings and malformed lines per dump file."""
        return self._routed.groupBy("dump_file").agg(
            expr("count_if(kind = 'question') AS n_questions"),
            expr("count_if(kind = 'answer') AS n_answers"),
            expr("count_if(kind = 'other') AS n_other"),
            expr("count_if(kind = 'malformed') AS n_malformed"),
        )


def quarantine_lines(lines: DataFrame, path: str) -> DataFrame:
    """Publish only the malformed lines, gathered in few files, and return them as read back."""
    return VersionedTable(lines.sparkSession, path).write(
        malformed_lines(lines).hint("rebalance")
    )


def ingest_dump(
    spark: SparkSession, dump_path: str, output: str, strict: bool = False
) -> LoadedDump:
    """Ingest the text files in ``dump_path`` as a new version under ``output``.

    If ``strict``, a malformed line fails the job and the previous version stays current.
    """
    target = VersionedTable(spark, output)
    with target.publishing() as version_dir:
        routed_lines = route_lines(read_dump(spark, dump_path))
        loaded_dump = LoadedDump(
            target.write_folder(routed_lines, version_dir, PARTITION_COLUMNS)
        )
        if strict:
            require_no_rows(loaded_dump.quarantine(), "malformed line")
    return loaded_dump
