"""Stateful aggregations of postings and changes, each maintained in a stored table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from threadlens.functions.scalars import utc_day
from threadlens.operators.changes import latest_changes
from threadlens.operators.threads import IS_ANSWER, IS_QUESTION, THREAD_ID
from threadlens.runtime import cut_lineage
from threadlens.sources.keyed_log import KeyedLog
from threadlens.sources.upserts import UpsertTable
from threadlens.sources.versions import VersionedTable
from threadlens.streaming.job import ForeachBatchJob, add_to_totals


class UpsertJob(ForeachBatchJob):
    """Upserts the output of ``transform`` on ``keys``, keeping the latest row per key."""

    keys: tuple[str, ...]

    def __init__(self, spark: SparkSession, output: str) -> None:
        super().__init__(spark, output)
        self.table = UpsertTable(spark, f"{output}/table", self.keys)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.upsert(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self.table.read()


class HighScores(UpsertJob):
    """Tracks each answered question's minimum tag and top answer score from a postings stream.

    Uses an aggregation instead of a stream-stream join. State is one tag and one score per thread,
    regardless of how many answers arrive or how long before or after their question.
    """

    keys = ("question_id",)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return (
            stream_df.selectExpr("*", f"{THREAD_ID} AS question_id")
            .filter("question_id IS NOT NULL")
            .groupBy("question_id")
            .agg(
                expr(f"min(struct(tag)) FILTER (WHERE {IS_QUESTION}) AS question"),
                expr(f"max(score) FILTER (WHERE {IS_ANSWER}) AS best"),
            )
            .filter("question IS NOT NULL AND best IS NOT NULL")
            .selectExpr(
                "question_id", "question.tag", "greatest(best, 0L) AS high_score"
            )
        )


class LatestPostings(UpsertJob):
    """Tracks the latest change per posting from a feed with duplicate and out-of-order events."""

    keys = ("id",)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return latest_changes(stream_df)


class DailyActivity(ForeachBatchJob):
    """Counts changes per UTC day and kind. Late changes update the totals for their event date.

    Changes are deduplicated across batches and counted on first arrival. Previously seen ids are
    stored in a keyed log, from which each batch reads only the files that could contain its ids.
    """

    def __init__(self, spark: SparkSession, output: str) -> None:
        super().__init__(spark, output)
        self._days = VersionedTable(spark, f"{output}/days")
        self._seen = KeyedLog(spark, f"{output}/seen", "change_id BIGINT", "change_id")

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.select(
            "change_id",
            utc_day("changed_at").alias("day"),
            "change_kind",
            "posting_type",
            expr("arrived_at > changed_at + INTERVAL 1 HOUR AS late"),
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        deduplicated_df = cut_lineage(batch_df.distinct())
        seen_ids_df = self._seen.matching(deduplicated_df, before=batch_id)
        new_changes_df = cut_lineage(
            deduplicated_df.join(seen_ids_df, "change_id", "left_anti")
        )
        self._seen.append(new_changes_df.select("change_id"), batch_id)
        keys = ["day", "change_kind"]
        counts_df = new_changes_df.groupBy(*keys).agg(
            expr("count(*) AS n_changes"),
            expr(f"count_if({IS_QUESTION}) AS n_questions"),
            expr(f"count_if({IS_ANSWER}) AS n_answers"),
            expr("count_if(late) AS n_late"),
        )
        add_to_totals(self._days, counts_df, keys, batch_id)

    def result(self) -> DataFrame:
        return self._days.read()
