"""Match new questions to their first answer, and flag those not answered within a timeout."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from threadlens.operators.joins import skew_join
from threadlens.operators.threads import IS_ANSWER, THREAD_ID, THREAD_KEY
from threadlens.runtime import cached, cut_lineage
from threadlens.sources.keyed_log import KeyedLog
from threadlens.sources.versions import VersionedDocument
from threadlens.streaming.aggregates import UpsertJob

_MIN_TIMESTAMP = -(2**62)
_CREATE_EVENT_SCHEMA = "question_id BIGINT, answer_id BIGINT, created BIGINT"


class FirstAnswerWait(UpsertJob):
    """Tracks the status of every created question: 'answered', 'overdue' or 'waiting'.

    A late create event can move a question's creation time back, so any earlier answer may become
    the first. All create events are therefore stored in a log keyed by thread, rather than in
    per-question state that a very large thread would overflow. A second log indexes questions by
    creation time. Each batch reads and recomputes only the questions that have new events or have
    just timed out. Timestamps are in microseconds, and the clock is the maximum creation time seen.
    """

    keys = THREAD_KEY

    def __init__(
        self, spark: SparkSession, output: str, timeout: timedelta = timedelta(hours=24)
    ) -> None:
        super().__init__(spark, output)
        self._patience = timeout // timedelta(microseconds=1)
        self._creates = KeyedLog(
            spark, f"{output}/creates", _CREATE_EVENT_SCHEMA, "question_id"
        )
        self._asked = KeyedLog(
            spark, f"{output}/asked", _CREATE_EVENT_SCHEMA, "created"
        )
        self._clock = VersionedDocument(spark, f"{output}/clock")

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.filter("change_kind = 'create'").selectExpr(
            f"{THREAD_ID} AS question_id",
            f"if({IS_ANSWER}, id, NULL) AS answer_id",
            "unix_micros(changed_at) AS created",
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        deduplicated_df = cut_lineage(batch_df.distinct())
        prev_ts = self._clock.read(before=batch_id) if batch_id else _MIN_TIMESTAMP
        max_ts = deduplicated_df.selectExpr(
            f"greatest(max(created), {prev_ts}L)"
        ).first()[0]
        self._clock.write(max_ts, batch_id)

        valid_df = deduplicated_df.filter("question_id IS NOT NULL")
        self._creates.append(valid_df, batch_id)
        self._asked.append(valid_df.filter("answer_id IS NULL"), batch_id)
        expired_df = self._asked.between(
            prev_ts - self._patience, max_ts - self._patience, before=batch_id
        )
        affected_df = cut_lineage(
            valid_df.union(expired_df).select("question_id").distinct()
        )
        with cached(
            self._creates.matching(affected_df, before=batch_id + 1)
        ) as events_df:
            self.table.upsert(self._states(events_df, max_ts), batch_id)

    def _states(self, events_df: DataFrame, max_ts: int) -> DataFrame:
        questions_df = (
            events_df.filter("answer_id IS NULL")
            .groupBy("question_id")
            .agg(expr("min(created) AS asked"))
            .selectExpr("*", f"asked + {self._patience}L AS due")
        )
        answers_df = events_df.filter("answer_id IS NOT NULL")
        first_answers_df = (
            skew_join(answers_df, questions_df, THREAD_KEY)
            .filter("created BETWEEN asked AND due")
            .groupBy("question_id")
            .agg(expr("min(struct(created, answer_id)) AS first"))
        )
        status_expr = f"""
            CASE WHEN first IS NOT NULL THEN 'answered'
                 WHEN due < {max_ts}L THEN 'overdue'
                 ELSE 'waiting' END"""
        return questions_df.join(first_answers_df, "question_id", "left").selectExpr(
            "question_id",
            "first.answer_id",
            "(first.created - asked) div 1000000 AS wait_seconds",
            f"{status_expr} AS status",
        )
