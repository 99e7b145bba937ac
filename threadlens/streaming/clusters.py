"""Incrementally update cluster statistics and models from streams of points and changes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from threadlens.config import LanguageAxis
from threadlens.errors import SettingsError
from threadlens.functions.scalars import exact_sum, squared_distance
from threadlens.operators.assignment import assign
from threadlens.operators.centres import Centres, centres_table, collect_centres
from threadlens.operators.changes import (
    latest_changes,
    before_and_after_from_contributions,
)
from threadlens.operators.joins import (
    find_hot_keys,
    hot_key_condition,
    estimate_num_tasks,
)
from threadlens.operators.points import (
    AXES,
    build_points,
    collapse_duplicates,
    thread_contributions,
)
from threadlens.operators.summary import label_with_language, summarise_clusters
from threadlens.runtime import materialise_to_parquet
from threadlens.sources.keyed_log import KeyedLog
from threadlens.sources.versions import VersionedTable
from threadlens.streaming.job import ForeachBatchJob, add_to_totals

_ENTRY_KEY_COLUMNS = ("question_id", "id")
_ENTRY_SCHEMA = "question_id BIGINT, id BIGINT, evidence BIGINT, version BIGINT"


class ClusterTotals(ForeachBatchJob):
    """Assigns streamed points to fixed centres and tracks each cluster's size and drift."""

    def __init__(self, spark: SparkSession, output: str, centres: Centres) -> None:
        super().__init__(spark, output)
        self._centres = centres
        self._labelled = VersionedTable(spark, f"{output}/labelled")
        self._totals = VersionedTable(spark, f"{output}/totals")

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        points_df = self._labelled.write(
            assign(batch_df, self._centres).drop("distance"), batch_id
        )
        sums_df = points_df.groupBy("cluster_id").agg(
            expr("count(*) AS n_points"),
            *(exact_sum(axis, weight="1").alias(f"sum_{axis}") for axis in AXES),
        )
        add_to_totals(self._totals, sums_df, ["cluster_id"], batch_id)

    def labelled_points(self) -> DataFrame:
        """Return every processed point exactly once, with its ``cluster_id``."""
        return self._labelled.read_all()

    def result(self) -> DataFrame:
        return (
            centres_table(self.spark, self._centres)
            .join(self._totals.read(), "cluster_id", "left")
            .selectExpr(
                "*", "sum_x div n_points AS mean_x", "sum_y div n_points AS mean_y"
            )
            .withColumn("drift", squared_distance("mean_x", "mean_y", "cx", "cy"))
            .select("cluster_id", "n_points", "mean_x", "mean_y", "drift")
            .fillna(0, ["n_points"])
        )


class OnlineKMeans(ForeachBatchJob):
    """Updates the cluster centres and publishes the model after each batch of points.

    A centre is the weighted mean of its assigned points. Each batch multiplies the weight of all
    earlier points by ``decay``: 1 retains the full history, 0 keeps only the latest batch.
    Means are stored unrounded so that small updates accumulate; ``cx`` and ``cy`` truncate them.
    """

    def __init__(
        self, spark: SparkSession, output: str, start: Centres, decay: float = 0.9
    ) -> None:
        if not 0 <= decay <= 1:
            raise SettingsError(f"decay must lie between 0 and 1, got {decay}")
        super().__init__(spark, output)
        self._start = start
        self._decay = decay
        self._models = VersionedTable(spark, f"{output}/model")

    def _model_before(self, batch_id: int) -> DataFrame:
        if batch_id:
            return self._models.read(before=batch_id)
        return centres_table(self.spark, self._start).selectExpr(
            "*",
            "double(cx) AS mean_x",
            "double(cy) AS mean_y",
            "0D AS weight",
            "0L AS n_points",
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        model_df = self._model_before(batch_id)
        batch_totals_df = (
            assign(collapse_duplicates(batch_df), collect_centres(model_df))
            .groupBy("cluster_id")
            .agg(
                expr("sum(weight) AS arrived"),
                *(exact_sum(axis).cast("double").alias(f"sum_{axis}") for axis in AXES),
            )
        )
        weight = f"weight * {self._decay}D + coalesce(arrived, 0)"
        mean_x, mean_y = (
            f"mean_{axis} + coalesce((sum_{axis} - arrived * mean_{axis}) / ({weight}), 0)"
            for axis in AXES
        )
        updated_df = model_df.join(batch_totals_df, "cluster_id", "left").selectExpr(
            "cluster_id",
            f"bigint({mean_x}) AS cx",
            f"bigint({mean_y}) AS cy",
            f"{mean_x} AS mean_x",
            f"{mean_y} AS mean_y",
            f"{weight} AS weight",
            "n_points + coalesce(arrived, 0) AS n_points",
            f"{batch_id + 1} AS batches",
        )
        self._models.write(updated_df.repartition(1), batch_id)

    def result(self) -> DataFrame:
        if self._models.next_number():
            return self._models.read()
        return self._model_before(0).selectExpr("*", "0 AS batches")


class LiveSummary(ForeachBatchJob):
    """Maintains the cluster summary of stored postings from a stream of creates, edits and deletes.

    Before the first batch, the initial export is summarised and copied into a log keyed by thread.
    A second log maps each posting id to its threads. Each batch reads only the affected threads
    and updates their points in a small table of weights per coordinate. In every output, the
    export is version 0 and batch ``n`` is version ``n + 1``.

    The log encodes each posting as one ``evidence`` value: an answer's floored score, or the
    bitwise complement of a question's tag rank. Null marks a posting as removed from the thread.
    """

    def __init__(
        self, postings: DataFrame, output: str, centres: Centres, axis: LanguageAxis
    ) -> None:
        super().__init__(postings.sparkSession, output)
        self._postings = postings
        self._centres = centres
        self._axis = axis
        self._threads = KeyedLog(
            self.spark, f"{output}/evidence", _ENTRY_SCHEMA, "question_id"
        )
        self._homes = KeyedLog(
            self.spark, f"{output}/homes", "id BIGINT, question_id BIGINT", "id"
        )
        self._weights = VersionedTable(self.spark, f"{output}/weighted_points")
        self._summaries = VersionedTable(self.spark, f"{output}/summary")

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        if not self._summaries.next_number():
            entries_df = _deduplicate_hot_keys(self._entries(self._postings))
            # There are no tombstones yet, so every entry goes into both logs.
            n_entries = entries_df.count()
            self._threads.append(
                entries_df.selectExpr("*", "0L AS version"), 0, n_entries
            )
            self._homes.append(entries_df.select("id", "question_id"), 0, n_entries)
            self._publish(
                collapse_duplicates(build_points(self._postings, self._axis)), version=0
            )
        return super().start(stream_df, interval)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return latest_changes(stream_df)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        version = batch_id + 1
        changes_df = materialise_to_parquet(batch_df.drop("changed_at", "change_id"))
        n_changes = changes_df.count()
        previous_threads_df = self._homes.matching(changes_df, before=version)
        entries_df = materialise_to_parquet(
            self._entries(changes_df.filter("NOT deleted"))
            .unionByName(previous_threads_df, allowMissingColumns=True)
            .repartition(
                estimate_num_tasks(changes_df, size=n_changes), *_ENTRY_KEY_COLUMNS
            )
            .groupBy(*_ENTRY_KEY_COLUMNS)
            .agg(expr("max(evidence) AS evidence"))
        )
        n_entries, n_upserts = entries_df.selectExpr(
            "count(*)", "count(evidence)"
        ).first()
        versioned_df = entries_df.selectExpr("*", f"{version}L AS version")
        affected_df = materialise_to_parquet(
            entries_df.select("question_id").distinct()
        )
        n_tasks = estimate_num_tasks(
            changes_df,
            entries_df,
            affected_df,
            size=n_changes + n_entries + affected_df.count(),
        )
        window_spec = f"OVER (PARTITION BY {', '.join(_ENTRY_KEY_COLUMNS)})"
        contributions_df = (
            self._threads.matching(affected_df, before=version)
            .unionByName(versioned_df)
            .repartition(n_tasks, *_ENTRY_KEY_COLUMNS)
            .selectExpr(
                "question_id",
                "if(evidence < 0, ~evidence, NULL) AS tag_rank",
                "if(evidence < 0, NULL, evidence) AS floored_score",
                f"version = max(nullif(version, {version})) {window_spec} AS in_old",
                f"version = max(version) {window_spec} AS in_new",
            )
        )
        deltas_df = (
            before_and_after_from_contributions(contributions_df, self._axis)
            .selectExpr("stack(2, old_x, old_y, -1L, x, y, 1L) AS (x, y, weight)")
            .filter("x IS NOT NULL")
        )
        upserts_df = entries_df.filter("evidence IS NOT NULL")
        self._threads.append(versioned_df, version, n_entries)
        self._homes.append(upserts_df.select("id", "question_id"), version, n_upserts)
        self._publish(deltas_df, version)

    def result(self) -> DataFrame:
        return self._summaries.read()

    def _entries(self, postings: DataFrame) -> DataFrame:
        contributions_df = thread_contributions(postings, self._axis.languages)
        return contributions_df.selectExpr(
            *_ENTRY_KEY_COLUMNS, "coalesce(floored_score, ~tag_rank) AS evidence"
        )

    def _publish(self, deltas_df: DataFrame, version: int) -> None:
        """Update the point weights, then write the summary last to mark the version as complete."""
        weighted_df = add_to_totals(self._weights, deltas_df, AXES, version).filter(
            "weight > 0"
        )
        labelled_df = label_with_language(weighted_df, self._centres, self._axis)
        self._summaries.write(summarise_clusters(labelled_df), version)


def _deduplicate_hot_keys(df: DataFrame) -> DataFrame:
    """Deduplicate hot keys. Duplicates do not affect points, so only skew justifies a shuffle."""
    hot_keys = find_hot_keys(df, _ENTRY_KEY_COLUMNS)
    is_hot_key = expr(hot_key_condition(_ENTRY_KEY_COLUMNS, hot_keys))
    if not hot_keys:
        return df
    return df.filter(~is_hot_key).union(
        materialise_to_parquet(df.filter(is_hot_key).distinct())
    )
