"""Batch jobs that incrementally update stored tables and models from a change feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from threadlens.config import LanguageAxis, StopRule
from threadlens.functions.scalars import squared_distance
from threadlens.operators import kmeans
from threadlens.operators.centres import Centres, centres_table
from threadlens.operators.changes import latest_changes, point_changes
from threadlens.operators.fitting import fit_any_k
from threadlens.operators.history import cluster_history
from threadlens.operators.parsing import POSTING_COLUMNS
from threadlens.operators.sketches import active_threads, daily_thread_sketches
from threadlens.runtime import materialise_to_parquet
from threadlens.sources.models import ClusterModel
from threadlens.sources.upserts import UpsertTable
from threadlens.sources.versions import VersionedTable

_STORED_COLUMNS = ("id", *(name for name in POSTING_COLUMNS if name != "id"))


class PostingStore:
    """A stored postings table that merges change feeds idempotently and in any order.

    It also tracks the latest accepted change per id, including deletes, so that a late-arriving
    change cannot overwrite a newer one.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._postings = UpsertTable(spark, f"{path}/postings", ["id"])
        self._accepted = UpsertTable(spark, f"{path}/accepted", ["id"])

    def exists(self) -> bool:
        """Return whether the store has been initialised with a snapshot."""
        return self._postings.exists()

    def begin(self, snapshot: DataFrame) -> None:
        """Initialise the store from a base snapshot. Does nothing if already initialised."""
        if not self.exists():
            self._postings.replace(snapshot.select(*_STORED_COLUMNS))

    def accept(self, feed: DataFrame) -> DataFrame:
        """Record and return the feed's latest change per id, unless a newer one is recorded."""
        changes = latest_changes(feed)
        if self._accepted.exists():
            version_expr = "struct(changed_at, change_id)"
            accepted_versions = self._accepted.read().selectExpr(
                "id", f"{version_expr} AS known"
            )
            changes = changes.join(accepted_versions, "id", "left").filter(
                f"({version_expr} < known) IS NOT TRUE"
            )
        return self._accepted.upsert(changes.drop("known"))

    def apply(self, changes: DataFrame) -> None:
        """Upsert or delete postings for accepted changes. Only the changed rows are written."""
        self._postings.upsert(
            changes.selectExpr(*POSTING_COLUMNS, "deleted AS tombstone")
        )

    def merge(self, feed: DataFrame) -> None:
        """Accept and apply a feed. Postings update atomically; rerun to finish if interrupted."""
        self.apply(self.accept(feed))

    def read(self) -> DataFrame:
        """Return a snapshot of the current postings that is unaffected by later merges."""
        return self._postings.read()


def refresh_points(
    target: UpsertTable, postings: DataFrame, changes: DataFrame, axis: LanguageAxis
) -> DataFrame:
    """Apply stored ``changes`` to the point table of ``postings``; return the changed points."""
    changed_points = materialise_to_parquet(point_changes(postings, changes, axis))
    target.upsert(
        changed_points.selectExpr(
            "question_id", "x", "y", "change = 'removed' AS tombstone"
        )
    )
    return changed_points


def apply_feed(
    store: PostingStore, points: UpsertTable, feed: DataFrame, axis: LanguageAxis
) -> None:
    """Apply a feed to stored postings and their point table. If interrupted, rerun the same feed."""
    changes = store.accept(feed)
    # Update the points first: their changes must be computed against the pre-merge postings.
    refresh_points(points, store.read(), changes, axis)
    store.apply(changes)


def refit_model(
    model_path: str, points: DataFrame, stop_rule: StopRule = StopRule()
) -> DataFrame:
    """Refit the saved model on newer points and return each centre's drift.

    The new model is published as the next version; the previous version is retained.
    """
    spark = points.sparkSession
    previous_model = ClusterModel.load(spark, model_path)
    refit = fit_any_k(kmeans.prepare_points(points), previous_model.centres, stop_rule)
    ClusterModel(refit.centres, previous_model.axis).save(spark, model_path)
    return (
        centres_table(spark, previous_model.centres)
        .toDF("cluster_id", "old_cx", "old_cy")
        .join(centres_table(spark, refit.centres), "cluster_id")
        .withColumn("drift", squared_distance("old_cx", "old_cy", "cx", "cy"))
        .withColumn("refit_rounds", lit(refit.rounds))
    )


def backfill_history(
    postings: DataFrame,
    feed: DataFrame,
    centres: Centres,
    axis: LanguageAxis,
    path: str,
) -> DataFrame:
    """Publish the daily cluster history, partitioned by day, and return the stored table."""
    history = cluster_history(postings, feed, centres, axis)
    target = VersionedTable(postings.sparkSession, path)
    with target.publishing() as version_dir:
        stored_history = target.write_folder(
            history.repartition("day"), version_dir, ["day"]
        )
    return stored_history.select(history.columns)


def record_thread_activity(feed: DataFrame, path: str) -> DataFrame:
    """Append a feed's daily sketches under ``path`` and estimate activity from all sketches.

    Duplicates do not affect the sketches, so feeds may overlap or be replayed.
    """
    sketches = VersionedTable(feed.sparkSession, path)
    sketches.write(daily_thread_sketches(feed))
    return active_threads(sketches.read_all())
