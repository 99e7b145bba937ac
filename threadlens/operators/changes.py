"""Apply a change feed of inserts, updates and deletes to postings and their points.

A ``changes`` DataFrame has one row per id, as returned by ``latest_changes``.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from threadlens.config import LanguageAxis
from threadlens.functions.languages import language_index_from_rank
from threadlens.operators.assignment import assign
from threadlens.operators.centres import Centres
from threadlens.operators.joins import fits_broadcast, lookup_join
from threadlens.operators.parsing import POSTING_COLUMNS
from threadlens.operators.points import collapse_duplicates, thread_contributions
from threadlens.operators.threads import THREAD_ID
from threadlens.runtime import cut_lineage

OLD_AND_NEW_AXES = ("old_x", "old_y", "x", "y")


def latest_changes(feed: DataFrame, extra_keys: Sequence[str] = ()) -> DataFrame:
    """Return the latest change per id in a batch or stream, by ``changed_at`` then ``change_id``.

    Deletes are kept as tombstones, flagged ``deleted``, so an older change cannot undo them.
    ``extra_keys`` adds grouping columns, for example to return one row per id and day.
    """
    payload_cols = ", ".join(name for name in POSTING_COLUMNS if name != "id")
    latest_expr = f"max(struct(changed_at, change_id, change_kind = 'delete' AS deleted, {payload_cols}))"
    grouped = feed.groupBy("id", *extra_keys).agg(expr(f"{latest_expr} AS latest"))
    return grouped.select("id", *extra_keys, "latest.*")


def _drop_deletes(changes: DataFrame) -> DataFrame:
    return changes.filter("NOT deleted").select(*POSTING_COLUMNS)


def apply_changes(postings: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply upserts and deletes, replacing or removing all existing rows for each changed id."""
    unchanged = lookup_join(
        postings.select(*POSTING_COLUMNS), changes.select("id"), ["id"], "left_anti"
    )
    return unchanged.unionByName(_drop_deletes(changes))


def points_before_and_after(
    postings: DataFrame, changes: DataFrame, axis: LanguageAxis
) -> DataFrame:
    """Return each question's point before (``old_x``, ``old_y``) and after the changes.

    Coordinates are null where the question has no point. One aggregation computes both versions.
    """
    contribution_cols = ("question_id", "tag_rank", "floored_score")
    existing = thread_contributions(postings, axis.languages).select(
        "id", *contribution_cols
    )
    flagged = lookup_join(
        existing, changes.selectExpr("id", "true AS replaced"), ["id"], "left"
    )
    incoming = thread_contributions(_drop_deletes(changes), axis.languages)
    return before_and_after_from_contributions(
        flagged.selectExpr(
            *contribution_cols, "true AS in_old", "replaced IS NULL AS in_new"
        ).union(
            incoming.selectExpr(*contribution_cols, "false AS in_old", "true AS in_new")
        ),
        axis,
    )


def before_and_after_from_contributions(
    contributions: DataFrame, axis: LanguageAxis
) -> DataFrame:
    """Compute old and new points from ``thread_contributions`` flagged ``in_old``/``in_new``."""
    threads = (
        contributions.groupBy("question_id")
        .agg(
            expr("min(tag_rank) FILTER (WHERE in_old) AS old_rank"),
            expr("max(floored_score) FILTER (WHERE in_old) AS old_score"),
            expr("min(tag_rank) FILTER (WHERE in_new) AS new_rank"),
            expr("max(floored_score) FILTER (WHERE in_new) AS new_score"),
        )
        .withColumn("old_index", language_index_from_rank("old_rank", axis.languages))
        .withColumn("new_index", language_index_from_rank("new_rank", axis.languages))
    )
    return threads.selectExpr(
        "question_id",
        f"if(old_score IS NULL, NULL, old_index * {axis.spread}) AS old_x",
        "if(old_index IS NULL, NULL, old_score) AS old_y",
        f"if(new_score IS NULL, NULL, new_index * {axis.spread}) AS x",
        "if(new_index IS NULL, NULL, new_score) AS y",
    ).filter("old_x IS NOT NULL OR x IS NOT NULL")


def point_changes(
    postings: DataFrame, changes: DataFrame, axis: LanguageAxis
) -> DataFrame:
    """Return the points added, removed or moved by ``changes``.

    If the changed ids can be broadcast, only the affected threads are shuffled. Otherwise,
    filtering to those threads would take more shuffles than recomputing all threads.
    """
    candidate_postings = (
        _select_affected_threads(postings, changes)
        if fits_broadcast(changes)
        else postings
    )
    change_type = "CASE WHEN old_x IS NULL THEN 'added' WHEN x IS NULL THEN 'removed' ELSE 'moved' END"
    return (
        points_before_and_after(candidate_postings, changes, axis)
        .filter("NOT (old_x <=> x AND old_y <=> y)")
        .selectExpr("question_id", f"{change_type} AS change", *OLD_AND_NEW_AXES)
    )


def _select_affected_threads(postings: DataFrame, changes: DataFrame) -> DataFrame:
    """Return all rows of the threads that contain a changed posting before or after the change."""

    def filter_postings(keys_df: DataFrame) -> DataFrame:
        keyed_postings = postings.selectExpr("*", f"{THREAD_ID} AS question_id")
        return lookup_join(
            keyed_postings, keys_df, keys_df.columns, "left_semi"
        ).select(*POSTING_COLUMNS)

    old_and_new = filter_postings(changes.select("id")).unionByName(
        _drop_deletes(changes)
    )
    thread_ids = (
        old_and_new.selectExpr(f"{THREAD_ID} AS question_id").dropna().distinct()
    )
    return filter_postings(cut_lineage(thread_ids))


def assign_old_and_new_clusters(transitions: DataFrame, centres: Centres) -> DataFrame:
    """Add ``old_cluster_id`` and ``new_cluster_id`` from ``OLD_AND_NEW_AXES``; null if no point."""
    labelled = transitions.selectExpr(
        "*", "old_x IS NOT NULL AS has_old", "x IS NOT NULL AS has_new"
    )
    for version, axes in (("old", OLD_AND_NEW_AXES[:2]), ("new", OLD_AND_NEW_AXES[2:])):
        labelled = assign(labelled.fillna(0, axes), centres, axes).selectExpr(
            f"* EXCEPT (cluster_id, distance, has_{version})",
            f"if(has_{version}, cluster_id, NULL) AS {version}_cluster_id",
        )
    return labelled


def cluster_migration(transitions: DataFrame, centres: Centres) -> DataFrame:
    """Count questions by old and new cluster; a null cluster id means the question has no point."""
    return (
        assign_old_and_new_clusters(
            collapse_duplicates(transitions, OLD_AND_NEW_AXES), centres
        )
        .groupBy("old_cluster_id", "new_cluster_id")
        .agg(expr("sum(weight) AS n_questions"))
    )
