"""A merge-on-read table that supports inserts, updates and deletes without full rewrites."""

from collections.abc import Sequence
from functools import reduce
from itertools import takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from threadlens.operators.joins import lookup_join
from threadlens.sources.versions import VersionedTable

# Rewrite the snapshot only once the changed rows reach this fraction of its row count.
_COMPACTION_RATIO = 0.25


class UpsertTable:
    """A full snapshot plus versioned change sets, merged on read.

    Write cost scales with the change set rather than the table. Snapshot ``n`` includes all
    change sets below ``n``. Once ``compact_after`` change sets are pending, they are compacted into
    a new snapshot if they are large relative to the table, and otherwise into a single change set.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        compact_after: int = 32,
    ) -> None:
        self._snapshots = VersionedTable(spark, f"{path}/snapshots")
        self._changes = VersionedTable(spark, f"{path}/changes")
        self._merged = VersionedTable(spark, f"{path}/merged_changes")
        self._keys = keys
        self._compact_after = compact_after

    def exists(self) -> bool:
        """Return whether any snapshot or change set has been published."""
        return any(self._parts(None))

    def replace(self, df: DataFrame) -> DataFrame:
        """Overwrite the table with ``df`` and return the rows read back from storage."""
        return self._snapshots.write(df, self._changes.next_number())

    def upsert(self, df: DataFrame, version: int | None = None) -> DataFrame:
        """Replace all stored rows for each key in ``df`` and return ``df`` read back from storage.

        ``df`` must have one row per key. A row whose optional ``tombstone`` column is true deletes
        the key. Rewriting the same ``version`` supersedes the earlier attempt, so replaying a
        batch is idempotent.
        """
        if "tombstone" not in df.columns:
            df = df.selectExpr("*", "false AS tombstone")
        written_df = self._changes.write(df, version)
        snapshot_path, change_paths = self._parts(None)
        if len(change_paths) >= self._compact_after:
            self._compact(snapshot_path, change_paths)
        return written_df.drop("tombstone")

    def _compact(self, snapshot_path: str | None, change_paths: list[str]) -> None:
        snapshot_count = (
            self._snapshots.read_folders(snapshot_path).count() if snapshot_path else 0
        )
        if (
            self._changes.read_folders(*change_paths).count()
            >= _COMPACTION_RATIO * snapshot_count
        ):
            self.replace(self.read())
        else:
            change_sets = [self._changes.read_folders(path) for path in change_paths]
            self._merged.write(
                self._newest_per_key(change_sets), self._changes.next_number()
            )

    def _parts(self, before: int | None) -> tuple[str | None, list[str]]:
        """Return the base snapshot path, if any, and the paths of subsequent change sets."""
        upper_bound = None if before is None else before + 1
        snapshot_version, snapshot_path = next(
            self._snapshots.newest_first(upper_bound), (0, None)
        )
        merged_version, merged_path = next(
            self._merged.newest_first(upper_bound), (0, None)
        )
        min_version = max(snapshot_version, merged_version)
        pending = takewhile(
            lambda item: item[0] >= min_version, self._changes.newest_first(before)
        )
        paths = [path for _, path in sorted(pending)]
        return snapshot_path, (
            [merged_path, *paths] if merged_version > snapshot_version else paths
        )

    def read(self, before: int | None = None) -> DataFrame:
        """Return the current rows, or the rows as they were prior to version ``before``."""
        snapshot_path, change_paths = self._parts(before)
        if not change_paths:
            return self._snapshots.read(None if before is None else before + 1)
        change_sets = [self._changes.read_folders(path) for path in change_paths]
        upserts_df = (
            self._newest_per_key(change_sets).filter("NOT tombstone").drop("tombstone")
        )
        if snapshot_path is None:
            return upserts_df
        snapshot_df = self._snapshots.read_folders(snapshot_path)
        changed_keys_df = reduce(DataFrame.unionByName, change_sets).select(*self._keys)
        unchanged_df = lookup_join(
            snapshot_df, changed_keys_df, self._keys, "left_anti"
        )
        return unchanged_df.unionByName(upserts_df).select(*snapshot_df.columns)

    def _newest_per_key(self, change_sets: list[DataFrame]) -> DataFrame:
        if len(change_sets) == 1:
            return change_sets[0]
        columns = ", ".join(change_sets[0].columns)
        indexed_dfs = [
            df.selectExpr("*", f"{i} AS change_set") for i, df in enumerate(change_sets)
        ]
        return (
            reduce(DataFrame.unionByName, indexed_dfs)
            .groupBy(*self._keys)
            .agg(expr(f"max_by(struct({columns}), change_set) AS newest"))
            .select("newest.*")
        )
