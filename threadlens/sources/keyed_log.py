"""An append-only, LSM-style table that supports key lookups without a full scan.

Rows are stored in runs of files sorted by an integer key. Each run has a min/max key index for file
skipping. An append compacts the latest runs into the new one unless they are much larger, so a log
of ``n`` rows has at most ``log2(n)`` runs and each row is rewritten about ``log2(n)`` times.
"""

import json
import math
import uuid
from bisect import bisect_left
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import xxhash64

from threadlens.operators.joins import lookup_join, estimate_num_tasks
from threadlens.sources.files import FileStore
from threadlens.sources.footers import read_column_ranges
from threadlens.sources.versions import VersionedDocument

FILE_ROWS = 4_000_000

# Lookups with more keys than this hit most files, so they join against all files without pruning.
MAX_SOUGHT_KEYS = 500_000

# Parquet v2 uses delta encoding, which stores sorted integers compactly.
# The index is built from column statistics, so enable them regardless of the session config.
_PARQUET_WRITE_OPTIONS = {
    "parquet.writer.version": "v2",
    "parquet.column.statistics.enabled": "true",
    "compression": "zstd",
}


class _RunFile(NamedTuple):
    """A file in a run. Ranges are similar in size, so ``rows`` is the run's per-file average."""

    name: str
    rows: int


class KeyedLog:
    """A keyed table with one ``schema`` at ``path``. Batches are numbered as in ``VersionedTable``."""

    def __init__(self, spark: SparkSession, path: str, schema: str, key: str) -> None:
        self._spark = spark
        self._path = path
        self._schema = schema
        self._key = key
        self._files = FileStore(spark, path)
        self._manifests = VersionedDocument(spark, f"{path}/manifest")
        self._indexes: dict[str, list] = {}

    def append(self, rows: DataFrame, batch_id: int, size: int | None = None) -> None:
        """Append ``rows`` as batch ``batch_id``, replacing any earlier attempt at that batch.

        Keys must be non-null. Pass the row count as ``size`` to avoid a ``count()``.
        """
        runs = self._runs(batch_id)
        if size is None:
            size = rows.count()
        if size:
            while runs and runs[-1]["rows"] < 2 * size:
                run_to_compact = runs.pop()
                size += run_to_compact["rows"]
                rows = rows.unionByName(self._read([run_to_compact["name"]]))
            runs.append({"name": self._write_run(rows, size), "rows": size})
        self._manifests.write(runs, batch_id)

    def matching(self, keys: DataFrame, before: int) -> DataFrame:
        """Return rows matching the materialised ``keys`` from batches earlier than ``before``."""
        keys_df = keys.select(self._key)
        sorted_keys = sorted(
            keys_df.limit(MAX_SOUGHT_KEYS + 1).toArrow()[0].to_pylist()
        )

        def may_contain_keys(low: int, high: int) -> bool:
            over_limit = len(sorted_keys) > MAX_SOUGHT_KEYS
            return over_limit or bisect_left(sorted_keys, low) < bisect_left(
                sorted_keys, high + 1
            )

        files = self._pick_files(may_contain_keys, before)
        candidates_df = self._read_files(files)
        num_tasks = estimate_num_tasks(
            candidates_df, size=sum(file.rows for file in files)
        )
        return lookup_join(candidates_df, keys_df, [self._key], "left_semi", num_tasks)

    def between(self, start: int, stop: int, before: int) -> DataFrame:
        """Return rows with keys in ``[start, stop)`` from batches earlier than ``before``."""
        files = self._pick_files(lambda low, high: low < stop and high >= start, before)
        return self._read_files(files).filter(
            f"{self._key} >= {start} AND {self._key} < {stop}"
        )

    def _runs(self, before: int) -> list[dict]:
        return self._manifests.read(before) if before else []

    def _read(self, names: list[str]) -> DataFrame:
        paths = (f"{self._path}/{name}" for name in names)
        return self._spark.read.schema(self._schema).parquet(*paths)

    def _pick_files(
        self, range_filter: Callable[[int, int], bool], before: int
    ) -> list[_RunFile]:
        row_counts = {run["name"]: run["rows"] for run in self._runs(before)}
        self._indexes = {
            run: self._indexes.get(run) or self._read_index(run) for run in row_counts
        }
        return [
            _RunFile(f"{run}/{file}", math.ceil(row_counts[run] / len(index)))
            for run, index in self._indexes.items()
            for file, low, high in index
            if range_filter(low, high)
        ]

    def _read_files(self, files: list[_RunFile]) -> DataFrame:
        return self._read([file.name for file in files])

    def _read_index(self, run: str) -> list:
        return json.loads(self._files.read_text(f"{self._path}/{run}/_index.json"))

    def _write_run(self, rows: DataFrame, size: int) -> str:
        """Write a sorted run and its index, salting with a row hash to split hot keys across files."""
        run = f"run-{uuid.uuid4().hex}"
        num_files = math.ceil(size / FILE_ROWS)
        partitioned = rows.repartitionByRange(
            num_files, self._key, xxhash64(*rows.columns)
        )
        writer = partitioned.sortWithinPartitions(self._key).write.options(
            **_PARQUET_WRITE_OPTIONS
        )
        writer.parquet(f"{self._path}/{run}")
        index = read_column_ranges(self._spark, f"{self._path}/{run}", self._key)
        self._files.create_text(f"{self._path}/{run}/_index.json", json.dumps(index))
        return run
