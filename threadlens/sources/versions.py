"""Versioned outputs, updated by publishing a new version alongside the existing ones.

Each version is a directory ``v<version>-<attempt>``, committed by an empty marker file of the same
name in ``_published``. Readers therefore see either the old or the new data, never a partial write,
and reruns need no cleanup. If a version has several attempts, such as after a batch replay, the
latest one is used. Each output supports only one writer at a time.
"""

import json
import time
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from itertools import chain
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from threadlens.sources.files import FileStore

# Later commit markers are paged into subdirectories, so finding the latest needs few listings.
_VERSIONS_PER_PAGE = 1000


class Versions:
    """Lists and publishes the versions under one path."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self._files = FileStore(spark, self.path)

    def newest_first(self, before: int | None = None) -> Iterator[tuple[int, str]]:
        """Lazily yield ``(version, path)`` pairs, newest first, optionally below ``before``."""
        marker_dir = f"{self.path}/_published"
        first_page = self._files.names_in(marker_dir)
        page_names = (name for name in reversed(first_page) if name.startswith("page-"))
        pages = (self._files.names_in(f"{marker_dir}/{name}") for name in page_names)
        for names in chain(pages, [first_page]):
            markers = {
                int(name[1:].partition("-")[0]): name
                for name in names
                if name[0] == "v"
            }
            for version, name in reversed(markers.items()):
                if before is None or version < before:
                    yield version, f"{self.path}/{name}"

    def folders(self) -> dict[int, str]:
        """Return a mapping from each published version to its path, oldest first."""
        return dict(sorted(self.newest_first()))

    def latest(self, before: int | None = None) -> str:
        """Return the path of the latest published version, or raise ``FileNotFoundError``."""
        for _, path in self.newest_first(before):
            return path
        raise FileNotFoundError(f"nothing is published in {self.path}")

    def next_number(self) -> int:
        """Return the next version number, or 0 if nothing has been published."""
        return next((version + 1 for version, _ in self.newest_first()), 0)

    @contextmanager
    def publishing(self, version: int | None = None) -> Iterator[str]:
        """Yield a new version path and publish it if the ``with`` block succeeds."""
        version = self.next_number() if version is None else version
        name = f"v{version:010d}-{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
        yield f"{self.path}/{name}"
        page = (
            f"page-{version // _VERSIONS_PER_PAGE:07d}/"
            if version >= _VERSIONS_PER_PAGE
            else ""
        )
        self._files.create_text(f"{self.path}/_published/{page}{name}", "")


class VersionedTable(Versions):
    """A versioned Parquet table. Each version stores its schema, so empty versions are readable."""

    def write(self, df: DataFrame, version: int | None = None) -> DataFrame:
        """Publish ``df`` as a version and return the rows read back from storage."""
        with self.publishing(version) as path:
            return self.write_folder(df, path)

    def write_folder(
        self, df: DataFrame, path: str, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write ``df`` to a path from ``publishing`` and read it back for pre-commit validation."""
        df.write.parquet(path, partitionBy=list(partition_by))
        self._files.create_text(f"{path}/_schema.json", df.schema.json())
        return self.spark.read.schema(df.schema).parquet(path)

    def read(self, before: int | None = None) -> DataFrame:
        """Read the latest version, optionally restricted to versions below ``before``."""
        return self.read_folders(self.latest(before))

    def read_all(self) -> DataFrame:
        """Read the union of all versions, for tables that append one version per batch."""
        return self.read_folders(*self.folders().values() or [self.latest()])

    def read_folders(self, *paths: str) -> DataFrame:
        """Read the given version directories using the schema of the last one."""
        schema = json.loads(self._files.read_text(f"{paths[-1]}/_schema.json"))
        return self.spark.read.schema(StructType.fromJson(schema)).parquet(*paths)


class VersionedDocument(Versions):
    """A small versioned JSON document, such as a model."""

    def write(self, document: Any, version: int | None = None) -> None:
        """Publish ``document`` as a version."""
        with self.publishing(version) as path:
            self._files.create_text(f"{path}/document.json", json.dumps(document))

    def read(self, before: int | None = None) -> Any:
        """Read the latest version, optionally restricted to versions below ``before``."""
        return json.loads(self._files.read_text(f"{self.latest(before)}/document.json"))
