"""Session-level helpers: shared scratch space, caching and small DataFrames."""

import tempfile
import uuid
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from urllib.parse import urlparse

import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.types import StructType

from threadlens.errors import SettingsError, SizeLimitError

CHECKPOINT_SETTING = "spark.checkpoint.dir"

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_ADAPTIVE_CACHE_CONF = {
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"
}
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def session_builder(app_name: str = "threadlens") -> SparkSession.Builder:
    """Return a builder with the library defaults. The caller sets the master and resources."""
    return SparkSession.builder.appName(app_name).config(map=SESSION_DEFAULTS)


@contextmanager
def unless_configured(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply any ``settings`` not already set on the session for the duration of the context."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def shared_folder(spark: SparkSession) -> str:
    """The scratch folder that every executor can reach, as named in ``spark.checkpoint.dir``.

    Only a local session, whose tasks share one disk, falls back to a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or checkpoint_dir
    if not folder:
        if sc.master.partition("[")[0] != "local":
            raise SettingsError(
                f"set {CHECKPOINT_SETTING} to a folder on shared storage"
            )
        folder = tempfile.mkdtemp(prefix="threadlens-")
    if not checkpoint_dir or urlparse(folder).path not in checkpoint_dir:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_work_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared scratch directory."""
    return f"{shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def cut_lineage(table: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``table`` to shared storage so that it survives executor loss."""
    shared_folder(table.sparkSession)
    return table.checkpoint()


def materialise_for_reuse(table: DataFrame) -> DataFrame:
    """Checkpoint ``table`` with ``cut_lineage`` for reuse in multiple aggregations and joins.

    If adaptive execution reduced it to one partition, ``coalesce(1)`` exposes that to the planner
    so that those operations need no shuffle.
    """
    checkpointed = cut_lineage(table)
    return (
        checkpointed.coalesce(1)
        if checkpointed.rdd.getNumPartitions() == 1
        else checkpointed
    )


def materialise_to_parquet(
    table: DataFrame, compression: str | None = None
) -> DataFrame:
    """Truncate lineage with a Parquet round trip. Suits large tables that are read selectively."""
    spark = table.sparkSession
    staging_dir = new_work_folder(spark, "stage")
    table.write.parquet(staging_dir, compression=compression)
    return spark.read.schema(table.schema).parquet(staging_dir)


def materialise_and_clean_shuffles(table: DataFrame) -> DataFrame:
    """Run ``materialise_to_parquet`` and have Spark delete the write's shuffle files immediately.

    They would otherwise stay on disk until the shuffle dependencies are garbage collected.
    """
    with unless_configured(table.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return materialise_to_parquet(table)


@contextmanager
def staged(table: DataFrame) -> Iterator[DataFrame]:
    """Stage ``table`` like ``materialise_and_clean_shuffles``, deleting the directory on exit."""
    spark = table.sparkSession
    staging_dir = new_work_folder(spark, "stage")
    # The write fails if the directory exists, so cleanup never deletes pre-existing data.
    with unless_configured(spark, _SHUFFLE_CLEANUP_CONF):
        table.write.parquet(staging_dir, mode="errorifexists")
    try:
        yield spark.read.schema(table.schema).parquet(staging_dir)
    finally:
        path = spark._jvm.org.apache.hadoop.fs.Path(staging_dir)
        path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).delete(
            path, True
        )


@contextmanager
def cached(table: DataFrame) -> Iterator[DataFrame]:
    """Cache ``table`` with adaptive partition sizing for the duration of the context.

    Lineage is preserved, so partitions can be recomputed after executor loss. A table that the
    caller has already cached stays cached on exit.
    """
    if table.storageLevel != StorageLevel.NONE:
        yield table
        return
    with unless_configured(table.sparkSession, _ADAPTIVE_CACHE_CONF):
        table.persist()
    try:
        yield table
    finally:
        table.unpersist()


def collect_bounded(table: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect ``table`` to the driver, raising ``SizeLimitError`` if it exceeds ``limit`` rows."""
    rows = table.take(limit + 1)
    if len(rows) > limit:
        raise SizeLimitError(f"more than {limit} {description}")
    return rows


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few in-memory rows, using Arrow to avoid Python workers."""
    struct = StructType.fromDDL(schema)
    columns = list(zip(*rows)) or [()] * len(struct)
    return spark.createDataFrame(pa.table(dict(zip(struct.names, columns))), struct)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
