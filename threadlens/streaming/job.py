"""Base classes for streaming jobs: triggers, checkpointing and state store configuration."""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from threadlens.runtime import create_small_dataframe, unless_configured
from threadlens.sources.versions import VersionedTable

# These jobs accept arbitrarily late data, so their state never expires and belongs on disk.
_ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class StreamJob(ABC):
    """A streaming job that keeps its checkpoint and tables in one directory on shared storage.

    To resume a stopped job, recreate it with the same output directory.
    """

    def __init__(self, spark: SparkSession, output: str) -> None:
        self.spark = spark
        self.output = output

    @abstractmethod
    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        """Apply the job's transformations and configure its sink."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's output table as of the last completed batch."""

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Process the available data and stop, or trigger at an ``interval`` such as '1 minute'."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = self.writer(stream_df).trigger(**trigger)
        with unless_configured(self.spark, _ROCKSDB_STATE_STORE_CONF):
            return writer.start(checkpointLocation=f"{self.output}/progress")

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process everything that has arrived since the last run, and return the ``result``."""
        self.start(stream_df).awaitTermination()
        return self.result()


class ForeachBatchJob(StreamJob):
    """A job that publishes its tables once per micro-batch, versioned by batch id.

    Spark replays an interrupted batch with the same id. ``store`` builds only on earlier versions,
    so a replay supersedes the first attempt and the batch is counted exactly once.
    """

    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Apply the streaming transformations. Aggregations emit only their updated groups."""
        return stream_df

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Publish the output of one micro-batch."""

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process new data. If none has ever arrived, store an empty placeholder for batch 0."""
        self.start(stream_df).awaitTermination()
        try:
            return self.result()
        except FileNotFoundError:
            self.store(
                create_small_dataframe(
                    self.spark, [], self.transform(stream_df).schema.toDDL()
                ),
                0,
            )
            return self.result()

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return (
            self.transform(stream_df)
            .writeStream.outputMode("update")
            .foreachBatch(self.store)
        )


def add_to_totals(
    totals: VersionedTable, deltas_df: DataFrame, keys: Sequence[str], version: int
) -> DataFrame:
    """Add ``deltas_df`` to the previous totals, publish them as ``version`` and read them back."""
    combined_df = (
        deltas_df.unionByName(totals.read(before=version)) if version else deltas_df
    )
    sum_exprs = [
        F.sum(name).alias(name) for name in combined_df.columns if name not in keys
    ]
    return totals.write(combined_df.groupBy(*keys).agg(*sum_exprs), version)
