"""Ingest dump files as they arrive."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from threadlens.plans.ingest import PARTITION_COLUMNS, LoadedDump, route_lines
from threadlens.runtime import create_small_dataframe
from threadlens.streaming.job import StreamJob


class DumpIngest(StreamJob):
    """Appends a stream of ``dump_file`` and ``value`` rows to a typed table and a quarantine table.

    Both are partitions of one file sink, whose metadata log commits each batch to both atomically.
    Read them through ``loaded``, which respects that log.
    """

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        sink = (
            route_lines(stream_df)
            .writeStream.format("parquet")
            .partitionBy(*PARTITION_COLUMNS)
        )
        return sink.option("path", f"{self.output}/loaded")

    def loaded(self) -> LoadedDump:
        """The postings and malformed lines loaded so far."""
        schema = route_lines(
            create_small_dataframe(self.spark, [], "dump_file STRING, value STRING")
        ).schema
        return LoadedDump(
            self.spark.read.schema(schema).parquet(f"{self.output}/loaded")
        )

    def result(self) -> DataFrame:
        return self.loaded().audit()
