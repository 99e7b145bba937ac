"""Replay a stored table as a stream of several batches, to warm up or backtest an online model."""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, xxhash64

from threadlens.sources.files import FileStore

_SAMPLES_PER_RANGE = 1000


def compute_range_bucket(df: DataFrame, column: str, num_buckets: int) -> Column:
    """Return a bucket id that splits an integer ``column`` into ranges of similar row count."""
    sample = (
        df.select(column)
        .orderBy(xxhash64(column))
        .take(num_buckets * _SAMPLES_PER_RANGE)
    )
    values = sorted(row[0] for row in sample)
    bounds = {
        values[len(values) * i // num_buckets] for i in range(1, num_buckets) if values
    }
    return expr(
        " + ".join(["0", *(f"int({column} >= {bound})" for bound in sorted(bounds))])
    )


def replay_as_stream(
    df: DataFrame, batch_col: Column, folder: str
) -> Iterator[DataFrame]:
    """Write ``df`` to a new ``folder`` in one pass, partitioned by the integer ``batch_col``.

    Then, for each batch in order, yield a stream of all batches so far for the caller to process.
    """
    spark = df.sparkSession
    df.withColumn("delivery", batch_col).write.parquet(folder, partitionBy="delivery")
    name_parts = (
        name.partition("delivery=")
        for name in FileStore(spark, folder).names_in(folder)
    )
    batch_ids = sorted((batch_id for _, _, batch_id in name_parts if batch_id), key=int)
    for num_batches in range(1, max(len(batch_ids), 1) + 1):
        pattern = f"{folder}/delivery={{{','.join(batch_ids[:num_batches])}}}"
        yield spark.readStream.schema(df.schema).parquet(pattern)
