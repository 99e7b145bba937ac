"""Read column statistics from Parquet footers without scanning the data."""

from contextlib import closing

from pyspark.sql import SparkSession

from threadlens.sources.files import FileStore


def read_column_ranges(
    spark: SparkSession, folder: str, column: str
) -> list[tuple[str, int, int]]:
    """Return ``(file name, min, max)`` for an integer ``column`` in each Parquet file.

    The files must have been written with statistics. Files with no non-null values are skipped.
    """
    apache = spark._jvm.org.apache
    conf = spark._jsparkSession.sessionState().newHadoopConf()
    parquet, ranges = apache.parquet.hadoop, []
    for name in FileStore(spark, folder).names_in(folder):
        if not name.endswith(".parquet"):
            continue
        path = apache.hadoop.fs.Path(f"{folder}/{name}")
        input_file = parquet.util.HadoopInputFile.fromPath(path, conf)
        with closing(parquet.ParquetFileReader.open(input_file)) as reader:
            col_idx = reader.getFileMetaData().getSchema().getFieldIndex(column)
            stats = [
                group.getColumns()[col_idx].getStatistics()
                for group in reader.getRowGroups()
            ]
        if non_null_stats := [stat for stat in stats if stat.hasNonNullValue()]:
            mins, maxes = zip(
                *((stat.getMin(), stat.getMax()) for stat in non_null_stats)
            )
            ranges.append((name, min(mins), max(maxes)))
    return ranges
