"""Text I/O for headerless dump files and the cluster report."""

from pyspark.sql import DataFrame, SparkSession

from threadlens.sources.versions import Versions


def read_dump(spark: SparkSession, path: str) -> DataFrame:
    """Read a text file or directory as one ``(dump_file, value)`` row per line."""
    return _with_file_name(spark.read.text(path))


def read_dump_stream(
    spark: SparkSession, folder: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream dump files as they arrive in ``folder``, with the same schema as ``read_dump``."""
    reader = spark.readStream.option("maxFilesPerTrigger", files_per_batch)
    return _with_file_name(reader.text(folder))


def _with_file_name(lines: DataFrame) -> DataFrame:
    """Add the decoded source file name. Spark URI-encodes it but leaves plus signs literal."""
    file_name_expr = "url_decode(replace(_metadata.file_name, '+', '%2B'))"
    return lines.selectExpr(f"{file_name_expr} AS dump_file", "value")


def write_dump(lines: DataFrame, folder: str) -> None:
    """Write the ``value`` column to a new directory of headerless text files, one per task."""
    # Readers strip a file's leading byte order mark (BOM), so double it if the first line has one.
    # Wrapping the check in a generator keeps it in the write task and stops it being optimised away.
    is_first_row = f"monotonically_increasing_id() % {2**33} = 0"
    escape_expr = (
        rf"if({is_first_row} AND startswith(value, '\uFEFF'), '\uFEFF' || value, value)"
    )
    escaped_df = lines.selectExpr(f"explode(array({escape_expr})) AS value")
    escaped_df.write.option("maxRecordsPerFile", 0).text(folder)


def write_report(lines: DataFrame, path: str) -> str:
    """Publish report lines, one per cluster, as a single sorted file and return its directory."""
    with Versions(lines.sparkSession, path).publishing() as folder:
        lines.repartition(1).sortWithinPartitions("line_no").select("line").write.text(
            folder
        )
    return folder
