"""A site's input tables, each stored as a Parquet file or directory named ``<name>.parquet``."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from threadlens.config import LanguageAxis
from threadlens.errors import DataQualityError
from threadlens.operators.centres import Centres, collect_centres
from threadlens.runtime import collect_bounded

_POSTING = "id BIGINT, posting_type INT, accepted_answer BIGINT, parent_id BIGINT, score INT, tag STRING"

SCHEMAS = {
    "postings": _POSTING,
    "posting_lines": "line_id BIGINT, dump_file STRING, value STRING",
    "posting_feed": (
        "change_id BIGINT, changed_at TIMESTAMP, arrived_at TIMESTAMP, change_kind STRING, "
        + _POSTING
    ),
    "points": "question_id BIGINT, x BIGINT, y BIGINT",
    "point_feed": "question_id BIGINT, delivery_no INT, x BIGINT, y BIGINT",
    "languages": "lang STRING, lang_index BIGINT",
    "centroids": "set_name STRING, cluster_id BIGINT, cx BIGINT, cy BIGINT",
    "run_settings": "run_name STRING, spread INT, k INT, eta DOUBLE, max_iter INT",
}

MAX_LANGUAGES = 1_000


@dataclass(frozen=True)
class Dataset:
    """A directory of input tables with the schemas in ``SCHEMAS``."""

    spark: SparkSession
    folder: str

    def table(self, name: str) -> DataFrame:
        """Read a table as a batch DataFrame."""
        return self.spark.read.schema(SCHEMAS[name]).parquet(
            f"{self.folder}/{name}.parquet"
        )

    def stream(self, name: str, bytes_per_batch: int = 16 << 30) -> DataFrame:
        """Read an existing table as a file stream, including files that arrive later."""
        reader = self.spark.readStream.schema(self.table(name).schema)
        # A glob pattern can match a single file, whereas a plain path must be a directory.
        pattern = f"{self.folder}/{{{name}.parquet}}"
        return reader.option("maxBytesPerTrigger", bytes_per_batch).parquet(pattern)

    def languages(self) -> tuple[str, ...]:
        """Return the language names in index order."""
        rows = collect_bounded(self.table("languages"), MAX_LANGUAGES, "languages")
        lang_by_index = {row.lang_index: row.lang for row in rows}
        if set(lang_by_index) != set(range(len(rows))):
            raise DataQualityError(
                "languages must be numbered from 0 without gaps or repeats"
            )
        return tuple(lang_by_index[index] for index in range(len(rows)))

    def axis(self) -> LanguageAxis:
        """Return the language axis with the default spread used by ``points`` and ``centroids``."""
        return LanguageAxis(self.languages())

    def centre_table(self, set_name: str) -> DataFrame:
        """Read the named set of centres as a DataFrame."""
        return (
            self.table("centroids").filter(col("set_name") == set_name).drop("set_name")
        )

    def centres(self, set_name: str) -> Centres:
        """Collect the named set of centres to the driver."""
        return collect_centres(self.centre_table(set_name))
