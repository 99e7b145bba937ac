"""Cluster centres, held in memory and sent to every task, or kept as a DataFrame if too large."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from threadlens.errors import DataQualityError, SizeLimitError
from threadlens.runtime import (
    collect_bounded,
    create_small_dataframe,
    materialise_to_parquet,
)

Coordinates = tuple[int, ...]

# Maps each cluster id to the coordinates of its centre.
Centres = dict[int, Coordinates]

# In-memory centres, or a materialised DataFrame of ``cluster_id``, ``cx`` and ``cy``.
AnyCentres = Centres | DataFrame

# Maximum number of centres sent to each task at once (about 6 MB).
MAX_CENTRES = 250_000


def fits_in_memory(num_centres: int) -> bool:
    """Return whether this many centres can be sent to each task at once."""
    return num_centres <= MAX_CENTRES


def squared_distance(left: Coordinates, right: Coordinates) -> int:
    """Return the exact squared Euclidean distance between two points."""
    return sum((a - b) ** 2 for a, b in zip(left, right, strict=True))


def collect_centres(df: DataFrame) -> Centres:
    """Collect ``cluster_id``, ``cx`` and ``cy`` to the driver, enforcing the size limit."""
    return collect_centre_sets(df.withColumn("set_name", lit(""))).get("", {})


def collect_or_store_centres(df: DataFrame) -> AnyCentres:
    """Collect the centres if they fit in memory; otherwise materialise them to Parquet."""
    try:
        return collect_centres(df)
    except SizeLimitError:
        return materialise_to_parquet(df.select("cluster_id", "cx", "cy"))


def collect_centre_sets(df: DataFrame) -> dict[str, Centres]:
    """Collect multiple sets as in ``collect_centres``, keyed and ordered by ``set_name``."""
    centres_df = df.select("set_name", "cluster_id", "cx", "cy")
    centre_sets: dict[str, Centres] = {}
    for name, cluster_id, cx, cy in sorted(
        collect_bounded(centres_df, MAX_CENTRES, "centres")
    ):
        if centre_sets.setdefault(name, {}).setdefault(cluster_id, (cx, cy)) != (
            cx,
            cy,
        ):
            raise DataQualityError(f"centre {cluster_id} has more than one place")
    return centre_sets


def centres_table(spark: SparkSession, centres: AnyCentres) -> DataFrame:
    """Return the centres as a DataFrame of ``cluster_id``, ``cx`` and ``cy``."""
    if isinstance(centres, DataFrame):
        return centres
    rows = [(cluster_id, *coords) for cluster_id, coords in centres.items()]
    return create_small_dataframe(
        spark, rows, "cluster_id BIGINT, cx BIGINT, cy BIGINT"
    )
