"""Track every clustering run with its metadata, and release only the models that converged."""

import json

from pyspark.sql import DataFrame, SparkSession

from threadlens.config import Settings
from threadlens.operators.centres import AnyCentres
from threadlens.plans.clustering import cluster_points, fit_record
from threadlens.runtime import create_small_dataframe
from threadlens.sources.files import FileStore
from threadlens.sources.models import ClusterModel
from threadlens.sources.versions import Versions

_HISTORY_COLUMN_TYPES = {
    "run_no": "INT",
    "max_iter": "INT",
    "n_points": "BIGINT",
    "rounds": "INT",
    "outcome": "STRING",
    "shift": "DOUBLE",
    "inertia": "DOUBLE",
    "released_run_no": "INT",
}


class ModelRegistry:
    """Versioned runs under one path, each a complete output folder of the clustering job.

    Each run records which run is released when it finishes. A run and its release are therefore
    committed atomically, and an interrupted run has no effect.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._runs = Versions(spark, path)
        self._files = FileStore(spark, path)

    def run(
        self,
        points: DataFrame,
        settings: Settings,
        initial_centres: AnyCentres | None = None,
    ) -> str:
        """Cluster stored points as a new run, release it if it converges, and return its folder."""
        run_no = max(self._runs.next_number(), 1)
        released_run_no = self.released_run()
        with self._runs.publishing(run_no) as run_dir:
            cluster_points(points, run_dir, settings, initial_centres)
            if fit_record(self._spark, run_dir)["outcome"] == "converged":
                released_run_no = run_no
            self._files.create_text(
                f"{run_dir}/released.json", json.dumps(released_run_no)
            )
        return run_dir

    def released_run(self) -> int | None:
        """Return the number of the latest converged run, or ``None`` if there is none."""
        return (
            self._released_by(self._runs.latest()) if self._runs.next_number() else None
        )

    def current_model(self) -> ClusterModel:
        """Load the released model. Raises ``FileNotFoundError`` if no run has converged yet."""
        released_run_no = self.released_run()
        if released_run_no is None:
            raise FileNotFoundError(f"no model is released in {self._runs.path}")
        return ClusterModel.load(
            self._spark, f"{self._runs.folders()[released_run_no]}/model"
        )

    def history(self) -> DataFrame:
        """Return one row per run, reading only the stored metadata."""
        records = (
            fit_record(self._spark, run_dir)
            | {"run_no": run_no, "released_run_no": self._released_by(run_dir)}
            for run_no, run_dir in self._runs.folders().items()
        )
        rows = ([record[name] for name in _HISTORY_COLUMN_TYPES] for record in records)
        return create_small_dataframe(
            self._spark, rows, ", ".join(map(" ".join, _HISTORY_COLUMN_TYPES.items()))
        )

    def _released_by(self, run_dir: str) -> int | None:
        return json.loads(self._files.read_text(f"{run_dir}/released.json"))
