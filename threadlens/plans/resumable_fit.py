"""A checkpointed k-means fit that can be interrupted at any time and resumed by a later run."""

from collections.abc import Iterator
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession

from threadlens.config import StopRule
from threadlens.operators import kmeans
from threadlens.operators.centres import Centres, centres_table
from threadlens.operators.points import collapse_duplicates
from threadlens.sources.models import centres_from_json, centres_to_json
from threadlens.sources.versions import VersionedDocument, VersionedTable


class ResumableFit:
    """A fit that stores its weighted points, settings and checkpoints in one folder.

    Resuming requires only that folder and does not rescan the full input.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._weighted = VersionedTable(spark, f"{path}/weighted_points")
        self._progress = VersionedDocument(spark, f"{path}/progress")
        self._centres = VersionedTable(spark, f"{path}/centres")

    def begin(
        self,
        points: DataFrame,
        initial_centres: Centres,
        stop_rule: StopRule = StopRule(),
    ) -> None:
        """Write the weighted points and initial checkpoint, unless a checkpoint already exists."""
        if not self._progress.folders():
            self._weighted.write(collapse_duplicates(points))
            self._save(0, initial_centres, stop_rule, ended=False)

    def steps(self) -> Iterator[kmeans.Step]:
        """Resume from the latest committed checkpoint, saving each step before yielding it."""
        checkpoint = self._progress.read()
        if checkpoint["ended"]:
            return
        centres = centres_from_json(checkpoint["centres"])
        stop_rule = StopRule(**checkpoint["stop"])
        for step in kmeans.fit_steps(
            self._weighted.read(), centres, stop_rule, checkpoint["iteration"] + 1
        ):
            self._save(step.iteration, step.centres, stop_rule, step.final)
            yield step

    def finish(self) -> DataFrame:
        """Run the remaining iterations, if any, then publish and return the final centres."""
        resumed_iterations = sum(1 for _ in self.steps())
        checkpoint = self._progress.read()
        final_centres = centres_table(
            self._spark, centres_from_json(checkpoint["centres"])
        ).selectExpr(
            "*",
            f"{checkpoint['iteration']} AS rounds",
            f"{resumed_iterations} AS rounds_after_restart",
        )
        return self._centres.write(final_centres.coalesce(1))

    def _save(
        self, iteration: int, centres: Centres, stop_rule: StopRule, ended: bool
    ) -> None:
        checkpoint = {
            "iteration": iteration,
            "centres": centres_to_json(centres),
            "stop": asdict(stop_rule),
            "ended": ended,
        }
        self._progress.write(checkpoint, iteration)
