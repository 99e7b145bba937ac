"""Cluster threads across languages by their scores and number of answers."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from threadlens.config import DEFAULT_SEED, StopRule
from threadlens.functions.scalars import signed_log
from threadlens.operators import kmeans
from threadlens.operators.assignment import assign, assign_runs
from threadlens.operators.centres import Centres
from threadlens.operators.coresets import distance_weighted_starts
from threadlens.operators.evaluation import inertia
from threadlens.operators.threads import distinct_questions, thread_sizes
from threadlens.runtime import materialise_to_parquet
from threadlens.sources.models import centres_from_json, centres_to_json
from threadlens.sources.versions import VersionedDocument

MEASURES = ("question_score", "high_score", "n_answers")
_SCALED_COLUMNS = tuple(f"scaled_{measure}" for measure in MEASURES)

# Features are quantised to integers so they can be fitted with exact integer k-means.
UNITS_PER_STDDEV = 10_000
DEFAULT_STOP = StopRule(eta=(UNITS_PER_STDDEV / 50) ** 2)
_RESTARTS = 8

# The mean and the standard deviation of each measure's inverse hyperbolic sine.
Scaling = dict[str, tuple[float, float]]


def thread_measures(postings: DataFrame) -> DataFrame:
    """Return the ``MEASURES`` for each answered question."""
    threads = distinct_questions(postings).join(thread_sizes(postings), "question_id")
    return threads.select("question_id", *MEASURES)


def _fit_scaling(threads: DataFrame) -> Scaling:
    """Compute the mean and standard deviation of each transformed measure.

    Rounding removes the effect of summation order and floating-point noise on constant columns.
    """
    moments = threads.selectExpr(
        *(
            f"array(avg({signed_log(name)}), stddev_pop({signed_log(name)})) AS {name}"
            for name in MEASURES
        )
    ).first()
    return {
        name: tuple(round(value or 0.0, 10) for value in moments[name])
        for name in MEASURES
    }


def _scale_features(threads: DataFrame, scaling: Scaling) -> DataFrame:
    features = {}
    for scaled_col, measure in zip(_SCALED_COLUMNS, MEASURES):
        mean, stddev = scaling[measure]
        factor = UNITS_PER_STDDEV / stddev if stddev else 0.0
        features[scaled_col] = expr(
            f"bigint(rint(({signed_log(measure)} - {mean!r}D) * {factor!r}D))"
        )
    return threads.withColumns(features)


@dataclass(frozen=True)
class ThreadKinds:
    """A k-means model of threads: scaling parameters and cluster centres in the scaled space."""

    scaling: Scaling
    centres: Centres

    @classmethod
    def fit(
        cls,
        threads: DataFrame,
        kinds: int,
        seed: int = DEFAULT_SEED,
        stop: StopRule = DEFAULT_STOP,
    ) -> "ThreadKinds":
        """Fit several distance-weighted initialisations together and keep the lowest-inertia run.

        A warning is logged if a run reaches the iteration limit in ``stop``.
        """
        scaling = _fit_scaling(threads)
        points = kmeans.prepare_points(
            _scale_features(threads, scaling), _SCALED_COLUMNS
        )
        initial_centres = distance_weighted_starts(
            points, kinds, _RESTARTS, _SCALED_COLUMNS, seed
        )
        if not initial_centres:
            return cls(scaling, {0: (0,) * len(_SCALED_COLUMNS)})
        fits = kmeans.fit_runs(
            points, dict(enumerate(initial_centres)), stop, _SCALED_COLUMNS
        )
        run_inertia = inertia(
            assign_runs(points, kmeans.final_centres(fits), _SCALED_COLUMNS), ["run"]
        )
        return cls(
            scaling, fits[run_inertia.orderBy("inertia", "run").first().run].centres
        )

    def label(self, threads: DataFrame) -> DataFrame:
        """Add the ``cluster_id`` of each thread's nearest centre."""
        labelled = assign(
            _scale_features(threads, self.scaling), self.centres, _SCALED_COLUMNS
        )
        return labelled.select(*threads.columns, "cluster_id")

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model as a new version under ``path``."""
        document = {"scaling": self.scaling, "centres": centres_to_json(self.centres)}
        VersionedDocument(spark, path).write(document)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ThreadKinds":
        """Load the latest version of the model from ``path``."""
        document = VersionedDocument(spark, path).read()
        scaling = {
            name: tuple(moments) for name, moments in document["scaling"].items()
        }
        return cls(scaling, centres_from_json(document["centres"]))


def cluster_threads(
    postings: DataFrame, output_dir: str, kinds: int = 8, stop: StopRule = DEFAULT_STOP
) -> DataFrame:
    """Assign each answered question to a cluster and save the model to ``<output_dir>/model``."""
    threads = materialise_to_parquet(thread_measures(postings))
    model = ThreadKinds.fit(threads, kinds, stop=stop)
    model.save(postings.sparkSession, f"{output_dir}/model")
    return model.label(threads)
