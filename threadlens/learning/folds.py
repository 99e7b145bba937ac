"""Cross-validated linear models, with folds grouped by thread for out-of-fold predictions."""

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import asdict, dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.util import inheritable_thread_target

from threadlens.config import DEFAULT_SEED
from threadlens.runtime import cut_lineage
from threadlens.sources.versions import VersionedDocument

NUM_FOLDS = 5
FOLD_EXPR = (
    f"int(pmod(xxhash64({DEFAULT_SEED}L, 'fold', question_id), {NUM_FOLDS})) AS fold"
)

_RIDGE_PENALTY = 1e-3
_MIN_PROBABILITY = 1e-12

# Round coefficients to remove floating-point noise that depends on summation order.
_ROUNDING_DIGITS = 8


@dataclass(frozen=True)
class FoldModels:
    """One linear model per held-out fold: an intercept, then a coefficient per SQL feature."""

    family: str
    features: Sequence[str]
    coefficients: list[list[float]]

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the models as a new version under ``path``."""
        VersionedDocument(spark, path).write(asdict(self))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "FoldModels":
        """Load the latest version of the models from ``path``."""
        return cls(**VersionedDocument(spark, path).read())

    def prediction(self) -> Column:
        """Return each row's out-of-fold prediction. Probabilities are clipped to exclude 0 and 1."""
        terms = zip(["1", *self.features], zip(*self.coefficients))
        linear_expr = " + ".join(
            f"array({', '.join(f'{value!r}D' for value in fold_coefficients)})[fold] * ({feature})"
            for feature, fold_coefficients in terms
        )
        if self.family == "gaussian":
            return expr(linear_expr)
        epsilon = f"{_MIN_PROBABILITY}D"
        return expr(
            f"least(greatest(1 / (1 + exp(-({linear_expr}))), {epsilon}), 1 - {epsilon})"
        )


def fit_folds(
    examples: DataFrame,
    input_cols: Sequence[str],
    features: Sequence[str],
    label: str,
    family: str,
) -> FoldModels:
    """Fit one 'gaussian' or 'binomial' model per held-out fold.

    ``features`` are SQL expressions over a few discrete ``input_cols``. Examples with identical
    inputs are aggregated into one weighted row with their mean label. This produces the same
    models, and only the aggregation scans all examples.
    """
    vector = array_to_vector(
        expr(f"array({', '.join(f'double({f})' for f in features)})")
    )
    aggregated = cut_lineage(
        examples.groupBy("fold", *input_cols)
        .agg(expr("double(count(*)) AS weight"), expr(f"avg(double({label})) AS label"))
        .select("fold", "weight", "label", vector.alias("features"))
    )
    non_empty_folds = {
        row.fold for row in aggregated.select("fold").distinct().collect()
    }

    def fit_excluding_fold(fold: int) -> list[float]:
        if not non_empty_folds - {fold}:
            return [0.0] * (len(features) + 1)
        estimator = GeneralizedLinearRegression(
            family=family, weightCol="weight", regParam=_RIDGE_PENALTY
        )
        model = estimator.fit(aggregated.filter(f"fold != {fold}"))
        return [
            round(float(value), _ROUNDING_DIGITS)
            for value in (model.intercept, *model.coefficients)
        ]

    with ThreadPoolExecutor(NUM_FOLDS) as pool:
        with_job_context = inheritable_thread_target(examples.sparkSession)
        futures = [
            pool.submit(with_job_context(fit_excluding_fold), fold)
            for fold in range(NUM_FOLDS)
        ]
    return FoldModels(family, features, [future.result() for future in futures])
