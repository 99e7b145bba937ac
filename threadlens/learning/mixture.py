"""Model each language's high scores as a mixture of three geometric distributions."""

import logging
import sys
from collections.abc import Sequence
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from threadlens.operators.points import collapse_duplicates, with_language_name
from threadlens.runtime import cut_lineage

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

log = logging.getLogger(__name__)

_NUM_COMPONENTS = 3
_MODEL_SCHEMA = (
    "lang_index BIGINT, weights ARRAY<DOUBLE>, means ARRAY<DOUBLE>, converged BOOLEAN"
)

# Log-scale buckets with a relative width of about 1/64: at most 1,376 for 32-bit scores.
_BUCKETS_PER_LOG = 64

_NUM_INITIAL_MEANS = 6
_CONVERGENCE_TOLERANCE = 1e-6
_EPSILON = 1e-12


def fit_score_mixtures(
    scores: DataFrame, languages: Sequence[str], max_steps: int = 2000
) -> DataFrame:
    """Fit three components per language to ``language_scores``, numbered by ascending mean.

    Each language is aggregated into a bounded number of score buckets and fitted in one task.
    The log-likelihood is then computed on the original scores. A fit that has not converged
    after ``max_steps`` is used as is, and a warning is logged for its language.
    """
    histogram = cut_lineage(collapse_duplicates(scores, ["lang_index", "high_score"]))
    models = cut_lineage(
        histogram.groupBy(
            "lang_index", expr(f"floor(log1p(high_score) * {_BUCKETS_PER_LOG})")
        )
        .agg(expr("sum(weight) AS n"), expr("sum(double(high_score) * weight) AS mass"))
        .selectExpr("lang_index", "mass / n AS score", "n")
        .groupBy("lang_index")
        .applyInArrow(lambda buckets: _fit_language(buckets, max_steps), _MODEL_SCHEMA)
    )
    for unconverged in models.filter("NOT converged").collect():
        log.warning(
            "%s hit the limit of %d steps", languages[unconverged.lang_index], max_steps
        )
    log_term = "ln(share) - high_score * log1p(1 / mean) - log1p(mean)"
    log_sum_exp = "array_max(terms) + ln(aggregate(terms, 0D, (s, t) -> s + exp(t - array_max(terms))))"
    components = (
        histogram.join(broadcast(models), "lang_index")
        .selectExpr(
            "*", f"zip_with(weights, means, (share, mean) -> {log_term}) AS terms"
        )
        .groupBy("lang_index", "weights", "means")
        .agg(
            expr("sum(weight) AS n_questions"),
            expr(f"sum(weight * ({log_sum_exp})) AS log_likelihood"),
        )
        .selectExpr("*", "posexplode(weights) AS (component, weight)")
        .selectExpr(
            "lang_index",
            "component",
            "weight",
            "means[component] AS mean_score",
            "n_questions",
            "log_likelihood",
        )
    )
    return with_language_name(components, languages)


def _fit_language(buckets: pa.Table, max_steps: int) -> pa.Table:
    """Run vectorised multi-start expectation-maximisation. Array axes are (start, component, bucket)."""
    buckets = buckets.sort_by("score")
    scores = buckets["score"].to_numpy()
    counts = buckets["n"].to_numpy()
    proportions = counts / counts.sum()
    initial_means = np.geomspace(0.1, scores[-1] + 1, _NUM_INITIAL_MEANS)
    means = np.array(list(combinations(initial_means, _NUM_COMPONENTS)))[:, :, None]
    weights = np.full_like(means, 1 / _NUM_COMPONENTS)
    log_lik = np.full(len(means), -np.inf)
    converged = False
    for _ in range(max_steps):
        log_probs = np.log(weights) - scores * np.log1p(1 / means) - np.log1p(means)
        max_log_prob = log_probs.max(axis=1, keepdims=True)
        responsibilities = np.exp(log_probs - max_log_prob)
        density = responsibilities.sum(axis=1, keepdims=True)
        prev_log_lik = log_lik
        log_lik = ((max_log_prob + np.log(density)) * proportions).sum(axis=(1, 2))
        converged = (log_lik - prev_log_lik).max() < _CONVERGENCE_TOLERANCE
        if converged:
            break
        responsibilities *= proportions / density
        weights = responsibilities.sum(axis=2, keepdims=True) + _EPSILON
        means = (responsibilities * scores).sum(
            axis=2, keepdims=True
        ) / weights + _EPSILON
    best_run = log_lik.argmax()
    order = means[best_run, :, 0].argsort()
    return pa.table(
        {
            "lang_index": buckets["lang_index"][:1],
            "weights": [weights[best_run, order, 0] / weights[best_run].sum()],
            "means": [means[best_run, order, 0]],
            "converged": [converged],
        }
    )
