"""K-means for any number of centres, held in memory if they fit and in DataFrames otherwise."""

import logging
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from threadlens.config import StopRule
from threadlens.operators import kmeans
from threadlens.operators.assignment import assign
from threadlens.operators.centres import AnyCentres, centres_table
from threadlens.operators.updates import carry_forward, cluster_means, with_squared_move
from threadlens.runtime import materialise_to_parquet

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class FitResult:
    """Result of a k-means fit. ``trace`` holds the rows of ``kmeans.trace_table``, if requested."""

    centres: AnyCentres
    rounds: int
    shift: float
    converged: bool
    trace: DataFrame | None


def fit_any_k(
    weighted_points: DataFrame,
    initial_centres: AnyCentres,
    stop_rule: StopRule = StopRule(),
    traced: bool = False,
) -> FitResult:
    """Fit k-means to prepared points. Both forms of ``initial_centres`` give the same result."""
    if isinstance(initial_centres, DataFrame):
        return _fit_with_stored_centres(
            weighted_points, initial_centres, stop_rule, traced
        )
    step_buffer: deque[kmeans.Step] = deque(maxlen=1)

    def iter_steps() -> Iterator[kmeans.Step]:
        for step in kmeans.fit_steps(weighted_points, initial_centres, stop_rule):
            step_buffer.append(step)
            yield step

    trace = (
        kmeans.trace_table(weighted_points.sparkSession, iter_steps())
        if traced
        else None
    )
    last_step = (
        step_buffer.pop()
        if traced
        else kmeans.fit(weighted_points, initial_centres, stop_rule)
    )
    return FitResult(
        last_step.centres,
        last_step.iteration,
        last_step.shift,
        last_step.converged,
        trace,
    )


def describe_fit(
    weighted_points: DataFrame, seeds: DataFrame, fit: FitResult
) -> DataFrame:
    """Return each centre's seed question, final coordinates, cluster size and iteration count."""
    labelled = assign(weighted_points, fit.centres)
    return (
        seeds.selectExpr("cluster_id", "question_id AS seed_question_id")
        .join(centres_table(weighted_points.sparkSession, fit.centres), "cluster_id")
        .join(
            labelled.groupBy("cluster_id").agg(expr("sum(weight) AS n")),
            "cluster_id",
            "left",
        )
        .selectExpr(
            "* EXCEPT (n)", "coalesce(n, 0) AS cluster_size", f"{fit.rounds} AS rounds"
        )
    )


def _fit_with_stored_centres(
    weighted_points: DataFrame, centres: DataFrame, stop_rule: StopRule, traced: bool
) -> FitResult:
    """Fit k-means, writing each iteration's centres to shared storage and collecting only the shift."""
    iteration_dfs = []
    for iteration in count(1):
        means = cluster_means(assign(weighted_points, centres))
        updated_centres = materialise_to_parquet(
            with_squared_move(carry_forward(centres, means)).drop("n_points")
        )
        centres = updated_centres.select("cluster_id", "cx", "cy")
        shift = updated_centres.agg(F.sum("move")).first()[0]
        converged = shift < stop_rule.eta
        hit_max_iter = not converged and iteration >= stop_rule.max_iter
        status_cols = {
            "shift": lit(shift),
            "converged": lit(converged),
            "hit_cap": lit(hit_max_iter),
        }
        iteration_dfs.append(
            updated_centres.selectExpr(f"{iteration} AS iteration", "*").withColumns(
                status_cols
            )
        )
        log.info(
            "iteration %d: shift %.0f against threshold %g",
            iteration,
            shift,
            stop_rule.eta,
        )
        if hit_max_iter:
            log.warning("the fit hit the limit of %d iterations", stop_rule.max_iter)
        if converged or hit_max_iter:
            trace = reduce(DataFrame.union, iteration_dfs) if traced else None
            return FitResult(centres, iteration, shift, converged, trace)
