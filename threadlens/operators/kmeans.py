"""Integer k-means: Lloyd's algorithm with means truncated toward zero.

Each iteration is one Spark job over the weighted points, regardless of the number of runs.
Only per-cluster sums are collected, and every iteration is planned from the same materialised
table, so lineage does not grow. All arithmetic is exact, so partitioning never changes a result.
"""

import logging
from collections import deque
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property, reduce
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from threadlens.config import StopRule
from threadlens.operators.assignment import partial_sums, partial_sums_in_memory
from threadlens.operators.centres import MAX_CENTRES, Centres, squared_distance
from threadlens.operators.points import AXES, collapse_duplicates
from threadlens.runtime import (
    cached,
    materialise_for_reuse,
    create_small_dataframe,
    materialise_to_parquet,
)

log = logging.getLogger(__name__)

# Up to this many partial sums are collected directly; beyond that, a shuffle merges them first.
MAX_PARTIAL_SUMS = 20_000

_TRACE_SCHEMA = (
    "iteration INT, cluster_id BIGINT, old_cx BIGINT, old_cy BIGINT, cx BIGINT, cy BIGINT,"
    " move DOUBLE, shift DOUBLE, converged BOOLEAN, hit_cap BOOLEAN"
)

# Maps each run's current centres to the updated centres of its non-empty clusters.
Update = Callable[[Mapping[int, Centres]], dict[int, Centres]]


@dataclass(frozen=True)
class Step:
    """A single k-means iteration. The last step of a fit holds its result."""

    iteration: int
    previous: Centres
    centres: Centres
    stop: StopRule

    @cached_property
    def moves(self) -> dict[int, int]:
        """The squared distance that each centre moved."""
        return {
            key: squared_distance(old, self.centres[key])
            for key, old in self.previous.items()
        }

    @cached_property
    def shift(self) -> float:
        """The sum of the squared distances that the centres moved."""
        return float(sum(self.moves.values()))

    @property
    def converged(self) -> bool:
        """Whether the shift is strictly below the convergence threshold."""
        return self.shift < self.stop.eta

    @property
    def hit_cap(self) -> bool:
        """Whether the fit reached the iteration limit without converging."""
        return not self.converged and self.iteration >= self.stop.max_iter

    @property
    def final(self) -> bool:
        """Whether the fit ends with this step."""
        return self.converged or self.hit_cap


def prepare_points(points: DataFrame, columns: Sequence[str] = AXES) -> DataFrame:
    """Collapse duplicates into weighted points and materialise them, in a fit's only full scan.

    The points are sorted so that each batch covers a small region and can prune most centres.
    """
    return materialise_for_reuse(
        collapse_duplicates(points, columns).sortWithinPartitions(*columns)
    )


class ClusterSums:
    """Aggregates prepared points by nearest centre. Reusable across sets of centres."""

    def __init__(
        self,
        weighted_points: DataFrame,
        axes: Sequence[str] = AXES,
        by: str | None = None,
    ) -> None:
        self._weighted = weighted_points
        self._axes = axes
        self._by = by
        self._tasks = weighted_points.rdd.getNumPartitions()

    def _totals(self, runs: Mapping[int, Centres]) -> dict[int, dict[int, list[int]]]:
        """Return the weight, then the weighted sum of each axis, per run and non-empty cluster."""
        num_sums = len(self._axes) + 1
        partials_df = partial_sums(self._weighted, runs, self._axes, self._by)
        if self._tasks * sum(map(len, runs.values())) > MAX_PARTIAL_SUMS:
            sum_exprs = ", ".join(f"sum(sums[{index}])" for index in range(num_sums))
            partials_df = partials_df.groupBy("run", "cluster_id").agg(
                expr(f"array({sum_exprs})")
            )
        totals: dict[int, dict[int, list[int]]] = {run: {} for run in runs}
        for run, cluster_id, sums in partials_df.collect():
            running_sums = totals[run].get(cluster_id, [0] * num_sums)
            totals[run][cluster_id] = [
                acc + int(value) for acc, value in zip(running_sums, sums)
            ]
        return totals

    def sizes(self, runs: Mapping[int, Centres]) -> dict[int, dict[int, int]]:
        """Return the number of points per run and cluster, including empty clusters."""
        return {
            run: dict.fromkeys(runs[run], 0)
            | {key: sums[0] for key, sums in clusters.items()}
            for run, clusters in self._totals(runs).items()
        }

    def means(self, runs: Mapping[int, Centres]) -> dict[int, Centres]:
        """Compute the k-means ``Update``: each non-empty cluster's mean, truncated toward zero."""
        return {
            run: {
                cluster_id: _truncated_mean(*sums)
                for cluster_id, sums in clusters.items()
            }
            for run, clusters in self._totals(runs).items()
        }


def _truncated_mean(weight: int, *sums: int) -> tuple[int, ...]:
    return tuple(
        total // weight if total >= 0 else -(-total // weight) for total in sums
    )


def iterate(
    update: Update,
    starts: Mapping[int, Centres],
    stop: StopRule | Mapping[int, StopRule],
    first_iteration: int = 1,
) -> Iterator[tuple[int, Step]]:
    """Yield every step of every run. Each run ends by its own stop rule, after at least one step.

    An empty cluster keeps its centre and may be assigned points in a later iteration.
    """
    stop_rules = dict.fromkeys(starts, stop) if isinstance(stop, StopRule) else stop
    active_runs, iteration = dict(starts), first_iteration
    while active_runs:
        updated_centres = update(active_runs)
        steps = {
            run: Step(
                iteration, centres, centres | updated_centres[run], stop_rules[run]
            )
            for run, centres in active_runs.items()
        }
        for run, step in steps.items():
            _log_step(run, step)
            yield run, step
        active_runs = {
            run: step.centres for run, step in steps.items() if not step.final
        }
        iteration += 1


def _log_step(run: int, step: Step) -> None:
    if log.isEnabledFor(logging.INFO):
        moves = ", ".join(
            f"{key}: {step.previous[key]} -> {step.centres[key]}"
            for key, move in step.moves.items()
            if move
        )
        log.info(
            "run %d, iteration %d: shift %.0f against threshold %g; moves: %s",
            run,
            step.iteration,
            step.shift,
            step.stop.eta,
            moves or "none",
        )
    if step.hit_cap:
        log.warning("run %d hit the limit of %d iterations", run, step.stop.max_iter)
    elif step.converged:
        log.info("run %d converged in iteration %d", run, step.iteration)


def fit_steps(
    weighted_points: DataFrame,
    initial_centres: Centres,
    stop: StopRule = StopRule(),
    first_iteration: int = 1,
) -> Iterator[Step]:
    """Lazily yield the steps of a single fit on the output of ``prepare_points``."""
    with cached(weighted_points):
        for _, step in iterate(
            ClusterSums(weighted_points).means,
            {0: initial_centres},
            stop,
            first_iteration,
        ):
            yield step


def fit(
    weighted_points: DataFrame,
    initial_centres: Centres,
    stop: StopRule = StopRule(),
    first_iteration: int = 1,
) -> Step:
    """Fit k-means on the output of ``prepare_points`` and return the last step."""
    return deque(
        fit_steps(weighted_points, initial_centres, stop, first_iteration), maxlen=1
    ).pop()


def fit_coreset(
    coreset: pa.Table, initial_centres: Centres, stop: StopRule = StopRule()
) -> Step:
    """Like ``fit``, but in memory on a bounded weighted coreset, avoiding a Spark job per step."""

    def compute_means(runs: Mapping[int, Centres]) -> dict[int, Centres]:
        sums = partial_sums_in_memory(coreset, runs[0])
        return {
            0: {cluster_id: _truncated_mean(*sums[cluster_id]) for cluster_id in sums}
        }

    return dict(iterate(compute_means, {0: initial_centres}, stop))[0]


def fit_runs(
    weighted_points: DataFrame,
    starts: Mapping[int, Centres],
    stop: StopRule | Mapping[int, StopRule] = StopRule(),
    axes: Sequence[str] = AXES,
    by: str | None = None,
) -> dict[int, Step]:
    """Fit several runs together. Each returns the same last step as if it were fitted alone.

    All runs share the points, unless ``by`` names a column that assigns each point to a run.
    """
    with cached(weighted_points):
        return dict(iterate(ClusterSums(weighted_points, axes, by).means, starts, stop))


def final_centres(fits: Mapping[int, Step]) -> dict[int, Centres]:
    """Return the fitted centres of each run."""
    return {run: step.centres for run, step in fits.items()}


def trace_table(spark: SparkSession, steps: Iterable[Step]) -> DataFrame:
    """Return one row per step and centre, with its old and new position and convergence status.

    Long traces are spilled to shared storage in batches while the steps are computed.
    """
    rows = (
        (step.iteration, key, *step.previous[key], *step.centres[key], float(move))
        + (step.shift, step.converged, step.hit_cap)
        for step in steps
        for key, move in step.moves.items()
    )
    batch_dfs = []
    for batch in batched(rows, MAX_CENTRES):
        batch_df = create_small_dataframe(spark, batch, _TRACE_SCHEMA).coalesce(1)
        batch_dfs.append(
            materialise_to_parquet(batch_df) if len(batch) == MAX_CENTRES else batch_df
        )
    return reduce(DataFrame.union, batch_dfs)


def fit_table(spark: SparkSession, last_step: Step) -> DataFrame:
    """Return one row per fitted centre, with the iteration count and the final shift."""
    return trace_table(spark, [last_step]).selectExpr(
        "cluster_id", "cx", "cy", "iteration AS rounds", "shift", "converged"
    )
