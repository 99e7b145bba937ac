"""Exact nearest-centre search over a task's Arrow batches.

A column expression compares each point with every centre, which is fine for a few dozen centres.
This search prunes most centres and needs no new code generation when they change, so it is used for
large centre sets and iterative fitting.
"""

import sys
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value with task closures, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Each metric is the exponent applied to the coordinate differences before summing them.
MANHATTAN = 1
SQUARED_EUCLIDEAN = 2

_BLOCK_PAIRS = 1 << 16
_LARGEST_EXACT_DOUBLE = 2.0**53


class CentreSet(NamedTuple):
    """Centres in ascending id order. ``places`` holds their coordinates, one row per axis."""

    run: int
    ids: np.ndarray
    places: np.ndarray


class SearchSpec(NamedTuple):
    """Search parameters for a task. ``by`` optionally names the column holding each row's run."""

    models: Sequence[CentreSet]
    axes: Sequence[str]
    by: str | None
    metric: int


def nearest(points: np.ndarray, centres: np.ndarray, metric: int) -> np.ndarray:
    """Return the index of each point's nearest centre, breaking ties by lowest index.

    Both arrays have one row per axis. Points are recursively split into bounding boxes, and centres
    that cannot be nearest to any point in a box are pruned. Each point is therefore compared with
    only a few candidates, even with thousands of centres.
    """
    nearest_idx = np.empty(points.shape[1], dtype=np.int64)
    stack = [(np.arange(points.shape[1]), np.arange(centres.shape[1]))]
    while stack:
        point_idx, candidates = stack.pop()
        box_points = points.take(point_idx, axis=1)
        low = box_points.min(axis=1, keepdims=True)
        high = box_points.max(axis=1, keepdims=True)
        candidates = candidates[
            _candidate_centre_mask(centres.take(candidates, axis=1), low, high, metric)
        ]
        split_axis = int((high - low).argmax())
        if low[split_axis] == high[split_axis]:
            box_points = box_points[:, :1]
        if (
            box_points.shape[1] == 1
            or box_points.shape[1] * len(candidates) <= _BLOCK_PAIRS
        ):
            nearest_idx[point_idx] = candidates[
                _brute_force_nearest(
                    box_points, centres.take(candidates, axis=1), metric
                )
            ]
        else:
            lower_mask = (
                box_points[split_axis] <= (low[split_axis] + high[split_axis]) // 2
            )
            stack += [
                (point_idx[lower_mask], candidates),
                (point_idx[~lower_mask], candidates),
            ]
    return nearest_idx


def _candidate_centre_mask(
    centres: np.ndarray, low: np.ndarray, high: np.ndarray, metric: int
) -> np.ndarray:
    """Flag centres whose minimum distance to a box is at most every centre's maximum distance."""
    below = (low - centres).astype(float)
    above = (centres - high).astype(float)
    min_dist = (np.maximum(np.maximum(below, above), 0) ** metric).sum(axis=0)
    max_dist = (np.maximum(-below, -above) ** metric).sum(axis=0)
    return min_dist <= max_dist.min() * (1 + 1e-12)


def _brute_force_nearest(
    points: np.ndarray, centres: np.ndarray, metric: int
) -> np.ndarray:
    """Find nearest centres using doubles, falling back to integers where doubles lose precision."""

    def compute_distances(subset: np.ndarray, dtype: type) -> np.ndarray:
        axes = zip(subset.astype(dtype), centres.astype(dtype))
        return sum(
            abs(point_coords[:, None] - centre_coords) ** metric
            for point_coords, centre_coords in axes
        )

    approx_dist = compute_distances(points, float)
    nearest_idx = approx_dist.argmin(axis=1)
    needs_exact = (
        approx_dist[np.arange(len(nearest_idx)), nearest_idx] >= _LARGEST_EXACT_DOUBLE
    )
    if needs_exact.any():
        nearest_idx[needs_exact] = compute_distances(
            points[:, needs_exact], object
        ).argmin(axis=1)
    return nearest_idx


def route_batches(
    sample: np.ndarray, boxes: np.ndarray, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Replicate each point to every tile no farther away than its nearest centre in ``sample``.

    The rows of ``boxes`` hold each tile's id, minimum x and y, and maximum x and y.
    """
    tile_ids = boxes[0].astype(np.int32)
    low = boxes[1:3, None]
    high = boxes[3:, None]
    chunk_size = max(1, _BLOCK_PAIRS // len(tile_ids))
    for batch in batches:
        points = np.array(batch.columns, dtype=np.int64)
        nearest_sampled = sample.take(
            nearest(points, sample, SQUARED_EUCLIDEAN), axis=1
        )
        upper_bounds = ((points - nearest_sampled).astype(float) ** 2).sum(axis=0) * (
            1 + 1e-12
        )
        for start in range(0, batch.num_rows, chunk_size):
            chunk = points[:, start : start + chunk_size, None]
            deltas = np.maximum(np.maximum(low - chunk, chunk - high), 0).astype(float)
            row_idx, tile_idx = np.nonzero(
                (deltas**2).sum(axis=0)
                <= upper_bounds[start : start + chunk_size, None]
            )
            yield pa.record_batch(
                [*chunk[:, row_idx, 0], tile_ids[tile_idx]], ["x", "y", "tile"]
            )


def search_tile(places: pa.Table, tile: pa.Table) -> pa.Table:
    """Return each point with the id and coordinates of its nearest centre in the tile."""
    tile = tile.select(["cluster_id", "cx", "cy"]).sort_by("cluster_id")
    points = np.array([places["x"], places["y"]])
    centres = np.array([tile["cx"], tile["cy"]])
    nearest_centres = tile.take(nearest(points, centres, SQUARED_EUCLIDEAN))
    return nearest_centres.add_column(0, "y", places["y"]).add_column(
        0, "x", places["x"]
    )


def _matches(
    search: SearchSpec, batches: Iterable[pa.RecordBatch]
) -> Iterator[tuple[CentreSet, pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Yield each model with its rows, their coordinates and nearest-centre indices, per batch."""
    for batch in batches:
        for model in search.models:
            rows = (
                batch.filter(batch[search.by].to_numpy() == model.run)
                if search.by
                else batch
            )
            if rows.num_rows:
                points = np.array(
                    [rows[axis].to_numpy() for axis in search.axes], dtype=np.int64
                )
                yield model, rows, points, nearest(points, model.places, search.metric)


def label_batches(
    search: SearchSpec, added: Sequence[str], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Append the columns listed in ``added``: any of ``run``, ``cluster_id`` and ``distance``."""
    for model, rows, points, nearest_idx in _matches(search, batches):
        deltas = abs(points - model.places.take(nearest_idx, axis=1)).astype(float)
        label_columns = {
            "run": np.full(len(nearest_idx), model.run, np.int32),
            "cluster_id": model.ids[nearest_idx],
            "distance": (deltas**search.metric).sum(axis=0),
        }
        for name in added:
            rows = rows.append_column(name, pa.array(label_columns[name]))
        yield rows


def tally_batches(
    search: SearchSpec, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Aggregate a task's points to one row per cluster: total weight, then weighted axis sums."""
    num_sums = len(search.axes) + 1
    totals = {
        model.run: np.zeros((len(model.ids), num_sums), object)
        for model in search.models
    }
    for model, rows, points, nearest_idx in _matches(search, batches):
        weights = rows["weight"].to_numpy().astype(np.int64)
        if weights.sum(dtype=float) * abs(points).max() >= 2.0**62:
            weights = weights.astype(object)
        for col_idx, values in enumerate(
            [weights, *(weights * axis for axis in points)]
        ):
            sums = np.zeros(len(model.ids), weights.dtype)
            np.add.at(sums, nearest_idx, values)
            totals[model.run][:, col_idx] += sums.astype(object)
    for model in search.models:
        non_empty = totals[model.run][:, 0] > 0
        yield pa.record_batch(
            {
                "run": np.full(non_empty.sum(), model.run, np.int32),
                "cluster_id": model.ids[non_empty],
                "sums": pa.array(
                    totals[model.run][non_empty].tolist(),
                    pa.list_(pa.decimal128(38, 0)),
                ),
            }
        )


def silhouette_batches(
    ids: np.ndarray, shapes: np.ndarray, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compute the silhouette score of each labelled point.

    The rows of ``shapes`` hold each cluster's size, mean x, mean y and variance.
    """
    sizes, mean_x, mean_y, variances = shapes
    chunk_size = _BLOCK_PAIRS // max(len(ids), 1) + 1
    for batch in batches:
        for start in range(0, batch.num_rows, chunk_size):
            rows = batch.slice(start, chunk_size)
            x, y, labels = (
                rows[name].to_numpy()[:, None] for name in ("x", "y", "cluster_id")
            )
            mean_dist = (x - mean_x) ** 2 + (y - mean_y) ** 2 + variances
            is_assigned = labels == ids
            cluster_size = sizes[is_assigned.argmax(axis=1)]
            intra_dist = (
                mean_dist[is_assigned] * cluster_size / np.maximum(cluster_size - 1, 1)
            )
            inter_dist = np.where(is_assigned, np.inf, mean_dist).min(axis=1)
            is_defined = (cluster_size > 1) & np.isfinite(inter_dist)
            scores = np.divide(
                inter_dist - intra_dist,
                np.maximum(intra_dist, inter_dist),
                out=0 * intra_dist,
                where=is_defined,
            )
            yield rows.select(["cluster_id", "weight"]).append_column(
                "silhouette", pa.array(scores)
            )
