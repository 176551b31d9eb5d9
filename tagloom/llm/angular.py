"""Exact top-k search for integer inner products within score windows, pruned by the angular triangle inequality.

If two vectors form angles ``a`` and ``b`` with a reference direction, the angle between them is at least
``|a - b|`` and at most ``min(a + b, 2 pi - a - b)``. The tightest bounds over all references give a cosine
interval. Multiplying it by both norms and rounding outwards bounds the score, and only pairs whose bounds overlap
a window are scored. Once a window has k results, its lower bound is raised to the k-th best score.
"""

from itertools import pairwise, product
from typing import NamedTuple, Self

import numpy as np

from tagloom.functions.matrices import unit_rows

# Tolerances set well above the single-precision rounding error of angles and cosines.
_ANGLE_SLACK, _COSINE_SLACK = 1e-4, 1e-6
_ANCHORS_AT_ONCE, _ROWS_AT_ONCE = 64, 512
# For vectors with at most this norm, every partial sum of an inner product fits in 32 bits.
_MAX_SHORT_NORM = 46_000
_KMEANS_ITERATIONS = 8


def fit_reference_directions(sample: np.ndarray, num_directions: int) -> np.ndarray:
    """Return unit-length centroids of non-zero vectors, using k-means with farthest-first initialization."""
    sample = unit_rows(sample)
    directions = sample[:1]
    while len(directions) < min(num_directions, len(sample)):
        directions = np.vstack(
            [directions, sample[(sample @ directions.T).max(axis=1).argmin()]]
        )
    for _ in range(_KMEANS_ITERATIONS):
        centroids = unit_rows(
            np.eye(len(directions))[(sample @ directions.T).argmax(axis=1)].T @ sample
        )
        directions = np.where(
            centroids.any(axis=1, keepdims=True), centroids, directions
        )
    return directions


def compute_angles_and_norms(
    vectors: np.ndarray, directions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each vector's angles to the directions, and its norm. The angles of a zero vector are irrelevant."""
    vectors = vectors.astype(float)
    angles = np.arccos(np.clip(unit_rows(vectors) @ directions.T, -1, 1))
    return angles.astype(np.float32), np.linalg.norm(vectors, axis=1)


class AngularBounds(NamedTuple):
    """Minimum and maximum angles (one row per reference direction) and norms for each group of vectors."""

    least_angles: np.ndarray
    most_angles: np.ndarray
    least_norms: np.ndarray
    most_norms: np.ndarray


class Points(NamedTuple):
    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    angles: np.ndarray
    norms: np.ndarray

    def take(self, places: np.ndarray | slice) -> Self:
        return Points(*(column[places] for column in self))

    def by_direction(self) -> np.ndarray:
        """Return sort indices that put vectors with similar directions next to each other."""
        return np.lexsort([self.angles.min(axis=1), self.angles.argmin(axis=1)])

    def extent(self, group_size: int = 1) -> AngularBounds:
        """Return the angle and norm bounds of each group of ``group_size`` consecutive points."""
        starts = np.arange(0, len(self.ids), group_size)
        columns = self.angles.T.copy(), self.norms
        return AngularBounds(
            *(
                ufunc.reduceat(values, starts, -1)
                for values in columns
                for ufunc in (np.minimum, np.maximum)
            )
        )


def compute_score_bounds(
    left: AngularBounds, right: AngularBounds
) -> tuple[np.ndarray, np.ndarray]:
    """Return integer-valued lower and upper bounds on the inner products for each pair of left and right groups."""
    min_angle = _max_angle_gaps(left.least_angles, left.most_angles, right)
    # angle(u, v) = pi - angle(-u, v), so a lower bound for the negated vector gives an upper bound for the original.
    max_angle = np.pi - _max_angle_gaps(
        np.pi - left.most_angles, np.pi - left.least_angles, right
    )
    lower = np.cos(np.minimum(max_angle + _ANGLE_SLACK, np.pi)) - _COSINE_SLACK
    upper = np.cos(np.maximum(min_angle - _ANGLE_SLACK, 0)) + _COSINE_SLACK
    min_scale = np.outer(left.least_norms, right.least_norms)
    max_scale = np.outer(left.most_norms, right.most_norms)
    lower = lower * np.where(lower < 0, max_scale, min_scale)
    upper = upper * np.where(upper > 0, max_scale, min_scale)
    return np.floor(lower), np.ceil(upper)


def _max_angle_gaps(
    lows: np.ndarray, highs: np.ndarray, others: AngularBounds
) -> np.ndarray:
    """Return the largest gap between angle ranges over all references for each pair of groups, or 0 if all overlap."""
    max_gap, gap = np.zeros((2, lows.shape[1], len(others.most_norms)), np.float32)
    are_points = np.array_equal(lows, highs) and np.array_equal(
        others.least_angles, others.most_angles
    )
    for low, high, other_low, other_high in zip(
        lows[..., None], highs[..., None], *others[:2]
    ):
        np.subtract(low, other_high, out=gap)
        symmetric_gap = (
            np.abs(gap, out=gap) if are_points else np.maximum(gap, other_low - high)
        )
        np.maximum(max_gap, symmetric_gap, out=max_gap)
    return max_gap


def integer_scores(
    anchors: np.ndarray, rows: np.ndarray, anchor: np.ndarray, row: np.ndarray
) -> np.ndarray:
    """Return the inner product for each ``(anchor, row)`` index pair, batching consecutive pairs by anchor."""
    scores = np.empty(len(row), np.int64)
    for start, stop in pairwise(
        [*np.flatnonzero(np.diff(anchor, prepend=-1)).tolist(), len(row)]
    ):
        scores[start:stop] = np.einsum(
            "ij,j->i", rows.take(row[start:stop], axis=0), anchors[anchor[start]]
        )
    return scores


def top_k_in_windows(
    anchors: Points,
    lows: np.ndarray,
    highs: np.ndarray,
    rows: Points,
    limit: int,
    same_label: bool,
) -> np.ndarray:
    """Return the top ``limit`` scores in each window as an array with four rows: anchor, window, score and id.

    Ties go to the smaller id. ``lows`` and ``highs`` hold the inclusive window bounds, one row per anchor. If
    ``same_label`` is set, candidates have the anchor's label and a different id; otherwise they have a different label.
    """
    if max(anchors.norms.max(), rows.norms.max()) <= _MAX_SHORT_NORM:
        anchors, rows = (
            points._replace(vectors=points.vectors.astype(np.int32))
            for points in (anchors, rows)
        )
    rows, order = rows.take(rows.by_direction()), anchors.by_direction()
    block_bounds = rows.extent(_ROWS_AT_ONCE)
    results = []
    for batch in np.split(order, range(_ANCHORS_AT_ONCE, len(order), _ANCHORS_AT_ONCE)):
        top_k = _WindowTopK(anchors.take(batch), lows[batch], highs[batch], limit)
        lower, upper = compute_score_bounds(top_k.anchors.extent(), block_bounds)
        # Search each anchor's most promising block first, so its narrowed windows prune the remaining blocks.
        is_best_block = (
            np.arange(lower.shape[1]) == (lower + upper).argmax(axis=1)[:, None]
        )
        for pass_mask, block in product(
            (is_best_block, ~is_best_block), np.argsort(-(lower + upper).sum(axis=0))
        ):
            if len(
                active := np.flatnonzero(
                    pass_mask[:, [block]]
                    & top_k.overlap(lower[:, [block]], upper[:, [block]])
                )
            ):
                top_k.search(
                    active,
                    rows.take(
                        slice(block * _ROWS_AT_ONCE, (block + 1) * _ROWS_AT_ONCE)
                    ),
                    same_label,
                )
        results.append(np.vstack([batch[top_k.best[0]], top_k.best[1:]]))
    return np.hstack(results)


class _WindowTopK:
    """Tracks the score windows of a batch of anchors and, in ``best``, the top matches found so far."""

    def __init__(
        self, anchors: Points, lows: np.ndarray, highs: np.ndarray, limit: int
    ):
        self.anchors = anchors
        self.lows = lows
        self.highs = highs
        self.limit = limit
        self.best = np.empty((4, 0), np.int64)

    def overlap(
        self,
        lower: np.ndarray,
        upper: np.ndarray,
        active: np.ndarray | slice = slice(None),
    ) -> np.ndarray:
        """Return a mask of the score bounds (one row per ``active`` anchor) that overlap any window of that anchor."""
        windows = zip(self.lows[active].T[..., None], self.highs[active].T[..., None])
        return np.logical_or.reduce(
            [(low <= upper) & (lower <= high) & (low <= high) for low, high in windows]
        )

    def search(self, active: np.ndarray, rows: Points, same_label: bool) -> None:
        anchors = self.anchors.take(active)
        labels_match = anchors.labels[:, None] == rows.labels
        is_candidate = (
            labels_match & (anchors.ids[:, None] != rows.ids)
            if same_label
            else ~labels_match
        )
        anchor, row = np.nonzero(
            is_candidate
            & self.overlap(
                *compute_score_bounds(anchors.extent(), rows.extent()), active
            )
        )
        scores = integer_scores(anchors.vectors, rows.vectors, anchor, row)
        # Filter early: once the windows have narrowed, almost every score is below all of them.
        above_min = np.flatnonzero(scores >= self.lows[active].min(axis=1)[anchor])
        anchor = active[anchor[above_min]]
        row = row[above_min]
        scores = scores[above_min]
        pair, window = np.nonzero(
            (self.lows[anchor] <= scores[:, None])
            & (scores[:, None] <= self.highs[anchor])
        )
        if len(pair):
            self._keep_best(
                np.hstack(
                    [
                        self.best,
                        [anchor[pair], window, scores[pair], rows.ids[row[pair]]],
                    ]
                )
            )

    def _keep_best(self, matches: np.ndarray) -> None:
        keys = matches[0] * self.lows.shape[1] + matches[1]
        order = np.lexsort([matches[3], -matches[2], keys])
        ranks = np.arange(len(keys)) - np.searchsorted(keys[order], keys[order])
        self.best = matches[:, order[ranks < self.limit]]
        anchor, window, kth_score, _ = matches[:, order[ranks == self.limit - 1]]
        self.lows[anchor, window] = kth_score
