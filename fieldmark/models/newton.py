"""Batched fitting of many logistic regressions with Newton's method.

Fitting them one by one would scan the data about a hundred times per model. Here each pass sums
the gradient and Hessian of every model at once, and about ten passes suffice. Each task aggregates
its own partition, so a group may be of any size, and only per-model partial sums are shuffled.

Input rows have ``group`` (an int), ``features``, and two arrays of target indices: ``present``, for
which the row's label is 1, and ``unknown``, for which it is unlabeled. Each group gets one model
per target.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, greatest, lit, when

from fieldmark.models.arrays import to_indicator_matrix, lists_to_matrix

MAX_MODELS = 5000
MAX_PASSES = 500

# A model has converged when a Newton step's expected decrease in mean log loss and the gradient
# of that loss, scaled by each feature's median magnitude, are within these tolerances. The first
# check alone is not enough: one outlier adds so much curvature that every step looks negligible.
TOLERANCE = 1e-5
SLOPE_TOLERANCE = 2e-4

# Beyond this multiple of its feature's median magnitude, only a value's sign affects the optimal
# weights. The solver clips values at this limit so that their squares do not overflow.
_MAX_DYNAMIC_RANGE = 1e15

# Low-order bits dropped when binning magnitudes. This keeps the relative error below 1/64 and
# bounds the number of histogram bins regardless of the row count.
_DROPPED_BITS = 46

_ROWS_PER_BATCH = 2048
_SMALL_TARGET_COUNT = 8
_METRIC_NAMES = ("rows", "present", "correct", "loss")


def shared_label_columns(label: Column, num_targets: int = 1) -> list[Column]:
    """Build the ``present`` and ``unknown`` columns from a 0/1 label shared by all targets."""
    empty = array().cast("array<int>")
    return [
        when(label == 1, lit(list(range(num_targets))))
        .otherwise(empty)
        .alias("present"),
        empty.alias("unknown"),
    ]


@dataclass(frozen=True)
class LogisticModels:
    """Weights indexed by group, target and feature slot. The last slot is the intercept."""

    groups: Sequence[int]
    weights: np.ndarray

    def measure(self, rows: DataFrame) -> DataFrame:
        """Compute each model's ``rows``, ``present`` and ``correct`` counts and total ``loss``."""

        def sum_metric(name: str) -> Column:
            value = F.sum(when(col("term") == _METRIC_NAMES.index(name), col("value")))
            return value.cast("double" if name == "loss" else "bigint").alias(name)

        sums = self._partial_sums(
            rows, np.full(len(self.groups), np.inf), derivatives=False
        )
        return sums.groupBy("group", "target").agg(*map(sum_metric, _METRIC_NAMES))

    def table(self) -> list[tuple[int, int, float, list[float]]]:
        """Return ``(group, target, intercept, weights)`` per model, in original feature units."""
        return [
            (group, target, weights[-1], weights[:-1])
            for group, group_weights in zip(self.groups, self.weights.tolist())
            for target, weights in enumerate(group_weights)
        ]

    def derivatives(
        self, rows: DataFrame, limits: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Compute each model's row count, loss, gradient and Hessian in one pass.

        Feature magnitudes are clipped to ``limits``.
        """
        *model_shape, width = self.weights.shape
        sums = (
            self._partial_sums(rows, limits, derivatives=True)
            .groupBy("group", "target", "term")
            .agg(F.sum("value").alias("value"))
            .toArrow()
        )
        group, target, term, value = (column.to_numpy() for column in sums.columns)
        upper = np.triu_indices(width)
        terms = np.zeros((*model_shape, len(_METRIC_NAMES) + width + len(upper[0])))
        terms[np.searchsorted(self.groups, group), target, term] = value
        metrics, gradient, packed = np.split(
            terms, [len(_METRIC_NAMES), len(_METRIC_NAMES) + width], axis=-1
        )
        hessian = np.zeros((*model_shape, width, width))
        hessian[..., upper[0], upper[1]] = hessian[..., upper[1], upper[0]] = packed
        row_count, loss = (
            metrics[..., _METRIC_NAMES.index(name)] for name in ("rows", "loss")
        )
        return row_count, loss, gradient, hessian

    def _partial_sums(
        self, rows: DataFrame, limits: np.ndarray, derivatives: bool
    ) -> DataFrame:
        weights_by_group = dict(zip(self.groups, self.weights))
        limits_by_group = dict(zip(self.groups, limits))
        _, num_targets, width = self.weights.shape

        def sum_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            totals = {}
            for batch in batches:
                group_ids = batch["group"].to_numpy()
                design = np.c_[
                    lists_to_matrix(batch["features"], width - 1),
                    np.ones(batch.num_rows),
                ]
                present = to_indicator_matrix(batch["present"], num_targets)
                labeled = ~to_indicator_matrix(batch["unknown"], num_targets)
                for group in np.unique(group_ids).tolist():
                    row_idx = np.flatnonzero(group_ids == group)
                    for chunk in np.array_split(
                        row_idx, len(row_idx) // _ROWS_PER_BATCH + 1
                    ):
                        clipped = design[chunk].clip(
                            -limits_by_group[group], limits_by_group[group]
                        )
                        totals[group] = totals.get(
                            group, 0
                        ) + _compute_batch_statistics(
                            weights_by_group[group],
                            clipped,
                            present[chunk],
                            labeled[chunk],
                            derivatives,
                        )
            for group, sums in totals.items():
                target, term = np.indices(sums.shape, np.int32).reshape(2, -1)
                columns = [
                    np.full(sums.size, group, np.int32),
                    target,
                    term,
                    sums.ravel(),
                ]
                yield pa.record_batch(columns, ["group", "target", "term", "value"])

        modeled_rows = rows.filter(
            col("group").isin(self.groups if num_targets else [])
        )
        return modeled_rows.select(
            "group", "features", "present", "unknown"
        ).mapInArrow(sum_partition, "group int, target int, term int, value double")


def _compute_batch_statistics(
    weights: np.ndarray,
    design: np.ndarray,
    present: np.ndarray,
    labeled: np.ndarray,
    derivatives: bool,
) -> np.ndarray:
    """Sum each target's metrics and, optionally, its gradient and Hessian (upper triangle)."""
    score = design @ weights.T
    odds_against = np.exp(-np.abs(score))
    is_correct = (score > 0) == present
    loss = np.log1p(odds_against) + np.where(is_correct, 0, np.abs(score))
    sums = [
        np.sum(metric, axis=0, where=labeled)
        for metric in (labeled, present, is_correct, loss)
    ]
    if derivatives:
        min_prob = odds_against / (1 + odds_against)
        residual = (
            np.where(is_correct, min_prob, 1 - min_prob)
            * np.where(present, -1, 1)
            * labeled
        )
        curvature = min_prob * (1 - min_prob) * labeled
        triu_rows, triu_cols = np.triu_indices(design.shape[1])
        if len(weights) <= _SMALL_TARGET_COUNT:
            hessians = np.array(
                [(design.T * c @ design)[triu_rows, triu_cols] for c in curvature.T]
            )
        else:
            hessians = curvature.T @ (design[:, triu_rows] * design[:, triu_cols])
        sums += [residual.T @ design, hessians]
    return np.column_stack(sums)


def fit_logistic_models(
    rows: DataFrame,
    groups: Sequence[int],
    widths: Sequence[int],
    intercept: bool = False,
    start: np.ndarray | float = 0.0,
) -> LogisticModels:
    """Fit unregularized models. ``widths`` gives the number of leading features each target uses.

    A feature that is constant in a group gets weight 0. ``rows`` is scanned once per pass, so it
    should be materialized. A fit that does not converge raises ``ArithmeticError``.
    """
    groups = sorted(groups)
    num_targets = len(widths)
    width = max(widths, default=0)
    if len(groups) * num_targets > MAX_MODELS:
        raise ValueError(f"At most {MAX_MODELS:,} models can be fitted together")
    is_trainable = np.full((len(groups), num_targets, width + 1), intercept)
    if is_trainable.size == 0:
        return LogisticModels(groups, np.zeros(is_trainable.shape))
    has_variance, median_abs, max_abs = _feature_scales(rows, groups, width)
    limits = np.minimum(max_abs, median_abs * _MAX_DYNAMIC_RANGE)
    is_trainable[..., :-1] = has_variance[:, None] & (
        np.arange(width) < np.array(widths)[:, None]
    )

    best_weights = np.zeros(is_trainable.shape)
    step = is_trainable * start
    best_loss = np.full(best_weights.shape[:2], np.inf)
    is_active = np.ones(best_loss.shape, bool)
    for _ in range(MAX_PASSES):
        # Skip converged groups, since small, nearly separable groups need the most passes.
        active_rows = rows.filter(
            col("group").isin(list(compress(groups, is_active.any(axis=1))))
        )
        trial = LogisticModels(groups, best_weights + step)
        row_count, loss, gradient, hessian = trial.derivatives(active_rows, limits)
        # Backtracking: if the loss rose by more than rounding error, reject the step and halve it.
        improved = is_active & (loss <= best_loss * (1 + 1e-12))
        best_weights[improved] += step[improved]
        best_loss[improved] = loss[improved]
        newton_step = _newton_steps(gradient, hessian, is_trainable)
        step = np.where(improved[..., None], newton_step, step / 2)

        expected_decrease = -(gradient * newton_step).sum(axis=-1)
        grad_norm = (np.abs(gradient) * is_trainable / median_abs[:, None]).max(axis=-1)
        converged = (expected_decrease <= TOLERANCE * row_count) & (
            grad_norm <= SLOPE_TOLERANCE * row_count
        )
        is_active &= ~(improved & (converged | (loss <= TOLERANCE * row_count)))
        if not is_active.any():
            # Rescale weights that only affect outliers, so they act the same on unclipped values.
            is_tiny = (
                np.abs(best_weights) * median_abs[:, None] < _MAX_DYNAMIC_RANGE**-0.5
            )
            rescaled = best_weights * (limits / max_abs)[:, None]
            return LogisticModels(groups, np.where(is_tiny, rescaled, best_weights))
    raise ArithmeticError(
        f"{is_active.sum()} regressions did not converge in {MAX_PASSES} passes"
    )


def _feature_scales(
    rows: DataFrame, groups: list[int], width: int
) -> tuple[np.ndarray, ...]:
    """Return, per group and feature, whether it varies and its median and max nonzero magnitude."""
    window = Window.partitionBy("group", "slot")
    nonzero_count = F.sum(when(col("size") > 0, col("count")))
    reaches_median = 2 * nonzero_count.over(
        window.orderBy("size")
    ) >= nonzero_count.over(window)
    scales = (
        _magnitude_histogram(rows.filter(col("group").isin(groups)), width)
        .withColumn("upper_size", when(reaches_median, col("size")))
        .groupBy("group", "slot")
        .agg(
            F.min("lowest") < F.max("highest"),
            F.min("upper_size"),
            greatest(-F.min("lowest"), F.max("highest")),
        )
    )
    has_variance = np.zeros((len(groups), width), bool)
    median_abs, max_abs = np.ones((2, len(groups), width + 1))
    for group, slot, is_varying, median, maximum in scales.collect():
        idx = groups.index(group), slot
        has_variance[idx], median_abs[idx], max_abs[idx] = (
            is_varying,
            median or 1,
            maximum or 1,
        )
    return has_variance, median_abs, max_abs


def _magnitude_histogram(rows: DataFrame, width: int) -> DataFrame:
    """Compute the count, min and max of the values per group, slot and magnitude bin (``size``)."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            group_ids = batch["group"].to_numpy()
            features = lists_to_matrix(batch["features"], width)
            for group in np.unique(group_ids).tolist():
                values = np.sort(features[group_ids == group].T.copy())
                magnitudes = (
                    np.abs(values).view(np.int64) & -(1 << _DROPPED_BITS)
                ).view(float)
                bin_starts = np.flatnonzero(np.diff(magnitudes, prepend=-1))
                counts = np.diff(bin_starts, append=magnitudes.size)
                yield pa.record_batch(
                    {
                        "group": np.full(len(bin_starts), group, np.int32),
                        "slot": bin_starts // values.shape[1],
                        "size": magnitudes.take(bin_starts),
                        "count": counts,
                        "lowest": values.take(bin_starts),
                        "highest": values.take(bin_starts + counts - 1),
                    }
                )

    schema = "group int, slot bigint, size double, count bigint, lowest double, highest double"
    return (
        rows.select("group", "features")
        .mapInArrow(count_partition, schema)
        .groupBy("group", "slot", "size")
        .agg(
            F.sum("count").alias("count"),
            F.min("lowest").alias("lowest"),
            F.max("highest").alias("highest"),
        )
    )


def _newton_steps(
    gradient: np.ndarray, hessian: np.ndarray, is_trainable: np.ndarray
) -> np.ndarray:
    """Compute Newton steps from the pseudo-inverse of the Hessian, scaled to a unit diagonal.

    This handles features that differ in scale or are collinear.
    """
    diagonal = np.diagonal(hessian, axis1=-2, axis2=-1)
    is_solvable = is_trainable & np.isfinite(diagonal) & (diagonal > 0)
    scale = np.where(is_solvable, diagonal, np.inf) ** -0.5
    scaled = np.nan_to_num(hessian) * scale[..., :, None] * scale[..., None, :]
    inverse = np.linalg.pinv(scaled, rcond=1e-12, hermitian=True)
    return -scale * np.einsum(
        "...ij,...j->...i", inverse, scale * np.nan_to_num(gradient)
    )
