"""Least-squares Holt-Winters fitting for batches of series, run inside Spark tasks.

For fixed weights, the one-step-ahead errors are linear in the initial state, so the optimal state
is found by linear regression and only the three weights need a search. The design matrix depends
only on the weights and series length, so series of equal length share it and are solved together.

This module is serialized to the executors with each task, so it imports nothing from the package.
"""

from collections.abc import Iterable, Iterator
from itertools import product

import numpy as np
import pyarrow as pa

# Grid-search valid weights in steps of 0.1, then repeatedly halve the step around the best result.
_GRID = [step / 10 for step in range(11)]
_FINER_STEPS = (0.05, 0.025, 0.0125, 0.00625)
_DIRECTIONS = np.array(list(product((-1, 0, 1), repeat=3)))

# Candidate weights are evaluated in chunks whose error arrays hold about this many doubles.
_WORKING_SET = 500_000


def fit_batches(
    batches: Iterable[pa.RecordBatch], period: int
) -> Iterator[pa.RecordBatch]:
    """Fit the series in each batch, replacing the ``values`` column with the model columns."""
    for batch in batches:
        series = batch.column("values").to_numpy(zero_copy_only=False)
        lengths = np.array([len(values) for values in series])
        models = np.empty(len(series), dtype=object)
        for length in np.unique(lengths):
            length_mask = lengths == length
            models[length_mask] = fit_series(
                np.column_stack(series[length_mask]), period
            )
        if len(models):
            fitted = pa.RecordBatch.from_pylist(list(models))
            passthrough = batch.drop_columns("values")
            names = passthrough.schema.names + fitted.schema.names
            yield pa.RecordBatch.from_arrays(
                passthrough.columns + fitted.columns, names
            )


def fit_series(values: np.ndarray, period: int) -> list[dict]:
    """Fit series of equal length, given as the columns of a (months, series) array."""
    weights = _select_best_weights(
        values, np.array(list(product(_GRID, repeat=3))), period
    )
    for step in _FINER_STEPS:
        for best_weights, indices in _group_by_weights(weights):
            candidates = best_weights + step * _DIRECTIONS
            weights[indices] = _select_best_weights(
                values[:, indices], candidates, period
            )

    models = {}
    for group_weights, indices in _group_by_weights(weights):
        group_values = values[:, indices]
        initial_states, _ = _fit_initial_states(
            group_values, group_weights[None], period
        )
        (errors,), (state,) = _smooth(
            group_values, initial_states[0], group_weights[None]
        )
        for column, series_index in enumerate(indices):
            models[series_index] = {
                **dict(zip(("alpha", "beta", "gamma"), group_weights)),
                "level": state[0, column],
                "trend": state[1, column],
                "seasons": np.roll(state[2:, column], -len(values)),
                "sse": errors[:, column] @ errors[:, column],
                "fitted": group_values[:, column] - errors[:, column],
            }
    return [models[series_index] for series_index in range(values.shape[1])]


def _group_by_weights(weights: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return each distinct row of weights with the indices of the series that use it."""
    unique_weights, group_ids = np.unique(weights, axis=0, return_inverse=True)
    return [
        (row, np.flatnonzero(group_ids == index))
        for index, row in enumerate(unique_weights)
    ]


def _clip_weights(weights: np.ndarray) -> np.ndarray:
    """Clip weights to 0 <= beta <= alpha <= 1 and 0 <= gamma <= 1 - alpha, then deduplicate."""
    alpha, beta, gamma = weights.round(9).clip(0, 1).T
    clipped = np.column_stack(
        [alpha, np.minimum(beta, alpha), np.minimum(gamma, 1 - alpha)]
    )
    return clipped[np.unique(clipped.round(9), axis=0, return_index=True)[1]]


def _select_best_weights(
    values: np.ndarray, candidates: np.ndarray, period: int
) -> np.ndarray:
    """Select the lowest-SSE candidate per series, using each candidate's optimal initial state."""
    candidates = _clip_weights(candidates)
    n_months, n_series = values.shape
    chunk_size = max(1, _WORKING_SET // (n_months * (n_series + period + 1)))
    sse_chunks = [
        _fit_initial_states(values, candidates[offset : offset + chunk_size], period)[1]
        for offset in range(0, len(candidates), chunk_size)
    ]
    return candidates[np.nanargmin(np.concatenate(sse_chunks), axis=0)]


def _fit_initial_states(
    values: np.ndarray, weights: np.ndarray, period: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the least-squares initial states, shaped (weights, state, series), and their SSE.

    The initial level is fixed at 0, since adding a constant to all seasonal terms is equivalent.
    """
    n_months, n_series = values.shape
    basis_states = np.eye(period + 2)[:, 1:]
    errors, _ = _smooth(
        np.hstack([values, np.zeros((n_months, period + 1))]),
        np.hstack([np.zeros((period + 2, n_series)), basis_states]),
        weights,
    )
    zero_state_errors = errors[:, :, :n_series]
    design_matrix = errors[:, :, n_series:]
    q, r = np.linalg.qr(design_matrix)
    coeffs = -np.linalg.solve(r, q.transpose(0, 2, 1) @ zero_state_errors)
    return basis_states @ coeffs, np.square(
        zero_state_errors + design_matrix @ coeffs
    ).sum(axis=1)


def _smooth(
    values: np.ndarray, start: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Smooth every series with every row of weights. A state holds level, trend and seasonal terms.

    Returns errors shaped (weights, months, series) and final states shaped
    (weights, state, series).
    """
    alpha, beta, gamma = weights.T[:, :, None]
    state = np.repeat(start[:, None, :], len(weights), axis=1)
    level = state[0]
    trend = state[1]
    seasons = state[2:]
    errors = np.empty((len(values), *level.shape))
    for month, actual in enumerate(values):
        season = seasons[month % len(seasons)]
        level += trend
        error = errors[month] = actual - level - season
        level += alpha * error
        trend += alpha * beta * error
        season += gamma * error
    return errors.transpose(1, 0, 2), state.transpose(1, 0, 2)
