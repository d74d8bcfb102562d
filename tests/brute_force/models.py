"""Sequential, in-memory reference implementations of model training."""

import math

import numpy as np


def usable(rows, width, binary=False):
    """Return the valid examples sorted by ID."""

    def is_valid(row):
        values = [*(row["features"] or ()), row["y"]]
        is_well_formed = len(values) == width + 1 and all(
            value is not None and math.isfinite(value) for value in values
        )
        return is_well_formed and (not binary or row["y"] in (0, 1))

    return sorted(filter(is_valid, rows), key=lambda row: row["example_id"])


def to_arrays(rows, constant=True):
    x = np.array(
        [[*row["features"], 1.0] if constant else row["features"] for row in rows]
    )
    return x, np.array([row["y"] for row in rows])


def mean_loss(parameters, rows):
    x, y = to_arrays(rows)
    return float(np.mean((x @ parameters - y) ** 2) / 2)


def least_squares(rows):
    return np.linalg.lstsq(*to_arrays(rows), rcond=1e-10)[0]


def fit_least_squares(rows, min_examples=30):
    """Fit a least-squares model and return (n_examples, parameters..., mean_loss)."""
    if len(rows) < min_examples:
        return len(rows), *[None] * 10
    parameters = least_squares(rows)
    return len(rows), *parameters.tolist(), mean_loss(parameters, rows)


def epoch(parameters, rows, learning_rate=0.03, batch_size=10, scale_short_batch=False):
    x, y = to_arrays(rows)
    for start in range(0, len(rows), batch_size):
        inputs = x[start : start + batch_size]
        targets = y[start : start + batch_size]
        divisor = len(targets) if scale_short_batch else batch_size
        parameters = parameters - learning_rate / divisor * inputs.T @ (
            inputs @ parameters - targets
        )
    return parameters


def network_output(weights, x):
    """Run a forward pass. ``weights`` has one row per input, then one for the output layer, and may be complex."""
    hidden = 0.5 + np.tanh(x @ weights[:-1] / 2) / 2
    return 0.5 + np.tanh(hidden @ weights[-1] / 2) / 2


def network_gradient(weights, x, y):
    """Compute the gradient of the summed squared error by complex-step differentiation, without backpropagation."""
    gradient = np.zeros_like(weights)
    for index in np.ndindex(weights.shape):
        perturbed = weights.astype(complex)
        perturbed[index] += 1e-30j
        gradient[index] = np.sum((y - network_output(perturbed, x)) ** 2).imag * 1e30
    return gradient


def train_network(weights, x, y, steps):
    for _ in range(steps):
        weights = weights - 4 / len(y) * network_gradient(weights, x, y)
    return weights
