"""Cumulative-link ordinal regression (McCullagh, 1980): P(grade > k) = sigmoid(features . weights - thresholds[k])."""

from dataclasses import dataclass

import numpy as np

_MIN_THRESHOLD_GAP = 1e-3


@dataclass(frozen=True)
class SparseRows:
    """A sparse matrix in coordinate (COO) format."""

    shape: tuple[int, int]
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def times(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, self.values * vector[self.columns], self.shape[0])

    def scaled(self, column_scales: np.ndarray) -> "SparseRows":
        return SparseRows(
            self.shape,
            self.rows,
            self.columns,
            self.values * column_scales[self.columns],
        )

    def transposed_times(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self.columns, self.values * vector[self.rows], self.shape[1])


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)


def fit(
    features: SparseRows, grades: np.ndarray, penalty: float, tolerance: float = 1e-6
) -> tuple[np.ndarray, ...]:
    """Fit the weights and ascending thresholds. `grades` must contain every value from 0 to some K >= 1.

    Minimises the negative log-likelihood with L1 regularization of strength `penalty`, subject to non-negative
    weights. Uses accelerated projected gradient descent, resetting the momentum whenever the loss fails to decrease.
    """
    num_features = features.shape[1]
    num_thresholds = grades.max()
    # Parameter layout: the weights, the first threshold, then the gaps between consecutive thresholds.
    lower_bounds = np.concatenate(
        [
            np.zeros(num_features),
            [-np.inf],
            np.full(num_thresholds - 1, _MIN_THRESHOLD_GAP),
        ]
    )

    def loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        latent = features.times(params[:num_features])
        thresholds = np.concatenate(
            [[-np.inf], np.cumsum(params[num_features:]), [np.inf]]
        )
        logit_above = latent - thresholds[grades + 1]
        logit_below = thresholds[grades] - latent
        gaps = np.diff(thresholds)[grades]
        loss = (
            np.logaddexp(0, logit_above)
            + np.logaddexp(0, logit_below)
            - np.log(-np.expm1(-gaps))
        )
        p_above = sigmoid(logit_above)
        p_below = sigmoid(logit_below)
        gap_term = np.exp(-gaps) / -np.expm1(-gaps)
        threshold_gradient = (
            np.bincount(grades, p_below + gap_term)[1:]
            - np.bincount(grades, p_above + gap_term)[:-1]
        )
        gradient = np.append(
            features.transposed_times(p_above - p_below) + penalty,
            np.cumsum(threshold_gradient[::-1])[::-1],
        )
        return loss.sum() + penalty * params[:num_features].sum(), gradient

    grade_cdf = np.cumsum(np.bincount(grades))[:-1] / len(grades)
    params = np.append(
        np.zeros(num_features), np.diff(np.log(grade_cdf / (1 - grade_cdf)), prepend=0)
    )
    scale = np.append(
        np.bincount(features.columns, features.values**2, num_features) + 1,
        len(grades) * (1 - grade_cdf),
    )
    previous_loss = loss_and_gradient(params)[0]
    lookahead = params
    momentum = 0
    step_size = 4.0
    while True:
        loss, gradient = loss_and_gradient(lookahead)
        while True:
            trial = np.maximum(lookahead - step_size * gradient / scale, lower_bounds)
            step = trial - lookahead
            trial_loss = loss_and_gradient(trial)[0]
            if (
                trial_loss
                <= loss
                + gradient @ step
                + (scale * step) @ step / (2 * step_size)
                + 1e-9
            ):
                break
            step_size /= 2
        if loss - trial_loss <= tolerance * (1 + trial_loss) and abs(
            previous_loss - trial_loss
        ) <= tolerance * (1 + trial_loss):
            return trial[:num_features], np.cumsum(trial[num_features:])
        momentum = momentum + 1 if trial_loss < previous_loss else 0
        lookahead = np.maximum(
            trial + momentum / (momentum + 3) * (trial - params), lower_bounds
        )
        params, previous_loss, step_size = trial, trial_loss, step_size * 1.1
