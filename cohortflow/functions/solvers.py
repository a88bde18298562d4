"""Numerical solvers that run after Spark has aggregated the data to a summary of bounded size."""

import sys
from collections.abc import Callable

import numpy as np
from pyspark import cloudpickle

# Serialise these functions into task closures, so executors need NumPy but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MAX_ITERATIONS = 500
# Newton steps are huge where curvature is low; capping them keeps the exponentials finite.
_MAX_STEP_SIZE = 5.0

LossFunction = Callable[[np.ndarray], tuple[float, np.ndarray, np.ndarray]]


def _minimise_with_ridge(loss: LossFunction, penalty_mask: np.ndarray) -> np.ndarray:
    """Minimise an L2-regularised convex loss with the damped Newton method.

    ``loss`` returns its value, gradient and Hessian. The penalty is half the sum of squares of the
    parameters selected by ``penalty_mask``.
    """

    def objective(params: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        value, gradient, hessian = loss(params)
        return (
            value + 0.5 * penalty_mask @ params**2,
            gradient + penalty_mask * params,
            hessian + np.diag(penalty_mask),
        )

    params = np.zeros(len(penalty_mask))
    for _ in range(MAX_ITERATIONS):
        value, gradient, hessian = objective(params)
        step = np.linalg.solve(hessian, gradient)
        # Stop when the squared Newton decrement (twice the predicted decrease) is below the objective's precision.
        if gradient @ step <= 1e-16 * max(value, 1.0):
            return params - step
        step *= min(1.0, _MAX_STEP_SIZE / np.abs(step).max())
        while objective(params - step)[0] > value + 1e-12 * abs(value):
            step /= 2
        params = params - step
    raise ArithmeticError(f"the fit did not converge in {MAX_ITERATIONS} iterations")


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities without overflow."""
    return np.exp(-np.logaddexp(0, -logits))


def summed_log_loss(
    logits: np.ndarray, counts: np.ndarray, positives: np.ndarray
) -> float:
    """Return the total log loss over groups, given their observation ``counts`` and numbers of ``positives``."""
    return positives @ np.logaddexp(0, -logits) + (counts - positives) @ np.logaddexp(
        0, logits
    )


def fit_logistic(
    features: np.ndarray, counts: np.ndarray, positives: np.ndarray
) -> tuple[float, np.ndarray] | None:
    """Fit a ridge logistic regression on grouped counts and return the intercept and coefficients.

    The features are unscaled and the intercept is unpenalised. Returns None unless both classes are present.
    """
    if not 0 < positives.sum() < counts.sum():
        return None
    design = np.column_stack([np.ones(len(features)), features])

    def loss(weights: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        logits = design @ weights
        p_pos, p_neg = sigmoid(logits), sigmoid(-logits)
        # Expected minus observed positives, in a form that is numerically stable as the probability approaches 1.
        errors = (counts - positives) * p_pos - positives * p_neg
        return (
            summed_log_loss(logits, counts, positives),
            design.T @ errors,
            (design.T * counts * p_pos * p_neg) @ design,
        )

    weights = _minimise_with_ridge(loss, np.r_[0.0, np.ones(features.shape[1])])
    return weights[0], weights[1:]


def fit_cox(
    covariates: np.ndarray, at_risk: np.ndarray, events: np.ndarray
) -> np.ndarray:
    """Fit a ridge Cox model with Breslow tie handling and return its coefficients.

    ``covariates`` has one row per covariate pattern. ``at_risk`` and ``events`` count subjects
    by pattern, with one row per day on which an event occurred.
    """
    daily_events = events.sum(axis=1)
    event_covariate_sum = events.sum(axis=0) @ covariates

    def loss(weights: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        scores = covariates @ weights
        risk = at_risk * np.exp(scores - scores.max())
        probs = risk / risk.sum(axis=1, keepdims=True)
        means = probs @ covariates
        value = (
            daily_events @ (np.log(risk.sum(axis=1)) + scores.max())
            - event_covariate_sum @ weights
        )
        return (
            value,
            daily_events @ means - event_covariate_sum,
            (covariates.T * (daily_events @ probs)) @ covariates
            - (means.T * daily_events) @ means,
        )

    return _minimise_with_ridge(loss, np.ones(covariates.shape[1]))


def bootstrap_odds_ratio_interval(
    counts: np.ndarray, num_resamples: int, seed: int
) -> np.ndarray:
    """Return the 95% bootstrap confidence interval of ``a * d / (b * c)`` for a 2x2 contingency table.

    Resampling the subjects with replacement is equivalent to drawing the four counts from a multinomial.
    """
    draws = np.random.default_rng(seed).multinomial(
        counts.sum(), counts / counts.sum(), num_resamples
    )
    a, b, c, d = draws.T.astype(float)
    return np.percentile(a * d / (b * c), [2.5, 97.5])
