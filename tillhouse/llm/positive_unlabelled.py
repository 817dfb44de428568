"""Positive-unlabelled (PU) learning: train a binary classifier without labelled negatives."""

from __future__ import annotations

import math
from collections.abc import Callable
from typing import NamedTuple

import numpy as np

from tillhouse.llm.labels import sigmoid

# Knots of each feature's piecewise linear function, in standard deviations from the mean of the positives.
_KNOTS = np.array([-6.0, -3.0, -1.5, 0.0, 1.5, 3.0, 6.0, 12.0])
_MIN_SPREAD = 0.01
_STEPS, _STEP_SIZE, _MOMENTUM = 300, 0.5, 0.9
# Divided by sqrt(number of positives), so regularisation scales with the sampling noise in the positive risk.
_L2_PENALTY = 0.25
_PRIOR_CONFIDENCE = 0.9

WeightsFunction = Callable[[np.ndarray], np.ndarray]


class AdditiveModel(NamedTuple):
    """Additive model with one piecewise linear function per feature."""

    centre: np.ndarray
    spread: np.ndarray
    weights: np.ndarray

    @classmethod
    def undecided(cls, centre: np.ndarray, spread: np.ndarray) -> AdditiveModel:
        return cls(
            centre,
            np.maximum(spread, _MIN_SPREAD),
            np.zeros(len(centre) * (len(_KNOTS) - 1) + 1),
        )

    def terms(self, features: np.ndarray) -> np.ndarray:
        """Build the design matrix: a centred ramp function per feature and knot interval, plus an intercept."""
        z_scores = ((features - self.centre) / self.spread)[:, :, None]
        low, high = _KNOTS[:-1], _KNOTS[1:]
        ramps = (np.clip(z_scores, low, high) - np.clip(0, low, high)) / (high - low)
        return np.column_stack(
            [ramps.reshape(len(features), -1), np.ones(len(features))]
        )

    def scores(self, features: np.ndarray) -> np.ndarray:
        return sigmoid((self.terms(features) * self.weights).sum(axis=1))


def sum_losses_and_gradients(
    design_matrix: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Return the summed logistic ``[loss, *gradient]`` with all labels positive (row 0) and all negative (row 1)."""
    logits = design_matrix @ weights
    losses = np.logaddexp(0, logits)
    scores = sigmoid(logits)
    return np.column_stack(
        [
            [(losses - logits).sum(), losses.sum()],
            np.stack([scores - 1, scores]) @ design_matrix,
        ]
    )


def fit_pu_classifier(positives: np.ndarray, unlabelled: np.ndarray) -> AdditiveModel:
    """Fit a positive-versus-unlabelled logistic classifier, which ranks well enough to estimate the class prior."""
    model = AdditiveModel.undecided(positives.mean(axis=0), positives.std(axis=0))
    sample_loss_fn = _make_sample_loss_fn(model, positives, unlabelled)

    def compute_gradient(weights: np.ndarray) -> np.ndarray:
        (positive_risk, _), (_, unlabelled_risk) = sample_loss_fn(weights)
        return (positive_risk + unlabelled_risk)[1:] / 2

    return _run_gradient_descent(model, compute_gradient, len(positives))


def estimate_prior(positive_counts: np.ndarray, unlabelled_counts: np.ndarray) -> float:
    """Estimate the fraction of positives in the unlabelled data from score histograms in descending score order.

    Above a threshold that only positives reach, the unlabelled tail fraction equals the prior times the
    positive tail fraction. Uses the threshold with the lowest upper confidence bound (Garg et al., 2021).
    """
    positive_tail, unlabelled_tail = (
        np.cumsum(counts) / counts.sum()
        for counts in (positive_counts, unlabelled_counts)
    )
    confidence_term = math.log(4 / (1 - _PRIOR_CONFIDENCE)) / 2
    margin = math.sqrt(confidence_term / positive_counts.sum()) + math.sqrt(
        confidence_term / unlabelled_counts.sum()
    )
    positive_tail, unlabelled_tail = (
        positive_tail[positive_tail > 0],
        unlabelled_tail[positive_tail > 0],
    )
    best_idx = np.argmin((unlabelled_tail + margin) / positive_tail)
    return min(1.0, float(unlabelled_tail[best_idx] / positive_tail[best_idx]))


def fit_non_negative_pu(
    positives: np.ndarray,
    unlabelled: np.ndarray,
    prior: float,
    full_loss_fn: Callable[[AdditiveModel], np.ndarray],
    num_passes: int,
) -> AdditiveModel:
    """Minimise the non-negative PU risk (Kiryo et al., 2017) on the full dataset, taking gradient steps on samples.

    The negative risk is the risk of labelling all unlabelled rows negative, minus the positives' contribution.
    It only drops below zero when the model overfits, in which case the step is gradient ascent on that term.

    An initial model is fitted on the samples. Each of the ``num_passes`` passes then calls ``full_loss_fn`` for
    the mean ``sum_losses_and_gradients`` over all positives and over all rows, and refits with the loss and
    gradient corrected for sampling error (Shamir et al., 2014). This converges to the full-dataset optimum with
    one scan per pass rather than one per step.
    """
    model = AdditiveModel.undecided(positives.mean(axis=0), positives.std(axis=0))
    sample_loss_fn = _make_sample_loss_fn(model, positives, unlabelled)
    correction = np.zeros_like(sample_loss_fn(model.weights))

    def compute_gradient(weights: np.ndarray) -> np.ndarray:
        corrected_losses = sample_loss_fn(weights) + correction
        corrected_losses[..., 0] += correction[..., 1:] @ (weights - model.weights)
        (positive_risk, positive_as_negative_risk), (_, unlabelled_risk) = (
            corrected_losses
        )
        negative_risk = unlabelled_risk - prior * positive_as_negative_risk
        return (
            -negative_risk
            if negative_risk[0] < 0
            else prior * positive_risk + negative_risk
        )[1:]

    model = _run_gradient_descent(model, compute_gradient, len(positives))
    for _ in range(num_passes):
        correction = full_loss_fn(model) - sample_loss_fn(model.weights)
        model = _run_gradient_descent(model, compute_gradient, len(positives))
    return model


def _make_sample_loss_fn(model: AdditiveModel, *samples: np.ndarray) -> WeightsFunction:
    design_matrices = [model.terms(sample) for sample in samples]
    return lambda weights: np.array(
        [
            sum_losses_and_gradients(matrix, weights) / len(matrix)
            for matrix in design_matrices
        ]
    )


def _run_gradient_descent(
    model: AdditiveModel, gradient_fn: WeightsFunction, num_positives: int
) -> AdditiveModel:
    weights = model.weights
    velocity = 0.0
    l2_penalty = _L2_PENALTY / math.sqrt(num_positives)
    for step in range(_STEPS):
        velocity = _MOMENTUM * velocity + gradient_fn(weights) + l2_penalty * weights
        weights = weights - _STEP_SIZE * (1 - step / _STEPS) * velocity
    return model._replace(weights=weights)
