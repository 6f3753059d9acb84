"""Proximal Newton solver for regularised linear models.

Only the aggregations, which run in Spark, scale with the number of rows. Between passes over the data, the driver
does linear algebra on one small matrix per problem.
"""

import logging
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

logger = logging.getLogger(__name__)

MAX_ITERATIONS = 1000
# A problem has converged once the next step's expected decrease is below this fraction of its objective.
TOLERANCE = 1e-4

# FISTA stops once a round of steps changes the expected decrease by less than this fraction.
_SHRINKAGE_TOLERANCE = 1e-4
_STEPS_PER_ROUND = 25
_MAX_SHRINKAGE_STEPS = 20_000
_RIDGE = 1e-6


@dataclass(frozen=True)
class Penalty:
    """Elastic net penalty: ``alpha`` times a mix of the L1 norm and half the squared L2 norm of the weights."""

    alpha: float
    l1_ratio: float = 0.0

    def __post_init__(self) -> None:
        if self.alpha < 0 or not 0 <= self.l1_ratio <= 1:
            raise ValueError(f"{self} is not a penalty")


def minimize(
    compute_mean_terms: Callable[[np.ndarray, np.ndarray], np.ndarray],
    n_problems: int,
    width: int,
    penalty: Penalty,
    max_iterations: int = MAX_ITERATIONS,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Solve a batch of problems and return the weights, objective and iteration count of each.

    ``compute_mean_terms(problem_indices, weights)`` makes one pass over the data and returns a row per problem:
    the mean loss, its gradient and its flattened Hessian. The last of the ``width`` weights is the intercept,
    which is not penalised.
    """
    strength = penalty.alpha * (np.arange(width) < width - 1)
    l1 = strength * penalty.l1_ratio
    l2 = strength * (1 - penalty.l1_ratio)
    weights = np.zeros((n_problems, width))
    steps = np.zeros((n_problems, width))
    objectives = np.full(n_problems, np.inf)
    expected_decrease = np.zeros(n_problems)
    n_iterations = np.zeros(n_problems, dtype=int)

    active = np.arange(n_problems)
    for _ in range(max_iterations):
        trial_weights = weights[active] + steps[active]
        terms = compute_mean_terms(active, trial_weights)
        if not np.isfinite(terms).all():
            raise FloatingPointError(
                "the loss is not finite; the features hold extreme values"
            )
        trial_objectives = (
            terms[:, 0] + np.abs(trial_weights) @ l1 + trial_weights**2 @ l2 / 2
        )
        n_iterations[active] += 1

        # Backtracking: retry rejected steps at a quarter of their length. Accepted steps are overwritten below.
        steps[active] /= 4
        expected_decrease[active] /= 4
        is_accepted = trial_objectives < objectives[active]
        accepted = active[is_accepted]
        start = trial_weights[is_accepted]
        terms = terms[is_accepted]
        gradients = terms[:, 1 : width + 1] + l2 * start
        hessians = terms[:, width + 1 :].reshape(-1, width, width) + np.diag(
            l2 + _RIDGE
        )
        target = _solve_quadratic(start, gradients, hessians, l1)
        weights[accepted] = start
        objectives[accepted] = trial_objectives[is_accepted]
        steps[accepted] = target - start
        expected_decrease[accepted] = (gradients * (start - target)).sum(axis=1) + (
            np.abs(start) - np.abs(target)
        ) @ l1

        active = np.flatnonzero(expected_decrease > TOLERANCE * objectives + 1e-12)
        if not len(active):
            break
    else:
        logger.warning(
            "%d fits with %s hit the limit of %d iterations",
            len(active),
            penalty,
            max_iterations,
        )
    return weights, objectives, n_iterations


def _batch_matvec(matrices: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    return (matrices @ vectors[..., None])[..., 0]


def _solve_quadratic(
    start: np.ndarray, gradients: np.ndarray, hessians: np.ndarray, l1: np.ndarray
) -> np.ndarray:
    """Minimise each quadratic approximation around ``start`` plus the L1 penalty.

    An L1 penalty rules out a closed-form solution, so FISTA (Beck and Teboulle, 2009) is used to approximate it.
    """
    if not l1.any():
        return start - np.linalg.solve(hessians, gradients[..., None])[..., 0]
    # Scaled absolute row sums bound the curvature from above, so these step sizes never overshoot.
    scales = np.sqrt(hessians.diagonal(axis1=1, axis2=2))
    step_sizes = 1 / (scales * _batch_matvec(np.abs(hessians), 1 / scales))
    thresholds = step_sizes * l1
    point = lookahead = start
    expected_decrease = np.zeros(len(start))
    for step in range(_MAX_SHRINKAGE_STEPS):
        updated = lookahead - step_sizes * (
            gradients + _batch_matvec(hessians, lookahead - start)
        )
        soft_thresholded = updated - np.minimum(
            np.maximum(updated, -thresholds), thresholds
        )
        point, lookahead = soft_thresholded, soft_thresholded + (
            soft_thresholded - point
        ) * (step / (step + 3))
        if (step + 1) % _STEPS_PER_ROUND == 0:
            smooth_decrease = (
                (gradients + _batch_matvec(hessians, point - start) / 2)
                * (start - point)
            ).sum(axis=1)
            prev_decrease = expected_decrease
            expected_decrease = smooth_decrease + (np.abs(start) - np.abs(point)) @ l1
            if (
                np.abs(expected_decrease - prev_decrease)
                <= _SHRINKAGE_TOLERANCE * expected_decrease + 1e-10
            ).all():
                return point
    logger.warning(
        "an L1 step was cut short after %d shrinkage steps", _MAX_SHRINKAGE_STEPS
    )
    return point
