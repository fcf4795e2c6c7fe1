"""Damped Newton optimiser that updates one model's parameters between passes over the data."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

_MAX_STEP_SIZE = 2.0
_MIN_STEP_SIZE = 1e-9
_GAIN_TOLERANCE = 1e-10
_NOISE_TOLERANCE = 1e-14
_MIN_CURVATURE = 1e-7
_LOG_RANGE = 60.0


class ObjectivePoint(NamedTuple):
    """The objective at a parameter vector, with derivatives with respect to the log-parameters."""

    objective: float
    parameters: np.ndarray
    gradient: np.ndarray
    hessian: np.ndarray


class NewtonSearch:
    """Minimises ``-mean(log-likelihood) + sum(penalties * parameters**2)`` by damped Newton steps.

    Steps are taken in log space to keep the parameters positive. The Hessian is cheap compared
    with a pass over the data, and lets a fit converge in about six passes.
    ``proposals`` holds the parameters to evaluate next, and is empty once the search has ended.
    If ``free`` is set, only the first ``free`` parameters are optimised and the rest stay fixed.
    """

    def __init__(
        self,
        start: Sequence[float],
        penalties: Sequence[float],
        free: int | None = None,
    ):
        self.proposals = [np.array(start, dtype=float)]
        self.best: ObjectivePoint | None = None
        self.passes = 0
        self.converged = False
        self._penalties = np.array(penalties)
        self._free = slice(free)
        self._reach = _MAX_STEP_SIZE
        self._expected_gain = np.inf

    def advance(self, sums: Sequence[Sequence[float]]) -> None:
        """Update the search with each proposal's likelihood sums and generate the next proposals."""
        self.passes += 1
        with np.errstate(all="ignore"):
            points = [
                self._point(*pair) for pair in zip(self.proposals, sums, strict=True)
            ]
        previous_objective = self.best.objective if self.best else np.inf
        improved = [
            p
            for p in points
            if -np.inf < p.objective < previous_objective
            and np.isfinite(p.hessian).all()
        ]
        gain = 0.0
        if improved:
            self.best = min(improved, key=lambda point: point.objective)
            gain = previous_objective - self.best.objective
            self._reach = min(2 * self._reach, _MAX_STEP_SIZE)
        elif self.best:
            rejected_step_size = np.linalg.norm(
                np.log(self.proposals[0] / self.best.parameters)
            )
            self._reach = min(self._reach, rejected_step_size) / 4
        self.proposals = self._next_proposals(gain) if self._can_go_on() else []

    def _can_go_on(self) -> bool:
        if self.best is None or self._reach < _MIN_STEP_SIZE:
            return False
        return np.abs(np.log(self.best.parameters)).max() < _LOG_RANGE

    def _next_proposals(self, gain: float) -> list[np.ndarray]:
        eigenvalues, eigenvectors = np.linalg.eigh(
            self.best.hessian[self._free, self._free]
        )
        slopes = eigenvectors.T @ self.best.gradient[self._free]
        eigen_steps = -slopes / np.maximum(np.abs(eigenvalues), 1e-14)
        # Another pass couldn't detect a gain smaller than the objective's rounding error.
        tolerance = max(_GAIN_TOLERANCE, _NOISE_TOLERANCE * abs(self.best.objective))
        if -slopes @ eigen_steps < tolerance and eigenvalues[0] > -_MIN_CURVATURE:
            self.converged = True
            return []
        # Skip directions with negligible gain, where a parameter would only drift towards 0.
        eigen_steps[
            (-slopes * eigen_steps < _GAIN_TOLERANCE / 100)
            & (eigenvalues > -_MIN_CURVATURE)
        ] = 0
        eigen_steps = np.clip(eigen_steps, -self._reach, self._reach)
        # A larger gain than expected indicates a long, flattening slope, so also try a longer step.
        step_scales = (1, 3) if gain > 1.2 * self._expected_gain else (1,)
        self._expected_gain = -slopes @ eigen_steps - eigenvalues @ eigen_steps**2 / 2
        step = np.zeros_like(self.best.parameters)
        step[self._free] = eigenvectors @ eigen_steps
        return [self.best.parameters * np.exp(step * scale) for scale in step_scales]

    def _point(self, parameters: np.ndarray, sums: Sequence[float]) -> ObjectivePoint:
        size = len(parameters)
        mean = np.array(sums[1 : 2 + size + size**2]) / sums[0]
        gradient = parameters * (2 * self._penalties * parameters - mean[1 : 1 + size])
        hessian = np.diag(2 * self._penalties) - mean[1 + size :].reshape(size, size)
        return ObjectivePoint(
            objective=self._penalties @ parameters**2 - mean[0],
            parameters=parameters,
            gradient=gradient,
            hessian=np.outer(parameters, parameters) * hessian + np.diag(gradient),
        )
