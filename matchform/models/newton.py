"""Newton solver for a single model, driven by aggregates over the training rows.

`NewtonSolver.measure` computes partial aggregates for a batch of rows, and `NewtonSolver.update` consumes their
sum across batches. `matchform.models.batch` handles data placement and aggregation.
"""

from dataclasses import dataclass
from datetime import date

import numpy as np
import pyarrow as pa

from matchform.models.linear import LinearModel, Scaling
from matchform.schema import FEATURES, OUTCOMES, SPLIT_DATE

# Target columns for each model kind: result indicators or goal counts.
TARGETS = {"winner": OUTCOMES, "goals": ("away", "home")}
# Newton's method converges quadratically, so the error remaining after a step this small is negligible.
_STEP_TOLERANCE = 1e-5
_MAX_PASSES = 200


@dataclass(frozen=True)
class ModelSpec:
    """A model to fit on rows dated earlier than `before`. `penalty` is 1/C for a winner model and alpha for goals."""

    kind: str
    features: tuple[str, ...] = FEATURES
    penalty: float = 1.0
    before: date = SPLIT_DATE


class NewtonSolver:
    """Damped Newton solver for the objectives of `fit_winner` and `fit_goals`.

    The first pass computes the feature scaling. Targets that never occur are dropped; if none occurs, the solver
    finishes without a model.
    """

    def __init__(self, spec: ModelSpec) -> None:
        self.recipe = spec
        self.done = False
        self.model: LinearModel | None = None
        self._passes = 0

    def measure(self, batch: pa.RecordBatch | pa.Table) -> np.ndarray:
        """Compute this batch's partial aggregates for the next `update`."""
        train_mask = (
            batch["day"].to_numpy() < (self.recipe.before - date(1970, 1, 1)).days
        )
        features, targets = (
            np.array([batch[name].to_numpy()[train_mask] for name in columns], float)
            for columns in (self.recipe.features, TARGETS[self.recipe.kind])
        )
        if self._passes == 0:
            return np.concatenate(
                [
                    [train_mask.sum()],
                    features.sum(1),
                    np.square(features).sum(1),
                    targets.sum(1),
                ]
            )
        scaled = (features - self._means[:, None]) / self._deviations[:, None]
        return self._derivatives(
            np.vstack([scaled, np.ones(scaled.shape[1])]), targets[self._seen]
        )

    def update(self, aggregates: np.ndarray) -> None:
        """Advance the solver by one pass, given the sum of `measure` over all batches."""
        if self._passes == _MAX_PASSES:
            raise ArithmeticError(f"No convergence for {self.recipe}")
        if self._passes == 0:
            self._start(aggregates)
        else:
            self._step(aggregates)
        self._passes += 1

    def _derivatives(self, design: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Compute the unpenalised loss, gradient and Hessian. Samples are columns; unlabelled ones have zero weight."""
        margins = self._weights @ design
        n_outputs, n_terms = self._weights.shape
        if self.recipe.kind == "winner":
            margins -= margins.max(0)
            exp_margins = np.exp(margins)
            is_labelled = targets.sum(0)
            predictions = exp_margins * (is_labelled / exp_margins.sum(0))
            loss = is_labelled @ np.log(exp_margins.sum(0))
        else:
            predictions = np.exp(margins)
            loss = predictions.sum()
        weighted = predictions[:, None, :] * design
        hessian = np.einsum(
            "kl,kij->kilj", np.eye(n_outputs), weighted @ design.T
        ).reshape(n_outputs * n_terms, -1)
        if self.recipe.kind == "winner":
            stacked = np.vstack(weighted)
            hessian -= stacked @ stacked.T
        gradient = (predictions - targets) @ design.T
        return np.concatenate(
            [[loss - np.vdot(targets, margins)], gradient.ravel(), hessian.ravel()]
        )

    def _start(self, aggregates: np.ndarray) -> None:
        n_features = len(self.recipe.features)
        (n_rows,), sums, sum_squares, target_sums = np.split(
            aggregates, [1, 1 + n_features, 1 + 2 * n_features]
        )
        self._seen = target_sums > 0
        if not self._seen.any():
            self.done = True
            return
        variances = (n_rows * sum_squares - sums * sums) / n_rows**2
        self._means, self._deviations = sums / n_rows, np.sqrt(
            np.where(variances > 0, variances, 1.0)
        )
        self._weights = np.zeros((self._seen.sum(), n_features + 1))
        self._weights[:, -1] = np.log(target_sums[self._seen] / n_rows)
        self._ridge = np.zeros_like(self._weights)
        self._ridge[:, :-1] = self.recipe.penalty * (
            n_rows if self.recipe.kind == "goals" else 1
        )
        self._best, self._best_loss = self._weights, np.inf

    def _step(self, aggregates: np.ndarray) -> None:
        weights = self._weights.ravel()
        ridge = self._ridge.ravel()
        (loss,), gradient, hessian = np.split(aggregates, [1, 1 + weights.size])
        loss += ridge @ np.square(weights) / 2
        if not loss <= self._best_loss + 1e-12 * abs(self._best_loss):
            self._weights = (self._weights + self._best) / 2
            return
        self._best, self._best_loss = self._weights, loss

        hessian = hessian.reshape(weights.size, -1) + np.diag(ridge)
        # Softmax intercepts are only identifiable up to a constant, so hold the last one fixed.
        free_idx = slice(-1 if self.recipe.kind == "winner" else None)
        step = np.zeros_like(weights)
        step[free_idx] = np.linalg.solve(
            hessian[free_idx, free_idx], (gradient + ridge * weights)[free_idx]
        )
        self._weights = (weights - step).reshape(self._weights.shape)
        if np.abs(step).max() < _STEP_TOLERANCE:
            self._finish()

    def _finish(self) -> None:
        if self.recipe.kind == "winner":
            self._weights[:, -1] -= self._weights[:, -1].mean()
        outputs = (
            name for name, seen in zip(TARGETS[self.recipe.kind], self._seen) if seen
        )
        scaling = Scaling(
            list(self.recipe.features), self._means.tolist(), self._deviations.tolist()
        )
        self.model, self.done = (
            LinearModel(scaling, dict(zip(outputs, self._weights.tolist()))),
            True,
        )
