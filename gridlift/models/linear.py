"""Least squares, ridge and Huber regression from Gram matrices.

A single pass computes the Gram matrix of each data split. Every fold, penalty and feature subset is then solved from
those sufficient statistics, even with collinear indicators. Only entries for co-occurring features are stored, so
thousands of rare indicators add little cost.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Hashable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np

from gridlift.models import sparse
from gridlift.models.shards import Shard, Shards, Target, iter_matrix_slices

# Eigenvalues below this fraction of the largest are treated as exact collinearity.
_COLLINEARITY_TOLERANCE = 1e-11
# Feature limit for the direct solver, and the tolerance of the conjugate gradient solver used above that limit.
DIRECT_FEATURES, _PRECISION = 1500, 1e-11


@dataclass(frozen=True)
class LinearModel:
    """A linear model with one weight per feature and an intercept."""

    weights: np.ndarray
    intercept: float

    def predict(self, x: np.ndarray) -> np.ndarray:
        """Return a prediction per row, summing the terms in the same order for every row."""
        predictions = np.full(len(x), self.intercept)
        for column, weight in zip(x.T, self.weights, strict=True):
            predictions += weight * column
        return predictions


def products(
    x: np.ndarray,
    y: np.ndarray,
    weights: np.ndarray | None = None,
    features: np.ndarray | None = None,
) -> sparse.SparseSums:
    """Return the sparse weighted Gram matrix of ``[1, y, x]``; ``features`` gives the feature indices of ``x``."""
    augmented = np.column_stack([np.ones(len(y)), y, x])
    if weights is not None:
        augmented *= np.sqrt(weights)[:, None]
    gram = augmented.T @ augmented
    indices = (
        np.arange(len(gram)) if features is None else np.append([0, 1], 2 + features)
    )
    row_idx, col_idx = np.nonzero(gram)
    return indices[row_idx] << 32 | indices[col_idx], gram[row_idx, col_idx]


@dataclass(frozen=True)
class Moments:
    """The aggregated Gram matrix from ``products``, with ``origin`` subtracted from features to preserve precision."""

    sums: sparse.SparseSums
    origin: np.ndarray

    @cached_property
    def _places(self) -> np.ndarray:
        """The row and column index of each Gram entry, reindexed in the order features, label, intercept."""
        index_map = np.append(
            [len(self.origin) + 1, len(self.origin)], np.arange(len(self.origin))
        )
        return index_map[np.array([self.sums[0] >> 32, self.sums[0] & 0xFFFFFFFF])]

    def _times(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(
            self._places[0], self.sums[1] * vector[self._places[1]], len(vector)
        )

    @cached_property
    def _squares(self) -> np.ndarray:
        return np.bincount(
            self._places[0],
            self.sums[1] * np.equal(*self._places),
            len(self.origin) + 2,
        )

    @property
    def rows(self) -> float:
        """The number of rows, or their total weight."""
        return float(self._squares[-1])

    @cached_property
    def means(self) -> np.ndarray:
        """The feature means relative to ``origin``, followed by the label mean."""
        return self._times(np.append(np.zeros(len(self.origin) + 1), 1))[:-1] / (
            self.rows or 1
        )

    @cached_property
    def scatter(self) -> np.ndarray:
        """The sums of squared deviations from ``means``."""
        return self._squares[:-1] - self.rows * self.means**2

    def varying(self) -> np.ndarray:
        """Return a mask over the features and label that is true where the variance exceeds rounding error."""
        return (
            self.scatter
            > 1e-13 * self._squares[:-1]
            + self.rows * (1e-13 * np.append(self.origin, 0)) ** 2
        )

    def _centred_times(
        self, indices: np.ndarray | int, values: np.ndarray | float
    ) -> np.ndarray:
        """Multiply the centred Gram matrix by a vector with ``values`` at ``indices`` and zeros elsewhere."""
        vector = np.zeros(len(self.origin) + 2)
        vector[indices] = values
        vector[-1] = -self.means @ vector[:-1]
        return self._times(vector)

    def _solve_directly(
        self, active: np.ndarray, rhs: np.ndarray, penalty: float
    ) -> np.ndarray:
        index_map = np.full(len(self.origin) + 2, len(active))
        index_map[active] = np.arange(len(active))
        gram = np.zeros((len(active) + 1,) * 2)
        gram[*index_map[self._places]] = self.sums[1]
        lhs = (
            gram[:-1, :-1]
            - self.rows * np.outer(self.means[active], self.means[active])
            + penalty * np.eye(len(active))
        )
        # Determine rank on standardised features, so large-valued features don't mask rare indicators.
        scales = np.sqrt(np.diag(lhs))
        eigenvalues, eigenvectors = np.linalg.eigh(lhs / np.outer(scales, scales))
        nonzero = eigenvalues > _COLLINEARITY_TOLERANCE * eigenvalues.max(initial=0)
        eigenvectors = eigenvectors / scales[:, None]
        solution = eigenvectors[:, nonzero] @ (
            eigenvectors[:, nonzero].T @ rhs / eigenvalues[nonzero]
        )
        null_basis, _ = np.linalg.qr(eigenvectors[:, ~nonzero])
        return solution - null_basis @ (null_basis.T @ solution)

    def _solve_by_steps(
        self, active: np.ndarray, rhs: np.ndarray, penalty: float
    ) -> np.ndarray:
        """Solve by conjugate gradients. Starting at 0 avoids the null space and gives the minimum-norm solution."""
        solution = np.zeros(len(active))
        residual = rhs.copy()
        direction = rhs.copy()
        scales = np.sqrt(self.scatter[active] + penalty)
        for _ in range(100 * len(active) + 1000):
            if np.linalg.norm(residual / scales) <= _PRECISION * np.linalg.norm(
                rhs / scales
            ):
                return solution
            matvec = (
                self._centred_times(active, direction)[active] + penalty * direction
            )
            sq_norm = residual @ residual
            step = sq_norm / (direction @ matvec)
            solution = solution + step * direction
            residual = residual - step * matvec
            direction = residual + residual @ residual / sq_norm * direction
        raise ArithmeticError("the linear fit doesn't converge; give it a penalty")

    def solve(
        self, penalty: float = 0.0, features: Sequence[int] | None = None
    ) -> LinearModel:
        """Minimise squared error plus ``penalty`` times the squared weights; the intercept is not penalised.

        If features are collinear and there is no penalty, return the minimum-norm solution.
        """
        active = np.flatnonzero(self.varying()[:-1] & self.varying()[-1])
        active = active if features is None else active[np.isin(active, features)]
        solver = (
            self._solve_directly
            if len(active) <= DIRECT_FEATURES
            else self._solve_by_steps
        )
        weights = np.zeros(len(self.origin))
        weights[active] = solver(
            active, self._centred_times(len(self.origin), 1.0)[active], penalty
        )
        return LinearModel(
            weights, float(self.means[-1] - weights @ (self.means[:-1] + self.origin))
        )

    def squared_error(self, model: LinearModel) -> float:
        """Return the model's sum of squared errors on these rows."""
        residual_coefs = np.append(
            -model.weights, [1, -model.intercept - model.weights @ self.origin]
        )
        return max(0.0, float(residual_coefs @ self._times(residual_coefs)))

    def r_squared(self, model: LinearModel) -> float | None:
        """Return the fraction of label variance explained by the model, or ``None`` if the label is constant."""
        return (
            1 - self.squared_error(model) / float(self.scatter[-1])
            if self.varying()[-1]
            else None
        )

    def gap(self, a: LinearModel, b: LinearModel) -> float:
        """Return the root mean square difference between two models' predictions on these rows."""
        weight_diff = a.weights - b.weights
        coef_diff = np.append(
            weight_diff, [0, a.intercept - b.intercept + weight_diff @ self.origin]
        )
        return float(
            np.sqrt(max(0.0, coef_diff @ self._times(coef_diff)) / (self.rows or 1))
        )


def _training_slices(
    shard: Shard, targets: Mapping[Hashable, Target]
) -> Iterator[tuple]:
    """Yield (target key, feature indices, feature values, labels) for each target's training rows in each slice."""
    train_masks = {key: target.rows(shard) for key, target in targets.items()}
    for rows, features, x in iter_matrix_slices(shard):
        for key, target in targets.items():
            yield key, features, x[train_masks[key][rows]], shard["labels"][
                target.label
            ][rows][train_masks[key][rows]]


def compute_moments(shards: Shards, targets: Sequence[Target]) -> list[Moments]:
    """Compute the moments of each target's training rows, aggregating each (label, split) pair only once."""
    origin = np.append(shards.design.fills, np.zeros(len(shards.design.indicators)))
    part_targets = {
        (target.label, part): Target(target.label, (part,))
        for target in targets
        for part in target.train
    }

    def aggregate_shard(shard: Shard) -> dict:
        partial_sums = defaultdict(list)
        for key, features, x, y in _training_slices(shard, part_targets):
            partial_sums[key].append(
                products(x - origin[features], y, features=features)
            )
        return {key: sparse.total(*partials) for key, partials in partial_sums.items()}

    sums = dict.fromkeys(part_targets, sparse.EMPTY_SUMS) | shards.total(
        aggregate_shard
    )
    return [
        Moments(sparse.total(*(sums[t.label, part] for part in t.train)), origin)
        for t in targets
    ]


def fit_linear(
    shards: Shards, targets: Sequence[Target], penalty: float = 0.0
) -> list[LinearModel]:
    """Fit least squares, or ridge regression if given a ``penalty``, for all targets in a single pass."""
    return [
        m.solve(penalty, t.features)
        for m, t in zip(compute_moments(shards, targets), targets)
    ]


def fit_huber(
    shards: Shards,
    targets: Sequence[Target],
    penalty: float,
    threshold: float,
    max_passes: int,
    tolerance: float = 1e-3,
) -> list[LinearModel]:
    """Fit Huber regression with a jointly estimated scale (Owen 2007) by iteratively reweighted least squares.

    All targets share each pass. The loss is linear for residuals above ``threshold * scale``. A target converges
    when neither its predictions nor its scale change by more than ``tolerance * scale``.
    """
    initial_moments = compute_moments(shards, targets)
    origin = initial_moments[0].origin
    models, scales, min_scales = [], [], []
    for moments, target in zip(initial_moments, targets):
        scale = (
            float(np.sqrt(max(0.0, moments.scatter[-1]) / (moments.rows or 1))) or 1.0
        )
        models.append(moments.solve(penalty * scale, target.features))
        scales.append(scale)
        min_scales.append(1e-6 * scale)

    def aggregate_shard(shard: Shard) -> dict:
        partial_sums = defaultdict(list)
        clipped = defaultdict(float)
        for i, features, x, y in _training_slices(
            shard, {i: targets[i] for i in unconverged}
        ):
            error = np.abs(y - x @ models[i].weights[features] - models[i].intercept)
            limit = threshold * scales[i]
            partial_sums[i].append(
                products(
                    x - origin[features], y, limit / np.maximum(error, limit), features
                )
            )
            clipped[i] += np.array([np.sum(np.minimum(error, limit) ** 2), len(y)])
        return {
            i: {"products": sparse.total(*partial_sums[i]), "clipped": clipped[i]}
            for i in partial_sums
        }

    unconverged = [i for i, moments in enumerate(initial_moments) if moments.rows]
    for _ in range(max_passes):
        if not unconverged:
            break
        for i, sums in shards.total(aggregate_shard).items():
            scale = max(
                min_scales[i], float(np.sqrt(sums["clipped"][0] / sums["clipped"][1]))
            )
            model = Moments(sums["products"], origin).solve(
                penalty * scale, targets[i].features
            )
            if (
                max(initial_moments[i].gap(model, models[i]), abs(scale - scales[i]))
                <= tolerance * scale
            ):
                unconverged.remove(i)
            models[i], scales[i] = model, scale
    return models
