"""Leading eigenpairs of a covariance matrix by Chebyshev-filtered subspace iteration (Zhou and Saad, 2007).

The covariance matrix is never materialised. It is accessed only through products with a thin block of columns. Each
product is a pass over the data, so the number of passes dominates the cost. A Chebyshev polynomial is bounded by 1 on
the unwanted part of the spectrum and, outside it, grows faster than any other such polynomial of the same degree. The
method therefore needs roughly the square root of the number of passes that plain subspace iteration does.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

# If a filter amplified one direction by more than this, the others would be lost to rounding error.
_MAX_AMPLIFICATION = 1e10
# End the damping interval far enough below the last wanted eigenvalue to amplify it this much, even if spare ones tie.
_MIN_AMPLIFICATION = 1e3


class Eigenpairs(NamedTuple):
    """Eigenvalues in descending order, unit eigenvectors as columns, residual norms, and the number of passes used."""

    values: np.ndarray
    vectors: np.ndarray
    residuals: np.ndarray
    passes: int


class DampingInterval(NamedTuple):
    """The part of the spectrum that a filter damps."""

    centre: float
    radius: float

    def degree_for(self, eigenvalue: float, amplification: float) -> float:
        """Return the polynomial degree needed to amplify an eigenvalue above the interval by the given factor."""
        growth_rate = np.arccosh(max((eigenvalue - self.centre) / self.radius, 1))
        return np.arccosh(amplification) / growth_rate if growth_rate else np.inf


class ConvergenceError(ArithmeticError):
    """Raised when the residuals still exceed the tolerance after the maximum number of passes."""


def leading_eigenpairs(
    matmul: Callable[[np.ndarray], np.ndarray],
    dimensions: int,
    wanted: int,
    spare: int,
    tolerance: float = 1e-13,
    most_passes: int = 500,
) -> Eigenpairs:
    """Filter, orthonormalise and rotate a block until the residual of every wanted eigenpair is within tolerance.

    Args:
        matmul: Multiplies a symmetric positive semi-definite matrix by a block of columns.
        dimensions: The order of that matrix.
        wanted: The number of eigenpairs to compute.
        spare: The number of oversampling columns. They widen the gap between the wanted and damped eigenvalues.
        tolerance: The maximum residual norm, relative to the largest eigenvalue.
        most_passes: The number of passes after which `ConvergenceError` is raised.
    """
    rng = np.random.default_rng(0)
    operator = _LanczosOperator(matmul, rng.standard_normal(dimensions))
    block = rng.standard_normal((dimensions, min(wanted + spare, dimensions)))
    while True:
        basis = np.linalg.qr(block).Q
        values, vectors, products = _rayleigh_ritz(basis, operator(basis))
        residuals = np.linalg.norm(products - vectors * values, axis=0)[:wanted]
        if residuals.max() <= tolerance * values[0]:
            return Eigenpairs(
                values[:wanted],
                _normalise_signs(vectors[:, :wanted]),
                residuals,
                operator.passes,
            )
        if operator.passes >= most_passes:
            raise ConvergenceError(
                f"A residual of {residuals.max() / values[0]:.1e} is left after {operator.passes} passes"
            )
        # Early spectral bounds are rough, so start with low-degree filters.
        max_degree = operator.passes + 4
        last_wanted = values[:wanted][-1]
        lower_bound = min(operator.lower_bound(), values[-1])
        radius = min(
            (values[-1] - lower_bound) / 2,
            (last_wanted - lower_bound)
            / (1 + np.cosh(np.arccosh(_MIN_AMPLIFICATION) / max_degree)),
        )
        interval = DampingInterval(
            lower_bound + radius, max(radius, values[0] / _MAX_AMPLIFICATION)
        )
        required_degree = (
            interval.degree_for(last_wanted, residuals.max() / (tolerance * values[0]))
            + 1
        )
        degree = min(
            required_degree,
            interval.degree_for(values[0], _MAX_AMPLIFICATION),
            max_degree,
        )
        block = chebyshev_filter(operator, vectors, products, interval, int(degree))


def chebyshev_filter(
    matmul: Callable[[np.ndarray], np.ndarray],
    block: np.ndarray,
    product: np.ndarray,
    interval: DampingInterval,
    degree: int,
) -> np.ndarray:
    """Apply the interval's Chebyshev polynomial, of degree at least 1, to a block with a precomputed `product`."""
    centre, radius = interval
    previous = block
    current = (product - centre * block) / radius
    for _ in range(degree - 1):
        previous, current = (
            current,
            2 * (matmul(current) - centre * current) / radius - previous,
        )
    return current


class _LanczosOperator:
    """Counts matrix products and appends a Lanczos vector to each to bound the spectrum from below without extra passes.

    Embeddings have nearly equal variance in most directions, so a filter that damped all the way down to 0 would
    waste its degree on an interval with no eigenvalues.
    """

    def __init__(self, matmul: Callable[[np.ndarray], np.ndarray], start: np.ndarray):
        self.multiply = matmul
        self.passes = 0
        self.basis = self.images = np.empty((len(start), 0))
        self.remainder = start

    def __call__(self, block: np.ndarray) -> np.ndarray:
        self.passes += 1
        residual_norm = np.linalg.norm(self.remainder)
        if residual_norm <= np.linalg.norm(self.images) / _MAX_AMPLIFICATION:
            return self.multiply(block)
        self.basis = np.column_stack([self.basis, self.remainder / residual_norm])
        products = self.multiply(np.column_stack([block, self.basis[:, -1]]))
        self.images, self.remainder = (
            np.column_stack([self.images, products[:, -1]]),
            products[:, -1],
        )
        for _ in range(2):
            self.remainder = self.remainder - self.basis @ (
                self.basis.T @ self.remainder
            )
        return products[:, :-1]

    def lower_bound(self) -> float:
        """Return the smallest Ritz value minus the residual norm (Zhou and Li, 2011), only reliable after a few steps."""
        if self.basis.shape[1] < 4:
            return 0.0
        return max(
            np.linalg.eigvalsh(self.basis.T @ self.images)[0]
            - np.linalg.norm(self.remainder),
            0.0,
        )


def _rayleigh_ritz(
    basis: np.ndarray, product: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the Ritz values in descending order, the Ritz vectors, and their matrix products, without an extra pass."""
    projected = basis.T @ product
    values, rotation = np.linalg.eigh((projected + projected.T) / 2)
    return values[::-1], basis @ rotation[:, ::-1], product @ rotation[:, ::-1]


def _normalise_signs(vectors: np.ndarray) -> np.ndarray:
    """Flip column signs so that the largest-magnitude entry of each column is positive."""
    return vectors * np.sign(
        np.take_along_axis(
            vectors, np.abs(vectors).argmax(axis=0, keepdims=True), axis=0
        )
    )
