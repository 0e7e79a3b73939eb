"""Driver-side solver for the small linear systems produced by Spark aggregations."""

from collections.abc import Callable

import numpy as np


def solve_conjugate_gradient(
    matvec: Callable[[np.ndarray], np.ndarray],
    diagonal: np.ndarray,
    rhs: np.ndarray,
    tolerance: float,
) -> np.ndarray:
    """Solve the positive definite system ``matvec(x) = rhs``, preconditioned by its approximate ``diagonal``.

    Raises ``ArithmeticError`` if the residual does not converge to the relative ``tolerance``.
    """
    solution, residual = np.zeros(len(rhs)), rhs
    direction = residual / diagonal
    initial_norm_sq = norm_sq = residual @ direction
    for _ in range(100 + 10 * len(rhs)):
        if norm_sq <= tolerance**2 * initial_norm_sq:
            return solution
        product = matvec(direction)
        step_size = norm_sq / (direction @ product)
        solution = solution + step_size * direction
        residual = residual - step_size * product
        norm_sq, prev_norm_sq = residual @ (residual / diagonal), norm_sq
        direction = residual / diagonal + norm_sq / prev_norm_sq * direction
    raise ArithmeticError(f"the residual did not shrink to {tolerance:g} of its size")
