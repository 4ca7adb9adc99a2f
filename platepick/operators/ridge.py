"""Fit many small ridge regressions without collecting the rows of any of them.

A regression needs only its sufficient statistics: X^T X, X^T y and the row count. These *normal sums* are stored as
one array per regression. They are additive, so partial sums of any size can be merged.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, expr

_MAX_ITERATIONS = 1000
_CONVERGENCE_TOLERANCE = 1e-7


def normal_sums_length(num_features: int) -> int:
    """Return the length of the normal sums: the upper triangle of [X y]^T [X y], with the count as its last entry."""
    return (num_features + 1) * (num_features + 2) // 2


def normal_sums(
    df: DataFrame,
    keys: Sequence[str],
    features_col: str,
    target_col: str,
    num_features: int,
) -> DataFrame:
    """Compute the normal ``sums`` of each group using map-side aggregation."""
    terms = [*(f"{features_col}[{i}]" for i in range(num_features)), target_col]
    products = [
        f"sum({terms[row]} * {terms[column]})"
        for row, column in zip(*np.triu_indices(num_features + 1))
    ]
    return df.groupBy(*keys).agg(
        expr(f"array({', '.join(products[:-1])}, double(count(*)))").alias("sums")
    )


def merge_normal_sums(num_features: int, over_clause: str = "") -> Column:
    """Return an aggregate that adds the ``sums`` arrays element-wise, with an optional SQL ``over_clause``."""
    return expr(
        f"array({', '.join(f'sum(sums[{i}]) {over_clause}' for i in range(normal_sums_length(num_features)))})"
    )


def segmented_normal_sums(
    features: np.ndarray, targets: np.ndarray, starts: np.ndarray
) -> np.ndarray:
    """Compute, within a task, the normal sums of the contiguous row segments beginning at ``starts``."""
    terms = np.ascontiguousarray(np.vstack([features.T, targets]))
    sums = [
        np.add.reduceat(terms[row] * terms[row:], starts, axis=1)
        for row in range(features.shape[1])
    ]
    return np.vstack([*sums, np.diff(starts, append=len(targets))]).T


def _solve_by_elimination(
    sums: np.ndarray, num_features: int, reg_param: float
) -> np.ndarray:
    """Solve all systems by vectorised Gaussian elimination. A positive ``reg_param`` makes pivoting unnecessary."""
    terms = np.array(sums.T, np.float64, order="C")
    equations = np.split(terms[:-1], np.cumsum(np.arange(num_features + 1, 2, -1)))
    for i, pivot in enumerate(equations):
        pivot[0] += reg_param * terms[-1]
        for offset, equation in enumerate(equations[i + 1 :], 1):
            equation -= pivot[offset] / pivot[0] * pivot[offset:]
    solutions = np.empty((num_features, len(sums)))
    for i, equation in reversed(list(enumerate(equations))):
        solutions[i] = (
            equation[-1] - (equation[1:-1] * solutions[i + 1 :]).sum(axis=0)
        ) / equation[0]
    return np.ascontiguousarray(solutions.T)


def solve_normal_equations(
    sums: np.ndarray, num_features: int, reg_param: float, nonnegative: bool = False
) -> np.ndarray:
    """For each row of normal sums, return the w that minimises squared error + ``reg_param`` * count * ||w||^2."""
    solutions = _solve_by_elimination(sums, num_features, reg_param)
    if not nonnegative:
        return solutions
    packed_idx = np.zeros((num_features + 1, num_features + 1), int)
    packed_idx[np.triu_indices(num_features + 1)] = np.arange(
        normal_sums_length(num_features)
    )
    packed_idx = np.maximum(packed_idx, packed_idx.T)
    gram = sums[:, packed_idx[:num_features, :num_features]] + reg_param * sums[
        :, -1, None, None
    ] * np.eye(num_features)
    rhs = sums[:, packed_idx[:num_features, num_features]]
    return _solve_nonnegative(gram, rhs, solutions)


def _solve_nonnegative(
    gram: np.ndarray, rhs: np.ndarray, solutions: np.ndarray
) -> np.ndarray:
    """Run projected coordinate descent on systems whose unconstrained solution has a negative coefficient."""
    active = np.flatnonzero((solutions < 0).any(axis=1))
    solutions = solutions.clip(min=0)
    for _ in range(_MAX_ITERATIONS):
        if not len(active):
            break
        active_gram = gram[active]
        active_rhs = rhs[active]
        updated = solutions[active]
        for i in range(updated.shape[1]):
            gradient = (active_gram[:, i] * updated).sum(axis=1) - active_rhs[:, i]
            updated[:, i] = (updated[:, i] - gradient / active_gram[:, i, i]).clip(
                min=0
            )
        max_change, solutions[active] = (
            np.abs(updated - solutions[active]).max(axis=1),
            updated,
        )
        active = active[max_change > _CONVERGENCE_TOLERANCE]
    return solutions


def solve_ridge_column(
    sums: Column | str, num_features: int, reg_param: float, nonnegative: bool = False
) -> Column:
    """Apply ``solve_normal_equations`` to a column of normal sums, which must not contain nulls."""

    def solve_batch(batch: pa.Array) -> pa.Array:
        solutions = solve_normal_equations(
            batch.flatten().to_numpy().reshape(-1, normal_sums_length(num_features)),
            num_features,
            reg_param,
            nonnegative,
        )
        return pa.ListArray.from_arrays(
            np.arange(len(solutions) + 1) * num_features, solutions.ravel()
        )

    return arrow_udf(solve_batch, "array<double>")(sums)
