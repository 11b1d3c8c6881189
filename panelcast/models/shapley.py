"""Shapley value (SHAP) computation for trees, run in Python workers on batches of students.

The values are exact in the path-dependent sense of Lundberg et al. (2020), "From local explanations to global
understanding with explainable AI for trees": an unknown feature follows both branches, weighted by training row count.
"""

from collections.abc import Sequence
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

_quadrature = cache(np.polynomial.legendre.leggauss)


class Condition(NamedTuple):
    """One feature's bounds on a leaf's decision path, and the fraction of training rows that pass its splits."""

    above: float = -np.inf
    up_to: float = np.inf
    share: float = 1.0


class Leaf(NamedTuple):
    """A leaf's weighted prediction and its conditions, keyed by feature index."""

    value: float
    conditions: dict[int, Condition]


class LeafTable(NamedTuple):
    """A leaf's feature indices and bounds, with each feature's contribution (rows) per bitmask of met conditions."""

    used: list[int]
    above: np.ndarray
    up_to: np.ndarray
    contributions: np.ndarray


def build_leaf_table(leaf: Leaf) -> LeafTable:
    """Precompute a leaf's SHAP values for every bitmask, where bit ``i`` is set if condition ``i`` is met.

    A leaf's weight is a product with one factor per condition: a 0/1 indicator if the feature is known, otherwise
    its training row fraction. The Shapley value of such a product is the integral of a polynomial over the
    probability that each other feature is known, which Gauss-Legendre quadrature evaluates exactly.
    """
    feature_indices = list(leaf.conditions)
    lower_bounds, upper_bounds, fractions = np.array(list(leaf.conditions.values())).T[
        :, :, None
    ]
    deltas = (
        (
            np.arange(2 ** len(feature_indices))
            >> np.arange(len(feature_indices))[:, None]
        )
        & 1
    ) - fractions
    contributions = np.zeros(deltas.shape)
    for point, weight in zip(*_quadrature((len(feature_indices) + 1) // 2)):
        factors = fractions + deltas * (point + 1) / 2
        contributions += (
            leaf.value * weight / 2 * deltas * factors.prod(axis=0) / factors
        )
    return LeafTable(feature_indices, lower_bounds, upper_bounds, contributions)


def shapley_values(
    feature_matrix: np.ndarray, leaf_tables: Sequence[LeafTable]
) -> np.ndarray:
    """Compute the contribution of each feature (rows) to each student's prediction (columns)."""
    shap_values = np.zeros(feature_matrix.shape)
    for feature_indices, lower_bounds, upper_bounds, contributions in leaf_tables:
        bitmask = np.zeros(
            feature_matrix.shape[1], np.min_scalar_type(contributions.shape[1] - 1)
        )
        for index, lower, upper in zip(
            feature_indices[::-1], lower_bounds[::-1], upper_bounds[::-1]
        ):
            bitmask += bitmask + (
                (feature_matrix[index] > lower) & (feature_matrix[index] <= upper)
            )
        bitmask = bitmask.astype(np.intp)
        for index, contribution_by_bitmask in zip(feature_indices, contributions):
            shap_values[index] += contribution_by_bitmask.take(bitmask)
    return shap_values


def ranked_contributions(
    features: pa.ListArray, num_features: int, leaf_tables: Sequence[LeafTable]
) -> pa.ListArray:
    """Return each feature vector's non-zero ``(input, contribution)`` pairs, sorted by descending magnitude."""
    feature_matrix = np.ascontiguousarray(
        features.flatten().to_numpy().reshape(-1, num_features).T
    )
    shap_values = shapley_values(feature_matrix, leaf_tables).T
    order = np.argsort(-np.abs(shap_values), axis=1, kind="stable").astype("int32")
    sorted_values = np.take_along_axis(shap_values, order, axis=1)
    is_nonzero = sorted_values != 0
    pairs = pa.StructArray.from_arrays(
        [order[is_nonzero], sorted_values[is_nonzero]], ["input", "contribution"]
    )
    return pa.ListArray.from_arrays(
        np.append(0, is_nonzero.sum(axis=1).cumsum()).astype("int32"), pairs
    )
