"""Tree ensembles stored as flat arrays and evaluated on Arrow batches on the executors.

A trained forest has tens of thousands of nodes, far more than a generated SQL expression can hold.
Its size depends on the hyperparameters, not on the data volume, so every task gets a copy.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# Tree node layout. Child indices are relative to the node's tree; a leaf has feature -1 and points to itself.
NODE = np.dtype(
    [
        ("feature", "i4"),
        ("threshold", "f8"),
        ("left", "i4"),
        ("right", "i4"),
        ("missing_left", "?"),
        ("value", "f8"),
        ("cover", "f8"),
    ]
)

_CELLS_PER_STEP = 8_192


def logistic(margin: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.maximum(margin, -700)))


class Forest:
    """A tree ensemble over a feature matrix. Values below a threshold go left; non-finite values count as missing."""

    def __init__(self, trees: Sequence[np.ndarray]):
        sizes = np.array([len(tree) for tree in trees], dtype=np.intp)
        self.nodes = np.concatenate([np.empty(0, NODE), *trees])
        self.roots = np.cumsum(sizes) - sizes
        relative_children = np.column_stack([self.nodes["left"], self.nodes["right"]])
        self.children = relative_children + np.repeat(self.roots, sizes)[:, None]

    @classmethod
    def from_records(
        cls, trees: Sequence[Sequence[Mapping[str, Any]]], features: Sequence[str]
    ) -> Forest:
        """Build a forest from node records in the ``saved_models`` schema."""

        def parse_node(position: int, node: Mapping[str, Any]) -> tuple:
            if node["feature"] is None:
                return (
                    -1,
                    0.0,
                    position,
                    position,
                    True,
                    node["leaf_value"],
                    node["cover"],
                )
            split = (
                node[name]
                for name in ("threshold", "left_node", "right_node", "missing_left")
            )
            return features.index(node["feature"]), *split, 0.0, node["cover"]

        return cls(
            [
                np.array([parse_node(*entry) for entry in enumerate(tree)], NODE)
                for tree in trees
            ]
        )

    def to_records(self, features: Sequence[str]) -> list[list[dict[str, Any]]]:
        """Serialize the trees to the ``saved_models`` schema, omitting fields that don't apply to a node."""

        def serialize_node(
            feature, threshold, left, right, missing_left, value, cover
        ) -> dict[str, Any]:
            if feature < 0:
                return {"feature": None, "leaf_value": value, "cover": cover}
            return {
                "feature": features[feature],
                "threshold": threshold,
                "left_node": left,
                "right_node": right,
                "missing_left": missing_left,
                "cover": cover,
            }

        return [
            [serialize_node(*node) for node in tree.tolist()] for tree in self.trees
        ]

    @property
    def trees(self) -> list[np.ndarray]:
        return np.split(self.nodes, self.roots)[1:]

    def leaves(self, matrix: np.ndarray) -> Iterator[np.ndarray]:
        """Yield, for each tree in order, the index in ``nodes`` of the leaf that each row reaches."""
        num_rows, num_features = matrix.shape
        is_finite = np.isfinite(matrix)
        # Encode missing values as -inf in one copy and +inf in another; each split reads the one for its default direction.
        cells = np.hstack(
            [np.where(is_finite, matrix, -np.inf), np.where(is_finite, matrix, np.inf)]
        ).T.ravel()
        offsets = (
            np.maximum(self.nodes["feature"], 0)
            + num_features * ~self.nodes["missing_left"]
        ) * num_rows
        threshold = np.fmax(self.nodes["threshold"], np.finfo(float).min)
        children = self.children.ravel()
        rows = np.arange(num_rows)
        trees_per_step = max(1, _CELLS_PER_STEP // max(num_rows, 1))
        for start in range(0, len(self.roots), trees_per_step):
            level = self.roots[start : start + trees_per_step]
            node_ids = np.repeat(level[:, None], num_rows, axis=1)
            while len(
                level := self.children[level[self.nodes["feature"][level] >= 0]].ravel()
            ):
                node_ids = children.take(
                    2 * node_ids
                    + (
                        cells.take(offsets.take(node_ids) + rows)
                        >= threshold.take(node_ids)
                    )
                )
            yield from node_ids

    def margin(self, matrix: np.ndarray) -> np.ndarray:
        """Return each row's sum of leaf values, in log-odds."""
        value = self.nodes["value"].copy()
        return sum((value[leaf] for leaf in self.leaves(matrix)), np.zeros(len(matrix)))

    def contributions(self, matrix: np.ndarray) -> np.ndarray:
        """Compute exact Shapley values of the margin; a split on an absent feature averages its children by cover.

        A leaf's weight is a product over the features on its path: a 0/1 indicator of whether the row
        follows the path for a present feature, and the cover fraction for an absent one. The Shapley values of
        a product are integrals of a polynomial (Owen, 1972), which Gauss-Legendre quadrature evaluates exactly.
        """
        columns = np.ascontiguousarray(matrix.T)
        result = np.zeros(columns.shape)
        quadrature_rules = {}
        for value, path in (
            leaf
            for root in self.roots
            for leaf in self._paths(root, columns, {})
            if leaf[1]
        ):
            if len(path) not in quadrature_rules:
                quadrature_rules[len(path)] = np.polynomial.legendre.leggauss(
                    (len(path) + 1) // 2
                )
            share = np.array([share for share, _ in path.values()])[:, None]
            patterns, pattern_indices = _path_patterns(
                np.array([follows for _, follows in path.values()])
            )
            for feature, effects in zip(
                path, _leaf_effects(value, share, patterns, quadrature_rules[len(path)])
            ):
                result[feature] += effects.take(pattern_indices)
        return result.T

    def _paths(
        self, position: int, columns: np.ndarray, path: dict
    ) -> Iterator[tuple[float, dict]]:
        """Yield each leaf's value and a mapping from each feature on its path to (cover fraction, row mask)."""
        node = self.nodes[position]
        if node["feature"] < 0:
            yield node["value"], path
            return
        values = columns[node["feature"]]
        goes_left = np.where(
            np.isfinite(values), values < node["threshold"], node["missing_left"]
        )
        share, follows = path.get(node["feature"], (1.0, True))
        for child, branch_mask in zip(self.children[position], (goes_left, ~goes_left)):
            child_entry = (
                share * self.nodes["cover"][child] / node["cover"],
                follows & branch_mask,
            )
            yield from self._paths(
                child, columns, {**path, node["feature"]: child_entry}
            )


def _path_patterns(follows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a path's possible match patterns and each row's pattern index; use the rows' own patterns if fewer."""
    depth, num_rows = follows.shape
    if num_rows <= 2**depth:
        return follows, np.arange(num_rows)
    bits = (1 << np.arange(depth)).astype(np.min_scalar_type(2**depth - 1))[:, None]
    return (np.arange(2**depth) & bits) > 0, (follows * bits).sum(
        axis=0, dtype=bits.dtype
    ).astype(np.intp)


def _leaf_effects(
    value: float, share: np.ndarray, follows: np.ndarray, rule: Sequence[np.ndarray]
) -> np.ndarray:
    """Compute a leaf's contribution to the Shapley values, per path feature and column of ``follows``."""
    delta = follows - share
    effects = np.zeros(follows.shape)
    for point, weight in zip(*rule):
        factors = share + delta * ((point + 1) / 2)
        effects += delta / factors * (factors.prod(axis=0) * (value * weight / 2))
    return effects


def feature_vector(features: Sequence[str]) -> Column:
    """Assemble the feature columns into an array of doubles."""
    return F.expr(f"array({', '.join(f'CAST({name} AS DOUBLE)' for name in features)})")


def to_matrix(vectors: pa.Array) -> np.ndarray:
    """Convert a non-empty batch of feature vectors to a matrix, with nulls as NaN."""
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def to_vectors(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array; the inverse of :func:`to_matrix`."""
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1], matrix.ravel()
    )


def predict_probability(forest: Forest, vector: Column) -> Column:
    """Predict each row's probability of default."""

    @F.arrow_udf("double")
    def forest_probability(vectors: pa.Array) -> pa.Array:
        return pa.array(logistic(forest.margin(to_matrix(vectors))))

    return forest_probability(vector)


def predict_out_of_fold(
    forests: Sequence[Forest], fold: Column, vector: Column
) -> Column:
    """Predict each row's probability of default using ``forests[fold]``."""

    @F.arrow_udf("double")
    def fold_probability(folds: pa.Array, vectors: pa.Array) -> pa.Array:
        matrix = to_matrix(vectors)
        margin = np.empty(len(folds))
        for fold_index, forest in enumerate(forests):
            fold_mask = folds.to_numpy() == fold_index
            margin[fold_mask] = forest.margin(matrix[fold_mask])
        return pa.array(logistic(margin))

    return fold_probability(fold, vector)


def contributions(forest: Forest, vector: Column) -> Column:
    """Return an array column with each feature's Shapley value."""

    @F.arrow_udf("array<double>")
    def forest_contributions(vectors: pa.Array) -> pa.Array:
        return to_vectors(forest.contributions(to_matrix(vectors)))

    return forest_contributions(vector)
