"""Vectorized NumPy kernels for tree inference over Arrow batches on executors.

This module is pickled by value, so executors don't need the package installed. It must therefore not import
anything from the rest of the package.
"""

import sys
from collections import deque
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])


class Trees(NamedTuple):
    """An ensemble as flat arrays with one entry per node. Both child pointers of a leaf refer to itself."""

    base_score: float
    roots: np.ndarray
    depths: np.ndarray
    inputs: np.ndarray
    thresholds: np.ndarray
    children: np.ndarray
    leaves: np.ndarray


def flatten(nodes: pa.Table, base_score: float, input_names: list[str]) -> Trees:
    """Convert a node table, in any order, to flat arrays in which children are referenced by index."""
    nodes = nodes.sort_by([("tree_no", "ascending"), ("node_no", "ascending")])
    tree_no = nodes["tree_no"].to_numpy().astype(np.int64)

    def encode_node_keys(column: str) -> np.ndarray:
        return (tree_no << 32) + pc.coalesce(nodes[column], nodes["node_no"]).to_numpy()

    node_keys = encode_node_keys("node_no")
    children = np.searchsorted(
        node_keys,
        np.stack(
            [encode_node_keys("left_node"), encode_node_keys("right_node")], axis=1
        ),
    )
    roots = np.flatnonzero(nodes["node_no"].to_numpy() == 0)
    is_split = nodes["feature"].is_valid().to_numpy()
    depths = np.zeros(len(roots), int)
    level = roots[is_split[roots]]
    while level.size:
        depths[np.unique(tree_no[level])] += 1
        next_level = np.unique(children[level])
        level = next_level[is_split[next_level]]
    feature_indices = pc.index_in(
        nodes["feature"], pa.array(input_names, nodes["feature"].type)
    ).fill_null(0)
    thresholds, leaves = (
        nodes[name].fill_null(0.0).to_numpy() for name in ("threshold", "leaf")
    )
    return Trees(
        base_score,
        roots,
        depths,
        feature_indices.to_numpy().astype(np.intp),
        thresholds,
        children,
        leaves,
    )


def as_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert lists of ``width`` doubles to a ``(width, n_rows)`` matrix, with nulls as NaN."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    values = vectors.flatten().to_numpy(zero_copy_only=False)
    return np.ascontiguousarray(values.reshape(len(vectors), width).T)


def staged_predictions(trees: Trees, matrix: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the cumulative log-scale predictions after each tree. Traversal is vectorized across rows."""
    n_rows = matrix.shape[1]
    values = matrix.ravel()
    row_indices = np.arange(n_rows)
    offsets = trees.inputs * n_rows
    prediction = np.full(n_rows, trees.base_score)
    for node, depth in zip(trees.roots, trees.depths):
        for _ in range(depth):
            goes_right = values.take(
                offsets.take(node) + row_indices
            ) >= trees.thresholds.take(node)
            node = trees.children.take(2 * node + goes_right)
        prediction = prediction + trees.leaves.take(node)
        yield prediction


def predict(trees: Trees, matrix: np.ndarray) -> pa.Array:
    """Return the log-scale prediction for each row, or null if any of its inputs is missing."""
    prediction = deque(staged_predictions(trees, matrix), maxlen=1).pop()
    return pa.array(prediction, mask=np.isnan(matrix).any(axis=0))


def staged_squared_errors(
    trees: Trees, matrix: np.ndarray, labels: np.ndarray
) -> list[float]:
    """Return the sum of squared errors after each boosting round."""
    return [
        np.square(prediction - labels).sum()
        for prediction in staged_predictions(trees, matrix)
    ]
