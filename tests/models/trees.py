"""Synthetic tree ensembles and a row-by-row reference implementation for testing batch scoring."""

import random

import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from spotwatt.models.ensemble import TreeEnsemble
from spotwatt.sources.tables import NODE_FIELDS


def generate_random_model(feature_names, seed=0, n_trees=6, **model_kwargs):
    """Generate an ensemble of unbalanced trees (some single-leaf) with integer thresholds and shuffled nodes."""
    rng, nodes = random.Random(seed), []

    def build_subtree(tree_no, node_no, depth):
        node = {"tree_no": tree_no, "node_no": node_no}
        if depth == tree_no or rng.random() < 0.2:
            nodes.append(node | {"leaf": rng.uniform(-0.2, 0.2)})
            return
        left, right = 3 * node_no + 2, 3 * node_no + 1
        split = {
            "feature": rng.choice(feature_names),
            "threshold": rng.randint(0, 3),
            "gain": rng.random(),
        }
        nodes.append(node | split | {"left_node": left, "right_node": right})
        build_subtree(tree_no, left, depth + 1)
        build_subtree(tree_no, right, depth + 1)

    for tree_no in range(n_trees):
        build_subtree(tree_no, 0, 0)
    rng.shuffle(nodes)
    table = pa.Table.from_pylist(
        nodes, to_arrow_schema(StructType.fromDDL(NODE_FIELDS))
    )
    return TreeEnsemble(tuple(feature_names), table, base_score=4.5, **model_kwargs)


def predict_row(model, row):
    """Return the log-scale prediction for a feature dict, treating missing features as 0."""
    nodes = {
        (node["tree_no"], node["node_no"]): node for node in model.nodes.to_pylist()
    }
    prediction = model.base_score
    for tree_no in range(model.n_trees):
        node = nodes[tree_no, 0]
        while node["feature"] is not None:
            child_key = (
                "left_node"
                if row.get(node["feature"], 0) < node["threshold"]
                else "right_node"
            )
            node = nodes[tree_no, node[child_key]]
        prediction += node["leaf"]
    return prediction
