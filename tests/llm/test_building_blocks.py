import random

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from spotwatt.llm import batches
from spotwatt.llm.components import connected_components, find_local_roots
from spotwatt.llm.staging import BROADCAST_BYTES, broadcast_if_small, join_null_safe
from tests.llm.corpora import sort_rows, find_connected_components
from tests.support import settings_of


def test_connected_components_of_path_star_and_random_graphs(spark):
    rng = random.Random(1)
    path = rng.sample(range(-40, 0), 40)
    edges = [
        *zip(path, path[1:]),
        *((999, leaf) for leaf in range(500, 600)),
        (7, 7),
        (500, 999),
    ]
    edges += [(rng.randrange(200), rng.randrange(200)) for _ in range(90)]
    roots = find_connected_components({node for edge in edges for node in edge}, edges)
    actual = connected_components(
        spark.createDataFrame(edges, "a BIGINT, b BIGINT")
    ).collect()
    assert sorted(actual) == sorted(
        (node, root) for node, root in roots.items() if node != root
    )


@given(st.lists(st.tuples(st.integers(0, 19), st.integers(0, 19)), max_size=30))
def test_local_roots_are_the_smallest_reachable_nodes(edges):
    left, right = np.array(edges, int).reshape(-1, 2).T
    assert dict(
        enumerate(find_local_roots(20, left, right))
    ) == find_connected_components(range(20), edges)


def test_rebatching_does_not_split_groups(monkeypatch):
    monkeypatch.setattr(batches, "_BUFFER_BYTES", 40)
    keys = np.repeat(np.arange(6), [1, 30, 2, 2, 9, 1])
    input_batches = pa.table({"key": keys}).to_batches(max_chunksize=4)
    groups = [
        batch["key"][start:end].to_pylist()
        for batch, offsets in batches.rebatch_by_group(
            input_batches, lambda rows: np.flatnonzero(np.diff(rows["key"], prepend=-1))
        )
        for start, end in zip(offsets, offsets[1:])
    ]
    assert groups == [keys[keys == key].tolist() for key in range(6)]


def test_broadcast_threshold_uses_bytes_not_row_count(spark):
    def is_broadcast(texts):
        df = broadcast_if_small(
            spark.createDataFrame([(texts,)], "texts ARRAY<STRING>")
        )
        return "broadcast" in df._jdf.queryExecution().logical().toString()

    with settings_of(spark, {BROADCAST_BYTES: 1000}):
        assert is_broadcast(["x", None]) and not is_broadcast(["x" * 1000])


def test_null_safe_join_matches_null_keys(spark):
    left_df = spark.createDataFrame(
        [("a", None), ("b", 1), ("c", 2)], "key_ STRING, key INT"
    )
    right_df = spark.createDataFrame(
        [(None, "none"), (1, "one")], "key INT, name STRING"
    )
    joined = join_null_safe(left_df, right_df, ["key"])
    assert joined.columns == ["key_", "key", "name"]
    assert sort_rows(joined.collect()) == [
        ("a", None, "none"),
        ("b", 1, "one"),
        ("c", 2, None),
    ]
