import hashlib

import numpy as np
import pytest
from pyspark.sql.functions import octet_length

from spotwatt.llm import exact_dedup
from spotwatt.llm.exact_dedup import (
    Snapshot,
    get_duplicate_groups,
    find_duplicates,
    write_snapshot,
)
from spotwatt.llm.fuse_filter import FuseFilter
from tests.llm.corpora import DOC_SCHEMA, sort_rows


@pytest.mark.parametrize("n_keys", [0, 1, 2, 3, 10, 100, 5000, 250_000])
def test_fuse_filter_has_no_false_negatives_and_few_false_positives(n_keys):
    keys = np.random.default_rng(n_keys).integers(-(2**63), 2**63, n_keys + 100_000)
    fuse_filter = FuseFilter.build(np.tile(keys[:n_keys], 2))
    assert fuse_filter.may_contain(keys[:n_keys]).all()
    assert fuse_filter.may_contain(keys[n_keys:]).mean() < 1.3 / 256
    assert n_keys < 250_000 or 8 * len(fuse_filter.cells) / n_keys < 9.5


def test_deduplicates_incrementally_without_modifying_earlier_snapshots(
    spark, tmp_path, as_if_large
):
    batches = [
        [(i, f"text {i}") for i in range(60)],
        [(100 + i, f"text  {2 * i}") for i in range(200)],
        [(-1, "text0"), (-2, "text 398")],
    ]
    first_snapshot = write_snapshot(
        spark.createDataFrame(batches[0], DOC_SCHEMA), str(tmp_path / "0")
    )
    mtimes_before = {
        path: path.stat().st_mtime_ns for path in (tmp_path / "0").rglob("*")
    }
    snapshots = [Snapshot.open(spark, first_snapshot.path)]
    for i in (1, 2):
        snapshots.append(
            write_snapshot(
                spark.createDataFrame(batches[i], DOC_SCHEMA),
                str(tmp_path / str(i)),
                snapshots,
            )
        )
    actual = {
        row.doc_id: (row.keep_id, row.group_size)
        for row in get_duplicate_groups(snapshots).collect()
    }
    expected = {doc_id: (doc_id, 1) for batch in batches for doc_id, _ in batch}
    for i in range(30):
        expected[2 * i] = expected[100 + i] = (100 + i, 2)
    assert actual == expected | dict.fromkeys([-1, 0, 100], (100, 3)) | dict.fromkeys(
        [-2, 299], (299, 2)
    )
    assert mtimes_before == {
        path: path.stat().st_mtime_ns for path in (tmp_path / "0").rglob("*")
    }
    assert (
        first_snapshot.n_shards > 1
        and first_snapshot.screen(spark.range(2000).toDF("digest"), 2000).count() < 30
    )
    with pytest.raises(FileNotFoundError):
        Snapshot.open(spark, str(tmp_path))


def test_hash_collisions_are_resolved_by_comparing_bytes(spark, monkeypatch):
    monkeypatch.setattr(
        exact_dedup, "_digest", lambda body: octet_length(body).cast("long")
    )
    actual = find_duplicates(
        spark.createDataFrame([(i, "abcde"[i % 5]) for i in range(20)], DOC_SCHEMA)
    ).collect()
    assert sorted((row.doc_id, row.keep_id, row.group_size) for row in actual) == [
        (i, i % 5, 4) for i in range(20)
    ]


def test_edge_case_rows(spark):
    groups = {
        "": (3, [(1, None), (2, ""), (3, " \t\n\x0b\x0c\r")]),
        "é🙂": (5, [(4, "é🙂"), (5, "é 🙂"), (6, "é🙂\n"), (None, " é🙂")]),
        "é\u00a0🙂": (7, [(7, "é\u00a0🙂")] * 2),
        "ab" * 200_000: (9, [(8, "ab" * 200_000), (9, "a b" * 200_000)]),
    }
    input_rows = [(*row, "clash") for _, rows in groups.values() for row in rows]
    docs = spark.createDataFrame(input_rows, f"{DOC_SCHEMA}, body STRING")
    expected = [
        (
            doc_id,
            keep_id,
            len(rows),
            doc_id == keep_id,
            hashlib.sha256(normalized_text.encode()).hexdigest(),
        )
        for normalized_text, (keep_id, rows) in groups.items()
        for doc_id, _ in rows
    ]
    assert sort_rows(find_duplicates(docs).collect()) == sort_rows(expected)


def test_empty_table(spark):
    assert find_duplicates(spark.createDataFrame([], DOC_SCHEMA)).count() == 0
