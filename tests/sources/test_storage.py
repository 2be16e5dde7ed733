from types import SimpleNamespace

import pytest

from spotwatt.concurrency import run_concurrently
from spotwatt.sources import storage
from tests.support import make_prices_df


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    materialized_df = storage.materialize(make_prices_df(spark, a=[1]), "prices")
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in materialized_df.inputFiles()
    )


def test_cluster_requires_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.get_shared_dir(cluster_session)


def test_temporary_scratch_deletes_only_its_own_tables(spark):
    def write_scratch_table():
        return storage.materialize(make_prices_df(spark, a=[1]), "prices").inputFiles()[
            0
        ]

    outer_path = write_scratch_table()
    with storage.temporary_scratch(spark):
        inner_paths = [
            write_scratch_table(),
            *run_concurrently(spark, write_scratch_table),
        ]
    assert storage.exists(spark, outer_path)
    assert not any(storage.exists(spark, path) for path in inner_paths)
