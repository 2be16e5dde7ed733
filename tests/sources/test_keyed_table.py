import random
from pathlib import Path

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import (
    col,
    floor,
    format_string,
    lit,
    raise_error,
    timestamp_seconds,
    when,
)

from spotwatt.sources import keyed_table
from spotwatt.sources.feeds import PRICE_FEED
from spotwatt.sources.keyed_table import KeyedTable, ScanScope, epoch_day
from tests.support import hour, settings_of, make_df, collect_sorted_tuples

ONE_YEAR_LATER = hour(365 * 24)


@pytest.fixture
def table(spark, tmp_path):
    return KeyedTable(spark, str(tmp_path), PRICE_FEED.schema)


@pytest.fixture
def batch(spark):
    return lambda *rows: make_df(spark, PRICE_FEED.schema, *rows)


def test_merge_writes_only_changed_rows(table, batch):
    assert table.read().isEmpty()
    table.merge(batch(("a", hour(0), 5, 50), ("a", hour(1), 6, 60)), 0)
    table.merge(
        batch(
            ("a", hour(0), 4, None),
            ("a", hour(1), 7, 70),
            ("a", hour(1), 6, 60),
            ("b", hour(0), 9, 90),
        ),
        1,
    )
    assert collect_sorted_tuples(table.changes(1)) == [
        ("a", hour(0), 4, None),
        ("b", hour(0), 9, 90),
    ]
    assert collect_sorted_tuples(table.read()) == [
        ("a", hour(0), 4, None),
        ("a", hour(1), 6, 60),
        ("b", hour(0), 9, 90),
    ]


def test_commits_are_atomic_and_idempotent(table, batch):
    table.put(batch(("a", hour(0), 1, 10)), 0)
    updates_df = batch(("a", hour(0), 2, 20), ("b", hour(0), 3, 30))
    failing_price = when(col("zone") == "b", raise_error("disk full")).otherwise(
        col("price")
    )
    with pytest.raises(SparkRuntimeException, match="disk full"):
        table.put(updates_df.repartition(2).withColumn("price", failing_price), 1)
    assert (
        collect_sorted_tuples(table.read().select("price")),
        table.next_commit(),
    ) == ([(10,)], 1)
    table.put(updates_df, 1)
    table.put(batch(("a", hour(0), 9, 99)), 1)
    assert collect_sorted_tuples(table.read().select("price")) == [(20,), (30,)]


def test_earlier_writer_sees_commits_from_later_writer(spark, table, batch):
    table.put(batch(("a", hour(0), 1, 10)), 0)
    KeyedTable(spark, table.path, table.schema).put(batch(("a", hour(0), 2, 20)), 1)
    assert (
        collect_sorted_tuples(table.read().select("price")),
        table.next_commit(),
    ) == ([(20,)], 2)


def test_scoped_read_prunes_partitions_and_filters_by_day_and_zone(table, batch):
    table.put(
        batch(
            ("a", hour(0), 1, 1),
            ("b", hour(0), 2, 2),
            ("a", hour(24), 3, 3),
            ("a", ONE_YEAR_LATER, 4, 4),
        ),
        0,
    )
    scoped_df = table.read(
        ScanScope.of(batch(("a", hour(23), 0, 0)).select("zone", epoch_day("ts")))
    )
    assert collect_sorted_tuples(scoped_df) == [("a", hour(0), 1, 1)]
    assert len({path.rpartition("/")[0] for path in scoped_df.inputFiles()}) == 1


def test_compaction_merges_commit_dirs_and_keeps_latest_rows(table, batch, monkeypatch):
    monkeypatch.setattr(keyed_table, "COMPACT_EVERY", 2)
    rng, expected = random.Random(0), {}
    keys = [(zone, ts) for zone in "ab" for ts in (hour(0), hour(1), ONE_YEAR_LATER)]
    for commit, n_rows in enumerate([3, 2, 0, 3, 2, 1, 2]):
        rows = [(*key, commit, commit) for key in rng.sample(keys, n_rows)]
        table.put(batch(*rows), commit)
        expected |= {row[:2]: row for row in rows}
    assert collect_sorted_tuples(table.read()) == sorted(expected.values())
    assert {path.split("/")[-3] for path in table.read().inputFiles()} == {
        "commits=0-3",
        "commits=4-5",
        "commits=6-6",
    }
    superseded_ranges = {path.rpartition("=")[2] for path in table.superseded()}
    assert superseded_ranges == {"4-4", "5-5"}
    assert {path.name.partition("=")[2] for path in Path(table.path).iterdir()} == {
        "0-3",
        "4-5",
        "6-6",
    } | superseded_ranges


def test_writer_does_not_delete_superseded_dirs_from_earlier_run(
    spark, table, batch, monkeypatch
):
    monkeypatch.setattr(keyed_table, "COMPACT_EVERY", 2)
    KeyedTable(spark, table.path, table.schema).put(batch(("a", hour(0), 0, 0)), 0)
    for commit in (1, 2, 3):
        table.put(batch(("a", hour(0), commit, commit)), commit)
    assert {path.rpartition("=")[2] for path in table.superseded()} == {
        "0-0",
        "0-1",
        "2-2",
    }


def test_single_zone_scan_skips_rows_of_other_zones(spark, table, batch):
    zone = format_string("z%d", col("id") % 10)
    ts = timestamp_seconds(floor(col("id") / 10))
    table.put(
        spark.range(0, 300_000, 1, 4)
        .select(zone, ts, "id", lit(1.0))
        .toDF(*table.columns),
        0,
    )
    assert len(table.read().inputFiles()) == 1
    scope = ScanScope.of(make_df(spark, "zone STRING, day BIGINT", ("z4", 0)))
    with settings_of(spark, {"spark.sql.adaptive.enabled": "false"}):
        plan = table.read(scope)._jdf.queryExecution().executedPlan()
        assert plan.execute().count() == 30_000
    assert (
        plan.collectLeaves().head().metrics().apply("numOutputRows").value() <= 60_000
    )
