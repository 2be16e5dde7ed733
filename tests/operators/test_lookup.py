from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from spotwatt.operators.lookup import join_summary, join_one_to_many
from spotwatt.settings import BROADCAST_CELLS, TASK_ROWS
from tests.support import (
    collect_column,
    make_prices_df,
    settings_of,
    make_df,
    collect_sorted_tuples,
)

NO_BROADCAST_OR_AQE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.enabled": "false",
}


def get_max_partition_rows(df):
    return df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]


def make_caps_df(spark):
    return make_df(
        spark, "zone STRING, cap DOUBLE", ("hub", 1), ("small", 2), ("unused", 3)
    )


def test_joining_small_summary_keeps_each_row_once(spark):
    prices_df = make_prices_df(spark, hub=range(3), small=[1], unknown=[1])
    assert collect_column(
        join_summary(prices_df, make_caps_df(spark), ["zone"]), "cap"
    ) == [1, 1, 1, 2, None]


def test_salts_hot_key_when_summary_is_too_large_to_broadcast(spark):
    prices_df = make_prices_df(spark, hub=range(600), small=[1], unknown=[1])
    with settings_of(
        spark, {BROADCAST_CELLS: 0, TASK_ROWS: 10, **NO_BROADCAST_OR_AQE_CONF}
    ):
        joined_df = join_summary(prices_df, make_caps_df(spark), ["zone"], salt_by="ts")
        assert collect_column(joined_df, "cap") == [1] * 600 + [2, None]
        assert get_max_partition_rows(joined_df) < 200


def test_one_to_many_join_salts_hot_key_and_keeps_unmatched_rows_once(spark):
    prices_df = make_prices_df(spark, hub=range(600), small=[1], unknown=[1])
    # With one salt bucket per two rows, many of the hot key's buckets are empty.
    with settings_of(spark, {TASK_ROWS: 2, **NO_BROADCAST_OR_AQE_CONF}):
        joined_df = join_one_to_many(
            make_caps_df(spark), prices_df, ["zone"], salt_by="ts"
        ).drop("ts")
        assert collect_sorted_tuples(joined_df) == [
            *[("hub", 1, price) for price in range(600)],
            ("small", 2, 1),
            ("unused", 3, None),
        ]
        assert get_max_partition_rows(joined_df) < 200
