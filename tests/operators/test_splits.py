from spotwatt.operators import splits
from spotwatt.operators.series import ZoneSeries
from spotwatt.operators.splits import RowRange
from tests.support import collect_column, make_prices_df, collect_sorted_tuples


def numbered(spark, **zone_lengths):
    return (
        ZoneSeries.of(
            make_prices_df(
                spark, **{zone: range(n) for zone, n in zone_lengths.items()}
            )
        )
        .numbered()
        .rows()
    )


def test_holdout_is_last_20_percent_rounded_up(spark):
    roles = collect_column(
        splits.assign_holdout_roles(numbered(spark, a=11, b=1, c=5)), "role"
    )
    assert roles == ["train"] * 8 + ["holdout"] * 3 + ["holdout"] + ["train"] * 4 + [
        "holdout"
    ]


def test_expanding_folds_do_not_train_on_future_rows(spark):
    actual = collect_sorted_tuples(
        splits.assign_fold_roles(numbered(spark, a=20, too_short=5)).select(
            "zone", "fold_no", "price", "role"
        )
    )
    assert actual == [
        ("a", fold_no, position, "train" if position < validation_start else "validate")
        for fold_no, validation_start in enumerate([5, 8, 11, 14, 17])
        for position in range(validation_start + 3)
    ]


def test_training_range_folds_exclude_holdout(spark):
    df = numbered(spark, a=15)
    training_range, validation_range = RowRange.training().fold(1, n_folds=2)
    assert collect_column(training_range.of(df), "price") == list(range(8))
    assert collect_column(validation_range.of(df), "price") == [8, 9, 10, 11]


def test_get_latest_rows_returns_all_rows_of_short_zone(spark):
    assert collect_column(
        splits.get_latest_rows(make_prices_df(spark, a=range(9), b=[20]), 3), "price"
    ) == [6, 7, 8, 20]
