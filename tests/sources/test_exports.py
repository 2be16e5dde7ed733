from spotwatt.plans.ingest import import_exports
from tests.support import hour, append_to_table, collect_sorted_tuples


def write_csv_exports(data_dir, *exports):
    rows = [
        dict(zip(("zone", "layout_no", "body"), export), file_id=file_id)
        for file_id, export in enumerate(exports)
    ]
    append_to_table(data_dir, "csv_exports", rows)


def test_each_file_is_parsed_with_its_own_header(spark, tmp_path):
    write_csv_exports(
        tmp_path,
        (
            "a",
            2,
            "timestamp,price\r\n2024-01-01 00:00,1\r\n\r\n2024-01-01 00:00,NaN\r\n",
        ),
        ("a", 2, "price_nl,remark,timestamp,Price\n3,any,2024-01-01 02:00:00+01:00,x"),
        ("a", 1, "timestamp,price\n2024-01-01 00:00,99"),
        ("old-only", 1, "timestamp,price\n2024-01-01 00:00,"),
        ("empty-now", 2, None),
        ("empty-now", 1, "timestamp,price\n2024-01-01 00:00,99"),
        ("header-only", 2, "timestamp,price\n"),
    )
    lines_df = import_exports(spark, str(tmp_path), f"{tmp_path}/lines")
    assert collect_sorted_tuples(
        lines_df.select("file_id", "line_no", "ts", "price", "price_nl")
    ) == [
        (0, 2, hour(0), 1, None),
        (0, 4, hour(0), None, None),
        (1, 2, hour(1), None, 3),
        (3, 2, hour(0), None, None),
    ]


def test_malformed_lines_are_quarantined_with_file_id_and_line_number(spark, tmp_path):
    # Synthetic lines, deliberately malformed for this test.
    errors_by_line = {
        "2024-01-01 00:00": "cell_count",
        "2024-01-01 00:00,1,": "cell_count",
        "NaT,1": "bad_time",
        "2024-01-01 00:00,12.5 €": "bad_number",
        "2024-01-01 00:00,inf": "bad_number",
    }
    write_csv_exports(
        tmp_path,
        ("a", 2, "\n".join(["timestamp,price", *errors_by_line])),
        ("a", 2, "price\n1"),
    )
    assert import_exports(spark, str(tmp_path), f"{tmp_path}/lines").isEmpty()
    quarantined_df = spark.read.parquet(f"{tmp_path}/lines/verdict=quarantined")
    expected = [
        (0, line_no, *line_and_error)
        for line_no, line_and_error in enumerate(errors_by_line.items(), 2)
    ] + [(1, 2, "1", "bad_time")]
    assert (
        collect_sorted_tuples(
            quarantined_df.select("file_id", "line_no", "line", "problem")
        )
        == expected
    )
