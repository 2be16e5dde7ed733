"""Parse raw CSV exports, stored one file per row, whose headers vary between files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_position,
    array_size,
    col,
    get,
    isnotnull,
    isnull,
    posexplode,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from spotwatt.functions.columns import with_pushdown_barrier
from spotwatt.functions.parsing import finite_number
from spotwatt.functions.times import parse_instant
from spotwatt.market import MEASURE_COLUMNS
from spotwatt.operators.lookup import join_summary

_LINE_ID = ("file_id", "line_no", "zone")
_TIME_HEADER = "timestamp"
_NULL_VALUES = ("", "NaN")


def filter_latest_layout(files_df: DataFrame) -> DataFrame:
    """Keep the files with each zone's highest ``layout_no``, even if other zones use a newer layout."""
    latest_layout_df = files_df.groupBy("zone").agg(F.max("layout_no").alias("newest"))
    joined_df = join_summary(files_df, latest_layout_df, ["zone"], salt_by="file_id")
    return joined_df.where(col("layout_no") == col("newest")).drop("newest")


def parse_lines(files_df: DataFrame) -> DataFrame:
    """Parse each data line using its file's header, setting ``problem`` on invalid lines.

    Measures missing from a header are null and unknown columns are ignored, so all files share one schema.
    The raw ``line`` is kept only for invalid lines.
    """
    lines_df = _extract_data_lines(files_df).withColumn("cells", split("line", ","))
    raw_columns = {
        "time_text": get("cells", col("time_at")),
        "texts": transform("measures_at", lambda position: get("cells", position)),
    }
    parsed_columns = {
        "ts": parse_instant("time_text"),
        "values": transform("texts", finite_number),
    }
    parse_failures = zip_with(
        "texts",
        "values",
        lambda text, value: value.isNull() & ~text.isin(*_NULL_VALUES),
    )
    error_reason = (
        when(array_size("cells") != col("n_columns"), "cell_count")
        .when(isnull("ts"), "bad_time")
        .when(array_contains(parse_failures, True), "bad_number")
    )
    return (
        lines_df.withColumns(raw_columns)
        .withColumns(parsed_columns)
        .withColumn("problem", error_reason)
        .select(
            *_LINE_ID,
            "ts",
            *[
                get("values", position).alias(name)
                for position, name in enumerate(MEASURE_COLUMNS)
            ],
            "problem",
            when(isnotnull("problem"), col("line")).alias("line"),
        )
    )


def select_valid_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the valid lines as market rows."""
    return parsed_df.where(isnull("problem")).drop("problem", "line")


def _extract_data_lines(files_df: DataFrame) -> DataFrame:
    """Explode files into non-empty data lines, each with its header's timestamp and measure column positions."""
    header = split(get("lines", 0), ",")
    layout = struct(
        array_size(header).alias("n_columns"),
        (array_position(header, _TIME_HEADER) - 1).cast("int").alias("time_at"),
        array(*[array_position(header, name) - 1 for name in MEASURE_COLUMNS])
        .cast("array<int>")
        .alias("measures_at"),
    )
    return (
        files_df.select(
            "file_id",
            "zone",
            with_pushdown_barrier(split("body", r"\r?\n")).alias("lines"),
        )
        .withColumn("layout", with_pushdown_barrier(layout))
        .select(
            "file_id",
            "zone",
            "layout.*",
            posexplode("lines").alias("line_index", "line"),
        )
        .where((col("line_index") > 0) & (col("line") != ""))
        .withColumn("line_no", col("line_index") + 1)
    )
