"""Helpers for building small inputs and comparing results."""

from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from spotwatt.market import MEASURE_COLUMNS
from spotwatt.sources.storage import create_small_dataframe
from spotwatt.sources.tables import SCHEMAS, table_path

START = datetime(2024, 1, 1, tzinfo=UTC)


def hour(number):
    """Return the UTC timestamp `number` hours after the start of 2024."""
    return START + timedelta(hours=number)


def parse_utc(text):
    """Parse an ISO 8601 string as a UTC timestamp."""
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def make_df(spark, ddl, *rows):
    """Create a DataFrame from a DDL schema and row tuples."""
    names = StructType.fromDDL(ddl).names
    return create_small_dataframe(
        spark, [dict(zip(names, row, strict=True)) for row in rows], ddl
    )


def make_prices_df(spark, **zones):
    """Create a DataFrame of hourly prices per zone, from the start of 2024."""
    rows = [
        (zone, hour(offset), price)
        for zone, prices in zones.items()
        for offset, price in enumerate(prices)
    ]
    return make_df(spark, "zone STRING, ts TIMESTAMP, price DOUBLE", *rows)


def evaluate_column_function(spark, function, data_type, values):
    """Apply a column function to the values and return the results as a list."""
    df = make_df(spark, f"value {data_type}", *[(value,) for value in values])
    return df.select(function(df["value"])).toArrow()[0].to_pylist()


def collect_sorted_tuples(df, *sort_columns):
    """Collect rows as tuples, sorted by the given columns (all columns by default)."""
    table = df.toArrow()
    table = table.sort_by(
        [(name, "ascending") for name in sort_columns or table.column_names]
    )
    return [tuple(row.values()) for row in table.to_pylist()]


def collect_column(df, name):
    """Collect a column's values, sorted by zone and timestamp."""
    return to_sorted_arrow(df)[name].to_pylist()


def to_sorted_arrow(df):
    """Convert a DataFrame to an Arrow table sorted by zone and timestamp."""
    return df.toArrow().sort_by([("zone", "ascending"), ("ts", "ascending")])


def generate_market_data(row_counts, seed=0):
    """Generate complete hourly market data per zone in pandas. Price correlates with load; the rest is noise."""
    rng = np.random.default_rng(seed)
    zone_pdfs = [
        pd.DataFrame({"zone": zone, "ts": [hour(h) for h in range(n)]})
        for zone, n in row_counts.items()
    ]
    market = pd.concat(zone_pdfs, ignore_index=True)
    market["seq"] = rng.permutation(len(market))
    market[list(MEASURE_COLUMNS)] = rng.uniform(
        0, 100, (len(market), len(MEASURE_COLUMNS))
    )
    market["load_forecast"] *= 100
    market["price"] = 0.02 * market["load_forecast"] + rng.normal(0, 2, len(market))
    return market


def from_pandas(spark, pdf):
    """Convert a pandas DataFrame to a Spark DataFrame, mapping NaN to null."""
    return spark.createDataFrame(pa.Table.from_pandas(pdf, preserve_index=False))


def append_to_table(data_dir, name, rows):
    """Append one Parquet file to a landing table. Accepts an Arrow table or dicts, which may omit columns."""
    if not isinstance(rows, pa.Table):
        rows = pa.Table.from_pylist(
            rows, to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
        )
    table_dir = Path(table_path(str(data_dir), name))
    table_dir.mkdir(parents=True, exist_ok=True)
    # Write then rename so a running stream never reads a partial file; Spark skips underscore-prefixed names.
    pq.write_table(rows, table_dir / "_landing")
    (table_dir / "_landing").rename(
        table_dir / f"part-{len(list(table_dir.iterdir())):03}.parquet"
    )


def get_file_mtimes(directory):
    """Return the modification time of every file under the directory, keyed by path."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(directory).rglob("*")
        if path.is_file()
    }


@contextmanager
def settings_of(spark, values):
    """Override library settings or Spark config keys inside the block, and unset them on exit."""
    values = {
        getattr(setting, "key", setting): str(value)
        for setting, value in values.items()
    }
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in values:
            spark.conf.unset(key)


def run_sql(sql, data_dir):
    """Run a DuckDB query against the tables in `data_dir` and return an Arrow table."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(table_path(str(data_dir), name))
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {name} AS FROM read_parquet('{files}')"
                )
        return pa.table(connection.sql(sql))


def assert_matches_sql(df, sql, data_dir):
    """Assert that a DataFrame matches the result of running `sql` against the tables in `data_dir`."""
    assert_same_rows(df.toArrow(), run_sql(sql, data_dir))


def assert_same_rows(actual, expected):
    """Assert that two Arrow tables have the same columns, types and rows, in any row order, within float tolerance."""
    assert actual.column_names == expected.column_names
    assert len(actual) == len(expected)
    scalar_fields = [field for field in actual.schema if not field.type.num_fields]
    sort_keys = [
        (f.name, "ascending")
        for f in sorted(scalar_fields, key=lambda f: pa.types.is_floating(f.type))
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        _assert_same_column(name, actual[name], expected[name])


def _assert_same_column(name, actual, expected):
    assert actual.is_null().equals(expected.is_null()), f"nulls differ in {name}"
    if pa.types.is_map(actual.type):
        assert actual.to_pylist() == expected.to_pylist(), name
    elif pa.types.is_list(actual.type):
        _assert_same_column(
            name, pc.list_value_length(actual), pc.list_value_length(expected)
        )
        _assert_same_column(name, pc.list_flatten(actual), pc.list_flatten(expected))
    elif pa.types.is_timestamp(actual.type):
        np.testing.assert_array_equal(
            actual.to_numpy(), expected.to_numpy(), err_msg=name
        )
    elif pa.types.is_floating(actual.type):
        np.testing.assert_allclose(
            actual.to_numpy(), expected.to_numpy(), rtol=1e-9, atol=1e-9, err_msg=name
        )
    else:
        assert actual.type == expected.type, name
        np.testing.assert_array_equal(
            actual.to_numpy(), expected.to_numpy(), err_msg=name
        )


def rmse(errors):
    """Return the root mean squared error."""
    return float(np.sqrt(np.mean(np.square(errors))))
