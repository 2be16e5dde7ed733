"""Helpers for composing column expressions."""

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, explode, expr, lit

ColumnOrName = Column | str


def as_column(col: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return a Column unchanged."""
    return F.col(col) if isinstance(col, str) else col


def quoted(name: str) -> Column:
    """Reference a column by its literal name, even if it contains dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each column with its mapping key, for use in ``select`` or ``agg``."""
    return [column.alias(name) for name, column in columns.items()]


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with OR. Evaluates to false if there are none."""
    return reduce(operator.or_, conditions, lit(False))


def all_not_null(column_names: Iterable[str]) -> Column:
    """Return whether all the given columns are non-null in each row.

    Use this instead of ``dropna`` on wide tables. ``dropna`` builds a single predicate over all columns, and Spark's
    constraint propagation derives a variant of it for every subset of the aliased columns.
    """
    return expr(
        " AND ".join(f"`{name}` IS NOT NULL" for name in column_names) or "true"
    )


def count_nulls(column_names: Iterable[str]) -> Column:
    """Count the nulls across the given columns in each row."""
    return expr(" + ".join(f"int(`{name}` IS NULL)" for name in column_names) or "0")


def with_pushdown_barrier(col: ColumnOrName) -> Column:
    """Wrap the expression in a generator to block predicate pushdown, so downstream filters reuse its result.

    Spark pushes a filter below a projection by inlining the projected expression, which would parse
    each string twice. A filter on a generator's output is not pushed below that generator.
    """
    return explode(array(col))
