"""Forecast accuracy metrics that support partial aggregation, so each group is reduced before the shuffle."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    covar_pop,
    greatest,
    least,
    lit,
    sqrt,
    stddev_pop,
    try_divide,
    var_pop,
    when,
)

from spotwatt.functions.columns import ColumnOrName, as_column
from spotwatt.market import EPSILON


def mae(error: ColumnOrName) -> Column:
    """Compute the mean absolute error."""
    return avg(F.abs(error))


def mse(error: ColumnOrName) -> Column:
    """Compute the mean squared error."""
    error = as_column(error)
    return avg(error * error)


def rmse(error: ColumnOrName) -> Column:
    """Compute the root mean squared error."""
    return sqrt(mse(error))


def r2(actual: ColumnOrName, error: ColumnOrName) -> Column:
    """Compute R-squared. If the actuals have zero variance, return 1 for an exact forecast and 0 otherwise."""
    is_exact = rmse(error) < EPSILON
    r_squared = 1 - try_divide(mse(error), var_pop(actual))
    return when(F.min(actual) == F.max(actual), is_exact.cast("double")).otherwise(
        r_squared
    )


def regression_metrics(actual: ColumnOrName, predicted: ColumnOrName) -> list[Column]:
    """Return the ``mae``, ``rmse`` and ``r2`` aggregates. Expects rows where both values are non-null."""
    error = as_column(predicted) - as_column(actual)
    return [
        mae(error).alias("mae"),
        rmse(error).alias("rmse"),
        r2(actual, error).alias("r2"),
    ]


def rmse_of_constant(constant: Column, mean: Column, variance: Column) -> Column:
    """Compute the RMSE of a constant prediction from the mean and population variance of the actuals."""
    return sqrt(variance + F.pow(mean - constant, 2))


def correlation(x: ColumnOrName, y: ColumnOrName) -> Column:
    """Compute the Pearson correlation, or null if either column is constant (where ``corr`` would divide by zero)."""
    has_variance = least(F.max(x) - F.min(x), F.max(y) - F.min(y)) >= EPSILON
    coefficient = try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))
    return when(has_variance, greatest(lit(-1.0), least(lit(1.0), coefficient)))
