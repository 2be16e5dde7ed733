"""Price clipping and the log transform applied to the training target."""

from pyspark.sql import Column
from pyspark.sql.functions import expm1, greatest, isnotnull, least, lit, log1p, when

from spotwatt.functions.columns import ColumnOrName, as_column
from spotwatt.market import PRICE_FLOOR, TARGET_OFFSET


def clip_bounds(cap: ColumnOrName, floor: float = PRICE_FLOOR) -> tuple[Column, Column]:
    """Return the floor and the cap in ascending order. A null cap means no upper bound."""
    floor_col = lit(float(floor))
    return least(floor_col, cap), when(isnotnull(cap), greatest(floor_col, cap))


def clip(price: ColumnOrName, cap: ColumnOrName, floor: float = PRICE_FLOOR) -> Column:
    """Clip the price to the range given by :func:`clip_bounds`. Nulls are preserved."""
    price, (lower, upper) = as_column(price), clip_bounds(cap, floor)
    return when(price < lower, lower).when(price > upper, upper).otherwise(price)


def to_log_scale(target: ColumnOrName, offset: float = TARGET_OFFSET) -> Column:
    """Compute the label ``ln(target + offset + 1)``, or null where the logarithm is undefined."""
    return log1p(as_column(target) + offset)


def from_log_scale(label: ColumnOrName, offset: float = TARGET_OFFSET) -> Column:
    """Convert a log-scale label or prediction back to a price."""
    return expm1(label) - offset
