"""Strict parsers for numbers, JSON and zone codes. Invalid input yields null and never fails a task."""

import secrets

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    concat,
    from_json,
    get,
    isnull,
    lit,
    lower,
    nanvl,
    substring_index,
    transform,
    when,
)

from spotwatt.functions.columns import ColumnOrName, as_column

_DECIMAL_PATTERN = r"^\s*+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\s*+\z"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}


def nan_to_null(col: ColumnOrName) -> Column:
    """Replace NaN with null, so missing values have a single representation."""
    return nanvl(col, lit(None))


def finite_number(text: ColumnOrName) -> Column:
    """Parse a decimal string as a double, ignoring surrounding whitespace. Return null if invalid or non-finite."""
    text = as_column(text)
    number = text.try_cast("double")
    # The cast alone would also accept Java literals such as "1d" and "0x1p3".
    return when((F.abs(number) < float("inf")) & text.rlike(_DECIMAL_PATTERN), number)


def parse_json_object(text: ColumnOrName, fields_ddl: str) -> Column:
    """Parse the text into a struct. Return null unless it is exactly one JSON object matching ``fields_ddl``.

    ``from_json`` stops after the first value and ignores trailing content. Wrapping the text as the first element
    of an array forces the parser to consume all of it to reach a trailing sentinel element. The key used for both
    the array and the sentinel is randomly generated for each plan, so the input cannot spoof either.
    """
    sentinel = f"end_{secrets.token_hex(16)}"
    envelope = concat(lit(f'{{"{sentinel}":['), text, lit(f',{{"{sentinel}":true}}]}}'))
    schema = (
        f"{sentinel} ARRAY<STRUCT<{fields_ddl}, {sentinel} BOOLEAN>>, corrupt STRING"
    )

    def extract_payload(parsed: Column) -> Column:
        items = parsed[sentinel]
        is_valid = (
            isnull(parsed["corrupt"])
            & (array_size(items) == 2)
            & get(items, 1)[sentinel]
        )
        return when(is_valid, get(items, 0).dropFields(sentinel))

    # Bind the parsed envelope to a lambda variable to avoid parsing it again for each reference.
    return transform(
        array(from_json(envelope, schema, _STRICT_JSON_OPTIONS)), extract_payload
    )[0]


def zone_suffix(zone: ColumnOrName) -> Column:
    """Return the zone's column name suffix, e.g. ``de`` for ``DE_LU``."""
    return lower(substring_index(zone, "_", 1))
