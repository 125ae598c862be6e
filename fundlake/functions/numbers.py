"""Numeric string parsing and null-safe arithmetic helpers."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark's cast also accepts NaN, Infinity, hexadecimal and a trailing d or f, none of which is a valid price.
DECIMAL_PATTERN = r"\A *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *\z"


def to_number_sql(string_expr: str) -> str:
    """Build SQL that casts ``string_expr`` to a double, or to null if it is not a finite decimal number."""
    cast_expr = f"try_cast({string_expr} AS double)"
    is_decimal = f"{string_expr} RLIKE r'{DECIMAL_PATTERN}'"
    return f"CASE WHEN {is_decimal} AND abs({cast_expr}) < double('Infinity') THEN {cast_expr} END"


def to_number(column: str) -> Column:
    """Cast a string column to double. Blank and malformed values such as ``-`` or ``1,234`` become null."""
    return F.expr(to_number_sql(f"`{column}`"))


def null_to_zero(value: Column | str) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0))


def total(value: Column | str) -> Column:
    """Sum a column, returning 0 instead of null for empty or all-null input."""
    return null_to_zero(F.sum(value))


def clip(value: Column | str, low: Column | str, high: Column | str) -> Column:
    """Clamp a value to ``[low, high]``. Null becomes ``low``."""
    return F.least(F.greatest(value, low), high)
