"""Small static lookups implemented as CASE expressions to avoid a join or broadcast."""

from collections.abc import Iterable, Mapping
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F


def _build_case_when(cases: Iterable[tuple[Column, Any]], default: Any) -> Column:
    case_expr = None
    for condition, result in cases:
        case_expr = (
            F.when(condition, result)
            if case_expr is None
            else case_expr.when(condition, result)
        )
    return F.lit(default) if case_expr is None else case_expr.otherwise(default)


def lookup(key_col: str, mapping: Mapping[Any, Any], default: Any = None) -> Column:
    """Look up a column's values in ``mapping``, returning ``default`` for null or unknown keys."""
    column = F.col(key_col)
    return _build_case_when(
        ((column == key, value) for key, value in mapping.items()), default
    )


def band(value_col: str, upper_bounds: Mapping[str, float], default: str) -> Column:
    """Return the label of the first bin whose exclusive upper bound exceeds the value, otherwise ``default``."""
    column = F.col(value_col)
    return _build_case_when(
        ((column < bound, label) for label, bound in upper_bounds.items()), default
    )
