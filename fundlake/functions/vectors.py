"""Validation and arithmetic for embedding vectors."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_valid_vector(column: str, dimensions: int | None = None) -> Column:
    """Check that a vector is valid for cosine similarity: finite, non-zero and of size ``dimensions`` if given."""
    # NaN sorts above infinity, and array_contains returns null if there is no match and the array contains a null.
    min_value = F.array_min(column)
    max_value = F.array_max(column)
    is_finite = (
        (min_value > -math.inf)
        & (max_value < math.inf)
        & ~F.array_contains(column, math.inf)
    )
    is_valid = is_finite & ((min_value != 0) | (max_value != 0))
    if dimensions is not None:
        is_valid = (F.size(column) == dimensions) & is_valid
    return F.coalesce(is_valid, F.lit(False))


def unit_vector(column: str) -> Column:
    """L2-normalise a non-zero vector in double precision."""
    normalize_expr = f"squares -> transform({column}, x -> x / sqrt(squares))"
    return F.expr(
        f"aggregate({column}, 0D, (squares, x) -> squares + double(x) * x, {normalize_expr})"
    )


def euclidean_distance(left: Column | str, right: Column | str) -> Column:
    """Compute the Euclidean distance between two vectors of the same dimension."""
    squared_diffs = F.zip_with(left, right, lambda a, b: (a - b) * (a - b))
    return F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x))


def mean_vector(column: str, dimensions: int) -> Column:
    """Aggregate a group's vectors into their element-wise mean."""
    return F.expr(
        f"array({', '.join(f'avg({column}[{i}])' for i in range(dimensions))})"
    )
