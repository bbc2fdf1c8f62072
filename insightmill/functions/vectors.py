"""Expressions over numeric array columns."""

import math

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    array_max,
    array_min,
    count,
    expr,
    hypot,
    lit,
    transform,
    when,
    zip_with,
)

from insightmill.functions.numbers import is_finite


def all_finite(vector: Column | str) -> Column:
    """Check whether an array is non-empty and contains only finite values.

    Null elements are detected because they make ``array_contains`` return null instead of false when nothing matches.
    """
    has_no_null_or_nan = array_contains(vector, math.nan).eqNullSafe(False)
    return (
        has_no_null_or_nan & is_finite(array_max(vector)) & is_finite(array_min(vector))
    )


def l2_normalize(vector: Column | str) -> Column:
    """Scale the vector to unit L2 norm, returning null if it is null or all zeros."""
    return aggregate(
        vector,
        lit(0.0),
        hypot,
        lambda norm: when(norm > 0, transform(vector, lambda x: x / norm)),
    )


def dot(left: Column | str, right: Column | str) -> Column:
    """Return the dot product, which equals the cosine similarity for unit vectors."""
    return aggregate(
        zip_with(left, right, lambda a, b: a * b), lit(0.0), lambda acc, x: acc + x
    )


def vector_sum(col_name: str, width: int) -> Column:
    """Aggregate a group's non-null vectors into their element-wise sum, or null if there are none.

    Uses one built-in ``sum`` per dimension to allow map-side partial aggregation.
    """
    return when(
        count(col_name) > 0,
        expr(f"array({', '.join(f'sum({col_name}[{i}])' for i in range(width))})"),
    )


def divide_vector(vector: Column | str, divisor: Column) -> Column:
    """Divide each element of the vector by ``divisor``."""
    return transform(vector, lambda x: x / divisor)
