"""Expressions over embedding arrays."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    array_max,
    array_min,
    array_repeat,
    expr,
    lit,
    sqrt,
    when,
    zip_with,
)

from shopsignal.schemas import EMBEDDING_SIZE


def is_embedding(vector: Column, size: int = EMBEDDING_SIZE) -> Column:
    """Check whether ``vector`` consists of exactly ``size`` finite numbers."""
    # NaN sorts above infinity, and array_contains returns null if there is no match and any element is null.
    is_finite = (array_max(vector) < math.inf) & ~array_contains(
        vector, lit(-math.inf).cast("float")
    )
    return ((F.size(vector) == size) & is_finite).eqNullSafe(True)


def is_nonzero_vector(vector: Column) -> Column:
    """Check whether any element is nonzero."""
    return (array_max(vector) > 0) | (array_min(vector) < 0)


def norm(vector: Column) -> Column:
    """Compute the Euclidean (L2) norm in double precision."""
    return sqrt(
        aggregate(vector.cast("array<double>"), lit(0.0), lambda acc, x: acc + x * x)
    )


def unit(vector: Column) -> Column:
    """Normalise ``vector`` to unit length. A zero vector is left unchanged."""
    # array_repeat evaluates the norm once; inside the lambda it would be evaluated per element.
    norms = array_repeat(norm(vector), F.size(vector))
    return zip_with(
        vector, norms, lambda x, l2_norm: when(l2_norm > 0, x / l2_norm).otherwise(0.0)
    )


def distance(left: Column, right: Column) -> Column:
    """Compute the Euclidean distance between two vectors."""
    return norm(zip_with(left, right, lambda a, b: a - b))


def vector_sum(column: str, size: int, weight: str = "1") -> Column:
    """Compute the weighted sum of a group's vectors. Scalar sums allow partial aggregation before the shuffle."""
    sums = (f"sum(double({column}[{i}]) * {weight})" for i in range(size))
    return expr(f"array({', '.join(sums)})")


def vector_mean(column: str, size: int) -> Column:
    """Compute the element-wise mean of a group's vectors."""
    means = (f"sum(double({column}[{i}])) / count(*)" for i in range(size))
    return expr(f"array({', '.join(means)})")
