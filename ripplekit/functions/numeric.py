"""Arithmetic on numbers and on arrays of numbers."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    array_max,
    array_min,
    coalesce,
    col,
    exp,
    expr,
    lit,
    size,
    when,
    zip_with,
)

# Longer dot products become a loop, as generated code has a size limit.
_MAX_UNROLLED_TERMS = 64


def or_zero(value: Column | str) -> Column:
    """The value, or 0 in place of null."""
    return coalesce(value, lit(0))


def is_finite(value: Column | str) -> Column:
    """True for an ordinary number; false, never null, for null, NaN and the infinities."""
    return (F.abs(value) < math.inf).eqNullSafe(True)


def is_positive(column: str) -> Column:
    """True for a finite number above zero, otherwise false."""
    return is_finite(column) & (col(column) > 0)


def all_finite(values: str) -> Column:
    """True for a non-empty array of ordinary numbers, otherwise false.

    Unlike ``forall`` this stays inside generated code: NaN sorts above infinity, and
    ``array_contains`` is null when it finds nothing in an array that holds a null.
    """
    in_range = (array_min(values) > -math.inf) & (array_max(values) < math.inf)
    return (in_range & ~array_contains(values, math.inf)).eqNullSafe(True)


def is_finite_vector(values: str, width: int) -> Column:
    """True for an array of exactly ``width`` ordinary numbers, otherwise false."""
    return all_finite(values) & (size(values) == width)


def zero_below(column: str, floor: float) -> Column:
    """The column under its own name, with 0 for values whose magnitude is below ``floor``."""
    return when(F.abs(column) < floor, 0.0).otherwise(col(column)).alias(column)


def dot(values: str, weights: Sequence[float]) -> Column:
    """The weighted sum of an array column that has one value per weight."""
    literals = [f"double('{float(weight)!r}')" for weight in weights]
    if len(literals) <= _MAX_UNROLLED_TERMS:
        return expr(
            " + ".join(
                f"`{values}`[{i}] * {literal}" for i, literal in enumerate(literals)
            )
        )
    products = zip_with(
        values,
        expr(f"array({', '.join(literals)})"),
        lambda value, weight: value * weight,
    )
    return aggregate(products, lit(0.0), lambda total, term: total + term)


def sigmoid(value: Column) -> Column:
    """The logistic function; it reaches 0 and 1 for very large arguments."""
    return 1 / (1 + exp(-value))


def squared_loss(error: Column) -> Column:
    """Half the square of a prediction error."""
    return error * error / 2
