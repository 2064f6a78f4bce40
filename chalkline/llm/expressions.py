"""Shared column expressions for corpus operators, with no built-in Spark equivalent."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import aggregate, array, get, lit, split, transform, when


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once per row.

    An expression referenced inside a ``transform`` or ``filter`` lambda is re-evaluated for every
    element, even if it was selected as a column first, because the optimizer inlines it. On long texts
    that turns linear work into quadratic work. An enclosing lambda's variable is never inlined.
    """
    return transform(array(value), func)[0]


def constant_array(values: Sequence[int]) -> Column:
    """Build a large integer array from a single literal; ``lit`` would make one JVM call per element."""
    if not values:
        return array().cast("array<bigint>")
    return split(lit(",".join(map(str, values))), ",").cast("array<bigint>")


def bucket_index(value: Column, boundaries: Sequence[int]) -> Column:
    """Count the ascending ``boundaries`` that are at most ``value``, using binary search. Returns 0 for null."""
    boundary_array = constant_array(boundaries)
    steps = [1 << bit for bit in reversed(range(max(1, len(boundaries).bit_length())))]
    return aggregate(
        lit(steps),
        lit(0),
        lambda index, step: when(
            get(boundary_array, index + step - 1) <= value, index + step
        ).otherwise(index),
    )
