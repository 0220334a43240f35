"""Missing-value handling and numeric helpers.

The library represents missing values only as null. Spark sorts NaN above every number and propagates it
through sums, so NaN is converted to null wherever it can appear.
"""

import math
import sys
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Added to the denominator to avoid division by zero when a price is zero.
RATIO_EPSILON = 1e-6


def as_column(column: Column | str) -> Column:
    return F.col(column) if isinstance(column, str) else column


def is_finite(column: Column | str) -> Column:
    """Return true for finite values, false for NaN and infinities, and null for null."""
    return as_column(column).between(-sys.float_info.max, sys.float_info.max)


def all_finite(columns: Sequence[str]) -> Column:
    """Check that all columns are non-null and finite. Never returns null and supports Parquet predicate pushdown."""
    max_double = f"{sys.float_info.max!r}D"
    predicates = (
        f"`{c}` IS NOT NULL AND `{c}` >= -{max_double} AND `{c}` <= {max_double}"
        for c in columns
    )
    return F.expr(" AND ".join(predicates))


def finite_or_null(column: Column | str) -> Column:
    """Replace NaN and infinities with null."""
    return F.when(is_finite(column), as_column(column))


def nan_to_null(column: Column | str) -> Column:
    """Replace NaN with null, leaving infinities unchanged."""
    return F.nanvl(column, F.lit(None).cast("double"))


def null_to_false(condition: Column) -> Column:
    """Return false where ``condition`` evaluates to null, e.g. because an operand is missing."""
    return F.coalesce(condition, F.lit(False))


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / (denominator + 1e-6)``, or null if the adjusted denominator is zero."""
    return F.try_divide(numerator, as_column(denominator) + RATIO_EPSILON)


def weighted_sum(columns: Sequence[str], weights: Sequence[float]) -> Column:
    """Return the weighted sum of ``columns``, or null if any of them is null."""
    terms = (f"`{c}` * {float(w)!r}D" for c, w in zip(columns, weights, strict=True))
    return F.expr(" + ".join(terms))


def exponential_weights(count: int, rate: float = 1.0) -> list[float]:
    """Return weights proportional to ``e ** (rate * i)``, normalized to sum to one."""
    raw_weights = [math.exp(rate * i) for i in range(count)]
    return [weight / sum(raw_weights) for weight in raw_weights]


def pinball_loss(
    actual: Column | str, predicted: Column | str, alpha: Column | float
) -> Column:
    """Return the quantile loss, whose mean is minimized when ``predicted`` is the ``alpha``-quantile of ``actual``."""
    residual = as_column(actual) - as_column(predicted)
    return F.greatest(residual * alpha, residual * (alpha - 1))
