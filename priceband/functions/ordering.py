"""Sort keys and latest-value aggregates for a product's history."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# ``row_id`` breaks ties within a day, preserving input order.
TIME_ORDER = ("dt", "row_id")


def sort_key(columns: Sequence[str] = TIME_ORDER) -> Column:
    """Build a struct that sorts rows by ``columns``, ascending with nulls last."""
    fields = (f"`{c}` IS NULL AS `{c}_missing`, `{c}`" for c in columns)
    return F.expr(f"struct({', '.join(fields)})")


def last_non_null(column: str, order_by: Sequence[str] = TIME_ORDER) -> Column:
    """Return an aggregate for the last non-null value of ``column``, ordered by ``order_by``."""
    return F.max_by(column, F.when(F.col(column).isNotNull(), sort_key(order_by)))
