"""Calendar features derived from the calendar columns in the source data (Monday is 0)."""

import math
from collections.abc import Sequence

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F


def cyclical_encode(column: str, period: int) -> tuple[Column, Column]:
    """Encode a periodic column as sine and cosine, so that the end of the period is adjacent to its start."""
    angle = F.col(column) * (2 * math.pi) / period
    return F.sin(angle), F.cos(angle)


def month_bucket(month_col: str = "month", bucket_size: int = 4) -> Column:
    """Return ``floor(month / bucket_size)``. By default, January-March is bucket 0 and only December is bucket 3."""
    return F.floor(F.col(month_col) / bucket_size).cast("int")


def weekend_flag(dow_col: str = "dow", weekend_days: Sequence[int] = (5, 6)) -> Column:
    """Return 1 for weekend days and 0 otherwise, including when the day is null."""
    return F.when(F.col(dow_col).isin(*weekend_days), 1).otherwise(0)


def calendar_cross(dow_col: str = "dow", month_col: str = "month") -> Column:
    """Return the feature cross of day of week and month, encoded as ``100 * dow + month``."""
    return F.col(dow_col).cast("bigint") * 100 + F.col(month_col)


def days_since(origin: date | None, time_col: str = "dt") -> Column:
    """Count whole 24-hour periods from ``origin`` to a date or naive timestamp; negative before ``origin``."""
    elapsed = F.col(time_col).cast("timestamp_ntz") - F.lit(
        origin and origin.isoformat()
    ).cast("timestamp_ntz")
    days = F.extract(F.lit("DAY"), elapsed)
    return days - (elapsed < F.make_dt_interval(days)).cast("int")
