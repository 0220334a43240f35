"""Missing value detection and imputation."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from priceband.functions.numeric import all_finite, finite_or_null
from priceband.operators.quantiles import Quantile, exact_quantiles
from priceband.schema import PRICES


def nullify_non_finite(df: DataFrame) -> DataFrame:
    """Replace NaN and infinities with null in every double column."""
    return df.withColumns(
        {name: finite_or_null(name) for name, dtype in df.dtypes if dtype == "double"}
    )


def priced_rows(history_df: DataFrame) -> DataFrame:
    """Return the rows where both prices are finite. Only these can be used for training."""
    return history_df.filter(all_finite(PRICES))


def fill_constant(df: DataFrame, columns: Sequence[str], value: float) -> DataFrame:
    """Replace null and NaN in ``columns`` with ``value``."""
    return df.fillna(value, list(columns))


def fill_median(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Impute nulls with each column's exact global median, casting the columns to double.

    ``df`` is scanned more than once, so it should be materialized or cheap to recompute.
    """
    medians = exact_quantiles(df, [Quantile(column, 0.5) for column in columns])
    return df.withColumns(
        {
            column: F.coalesce(F.col(column).cast("double"), F.lit(median))
            for (column, _), median in medians.items()
        }
    )
