"""Deduplication and upserts for corrections and late-arriving data."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from priceband.operators.joins import Lookup
from priceband.operators.missing import nullify_non_finite
from priceband.schema import DATA_COLUMNS

PRODUCT_DAY = ("product_id", "dt")


def has_product_day() -> Column:
    return F.col("product_id").isNotNull() & F.col("dt").isNotNull()


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], version_col: str
) -> DataFrame:
    """Return the full row with the highest ``version_col`` for each key.

    Implemented as an aggregation, so keys with many versions are reduced before the shuffle and
    streaming DataFrames are supported.
    """
    value_cols = [name for name in df.columns if name not in keys]
    latest_df = df.groupBy(*keys).agg(
        F.max_by(F.struct(*value_cols), version_col).alias("newest")
    )
    return latest_df.select(
        *(name if name in keys else f"newest.{name}" for name in df.columns)
    )


def get_latest_updates(updates_df: DataFrame) -> DataFrame:
    """Return the latest update for each product-day, dropping updates with a null product or date."""
    valid_df = nullify_non_finite(
        updates_df.filter(has_product_day()).select("update_id", *DATA_COLUMNS)
    )
    return get_latest_per_key(valid_df, PRODUCT_DAY, "update_id")


def get_updated_products(updates_df: DataFrame) -> DataFrame:
    """Return the distinct products that have an update with a non-null merge key."""
    return updates_df.filter(has_product_day()).select("product_id").distinct()


def add_origin_columns(df: DataFrame, origin: str, id_column: str) -> DataFrame:
    """Select the lineage columns ``origin`` and ``origin_id``, followed by the data columns."""
    lineage_cols = [F.lit(origin).alias("origin"), F.col(id_column).alias("origin_id")]
    return nullify_non_finite(df.select(*lineage_cols, *DATA_COLUMNS))


def upsert_product_days(target_df: DataFrame, changes: Lookup) -> DataFrame:
    """Upsert ``changes`` into ``target_df``, replacing all existing rows with the same product-day."""
    return changes.lacking(target_df, row_key="origin_id").unionByName(changes.table)
