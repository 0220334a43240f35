"""Helpers to hash, number and annotate rows that tolerate unreliable ids and avoid column name collisions."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from priceband.operators.ranks import add_exclusive_cumsum
from priceband.operators.skew import HOT_KEY_THRESHOLD, MAX_HOT_KEYS
from priceband.storage import materialize

# A word is a run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def word_count(text: Column | str) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def byte_count(text: Column | str) -> Column:
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long")


def content_hash(*columns: Column | str) -> Column:
    """Return a null-aware 16-byte hash of ``columns``."""
    hash_inputs = [expr for column in columns for expr in (F.isnull(column), column)]
    return F.unhex(
        F.concat(
            *(
                F.lpad(F.hex(F.xxhash64(F.lit(salt), *hash_inputs)), 16, "0")
                for salt in (0, 1)
            )
        )
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def expand_struct(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of ``struct`` as a column, replacing any existing column of the same name."""
    struct_col = unique_column_name(df, "fields")
    packed = df.withColumn(struct_col, struct)
    return packed.withColumns(
        {
            field: F.col(struct_col)[field]
            for field in packed.schema[struct_col].dataType.names
        }
    ).drop(struct_col)


def join_results(df: DataFrame, key: Column, results: DataFrame) -> DataFrame:
    """Left-join ``results`` to ``df`` on the ``key`` expression. Unmatched rows get nulls.

    ``results`` must have at most one row per value of its ``key`` column.
    """
    key_col = unique_column_name(df, "key")
    values_col = unique_column_name(df, "values")
    packed = results.select("key", F.struct(*results.drop("key").columns)).toDF(
        key_col, values_col
    )
    joined = df.withColumn(key_col, key).join(packed, key_col, "left")
    return expand_struct(joined, F.col(values_col)).drop(key_col, values_col)


def join_results_with_row_number(
    df: DataFrame,
    key: Column,
    results: DataFrame,
    row_num_col: str,
    hot_key_threshold: int = HOT_KEY_THRESHOLD,
) -> DataFrame:
    """Apply ``join_results`` and add a zero-based row number per key. ``results`` must include each key's ``count``.

    To avoid skew, a hot key's rows are never shuffled to a single task. They have no distinguishing column, so they
    are materialized with their input positions and numbered by range. Their results, one row for each of a bounded
    number of hot keys, are broadcast.
    """
    key_col = unique_column_name(df, "key")
    keyed = df.withColumn(key_col, key)
    values = results.drop("count")
    numbered = keyed.withColumn(
        row_num_col,
        F.row_number().over(Window.partitionBy(key_col).orderBy(key_col)).cast("long")
        - 1,
    )
    top_keys = (
        results.filter(F.col("count") > hot_key_threshold)
        .orderBy(F.desc("count"))
        .select("key")
        .take(MAX_HOT_KEYS)
    )
    if not top_keys:
        return join_results(numbered, F.col(key_col), values).drop(key_col)

    hot_keys = [value for (value,) in top_keys]
    is_hot = F.col(key_col).isin(hot_keys)
    hot_rows = keyed.filter(is_hot).select(
        key_col, F.monotonically_increasing_id(), F.struct("*")
    )
    hot_numbered = add_exclusive_cumsum(
        materialize(hot_rows.toDF("key", "place", "row")),
        "n",
        F.lit(1),
        ["place"],
        within="key",
    )
    hot_numbered = hot_numbered.select("row.*", hot_numbered["n"].alias(row_num_col))
    hot_joined = join_results(
        hot_numbered,
        F.col(key_col),
        F.broadcast(values.filter(F.col("key").isin(hot_keys))),
    )
    return (
        join_results(numbered.filter(~is_hot), F.col(key_col), values)
        .union(hot_joined)
        .drop(key_col)
    )
