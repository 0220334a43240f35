"""Line-by-line parsing of incoming CSV files, stored one per row as ``(file_id, content)``.

Spark's CSV reader is unsuitable here: every file has its own column order, and each malformed line
must be reported with its line number and rejection reason. The rules are SQL expressions instead.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from priceband.operators.missing import nullify_non_finite
from priceband.sources.csv_syntax import is_well_quoted, parse_value, split_fields

# Tokens that upstream producers may write for a missing or non-finite value.
NULL_TOKENS = ("", "NA", "N/A", "NaN", "nan", "NULL", "null", "inf", "-inf")


def parse_csv_files(
    files_df: DataFrame, columns: Mapping[str, str], required: Sequence[str] = ()
) -> DataFrame:
    """Return one row per non-empty data line, with ``file_id, line_no, raw_line, reason`` and ``columns``.

    ``reason`` is null for a valid line. Otherwise it is the first match among ``bad_header``,
    ``bad_quote``, ``extra_fields``, ``bad_value`` and ``missing_<column>`` for a ``required``
    column. Short lines are padded with nulls.
    """
    lines_df = _extract_data_lines(files_df, list(columns)).withColumn(
        "fields", split_fields(F.col("raw_line"))
    )
    text_cols = {
        f"{name}_text": F.expr(f"trim(get(fields, positions[{i}] - 1))")
        for i, name in enumerate(columns)
    }
    typed_cols = {
        name: parse_value(f"{name}_text", dtype) for name, dtype in columns.items()
    }
    has_bad_value = " OR ".join(
        f"(`{name}` IS NULL AND `{name}_text` NOT IN {NULL_TOKENS})" for name in columns
    )
    reason = (
        F.when(~F.col("header_ok"), "bad_header")
        .when(~is_well_quoted(F.col("raw_line")), "bad_quote")
        .when(F.size("fields") > F.col("header_size"), "extra_fields")
        .when(F.expr(has_bad_value), "bad_value")
    )
    for name in required:
        reason = reason.when(F.col(name).isNull(), f"missing_{name}")
    typed_df = nullify_non_finite(
        lines_df.withColumns(text_cols).withColumns(typed_cols)
    )
    return typed_df.select(
        "file_id", "line_no", "raw_line", reason.alias("reason"), *columns
    )


def get_accepted_lines(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.filter(F.col("reason").isNull()).drop("raw_line", "reason")


def get_rejected_lines(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.filter(F.col("reason").isNotNull()).select(
        "file_id", "line_no", "reason", "raw_line"
    )


def _extract_data_lines(files_df: DataFrame, column_names: list[str]) -> DataFrame:
    """Explode files into data lines, with the 1-based ``positions`` of ``column_names`` in each file's header.

    Lines are rebalanced before parsing, so a very large file is spread across many tasks.
    """
    lines = F.split(F.regexp_replace("content", r"\A\x{FEFF}", ""), r"\r?\n")
    header_line = F.get("lines", 0)
    positions = F.transform(
        F.lit(column_names), lambda name: F.array_position("header", name).cast("int")
    )
    return (
        files_df.select("file_id", lines.alias("lines"))
        .withColumn("header", split_fields(header_line))
        .withColumns({"positions": positions, "header_size": F.size("header")})
        .withColumn(
            "header_ok", is_well_quoted(header_line) & (F.array_min("positions") > 0)
        )
        .select("*", F.posexplode_outer("lines").alias("line_no", "raw_line"))
        .drop("lines", "header")
        .filter("line_no > 0 AND raw_line != ''")
        .withColumn("line_no", F.col("line_no") + 1)
        .hint("rebalance", "file_id", "line_no")
    )
