"""Data quality and drift reports for validating the inputs of a run."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from priceband.functions.numeric import finite_or_null
from priceband.operators.encoding import (
    CATEGORIES,
    MIN_ROWS,
    unpivot_categories,
    add_derived_categories,
)
from priceband.operators.features import union_sources
from priceband.operators.scaling import MIN_STDDEV


def aggregate_summary_rows(
    df: DataFrame, row_specs: Iterable[Mapping[str, Column]]
) -> DataFrame:
    """Return one row per mapping of aggregates, computed in a single pass, even if ``df`` is empty."""
    structs = [
        F.struct(*(agg_expr.alias(name) for name, agg_expr in spec.items()))
        for spec in row_specs
    ]
    return df.agg(F.array(*structs).alias("rows")).select(F.inline("rows"))


def select_finite_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select ``columns`` as doubles, replacing non-finite values with null."""
    return df.select(
        *(finite_or_null(column).cast("double").alias(column) for column in columns)
    )


def column_quality(df: DataFrame) -> DataFrame:
    """Report each column's null count, non-finite count and range, with dates as days since the Unix epoch."""
    numeric_df = df.select(
        *(
            (F.unix_date(name) if dtype == "date" else F.col(name))
            .cast("double")
            .alias(name)
            for name, dtype in df.dtypes
        )
    )

    def build_quality_aggs(name: str) -> dict[str, Column]:
        finite_value = finite_or_null(name)
        return {
            "column_name": F.lit(name),
            "n_rows": F.count("*"),
            "n_null": F.count_if(F.isnull(name)),
            "n_non_finite": F.count(name) - F.count(finite_value),
            "min_value": F.min(finite_value),
            "max_value": F.max(finite_value),
        }

    return aggregate_summary_rows(numeric_df, map(build_quality_aggs, df.columns))


def calendar_mismatches(df: DataFrame) -> DataFrame:
    """Count the rows in which each calendar column disagrees with ``dt``, skipping rows where either is null."""
    date_extractors = {
        "dow": F.weekday,
        "day_of_month": F.dayofmonth,
        "week_of_year": F.weekofyear,
        "month": F.month,
    }

    def build_mismatch_aggs(name: str) -> dict[str, Column]:
        is_mismatch = F.col(name) != date_extractors[name]("dt")
        return {
            "column_name": F.lit(name),
            "checked_rows": F.count(is_mismatch),
            "mismatched_rows": F.count_if(is_mismatch),
            "first_row_id": F.min(F.when(is_mismatch, F.col("row_id"))),
        }

    return aggregate_summary_rows(df, map(build_mismatch_aggs, date_extractors))


def category_support(
    history_df: DataFrame, scoring_df: DataFrame, categories: Sequence[str] = CATEGORIES
) -> DataFrame:
    """For each category, count the scoring rows whose value is unseen, rare or frequent in the history."""
    unpivoted_df = unpivot_categories(
        add_derived_categories(union_sources(history_df, scoring_df)),
        categories,
        "source",
    )
    counts_df = unpivoted_df.groupBy("column_name", "category_value").agg(
        F.expr("count_if(source = 'history') AS seen"),
        F.expr("count_if(source = 'scoring') AS asked"),
    )

    def build_support_aggs(name: str) -> dict[str, Column]:
        def sum_where(value_expr: str, condition: str) -> Column:
            predicate = f"column_name = '{name}' AND asked > 0 AND {condition}"
            return F.expr(f"coalesce(sum({value_expr}) FILTER (WHERE {predicate}), 0)")

        return {
            "column_name": F.lit(name),
            "n_values": sum_where("1", "true"),
            "unseen_values": sum_where("1", "seen = 0"),
            "unseen_rows": sum_where("asked", "seen = 0"),
            "thin_rows": sum_where("asked", f"seen > 0 AND seen < {MIN_ROWS}"),
            "supported_rows": sum_where("asked", f"seen >= {MIN_ROWS}"),
        }

    return aggregate_summary_rows(counts_df, map(build_support_aggs, categories))


def feature_drift(
    history_df: DataFrame, scoring_df: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Report each feature's standardized mean shift and the fraction of scoring values outside the historical range."""
    stat_exprs = (
        F.array(F.avg(c), F.stddev_pop(c), F.min(c), F.max(c)) for c in features
    )
    history_stats = select_finite_values(history_df, features).agg(*stat_exprs).first()

    def build_drift_aggs(
        name: str, baseline_stats: Sequence[float | None]
    ) -> dict[str, Column]:
        mean, stddev, min_value, max_value = (
            F.lit(value).cast("double") for value in baseline_stats
        )
        scale = F.when(stddev < MIN_STDDEV, 1.0).otherwise(stddev)
        return {
            "feature": F.lit(name),
            "history_mean": mean,
            "history_std": stddev,
            "scoring_mean": F.avg(name),
            "shift": (F.avg(name) - mean) / scale,
            "outside_share": F.avg(
                (~F.col(name).between(min_value, max_value)).cast("double")
            ),
        }

    return aggregate_summary_rows(
        select_finite_values(scoring_df, features),
        map(build_drift_aggs, features, history_stats),
    )
