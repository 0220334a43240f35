"""Target encodings: each category value is replaced by a mean of the target over its rows."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from priceband.functions.calendar import calendar_cross
from priceband.functions.draws import normal
from priceband.operators.joins import Lookup
from priceband.schema import CATEGORY_LEVELS, SEED
from priceband.storage import materialize

CATEGORIES = ("product_id", "management_group_id", *CATEGORY_LEVELS, "dow_month")
TARGET = "price_p95"

# A category value's mean and the prior have equal weight at MIN_ROWS rows. SMOOTHING sets the
# width, in rows, of the sigmoid transition between them.
MIN_ROWS = 20
SMOOTHING = 0.5

# Relative noise applied to the leave-one-out encodings of training rows to limit target leakage.
TRAINING_NOISE = 0.1

# Totals for a category with at most this many distinct values fit in 128 KB and are always broadcast.
LOW_CARDINALITY_THRESHOLD = 4096


def add_derived_categories(df: DataFrame) -> DataFrame:
    """Add ``dow_month``, the only category that is not stored in the source tables."""
    return df.withColumn("dow_month", calendar_cross())


def encoding_column_names(
    categories: Sequence[str], suffixes: Sequence[str] = ("te", "loo")
) -> list[str]:
    return [f"{category}_{suffix}" for suffix in suffixes for category in categories]


def total_column_names(category: str) -> tuple[str, str]:
    return f"_{category}_rows", f"_{category}_sum"


def unpivot_categories(
    df: DataFrame, categories: Sequence[str], *id_columns: str
) -> DataFrame:
    """Unpivot ``categories`` into ``column_name`` and ``category_value``, one row per input row and category."""
    categories_df = df.select(
        *id_columns, *(F.col(category).cast("bigint") for category in categories)
    )
    return categories_df.unpivot(
        list(id_columns), list(categories), "column_name", "category_value"
    )


def category_totals(
    df: DataFrame, categories: Sequence[str] = CATEGORIES, target: str = TARGET
) -> DataFrame:
    """Compute ``n_rows`` and ``target_sum`` for every value of every category in a single aggregation."""
    return (
        unpivot_categories(df, categories, target)
        .groupBy("column_name", "category_value")
        .agg(F.count("*").alias("n_rows"), F.sum(target).alias("target_sum"))
    )


@dataclass(frozen=True)
class CategoryEncoder:
    """Fitted smoothed-mean and leave-one-out target encoder. Null is treated as a regular category value.

    ``totals`` has a row per product, so it is kept as a DataFrame and joined through ``Lookup``.
    """

    totals: DataFrame
    value_counts: dict[str, int]
    prior: float | None
    min_rows: int = MIN_ROWS
    smoothing: float = SMOOTHING

    @classmethod
    def fit(
        cls, df: DataFrame, categories: Sequence[str] = CATEGORIES, target: str = TARGET
    ) -> "CategoryEncoder":
        return cls.from_totals(
            materialize(category_totals(df, categories, target)), categories
        )

    @classmethod
    def from_totals(
        cls, totals_df: DataFrame, categories: Sequence[str] = CATEGORIES
    ) -> "CategoryEncoder":
        """Build an encoder from the materialized output of ``category_totals``."""
        target_mean = F.sum("target_sum") / F.sum("n_rows")
        summary = (
            totals_df.groupBy("column_name").agg(F.count("*"), target_mean).collect()
        )
        cardinalities = {name: cardinality for name, cardinality, _ in summary}
        means = {name: mean for name, _, mean in summary}
        return cls(
            totals_df,
            {c: cardinalities.get(c, 0) for c in categories},
            means.get(categories[-1]),
        )

    def statistics(self) -> DataFrame:
        """Return one row per category value with its target mean and the encodings applied to new rows."""
        count = F.col("n_rows")
        total = F.col("target_sum")
        return self.totals.select(
            "column_name",
            "category_value",
            "n_rows",
            (total / count).alias("target_mean"),
            self._prior().alias("prior"),
            self._smoothed_mean(count, total).alias("target_code"),
            self._plain_mean(count, total).alias("scoring_code"),
        )

    def encode_history(self, df: DataFrame, target: str = TARGET) -> DataFrame:
        """Encode the rows the encoder was fitted on.

        ``<category>_te`` is the smoothed mean; ``<category>_loo`` is the leave-one-out mean.
        """
        return self._encode(df, F.col(target))

    def encode_scoring(self, df: DataFrame) -> DataFrame:
        """Encode new rows, with the smoothed mean as ``_te`` and the unsmoothed mean as ``_loo``."""
        return self._encode(df, None)

    def totals_of(self, category: str) -> DataFrame:
        """Return one category's totals. Encoding skips the join if the input already has these columns."""
        totals_df = self.totals.filter(F.col("column_name") == category)
        return totals_df.select("category_value", "n_rows", "target_sum").toDF(
            category, *total_column_names(category)
        )

    def _encode(self, df: DataFrame, excluded_target: Column | None) -> DataFrame:
        joined_df, encodings = df, {}
        for category, cardinality in self.value_counts.items():
            count_col, sum_col = total_column_names(category)
            if count_col not in df.columns:
                totals_lookup = Lookup(
                    self.totals_of(category),
                    [category],
                    cardinality,
                    match_nulls=True,
                    broadcast_rows=LOW_CARDINALITY_THRESHOLD,
                )
                joined_df = totals_lookup.attach(joined_df)
            encodings[f"{category}_te"] = self._smoothed_mean(
                F.col(count_col), F.col(sum_col)
            )
            encodings[f"{category}_loo"] = self._plain_mean(
                F.col(count_col), F.col(sum_col), excluded_target
            )
        return joined_df.withColumns(encodings).select(
            *df.columns, *encoding_column_names(list(self.value_counts))
        )

    def _prior(self) -> Column:
        return F.lit(self.prior).cast("double")

    def _smoothed_mean(self, count: Column, total: Column) -> Column:
        """Return the target mean, shrunk towards the prior for rare values (Micci-Barreca, 2001)."""
        prior = self._prior()
        weight = 1 / (1 + F.exp((self.min_rows - count) / self.smoothing))
        return F.coalesce(weight * (total / count) + (1 - weight) * prior, prior)

    def _plain_mean(
        self, count: Column, total: Column, excluded_target: Column | None = None
    ) -> Column:
        mean = (
            total / count
            if excluded_target is None
            else (total - excluded_target) / (count - 1)
        )
        return F.when(count > 1, mean).otherwise(self._prior())


def apply_gaussian_noise(
    column: str, sigma: float = TRAINING_NOISE, seed: int = SEED
) -> Column:
    """Multiply ``column`` by Gaussian noise with mean 1, sampled independently for each row and column."""
    return F.col(column) * (normal(seed, column, "row_id") * sigma + 1)
