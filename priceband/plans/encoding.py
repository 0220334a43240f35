"""Categorical encoding jobs: target encoding, standardization and PCA.

All state is fitted on history rows with valid prices, so scoring rows never leak into it.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from priceband.operators.encoding import (
    CATEGORIES,
    CategoryEncoder,
    encoding_column_names,
    apply_gaussian_noise,
    add_derived_categories,
)
from priceband.operators.features import union_sources
from priceband.operators.missing import priced_rows
from priceband.operators.scaling import PrincipalComponents, Scaler
from priceband.sources.tables import (
    create_literal_table,
    read_history,
    read_scoring,
    write_table,
)
from priceband.storage import materialize, make_unique_path

__all__ = [
    "category_statistics",
    "target_encoding",
    "leave_one_out_history",
    "leave_one_out_scoring",
    "standardize_encodings",
    "encoding_components",
    "encoding_component_scores",
]

SMOOTHED_COLUMNS = encoding_column_names(CATEGORIES, ["te"])
LEAVE_ONE_OUT_COLUMNS = encoding_column_names(CATEGORIES, ["loo"])
ENCODED_COLUMNS = SMOOTHED_COLUMNS + LEAVE_ONE_OUT_COLUMNS


def category_statistics(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the row count, mean ``price_p95`` and encodings of every category value."""
    _, encoder = _fit_encoder(spark, data_dir)
    return write_table(
        encoder.statistics(),
        f"{out_dir or make_unique_path(spark, 'encoding')}/category_statistics",
    )


def target_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each category as its mean ``price_p95``, smoothed towards the global mean for rare values."""
    history_df, encoder = _fit_encoder(spark, data_dir)
    combined_df = union_sources(
        history_df, add_derived_categories(read_scoring(spark, data_dir))
    )
    return encoder.encode_scoring(combined_df).select(
        "source", "row_id", *SMOOTHED_COLUMNS
    )


def leave_one_out_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each history row's categories as the leave-one-out mean ``price_p95``, with and without noise."""
    history_df, encoder = _fit_encoder(spark, data_dir)
    noisy_cols = [
        apply_gaussian_noise(column).alias(f"{column}_noisy")
        for column in LEAVE_ONE_OUT_COLUMNS
    ]
    return encoder.encode_history(history_df).select(
        "row_id", *LEAVE_ONE_OUT_COLUMNS, *noisy_cols
    )


def leave_one_out_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each scoring row's categories as their unsmoothed history mean, given at least two history rows."""
    _, encoder = _fit_encoder(spark, data_dir)
    return encoder.encode_scoring(
        add_derived_categories(read_scoring(spark, data_dir))
    ).select("row_id", *LEAVE_ONE_OUT_COLUMNS)


def standardize_encodings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize the twelve encoded columns of history and scoring rows using history statistics."""
    encoder, history_df, scaler = _fit_encoder_and_scaler(spark, data_dir)
    return scaler.transform(
        _union_encoded_scoring(spark, data_dir, encoder, history_df)
    ).drop(*ENCODED_COLUMNS)


def encoding_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the loadings of the principal components that explain 95% of the standardized encodings' variance."""
    _, history_df, scaler = _fit_encoder_and_scaler(spark, data_dir)
    pca = PrincipalComponents.fit(scaler.transform(history_df), scaler.outputs)
    rows = [
        (component, feature, loading, variance_ratio)
        for component, (loadings, variance_ratio) in enumerate(
            zip(pca.loadings, pca.variance_shares, strict=True)
        )
        for feature, loading in zip(ENCODED_COLUMNS, loadings, strict=True)
    ]
    return create_literal_table(
        spark,
        rows,
        "component int, feature string, loading double, variance_share double",
    )


def encoding_component_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project history and scoring rows onto the principal components of the standardized encodings."""
    encoder, history_df, scaler = _fit_encoder_and_scaler(spark, data_dir)
    pca = PrincipalComponents.fit(scaler.transform(history_df), scaler.outputs)
    scaled_df = scaler.transform(
        _union_encoded_scoring(spark, data_dir, encoder, history_df)
    )
    return scaled_df.select(
        "source", "row_id", F.posexplode(pca.scores()).alias("component", "score")
    )


def _fit_encoder(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, CategoryEncoder]:
    history_df = add_derived_categories(priced_rows(read_history(spark, data_dir)))
    return history_df, CategoryEncoder.fit(history_df)


def _fit_encoder_and_scaler(
    spark: SparkSession, data_dir: str
) -> tuple[CategoryEncoder, DataFrame, Scaler]:
    """Return the fitted encoder, the encoded history (materialized for reuse) and a scaler fitted on it."""
    history_df, encoder = _fit_encoder(spark, data_dir)
    encoded_df = materialize(
        encoder.encode_history(history_df).select("row_id", *ENCODED_COLUMNS)
    )
    return encoder, encoded_df, Scaler.fit(encoded_df, ENCODED_COLUMNS)


def _union_encoded_scoring(
    spark: SparkSession,
    data_dir: str,
    encoder: CategoryEncoder,
    encoded_history_df: DataFrame,
) -> DataFrame:
    encoded_scoring_df = encoder.encode_scoring(
        add_derived_categories(read_scoring(spark, data_dir))
    )
    return union_sources(
        encoded_history_df, encoded_scoring_df.select("row_id", *ENCODED_COLUMNS)
    )
