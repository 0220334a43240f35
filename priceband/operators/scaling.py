"""Standardization and principal component analysis. The fitted state is only a few values per column."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from priceband.functions.numeric import weighted_sum

# Columns with a smaller standard deviation are constant up to rounding error and are not rescaled.
MIN_STDDEV = 1e-9


@dataclass(frozen=True)
class Scaler:
    """Centres columns and divides them by their population standard deviation."""

    columns: list[str]
    means: list[float | None]
    scales: list[float]

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> "Scaler":
        moments = df.selectExpr(
            *(f"array(avg(`{c}`), stddev_pop(`{c}`))" for c in columns)
        ).first()
        scales = [
            stddev if (stddev or 0) >= MIN_STDDEV else 1.0 for _, stddev in moments
        ]
        return cls(list(columns), [mean for mean, _ in moments], scales)

    @property
    def outputs(self) -> list[str]:
        return [f"{column}_z" for column in self.columns]

    def transform(self, df: DataFrame) -> DataFrame:
        """Add a ``<column>_z`` z-score for every fitted column."""
        column_params = zip(
            self.outputs, self.columns, self.means, self.scales, strict=True
        )
        return df.withColumns(
            {
                output_col: (F.col(c) - F.lit(mean)) / scale
                for output_col, c, mean, scale in column_params
            }
        )


@dataclass(frozen=True)
class PrincipalComponents:
    """PCA model that keeps the fewest components needed to exceed an explained variance threshold."""

    columns: list[str]
    loadings: list[list[float]]
    variance_shares: list[float]

    @classmethod
    def fit(
        cls, df: DataFrame, columns: Sequence[str], variance_threshold: float = 0.95
    ) -> "PrincipalComponents":
        """Fit on centred columns. Signs are normalized so that each component's largest loading is positive."""
        variances, eigenvectors = np.linalg.eigh(_covariance(df, columns))
        variances = np.maximum(variances[::-1], 0)
        eigenvectors = eigenvectors.T[::-1]
        if variances.sum() < len(columns) * MIN_STDDEV**2:
            return cls(list(columns), [], [])
        variance_ratios = variances / variances.sum()
        components = eigenvectors[
            : np.searchsorted(
                variance_ratios.cumsum(), variance_threshold, side="right"
            )
            + 1
        ]
        signs = np.sign(
            components[np.arange(len(components)), np.abs(components).argmax(axis=1)]
        )
        return cls(
            list(columns),
            (components * signs[:, None]).tolist(),
            variance_ratios[: len(components)].tolist(),
        )

    def scores(self) -> Column:
        """Return each row's projection onto the components as an array column."""
        projections = [weighted_sum(self.columns, loading) for loading in self.loadings]
        return F.array(*projections).cast("array<double>")


def _covariance(df: DataFrame, columns: Sequence[str]) -> np.ndarray:
    """Compute the covariance matrix of centred columns, aggregating one matrix row per group."""
    exploded_df = df.select(
        *columns, F.posexplode(F.array(*columns)).alias("_row", "_factor")
    )
    covariance_df = exploded_df.groupBy("_row").agg(
        *(F.expr(f"avg(_factor * `{c}`)") for c in columns)
    )
    matrix = np.zeros((len(columns), len(columns)))
    for index, *entries in covariance_df.collect():
        matrix[index] = entries
    return matrix
