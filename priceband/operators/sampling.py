"""Seeded sampling that is independent of partitioning and row order."""

from collections.abc import Sequence
from fractions import Fraction

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from priceband.functions.draws import random_rank, uniform
from priceband.operators.arrays import to_matrix
from priceband.operators.quantiles import OrderStatistics
from priceband.schema import SEED


def exact_subsample_conditions(
    df: DataFrame, names: Sequence[str], fraction: float = 0.9, seed: int = SEED
) -> dict[str, Column]:
    """Return one filter condition per name, each matching exactly ``floor(fraction * n)`` rows of ``df``.

    The samples are uniform, independent and drawn without replacement. Each assigns distinct
    random ranks derived from the unique ``row_id`` and keeps the lowest-ranked rows.
    """
    ranks = {name: random_rank(seed, f"subsample:{name}", "row_id") for name in names}
    rank_stats = OrderStatistics(
        df.select(*(rank.alias(name) for name, rank in ranks.items()))
    )
    sample_size = int(Fraction(str(fraction)) * rank_stats.counts[names[0]])
    if sample_size == 0:
        return dict.fromkeys(names, F.lit(False))
    return {
        name: ranks[name] <= cutoff
        for (name, _), cutoff in rank_stats.at(
            (name, sample_size - 1) for name in names
        ).items()
    }


def sample_matrix(
    df: DataFrame,
    columns: Sequence[str],
    row_count: int,
    sample_size: int,
    purpose: str,
    seed: int = SEED,
    key: str = "row_id",
) -> np.ndarray:
    """Collect about ``sample_size`` of the ``row_count`` rows as a shuffled matrix, for choosing split points."""
    randomized_df = df.select(*columns, uniform(seed, purpose, key).alias("_draw"))
    sample = randomized_df.filter(
        F.col("_draw") < sample_size / max(row_count, 1)
    ).toArrow()
    return to_matrix(sample.sort_by("_draw"), columns)
