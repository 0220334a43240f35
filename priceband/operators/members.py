"""Deduplicate, pivot and combine the logged responses of ensemble members."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from priceband.functions.numeric import (
    exponential_weights,
    finite_or_null,
    weighted_sum,
)
from priceband.operators.updates import PRODUCT_DAY, get_latest_per_key
from priceband.schema import PREDICTIONS

ENSEMBLE_SIZE = 4


def get_latest_responses(
    log_df: DataFrame, ensemble_size: int = ENSEMBLE_SIZE
) -> DataFrame:
    """Return each member's latest response to each request, even if it has no finite prediction."""
    return get_latest_per_key(
        _clean_responses(log_df, ensemble_size),
        ["request_id", "member_no"],
        "forecast_id",
    )


def pivot_responses_by_request(
    log_df: DataFrame, ensemble_size: int = ENSEMBLE_SIZE
) -> DataFrame:
    """Pivot to one row per request with ``n_members``, the last member's product-day and ``<prediction>_<member>``.

    Uses a single aggregation with fixed-size state, so it also supports streaming input.
    """
    response = F.struct(*PRODUCT_DAY, *PREDICTIONS)
    latest_response_aggs = [
        F.max_by(
            response, F.when(F.col("member_no") == member, F.col("forecast_id"))
        ).alias(f"answer_{member}")
        for member in range(ensemble_size)
    ]
    return (
        _clean_responses(log_df, ensemble_size)
        .groupBy("request_id")
        .agg(*latest_response_aggs)
        .selectExpr(
            "request_id",
            " + ".join(
                f"int(answer_{member} IS NOT NULL)" for member in range(ensemble_size)
            )
            + " AS n_members",
            *(f"answer_{ensemble_size - 1}.{name}" for name in PRODUCT_DAY),
            *(
                f"answer_{m}.{name} AS {name}_{m}"
                for name in PREDICTIONS
                for m in range(ensemble_size)
            ),
        )
    )


def weighted_prediction(prediction: str, weights: Sequence[float]) -> Column:
    """Return the weighted mean of the member columns from ``pivot_responses_by_request``; null unless all are finite."""
    return weighted_sum(
        [f"{prediction}_{member}" for member in range(len(weights))], weights
    )


def add_ensemble_predictions(
    requests_df: DataFrame, ensemble_size: int = ENSEMBLE_SIZE
) -> DataFrame:
    """Add both ensemble predictions, weighting each member e times as much as the previous one."""
    weights = exponential_weights(ensemble_size)
    return requests_df.withColumns(
        {name: weighted_prediction(name, weights) for name in PREDICTIONS}
    )


def _clean_responses(log_df: DataFrame, ensemble_size: int) -> DataFrame:
    valid_df = log_df.filter(F.col("member_no").between(0, ensemble_size - 1))
    finite_predictions = [finite_or_null(name).alias(name) for name in PREDICTIONS]
    return valid_df.select(
        "forecast_id", "request_id", "member_no", *PRODUCT_DAY, *finite_predictions
    )
