"""DuckDB reference SQL for the model-free baseline forecast."""

from priceband.plans.common_sql import (
    PRICED_HISTORY,
    last_values,
    product_medians,
    is_iqr_outlier,
    repair_bounds,
)
from priceband.plans.intervals_sql import finalize_bounds

_LAST_PRICE_PREDICTIONS = f"""(
    SELECT *, last_price_p05 AS price_p05_pred, last_price_p95 AS price_p95_pred
    FROM scoring_rows
    LEFT JOIN {product_medians("plausible")} USING (product_id)
    LEFT JOIN {last_values("plausible")} USING (product_id))"""

BASELINE_FORECAST = f"""
WITH plausible AS (
    SELECT * FROM {PRICED_HISTORY}
    WHERE NOT ({is_iqr_outlier("price_p05")} OR {is_iqr_outlier("price_p95")})
)
SELECT row_id, price_p05, price_p95, p05_filled AS cold_start FROM {finalize_bounds(repair_bounds(_LAST_PRICE_PREDICTIONS))}
"""
