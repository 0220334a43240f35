"""DuckDB SQL for the expected result of each streaming job, regardless of micro-batch boundaries."""

from priceband.plans.common_sql import (
    LATEST_UPDATES,
    PRICED_HISTORY,
    VALID_DRAFTS,
    actual_prices,
    ensemble_predictions,
    expand_template,
    last_values,
    mean_losses,
    product_medians,
    is_iqr_outlier,
    repair_bounds,
)
from priceband.plans.encoding_sql import CATEGORIES, CATEGORY_STATISTICS, ENCODED_ROWS
from priceband.plans.features_sql import LAG_FEATURES, LAST_OBSERVED, PRODUCT_PROFILE
from priceband.plans.ingestion_sql import LOAD_HISTORY_CSV

STREAM_CSV_INGEST = f"""
SELECT dt, count(*) AS n_rows, count(DISTINCT file_id) AS n_files,
    count(DISTINCT product_id) AS n_products,
    avg(price_p05) AS price_p05_mean, avg(price_p95) AS price_p95_mean
FROM ({LOAD_HISTORY_CSV}) GROUP BY dt
"""

STREAM_HISTORY_UPSERT = f"SELECT * FROM {LATEST_UPDATES}"

STREAM_OUTLIER_SCREEN = f"""
SELECT DISTINCT update_id, product_id, dt, CASE
    WHEN NOT coalesce(isfinite(price_p05) AND isfinite(price_p95), false) THEN 'unpriced'
    WHEN {is_iqr_outlier("price_p05")} OR {is_iqr_outlier("price_p95")} THEN 'outlier'
    ELSE 'accepted' END AS verdict
FROM price_updates
"""

STREAM_LAST_OBSERVED = f"""
SELECT * FROM (SELECT product_id, max(dt) AS last_dt FROM price_history GROUP BY product_id)
JOIN ({LAST_OBSERVED}) USING (product_id)
"""

STREAM_PRODUCT_PROFILE = f"""
SELECT * EXCLUDE (price_p05_median, price_p95_median)
FROM (SELECT product_id, count(*) AS n_rows FROM price_history GROUP BY product_id)
JOIN ({PRODUCT_PROFILE}) USING (product_id)
"""

STREAM_CATEGORY_STATISTICS = (
    f"SELECT * EXCLUDE (prior, scoring_code) FROM ({CATEGORY_STATISTICS})"
)

STREAM_LAG_FEATURES = LAG_FEATURES

STREAM_SCORING_FEATURES = f"""
SELECT row_id, last_price_p05, last_price_p95, last_n_stores, price_p05_median, price_p95_median,
    {expand_template("@_te", CATEGORIES)}
FROM scoring_rows
JOIN (SELECT * FROM {ENCODED_ROWS} WHERE source = 'scoring') USING (row_id)
LEFT JOIN {last_values(PRICED_HISTORY)} USING (product_id)
LEFT JOIN {product_medians()} USING (product_id)
"""

_COMBINED_FORECASTS = f"(SELECT * FROM {ensemble_predictions()} LEFT JOIN {product_medians()} USING (product_id))"
STREAM_ENSEMBLE_INTERVALS = f"""
SELECT request_id, product_id, lo AS price_p05, hi AS price_p95
FROM {repair_bounds(_COMBINED_FORECASTS)} WHERE price_p05_pred IS NOT NULL AND price_p95_pred IS NOT NULL
"""

STREAM_DAILY_LOSS = f"""
SELECT dt, count(*) AS n_rows, {mean_losses("price_p05_pred", "price_p95_pred")}
FROM {VALID_DRAFTS} JOIN {actual_prices("price_updates", "update_id")} USING (product_id, dt)
GROUP BY dt
"""
