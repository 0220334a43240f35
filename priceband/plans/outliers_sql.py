"""DuckDB reference SQL for IQR outlier detection. The other detectors are tested against brute force."""

from priceband.plans.common_sql import PRICED_HISTORY, is_iqr_outlier

IQR_OUTLIERS = f"""
SELECT * FROM (
    SELECT row_id, product_id, price_p05, price_p95,
        {is_iqr_outlier("price_p05")} AS p05_outside, {is_iqr_outlier("price_p95")} AS p95_outside
    FROM {PRICED_HISTORY})
WHERE p05_outside OR p95_outside
"""
