"""DuckDB reference SQL for the deterministic clustering jobs."""

from priceband.plans.common_sql import PRICED_HISTORY, expand_template

_MEASURES = [
    "price_p05_mean",
    "price_p95_mean",
    "price_range_mean",
    "price_stability",
    "n_stores_mean",
]
_Z_SCORE_TEMPLATE = (
    "(@ - avg(@) OVER ()) / if(stddev_pop(@) OVER () < 1e-9, 1, stddev_pop(@) OVER ())"
)

STANDARDIZE_PROFILES = f"""
SELECT product_id, {expand_template(_Z_SCORE_TEMPLATE + " AS @_z", _MEASURES)}
FROM (
    SELECT product_id, avg(price_p05) AS price_p05_mean, avg(price_p95) AS price_p95_mean,
        price_p95_mean - price_p05_mean AS price_range_mean,
        coalesce(stddev_samp(price_p05) / nullif(price_p05_mean + 1e-6, 0), 0) AS price_stability,
        coalesce(avg(n_stores), 0) AS n_stores_mean
    FROM {PRICED_HISTORY} WHERE product_id IS NOT NULL GROUP BY product_id)
"""
