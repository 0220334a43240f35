"""DuckDB reference SQL for the interval repair jobs."""

from priceband.plans.common_sql import finite_or_null, product_medians, repair_bounds

DRAFTS_WITH_MEDIANS = (
    f"(SELECT * FROM draft_intervals LEFT JOIN {product_medians()} USING (product_id))"
)

_RAW_BOUNDS = """(
    SELECT row_id,
        nullif(price_p05_pred, 'NaN'::DOUBLE) AS lo, nullif(price_p95_pred, 'NaN'::DOUBLE) AS hi
    FROM draft_intervals)"""


def finalize_bounds(relation: str) -> str:
    """Build a subquery that enforces ``lo < hi`` and imputes missing bounds with the batch medians."""
    return f"""(
        WITH ordered AS (
            SELECT row_id, lo IS NOT NULL AND hi IS NOT NULL AS complete,
                if(complete, least(lo, hi - 0.001), NULL) AS low,
                if(complete, greatest(hi, low + 0.001), NULL) AS high
            FROM {relation}
        )
        SELECT row_id,
            coalesce(low, median(low) OVER ()) AS price_p05,
            coalesce(high, median(high) OVER ()) AS price_p95,
            low IS NULL AS p05_filled, high IS NULL AS p95_filled
        FROM (SELECT row_id, {finite_or_null("low")} AS low, {finite_or_null("high")} AS high FROM ordered))"""


REPAIR_INTERVALS = f"""
SELECT row_id, {finite_or_null("blend_p05")} AS blend_p05, {finite_or_null("blend_p95")} AS blend_p95,
    crossed, capped, widened, {finite_or_null("lo")} AS price_p05, {finite_or_null("hi")} AS price_p95
FROM {repair_bounds(DRAFTS_WITH_MEDIANS)}
"""

REPAIR_WITH_FALLBACK = f"""
SELECT row_id,
    if(isfinite(price_p05_pred) AND isfinite(price_p95_pred), lo, NULL) AS price_p05,
    if(isfinite(price_p05_pred) AND isfinite(price_p95_pred), hi, NULL) AS price_p95,
    price_p05_median IS NULL AS cold_start
FROM {repair_bounds(DRAFTS_WITH_MEDIANS, keep_unknown=True)}
"""

FINALIZE_BOUNDS = f"SELECT * FROM {finalize_bounds(_RAW_BOUNDS)}"

VALIDATE_INTERVALS = f"""
SELECT count(*) AS n_rows,
    count(*) FILTER (row_id IS NULL OR lo IS NULL OR hi IS NULL) AS missing_rows,
    count(row_id) FILTER (lo > hi) AS crossed_rows,
    count(row_id) FILTER (lo = hi) AS equal_rows,
    missing_rows + crossed_rows + equal_rows = 0 AS passed
FROM {_RAW_BOUNDS}
"""

PUBLISH_SUBMISSION = f"""
SELECT row_id, price_p05, price_p95 FROM {finalize_bounds(repair_bounds(DRAFTS_WITH_MEDIANS))}
"""

SUBMISSION_SUMMARY = f"""
SELECT count(*) AS n_rows, min(price_p05) AS p05_min, max(price_p05) AS p05_max,
    min(price_p95) AS p95_min, max(price_p95) AS p95_max, avg(price_p95 - price_p05) AS mean_width,
    coalesce(min(row_id, 5), []) AS first_row_ids
FROM ({PUBLISH_SUBMISSION})
"""
