"""DuckDB reference SQL for the update jobs, written as full recomputations."""

from priceband.plans.common_sql import FINITE_DATA_COLUMNS, LATEST_UPDATES
from priceband.plans.features_sql import profiles

MERGE_HISTORY_UPDATES = f"""
SELECT 'history' AS origin, row_id AS origin_id, {FINITE_DATA_COLUMNS}
FROM price_history ANTI JOIN {LATEST_UPDATES} USING (product_id, dt)
UNION ALL
SELECT 'update', * FROM {LATEST_UPDATES}
"""

REFRESH_PRODUCT_PROFILES = f"""
SELECT *, product_id IN (SELECT product_id FROM {LATEST_UPDATES}) AS refreshed
FROM {profiles(f"({MERGE_HISTORY_UPDATES})")}
"""
