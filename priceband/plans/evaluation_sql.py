"""DuckDB reference SQL for the deterministic evaluation jobs."""

from priceband.plans.common_sql import (
    LATEST_RESPONSES,
    PRICED_HISTORY,
    VALID_DRAFTS,
    actual_prices,
    ensemble_predictions,
    expand_template,
    mean_losses,
    product_medians,
    pinball_loss,
    repair_bounds,
)
from priceband.plans.intervals_sql import DRAFTS_WITH_MEDIANS
from priceband.schema import PRICES

ROLLING_BASELINE_BACKTEST = f"""
WITH observed AS (
    SELECT product_id, date_trunc('month', dt)::DATE AS month_start,
        price_p05 AS actual_p05, price_p95 AS actual_p95
    FROM {PRICED_HISTORY}
), known AS (
    SELECT product_id, month_start,
        {expand_template("median(@) AS @_median, last(@ ORDER BY dt, row_id) AS @_pred", PRICES)}
    FROM (SELECT DISTINCT product_id, month_start FROM observed) JOIN {PRICED_HISTORY} USING (product_id)
    WHERE dt < month_start GROUP BY ALL
)
SELECT month_start, count(*) AS n_rows, {mean_losses("lo", "hi")}, avg(hi - lo) AS mean_width
FROM {repair_bounds("(SELECT * FROM observed JOIN known USING (product_id, month_start))")}
GROUP BY month_start
"""

MEMBER_PINBALL_LOSS = "UNION ALL".join(f"""
    SELECT 'price_{bound}' AS target, member_no, count(price_{bound}_pred) AS n_rows,
        avg({pinball_loss(f"actual_{bound}", f"price_{bound}_pred", alpha)}) AS loss,
        avg((actual_{bound} <= price_{bound}_pred)::INT) AS covered_share
    FROM (VALUES (0), (1), (2), (3)) AS members (member_no)
    LEFT JOIN (SELECT * FROM {LATEST_RESPONSES} JOIN {actual_prices()} USING (product_id, dt))
        USING (member_no)
    GROUP BY member_no
    """ for bound, alpha in [("p05", 0.05), ("p95", 0.95)])

ENSEMBLE_WEIGHT_COMPARISON = "UNION ALL".join(f"""
    SELECT '{scheme}' AS scheme, count(*) AS n_requests,
        {mean_losses("price_p05_pred", "price_p95_pred")}
    FROM {ensemble_predictions(rate)} JOIN {actual_prices()} USING (product_id, dt)
    WHERE price_p05_pred IS NOT NULL AND price_p95_pred IS NOT NULL
    """ for scheme, rate in [("rising", 1), ("falling", -1), ("equal", 0)])

_HISTORY_BEFORE_DRAFTS = (
    f"(SELECT * FROM {PRICED_HISTORY} WHERE dt < (SELECT min(dt) FROM draft_intervals))"
)
_BLEND_TEMPLATES = [
    f"(1 - @ / 100) * {price}_pred + @ / 100 * {price}_median" for price in PRICES
]
_SWEEP_ROW_TEMPLATE = f"SELECT @ AS weight_pct, count(*) AS n_rows, {mean_losses(*_BLEND_TEMPLATES)} FROM judged"
BLEND_WEIGHT_SWEEP = f"""
WITH judged AS MATERIALIZED (
    SELECT * FROM {VALID_DRAFTS}
    JOIN {actual_prices()} USING (product_id, dt) JOIN {product_medians(_HISTORY_BEFORE_DRAFTS)} USING (product_id)
)
{expand_template(_SWEEP_ROW_TEMPLATE, map(str, range(0, 101, 10)), " UNION ALL ")}
"""


def _total_loss(lower: str, upper: str) -> str:
    return f"avg({pinball_loss('actual_p05', lower, 0.05)} + {pinball_loss('actual_p95', upper, 0.95)})"


INTERVAL_ACCURACY_BY_CATEGORY = f"""
SELECT first_category_id, count(*) AS n_rows,
    {_total_loss("price_p05_pred", "price_p95_pred")} AS draft_loss,
    {_total_loss("lo", "hi")} AS repaired_loss,
    avg(hi - lo) AS mean_width,
    avg((lo <= actual_p05 + 1e-9 AND hi >= actual_p95 - 1e-9)::INT) AS covered_share
FROM {repair_bounds(DRAFTS_WITH_MEDIANS)} JOIN {actual_prices()} USING (product_id, dt)
WHERE isfinite(price_p05_pred) AND isfinite(price_p95_pred)
GROUP BY first_category_id
"""
