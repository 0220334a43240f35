"""DuckDB reference SQL for the feature engineering jobs."""

from priceband.plans.common_sql import (
    ALL_ROWS,
    TIME_ORDER,
    expand_template,
    finite_or_null,
    last_values,
    product_medians,
)
from priceband.schema import CATEGORY_LEVELS, FLAG_COLUMNS, PRICES, TIME_SERIES_COLUMNS

_LAGS = {
    f"{column}_lag_{lag}_product_id": (column, lag)
    for column in TIME_SERIES_COLUMNS
    for lag in (1, 7, 14)
}


def profiles(relation: str) -> str:
    mean_template = "coalesce(avg(@), 0) AS @_mean"
    moments_template = f"{mean_template}, coalesce(stddev_samp(@), 0) AS @_std"
    order_stats_template = ", ".join(
        f"coalesce({agg}(@), 0) AS @_{agg}" for agg in ("median", "min", "max")
    )
    return f"""(
        SELECT product_id, {expand_template(f"{moments_template}, {order_stats_template}", PRICES)},
            {expand_template(moments_template, ["n_stores"])}, {expand_template(mean_template, FLAG_COLUMNS)},
            price_p95_mean - price_p05_mean AS price_range_mean,
            price_p95_std - price_p05_std AS price_range_std,
            price_p05_std / nullif(price_p05_mean + 1e-6, 0) AS price_stability
        FROM (SELECT * REPLACE ({expand_template(finite_or_null("@") + " AS @", PRICES)}) FROM {relation})
        WHERE product_id IS NOT NULL GROUP BY product_id)"""


CALENDAR_FEATURES = f"""
SELECT source, row_id,
    sin(2 * pi() * dow / 7) AS dow_sin, cos(2 * pi() * dow / 7) AS dow_cos,
    sin(2 * pi() * month / 12) AS month_sin, cos(2 * pi() * month / 12) AS month_cos,
    sin(2 * pi() * day_of_month / 31) AS day_sin, cos(2 * pi() * day_of_month / 31) AS day_cos,
    floor(month / 4)::INT AS quarter,
    CASE WHEN dow IN (5, 6) THEN 1 ELSE 0 END AS is_weekend,
    (dt - min(dt) OVER (PARTITION BY source))::INT AS days_from_start,
    100 * dow::BIGINT + month AS dow_month
FROM {ALL_ROWS}
"""

INTERACTION_FEATURES = f"""
SELECT source, row_id,
    {finite_or_null("avg_temperature")} * month AS temp_month,
    {finite_or_null("avg_humidity")} * month AS humidity_month,
    {expand_template("n_stores::DOUBLE * @ AS n_stores_@", CATEGORY_LEVELS)}
FROM {ALL_ROWS}
"""

PRODUCT_PROFILE = f"SELECT * FROM {profiles('price_history')}"

_RATIO_TEMPLATE = (
    f"{finite_or_null('price_@')} / nullif(price_@_median + 1e-6, 0) AS @_to_median"
)
MEDIAN_FEATURES = f"""
SELECT source, row_id, product_id, price_p05_median, price_p95_median,
    {expand_template(_RATIO_TEMPLATE, ["p05", "p95"])}
FROM {ALL_ROWS} LEFT JOIN {product_medians()} USING (product_id)
"""

SORTED_PANEL = f"""
SELECT row_id, product_id, dt,
    row_number() OVER (ORDER BY product_id NULLS LAST, {TIME_ORDER}) AS panel_position,
    row_number() OVER (PARTITION BY product_id ORDER BY {TIME_ORDER}) AS product_position
FROM price_history
"""

_LAG_COLUMNS = ", ".join(
    f"if(product_id IS NULL, NULL, lag({finite_or_null(column)}, {lag}) OVER in_order)::DOUBLE AS {name}"
    for name, (column, lag) in _LAGS.items()
)
LAG_FEATURES = f"""
SELECT row_id, product_id, dt, {_LAG_COLUMNS}
FROM price_history WINDOW in_order AS (PARTITION BY product_id ORDER BY {TIME_ORDER})
"""

FILLED_LAG_FEATURES = f"""
SELECT row_id, {expand_template("coalesce(@, median(@::DOUBLE) OVER ()) AS @", [*_LAGS, *FLAG_COLUMNS])}
FROM ({LAG_FEATURES}) JOIN price_history USING (row_id)
"""

LAST_OBSERVED = f"SELECT * FROM {last_values('price_history')}"

_FORWARD_FILLED_COLUMNS = ", ".join(
    f"last_{column}::DOUBLE AS {name}" for name, (column, _) in _LAGS.items()
)
CARRY_LAST_VALUES = f"""
SELECT row_id, product_id, {_FORWARD_FILLED_COLUMNS}
FROM scoring_rows LEFT JOIN ({LAST_OBSERVED}) USING (product_id)
"""
