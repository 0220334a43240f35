"""DuckDB reference SQL for the exact quantile job."""

from priceband.plans.common_sql import expand_template
from priceband.schema import FLAG_COLUMNS, TIME_SERIES_COLUMNS, WEATHER_COLUMNS

EXACT_QUANTILES = expand_template(
    """
    SELECT '@' AS column_name, count(*) AS n_values, quantile_cont(@::DOUBLE, 0.25) AS q25,
        quantile_cont(@::DOUBLE, 0.5) AS q50, quantile_cont(@::DOUBLE, 0.75) AS q75
    FROM price_history WHERE isfinite(@)
    """,
    [*TIME_SERIES_COLUMNS, *FLAG_COLUMNS, *WEATHER_COLUMNS],
    "UNION ALL",
)
