"""DuckDB SQL for the input data quality reports."""

from priceband.plans.common_sql import PRICED_HISTORY, expand_template, finite_or_null
from priceband.plans.encoding_sql import CATEGORIES, HISTORY, SCORING
from priceband.schema import DATA_COLUMNS, FLAG_COLUMNS, PRICES, WEATHER_COLUMNS


def _column_quality(source: str, table: str, column: str) -> str:
    value = "dt - DATE '1970-01-01'" if column == "dt" else column
    return f"""
    SELECT '{source}' AS source, '{column}' AS column_name, count(*) AS n_rows,
        count(*) - count(v) AS n_null, count(*) FILTER (NOT isfinite(v)) AS n_non_finite,
        min({finite_or_null("v")}) AS min_value, max({finite_or_null("v")}) AS max_value
    FROM (SELECT ({value})::DOUBLE AS v FROM {table})
    """


INPUT_QUALITY_REPORT = "UNION ALL".join(
    [_column_quality("history", "price_history", name) for name in DATA_COLUMNS]
    + [
        _column_quality("scoring", "scoring_rows", name)
        for name in DATA_COLUMNS
        if name not in PRICES
    ]
)

_CALENDAR_EXPRESSIONS = {
    "dow": "isodow(dt) - 1",
    "day_of_month": "day(dt)",
    "week_of_year": "week(dt)",
    "month": "month(dt)",
}
CALENDAR_MISMATCH_REPORT = "UNION ALL".join(
    f"""
    SELECT '{source}' AS source, '{name}' AS column_name, count(differs) AS checked_rows,
        count(*) FILTER (differs) AS mismatched_rows, min(row_id) FILTER (differs) AS first_row_id
    FROM (SELECT row_id, {name} != {expected} AS differs FROM {table})
    """
    for source, table in [("history", "price_history"), ("scoring", "scoring_rows")]
    for name, expected in _CALENDAR_EXPRESSIONS.items()
)

PANEL_GAP_REPORT = """
WITH flagged AS (
    SELECT product_id, dt, dt < max(dt) OVER (PARTITION BY product_id ORDER BY row_id) AS late
    FROM price_history WHERE product_id IS NOT NULL AND dt IS NOT NULL
), days AS (
    SELECT product_id, dt, count(*) AS size, count(*) FILTER (late) AS late,
        dt - lag(dt) OVER (PARTITION BY product_id ORDER BY dt) - 1 AS gap
    FROM flagged GROUP BY product_id, dt
)
SELECT product_id, sum(size)::BIGINT AS n_rows, count(*) AS n_days,
    min(dt) AS first_dt, max(dt) AS last_dt, last_dt - first_dt + 1 - n_days AS missing_days,
    coalesce(max(gap), 0) AS longest_gap, count(*) FILTER (size > 1) AS repeated_days,
    sum(late)::BIGINT AS late_rows
FROM days GROUP BY product_id
"""

UNSEEN_CATEGORY_REPORT = expand_template(
    f"""
    SELECT '@' AS column_name, count(DISTINCT [asked.@]) AS n_values,
        count(DISTINCT [asked.@]) FILTER (seen IS NULL) AS unseen_values,
        count(*) FILTER (seen IS NULL) AS unseen_rows,
        count(*) FILTER (seen < 20) AS thin_rows,
        count(*) FILTER (seen >= 20) AS supported_rows
    FROM {SCORING} AS asked
    LEFT JOIN (SELECT @, count(*) AS seen FROM {HISTORY} GROUP BY @) AS known
        ON asked.@ IS NOT DISTINCT FROM known.@
    """,
    CATEGORIES,
    "UNION ALL",
)

FEATURE_DRIFT_REPORT = expand_template(
    f"""(
    WITH learned AS (SELECT @::DOUBLE AS v FROM {PRICED_HISTORY} WHERE isfinite(@)),
    asked AS (SELECT @::DOUBLE AS v FROM scoring_rows WHERE isfinite(@))
    SELECT '@' AS feature, avg(v) AS history_mean, stddev_pop(v) AS history_std,
        (SELECT avg(v) FROM asked) AS scoring_mean,
        ((SELECT avg(v) FROM asked) - history_mean)
            / if(history_std < 1e-9, 1, history_std) AS shift,
        (SELECT avg((v < (SELECT min(v) FROM learned) OR v > (SELECT max(v) FROM learned))::INT)
            FROM asked) AS outside_share
    FROM learned
    )""",
    ["n_stores", *FLAG_COLUMNS, *WEATHER_COLUMNS, "day_of_month", "week_of_year"],
    " UNION ALL ",
)
