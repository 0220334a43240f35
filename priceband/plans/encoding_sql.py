"""DuckDB reference SQL for the deterministic encoding jobs."""

from priceband.plans.common_sql import PRICED_HISTORY, expand_template
from priceband.schema import CATEGORY_LEVELS

CATEGORIES = ["product_id", "management_group_id", *CATEGORY_LEVELS, "dow_month"]

HISTORY = f"(SELECT *, 100 * dow::BIGINT + month AS dow_month FROM {PRICED_HISTORY})"
SCORING = "(SELECT *, 100 * dow::BIGINT + month AS dow_month FROM scoring_rows)"

_PRIOR = f"(SELECT avg(price_p95) FROM {PRICED_HISTORY})"
_TOTALS_TEMPLATE = f"""
    SELECT '@' AS column_name, @ AS category_value, count(*) AS n_rows, avg(price_p95) AS target_mean
    FROM {HISTORY} GROUP BY @
"""

CATEGORY_STATISTICS = f"""
SELECT column_name, category_value, n_rows, target_mean, prior,
    w * target_mean + (1 - w) * prior AS target_code,
    if(n_rows > 1, target_mean, prior) AS scoring_code
FROM (
    SELECT *, {_PRIOR} AS prior, 1 / (1 + exp(-(n_rows - 20) / 0.5)) AS w
    FROM ({expand_template(_TOTALS_TEMPLATE, CATEGORIES, "UNION ALL")}))
"""

_ENCODING_TEMPLATE = """
    coalesce(@_state.target_code, overall) AS @_te,
    CASE WHEN source = 'history' AND @_state.n_rows > 1
        THEN (@_state.target_mean * @_state.n_rows - price_p95) / (@_state.n_rows - 1)
        ELSE coalesce(@_state.scoring_code, overall) END AS @_loo
"""
_STATE_JOIN_TEMPLATE = """
    LEFT JOIN (SELECT * FROM state WHERE column_name = '@') AS @_state
    ON @ IS NOT DISTINCT FROM @_state.category_value
"""
ENCODED_ROWS = f"""(
    WITH state AS MATERIALIZED ({CATEGORY_STATISTICS}), stacked AS (
        SELECT 'history' AS source, * FROM {HISTORY}
        UNION ALL BY NAME SELECT 'scoring' AS source, * FROM {SCORING})
    SELECT source, row_id, {expand_template(_ENCODING_TEMPLATE, CATEGORIES)}
    FROM (SELECT *, {_PRIOR} AS overall FROM stacked) {expand_template(_STATE_JOIN_TEMPLATE, CATEGORIES, "")})"""

TARGET_ENCODING = (
    f"SELECT source, row_id, {expand_template('@_te', CATEGORIES)} FROM {ENCODED_ROWS}"
)

LEAVE_ONE_OUT_SCORING = f"""
SELECT row_id, {expand_template("@_loo", CATEGORIES)} FROM {ENCODED_ROWS} WHERE source = 'scoring'
"""

NOISE_FREE_LEAVE_ONE_OUT_HISTORY = f"""
SELECT row_id, {expand_template("@_loo", CATEGORIES)} FROM {ENCODED_ROWS} WHERE source = 'history'
"""

_OVER_HISTORY = "(@) FILTER (source = 'history') OVER ()"
_Z_SCORE_TEMPLATE = f"""
    (@ - avg{_OVER_HISTORY}) / if(stddev_pop{_OVER_HISTORY} < 1e-9, 1, stddev_pop{_OVER_HISTORY}) AS @_z
"""
_ENCODED_COLUMNS = [
    f"{category}_{suffix}" for suffix in ("te", "loo") for category in CATEGORIES
]
STANDARDIZE_ENCODINGS = f"""
SELECT source, row_id, {expand_template(_Z_SCORE_TEMPLATE, _ENCODED_COLUMNS)} FROM {ENCODED_ROWS}
"""
