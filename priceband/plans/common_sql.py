"""DuckDB SQL fragments shared by the reference queries."""

from collections.abc import Iterable

from priceband.schema import DATA_COLUMNS, PREDICTIONS, TIME_SERIES_COLUMNS

TIME_ORDER = "dt NULLS LAST, row_id"

PRICED_HISTORY = (
    "(SELECT * FROM price_history WHERE isfinite(price_p05) AND isfinite(price_p95))"
)

ALL_ROWS = """(
    SELECT 'history' AS source, * FROM price_history
    UNION ALL BY NAME SELECT 'scoring' AS source, * FROM scoring_rows)"""

VALID_DRAFTS = """(
    SELECT * FROM draft_intervals WHERE isfinite(price_p05_pred) AND isfinite(price_p95_pred))"""


def expand_template(template: str, names: Iterable[str], separator: str = ", ") -> str:
    """Render ``template`` once per name, replacing ``@`` with the name, and join the results."""
    return separator.join(template.replace("@", name) for name in names)


def finite_or_null(expr: str) -> str:
    return f"CASE WHEN isfinite({expr}) THEN {expr} END"


def pinball_loss(actual: str, predicted: str, alpha: float | str) -> str:
    residual = f"({actual} - ({predicted}))"
    return f"greatest({alpha} * {residual}, ({alpha} - 1) * {residual})"


def mean_losses(lower: str, upper: str) -> str:
    return f"""avg({pinball_loss("actual_p05", lower, 0.05)}) AS loss_p05,
        avg({pinball_loss("actual_p95", upper, 0.95)}) AS loss_p95"""


def product_medians(relation: str = PRICED_HISTORY) -> str:
    return f"""(
        SELECT product_id,
            median(price_p05) AS price_p05_median, median(price_p95) AS price_p95_median
        FROM {relation} WHERE product_id IS NOT NULL GROUP BY product_id)"""


def last_values(relation: str) -> str:
    last_value_template = (
        f"last(@ ORDER BY {TIME_ORDER}) FILTER (isfinite(@)) AS last_@"
    )
    return f"""(
        SELECT product_id, {expand_template(last_value_template, TIME_SERIES_COLUMNS)}
        FROM {relation} WHERE product_id IS NOT NULL GROUP BY product_id)"""


def actual_prices(table: str = "price_history", version: str = "row_id") -> str:
    return f"""(
        SELECT product_id, dt, first_category_id, price_p05 AS actual_p05, price_p95 AS actual_p95
        FROM {table} WHERE isfinite(price_p05) AND isfinite(price_p95)
        QUALIFY row_number() OVER (PARTITION BY product_id, dt ORDER BY {version} DESC) = 1)"""


def is_iqr_outlier(price_col: str) -> str:
    q25, q75 = (
        f"(SELECT quantile_cont({price_col}, {p}) FROM {PRICED_HISTORY})"
        for p in (0.25, 0.75)
    )
    margin = f"3 * ({q75} - {q25})"
    return f"coalesce({price_col} NOT BETWEEN {q25} - {margin} AND {q75} + {margin}, false)"


def repair_bounds(relation: str, keep_unknown: bool = False) -> str:
    """Build a subquery that adds blended predictions, three repair flags and the repaired ``lo`` and ``hi``.

    ``relation`` must contain the prediction and median columns.
    """

    def nan_to_null(expr: str) -> str:
        return f"nullif({expr}, 'NaN'::DOUBLE)"

    blend_template = "0.8 * price_@_pred + 0.2 * price_@_median"
    if keep_unknown:
        blend_template = f"coalesce({blend_template}, price_@_pred)"
    return f"""(
        WITH blended AS (
            SELECT *, {expand_template(nan_to_null(blend_template) + " AS blend_@", ["p05", "p95"])},
                coalesce(price_p95_median - price_p05_median, 1) AS w
            FROM {relation}
        ), uncrossed AS (
            SELECT *, coalesce(blend_p05 > blend_p95, false) AS crossed,
                blend_p05 AS lo1, if(crossed, blend_p05 + w, blend_p95) AS hi1
            FROM blended
        ), narrowed AS (
            SELECT *, coalesce({nan_to_null("hi1 - lo1")} > 3 * w, false) AS capped,
                {nan_to_null("if(capped, (lo1 + hi1) / 2 - 1.5 * w, lo1)")} AS lo2,
                {nan_to_null("if(capped, (lo1 + hi1) / 2 + 1.5 * w, hi1)")} AS hi2
            FROM uncrossed
        )
        SELECT *, coalesce({nan_to_null("hi2 - lo2")} < 0.1, false) AS widened,
            {nan_to_null("if(widened, (lo2 + hi2) / 2 - 0.05, lo2)")} AS lo,
            {nan_to_null("if(widened, (lo2 + hi2) / 2 + 0.05, hi2)")} AS hi
        FROM narrowed)"""


FINITE_DATA_COLUMNS = ", ".join(
    f"{finite_or_null(name)} AS {name}" if dtype == "double" else name
    for name, dtype in DATA_COLUMNS.items()
)

LATEST_UPDATES = f"""(
    SELECT update_id, {FINITE_DATA_COLUMNS}
    FROM price_updates WHERE product_id IS NOT NULL AND dt IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY product_id, dt ORDER BY update_id DESC) = 1)"""

LATEST_RESPONSES = f"""(
    SELECT request_id, member_no, product_id, dt, {expand_template(finite_or_null("@") + " AS @", PREDICTIONS)}
    FROM member_forecasts WHERE member_no BETWEEN 0 AND 3
    QUALIFY row_number() OVER (PARTITION BY request_id, member_no ORDER BY forecast_id DESC) = 1)"""


def ensemble_predictions(rate: int = 1) -> str:
    """Build a subquery with one ensemble prediction per request, weighting member ``i`` by ``exp(rate * i)``."""
    weight = f"exp({rate} * member_no)"
    weighted_mean_template = (
        f"CASE WHEN count(@) = 4 THEN sum(@ * {weight}) / sum({weight}) END AS @"
    )
    return f"""(
        SELECT request_id, count(*)::INT AS n_members, {expand_template(weighted_mean_template, PREDICTIONS)},
            {expand_template("max(@) FILTER (member_no = 3) AS @", ["product_id", "dt"])}
        FROM {LATEST_RESPONSES} GROUP BY request_id)"""
