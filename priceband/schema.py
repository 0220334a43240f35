"""Column names and types of the price tables, and constants shared by all jobs."""

SEED = 322

PRICES = ("price_p05", "price_p95")
PREDICTIONS = ("price_p05_pred", "price_p95_pred")
MEDIANS = ("price_p05_median", "price_p95_median")
FLAG_COLUMNS = ("holiday_flag", "activity_flag")
WEATHER_COLUMNS = ("precpt", "avg_temperature", "avg_humidity", "avg_wind_level")
CALENDAR_COLUMNS = ("dow", "day_of_month", "week_of_year", "month")
CATEGORY_LEVELS = ("first_category_id", "second_category_id", "third_category_id")

# Columns that are lagged in the history and carried forward to scoring rows.
TIME_SERIES_COLUMNS = (*PRICES, "n_stores")

# The quantile at which each price is forecast and evaluated.
QUANTILE_LEVELS = {"price_p05": 0.05, "price_p95": 0.95}

# Column name to Spark SQL type, in table order.
DATA_COLUMNS = {
    "product_id": "bigint",
    "dt": "date",
    **dict.fromkeys(PRICES, "double"),
    "n_stores": "bigint",
    **dict.fromkeys(FLAG_COLUMNS, "int"),
    **dict.fromkeys(WEATHER_COLUMNS, "double"),
    **dict.fromkeys(CALENDAR_COLUMNS, "int"),
    "management_group_id": "bigint",
    **dict.fromkeys(CATEGORY_LEVELS, "bigint"),
}
HISTORY_COLUMNS = {"row_id": "bigint", **DATA_COLUMNS}
SCORING_COLUMNS = {
    name: dtype for name, dtype in HISTORY_COLUMNS.items() if name not in PRICES
}
