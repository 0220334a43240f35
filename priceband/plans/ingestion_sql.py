"""DuckDB reference SQL for the CSV ingestion jobs."""

from collections.abc import Mapping

from priceband.plans.common_sql import (
    FINITE_DATA_COLUMNS,
    expand_template,
    finite_or_null,
)
from priceband.schema import DATA_COLUMNS, SCORING_COLUMNS

_FIELD_PATTERN = '(?:"(?:[^"]|"")*"|[^",][^,]*|)'
_NULL_TOKENS = "('', 'NA', 'N/A', 'NaN', 'nan', 'NULL', 'null', 'inf', '-inf')"


def _split_fields(line: str) -> str:
    unquoted = """if(f LIKE '"%', replace(f[2:-2], '""', '"'), f)"""
    return f"[{unquoted} FOR f IN regexp_extract_all({line} || ',', '({_FIELD_PATTERN}),', 1)]"


def _parse_value(text: str, dtype: str) -> str:
    pattern = r"[+-]?\d+(\.0)?"
    cast_expr = f"try_cast(split_part({text}, '.', 1) AS {dtype})"
    if dtype == "double":
        pattern = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"
        cast_expr = finite_or_null(f"try_cast({text} AS DOUBLE)")
    elif dtype == "date":
        pattern = r"\d{4}-\d{2}-\d{2}"
        cast_expr = f"try_cast(if({text} > '0001', {text}, NULL) AS DATE)"
    return f"CASE WHEN regexp_full_match({text}, '{pattern}') THEN {cast_expr} END"


def _parse_lines(table: str, columns: Mapping[str, str]) -> str:
    field_template = "trim(fields[list_position(header, '@')], ' ') AS @_text"
    typed_cols = ", ".join(
        f"{_parse_value(f'{name}_text', dtype)} AS {name}"
        for name, dtype in columns.items()
    )
    return rf"""(
        WITH files AS (
            SELECT file_id,
                string_split_regex(regexp_replace(content, '^\x{{FEFF}}', ''), '\r?\n') AS lines
            FROM {table}
        ), lines AS (
            SELECT file_id, lines[1] AS first_line,
                unnest(lines) AS raw_line, generate_subscripts(lines, 1)::INT AS line_no
            FROM files
        ), split AS MATERIALIZED (
            SELECT *, {_split_fields("first_line")} AS header, {_split_fields("raw_line")} AS fields
            FROM lines WHERE line_no > 1 AND raw_line != ''
        ), typed AS (
            SELECT *, {typed_cols} FROM (SELECT *, {expand_template(field_template, columns)} FROM split)
        )
        SELECT *, CASE
            WHEN NOT regexp_full_match(first_line, '{_FIELD_PATTERN}(,{_FIELD_PATTERN})*')
                OR NOT list_has_all(header, {list(columns)}) THEN 'bad_header'
            WHEN NOT regexp_full_match(raw_line, '{_FIELD_PATTERN}(,{_FIELD_PATTERN})*') THEN 'bad_quote'
            WHEN len(fields) > len(header) THEN 'extra_fields'
            WHEN {expand_template(f"(@_text NOT IN {_NULL_TOKENS} AND @ IS NULL)", columns, " OR ")} THEN 'bad_value'
            WHEN {"row_id IS NULL" if "row_id" in columns else "false"} THEN 'missing_row_id'
            END AS reason
        FROM typed)"""


_HISTORY_LINES = _parse_lines("history_files", DATA_COLUMNS)
_SCORING_LINES = _parse_lines("scoring_files", SCORING_COLUMNS)

LOAD_HISTORY_CSV = f"""
SELECT file_id, line_no, {", ".join(DATA_COLUMNS)} FROM {_HISTORY_LINES} WHERE reason IS NULL
"""

LOAD_SCORING_CSV = f"""
SELECT file_id, line_no, {", ".join(SCORING_COLUMNS)} FROM {_SCORING_LINES} WHERE reason IS NULL
"""

CSV_REJECTED_LINES = f"""
SELECT 'history' AS source, file_id, line_no, reason, raw_line
FROM {_HISTORY_LINES} WHERE reason IS NOT NULL
UNION ALL
SELECT 'scoring', file_id, line_no, reason, raw_line FROM {_SCORING_LINES} WHERE reason IS NOT NULL
"""

CSV_ROUND_TRIP = f"SELECT row_id, {FINITE_DATA_COLUMNS} FROM price_history"
