"""Build a deliberately corrupted copy of the smallest test tables. All injected values are synthetic."""

from datetime import date
from pathlib import Path
from random import Random

from priceband.schema import DATA_COLUMNS, PREDICTIONS
from tests.support import INF, NAN, TABLES, read_arrow, write_rows

SKEWED_PRODUCT_ID = 7

_EDGE_CASE_VALUES = {
    "bigint": [None, None, 0, -5, 2**62],
    "int": [None, None, -3, 2**31 - 1],
    "double": [None, NAN, INF, -INF, 0.0, -0.0],
    "date": [None, None, date(1969, 12, 31), date(2021, 3, 30)],
}
_EDGE_CASE_CSV_FIELDS = [
    '"',
    '"7"x',
    " 7 ",
    '"7"',
    "7.00",
    "1e999",
    "٧",
    "2021-02-30",
    "NULL",
    "",
    '7,"a,""b"""',
    "7\r",
    "+7.0",
]


def write_edge_case_tables(source_dir: str, output_dir: Path) -> None:
    """Write shuffled copies of the source tables with data skew and edge-case values.

    About a third of the rows share one product ID, about a tenth share one price pair,
    and any data column may contain an edge-case value.
    """
    for name in TABLES:
        table = read_arrow(source_dir, name)
        corrupt = _corrupt_file if name.endswith("_files") else _corrupt_row
        # Seed from the first column so that duplicate updates are corrupted identically.
        rows = [
            corrupt(name, row, Random(row[table.column_names[0]]))
            for row in table.to_pylist()
        ]
        Random(0).shuffle(rows)
        write_rows(output_dir, name, rows)


def _corrupt_row(table: str, row: dict, random: Random) -> dict:
    if random.random() < 1 / 3:
        row["product_id"] = SKEWED_PRODUCT_ID
    if "price_p05" in row and random.random() < 0.1:
        row |= {"price_p05": 3.0, "price_p95": 3.5}
    for column, data_type in DATA_COLUMNS.items():
        if column in row and random.random() < 0.03:
            row[column] = random.choice(
                [None, 0, 10**6]
                if column == "n_stores"
                else _EDGE_CASE_VALUES[data_type]
            )
    if PREDICTIONS[0] in row and random.random() < 0.1:
        row[random.choice(PREDICTIONS)] = random.choice(_EDGE_CASE_VALUES["double"])
    if table == "member_forecasts" and random.random() < 0.03:
        row["member_no"] = random.choice([-1, 0, 4])
    return row


def _corrupt_file(table: str, row: dict, random: Random) -> dict:
    header, *lines = (row["content"] or "").split("\n")
    for index, line in enumerate(lines):
        if random.random() < 0.2:
            fields = line.split(",")
            fields[random.randrange(len(fields))] = random.choice(_EDGE_CASE_CSV_FIELDS)
            lines[index] = ",".join(fields)
    return row | {"content": "\n".join([header, *lines])}
