"""Tests for CSV reading and writing. All malformed lines are synthetic."""

from datetime import date

import numpy as np
import pandas as pd
import pytest
from priceband.sources.deliveries import parse_csv_files

CSV_COLUMNS = {"id": "int", "day": "date", "price": "double"}
DAY = date(2020, 2, 29)


def parse_csv_contents(spark, *contents):
    files_df = spark.createDataFrame(
        list(enumerate(contents)), "file_id long, content string"
    )
    rows = parse_csv_files(files_df, CSV_COLUMNS, required=["id"]).collect()
    return {
        (row.file_id, row.line_no): row.reason or (row.id, row.day, row.price)
        for row in rows
    }


def test_each_line_is_parsed_or_rejected_with_reason(spark):
    expected_by_line = {
        "1,2020-02-29,2.5,x": (1, DAY, 2.5),
        '"+1.0"," 2020-02-29 ","-.5e1","a,""b"""': (1, DAY, -5.0),
        '1,,,say "hi"': (1, None, None),
        '1,N/A,-inf,"' + 'é"",' * 50_000 + '"': (1, None, None),
        "2147483647": (2**31 - 1, None, None),
        '1,,,"open': "bad_quote",
        '1,,"2"5,,too many': "bad_quote",
        "x,,,,": "extra_fields",
        "2147483648": "bad_value",
        "1.5": "bad_value",
        "٣": "bad_value",
        "1,2021-02-29": "bad_value",
        "1,2020-2-9": "bad_value",
        "1,,1e999": "bad_value",
        "1,,2.5d": "bad_value",
        "1,,Infinity": "bad_value",
        "1,,\t2": "bad_value",
        "id,day,price,note": "bad_value",
        "NULL,,2": "missing_id",
        "  ": "missing_id",
    }
    actual = parse_csv_contents(
        spark, "\n".join(["id,day,price,note", *expected_by_line])
    )
    assert actual == {
        (0, line_no): expected
        for line_no, expected in enumerate(expected_by_line.values(), 2)
    }


def test_columns_are_resolved_from_each_file_header(spark):
    actual = parse_csv_contents(
        spark,
        '\N{BYTE ORDER MARK}"price",id,day,id\r\n\r\n2,1,2020-02-29,oops\r\n',
        "ID,day,price\n1,,2",
        "id, day,price\n1,,2",
        "\nid,day,price",
        "id,day,price\n",
        "",
        None,
    )
    assert actual == {
        (0, 3): (1, DAY, 2.0),
        (1, 2): "bad_header",
        (2, 2): "bad_header",
        (3, 2): "bad_header",
    }
