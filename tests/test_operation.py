"""Tests for storage helpers, physical query plans and the CLI."""

import re
from pathlib import Path
from types import SimpleNamespace

import pandas as pd
import pytest

from priceband.cli import get_jobs
from priceband.storage import (
    make_unique_path,
    read_json,
    scratch_table,
    get_shared_dir,
    write_json,
)
from tests.support import get_physical_plan


def test_shared_dir_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_scratch_table_uses_shared_dir_and_deletes_only_its_own_files(spark):
    shared_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    assert Path(make_unique_path(spark, "anything")).parent == shared_dir
    existing_paths = set(shared_dir.iterdir())
    with scratch_table(spark.range(3), "numbers") as df:
        assert df.count() == 3 and len(set(shared_dir.iterdir()) - existing_paths) == 1
    assert set(shared_dir.iterdir()) == existing_paths


def test_write_json_overwrites_existing_file(spark, tmp_path):
    for value in ({"long": "x" * 100}, [0.1, None]):
        write_json(spark, f"{tmp_path}/new/state.json", value)
        assert read_json(spark, f"{tmp_path}/new/state.json") == value


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE))


@pytest.mark.parametrize(
    "name, expected",
    [
        ("iqr_outliers", 0),
        ("target_encoding", 0),
    ],
)
def test_final_plans_have_no_extra_shuffles_or_python_udfs(
    spark, small_dir, name, expected
):
    plan = get_physical_plan(get_jobs()[name](spark, small_dir))
    assert count_shuffles(plan) == expected
    assert not re.search("Python|Arrow|Cartesian|NestedLoop|SinglePartition", plan)


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, small_dir):
    plan = get_physical_plan(get_jobs()["approx_product_medians"](spark, small_dir))
    assert re.search(r"PushedFilters: .*LessThanOrEqual\(price_p95", plan)
    assert (
        "ReadSchema: struct<product_id:bigint,price_p05:double,price_p95:double>"
        in plan
    )
