"""End-to-end tests for the ML forecast pipeline. Models use few trees unless the test checks accuracy."""

import json
import pickle
from dataclasses import replace

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from priceband.cli import main
from priceband.schema import PRICES
from tests import brute_force
from tests.support import read_arrow


def test_cli_writes_submission_from_train_and_test_csvs(spark, small_dir, tmp_path):
    history = read_arrow(small_dir, "price_history").to_pandas()
    scoring = (
        read_arrow(small_dir, "scoring_rows")
        .to_pandas()
        .set_index("row_id")
        .sort_index()
    )
    history["dt"] = pd.to_datetime(history["dt"]) + pd.to_timedelta(
        history["row_id"] % 1440, "min"
    )
    history = history.assign(n_stores=history["n_stores"] / 4, note="two\n7,lines")
    history.drop(columns="row_id").iloc[:, ::-1].to_csv(
        tmp_path / "train.csv", index=False, na_rep="#N/A"
    )
    scoring.to_csv(tmp_path / "test.csv", na_rep="None")
    output_dir = tmp_path / "new" / "results"
    assert main(["forecast", str(tmp_path), str(output_dir), "--rounds", "32"]) == 0

    submission = pd.read_csv(output_dir / "submission.csv", index_col="row_id")
    assert list(submission) == list(PRICES) and list(submission.index) == list(
        scoring.index
    )
    (products_path,) = output_dir.glob("models/*/products")
    medians = pd.read_parquet(products_path).set_index("product_id")
    baseline_width = scoring["product_id"].map(
        medians["price_p95_median"] - medians["price_p05_median"]
    )
    width = submission["price_p95"] - submission["price_p05"]
    has_history = baseline_width.notna()
    assert (width >= 0.1 - 1e-9).all() and (
        width <= np.maximum(3 * baseline_width, 0.1) + 1e-9
    )[has_history].all()
    assert (~has_history).any() and np.allclose(
        submission[~has_history], submission[has_history].median()
    )
    training_data = pd.read_parquet(products_path.with_name("training_table"))
    assert training_data["dt"].dt.minute.any() and (training_data["n_stores"] % 1).any()

    report = json.loads((output_dir / "report.json").read_text())
    assert (
        report["feature_count"] == 35 + report["component_count"]
        and 5 <= report["cluster_count"] <= 14
    )
    assert (
        report["removed_rows"] > 0
        and report["n_rows"] == len(scoring)
        and len(report["first_rows"]) == 5
    )
