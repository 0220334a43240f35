import json
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from priceband.operators.cells import (
    Cells,
    find_nearest_neighbours,
    squared_radius_bounds,
)
from priceband.plans import outliers, outliers_sql
from priceband.schema import HISTORY_COLUMNS, PRICES
from tests import brute_force
from tests.support import (
    to_indexed_pandas,
    read_valid_price_history,
    read_arrow,
    run_sql,
)

# Use a coarse grid so that duplicate points and distance ties are common.
grid_points = st.lists(
    st.tuples(st.integers(0, 6), st.integers(-40, 40)), min_size=2, max_size=300
).map(lambda rows: np.array(rows) / 10)


def create_points_df(spark, points):
    rows = [(i, *map(float, point)) for i, point in enumerate(points)]
    return spark.createDataFrame(rows, "row_id long, x double, y double")


@settings(deadline=None, database=None)
@given(grid_points, st.integers(1, 12))
def test_knn_matches_brute_force_and_breaks_ties_by_lowest_index(points, k):
    k = min(k, len(points) - 1)
    all_indices = np.arange(len(points))
    sq_distances = brute_force.squared_distances(points, points)
    np.fill_diagonal(sq_distances, np.inf)
    expected = np.sort(sq_distances.argsort(axis=1, kind="stable")[:, :k])
    actual = np.full_like(expected, -1)
    for query_indices, neighbours, _ in find_nearest_neighbours(
        points, points, k, all_indices
    ):
        actual[query_indices] = neighbours
    np.testing.assert_array_equal(actual, expected)
    assert (squared_radius_bounds(points, k) >= np.sort(sq_distances)[:, k - 1]).all()


@settings(deadline=None, database=None)
@given(grid_points, st.integers(0, 5), st.floats(0, 4))
def test_radius_query_includes_cell_of_every_point_in_range(
    points, depth, squared_radius
):
    cells = Cells.fit(points, depth)
    query_cell_pairs = set(
        zip(*cells.reached(points, np.full(len(points), squared_radius)))
    )
    query_indices, neighbour_indices = np.nonzero(
        brute_force.squared_distances(points, points) <= squared_radius
    )
    assert (
        set(zip(query_indices, cells.locate(points)[neighbour_indices]))
        <= query_cell_pairs
    )


def test_lof_matches_brute_force_on_edge_case_prices(spark, odd_dir):
    actual = to_indexed_pandas(outliers.local_outlier_factor(spark, odd_dir))
    valid_history = read_valid_price_history(odd_dir)
    pd.testing.assert_index_equal(actual.index, valid_history.index)
    np.testing.assert_allclose(
        actual["lof"],
        brute_force.local_outlier_factor(valid_history[list(PRICES)].to_numpy(), 50)[1],
    )
    assert (
        actual["is_outlier"] == (actual["lof"] > actual["lof"].quantile(0.99))
    ).all()


def test_approx_lof_is_close_to_exact_lof(spark, data_dir):
    exact = to_indexed_pandas(outliers.local_outlier_factor(spark, data_dir))
    estimated = to_indexed_pandas(outliers.approx_local_outliers(spark, data_dir))
    assert (abs(estimated["lof"] / exact["lof"] - 1) <= 0.1).mean() >= 0.99
    assert estimated["is_outlier"][exact["is_outlier"]].mean() >= 0.9


def test_isolation_forest_scores_are_close_to_reference_implementation(spark, odd_dir):
    scored = read_valid_price_history(odd_dir).join(
        to_indexed_pandas(outliers.isolation_forest_scores(spark, odd_dir))
    )
    expected = brute_force.compute_isolation_scores(
        scored[list(PRICES)].to_numpy(), 200, np.random.default_rng(0)
    )
    assert abs(scored["score"] - expected).mean() < 0.015
    assert scored.groupby(list(PRICES))["score"].nunique().max() == 1
    assert (
        scored["is_outlier"] == (scored["score"] > scored["score"].quantile(0.99))
    ).all()


def test_clean_history_drops_rows_flagged_by_any_detector(spark, small_dir, tmp_path):
    flags = to_indexed_pandas(outliers.clean_history(spark, small_dir, str(tmp_path)))
    assert (flags["kept"] == ~flags.drop(columns="kept").any(axis=1)).all()
    iqr_outlier_ids = run_sql(outliers_sql.IQR_OUTLIERS, small_dir)[
        "row_id"
    ].to_pylist()
    assert set(flags.index[flags["iqr_flag"]]) == set(iqr_outlier_ids)
    assert (
        flags["lof_flag"]
        == to_indexed_pandas(outliers.local_outlier_factor(spark, small_dir))[
            "is_outlier"
        ]
    ).all()
    assert (
        flags["isolation_flag"]
        == to_indexed_pandas(outliers.isolation_forest_scores(spark, small_dir))[
            "is_outlier"
        ]
    ).all()

    cleaned, unpriced = (
        pd.read_parquet(tmp_path / name) for name in ("cleaned_history", "unpriced")
    )
    assert list(cleaned) == list(HISTORY_COLUMNS) and sorted(cleaned["row_id"]) == list(
        flags.index[flags["kept"]]
    )
    assert len(unpriced) + len(flags) == len(read_arrow(small_dir, "price_history"))

    report = outliers.outlier_report(spark, small_dir).first().asDict()
    assert report.pop("unpriced_rows") == len(unpriced)
    assert report == json.loads((tmp_path / "report.json").read_text())
    assert report["removed_pct"] == pytest.approx(100 * (~flags["kept"]).mean())
