"""Hand-computed test cases for row features, encoders and the scaler, plus statistical checks of randomized steps."""

from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from priceband.functions.calendar import month_bucket, weekend_flag
from priceband.operators.encoding import CategoryEncoder
from priceband.operators.lags import add_lags, last_values
from priceband.operators.missing import fill_median
from priceband.operators.profiles import product_profiles
from priceband.operators.sampling import exact_subsample_conditions
from priceband.operators.scaling import PrincipalComponents, Scaler
from priceband.plans import encoding, encoding_sql
from priceband.plans.quantiles import approx_product_medians, approx_quantiles
from priceband.schema import MEDIANS, PRICES
from tests.support import (
    INF,
    NAN,
    assert_same_rows,
    to_indexed_pandas,
    read_valid_price_history,
    read_arrow,
    run_sql,
    write_rows,
)


def column(df, name):
    return [row[name] for row in df.orderBy("row_id").collect()]


def create_df_with_row_ids(spark, rows, schema):
    return spark.createDataFrame(
        [(i, *row) for i, row in enumerate(rows)], f"row_id bigint, {schema}"
    )


def test_month_buckets_are_not_calendar_quarters(spark):
    months_df = create_df_with_row_ids(
        spark, zip(range(1, 13)), "month int"
    ).withColumn("bucket", month_bucket())
    assert column(months_df, "bucket") == [0, 0, 0, 1, 1, 1, 1, 2, 2, 2, 2, 3]


def test_null_day_of_week_is_not_weekend(spark):
    days_df = create_df_with_row_ids(
        spark, zip([4, 5, 6, 7, None]), "dow int"
    ).withColumn("flag", weekend_flag())
    assert column(days_df, "flag") == [0, 1, 1, 0, 0]


def test_imputes_nulls_with_interpolated_median(spark):
    df = create_df_with_row_ids(
        spark,
        [(1, None), (2, None), (3, None), (10, None), (None, None)],
        "x int, empty double",
    )
    filled_df = fill_median(df, ["x", "empty"])
    assert column(filled_df, "x") == [1, 2, 3, 10, 2.5]
    assert column(filled_df, "empty") == [None] * 5


def test_lags_use_row_offsets_and_support_custom_partition_key(spark):
    rows = [
        (2, 9, date(2020, 1, 1), 30.0),
        (1, 9, date(2020, 1, 9), 20.0),
        (1, 9, date(2020, 1, 1), 10.0),
    ]
    df = create_df_with_row_ids(
        spark, rows, "product_id bigint, shelf int, dt date, x double"
    )
    assert column(add_lags(df, ["x"], [1]), "x_lag_1_product_id") == [None, 10.0, None]
    shelf_lags_df = add_lags(
        df, ["x"], [1], group="shelf", order=["product_id", "dt", "row_id"]
    )
    assert column(shelf_lags_df, "x_lag_1_shelf") == [20.0, 10.0, None]


def test_last_values_skip_null_and_non_finite_values(spark):
    rows = [
        (1, date(2020, 1, day), value)
        for day, value in enumerate([5.0, 7.0, NAN, INF, None], 1)
    ]
    assert last_values(
        create_df_with_row_ids(spark, rows, "product_id bigint, dt date, x double"),
        ["x"],
    ).collect() == [(1, 7.0)]


def test_undefined_profile_statistics_default_to_zero(spark):
    schema = "product_id long, price_p05 double, price_p95 double, n_stores long, holiday_flag int, activity_flag int"
    df = create_df_with_row_ids(
        spark, [(1, 2.0, NAN, None, 1, 0), (2, -1e-6, 1.0, 3, 0, 0)], schema
    )
    single_row, zero_divisor = product_profiles(df).orderBy("product_id").collect()
    assert (
        single_row.price_p05_std,
        single_row.price_stability,
        single_row.price_p95_median,
        single_row.price_range_mean,
    ) == (0, 0, 0, -2)
    assert zero_divisor.price_stability is None


def test_target_encoding_shifts_from_prior_to_category_mean_around_twenty_rows(spark):
    rows = [(size, 10.0) for size in (18, 20, 22) for _ in range(size)] + [(0, -600.0)]
    stats_df = CategoryEncoder.fit(
        create_df_with_row_ids(spark, rows, "c int, y double"), ["c"], "y"
    ).statistics()
    target_codes = to_indexed_pandas(stats_df, "category_value")["target_code"]
    assert target_codes[[18, 20, 22]].tolist() == pytest.approx(
        [0.179862, 5, 9.820138], abs=1e-6
    )


def test_leave_one_out_encoding(spark):
    history_df = create_df_with_row_ids(
        spark,
        [(None, 10.0), (None, 20.0), (None, 30.0), (2, 100.0)],
        "c bigint, y double",
    )
    encoder = CategoryEncoder.fit(history_df, ["c"], "y")
    assert column(encoder.encode_history(history_df, "y"), "c_loo") == [25, 20, 15, 40]
    assert column(
        encoder.encode_scoring(
            create_df_with_row_ids(spark, zip([None, 2, 3]), "c bigint")
        ),
        "c_loo",
    ) == [20, 40, 40]


def test_training_noise_is_gaussian_independent_and_deterministic_per_row(
    spark, small_dir, tmp_path
):
    encoded_df = encoding.leave_one_out_history(spark, small_dir)
    noise_free_df = encoded_df.select("row_id", *encoding.LEAVE_ONE_OUT_COLUMNS)
    assert_same_rows(
        noise_free_df, run_sql(encoding_sql.NOISE_FREE_LEAVE_ONE_OUT_HISTORY, small_dir)
    )

    pdf = to_indexed_pandas(encoded_df)
    noise_factors = np.array(
        [
            pdf[f"{col_name}_noisy"] / pdf[col_name]
            for col_name in encoding.LEAVE_ONE_OUT_COLUMNS
        ]
    )
    margin = 1 / np.sqrt(len(pdf))
    np.testing.assert_allclose(noise_factors.mean(axis=1), 1, atol=0.4 * margin)
    np.testing.assert_allclose(noise_factors.std(axis=1), 0.1, atol=0.4 * margin)
    np.testing.assert_allclose(np.corrcoef(noise_factors), np.eye(6), atol=4 * margin)
    assert (abs(noise_factors - 1) < 0.1).mean() == pytest.approx(0.683, abs=0.02)

    write_rows(
        tmp_path,
        "price_history",
        reversed(read_arrow(small_dir, "price_history").to_pylist()),
    )
    assert_same_rows(encoding.leave_one_out_history(spark, str(tmp_path)), encoded_df)


def test_scaler_uses_population_stddev_and_unit_scale_for_constant_columns(spark):
    scaler = Scaler.fit(
        create_df_with_row_ids(
            spark, zip([0.0, 1.0, 4.0, 6.0], [0.1] * 4), "x double, same double"
        ),
        ["x", "same"],
    )
    assert scaler.means == pytest.approx(
        [2.75, 0.1]
    ) and scaler.scales == pytest.approx([2.384848, 1])


def test_pca_returns_no_components_for_constant_columns(spark):
    df = create_df_with_row_ids(spark, [(0.0, 0.0)] * 3, "x double, y double")
    pca = PrincipalComponents.fit(df, ["x", "y"])
    assert column(df.withColumn("scores", pca.scores()), "scores") == [[], [], []]


def test_pca_matches_numpy_svd(spark, odd_dir):
    scaled = to_indexed_pandas(
        encoding.standardize_encodings(spark, odd_dir), "source", "row_id"
    )
    _, singular_values, vectors = np.linalg.svd(
        scaled.loc["history"], full_matrices=False
    )
    variance_ratios = singular_values**2 / (singular_values**2).sum()
    n_components = next(
        count for count in range(1, 13) if variance_ratios[:count].sum() > 0.95
    )
    vectors = np.array(
        [vector * np.sign(max(vector, key=abs)) for vector in vectors[:n_components]]
    )

    fitted = to_indexed_pandas(
        encoding.encoding_components(spark, odd_dir), "component", "feature"
    )
    np.testing.assert_allclose(
        fitted["loading"].unstack()[encoding.ENCODED_COLUMNS], vectors, atol=1e-8
    )
    np.testing.assert_allclose(
        fitted["variance_share"].groupby("component").first(),
        variance_ratios[:n_components],
    )
    scores = to_indexed_pandas(
        encoding.encoding_component_scores(spark, odd_dir),
        "source",
        "row_id",
        "component",
    )
    np.testing.assert_allclose(scores["score"].unstack(), scaled @ vectors.T, atol=1e-7)


@pytest.mark.parametrize("count, size", [(0, 0), (1, 0), (25, 22), (70_001, 63_000)])
def test_subsamples_have_exact_size(spark, count, size):
    df = spark.range(count).toDF("row_id")
    conditions = exact_subsample_conditions(df, ["a", "b"])
    assert list(df.agg(*map(F.count_if, conditions.values())).first()) == [size, size]


def test_approx_quantiles_are_within_rank_error_bound(spark, data_dir):
    history = read_arrow(data_dir, "price_history").to_pandas()
    estimates = approx_quantiles(spark, data_dir).collect()
    assert len(estimates) == 21
    for col_name, percentile, count, estimate in estimates:
        values = history[col_name][np.isfinite(history[col_name])]
        assert count == len(values)
        assert (
            (values < estimate).mean() - 0.001
            <= percentile / 100
            <= (values <= estimate).mean() + 0.001
        )


def test_approx_product_medians_are_within_rank_error_bound(spark, data_dir):
    estimates = to_indexed_pandas(approx_product_medians(spark, data_dir), "product_id")
    joined = (
        read_valid_price_history(data_dir)
        .dropna(subset="product_id")
        .join(estimates, on="product_id")
    )
    assert (joined.groupby("product_id").size() == estimates["n_rows"]).all()
    for price_col, median_col in zip(PRICES, MEDIANS):
        for mask in (
            joined[price_col] < joined[median_col],
            joined[price_col] > joined[median_col],
        ):
            assert mask.groupby(joined["product_id"]).mean().max() <= 0.51
