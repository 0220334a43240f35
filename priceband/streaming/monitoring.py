"""A streaming job that monitors forecast quality as observed prices and corrections arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from priceband.functions.numeric import all_finite
from priceband.operators.evaluation import actual_prices, mean_losses, observed_only
from priceband.operators.joins import Lookup
from priceband.operators.missing import priced_rows
from priceband.operators.updates import PRODUCT_DAY, has_product_day
from priceband.schema import PREDICTIONS, PRICES
from priceband.sources.batch_tables import AppendTable, UpsertTable
from priceband.sources.tables import stream_table
from priceband.storage import materialize, make_unique_path
from priceband.streaming.runner import run_micro_batches

__all__ = ["stream_daily_loss"]


def stream_daily_loss(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain the daily pinball loss of the draft intervals against the latest observed prices.

    Forecasts and actuals can arrive in either order, and corrections at any time. Both are therefore
    persisted in tables, and each batch recomputes the dates it affects.
    """
    job_dir = out_dir or make_unique_path(spark, "daily-loss")
    drafts_table = AppendTable(spark, f"{job_dir}/drafts")
    actuals_table = UpsertTable(
        spark, f"{job_dir}/actuals", PRODUCT_DAY, version="update_id"
    )
    losses_table = UpsertTable(spark, f"{job_dir}/daily_losses", ["dt"])
    draft_cols = ["row_id", *PRODUCT_DAY, *PREDICTIONS]

    def upsert_daily_losses(events_df: DataFrame, batch_id: int) -> None:
        # Sort by date before writing so later batches can skip data for unaffected dates.
        events_df = materialize(events_df.sortWithinPartitions("dt"))
        drafts_table.append(
            events_df.filter("row_id IS NOT NULL").select(*draft_cols), batch_id
        )
        actuals_table.upsert(actual_prices(events_df, version="update_id"), batch_id)

        is_affected_date = F.col("dt").isin(
            events_df.agg(F.collect_set("dt")).first()[0]
        )
        actuals_lookup = Lookup.of(
            actuals_table.read().filter(is_affected_date), PRODUCT_DAY
        )
        by_date = observed_only(
            actuals_lookup.attach(drafts_table.read().filter(is_affected_date))
        ).groupBy("dt")
        losses_table.upsert(
            by_date.agg(
                F.count("*").alias("n_rows"), *mean_losses(PREDICTIONS).values()
            ),
            batch_id,
        )

    forecast_df = (
        stream_table(spark, data_dir, "draft_intervals")
        .filter(all_finite(PREDICTIONS))
        .select(*draft_cols)
    )
    observed_df = priced_rows(stream_table(spark, data_dir, "price_updates")).select(
        "update_id", *PRODUCT_DAY, *PRICES
    )
    run_micro_batches(
        forecast_df.unionByName(observed_df, allowMissingColumns=True).filter(
            has_product_day()
        ),
        job_dir,
        upsert_daily_losses,
    )
    return losses_table.read()
