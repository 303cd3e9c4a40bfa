"""Plans for the year to come: each merchant's next 12 months from the model that
did best in its own backtest, their sums per region and business line, and what
such a choice of models would have cost in the past."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from backcast.config import HORIZON, SEASON
from backcast.functions.columns import clean_double, month_start
from backcast.operators.prepare import clean_series, prepare_panel, series_status
from backcast.operators.revisions import latest_versions
from backcast.operators.selection import forecasts_by_origin, lowest
from backcast.operators.series import series_rows
from backcast.operators.sheets import sheet_long
from backcast.plans.common import load_panel, load_sheets
from backcast.session import folder_tag, once_per_input, output_path, saved
from backcast.sources.sinks import read_table, write_table
from backcast.sources.tables import table_path

KEY = "merchant_id"


def usable_series(panel: DataFrame) -> DataFrame:
    """One row per merchant that every model can be backtested on: no month
    missing or sent twice, and two years of positive revenue before the last
    year (status ``ok``)."""
    series = series_rows(clean_series(prepare_panel(panel)))
    train = F.slice("ys", 1, F.col("n_train"))
    return series.where((F.col("n_train") >= 2 * SEASON) & (F.array_min(train) > 0))


def plan_next_year(spark: SparkSession, panel: DataFrame, target: str) -> dict[str, DataFrame]:
    """Forecast the 12 months after each merchant's last one.

    ``panel`` has one row per merchant and month.  Eight models forecast the
    last 12 months from the earlier ones; that with the lowest MAPE is fitted
    again to all months.  Writes and returns two tables under ``target``:
    ``forecasts``, and ``left_out`` with the status and reason of every merchant
    without a forecast.
    """
    models = forecasts_by_origin(spark, usable_series(panel), (HORIZON, 0))
    columns = ["Model", f"MAPE_{HORIZON}", "forecasts_0", "first_month", "n", "last_year"]
    best = models.groupBy(KEY).agg(lowest(f"MAPE_{HORIZON}", *columns).alias("best")).select(KEY, "best.*")
    steps = F.transform(
        F.sequence(F.lit(1), F.lit(HORIZON)),
        lambda k: F.struct(
            k.alias("step"),
            F.add_months("first_month", F.col("n") + k - 1).alias("date"),
            F.element_at("forecasts_0", k).alias("forecast"),
            F.element_at("last_year", k).alias("last_year"),
        ),
    )
    forecasts = best.select(KEY, "Model", F.col(f"MAPE_{HORIZON}").alias("holdout_MAPE"), F.inline(steps))
    path = os.path.join(target, "forecasts")
    write_table(forecasts, path, forecasts.schema)
    forecasts = read_table(spark, path, forecasts.schema)

    status = series_status(prepare_panel(panel)).select(KEY, "status", "reason")
    left_out = status.join(forecasts.where("step = 1").select(KEY), KEY, "left_anti")
    failed = F.col("status") == "ok"
    left_out = left_out.select(
        KEY,
        F.when(failed, "fit_failed").otherwise(F.col("status")).alias("status"),
        F.when(failed, "no model has finite forecasts").otherwise(F.col("reason")).alias("reason"),
    )
    path = os.path.join(target, "left_out")
    write_table(left_out, path, left_out.schema)
    return {"forecasts": forecasts, "left_out": read_table(spark, path, left_out.schema)}


def _next_year(spark: SparkSession, folder: str, target: str | None) -> dict[str, DataFrame]:
    """Tables of :func:`plan_next_year` for the latest version of every month, and
    those versions as ``panel``.  Without a ``target`` jobs of a session share one run."""
    feed = load_panel(spark, folder)

    def run() -> dict[str, DataFrame]:
        panel = saved(latest_versions(feed))
        place = target or output_path(spark, "next_year-" + folder_tag(folder))
        return {"panel": panel, **plan_next_year(spark, panel, place)}

    return run() if target else once_per_input("next_year", folder, feed, run)


def forecast_next_year(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Each merchant's next 12 months by the model that did best in its own
    backtest, from the latest version of every month.  Merchants left out are
    listed with the reason in the table ``left_out`` under ``target``."""
    forecasts = _next_year(spark, folder, target)["forecasts"]
    return forecasts.select(KEY, "step", "date", "Model", "holdout_MAPE", "forecast")


def merchant_groups(merchants: DataFrame) -> DataFrame:
    """Region and vertical of each merchant, once even if the directory repeats it."""
    return merchants.groupBy(KEY).agg(F.min(F.struct("region", "vertical")).alias("group")).select(KEY, "group.*")


def plan_groups(forecasts: DataFrame, merchants: DataFrame, latest_month) -> DataFrame:
    """Sums of next-year ``forecasts`` per region, vertical and month.

    Only merchants whose last month is ``latest_month`` are planned.  A merchant
    counts in the group that ``merchants`` names, or under NULL for both if it
    isn't there, so the groups of a month add up to all planned merchants.
    """
    current = forecasts.where(F.add_months("date", -F.col("step")) == F.lit(latest_month))
    return current.join(merchant_groups(merchants), KEY, "left").groupBy("region", "vertical", "date").agg(
        F.count(F.lit(1)).alias("n_merchants"), F.sum("last_year").alias("last_year"), F.sum("forecast").alias("forecast")
    )


def revenue_plan(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Revenue planned for the next 12 months per region and business line,
    beside the same months of the year before."""
    tables = _next_year(spark, folder, target)
    merchants = spark.read.parquet(table_path(folder, "merchants"))
    return plan_groups(tables["forecasts"], merchants, tables["panel"].agg(F.max("date")).first()[0])


def selection_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Error of planning with each merchant's best model when it is chosen
    before the year it is scored on.

    The choice is the model with the lowest MAPE on the 12 months before the
    last 12; ``chosen_MAPE`` is its error on the last 12, next to that of the
    model that turned out best and of Seasonal Naive.  Merchants need 48 months,
    so that every fit has two years.
    """
    first, last = f"MAPE_{2 * HORIZON}", f"MAPE_{HORIZON}"
    series = usable_series(load_panel(spark, folder)).where(F.col("n") >= 2 * HORIZON + 2 * SEASON)
    found = forecasts_by_origin(spark, series, (2 * HORIZON, HORIZON)).groupBy(KEY).agg(
        lowest(first, "Model", last).alias("chosen"),
        lowest(last, "Model").alias("best"),
        F.min(last).alias("best_MAPE"),
        F.max(F.when(F.col("Model") == "Seasonal Naive", F.col(last))).alias("baseline_MAPE"),
    )
    return found.select(
        KEY,
        F.col("chosen.Model").alias("chosen_model"),
        F.col(f"chosen.{last}").alias("chosen_MAPE"),
        F.col("best.Model").alias("best_model"),
        "best_MAPE",
        "baseline_MAPE",
    )


def compare_sheets(sheets: DataFrame, panel: DataFrame, merchants: DataFrame) -> DataFrame:
    """Saved forecasts of ``sheets`` against the latest revenue in ``panel``, per
    region, vertical, model and month.

    ``variance`` is revenue less forecast, ``variance_to_date`` its sum since
    January, and ``restated`` the part due to corrections since the sheet was made.
    A month of a merchant counts where forecast, recorded and latest revenue exist.
    Merchants that aren't in ``merchants`` count under NULL.
    """
    pairs = sheet_long(sheets).select(
        KEY, "Model", month_start("date").alias("date"), clean_double("actual").alias("actual"),
        clean_double("f").alias("forecast"),
    ).dropna(subset=["actual", "forecast"])
    latest = latest_versions(panel.join(sheets.select(KEY).distinct(), KEY, "left_semi"))
    pairs = pairs.join(latest.where("revenue IS NOT NULL").select(KEY, "date", "revenue"), [KEY, "date"])
    group = ["region", "vertical", "Model"]
    months = pairs.join(merchant_groups(merchants), KEY, "left").groupBy(*group, "date").agg(
        F.count(F.lit(1)).alias("n_pairs"),
        F.sum("forecast").alias("forecast"),
        F.sum("revenue").alias("revenue"),
        (F.sum("revenue") - F.sum("forecast")).alias("variance"),
        (F.sum("revenue") - F.sum("actual")).alias("restated"),
    )
    to_date = Window.partitionBy(*group, F.year("date")).orderBy("date")
    return months.withColumn("variance_to_date", F.sum("variance").over(to_date))


def plan_variance(spark: SparkSession, folder: str) -> DataFrame:
    """How far revenue is from the saved forecasts, per region and business line,
    month by month and for the year to date."""
    merchants = spark.read.parquet(table_path(folder, "merchants"))
    return compare_sheets(load_sheets(spark, folder), load_panel(spark, folder), merchants)
