"""Forecast next week's demand per SKU.

Most SKUs have only one or two order lines a week, and a few lines are bulk orders, so last week's units are
mostly noise. The forecast estimates the order line rate and the units per line separately and smooths both:
it applies absolute discounting to the line count and shrinks the line size towards the shop-wide mean.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemart.functions.clock import DAY, WEEK, day_start, midnight_epoch, shop_day
from tidemart.functions.numbers import quantity, total
from tidemart.operators.keyed import sum_by
from tidemart.plans.models.evaluation import DEFAULT_CUTOFF, publish_model
from tidemart.session import materialize
from tidemart.sources.changes import get_inserted_rows
from tidemart.sources.topics import CHANGE_TOPIC, read_messages

# Half-life of the exponential decay applied to the full sales history.
HALF_LIFE_WEEKS = 4
# Weight of the prior (the shop-wide mean line size), as a pseudo-count of order lines.
PRIOR_LINES = 20
LINE_DISCOUNTS = (0.0, 0.25, 0.5, 0.75, 1.0, 1.25, 1.5, 2.0)


def build_demand_snapshot(daily_sales: DataFrame, cutoff_ts: int) -> DataFrame:
    """Return features as of midnight `cutoff_ts` and the next week's `actual_units` for each previously sold SKU."""
    age = cutoff_ts - day_start("dt")
    daily_sales = daily_sales.withColumn(
        "weight", F.when(age > 0, F.pow(0.5, (age - DAY) / (HALF_LIFE_WEEKS * WEEK)))
    )
    weighted_lines, weighted_units = (
        total(F.col("weight") * F.col(name)) for name in ("lines", "units")
    )
    daily_totals = daily_sales.groupBy("dt").agg(
        F.max("weight").alias("weight"),
        weighted_lines.alias("lines"),
        weighted_units.alias("units"),
    )
    trading_days, mean_line_size = daily_totals.selectExpr(
        "sum(weight)", "try_divide(sum(units), sum(lines))"
    ).first()

    skus = daily_sales.groupBy("sku_id").agg(
        total(F.when(age.between(1, WEEK), F.col("units"))).alias("last_week_units"),
        total(F.when(age.between(1 - WEEK, 0), F.col("units"))).alias("actual_units"),
        weighted_lines.alias("line_ct"),
        (
            (weighted_units + PRIOR_LINES * (mean_line_size or 0.0))
            / (weighted_lines + PRIOR_LINES)
        ).alias("line_size"),
        F.bool_or(age > 0).alias("known"),
    )
    return skus.filter("known").withColumn(
        "weeks", F.lit(max(trading_days or 0, 1) / 7)
    )


def _forecast(discount: float) -> Column:
    return (
        F.greatest(F.col("line_ct") - discount, F.lit(0.0))
        / F.col("weeks")
        * F.col("line_size")
    )


def _total_absolute_error(forecast: Column) -> Column:
    return total(F.abs(forecast - F.col("actual_units")))


def sku_demand_forecast(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    cutoff: date = DEFAULT_CUTOFF,
) -> DataFrame:
    """Return each SKU's forecast and actual units for the week starting at the cutoff, plus the prior week's units.

    The line count discount is selected by backtesting on the week before the cutoff. The report compares
    the total absolute error against two baselines: repeating last week and forecasting zero.
    """
    cutoff_ts = midnight_epoch(cutoff)
    lines = get_inserted_rows(
        read_messages(spark, input_dir, CHANGE_TOPIC),
        "order_detail",
        "sku_id",
        "sku_num",
    )
    sales = lines.filter("sku_id IS NOT NULL").select(
        "sku_id",
        shop_day("ts").alias("dt"),
        F.expr("1L AS lines"),
        F.greatest(quantity("sku_num"), F.lit(0)).alias("units"),
    )
    daily_sales = materialize(sum_by(sales, ["sku_id", "dt"]))

    backtest_errors = (
        build_demand_snapshot(daily_sales, cutoff_ts - WEEK)
        .agg(
            *[
                _total_absolute_error(_forecast(candidate))
                for candidate in LINE_DISCOUNTS
            ]
        )
        .first()
    )
    _, discount = min(zip(backtest_errors, LINE_DISCOUNTS))
    forecast = _forecast(discount).alias("forecast_units")
    sku_forecasts = build_demand_snapshot(daily_sales, cutoff_ts).select(
        "sku_id", "last_week_units", "actual_units", forecast
    )
    errors = sku_forecasts.agg(
        _total_absolute_error(F.col("forecast_units")).alias("error"),
        _total_absolute_error(F.col("last_week_units")).alias("last_week_error"),
        _total_absolute_error(F.lit(0)).alias("zero_error"),
    )
    publish_model(
        spark,
        output_dir,
        "sku_demand_forecast",
        {"line_discount": discount} | errors.first().asDict(),
    )
    return sku_forecasts
