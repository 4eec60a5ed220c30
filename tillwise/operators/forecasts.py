"""Forecast tables and their derived views, totals, hierarchies and backtests."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    coalesce,
    col,
    count,
    count_if,
    explode,
    get,
    greatest,
    grouping_id,
    isnotnull,
    isnull,
    least,
    lit,
    sequence,
    size,
    when,
    year,
    zeroifnull,
)

from tillwise.functions.money import round_money, total
from tillwise.operators import holt_winters, series
from tillwise.operators.frames import join_lookup, scalar_aggregate, union_all
from tillwise.operators.holt_winters import HORIZON, PERIOD
from tillwise.workspace import materialize

ACTUAL = "actual"
FORECAST = "forecast"

# Builds models from histories: `holt_winters.smooth` or `holt_winters.fit`.
Estimator = Callable[[DataFrame], DataFrame]


def build_aligned_histories(monthly: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Build each series' history, from its first sale to the latest month across all series."""
    return holt_winters.histories(series.align_series(monthly, keys), keys)


def split_by_history_length(
    monthly: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split series by whether they have sales in at least 24 months.

    Returns aligned histories for those that do, and ``(*keys, sold_months)`` for the rest.
    """
    counted = materialize(
        monthly.withColumn("sold_months", count("*").over(Window.partitionBy(*keys)))
    )
    is_eligible = col("sold_months") >= series.MIN_MONTHS
    filled = series.fill_months(
        counted.filter(is_eligible).drop("sold_months"),
        keys,
        scalar_aggregate(counted, F.max("month")),
    )
    short_series = counted.filter(~is_eligible).select(*keys, "sold_months").distinct()
    return holt_winters.histories(filled, keys), short_series


def row_type() -> Column:
    """Return a ``type`` column labeling `holt_winters.predictions` rows as actual or forecast."""
    return when(isnull("actual"), FORECAST).otherwise(ACTUAL).alias("type")


def format_forecast_table(
    predictions: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Format model predictions as ``(*keys, month, revenue, type)``, rounded to cents."""
    revenue = coalesce("actual", round_money("predicted"))
    return predictions.select(*keys, "month", revenue.alias("revenue"), row_type())


def union_actual_and_forecast(
    actuals: DataFrame, forecast: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Union actuals and forecasts as ``(*keys, month, revenue, type)``, rounded to cents."""
    rounded = forecast.select(*keys, "month", round_money("forecast").alias("revenue"))
    return union_all(
        [
            actuals.withColumn("type", lit(ACTUAL)),
            rounded.withColumn("type", lit(FORECAST)),
        ]
    )


def forecast_with_default_weights(monthly: DataFrame) -> DataFrame:
    """Zero-fill a single series and append its forecast using the default smoothing weights.

    A series shorter than 24 months keeps its actual rows and gets no forecast.
    """
    filled = series.fill_months(monthly)
    models = holt_winters.smooth(holt_winters.histories(filled))
    return union_actual_and_forecast(filled, holt_winters.project(models))


def forecast_view(forecast: DataFrame, filters: DataFrame) -> DataFrame:
    """Return all actuals and the selected number of forecast months for each saved filter.

    Each month is exploded to the slider values that include it, which serve as the join key.
    """
    months_ahead = count_if(col("type") == FORECAST).over(series.month_window([]))
    visible_months = (
        forecast.withColumn("ahead", months_ahead)
        .withColumn("slider", explode(sequence(lit(1), lit(HORIZON))))
        .filter(col("ahead") <= col("slider"))
    )
    # `least` ignores nulls, so an unset slider defaults to the full horizon.
    slider = greatest(least("forecast_months", lit(HORIZON)), lit(1))
    sliders = filters.select("filter_id", slider.alias("slider"))
    return sliders.join(visible_months, "slider").select(
        "filter_id", "month", "type", "revenue"
    )


def sum_forecast_revenue(forecast: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Sum a forecast table's revenue. Combines actuals and forecasts unless grouped by ``type``."""
    return forecast.groupBy(*keys).agg(total("revenue").alias("forecast_revenue"))


def yearly_totals(models: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute unrounded actual, projected and combined revenue per series and year."""
    return (
        holt_winters.explode_model_months(models)
        .groupBy(*keys, year("month").alias("year"))
        .agg(
            zeroifnull(total("actual")).alias("actual_revenue"),
            zeroifnull(F.sum("forecast")).alias("projected_revenue"),
        )
        .withColumn(
            "forecast_revenue", col("actual_revenue") + col("projected_revenue")
        )
    )


def compare_with_sales(
    forecast: DataFrame, sales: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Join each forecast month to its actual revenue so far and compute the difference."""
    actuals = series.monthly_revenue(sales, keys)
    revenue = zeroifnull("revenue")
    return join_lookup(forecast, actuals, [*keys, "month"], ["revenue"]).select(
        *keys,
        "month",
        "forecast",
        revenue.alias("feed_revenue"),
        (revenue - col("forecast")).alias("difference"),
    )


def with_bottom_up_totals(predictions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Append forecast totals for every subset of the keys, so all hierarchy levels reconcile."""
    predictions = materialize(predictions)
    totals = (
        predictions.filter(isnull("actual"))
        .cube(*keys, "month")
        .agg(F.sum("predicted").alias("predicted"), grouping_id().alias("level"))
        .filter((col("level") > 0) & isnotnull("month"))
    )
    return union_all([predictions, totals.drop("level")])


def run_backtest(
    history: DataFrame, months_back: Sequence[int], estimator: Estimator
) -> DataFrame:
    """Run a rolling-origin backtest, training only on the months up to each origin.

    Returns the rows of `holt_winters.project` with their ``origin``, the month's ``actual`` revenue
    and its prior-year revenue in ``year_before``. Origins with under 24 months of data are skipped.
    """
    train_size = greatest(size("all_actuals") - col("back"), lit(0))
    train_history = (
        history.withColumnRenamed("actuals", "all_actuals")
        .withColumn("back", explode(lit(list(months_back))))
        .withColumn("actuals", F.slice("all_actuals", 1, train_size))
        .withColumn("last_month", add_months("last_month", -col("back")))
        .filter(holt_winters.has_enough_history())
    )
    index = size("actuals") + col("horizon") - 1
    return holt_winters.project(estimator(train_history)).withColumns(
        {
            "origin": col("last_month"),
            "actual": get("all_actuals", index),
            "year_before": get("all_actuals", index - PERIOD),
        }
    )


def compute_backtest_errors(backtest: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute a backtest's mean absolute error (MAE) and bias, plus the seasonal naive MAE."""
    error = col("forecast") - col("actual")
    naive_error = (col("actual") - col("year_before")).cast("double")
    return backtest.groupBy(*keys).agg(
        avg(F.abs(error)).alias("mae"),
        avg(error).alias("bias"),
        avg(F.abs(naive_error)).alias("naive_mae"),
    )
