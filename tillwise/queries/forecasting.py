"""Holt-Winters revenue forecasts, using default smoothing weights or weights fitted per series."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillwise.operators import forecasts, holt_winters, sales, series
from tillwise.operators.activity import MonthlyActivity
from tillwise.operators.feed import deduplicate_complete_lines
from tillwise.operators.holt_winters import HORIZON, PERIOD, WEIGHTS
from tillwise.plans import forecast
from tillwise.queries.inputs import read_feed, read_filters, temporary_outputs
from tillwise.sources.dataset import read_store

_PRODUCT = ("product_id",)
_CATEGORY = ("category",)
_REGION_AND_CATEGORY = ("region", "category")


def series_gaps(spark: SparkSession, dataset: str) -> DataFrame:
    """Report each product's missing months and whether its history is suitable for forecasting."""
    lines = sales.dated_lines(read_store(spark, dataset))
    return series.find_series_gaps(series.monthly_revenue(lines, _PRODUCT), _PRODUCT)


def seasonal_decomposition(spark: SparkSession, dataset: str) -> DataFrame:
    """Decompose revenue per region and category into trend, seasonal and residual components."""
    keys = _REGION_AND_CATEGORY
    monthly_revenue = series.monthly_revenue(
        sales.sales_wide(read_store(spark, dataset)), keys
    )
    return series.decompose(series.align_series(monthly_revenue, keys), keys)


def holt_winters_smooth(spark: SparkSession, dataset: str) -> DataFrame:
    """Return a six-month forecast per product, with its level, trend and seasonal components."""
    history = _build_revenue_histories(
        sales.dated_lines(read_store(spark, dataset)), _PRODUCT
    )
    forecast_df = holt_winters.project(holt_winters.smooth(history))
    return forecast_df.select(
        *_PRODUCT, "month", "forecast", "level", "trend", "season", "sse"
    )


def actual_and_forecast(spark: SparkSession, dataset: str) -> DataFrame:
    """Return total monthly revenue followed by a six-month forecast, labeled by row type."""
    orders = sales.order_totals(read_store(spark, dataset))
    return forecasts.forecast_with_default_weights(series.monthly_revenue(orders))


def forecast_view(spark: SparkSession, dataset: str) -> DataFrame:
    """Build the forecast panel for each saved filter, using that filter's forecast horizon."""
    filters = read_filters(spark, dataset)
    panel_df = forecasts.forecast_view(actual_and_forecast(spark, dataset), filters)
    return panel_df.withColumn("revenue", col("revenue").cast("double"))


def forecast_total(spark: SparkSession, dataset: str) -> DataFrame:
    """Return actual and forecast revenue by region and year."""
    history = _build_revenue_histories(
        sales.order_totals_with_region(read_store(spark, dataset)), ["region"]
    )
    return forecasts.yearly_totals(holt_winters.smooth(history), ["region"])


def forecast_backtest(spark: SparkSession, dataset: str) -> DataFrame:
    """Compute forecast error per region and category, holding out the last six months."""
    history = _build_revenue_histories(
        sales.sales_wide(read_store(spark, dataset)), _REGION_AND_CATEGORY
    )
    backtest_df = forecasts.run_backtest(history, [HORIZON], holt_winters.smooth)
    return forecasts.compute_backtest_errors(backtest_df, _REGION_AND_CATEGORY)


def forecast_vs_feed(spark: SparkSession, dataset: str) -> DataFrame:
    """Compare each category's forecast with the revenue received in the feed to date."""
    forecast_df = holt_winters.project(
        holt_winters.smooth(_build_category_histories(spark, dataset))
    )
    feed_lines = deduplicate_complete_lines(
        read_feed(spark, dataset), ["order_date", "category", "net_amount"]
    )
    return forecasts.compare_with_sales(forecast_df, feed_lines, _CATEGORY)


def forecast_by_segment(spark: SparkSession, dataset: str) -> DataFrame:
    """Forecast six months of revenue per segment, based on current segment membership."""
    activity = MonthlyActivity.of(read_store(spark, dataset))
    monthly_revenue = activity.revenue_by_segment(activity.buyers().assign())
    models = holt_winters.smooth(
        forecasts.build_aligned_histories(monthly_revenue, ["segment"])
    )
    return holt_winters.project(models).select("segment", "month", "forecast")


def forecast_revenue(spark: SparkSession, dataset: str) -> DataFrame:
    """Fit and save the total revenue forecast, and return monthly rows with the fitted weights."""
    report = forecast.forecast_revenue(
        read_store(spark, dataset), temporary_outputs(spark)
    )
    return report.predictions.select(
        "month", forecasts.row_type(), "actual", "predicted", *WEIGHTS
    )


def fit_product_forecasts(spark: SparkSession, dataset: str) -> DataFrame:
    """Fit and save a forecast for every product that has sold in at least 24 months."""
    return forecast.forecast_products(
        read_store(spark, dataset), temporary_outputs(spark)
    )


def fit_forecast_hierarchy(spark: SparkSession, dataset: str) -> DataFrame:
    """Fit forecasts per region and category, with bottom-up regional and company totals."""
    keys = _REGION_AND_CATEGORY
    models = holt_winters.fit(
        _build_revenue_histories(sales.sales_wide(read_store(spark, dataset)), keys)
    )
    return forecasts.with_bottom_up_totals(holt_winters.predictions(models, keys), keys)


def refit_filtered_forecasts(spark: SparkSession, dataset: str) -> DataFrame:
    """Refit the revenue forecast on the order lines matching each saved filter."""
    return forecast.forecast_filters(
        read_store(spark, dataset), read_filters(spark, dataset)
    )


def rolling_refit_backtest(spark: SparkSession, dataset: str) -> DataFrame:
    """Backtest each category, refitting at the last twelve origins with a full horizon of actuals."""
    origin_offsets = range(HORIZON, HORIZON + PERIOD)
    history = _build_category_histories(spark, dataset)
    return forecasts.run_backtest(history, origin_offsets, holt_winters.fit).select(
        *_CATEGORY,
        "origin",
        "horizon",
        "actual",
        "year_before",
        col("forecast").alias("predicted"),
        *WEIGHTS,
        "sse",
    )


def _build_revenue_histories(lines: DataFrame, keys: Sequence[str]) -> DataFrame:
    return forecasts.build_aligned_histories(series.monthly_revenue(lines, keys), keys)


def _build_category_histories(spark: SparkSession, dataset: str) -> DataFrame:
    store = read_store(spark, dataset)
    return _build_revenue_histories(
        sales.join_item_products(store).join(store.orders, "order_id"), _CATEGORY
    )
