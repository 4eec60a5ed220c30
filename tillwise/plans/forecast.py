"""Revenue forecasting jobs: overall, per product with enough history, and per saved filter."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tillwise.operators import dashboard, forecasts, holt_winters, sales, series
from tillwise.operators.filters import filter_sales, find_unmatched_filters
from tillwise.plans.outputs import OutputPaths
from tillwise.plans.reporting import logger, set_aside, warn_if_not_empty
from tillwise.session import run_concurrently
from tillwise.sources.tables import save_table
from tillwise.store import Store
from tillwise.workspace import materialize


@dataclass(frozen=True)
class ForecastReport:
    """The result of `forecast_revenue`.

    Attributes:
        predictions: Actual and predicted revenue for each month, with the fitted weights.
        refusal: The reason fitting was skipped, or None. If set, the saved result is empty.
    """

    predictions: DataFrame
    actual_rows: int
    forecast_rows: int
    refusal: str | None


def forecast_revenue(
    store: Store,
    outputs: OutputPaths,
    horizon: int = holt_winters.HORIZON,
    fill_gaps: bool = False,
    through: date | None = None,
) -> ForecastReport:
    """Fit a seasonal model to total monthly revenue and save the history with its forecast.

    Args:
        fill_gaps: Treat months without sales as zero. By default they are treated as missing data.
        through: The last order date to include. A partial month would look like a revenue drop.
    """
    orders = filter_sales(sales.order_totals(store), end=through)
    return save_forecast(series.monthly_revenue(orders), outputs, horizon, fill_gaps)


def save_forecast(
    monthly: DataFrame,
    outputs: OutputPaths,
    horizon: int = holt_winters.HORIZON,
    fill_gaps: bool = False,
) -> ForecastReport:
    """Fit and save a forecast as in `forecast_revenue`, from precomputed ``(month, revenue)`` rows.

    The previous result is overwritten even if fitting is skipped, because it is stale.
    """
    monthly = materialize(series.fill_months(monthly) if fill_gaps else monthly)
    coverage = series.find_series_gaps(monthly).first()
    skip_reason = _get_skip_reason(coverage.n_months, coverage.missing_months)
    if skip_reason:
        logger.warning("No revenue forecast: %s", skip_reason)

    history = holt_winters.histories(monthly).filter(lit(coverage.ready))
    predictions = materialize(
        holt_winters.predictions(holt_winters.fit(history), horizon=horizon)
    )
    folder = outputs.forecast.replace(
        forecasts.format_forecast_table(predictions).orderBy("month")
    )

    actual_rows, forecast_rows = (
        (coverage.n_months, horizon) if coverage.ready else (0, 0)
    )
    logger.info(
        "Wrote %d actual and %d forecast months to %s",
        actual_rows,
        forecast_rows,
        folder,
    )
    return ForecastReport(predictions, actual_rows, forecast_rows, skip_reason)


def forecast_products(store: Store, outputs: OutputPaths) -> DataFrame:
    """Fit and save a separate forecast for each product with sales in at least 24 months."""
    keys = ["product_id"]
    monthly = series.monthly_revenue(sales.dated_lines(store), keys)
    eligible, too_short = forecasts.split_by_history_length(monthly, keys)
    predictions = holt_winters.predictions(holt_winters.fit(eligible), keys)
    saved, _ = run_concurrently(
        store.spark,
        lambda: save_table(predictions, outputs.path("product_forecasts")),
        lambda: set_aside(
            too_short,
            outputs.path("unforecast_products"),
            "Products with too little history",
        ),
    )
    return saved


def forecast_filters(store: Store, filters: DataFrame) -> DataFrame:
    """Forecast revenue for each saved filter, and warn about filters with insufficient history."""
    keys = ["filter_id"]
    history = materialize(
        holt_winters.histories(dashboard.filtered_trend(store, filters), keys)
    )
    warn_if_not_empty(
        find_unmatched_filters(history, filters), "Filters with too little history"
    )
    return holt_winters.predictions(holt_winters.fit(history), keys)


def _get_skip_reason(n_months: int, missing_months: int) -> str | None:
    if missing_months:
        return f"the series has no sales in {missing_months} of its inner months"
    if n_months < series.MIN_MONTHS:
        return f"the series has {n_months} months, and a seasonal model needs {series.MIN_MONTHS}"
    return None
