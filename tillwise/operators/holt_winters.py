"""Additive Holt-Winters models with yearly seasonality, one per time series.

In error-correction form (Hyndman, Koehler, Snyder and Grose, 2002), the monthly update is::

    error   = actual - (level + trend + season)
    level  += trend + alpha * error
    trend  += alpha * beta * error
    season += gamma * error

Each series is collected into one row, its *history*, so Spark can distribute series across the
cluster. Both `smooth` and `fit` turn histories into *models* by adding the final ``level`` and
``trend``, the seasonal components of the next twelve months in order (``seasons``), and the sum of
squared errors (``sse``).
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    get,
    inline,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
)
from pyspark.sql.types import StructType

from tillwise.functions.dates import MONTHS_PER_YEAR
from tillwise.operators import holt_winters_tasks
from tillwise.operators.frames import make_struct
from tillwise.operators.series import MIN_MONTHS
from tillwise.schemas import DOUBLE, VECTOR, schema
from tillwise.session import get_shuffle_partitions

cloudpickle.register_pickle_by_value(holt_winters_tasks)

PERIOD = MONTHS_PER_YEAR
HORIZON = 6
WEIGHTS = ("alpha", "beta", "gamma")

_FITTED_MODEL_SCHEMA = schema(
    **dict.fromkeys(WEIGHTS, DOUBLE),
    level=DOUBLE,
    trend=DOUBLE,
    seasons=VECTOR,
    sse=DOUBLE,
    fitted=VECTOR,
)


@dataclass(frozen=True)
class SmoothingWeights:
    """Smoothing parameters for the level, trend and seasonal components."""

    alpha: float
    beta: float
    gamma: float


# Moderate defaults for forecasts that must not depend on fitted parameters.
DEFAULT_WEIGHTS = SmoothingWeights(alpha=0.3, beta=0.1, gamma=0.2)


def histories(monthly: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Collect gap-free series into ``(*keys, last_month, actuals)``, dropping short series.

    The array has one element per month, so its size is bounded by the date range.
    """
    sorted_months = sort_array(collect_list(struct("month", "revenue")))
    history = monthly.groupBy(*keys).agg(
        F.max("month").alias("last_month"), sorted_months["revenue"].alias("actuals")
    )
    return history.filter(has_enough_history())


def has_enough_history() -> Column:
    """Return whether a history is long enough to fit a model."""
    return size("actuals") >= MIN_MONTHS


def smooth(
    history: DataFrame, weights: SmoothingWeights = DEFAULT_WEIGHTS
) -> DataFrame:
    """Apply Holt-Winters smoothing with fixed weights, entirely in the JVM.

    The initial level is the first year's mean, the initial trend is the monthly slope between the
    first two yearly means, and the initial seasonal components are the first year's deviations from
    its mean.
    """

    def slice_year(year_index: int) -> Column:
        return F.slice(_actuals_vector(), 1 + year_index * PERIOD, PERIOD)

    def mean(values: Column) -> Column:
        return aggregate(values, lit(0.0), lambda acc, value: acc + value) / PERIOD

    def update_state(state: Column, actual: Column) -> Column:
        expected_level = state["level"] + state["trend"]
        season = state["seasons"][0]
        error = actual - (expected_level + season)
        remaining_seasons = F.slice(state["seasons"], 2, PERIOD - 1)
        return make_struct(
            level=expected_level + weights.alpha * error,
            trend=state["trend"] + weights.alpha * weights.beta * error,
            seasons=concat(remaining_seasons, array(season + weights.gamma * error)),
            sse=state["sse"] + error * error,
        )

    initial_level = col("_first_mean")
    initial_state = make_struct(
        level=initial_level,
        trend=(mean(slice_year(1)) - initial_level) / PERIOD,
        seasons=transform(slice_year(0), lambda value: value - initial_level),
        sse=lit(0.0),
    )
    final_state = inline(
        array(aggregate(_actuals_vector(), initial_state, update_state))
    )
    return history.withColumn("_first_mean", mean(slice_year(0))).select(
        *history.columns, final_state
    )


def fit(history: DataFrame) -> DataFrame:
    """Estimate each series' smoothing weights and initial state by least squares.

    Adds the model columns, ``alpha``, ``beta``, ``gamma`` and the one-step-ahead predictions
    ``fitted``. Histories are small but expensive to fit, so they are explicitly repartitioned to
    prevent Spark from coalescing partitions by size.
    """
    repartitioned = history.repartition(
        get_shuffle_partitions(history.sparkSession), *history.columns
    )
    return repartitioned.withColumn("values", _actuals_vector()).mapInArrow(
        lambda batches: holt_winters_tasks.fit_batches(batches, PERIOD),
        StructType([*history.schema, *_FITTED_MODEL_SCHEMA]),
    )


def season_at(months_ahead: Column) -> Column:
    """Return the seasonal component ``months_ahead`` months after the last observation."""
    return get("seasons", (months_ahead - 1) % PERIOD)


def forecast_at(months_ahead: Column) -> Column:
    """Return the forecast for the given number of months ahead. It is not clipped at zero."""
    return col("level") + months_ahead * col("trend") + season_at(months_ahead)


def project(models: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """Explode models to one row per future month, with ``horizon``, ``month`` and ``forecast``."""
    _check_horizon(horizon)
    months_ahead = col("horizon")
    steps = sequence(lit(1), lit(horizon))
    return models.withColumn("horizon", explode(steps)).withColumns(
        {
            "month": add_months("last_month", months_ahead),
            "season": season_at(months_ahead),
            "forecast": forecast_at(months_ahead),
        }
    )


def explode_model_months(models: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """Explode models to one row per historical and future ``month``.

    Historical months have ``actual`` revenue and future months a ``forecast``; the other is null.
    """
    _check_horizon(horizon)
    months_ahead = col("index") + 1 - size("actuals")
    indexes = sequence(lit(0), size("actuals") + horizon - 1)
    return models.withColumn("index", explode(indexes)).withColumns(
        {
            "month": add_months("last_month", months_ahead),
            "actual": get("actuals", "index"),
            "forecast": when(months_ahead > 0, forecast_at(months_ahead)),
        }
    )


def predictions(
    models: DataFrame, keys: Sequence[str] = (), horizon: int = HORIZON
) -> DataFrame:
    """Explode fitted models into ``(*keys, month, actual, predicted, alpha, beta, gamma)``.

    Historical months use the one-step-ahead prediction. Future months use the forecast and have a
    null ``actual``.
    """
    predicted = coalesce("forecast", get("fitted", "index")).alias("predicted")
    return explode_model_months(models, horizon).select(
        *keys, "month", "actual", predicted, *WEIGHTS
    )


def _actuals_vector() -> Column:
    return col("actuals").cast(VECTOR)


def _check_horizon(horizon: int) -> None:
    if horizon < 1:
        raise ValueError(
            f"A forecast needs a horizon of at least one month, not {horizon}"
        )
