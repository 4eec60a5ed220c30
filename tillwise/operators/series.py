"""Monthly revenue time series, stored as rows of ``(*keys, month, revenue)``.

Windows are partitioned by series. Each series has one row per month, so partition size is bounded
by the date range regardless of the number of sales lines.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    coalesce,
    col,
    count,
    explode,
    lag,
    lead,
    lit,
    month,
    sequence,
    when,
    zeroifnull,
)

from tillwise.functions.dates import (
    MONTHS_PER_YEAR,
    format_month,
    month_start_date,
    calendar_months_between,
)
from tillwise.functions.money import safe_divide, rounded_ratio, total
from tillwise.operators.frames import scalar_aggregate
from tillwise.workspace import materialize

# Separating trend from yearly seasonality requires two full years of data.
MIN_MONTHS = 2 * MONTHS_PER_YEAR


def month_window(keys: Sequence[str]) -> WindowSpec:
    """Return a window partitioned by ``keys`` and ordered by month ascending."""
    return Window.partitionBy(*keys).orderBy("month")


def monthly_revenue(sales: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Aggregate revenue by key and order month. Months with no sales lines are omitted."""
    return sales.groupBy(*keys, month_start_date("order_date").alias("month")).agg(
        total("net_amount").alias("revenue")
    )


def fill_months(
    monthly: DataFrame, keys: Sequence[str] = (), through: Column | None = None
) -> DataFrame:
    """Fill the missing months of each series, with zero in every value column.

    Args:
        through: The end month for all series. Defaults to each series' own last month.
    """
    value_cols = [name for name in monthly.columns if name not in (*keys, "month")]
    end_exclusive = add_months("month" if through is None else through, 1)
    next_row_month = coalesce(lead("month").over(month_window(keys)), end_exclusive)
    offset = col("_step")
    return (
        monthly.withColumn("_months", calendar_months_between("month", next_row_month))
        .withColumn("_step", explode(sequence(lit(0), col("_months") - 1)))
        .select(
            *keys,
            add_months("month", offset).alias("month"),
            *[
                when(offset == 0, col(name)).otherwise(0).alias(name)
                for name in value_cols
            ],
        )
    )


def align_series(monthly: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Zero-fill each series from its first month to the latest month across all series."""
    monthly = materialize(monthly)
    return fill_months(monthly, keys, through=scalar_aggregate(monthly, F.max("month")))


def growth_over_previous_row(monthly: DataFrame) -> DataFrame:
    """Return a single series by ``yyyy-MM`` with percent change from the prior month with sales."""
    lagged = monthly.withColumn("previous", lag("revenue").over(month_window([])))
    growth_pct = rounded_ratio((col("revenue") - col("previous")) * 100, "previous")
    return lagged.orderBy("month").select(
        format_month("month").alias("month"),
        "revenue",
        growth_pct.alias("mom_growth_pct"),
    )


def growth_over_previous_month(
    monthly: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Fill missing months and add month-over-month growth as a fraction.

    Growth is -1 for an empty month that follows sales, and null for the month after that.
    """
    previous_revenue = lag("revenue").over(month_window(keys))
    growth = safe_divide(col("revenue") - previous_revenue, previous_revenue)
    return fill_months(monthly, keys).withColumn("mom_growth", growth)


def find_series_gaps(monthly: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Return each series' date range, gap statistics and whether it is ``ready`` to forecast."""
    gap_before = (
        calendar_months_between(lag("month").over(month_window(keys)), "month") - 1
    )
    return (
        monthly.withColumn("gap", gap_before)
        .groupBy(*keys)
        .agg(
            F.min("month").alias("first_month"),
            F.max("month").alias("last_month"),
            count("*").cast("int").alias("n_months"),
            zeroifnull(F.sum("gap")).cast("int").alias("missing_months"),
            zeroifnull(F.max("gap")).alias("longest_gap"),
        )
        .withColumn(
            "ready", (col("missing_months") == 0) & (col("n_months") >= MIN_MONTHS)
        )
    )


def decompose(filled: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Decompose gap-free series into ``trend``, ``season`` and ``remainder``.

    Uses classical additive decomposition. The trend is a centred 2x12 moving average, so it is
    null in the first and last six months. Series shorter than ``MIN_MONTHS`` are dropped.
    """
    half_year = MONTHS_PER_YEAR // 2
    series_window = Window.partitionBy(*keys)
    ordered_window = month_window(keys)
    row_number = col("place")
    month_count = col("months")
    revenue = col("revenue")
    earlier_sum = F.sum(revenue).over(
        ordered_window.rowsBetween(-half_year, half_year - 1)
    )
    later_sum = F.sum(revenue).over(
        ordered_window.rowsBetween(1 - half_year, half_year)
    )
    centred_mean = safe_divide(earlier_sum + later_sum, lit(2 * MONTHS_PER_YEAR))
    has_trend = row_number.between(half_year + 1, month_count - half_year)
    # Seasonal effects repeat yearly, so the first twelve rows contain each effect exactly once.
    seasonal_mean = avg(when(row_number <= MONTHS_PER_YEAR, col("wave"))).over(
        series_window
    )
    calendar_month_window = Window.partitionBy(*keys, month("month"))
    return (
        filled.withColumn("months", count("*").over(series_window))
        .filter(month_count >= MIN_MONTHS)
        .withColumn("place", F.row_number().over(ordered_window))
        .withColumn("trend", when(has_trend, centred_mean))
        .withColumn("wave", avg(revenue - col("trend")).over(calendar_month_window))
        .withColumn("season", col("wave") - seasonal_mean)
        .withColumn("remainder", revenue - col("trend") - col("season"))
        .select(*keys, "month", "revenue", "trend", "season", "remainder")
    )
