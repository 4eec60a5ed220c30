"""Customer behavior over time and revenue concentration across customers."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count,
    desc,
    explode,
    first,
    lead,
    lit,
    sequence,
    trunc,
    when,
)

from tillwise.functions.dates import (
    MONTHS_PER_QUARTER,
    calendar_months_between,
    quarter_end_date,
)
from tillwise.functions.money import safe_divide, total
from tillwise.operators import rfm, sales, segments, series
from tillwise.operators.frames import scalar_aggregate
from tillwise.operators.ranking import running_total
from tillwise.operators.scaling import standardize_within
from tillwise.schemas import TOTAL
from tillwise.store import Store
from tillwise.workspace import materialize


def get_paying_customers(store: Store) -> DataFrame:
    """Return ``(customer_id, monetary)`` for customers with positive total spend."""
    totals = rfm.customer_totals(sales.order_totals(store))
    return totals.select("customer_id", "monetary").filter(col("monetary") > 0)


def revenue_concentration(store: Store) -> DataFrame:
    """Rank paying customers by descending spend, with a running total and cumulative share."""
    ranked = running_total(
        get_paying_customers(store), [desc("monetary"), "customer_id"], "monetary"
    )
    return ranked.select(
        "customer_id",
        "monetary",
        "position",
        col("running_total").cast(TOTAL).alias("running_monetary"),
        safe_divide("running_total", "grand_total").alias("running_share"),
    )


def cohort_retention(store: Store) -> DataFrame:
    """Compute monthly retention and revenue for cohorts defined by month of first purchase."""
    activity = series.monthly_revenue(sales.order_totals(store), ["customer_id"])
    cohorts = (
        activity.withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("customer_id"))
        )
        .groupBy("cohort_month", "month")
        .agg(count("*").alias("active_customers"), total("revenue").alias("revenue"))
    )
    cohort_size = first("active_customers").over(series.month_window(["cohort_month"]))
    return series.align_series(cohorts, ["cohort_month"]).select(
        "cohort_month",
        calendar_months_between("cohort_month", "month").alias("months_since"),
        cohort_size.alias("cohort_size"),
        "active_customers",
        "revenue",
        safe_divide("active_customers", cohort_size).alias("retention"),
    )


def rfm_snapshots(store: Store) -> DataFrame:
    """Compute each customer's RFM metrics at every quarter end since their first order.

    Orders are aggregated by quarter, then the running totals are forward-filled through inactive
    quarters. This avoids a range join between orders and snapshot dates.
    """
    orders = sales.order_totals(store).withColumn(
        "quarter", trunc("order_date", "quarter")
    )
    quarterly = materialize(rfm.customer_totals(orders, ["quarter"]))
    end_exclusive = add_months(
        scalar_aggregate(quarterly, F.max("quarter")), MONTHS_PER_QUARTER
    )

    customer_window = Window.partitionBy("customer_id").orderBy("quarter")
    valid_until = coalesce(lead("quarter").over(customer_window), end_exclusive)
    cumulative = quarterly.withColumns(
        {
            "frequency": F.sum("frequency").over(customer_window),
            "monetary": F.sum("monetary").over(customer_window).cast(TOTAL),
            "months": calendar_months_between("quarter", valid_until),
        }
    )
    month_offsets = sequence(lit(0), col("months") - 1, lit(MONTHS_PER_QUARTER))
    return (
        cumulative.withColumn("step", explode(month_offsets))
        .withColumn("as_of", quarter_end_date(add_months("quarter", "step")))
        .select(
            "customer_id", "as_of", rfm.recency(col("as_of")), "frequency", "monetary"
        )
    )


def segment_migration(
    store: Store,
    from_date: date,
    to_date: date,
    centroids: segments.NamedCentroids = segments.DEFAULT_CENTROIDS,
) -> DataFrame:
    """Count customers by segment transition between two dates, with their revenue in that period.

    Each snapshot uses only orders up to its date and is standardized independently.
    """
    as_of = col("as_of")
    snapshot_orders = (
        sales.order_totals(store)
        .withColumn("as_of", explode(lit([from_date, to_date])))
        .filter(col("order_date") <= as_of)
    )
    totals = rfm.customer_totals(snapshot_orders, ["as_of"])
    rfm_metrics = materialize(totals.select("*", rfm.recency(as_of)))
    standardized = standardize_within(
        rfm_metrics.filter(segments.can_be_scored()), segments.features(), ["as_of"]
    )
    snapshots = segments.with_nearest_segment(standardized, centroids).unionByName(
        rfm_metrics.filter(~segments.can_be_scored()), allowMissingColumns=True
    )

    def value_at(snapshot_date: date, column: str, default: str | int) -> Column:
        return coalesce(F.max(when(as_of == snapshot_date, col(column))), lit(default))

    transitions = snapshots.groupBy("customer_id").agg(
        value_at(from_date, "segment", segments.UNSEGMENTED).alias("from_segment"),
        value_at(to_date, "segment", segments.UNSEGMENTED).alias("to_segment"),
        (value_at(to_date, "monetary", 0) - value_at(from_date, "monetary", 0)).alias(
            "revenue"
        ),
    )
    return transitions.groupBy("from_segment", "to_segment").agg(
        count("*").alias("customers"), total("revenue").alias("revenue")
    )
