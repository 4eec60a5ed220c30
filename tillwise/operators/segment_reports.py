"""Reports on a table of customer segments, independent of the segmentation method."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, desc, min_by, struct

from tillwise.functions.money import (
    power_of_two_floor,
    safe_divide,
    rounded_ratio,
    total,
)
from tillwise.operators import rfm, sales
from tillwise.operators.frames import join_lookup
from tillwise.operators.ranking import with_share_of_total, top_n_per_group
from tillwise.operators.segments import AT_RISK, CHAMPIONS
from tillwise.store import Store
from tillwise.workspace import stage

TOP_CUSTOMERS = 20
TOP_CUSTOMERS_PER_SEGMENT = 10


def segment_counts(segments: DataFrame) -> DataFrame:
    """Count the customers in each segment, largest segment first."""
    counts = segments.groupBy("segment").agg(count("*").alias("customers"))
    return counts.orderBy(desc("customers"), "segment")


def count_segment_customers(segments: DataFrame, segment: str = CHAMPIONS) -> DataFrame:
    """Return one row with the customer count of the given segment."""
    return segments.agg(count_if(col("segment") == segment).alias("customers"))


def segment_summary(segments: DataFrame) -> DataFrame:
    """Return each segment's size, share and RFM means to one decimal, highest mean spend first."""
    means = [
        rounded_ratio(F.sum(name), count("*"), places=1).alias(f"avg_{name}")
        for name in rfm.RFM_METRICS
    ]
    summary = segments.groupBy("segment").agg(count("*").alias("customers"), *means)
    return (
        with_share_of_total(summary, "customers")
        .select(
            "segment",
            "customers",
            "share",
            *[f"avg_{name}" for name in rfm.RFM_METRICS],
        )
        .orderBy(desc("avg_monetary"), "segment")
    )


def top_customers(segments: DataFrame, n: int, by: Sequence[str] = ()) -> DataFrame:
    """Return the top ``n`` customers by spend per group, breaking ties by ascending customer id."""
    ranked = top_n_per_group(segments, by, [desc("monetary"), "customer_id"], n)
    return ranked.select(
        *by, "position", *[name for name in segments.columns if name not in by]
    )


def segment_points(segments: DataFrame) -> DataFrame:
    """Return one point per customer for the frequency-versus-spend scatter plot."""
    return segments.select(
        "customer_id", "frequency", "monetary", "recency_days", "segment"
    )


def build_scatter_grid(segments: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate the frequency-versus-spend scatter plot to a grid with power-of-two spend bins."""
    spend_bin = power_of_two_floor("monetary").alias("spend_from")
    return segments.groupBy(*by, "segment", "frequency", spend_bin).agg(
        count("*").alias("customers"),
        total("monetary").alias("total_monetary"),
        avg("recency_days").alias("avg_recency_days"),
    )


def champions_by_region(customers: DataFrame, segments: DataFrame) -> DataFrame:
    """Return the segmented customer count and Champions count and share for every stored region."""
    return (
        join_lookup(customers, segments, ["customer_id"], ["segment"])
        .groupBy("region")
        .agg(
            count("segment").alias("segmented"),
            count_if(col("segment") == CHAMPIONS).alias("champions"),
        )
        .withColumn("champion_share", safe_divide("champions", "segmented"))
    )


def win_back_list(store: Store, segments: DataFrame) -> DataFrame:
    """Return At Risk customers who have an email address, with their top category by spend."""
    customers_with_email = store.customers.filter(col("email") != "")
    targets = stage(
        segments.filter(col("segment") == AT_RISK)
        .join(customers_with_email, "customer_id")
        .select("customer_id", "email", "region", "recency_days", "monetary")
    )
    target_orders = store.orders.join(targets, "customer_id", "left_semi")
    top_categories = (
        sales.join_item_products(store)
        .join(target_orders, "order_id")
        .groupBy("customer_id", "category")
        .agg(total("net_amount").alias("spend"))
        .groupBy("customer_id")
        .agg(
            min_by("category", struct(-col("spend"), "category")).alias("top_category")
        )
    )
    return join_lookup(targets, top_categories, ["customer_id"], ["top_category"])
