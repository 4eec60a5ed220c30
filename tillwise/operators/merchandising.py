"""Category revenue bridge and market basket analysis."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    broadcast,
    call_function,
    col,
    count,
    count_if,
    desc,
    explode,
    isnotnull,
    isnull,
    lit,
    row_number,
    stack,
    when,
    zeroifnull,
)
from pyspark.sql.types import DecimalType

from tillwise.functions.money import safe_divide, total
from tillwise.operators import sales
from tillwise.operators.frames import join_lookup, scalar_aggregate
from tillwise.operators.ranking import top_n_per_group
from tillwise.store import Store
from tillwise.workspace import stage

MIN_ORDERS_TOGETHER = 2

_EFFECT = DecimalType(32, 2)
_WHOLE = DecimalType(38, 0)

# Number of largest baskets tracked in each product's bitmask, at one bit per basket.
_MASK_BITS = 63


def revenue_bridge(store: Store) -> DataFrame:
    """Decompose each category's year-over-year revenue change into six effects.

    A product sold in both years has a volume effect (its change in units at last year's mean
    price), a price effect (the rest of its change in gross) and a discount effect. Any other product
    counts as gained, lost, or other (no positive units in either year). The effects sum exactly to
    the revenue change.
    """
    year = col("order_year")
    lines = sales.dated_lines(store).withColumn("order_year", F.year("order_date"))
    totals = sales.sum_by(lines.drop("discount_amount"), ["product_id", "order_year"])
    yearly = stage(
        totals.join(store.products.select("product_id", "category"), "product_id")
    )
    value_columns = ["quantity", "gross_amount", "net_amount"]
    previous_year = yearly.withColumn("order_year", year + 1).withColumnsRenamed(
        {name: f"previous_{name}" for name in value_columns}
    )
    joined = yearly.join(
        previous_year, ["category", "product_id", "order_year"], "full"
    )

    units, gross, net = map(zeroifnull, value_columns)
    prev_units, prev_gross, prev_net = (
        zeroifnull(f"previous_{name}") for name in value_columns
    )
    sold_curr, sold_prev = units > 0, prev_units > 0
    volume = F.sum(
        when(
            sold_curr & sold_prev,
            _prorate_amount(units - prev_units, prev_gross, prev_units),
        )
    )
    metrics = {
        "previous_revenue": total(prev_net),
        "revenue": total(net),
        "volume_effect": volume.cast(_EFFECT),
        "price_effect": (
            F.sum(when(sold_curr & sold_prev, gross - prev_gross)) - volume
        ).cast(_EFFECT),
        "discount_effect": total(
            when(sold_curr & sold_prev, (net - gross) - (prev_net - prev_gross))
        ),
        "gained_effect": total(when(sold_curr & ~sold_prev, net - prev_net)),
        "lost_effect": total(when(~sold_curr & sold_prev, net - prev_net)),
        "other_effect": total(when(~sold_curr & ~sold_prev, net - prev_net)),
    }
    keys = ["category", "order_year"]
    bridge = joined.groupBy(*keys).agg(
        *(value.alias(name) for name, value in metrics.items())
    )

    min_year, max_year = yearly.agg(F.min(year), F.max(year)).first()
    later_years = lit(list(range(min_year + 1, max_year + 1)) if min_year else []).cast(
        "array<int>"
    )
    grid = (
        yearly.select("category")
        .distinct()
        .withColumn("order_year", explode(later_years))
    )
    zero_filled = [zeroifnull(name).alias(name) for name in metrics]
    return grid.join(bridge, keys, "left").select(*keys, *zero_filled)


def products_bought_together(
    store: Store, min_orders: int = MIN_ORDERS_TOGETHER
) -> DataFrame:
    """Return product pairs, in both directions, that co-occur in at least ``min_orders`` baskets.

    A basket is an order's distinct stored products with a line of positive quantity. Each pair has
    its ``orders_together``, ``support``, ``confidence`` and ``lift``, and its rank (``position``)
    among the first product's pairs.

    Enumerating a basket's pairs is quadratic in its size, so the largest baskets are counted with
    bitmasks instead. They only enumerate products that appear in enough of them to reach
    ``min_orders`` without any other basket. A single very large order therefore generates no pairs,
    and all counts remain exact.
    """
    purchases = sales.join_item_products(store).filter(col("quantity") > 0)
    basket_items = stage(purchases.select("order_id", "product_id").distinct())
    basket_sizes = stage(basket_items.groupBy("order_id").count())
    bit = call_function("shiftleft", lit(1).cast("long"), col("position") - 1)
    largest_baskets = top_n_per_group(
        basket_sizes, [], [desc("count"), "order_id"], _MASK_BITS
    )
    basket_bits = broadcast(largest_baskets.select("order_id", bit.alias("bit")))
    items_with_bits = basket_items.join(basket_bits, "order_id", "left")
    products = stage(
        items_with_bits.groupBy("product_id").agg(
            count("*").alias("baskets"), zeroifnull(bit_or("bit")).alias("mask")
        )
    )

    frequent_in_largest = products.filter(bit_count("mask") >= min_orders)
    candidates = items_with_bits.filter(isnull("bit")).unionByName(
        items_with_bits.filter(isnotnull("bit")).join(
            frequent_in_largest, "product_id", "left_semi"
        )
    )
    paired_products = products.toDF("with_product_id", "with_baskets", "with_mask")
    count_in_largest = bit_count(col("mask").bitwiseAND(col("with_mask")))
    pairs = (
        join_lookup(
            _count_listed_pairs(stage(candidates)),
            products,
            ["product_id"],
            ["baskets", "mask"],
        )
        .join(paired_products, "with_product_id")
        .withColumn("orders_together", col("in_others") + count_in_largest)
        .filter(col("orders_together") >= min_orders)
    )
    return _rules(pairs, scalar_aggregate(basket_sizes, count("*")))


def _prorate_amount(units: Column, amount: Column, base_units: Column) -> Column:
    """Compute ``units * amount / base_units``, rounded once to cents, half away from zero."""
    cents = units.cast(_WHOLE) * (amount * 100).cast(_WHOLE)
    remainder = cents % base_units
    carry = (
        when(2 * remainder >= base_units, 1)
        .when(-2 * remainder >= base_units, -1)
        .otherwise(0)
    )
    return (((cents - remainder) / base_units + carry) / 100).cast(_EFFECT)


def _count_listed_pairs(items: DataFrame) -> DataFrame:
    """Return each co-occurring pair once, counting its baskets not covered by the bitmasks."""
    paired_items = items.select("order_id", col("product_id").alias("with_product_id"))
    return (
        items.join(paired_items, "order_id")
        .filter(col("product_id") < col("with_product_id"))
        .groupBy("product_id", "with_product_id")
        .agg(count_if(isnull("bit")).alias("in_others"))
    )


def _rules(pairs: DataFrame, total_baskets: Column) -> DataFrame:
    columns = ["product_id", "baskets", "with_product_id", "with_baskets"]
    both_directions = stack(lit(2), *columns, *columns[2:], *columns[:2]).alias(
        *columns
    )
    confidence = safe_divide("orders_together", "baskets")
    sort_order = [desc("orders_together"), "with_product_id"]
    window = Window.partitionBy("product_id").orderBy(*sort_order)
    return pairs.select("orders_together", both_directions).select(
        "product_id",
        "with_product_id",
        "orders_together",
        safe_divide("orders_together", total_baskets).alias("support"),
        confidence.alias("confidence"),
        (confidence / safe_divide("with_baskets", total_baskets)).alias("lift"),
        row_number().over(window).alias("position"),
    )
