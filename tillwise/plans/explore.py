"""A persisted order-level sample for low-cost exploratory analysis."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import zeroifnull

from tillwise.operators import sampling
from tillwise.plans.outputs import OutputPaths
from tillwise.sources.tables import save_table
from tillwise.store import Store


def estimate_category_revenue(
    store: Store, outputs: OutputPaths, one_in: int = 10, seed: int = sampling.SEED
) -> DataFrame:
    """Sample orders at a rate of ``1 / one_in``, save their items and estimate category revenue.

    Categories that have sales but are absent from the sample are zero-filled.
    """
    sampled_items = sampling.sample_orders(store.order_items, one_in, seed)
    sample = save_table(sampled_items, outputs.path("sampled_items")).join(
        store.products, "product_id"
    )
    estimates = sampling.estimate_revenue(sample, ["category"], one_in)

    sold_product_ids = store.order_items.select("product_id").distinct()
    categories = (
        store.products.join(sold_product_ids, "product_id")
        .select("category")
        .distinct()
    )
    zero_filled = {
        name: zeroifnull(name) for name in estimates.columns if name != "category"
    }
    return categories.join(estimates, "category", "left").withColumns(zero_filled)
