"""Queries that load and export denormalized sales lines and run SQL on the persisted store."""

from pyspark.sql import DataFrame, SparkSession

from tillwise.operators import normalize, parsing, quality, sales
from tillwise.plans import ask, load
from tillwise.queries.inputs import read_feed, temporary_outputs
from tillwise.sources.dataset import read_store, read_table, table_path
from tillwise.sources.exports import read_export_lines
from tillwise.sources.written_store import write_store
from tillwise.workspace import stage

LOYALTY_QUESTION = """
WITH baskets AS (
    SELECT order_id, min(category) AS lowest, max(category) AS highest, sum(net_amount) AS revenue
    FROM order_items JOIN products USING (product_id)
    GROUP BY order_id
),
buyers AS (
    SELECT customer_id, year(order_date) AS order_year, count(*) > 1 AS came_back,
           min(lowest) <> max(highest) AS branched_out, sum(revenue) AS revenue
    FROM baskets JOIN orders USING (order_id)
    GROUP BY customer_id, order_year
)
SELECT region, order_year, count(*) AS buyers, count_if(came_back) AS repeat_buyers,
       count_if(branched_out) AS multi_category_buyers,
       CAST(sum(revenue) AS DECIMAL(22, 2)) AS revenue
FROM buyers JOIN customers USING (customer_id)
GROUP BY region, order_year
"""


def read_sales_csv(spark: SparkSession, dataset: str) -> DataFrame:
    """Parse each data line of the CSV exports into typed columns or a rejection reason."""
    lines = read_export_lines(spark, table_path(dataset, "export_lines"))
    return load.read_sales(lines).drop("line_text")


def load_store(spark: SparkSession, dataset: str) -> DataFrame:
    """Load the CSV exports into a store and return its denormalized order items."""
    outputs = temporary_outputs(spark)
    load.load_store(table_path(dataset, "export_lines"), outputs)
    return sales.denormalize_items(outputs.open_store())


def extract_customers(spark: SparkSession, dataset: str) -> DataFrame:
    """Extract customers from the CSV exports with their first region and first purchase date."""
    return normalize.extract_customers(_read_valid_export_lines(spark, dataset))


def extract_products(spark: SparkSession, dataset: str) -> DataFrame:
    """Extract products from the CSV exports, assigning IDs in order of first appearance."""
    return normalize.extract_products(_read_valid_export_lines(spark, dataset))


def extract_orders(spark: SparkSession, dataset: str) -> DataFrame:
    """Extract orders from the CSV exports, each with the customer and date of its first line."""
    return normalize.extract_orders(_read_valid_export_lines(spark, dataset))


def extract_order_items(spark: SparkSession, dataset: str) -> DataFrame:
    """Extract order items from the CSV exports with sequential IDs and product foreign keys."""
    return normalize.normalize(
        stage(_read_valid_export_lines(spark, dataset))
    ).order_items


def table_counts(spark: SparkSession, dataset: str) -> DataFrame:
    """Return the row count of each store table."""
    return quality.table_counts(read_store(spark, dataset).tables())


def write_sales_csv(spark: SparkSession, dataset: str) -> DataFrame:
    """Export the feed's lines as CSV in date order, and read the files back."""
    outputs = temporary_outputs(spark)
    load.export_sales(read_feed(spark, dataset), outputs)
    return load.sales_export(outputs).read()


def query_store_sql(spark: SparkSession, dataset: str) -> DataFrame:
    """Write the store and query it with SQL to count repeat and multi-category buyers."""
    folder = temporary_outputs(spark).store_folder
    write_store(read_store(spark, dataset), folder)
    return ask.query_store(spark, folder, LOYALTY_QUESTION)


def _read_valid_export_lines(spark: SparkSession, dataset: str) -> DataFrame:
    parsed = parsing.parse_lines(read_table(spark, dataset, "export_lines"))
    return parsed.filter(parsing.is_loadable())
