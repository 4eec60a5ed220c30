"""Check that rows are not shuffled unless a synthetic feed updates or duplicates them."""

from pyspark.sql.functions import lit

from tests.support.datasets import make_feed_line
from tests.support.shuffles import count_shuffled_rows
from tillwise import schemas
from tillwise.operators.feed import deduplicate_complete_lines
from tillwise.operators.frames import create_local_df
from tillwise.sources.fixed_folders import publish_parquet
from tillwise.sources.tables import Table


def test_publish_after_upsert_does_not_shuffle_unchanged_rows(spark, tmp_path):
    schema = schemas.schema(id=schemas.LONG, value=schemas.TEXT)
    path = str(tmp_path / "plain")
    table = Table(spark, str(tmp_path / "table"), schema, ("id",))
    table.replace(spark.range(100_000).withColumn("value", lit("old")))
    table.upsert(spark.range(97_000, 103_000).withColumn("value", lit("new")))

    assert (
        0
        < count_shuffled_rows(spark, lambda: publish_parquet(table.read(), path))
        < 20_000
    )
    expected = [(n, "old" if n < 97_000 else "new") for n in range(103_000)]
    assert sorted(spark.read.parquet(path).collect()) == expected


def test_deduplication_shuffles_full_rows_only_for_duplicates(spark):
    feed_rows = [make_feed_line(n % 5_000) for n in range(5_050)]
    deduped_df = deduplicate_complete_lines(
        create_local_df(spark, feed_rows, schemas.ORDER_FEED)
    )

    assert 0 < count_shuffled_rows(spark, deduped_df.collect) < 500
    assert sorted(row.line_id for row in deduped_df.collect()) == list(range(5_000))
