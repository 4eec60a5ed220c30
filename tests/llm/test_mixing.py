"""Test source mixing against hand-computed targets and systematic sampling guarantees."""

import math
import random

import pytest

from tests.llm.made_up import documents, edge_case_rows, get_physical_plan
from tests.support.compare import assert_same_rows, texts
from tests.support.datasets import create_df, settings
from tillwise.llm import mixing

WEIGHT_SCHEMA = "source string, weight double"


def test_weights_are_assigned_in_code_point_order_with_nulls_last(spark):
    docs = documents(
        spark, [(1, "", None, source) for source in ("b", None, "𝔘", "Ａ", "B", "b")]
    )
    weights = mixing.assign_cyclic_weights(docs, (1, 2, 3))
    assert texts(weights) == ["None 2", "B 1", "b 2", "Ａ 3", "𝔘 1"]


@pytest.mark.parametrize(
    ("budget", "targets"),
    [(1.0, [30, 270, 175, 525, 0, 0]), (9.0, [30, 270, 1200, 1200, 0, 0])],
)
def test_excess_is_redistributed_until_no_target_exceeds_epoch_cap(
    spark, budget, targets
):
    sizes = {"a": 10, "b": 90, "c": 400, "d": 400, "e": 0, "f": 100}
    sources = create_df(spark, "source string, source_size long", sizes.items())
    weights = create_df(
        spark, WEIGHT_SCHEMA, {"a": 4.0, "b": 2.0, "c": 1.0, "d": 3.0, "e": 5.0}.items()
    )
    result_df = mixing.compute_source_targets(sources, weights, budget, max_epochs=3)
    assert [
        row.target for row in result_df.orderBy("source").collect()
    ] == pytest.approx(targets)


@pytest.fixture(scope="module")
def corpus(spark):
    rng = random.Random(2)
    sources = rng.choices(["hot", "mid", None, "tiny"], [60, 20, 19, 1], k=2_000)
    rows = [
        (n, "w " * rng.randrange(60), None, source) for n, source in enumerate(sources)
    ]
    weights = create_df(
        spark, WEIGHT_SCHEMA, [("hot", 1.0), ("mid", 1.0), (None, 2.0), ("tiny", 3.0)]
    )
    docs = documents(spark, [*rows, *rows[:50], (None, "no id", None, "tiny")])
    return docs, weights, mixing.plan_mix(docs, weights)


def test_copy_counts_round_sampling_rate_and_word_counts_approximate_target(corpus):
    plan = corpus[2].toPandas()
    assert len(plan) == 2_051
    for _, group in plan.groupby("source", dropna=False):
        target = group.target.iloc[0]
        source_size = group["size"].sum()
        assert set(group.source_size) == {source_size} and target <= 3 * source_size
        assert set(group.copies) == {
            math.floor(target / source_size),
            math.ceil(target / source_size),
        }
        assert abs(group.copies.sum() - len(group) * target / source_size) < 1
        assert abs(group.taken.sum() - target) < group["size"].max()


def test_plan_depends_on_seed_but_not_partitioning(spark, corpus):
    docs, weights, plan = corpus
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        assert_same_rows(mixing.plan_mix(docs.repartition(5), weights), plan)
    assert texts(mixing.plan_mix(docs, weights, seed=1)) != texts(plan)
    assert "Python" not in get_physical_plan(plan) and "Arrow" not in get_physical_plan(
        plan
    )


def test_mix_matches_planned_copy_counts_and_preserves_schema(corpus):
    docs, weights, plan = corpus
    mixed_df = mixing.mix_sources(docs, weights)
    expected_df = plan.where("copies > 0").groupBy("doc_id").sum("copies")
    assert mixed_df.dtypes == docs.dtypes and texts(
        mixed_df.groupBy("doc_id").count()
    ) == texts(expected_df)


@pytest.mark.parametrize(
    "rows", [[], [(1, None)], edge_case_rows(1)], ids=["none", "wordless", "odd"]
)
def test_single_source_is_sampled_for_one_epoch(spark, rows):
    docs = documents(spark, rows)
    plan = mixing.plan_mix(
        docs, mixing.assign_cyclic_weights(docs, (1, 2, 3))
    ).collect()
    word_counts = sorted(len((text or "").encode().split()) for _, text in rows)
    assert (
        sorted(row.size for row in plan)
        == sorted(row.taken for row in plan)
        == word_counts
    )
