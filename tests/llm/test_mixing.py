"""Tests for source mixing against hand-computed target sizes and copy counts."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.support import create_documents_df
from tests.support import collect_sorted
from tillcast.llm import queries
from tillcast.llm.mixing import cyclic_weights, mix_sources, named_weights, plan_mix
from tillcast.session import setting


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_redistributes_excess_from_capped_sources_iteratively(spark, broadcast_limit):
    # Weights are 5, 2, 1, 5, 2. "B" and "🙂" hit their caps immediately; "a" only after receiving their excess.
    # The remaining 640 words are split 1:2.
    sizes = {"B": 20, "a": 100, "ｚ": 580, "🙂": 0, None: 300}
    docs = create_documents_df(
        spark,
        [
            (n, "w " * size or None, None, source)
            for n, (source, size) in enumerate(sizes.items())
        ],
    )
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", broadcast_limit):
        plan = plan_mix(docs, cyclic_weights([5, 2, 1])).orderBy("doc_id").collect()
    assert [(row.size, row.source_size) for row in plan] == [
        (size, size) for size in sizes.values()
    ]
    assert [row.target for row in plan] == pytest.approx(
        [60, 300, 640 / 3, 0, 1280 / 3]
    )
    assert [row.copies for row in plan if row.rate in (0, 3)] == [3, 3, 0]


def test_all_sources_capped_or_zero_weighted(spark):
    docs = create_documents_df(
        spark,
        [(1, None, None, "a", 10), (2, None, None, "b", 30), (3, None, None, "c", 5)],
    )
    plan = plan_mix(
        docs,
        named_weights({"a": 1, "b": 1}),
        share=10,
        max_repeats=2,
        size=F.col("n_chars"),
    )
    assert collect_sorted(plan, "doc_id", "target", "copies") == [
        (1, 20, 2),
        (2, 60, 2),
        (3, 0, 0),
    ]


def test_copy_counts_match_sampling_rates_and_are_deterministic(spark):
    docs = create_documents_df(
        spark,
        [(n, "two words", None, "small" if n < 1000 else None) for n in range(5000)],
    )
    equal_weights = named_weights({"small": 1, None: 1})
    mixed_df = mix_sources(docs, equal_weights)
    copy_counts = Counter(doc_id for (doc_id,) in collect_sorted(mixed_df, "doc_id"))
    assert mixed_df.columns == docs.columns
    assert {copy_counts[n] for n in range(1000)} == {2, 3} and {
        copy_counts[n] for n in range(1000, 5000)
    } == {0, 1}
    assert dict(collect_sorted(mixed_df.groupBy("source").count())) == pytest.approx(
        {"small": 2500, None: 2500}, rel=0.04
    )
    assert (
        dict(
            collect_sorted(
                plan_mix(docs.repartition(7), equal_weights).where("copies > 0"),
                "doc_id",
                "copies",
            )
        )
        == copy_counts
    )
    assert collect_sorted(mix_sources(docs, equal_weights, seed=1)) != collect_sorted(
        mixed_df
    )


def test_cyclic_weights_rank_sources_across_partitions(spark):
    sources = spark.range(1000).select(
        F.format_string("%04d", 999 - F.col("id")).alias("source")
    )
    assert [row[1] for row in collect_sorted(cyclic_weights([5, 2, 1])(sources))] == (
        [5, 2, 1] * 334
    )[:1000]


def test_targets_preserve_total_size_of_sample_data(spark, sample_dir):
    plan = queries.source_mix(spark, sample_dir).toPandas()
    sources = plan.groupby("source").agg(
        {"target": "first", "source_size": "first", "size": "sum"}
    )
    assert sources["target"].sum() == pytest.approx(plan["size"].sum())
    assert (sources["size"] == sources["source_size"]).all() and (
        plan["taken"] <= 3 * plan["size"]
    ).all()
