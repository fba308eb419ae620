"""Tests for source mixing by Poisson resampling: count distribution, source proportions and shuffle order."""

import itertools
import math
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpora import to_multiset, get_physical_plan, with_conflicting_columns
from wakeline.llm import mixing, queries
from wakeline.llm.mixing import (
    STORED_ORDER,
    mix_sources,
    poisson_quantiles,
    restore_shuffle_keys,
    with_stored_order,
)

SOURCE_DOCUMENTS_SCHEMA = "doc_id BIGINT, text STRING, source STRING"


def corpus(spark):
    """Build a corpus with three sources of 16,000, 3,000 and 1,000 equal-sized documents."""
    source_expr = (
        "CASE WHEN id < 16000 THEN 'web' WHEN id < 19000 THEN 'books' END AS source"
    )
    return spark.range(20_000).selectExpr(
        "id AS doc_id", "lpad(id, 9, '0') AS text", source_expr
    )


@pytest.mark.parametrize("mean", [0.001, 0.7, 3.0, 900.0])
def test_poisson_quantiles_invert_cdf(mean):
    pmf = (
        math.exp(k * math.log(mean) - mean - math.lgamma(k + 1)) for k in range(2000)
    )
    cdf = list(itertools.accumulate(pmf))
    draws = np.random.default_rng(0).random(500)
    assert poisson_quantiles(draws, mean).tolist() == [
        sum(c <= draw for c in cdf) for draw in draws
    ]


def test_poisson_quantiles_handle_boundary_draws():
    assert poisson_quantiles(np.array([0.0, 1 - 2**-53]), 0.0).tolist() == [0, 0]
    lowest, highest = poisson_quantiles(np.array([0.0, 1 - 2**-53]), 1.0)
    assert lowest == 0 and 15 < highest < 20


def test_source_proportions_match_weights_with_poisson_counts(strained_spark):
    mixed_rows = mix_sources(
        corpus(strained_spark), {"web": 2, "books": 1, None: 1, "absent": 5}, scale=0.8
    ).collect()
    source_counts = Counter(row.source for row in mixed_rows)
    assert source_counts == pytest.approx(
        {"web": 8000, "books": 4000, None: 4000}, rel=0.05
    )
    copy_counts = np.bincount(
        [row.doc_id - 19_000 for row in mixed_rows if row.source is None],
        minlength=1000,
    )
    assert copy_counts.var() == pytest.approx(4, rel=0.2)


def test_default_weights_are_proportional_to_sqrt_of_size(spark):
    weights = {"web": 16_000**0.5, "books": 3000**0.5, None: 1000**0.5}
    expected = {
        source: 20_000 * weight / sum(weights.values())
        for source, weight in weights.items()
    }
    assert dict(
        mix_sources(corpus(spark)).groupBy("source").count().collect()
    ) == pytest.approx(expected, rel=0.05)


def test_shuffle_order_is_global_and_depends_only_on_seed(spark):
    docs = corpus(spark).where("doc_id % 10 = 0")
    mixed_rows = mix_sources(docs).collect()
    assert [row.shuffle_key for row in mixed_rows] == sorted(
        {row.shuffle_key for row in mixed_rows}
    )
    assert (
        abs(
            np.corrcoef([row.doc_id for row in mixed_rows], range(len(mixed_rows)))[
                0, 1
            ]
        )
        < 0.1
    )
    assert (
        mix_sources(docs.repartition(5)).collect()
        == mixed_rows
        != mix_sources(docs, seed=1).collect()
    )


def test_shuffle_keys_can_be_restored(spark):
    mixed_df = mix_sources(corpus(spark).where("doc_id % 10 = 0"), seed=3)
    restored_df = restore_shuffle_keys(mixed_df.select("doc_id", "text"), seed=3)
    assert to_multiset(restored_df.collect()) == to_multiset(
        mixed_df.select("doc_id", "text", "shuffle_key").collect()
    )


def test_distributed_replication_matches_local_for_heavily_upsampled_source(
    spark, monkeypatch
):
    docs = corpus(spark).union(
        spark.createDataFrame([(-1, "only text", "tiny")], SOURCE_DOCUMENTS_SCHEMA)
    )
    mixed_df = mix_sources(docs, {"web": 2, "tiny": 1})
    rows = mixed_df.collect()
    copy_indices = sorted(row.copy for row in rows if row.source == "tiny")
    assert len(copy_indices) > mixing.MAX_COPIES_PER_GROUP and copy_indices == list(
        range(len(copy_indices))
    )
    assert to_multiset(restore_shuffle_keys(mixed_df).collect()) == to_multiset(
        (row.doc_id, row.text, row.shuffle_key) for row in rows
    )

    monkeypatch.setattr(mixing, "MAX_LOCAL_RATE", math.inf)
    assert mix_sources(docs, {"web": 2, "tiny": 1}).collect() == rows


def test_distributed_replication_handles_any_copy_count(spark, monkeypatch):
    docs = corpus(spark).where("doc_id % 10 = 0")
    rows = mix_sources(docs, scale=2).collect()
    monkeypatch.setattr(mixing, "MAX_LOCAL_RATE", 0)
    assert mix_sources(docs, scale=2).collect() == rows


def test_handles_edge_cases_with_conflicting_columns(spark):
    rows = [
        (1, None, "a"),
        (2, "", "b"),
        (None, "x", None),
        (3, "twice", "c"),
        (3, "twice", "c"),
        (4, "y" * 10**6, "d"),
    ]
    docs = with_conflicting_columns(
        spark.createDataFrame(rows, SOURCE_DOCUMENTS_SCHEMA),
        "copy",
        "rate",
        "doc",
        "identity",
    )
    mixed_df = mix_sources(docs, exponent=1, scale=12)
    assert mixed_df.columns == [*docs.columns, "shuffle_key"]
    copies = mixed_df.selectExpr("source", "copy", "rate").collect()
    for source, n_rows in Counter(source for _, _, source in rows).items():
        copy_indices = sorted(
            row.copy for row in copies if row.source == source and row.rate == "clash"
        )
        assert copy_indices and copy_indices == sorted(
            n_rows * list(range(len(copy_indices) // n_rows))
        )


def test_handles_empty_input_and_missing_or_negative_weights(spark):
    docs = spark.createDataFrame([(1, "text", "a")], SOURCE_DOCUMENTS_SCHEMA)
    assert mix_sources(docs.where("false")).collect() == []
    assert (
        mix_sources(docs, {"b": 1.0}, scale=50).collect()
        == mix_sources(docs, {}, scale=50).collect()
        == []
    )
    with pytest.raises(ValueError):
        mix_sources(docs, {"a": -1.0})


def test_source_mix_roughly_preserves_row_count_on_stored_corpus(spark, stored_dir):
    input_df = queries.load(spark, stored_dir, "documents")
    mixed_df = queries.source_mix(spark, stored_dir)
    assert mixed_df.count() == pytest.approx(input_df.count(), rel=0.12)
    assert mixed_df.select(input_df.columns).subtract(input_df).isEmpty()


def test_mix_order_is_recovered_from_files_without_shuffle(spark, output):
    mixed_df = mix_sources(corpus(spark))
    reader_session = spark.newSession()
    mixed_df.drop("copy", "shuffle_key").write.option(
        "parquet.block.size", 4096
    ).parquet(output)
    reader_session.conf.set("spark.sql.files.maxPartitionBytes", "10000")
    indexed_df = with_stored_order(reader_session.read.parquet(output))
    assert (
        "Exchange" not in get_physical_plan(indexed_df)
        and indexed_df.select("split").distinct().count() > 1
    )
    assert [row.doc_id for row in indexed_df.orderBy(*STORED_ORDER).collect()] == [
        row.doc_id for row in mixed_df.collect()
    ]


def test_source_mix_matches_serial_poisson_sampling(spark, stored_dir):
    docs = (
        queries.load(spark, stored_dir, "documents")
        .selectExpr("*", "xxhash64(0, doc_id, text) AS hash")
        .collect()
    )
    bytes_by_source = Counter()
    for doc in docs:
        bytes_by_source[doc.source] += len(doc.text.encode()) + 1
    expected = []
    for doc in docs:
        rate = (
            bytes_by_source.total()
            / sum(size**0.5 for size in bytes_by_source.values())
            / bytes_by_source[doc.source] ** 0.5
        )
        pmf = (
            math.exp(k * math.log(rate) - rate - math.lgamma(k + 1)) for k in range(100)
        )
        n_copies = sum(
            cumulative_prob <= doc.hash % 2**64 / 2**64
            for cumulative_prob in itertools.accumulate(pmf)
        )
        expected += [(doc.doc_id, copy) for copy in range(n_copies)]
    assert to_multiset(
        queries.source_mix(spark, stored_dir).select("doc_id", "copy").collect()
    ) == to_multiset(expected)
