"""Tests for query plans: exact results, bounded task sizes, and no redundant computation."""

import random
import re
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, spark_partition_id

from tests.comparing import assert_same_rows, collect_rows
from tests.model.basics import group_by, largest
from wakeline.operators.envelopes import decode_capture, shared_decoding
from wakeline.operators.feed import ROW_JSON, get_keyed_changes
from wakeline.operators.metrics import summarize_changes
from wakeline.plans.graphs import find_chain_roots, find_connected_components
from wakeline.plans.grouping import count_distinct_in_blocks
from wakeline.plans.lookup import LookupTable
from wakeline.plans.scratch import (
    broadcast_if_small,
    materialize,
    materialize_and_clean_up,
    release,
    scratch_scope,
)
from wakeline.plans.skew import SKEW_THRESHOLD_SETTING
from wakeline.plans.thinning import deduplicate_within_batches
from wakeline.plans.timeline import (
    Timeline,
    add_running_aggregates,
    next_non_null,
    previous_non_null,
    running_count,
    running_max,
)
from wakeline.queries.delivery import replicate_to_broker
from wakeline.sources.tables import BROKER_MESSAGES, WAL_EVENTS


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("session", ["spark", "strained_spark"])
def test_running_aggregates_match_sequential_scan(request, session):
    rng = random.Random(0)
    positions = rng.sample(
        [*range(-300, 300), *(2**bit for bit in range(9, 63)), 2**63 - 1], 650
    )
    rows = [
        (
            rng.choice(["hot", "hot", None, str(pos % 40)]),
            pos,
            rng.choice([pos % 17] + [None] * 25),
        )
        for pos in positions
    ]
    expected = []
    for group in group_by(
        sorted(rows, key=lambda row: row[1]), lambda row: row[0]
    ).values():
        for index, row in enumerate(group):
            preceding, following = (
                [r[2] for r in part if r[2] is not None]
                for part in (group[:index], group[index + 1 :])
            )
            expected.append(
                (
                    *row,
                    [None, *preceding][-1],
                    [*following, None][0],
                    largest([*preceding, row[2]]),
                    index + 1,
                )
            )

    df = request.getfixturevalue(session).createDataFrame(
        rows, "name STRING, at BIGINT, value INT"
    )
    value = col("value")
    result_df = add_running_aggregates(
        df,
        ["name"],
        ["at"],
        a=previous_non_null(value),
        b=next_non_null(value),
        c=running_max(value),
        d=running_count(),
    )
    assert_same_rows(collect_rows(result_df), expected)


def test_skewed_group_is_sliced_evenly_despite_clustered_positions(spark):
    df = spark.range(900_000).selectExpr(
        "if(id % 3 = 0, -1, id % 1000) AS name", "if(id < 9, id << 58, id) AS at"
    )
    slice_sizes = Timeline(df, ["name"], ["at"]).by_slice(df).count()
    assert slice_sizes.agg(F.max("count")).first()[0] < 40_000
    assert slice_sizes.where("name != -1").count() == 1000


@pytest.mark.parametrize("n_rows", [3000, 150_000])
def test_slice_size_is_independent_of_table_size(spark, n_rows):
    session = spark.newSession()
    session.conf.set(SKEW_THRESHOLD_SETTING, "16")
    df = session.range(1, n_rows).selectExpr("'hot' AS name", "id AS at")
    slices = (
        Timeline(df, ["name"], ["at"])
        .by_slice(df)
        .agg(count("*").alias("n"), F.max("at").alias("last"))
    )
    assert slices.count() == n_rows // 2
    assert slices.where("n > 2 OR last != 2 * _slice + 1").isEmpty()


def test_finds_roots_of_long_chains(spark):
    nodes = spark.range(600).selectExpr("id % 2 AS scope", "id div 2 AS node")
    edges = nodes.selectExpr("*", "if(node % 200 = 0, NULL, node - 1) AS parent")
    expected = [
        (scope, node, node - node % 200, node % 200)
        for scope in (0, 1)
        for node in range(300)
    ]
    assert_same_rows(collect_rows(find_chain_roots(edges, ["scope"])), expected)


@pytest.mark.parametrize("session", ["spark", "strained_spark"])
def test_finds_connected_components_of_shuffled_paths_and_star_graph(request, session):
    nodes = random.Random(0).sample(range(-100, 200), 300)
    paths = [nodes[:120], nodes[120:200]]
    leaves = nodes[200:]
    pairs = [pair for path in paths for pair in zip(path, path[1:])] + [
        (500, leaf) for leaf in leaves
    ]
    edges = [("a", max(pair), min(pair)) for pair in pairs] + [("b", 500, 499)]
    components = [("a", members) for members in (*paths, [500, *leaves])] + [
        ("b", [500, 499])
    ]
    expected = [
        (scope, node, min(members))
        for scope, members in components
        for node in members
        if node != min(members)
    ]

    edges_df = request.getfixturevalue(session).createDataFrame(
        edges, "scope STRING, node BIGINT, parent BIGINT"
    )
    assert_same_rows(
        collect_rows(find_connected_components(edges_df, ["scope"])), expected
    )


def test_deduplicates_within_batches_before_shuffle(spark):
    duplicates_df = spark.range(0, 5000, numPartitions=1).selectExpr(
        "nullif(id % 3, 0) AS name", "id"
    )
    assert_same_rows(
        collect_rows(deduplicate_within_batches(duplicates_df, ["name"])),
        [(None, 0), (1, 1), (2, 2)],
    )


def test_lookup_is_broadcast_only_within_size_limit(spark, strained_spark, plan_of):
    def build_join(session):
        return session.range(10**9).join(
            broadcast_if_small(session.range(10)), "id", "left"
        )

    assert "BroadcastHashJoin" in plan_of(build_join(spark))
    assert "Broadcast" not in plan_of(build_join(strained_spark))


def test_lookup_above_broadcast_limit_uses_skew_join(spark, plan_of):
    session = spark.newSession()
    session.conf.set("spark.wakeline.broadcastBytes", "0")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    facts_df = session.range(0, 100_000, numPartitions=8).selectExpr(
        "if(id % 10 = 0, id, 0) AS name", "id"
    )
    joined_df = facts_df.join(
        broadcast_if_small(facts_df.groupBy("name").count()), "name", "left"
    )
    joined_df.toArrow()
    assert "skew=true" in plan_of(joined_df)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_large_lookup_salts_hot_keys_without_losing_rows(spark, how):
    session = spark.newSession()
    session.conf.set("spark.wakeline.broadcastBytes", "0")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    facts_df = session.range(400_000).selectExpr(
        "CASE id % 5 WHEN 0 THEN id WHEN 1 THEN NULL ELSE 0 END AS name", "id"
    )
    lookup_df = session.range(0, 400_000, 10).selectExpr("id AS name", "-id AS value")

    joined_df = LookupTable(lookup_df).join_to(facts_df, ["name"], how, salt_by=["id"])
    expected_df = facts_df.join(lookup_df, "name", how)
    checksum_exprs = "count(*)", "bit_xor(xxhash64(*))"
    assert (
        joined_df.selectExpr(*checksum_exprs).first()
        == expected_df.selectExpr(*checksum_exprs).first()
    )
    partition_sizes = [
        size
        for _, size in collect_rows(joined_df.groupBy(spark_partition_id()).count())
    ]
    assert max(partition_sizes) < sum(partition_sizes) / 4


def test_scratch_tables_use_checkpoint_dir_and_scope_deletes_only_its_own(
    spark, tmp_path
):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set("spark.checkpoint.dir", str(tmp_path))
    unscoped_df = materialize(session.range(3))
    with scratch_scope(session):
        scoped_file = Path(
            materialize(session.range(3)).inputFiles()[0].removeprefix("file:")
        )
        assert scoped_file.exists() and tmp_path in scoped_file.parents
    assert not scoped_file.exists()
    assert unscoped_df.count() == 3


def test_finished_job_cleans_up_scratch_tables(spark, odd_dir, tmp_path, output):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set("spark.checkpoint.dir", str(tmp_path / "shared"))
    assert not replicate_to_broker(session, odd_dir, output).isEmpty()
    assert list((tmp_path / "shared").iterdir()) == []

    result_df = materialize_and_clean_up(
        session, lambda: materialize(session.range(3)).where("id > 0")
    )
    assert result_df.count() == 2 and len(list((tmp_path / "shared").iterdir())) == 1
    release(result_df)
    assert list((tmp_path / "shared").iterdir()) == []


def test_decoding_shuffles_once_for_both_transactions_and_definitions(
    spark, stored_dir, plan_of
):
    plan = plan_of(
        decode_capture(WAL_EVENTS.load(spark, stored_dir)).select("payload", "error")
    )
    assert plan.count("ENSURE_REQUIREMENTS") == 1
    assert plan.count("split_chunks") == 1
    assert "BatchEvalPython" not in plan


def test_slicing_long_runs_does_not_reshuffle_rows(spark, stored_dir, plan_of):
    session = spark.newSession()
    session.conf.set(SKEW_THRESHOLD_SETTING, "200")
    plan = plan_of(
        decode_capture(WAL_EVENTS.load(session, stored_dir)).select("payload", "error")
    )
    assert "Union" in plan and plan.partition("Union")[0].count("Exchange") == 1
    assert set(re.findall(r"\w+Join", plan)) == {"BroadcastHashJoin"}


def test_reports_reuse_shared_decoding(spark, odd_dir, plan_of):
    events = WAL_EVENTS.load(spark, odd_dir)
    with shared_decoding(events):
        assert "split_chunks" not in plan_of(decode_capture(events))
        summary = summarize_changes(events)
    assert_same_rows(collect_rows(summary), collect_rows(summarize_changes(events)))


def test_payloads_are_parsed_once(spark, stored_dir, plan_of):
    changes = get_keyed_changes(
        BROKER_MESSAGES.load(spark, stored_dir), row_json=ROW_JSON
    ).where("op = 'insert'")
    assert plan_of(changes).count("ArrowEvalPython") == 1


def test_bitmaps_count_distinct_integers_exactly_across_blocks_and_signs(spark):
    numbers = [None, -65, -64, -1, 0, 0, 1, 63, 64, 64, 65, 2**32 - 1, 2**62]
    df = spark.createDataFrame(
        [("all", number) for number in numbers] + [("few", 1)],
        "name STRING, number BIGINT",
    )
    distinct_counts = (
        count_distinct_in_blocks(df, ["name"], "number")
        .groupBy("name")
        .sum("n_distinct")
    )
    assert dict(collect_rows(distinct_counts)) == {"all": 10, "few": 1}


def test_change_summary_plan_has_no_expand_node(spark, odd_dir, plan_of):
    assert "Expand" not in plan_of(summarize_changes(WAL_EVENTS.load(spark, odd_dir)))
