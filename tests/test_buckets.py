"""Tests for bucketed tables and their indexes: correctness against a dict model, and rows scanned per lookup."""

import random
from pathlib import Path

import pyarrow as pa
import pytest

from tests.comparing import collect_rows, count_scanned_rows
from wakeline.plans import bloom
from wakeline.sinks.buckets import BUCKET_BYTES_CONF, BucketedTable, SecondaryIndex

SCHEMA = "id STRING, account BIGINT"


def create_session(spark, bucket_bytes):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "4")
    session.conf.set(BUCKET_BYTES_CONF, str(bucket_bytes))
    return session


def generate_payments(session, start, end, step=1):
    """Generate payments with UUID-like random keys, ten per account."""
    return session.range(start, end, step).selectExpr(
        "md5(string(id)) AS id", "id div 10 AS account"
    )


def create_payments_df(session, account_by_id):
    return session.createDataFrame(
        pa.table(
            {
                "id": list(account_by_id),
                "account": pa.array(account_by_id.values(), pa.int64()),
            }
        )
    )


def get_partition_dirs(df):
    return {Path(file).parent for file in df.inputFiles()}


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    def generate_key_hashes(start):
        return spark.range(start, start + 49_152).selectExpr(bloom.key_hash_sql(["id"]))

    depth = bloom.compute_filter_depth(49_152)
    filters = bloom.build_filters(
        generate_key_hashes(0).selectExpr("*", f"{depth} AS filter_depth"), per=[]
    )
    true_positives, false_positives = (
        bloom.probe_filters(
            filters, bloom.build_probes(generate_key_hashes(start), [depth])
        ).count()
        for start in (0, 10**6)
    )
    assert true_positives == 49_152 and false_positives < 49_152 / 500


def test_table_and_index_match_dict_model_across_retries_and_compactions(spark, output):
    session, rng, expected = create_session(spark, 12_000), random.Random(0), {}
    table = BucketedTable(session, output, SCHEMA, ["id"], max_parts=2)
    index = SecondaryIndex(session, table, f"{output}/by_account", ["account"])
    snapshots = []
    for batch_id, size in enumerate([1500, 20, 20, 900, 20, 900, 0]):
        batch = {
            str(rng.randrange(2000)): rng.choice([None, 1, 1, rng.randrange(50)])
            for _ in range(size)
        }
        if batch_id == 3:
            table.upsert(generate_payments(session, 0, 2000), batch_id)
        table.upsert(
            create_payments_df(session, batch or {"absent": None}),
            batch_id,
            remove_if="account IS NULL",
        )
        expected = {
            key: account
            for key, account in (expected | batch).items()
            if account is not None
        }
        snapshots.append(expected)
        if batch_id in (1, 6):
            matched_df = index.rows_with(
                create_payments_df(session, {"a": 1, "b": 7}), before=batch_id + 1
            )
            assert sorted(collect_rows(matched_df)) == sorted(
                row for row in expected.items() if row[1] in (1, 7)
            )

    assert [dict(collect_rows(table.read(before))) for before in (3, 4, 7)] == [
        snapshots[2],
        snapshots[3],
        snapshots[6],
    ]
    for keys in (range(0, 2000, 100), range(1000)):
        keys_df = create_payments_df(session, dict.fromkeys(map(str, keys))).select(
            "id"
        )
        assert sorted(collect_rows(table.read(matching=keys_df))) == sorted(
            r for r in expected.items() if int(r[0]) in keys
        )


def test_lookup_cost_stays_flat_as_table_grows_and_is_minimal_for_missing_keys(
    spark, tmp_path
):
    session = create_session(spark, 4_000_000)
    rows_scanned = []
    for n_rows in (150_000, 1_500_000):
        table = BucketedTable(session, str(tmp_path / str(n_rows)), SCHEMA, ["id"])
        for batch_id in range(2):
            table.upsert(generate_payments(session, batch_id, n_rows, 2), batch_id)
        hit_df = table.read(
            matching=generate_payments(session, 0, n_rows, n_rows // 100 + 1).select(
                "id"
            )
        )
        rows_scanned.append(count_scanned_rows(hit_df))
        assert hit_df.count() == 100
    assert rows_scanned[1] < 1.5 * rows_scanned[0] and rows_scanned[1] < 60_000

    miss_df = table.read(matching=generate_payments(session, -100, 0).select("id"))
    assert miss_df.isEmpty() and count_scanned_rows(miss_df) < 2000

    # All buckets are full by now, but a small batch compacts only a few of them.
    dirs_before = get_partition_dirs(table.read())
    table.upsert(generate_payments(session, 0, 10_000), 2)
    assert (
        0 < len(dirs_before - get_partition_dirs(table.read())) < len(dirs_before) / 2
    )


def test_index_lookup_reads_only_rows_for_requested_accounts(spark, output):
    session = create_session(spark, 4_000_000)
    table = BucketedTable(session, output, SCHEMA, ["id"])
    table.upsert(generate_payments(session, 0, 300_000), 0)
    matched_df = SecondaryIndex(
        session, table, f"{output}/by_account", ["account"]
    ).rows_with(generate_payments(session, 70, 71), 1)
    assert sorted(collect_rows(matched_df)) == sorted(
        collect_rows(generate_payments(session, 70, 80))
    )
    assert count_scanned_rows(matched_df) < 1100


def test_batch_commits_despite_compaction_failure_and_replace_overwrites_table(
    spark, output, monkeypatch
):
    def raise_os_error(table, batch_id):
        raise OSError

    session = create_session(spark, 12_000)
    table = BucketedTable(session, output, SCHEMA, ["id"])
    with monkeypatch.context() as patched, pytest.raises(OSError):
        patched.setattr(BucketedTable, "_filtered_parts", raise_os_error)
        table.upsert(generate_payments(session, 0, 100), 0)
    table.upsert(generate_payments(session, 100, 150), 1)
    table.replace(generate_payments(session, 0, 1), 2)
    assert [table.read(before).count() for before in range(4)] == [0, 100, 150, 1]
