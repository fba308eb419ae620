"""Compare every query with the brute-force reference model, and with its reference SQL if it has any.

The "stored" dataset runs in the default session. The "odd" edge-case dataset runs in `strained_spark`,
so that it also exercises the code paths for skewed groups and large lookups.
"""

from functools import cache
from pathlib import Path

import duckdb
import pytest
from pyspark.sql.types import StructType

from tests.comparing import assert_same_rows, in_utc, get_reference_query, collect_rows
from tests.model.basics import Tables
from wakeline.cli import QUERIES
from wakeline.queries import duckdb_sql

REFERENCE_SQL = {
    "wal_scan": duckdb_sql.CAPTURE_BY_SOURCE_AND_DAY,
    "event_filter": duckdb_sql.LIVE_EVENTS,
    "stamp_transactions": duckdb_sql.STAMPED_CHUNKS,
    "subject_fanout": duckdb_sql.CONSUMER_FEEDS,
    "merge_late_changes": duckdb_sql.EVENT_COLUMN_ORIGINS,
    "incremental_merge": duckdb_sql.DAILY_MERGES,
    "stream_payment_totals": duckdb_sql.PAYMENT_TOTALS,
    "delivery_audit": duckdb_sql.BROKER_DELIVERIES,
    "dead_letter_audit": duckdb_sql.DEAD_LETTER_RECOVERIES,
    "stream_change_rates": duckdb_sql.SLIDING_RATES,
    "stream_claim_arrivals": duckdb_sql.CLAIM_ARRIVALS,
    "stream_slot_alerts": duckdb_sql.LAG_ALERTS,
}

EXPECTED_COLUMNS = dict(
    line.split(": ", 1)
    for line in Path(__file__).with_name("columns.txt").read_text().splitlines()
)

load_cached_tables = cache(Tables)


@pytest.fixture(scope="module")
def folders(stored_dir, odd_dir):
    return {"stored": stored_dir, "odd": odd_dir}


@pytest.fixture(scope="module")
def answers(request, pool, spark, strained_spark, folders):
    """Submit the selected queries up front and return futures of their dtypes and rows, keyed by (name, dataset)."""

    def run_query(name, dataset):
        df = QUERIES[name](
            spark if dataset == "stored" else strained_spark, folders[dataset]
        )
        return df.dtypes, collect_rows(df)

    selected_params = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    cases = dict.fromkeys(
        (params["name"], params["dataset"]) for params in selected_params
    )
    return {case: pool.submit(run_query, *case) for case in cases}


@pytest.mark.parametrize("dataset", ["stored", "odd"])
@pytest.mark.parametrize("name", list(reversed(QUERIES)))
def test_query_matches_reference_model(answers, folders, name, dataset):
    dtypes, rows = answers[name, dataset].result()
    assert dtypes == [
        (field.name, field.dataType.simpleString())
        for field in StructType.fromDDL(EXPECTED_COLUMNS[name])
    ]
    assert rows, "the input should give every query something to find"
    assert_same_rows(
        rows, get_reference_query(name)(load_cached_tables(folders[dataset]))
    )


@pytest.mark.parametrize("dataset", ["stored"])
@pytest.mark.parametrize("name", REFERENCE_SQL)
def test_query_matches_reference_sql(answers, folders, name, dataset):
    with duckdb.connect() as conn:
        for path in Path(folders[dataset]).glob("*.parquet"):
            conn.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        expected = conn.execute(REFERENCE_SQL[name]).fetchall()
        expected_columns = [column[0] for column in conn.description]

    dtypes, rows = answers[name, dataset].result()
    assert [column for column, _ in dtypes] == expected_columns
    assert_same_rows(rows, map(in_utc, expected))
