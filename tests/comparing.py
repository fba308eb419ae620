"""Helpers for order-insensitive comparison of query results with expected rows."""

from collections import Counter
from datetime import UTC, datetime

import pyarrow.parquet as pq

from tests.model import capture, feed, mirrors, monitoring
from tests.model.basics import Matcher, group_by


def collect_rows(df):
    """Collect a DataFrame's rows as tuples, with timestamps in UTC."""
    return list(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def count_scanned_rows(df):
    """Execute `df` and count the rows read by its Parquet scans. Adaptive query execution must be disabled."""
    df.collect()
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    scans = [
        leaf
        for leaf in map(leaves.apply, range(leaves.size()))
        if leaf.nodeName().startswith("Scan parquet")
    ]
    return sum(scan.metrics().apply("numOutputRows").value() for scan in scans)


def read_parquet_rows(path, *columns):
    """Read the given Parquet columns as sorted tuples, using PyArrow as a reader independent of Spark."""
    return sorted(
        tuple(row[name] for name in columns) for row in pq.read_table(path).to_pylist()
    )


def in_utc(row):
    """Return the row with its naive timestamps interpreted as UTC."""
    return tuple(
        value.replace(tzinfo=UTC) if isinstance(value, datetime) else value
        for value in row
    )


def get_reference_query(name):
    """Return the reference model's implementation of the named query."""
    return next(
        getattr(module, name)
        for module in (capture, feed, mirrors, monitoring)
        if hasattr(module, name)
    )


def assert_same_rows(actual, expected):
    """Assert that rows match in any order, checking `Matcher` columns by predicate and all others by equality."""
    expected = list(expected)
    matcher_indices = {
        index
        for row in expected[:1]
        for index, value in enumerate(row)
        if isinstance(value, Matcher)
    }

    def get_exact_key(row):
        return tuple(
            value for index, value in enumerate(row) if index not in matcher_indices
        )

    actual_counts = Counter(map(get_exact_key, actual))
    expected_counts = Counter(map(get_exact_key, expected))
    extra = sorted(map(repr, actual_counts - expected_counts))
    missing = sorted(map(repr, expected_counts - actual_counts))
    if extra or missing:
        samples = [f"+ {row[:500]}" for row in extra[:3]] + [
            f"- {row[:500]}" for row in missing[:3]
        ]
        summary = (
            f"{len(extra)} extra and {len(missing)} missing of {len(expected)} rows"
        )
        raise AssertionError("\n".join([summary, *samples]))
    expected_by_key = group_by(expected if matcher_indices else [], get_exact_key)
    for row in actual if matcher_indices else []:
        candidates = expected_by_key[get_exact_key(row)]
        assert any(
            all(candidate[index].test(row[index]) for index in matcher_indices)
            for candidate in candidates
        ), (row, candidates)
