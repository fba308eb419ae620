"""Validate and filter raw replication events, and assign them to transactions, before decoding."""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, when

from wakeline.columns import RUN_KEY
from wakeline.plans.lookup import LookupTable
from wakeline.plans.timeline import Scan, Timeline, previous_non_null

BEGIN = "begin"
COMMIT = "commit"
CHUNK = "xlog_data"
STOPPED = "stopped"
HANDLED_KINDS = (BEGIN, COMMIT, CHUNK, STOPPED)
KNOWN_KINDS = (*HANDLED_KINDS, "keepalive", "message")

MAX_XID = 2**32 - 1

IS_LIVE = "(stop_seq IS NULL OR seq <= stop_seq)"
"""True for an event up to and including the first stop of its run, given as `stop_seq`."""


@cache
def kind_is(*kinds: str) -> Column:
    """Check whether an event's kind is one of `kinds`."""
    return col("kind").isin(*kinds)


@cache
def lsn_or_zero() -> Column:
    """Return an event's LSN, defaulting to 0 (the start of the log) if it is null."""
    return coalesce("lsn", lit(0))


def validation_failure_reason() -> Column:
    """Return the reason an event fails row-level validation, or null if it is well-formed."""
    valid_xid = coalesce(col("xid").between(0, MAX_XID), lit(False))
    valid_lsn = coalesce(col("lsn") >= 0, lit(False))
    return (
        when(~kind_is(*KNOWN_KINDS), "unknown_kind")
        .when(kind_is(BEGIN) & ~valid_xid, "bad_xid")
        .when(kind_is(COMMIT, CHUNK) & ~valid_lsn, "bad_lsn")
        .when(kind_is(CHUNK) & col("data").isNull(), "null_data")
    )


def filter_live_events(events: DataFrame) -> DataFrame:
    """Keep the events a connector processes: no keep-alives, logical messages or events after a run's first stop."""
    stops = LookupTable(
        events.where(kind_is(STOPPED))
        .groupBy(*RUN_KEY)
        .agg(F.min("seq").alias("stop_seq"))
    )
    return (
        stops.join_to(
            events.where(kind_is(*HANDLED_KINDS)), RUN_KEY, "left", salt_by=["seq"]
        )
        .where(IS_LIVE)
        .drop("stop_seq")
    )


def build_run_timeline(events: DataFrame) -> Timeline:
    """Build the timeline that partitions a capture's runs into slices for processing."""
    return Timeline(events, RUN_KEY, ["seq"])


def scan_open_transactions(events: DataFrame) -> Scan:
    """Build a scan that adds `open`: the `begin_seq` and `tx_xid` of the transaction open when each event arrived.

    A commit is therefore tagged with the transaction it ends, and a begin with the one it interrupts.
    """
    return Scan(
        {"open": previous_non_null(_transaction_after())},
        contributors=lambda: events.where(kind_is(BEGIN, COMMIT)),
    )


@cache
def _transaction_after() -> Column:
    """Return the transaction state after an event: set by a begin, a struct of nulls for a commit, otherwise null."""
    is_begin = kind_is(BEGIN)
    fields = when(is_begin, col("seq")).alias("begin_seq"), when(
        is_begin, col("xid")
    ).alias("tx_xid")
    return when(kind_is(BEGIN, COMMIT), struct(*fields))
