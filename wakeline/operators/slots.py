"""Replication slot health metrics, computed from samples polled from the server.

A slot makes the server retain all WAL from its restart LSN onward. If the retained WAL exceeds the
server's retention cap, the slot is lost along with every undelivered change.
"""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from wakeline.functions.lsn import lsn_number
from wakeline.functions.times import MICROS_PER_HOUR, to_utc_date
from wakeline.plans.grouping import aggregate
from wakeline.plans.scratch import broadcast_if_small
from wakeline.plans.timeline import (
    Scan,
    Timeline,
    add_running_aggregates,
    next_non_null,
    previous_non_null,
)

ALERT_ABOVE_BYTES = 1024**3
CLEAR_AT_BYTES = 256 * 1024**2


def compute_sample_metrics(samples: DataFrame) -> DataFrame:
    """Deduplicate samples and compute the numeric WAL position (`head`), `retained_bytes` and `lag_bytes`."""
    return (
        samples.distinct()
        .withColumns(_lsn_columns())
        .selectExpr(
            "source_id",
            "sampled_at",
            "active",
            "head",
            "head - restart AS retained_bytes",
            "head - confirmed AS lag_bytes",
            "restart_lsn IS NULL AND active IS NOT NULL AS lost",
        )
    )


def compute_daily_retention(samples: DataFrame, connectors: DataFrame) -> DataFrame:
    """Summarize retained WAL, lag and retention cap breaches per slot and UTC day."""
    return aggregate(
        _join_retention_cap(compute_sample_metrics(samples), connectors),
        ["source_id", to_utc_date(col("sampled_at")).alias("sample_date")],
        samples="count(*)",
        max_retained_bytes="max(retained_bytes)",
        max_lag_bytes="max(lag_bytes)",
        last_retained_bytes="max_by(retained_bytes, sampled_at) FILTER (WHERE retained_bytes IS NOT NULL)",
        over_cap_samples="count_if(retained_bytes > wal_keep_bytes)",
        slot_lost="any(lost)",
    )


def find_outages(samples: DataFrame) -> DataFrame:
    """Find periods when a slot had no connector attached, grouping inactive samples by the next active sample."""
    metrics = compute_sample_metrics(samples).where("active IS NOT NULL")
    recovery_scan = Scan(
        {"recovered_at": next_non_null(expr("if(active, sampled_at, NULL)"))}
    )
    outages = aggregate(
        Timeline(samples, ["source_id"], ["sampled_at"])
        .annotate(metrics, recovery_scan)
        .where("NOT active"),
        ["source_id", "recovered_at"],
        started_at="min(sampled_at)",
        last_seen_at="max(sampled_at)",
        samples="count(*)",
        log_written_bytes="max_by(head, sampled_at) - min_by(head, sampled_at)",
        peak_lag_bytes="max(lag_bytes)",
    )
    return outages.selectExpr(
        "source_id",
        "started_at",
        "last_seen_at",
        "recovered_at",
        "samples",
        "log_written_bytes",
        "peak_lag_bytes",
    )


def forecast_retention(samples: DataFrame, connectors: DataFrame) -> DataFrame:
    """Estimate each source's WAL growth rate by least squares, and the hours until its slot reaches the cap.

    LSNs and timestamps are converted to exact offsets from the source's minimum before being cast to double.
    Otherwise, small differences between large values would be lost to floating-point rounding.
    """
    metrics = compute_sample_metrics(samples).where("head IS NOT NULL")
    baselines = aggregate(
        metrics,
        ["source_id"],
        first_head="min(head)",
        first_us="unix_micros(min(sampled_at))",
    )
    elapsed_hours = f"(unix_micros(sampled_at) - first_us) / {MICROS_PER_HOUR}D"
    growth_rates = aggregate(
        metrics.join(broadcast_if_small(baselines), "source_id"),
        ["source_id"],
        samples="count(*)",
        bytes_per_hour=f"regr_slope(head - first_head, {elapsed_hours})",
        retained_bytes="max_by(retained_bytes, sampled_at) FILTER (WHERE active IS NOT NULL)",
    )
    remaining_bytes = (
        "if(retained_bytes > wal_keep_bytes, 0, wal_keep_bytes - retained_bytes)"
    )
    return _join_retention_cap(
        growth_rates.where("samples >= 2"), connectors
    ).selectExpr(
        *growth_rates.columns,
        f"if(bytes_per_hour > 0, {remaining_bytes} / bytes_per_hour, NULL) AS hours_left",
    )


def detect_lag_alerts(
    readings: DataFrame,
    alert_above: int = ALERT_ABOVE_BYTES,
    clear_at: int = CLEAR_AT_BYTES,
) -> DataFrame:
    """Detect alerts from `lag_bytes` readings, each of which represents the number of samples in `samples`.

    To prevent flapping, an alert opens above `alert_above` and clears only at or below the lower `clear_at`.
    """
    signal = f"CASE WHEN lag_bytes > {alert_above} THEN true WHEN lag_bytes <= {clear_at} THEN false END AS signal"
    states = add_running_aggregates(
        readings.selectExpr("source_id", "sampled_at", "lag_bytes", "samples", signal),
        ["source_id"],
        ["sampled_at"],
        was_alerting=previous_non_null(col("signal")),
        cleared_at=next_non_null(expr("if(NOT signal, sampled_at, NULL)")),
    )
    alerts = aggregate(
        states.where("coalesce(signal, was_alerting)"),
        ["source_id", "cleared_at"],
        opened_at="min(sampled_at)",
        samples="sum(samples)",
        peak_lag_bytes="max(lag_bytes)",
    )
    return alerts.select(
        "source_id", "opened_at", "cleared_at", "samples", "peak_lag_bytes"
    )


def _join_retention_cap(df: DataFrame, connectors: DataFrame) -> DataFrame:
    return df.join(
        broadcast_if_small(connectors.select("source_id", "wal_keep_bytes")),
        "source_id",
        "left",
    )


@cache
def _lsn_columns() -> dict[str, Column]:
    source_columns = {
        "head": "current_lsn",
        "restart": "restart_lsn",
        "confirmed": "confirmed_flush_lsn",
    }
    return {
        name: lsn_number(col(source_column))
        for name, source_column in source_columns.items()
    }
