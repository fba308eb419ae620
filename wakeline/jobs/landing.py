"""Jobs that land a raw capture, quarantine its bad chunks, and backfill a daily partition."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from wakeline.columns import LOCATION_COLUMNS, RUN_KEY, TABLE_KEY
from wakeline.functions.framing import Layout
from wakeline.functions.times import to_utc_date
from wakeline.operators.events import CHUNK, kind_is, validation_failure_reason
from wakeline.operators.inspection import find_bad_chunks
from wakeline.operators.ledger import IS_SOUND, Ledger
from wakeline.plans.grouping import aggregate
from wakeline.plans.parallel import run_concurrently
from wakeline.plans.scratch import broadcast_if_small, releases_scratch
from wakeline.sinks.tables import (
    PartitionLayout,
    append_missing,
    folder_name_expr,
    replace_table,
)

_EVENT_KEY = ["source_id", "seq"]
_SOURCE_DATE_PARTITIONING = PartitionLayout(
    {"source_folder": folder_name_expr("source_id"), "capture_date": "capture_date"},
    order=["seq"],
    files_in_order=True,
)


def land_capture(events: DataFrame, output: str) -> DataFrame:
    """Append events to `output/events`, partitioned by source and UTC date, and copy invalid ones to `output/flagged`.

    Returns a summary for each source and date in the stored table.
    """
    dated_events = events.withColumn("capture_date", to_utc_date(col("captured_at")))
    reason = validation_failure_reason()
    flagged_events = dated_events.withColumn("reason", reason).where(
        "reason IS NOT NULL"
    )
    stored, _ = run_concurrently(
        events.sparkSession,
        lambda: append_missing(
            dated_events, f"{output}/events", _EVENT_KEY, _SOURCE_DATE_PARTITIONING
        ),
        lambda: append_missing(flagged_events, f"{output}/flagged", _EVENT_KEY),
    )
    return aggregate(
        stored.withColumn("reason", reason),
        ["source_id", "capture_date"],
        events="count(*)",
        runs="count(DISTINCT run_id)",
        data_bytes=f"coalesce(sum(if(kind = '{CHUNK}', length(data), 0)), 0)",
        first_seq="min(seq)",
        last_seq="max(seq)",
        flagged="count(reason)",
    )


@releases_scratch
def quarantine_bad_chunks(
    events: DataFrame, output: str, layout: Layout | None = None
) -> DataFrame:
    """Split a capture into `output/bad_chunks`, with their bytes and errors, and `output/sound_events`.

    Returns the bad chunks without their bytes.
    """
    ledger = Ledger.of(events, layout=layout)
    valid_events = (
        events.join(ledger.ends, list(RUN_KEY), "left")
        .where(IS_SOUND)
        .select(*events.columns)
    )

    def write_bad_chunks() -> DataFrame:
        bad_chunks = broadcast_if_small(find_bad_chunks(ledger))
        with_bytes = (
            events.select(*_EVENT_KEY, "data")
            .join(bad_chunks, _EVENT_KEY)
            .select(*bad_chunks.columns, "data")
        )
        return replace_table(with_bytes, f"{output}/bad_chunks")

    stored, _ = run_concurrently(
        events.sparkSession,
        write_bad_chunks,
        lambda: replace_table(valid_events, f"{output}/sound_events"),
    )
    return stored.drop("data")


@releases_scratch
def backfill_day(
    events: DataFrame, day: date, output: str, layout: Layout | None = None
) -> DataFrame:
    """Overwrite one UTC date partition of `output/envelopes` and return it.

    A day's envelopes depend on all earlier events in their run. Each run with chunks on that day
    is therefore decoded up to the last of those chunks, and all other events are skipped.
    """
    is_target_day = to_utc_date(col("captured_at")) == lit(day)
    run_cutoffs = aggregate(
        events.where(kind_is(CHUNK) & is_target_day), RUN_KEY, last_seq="max(seq)"
    )
    required_events = (
        events.join(broadcast_if_small(run_cutoffs), list(RUN_KEY))
        .where("seq <= last_seq")
        .drop("last_seq")
    )
    ledger = Ledger.of(
        required_events,
        "captured_at",
        *TABLE_KEY,
        when(is_target_day, col("payload")).alias("payload"),
        layout=layout,
    )
    envelopes = ledger.envelopes.where(is_target_day).select(
        *LOCATION_COLUMNS, "captured_at", *TABLE_KEY, "payload"
    )
    return replace_table(
        envelopes, f"{output}/envelopes", partition=f"capture_date={day.isoformat()}"
    )
