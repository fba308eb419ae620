"""The claim-check pattern: events stay small by referencing a payload in object storage instead of embedding it."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, unix_micros

from wakeline.columns import MESSAGE_KEY
from wakeline.functions.json_text import extract_integer_text
from wakeline.functions.strict_json import JSON, STRING, FieldSpec
from wakeline.functions.table_names import EVENTS_TABLE
from wakeline.functions.times import to_micros
from wakeline.operators.changes import IS_PUT, effects
from wakeline.operators.event_table import EVENT_KEY
from wakeline.operators.feed import get_feed_changes, get_keyed_changes
from wakeline.plans.grouping import aggregate, last_per_group
from wakeline.plans.lookup import LookupTable
from wakeline.plans.scratch import materialize

CLAIM_URI: FieldSpec = ("row.claim_uri", STRING)

ORPHAN_GRACE = timedelta(hours=24)
"""The minimum age of an orphaned object. The event for a newer object may not have arrived yet."""


def resolve_event_claims(messages: DataFrame, objects: DataFrame) -> DataFrame:
    """Join each inserted event to the latest version of its object and validate the declared size and checksum."""
    claims = get_feed_changes(
        messages,
        EVENTS_TABLE,
        claim_uri=CLAIM_URI,
        claimed_size=("row.claim_meta.bytes", JSON),
        claimed_checksum=("row.claim_meta.checksum", STRING),
    ).where("op = 'insert'")
    latest_objects = last_per_group(
        objects, ["uri"], ["stored_at", "size_bytes", "checksum"]
    ).withColumnRenamed("uri", "claim_uri")
    integrity_checks = {
        "size_agrees": extract_integer_text(col("claimed_size"))
        == col("size_bytes").cast("string"),
        "checksum_agrees": expr("claimed_checksum = checksum"),
    }
    status_expr = """
        CASE WHEN stored_at IS NULL THEN 'missing'
             WHEN NOT size_agrees THEN 'size_mismatch'
             WHEN NOT checksum_agrees THEN 'checksum_mismatch'
             WHEN size_agrees OR checksum_agrees THEN 'ok'
             ELSE 'unverified' END
    """
    return (
        LookupTable(latest_objects)
        .join_to(materialize(claims), ["claim_uri"], "left", salt_by=MESSAGE_KEY)
        .withColumns(integrity_checks)
        .selectExpr(
            *MESSAGE_KEY,
            "row_key AS id",
            "claim_uri",
            "size_bytes",
            "stored_at",
            f"{status_expr} AS status",
        )
    )


def find_orphaned_objects(
    objects: DataFrame,
    snapshot: DataFrame,
    messages: DataFrame,
    grace: timedelta = ORPHAN_GRACE,
) -> DataFrame:
    """Return the objects past their `grace` period that no existing event references. Nothing is deleted."""
    event_effects = effects(
        get_keyed_changes(messages, EVENTS_TABLE, claim_uri=CLAIM_URI)
    )
    event_effects = materialize(
        event_effects.selectExpr(
            "source_id", "key AS id", "stream_seq", f"{IS_PUT} AS put", "claim_uri"
        )
    )
    removed_events = aggregate(
        event_effects, EVENT_KEY, gone="NOT max_by(put, stream_seq)"
    ).where("gone")
    references = event_effects.where("put").unionByName(
        snapshot.select(*EVENT_KEY, "claim_uri"), allowMissingColumns=True
    )
    flagged_references = LookupTable(removed_events).join_to(
        references, EVENT_KEY, "left", salt_by=["stream_seq"]
    )
    uri_usage = aggregate(
        flagged_references.withColumnRenamed("claim_uri", "uri"),
        ["uri"],
        in_use="any(gone IS NULL)",
    )
    object_stats = aggregate(
        objects.distinct(),
        ["uri"],
        versions="count(*)",
        total_bytes="sum(size_bytes)",
        last_stored_at="max(stored_at)",
    )
    latest_stored_micros = objects.selectExpr("unix_micros(max(stored_at))").scalar()
    return (
        object_stats.where(
            unix_micros("last_stored_at") <= latest_stored_micros - to_micros(grace)
        )
        .join(uri_usage, "uri", "left")
        .where("in_use IS NOT TRUE")
        .selectExpr(
            "uri",
            "if(in_use IS NULL, 'never_referenced', 'released') AS reason",
            "versions",
            "total_bytes",
            "last_stored_at",
        )
    )
