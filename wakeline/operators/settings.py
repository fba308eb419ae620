"""Parse connector settings from raw text. Missing or unparsable values fall back to defaults."""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    greatest,
    least,
    lit,
    regexp_extract,
    rtrim,
    when,
)

# Defaults for missing or unparsable settings.
DEFAULT_PREFIX = "cdc"
DEFAULT_LIMIT_BYTES = 786_432
DEFAULT_MAX_ATTEMPTS = 8
DEFAULT_RETRY_INITIAL_MS = 100
DEFAULT_RETRY_MAX_MS = 5_000

BROKER_SINK = "broker"
LOG_SINK = "log"

_WHITESPACE_PATTERN = r"\p{IsWhite_Space}*"


def resolve_settings(connectors: DataFrame) -> DataFrame:
    """Return one row of typed settings per connector.

    `valid` indicates whether the slot and publication names are legal. `sink` is the broker if a URL is
    set, and otherwise the log, which is a dry run with no `limit_bytes`. `writes_log` is also true for
    broker connectors that are configured to log what they publish.
    """
    return connectors.select("source_id", *_resolved_columns())


def broker_settings(connectors: DataFrame) -> DataFrame:
    """Return the settings of the connectors that publish to a broker."""
    return resolve_settings(connectors).where(col("sink") == BROKER_SINK)


def get_broker_sources(connectors: DataFrame, url_substring: str) -> DataFrame:
    """Return the `source_id` of each connector whose broker URL contains `url_substring`."""
    return connectors.where(col("broker_url").contains(url_substring)).select(
        "source_id"
    )


def uniform_settings(
    limit_bytes: int = DEFAULT_LIMIT_BYTES,
    dead_letter_oversized: bool = False,
    prefix: str = DEFAULT_PREFIX,
) -> dict[str, Column]:
    """Return the settings for the payload size check as literal columns that apply to every source."""
    prefix = prefix.rstrip(".")
    return {
        "prefix": lit(prefix),
        "dlq_subject": lit(f"{prefix}.dlq"),
        "limit_bytes": lit(limit_bytes).cast("long"),
        "dead_letter_oversized": lit(dead_letter_oversized),
    }


def subject_prefix(raw_prefix: Column) -> Column:
    """Return a source's configured or default subject prefix, without trailing dots."""
    return rtrim(coalesce(raw_prefix, lit(DEFAULT_PREFIX)), lit("."))


@cache
def _resolved_columns() -> tuple[Column, ...]:
    has_broker = col("broker_url").isNotNull()
    prefix = subject_prefix(col("subject_prefix"))
    uses_dlq = col("oversized_policy").rlike(
        rf"\A{_WHITESPACE_PATTERN}(?i:dead[_-]letter){_WHITESPACE_PATTERN}\z"
    )
    initial_ms = greatest(_number("retry_initial_ms", DEFAULT_RETRY_INITIAL_MS), lit(1))
    return (
        (_is_valid_name("slot_name") & _is_valid_name("publication_name")).alias(
            "valid"
        ),
        when(has_broker, BROKER_SINK).otherwise(LOG_SINK).alias("sink"),
        (~has_broker | col("log_envelope").eqNullSafe("1")).alias("writes_log"),
        prefix.alias("prefix"),
        coalesce("dlq_subject", concat(prefix, lit(".dlq"))).alias("dlq_subject"),
        when(
            has_broker, _number("max_payload_bytes", DEFAULT_LIMIT_BYTES, padding="")
        ).alias("limit_bytes"),
        coalesce(uses_dlq, lit(False)).alias("dead_letter_oversized"),
        greatest(_number("max_attempts", DEFAULT_MAX_ATTEMPTS), lit(1)).alias(
            "max_attempts"
        ),
        initial_ms.alias("retry_initial_ms"),
        greatest(_number("retry_max_ms", DEFAULT_RETRY_MAX_MS), initial_ms).alias(
            "retry_max_ms"
        ),
    )


def _is_valid_name(setting: str) -> Column:
    return col(setting).isNull() | col(setting).rlike(r"\A[A-Za-z0-9_]+\z")


def _number(setting: str, default: int, padding: str = _WHITESPACE_PATTERN) -> Column:
    """Parse an unsigned 64-bit setting. Values above the BIGINT maximum are effectively unlimited and are clamped to it."""
    digits = regexp_extract(setting, rf"\A{padding}\+?0*(\d{{1,20}}){padding}\z", 1)
    number = digits.try_cast("decimal(20,0)")
    fits_uint64 = number < lit(str(2**64)).cast("decimal(20,0)")
    return when(fits_uint64, least(number, lit(2**63 - 1)).cast("long")).otherwise(
        default
    )
