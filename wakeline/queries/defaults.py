"""Defaults for optional query parameters."""

from __future__ import annotations

import logging
from datetime import UTC, datetime

from pyspark.sql import SparkSession

from wakeline.plans.scratch import new_scratch_path

logger = logging.getLogger(__name__)

DEFAULT_MOMENT = datetime(2025, 9, 4, 12, tzinfo=UTC)
"""Default timestamp for point-in-time, backfill and failure simulation queries."""


def resolve_output_folder(spark: SparkSession, output: str | None = None) -> str:
    """Return `output` if given, otherwise a new path under the shared checkpoint folder."""
    output_dir = output or new_scratch_path(spark, "output")
    logger.info("writing to %s", output_dir)
    return output_dir
