"""Persistent state that lets a replica process a change feed out of order.

A change is ordered by the lowest `stream_seq` among its duplicates. If that duplicate arrives late, the change moves
earlier in the order, which invalidates the computed state of its row. Only then is the row's history read again.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from wakeline.columns import ROW_KEY
from wakeline.operators.changes import DEDUP_KEY, DEDUP_KEY_SCHEMA
from wakeline.plans.grouping import first_per_group
from wakeline.plans.scratch import materialize
from wakeline.sinks.batches import KeyedTable
from wakeline.sinks.buckets import SecondaryIndex

_EFFECT_KEY = (*DEDUP_KEY, "key")


class Revision(NamedTuple):
    """The updates that a replica must apply for one batch."""

    touched: DataFrame
    """Keys of the rows affected by the batch. May contain duplicates."""
    reopened: DataFrame
    """Distinct keys of the affected rows that must be recomputed."""
    effects: DataFrame
    """The new effects, plus all earlier effects on the `reopened` rows that are still valid."""


class EffectLog:
    """Stores the effects of all changes so far under `path`, with the extra columns in the DDL string `value_schema`.

    Effects are sorted by log position, which a batch uses to look up duplicates, and indexed by row key.
    """

    def __init__(self, spark: SparkSession, path: str, value_schema: str) -> None:
        schema = f"{DEDUP_KEY_SCHEMA}, key STRING, stream_seq BIGINT, {value_schema}"
        self._columns = StructType.fromDDL(schema).names
        self._table = KeyedTable(
            spark,
            path,
            f"{schema}, displaces BOOLEAN",
            _EFFECT_KEY,
            ("source_id", "lsn"),
        )
        self._by_row = SecondaryIndex(spark, self._table, f"{path}/by_row", ROW_KEY)

    def record(self, incoming_df: DataFrame, batch_id: int) -> Revision:
        """Upsert the effects of a batch's deduplicated changes and return the resulting revision."""
        self._table.upsert(
            self._news(incoming_df.select(*self._columns), batch_id),
            batch_id,
            remove_if="NOT stands",
        )
        delta_df = self._table.deltas.read_batches([batch_id])
        reopened_df = delta_df.where("displaces").select(*ROW_KEY).distinct()
        effects_df = delta_df.where("NOT _removed").select(*self._columns)
        if not reopened_df.isEmpty():
            history_df = self._by_row.rows_with(reopened_df, before=batch_id).join(
                delta_df, list(_EFFECT_KEY), "left_anti"
            )
            effects_df = effects_df.unionByName(history_df.select(*self._columns))
        return Revision(delta_df.select(*ROW_KEY), reopened_df, effects_df)

    def _news(self, incoming_df: DataFrame, batch_id: int) -> DataFrame:
        """Return the incoming effects that precede all stored duplicates, and the stored effects they invalidate."""
        if self._table.last_batch_id(batch_id) is None:
            return incoming_df.selectExpr("*", "true AS stands", "false AS displaces")
        incoming_df = materialize(incoming_df).withColumn("new", lit(True))
        existing_df = self._table.read(
            before=batch_id,
            matching=incoming_df.select(*DEDUP_KEY),
            columns=["stream_seq"],
        )
        candidates_df = incoming_df.unionByName(
            existing_df.withColumn("new", lit(False)), allowMissingColumns=True
        )
        flagged_df = candidates_df.selectExpr(
            "*",
            f"stream_seq = min(stream_seq) OVER (PARTITION BY {', '.join(DEDUP_KEY)}) AS stands",
        )
        return first_per_group(
            flagged_df, _EFFECT_KEY, ["stream_seq", "new"], displaces="any(NOT new)"
        ).where("new = stands")
