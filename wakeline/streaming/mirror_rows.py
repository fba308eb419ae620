"""Untyped store of the current rows of all captured relations, used to populate the typed mirrors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from wakeline.operators.changes import effects
from wakeline.operators.images import last_images
from wakeline.operators.mirror_schema import RELATION_KEY, count_duplicate_rows
from wakeline.operators.rekeying import (
    KEY_DEFINITIONS_SCHEMA,
    ROW_COLUMNS,
    assign_key_epochs,
    update_key_definitions,
    rekey_rows,
)
from wakeline.plans.grouping import last_per_group
from wakeline.plans.parallel import run_concurrently
from wakeline.plans.scratch import broadcast_if_small, materialize
from wakeline.sinks.batches import StateTable
from wakeline.sinks.buckets import BucketedTable, SecondaryIndex

_ROW_KEY = [*RELATION_KEY, "key"]
_SCHEMA = (
    "source_id STRING, rel_id BIGINT, key STRING, seq BIGINT, msg_idx INT, lsn BIGINT, copies BIGINT, "
    "members MAP<STRING, STRING>"
)


class MirrorRows:
    """Rows keyed by relation id, which is stable across renames and type changes, and by their table's current key."""

    def __init__(self, spark: SparkSession, output: str) -> None:
        self._spark = spark
        self._table = BucketedTable(spark, f"{output}/rows", _SCHEMA, _ROW_KEY)
        self._by_relation = SecondaryIndex(
            spark, self._table, f"{output}/rows/by_relation", RELATION_KEY
        )
        self._keyings = StateTable(spark, f"{output}/keyings", KEY_DEFINITIONS_SCHEMA)

    def apply(
        self, changes: DataFrame, definition_usage: DataFrame, batch_id: int
    ) -> None:
        """Apply the materialized `changes` of a batch.

        `definition_usage` summarizes their key definitions in the form `update_key_definitions` expects.
        A relation is read in full only if its key definition changes.
        """
        self._keyings.write(
            update_key_definitions(self._keyings.latest(batch_id), definition_usage),
            batch_id,
        )
        rekeyed_relations = (
            self._keyings.lookup(batch_id + 1).where("has_turned").select(*RELATION_KEY)
        )
        if rekeyed_relations.isEmpty():
            updates = self._under_one_keying(changes, batch_id)
        else:
            stable_key_updates, rekeyed_updates = run_concurrently(
                self._spark,
                lambda: self._under_one_keying(
                    changes.join(rekeyed_relations, list(RELATION_KEY), "left_anti"),
                    batch_id,
                ),
                lambda: self._epoch_by_epoch(
                    changes.join(rekeyed_relations, list(RELATION_KEY), "left_semi"),
                    rekeyed_relations,
                    batch_id,
                ),
            )
            updates = stable_key_updates.union(rekeyed_updates)
        self._table.upsert(updates, batch_id, remove_if="members IS NULL")

    def changed_in(self, batch_id: int) -> DataFrame:
        """Return the rows upserted or deleted by a batch. Deleted rows have null `members`."""
        return self._table.deltas.read_batches([batch_id]).select(*ROW_COLUMNS)

    def of_relations(self, relations: DataFrame, before: int) -> DataFrame:
        """Return all rows of `relations` as they were before the given batch."""
        return self._by_relation.rows_with(relations, before).select(*ROW_COLUMNS)

    def _under_one_keying(self, changes: DataFrame, batch_id: int) -> DataFrame:
        return _apply_changes(
            changes,
            materialize(
                self._table.read(before=batch_id, matching=_get_affected_keys(changes))
            ),
        )

    def _epoch_by_epoch(
        self, changes: DataFrame, relations: DataFrame, batch_id: int
    ) -> DataFrame:
        """Rekey rows and apply changes one key epoch at a time, processing all relations together in each epoch."""
        changes_with_epoch, rows = run_concurrently(
            self._spark,
            lambda: materialize(
                assign_key_epochs(changes, self._keyings.lookup(batch_id))
            ),
            lambda: materialize(
                self.of_relations(relations, batch_id).withColumn("is_new", lit(False))
            ),
        )

        def merge_updates(updates: DataFrame) -> DataFrame:
            combined = rows.selectExpr("*", "0 AS age").union(
                updates.selectExpr(*ROW_COLUMNS, "true", "1")
            )
            return materialize(
                last_per_group(combined, _ROW_KEY, ["age"]).select(*rows.columns)
            )

        min_epoch, max_epoch = changes_with_epoch.selectExpr(
            "min(epoch)", "max(epoch)"
        ).first()
        for epoch in range(min_epoch, max_epoch + 1):
            epoch_changes = changes_with_epoch.where(f"epoch = {epoch}")
            if epoch:
                key_transitions = broadcast_if_small(
                    epoch_changes.where("previous IS NOT NULL").drop(
                        "members", "old_members"
                    )
                )
                rows = merge_updates(
                    rekey_rows(rows.where("members IS NOT NULL"), key_transitions)
                )
            affected_rows = rows.where("members IS NOT NULL").join(
                _get_affected_keys(epoch_changes).distinct(), _ROW_KEY, "left_semi"
            )
            rows = merge_updates(
                _apply_changes(
                    epoch_changes, materialize(affected_rows.select(*ROW_COLUMNS))
                )
            )
        return rows.where("is_new").select(*ROW_COLUMNS)


def _with_key_columns(changes: DataFrame) -> DataFrame:
    return changes.withColumns(
        {"row_key": col("identity"), "old_key": col("old_identity")}
    )


def _get_affected_keys(changes: DataFrame) -> DataFrame:
    return effects(_with_key_columns(changes)).select(*_ROW_KEY)


def _apply_changes(changes: DataFrame, existing_rows: DataFrame) -> DataFrame:
    """Apply changes on top of the `existing_rows` they affect, treating those rows as inserts.

    The relation id replaces the table name so that a row keeps its history when the table is renamed.
    """
    baseline_inserts = existing_rows.withColumnRenamed("key", "row_key").withColumn(
        "op", lit("insert")
    )
    changes_by_relation = (
        _with_key_columns(changes)
        .unionByName(baseline_inserts, allowMissingColumns=True)
        .withColumns({"schema_name": lit(""), "table_name": col("rel_id")})
    )
    images, duplicate_counts = run_concurrently(
        changes.sparkSession,
        lambda: last_images(changes_by_relation).withColumnRenamed(
            "table_name", "rel_id"
        ),
        lambda: broadcast_if_small(
            count_duplicate_rows(changes, existing_rows).where("copies > 0")
        ),
    )
    images_with_counts = images.join(duplicate_counts, _ROW_KEY, "left").fillna(
        1, ["copies"]
    )
    return images_with_counts.withColumn("members", coalesce("members", "twin")).select(
        *ROW_COLUMNS
    )
