"""Mirror each captured table into its own typed table, with schema evolution."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial, reduce
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import coalesce, col, expr, lit, struct, to_json

from wakeline.columns import POSITION_COLUMNS, POSITION_TYPE, TABLE_KEY
from wakeline.functions.framing import Layout
from wakeline.operators.changes import CAPTURE_DEDUP_KEY, get_captured_changes
from wakeline.operators.images import image_columns
from wakeline.operators.ledger import Ledger
from wakeline.operators.messages import NEW, OLD, declared_relation
from wakeline.operators.mirror_schema import (
    HAS_FULL_IDENTITY,
    MIRROR_KEY,
    RELATION_KEY,
    MirrorSchema,
    update_catalog,
    get_current_relations,
    readable_values,
    row_identity,
    typed_columns,
    visible_members,
)
from wakeline.operators.rekeying import KEY_DEFINITION
from wakeline.plans.grouping import aggregate
from wakeline.plans.lookup import LookupTable
from wakeline.plans.parallel import run_concurrently
from wakeline.plans.scratch import broadcast_if_small, materialize
from wakeline.sinks.batches import KeyedTable, DeduplicationStore, StateTable
from wakeline.sources.tables import create_empty_df
from wakeline.streaming.capture import CaptureStream
from wakeline.streaming.mirror_rows import MirrorRows

_DEFINITION_KEY = ["source_id", "defined_seq", "defined_idx"]
"""Join key from a change to its Relation message. Changes carry this key instead of the full definition."""
_DEFINITION_POSITION_EXPRS = (
    "relation.seq AS defined_seq",
    "relation.msg_idx AS defined_idx",
)

_COLUMNS_TYPE = "ARRAY<STRUCT<name STRING, type STRING>>"
_NAMED_RELATION_SCHEMA = (
    "source_id STRING, rel_id BIGINT, schema_name STRING, table_name STRING"
)
_CATALOG_SCHEMA = (
    f"{_NAMED_RELATION_SCHEMA}, columns {_COLUMNS_TYPE}, last_used {POSITION_TYPE}"
)
_LIVE_SCHEMA = (
    f"{_NAMED_RELATION_SCHEMA}, visible_after ARRAY<STRUCT<name STRING, absent_until {POSITION_TYPE}>>, "
    f"merged_columns {_COLUMNS_TYPE}"
)
_LISTING_SCHEMA = "schema_name STRING, table_name STRING, source_id STRING, row_key STRING, column_types STRING, row_json STRING"


class MirrorStream(CaptureStream):
    """Maintains a typed table per captured table under `output/tables`, holding the current rows of all sources.

    Changes are first applied to the untyped `MirrorRows`. Each batch then propagates its changed rows to the
    mirrors, along with all rows of relations whose definition or name changed. A mirror is fully rewritten only
    when its own schema changes.
    """

    def __init__(
        self, spark: SparkSession, output: str, layout: Layout | None = None
    ) -> None:
        super().__init__(spark, output, layout=layout)
        self._seen = DeduplicationStore(spark, f"{output}/seen", CAPTURE_DEDUP_KEY)
        self._catalog = StateTable(spark, f"{output}/catalog", _CATALOG_SCHEMA)
        self._live = StateTable(spark, f"{output}/live_relations", _LIVE_SCHEMA)
        self._rows = MirrorRows(spark, output)

    def table(self, schema_name: str, table_name: str) -> DataFrame:
        """Return one mirror table. Columns prefixed with an underscore hold each row's lineage metadata."""
        table_filter = (col("schema_name") == schema_name) & (
            col("table_name") == table_name
        )
        entry = self._live.latest().where(table_filter).first()
        if entry is None:
            raise KeyError(f"no source has a table {schema_name}.{table_name}")
        return self._contents(entry)

    def result(self) -> DataFrame:
        """Return the union of all mirrors, with each row serialized as JSON alongside its table's column types."""
        listings = [
            self._listing(entry)
            for entry in _each(self._live.latest().select(*TABLE_KEY, "merged_columns"))
        ]
        return reduce(
            DataFrame.union, listings, create_empty_df(self.spark, _LISTING_SCHEMA)
        )

    def kept_columns(self) -> Sequence[str | Column]:
        identity_columns = row_identity(NEW).alias("identity"), row_identity(OLD).alias(
            "old_identity"
        )
        relation_exprs = (
            f"{HAS_FULL_IDENTITY} AS has_full_identity",
            *_DEFINITION_POSITION_EXPRS,
        )
        return (*image_columns(), *identity_columns, *map(expr, relation_exprs))

    def refine(self, decoded: DataFrame) -> DataFrame:
        readable = decoded.withColumns(
            {f"{image}values": readable_values(image) for image in (NEW, OLD)}
        )
        # A Relation message takes its schema and table name from its own definition, not the one it replaces.
        return readable.withColumns(
            {name: coalesce(f"definition.{name}", name) for name in TABLE_KEY}
        )

    def deliver(self, ledger: Ledger, batch_id: int) -> None:
        identity_columns = "identity", "old_identity", "has_full_identity"
        captured_changes = get_captured_changes(
            ledger,
            "rel_id",
            "members",
            "old_members",
            "defined_seq",
            "defined_idx",
            *identity_columns,
        )
        changes, definitions = run_concurrently(
            self.spark,
            lambda: self._seen.unseen(materialize(captured_changes), batch_id),
            lambda: LookupTable(self._shapes(ledger, batch_id)),
        )
        definition_usage = materialize(
            _summarize_definition_usage(changes).join(definitions.rows, _DEFINITION_KEY)
        )
        relation_messages = ledger.rows.where(
            "sound AND definition IS NOT NULL"
        ).withColumns({"defined_seq": col("seq"), "defined_idx": col("msg_idx")})
        _, routes, _ = run_concurrently(
            self.spark,
            lambda: self._rows.apply(
                definitions.join_to(changes, _DEFINITION_KEY, salt_by=POSITION_COLUMNS),
                definition_usage,
                batch_id,
            ),
            lambda: self._update_catalog(
                definition_usage,
                relation_messages.join(definitions.rows, _DEFINITION_KEY),
                ledger,
                batch_id,
            ),
            lambda: self._seen.add(changes, batch_id),
        )
        self._update_mirrors(routes, batch_id)

    def _shapes(self, ledger: Ledger, batch_id: int) -> DataFrame:
        """Compute `columns` and `keying` once per definition available to the batch, rather than once per row."""
        message_columns = "source_id", *POSITION_COLUMNS, "definition"
        messages = ledger.rows.select(*message_columns).union(
            self.in_force.latest(batch_id).select(*message_columns)
        )
        relations = (
            messages.where("definition IS NOT NULL")
            .distinct()
            .withColumn("relation", declared_relation())
        )
        return relations.select(
            "source_id",
            *map(expr, (*_DEFINITION_POSITION_EXPRS, KEY_DEFINITION)),
            typed_columns().alias("columns"),
        )

    def _update_catalog(
        self,
        definition_usage: DataFrame,
        relation_messages: DataFrame,
        ledger: Ledger,
        batch_id: int,
    ) -> DataFrame:
        """Record the active definitions and return routes from each relation to its current and any former mirror."""
        catalog = update_catalog(
            self._catalog.latest(batch_id),
            definition_usage,
            relation_messages,
            ledger,
            self.runs.latest(batch_id),
        )
        self._catalog.write(catalog, batch_id)
        self._live.write(
            get_current_relations(self._catalog.latest(batch_id + 1)), batch_id
        )

        before = self._live.latest(batch_id)
        after = self._live.latest(batch_id + 1)
        previous_relations = before.withColumn("unaltered", lit(True))
        previous_schemas = (
            before.select(*TABLE_KEY, "merged_columns")
            .distinct()
            .withColumn("same_columns", lit(True))
        )
        current_routes = after.join(previous_relations, before.columns, "left").join(
            previous_schemas, [*TABLE_KEY, "merged_columns"], "left"
        )
        stale_routes = before.select(*RELATION_KEY, *TABLE_KEY).join(
            after, [*RELATION_KEY, *TABLE_KEY], "left_anti"
        )
        routes = current_routes.unionByName(stale_routes, allowMissingColumns=True)
        return broadcast_if_small(
            routes.selectExpr(
                "*", "md5(to_json(struct(schema_name, table_name))) AS mirror_id"
            )
        )

    def _update_mirrors(self, routes: DataFrame, batch_id: int) -> None:
        changed_rows = self._rows.changed_in(batch_id)
        altered_relation_rows = self._rows.of_relations(
            routes.where("unaltered IS NULL"), before=batch_id
        )
        rows = changed_rows.unionByName(
            altered_relation_rows.join(
                changed_rows, [*RELATION_KEY, "key"], "left_anti"
            )
        ).join(routes, list(RELATION_KEY))
        is_deleted = expr("members IS NULL OR merged_columns IS NULL")
        updates = rows.withColumns({"gone": is_deleted, "members": visible_members()})
        update_columns = (
            *RELATION_KEY,
            "key",
            "lsn",
            "copies",
            "members",
            "gone",
            "mirror_id",
        )
        updates = materialize(updates.select(*update_columns), "mirror_id")

        def update_mirror(entry: Row) -> None:
            typed_rows = MirrorSchema(entry.merged_columns).convert(
                updates.where(col("mirror_id") == entry.mirror_id)
            )
            if entry.same_columns:
                self._mirror(entry).upsert(typed_rows, batch_id, remove_if="_gone")
            else:
                self._mirror(entry).replace(typed_rows.where("NOT _gone"), batch_id)

        current_routes = routes.where("merged_columns IS NOT NULL")
        tables = current_routes.select(
            *TABLE_KEY, "mirror_id", "merged_columns", "same_columns"
        )
        affected_mirrors = (
            updates.select("mirror_id").distinct().withColumn("touched", lit(True))
        )
        tables_to_update = tables.join(affected_mirrors, "mirror_id", "left").where(
            "touched OR same_columns IS NULL"
        )
        run_concurrently(
            self.spark,
            *(partial(update_mirror, entry) for entry in _each(tables_to_update)),
        )

    def _mirror(self, entry: Row) -> KeyedTable:
        schema_dir, table_dir = (quote(entry[name], safe="") for name in TABLE_KEY)
        path = f"{self.output}/tables/schema-{schema_dir}/table-{table_dir}"
        return KeyedTable(
            self.spark, path, MirrorSchema(entry.merged_columns).schema, MIRROR_KEY
        )

    def _contents(self, entry: Row) -> DataFrame:
        """Read a mirror, exploding duplicate rows to match the source. Extra copies get key suffixes `#2`, `#3`, etc."""
        explode_keys_sql = "explode(transform(sequence(1L, _copies), copy -> if(copy = 1, _key, _key || '#' || copy)))"
        return (
            self._mirror(entry)
            .read()
            .withColumn("_key", expr(explode_keys_sql))
            .drop("_copies")
        )

    def _listing(self, entry: Row) -> DataFrame:
        schema = MirrorSchema(entry.merged_columns)
        timestamp_options = {
            "timeZone": "UTC",
            "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSX",
        }
        options = {
            **timestamp_options,
            "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
            "ignoreNullFields": "false",
        }
        table_key_columns = [lit(entry[name]) for name in TABLE_KEY]
        row_json = to_json(struct(*schema.names), options)
        return self._contents(entry).select(
            *table_key_columns, "_source_id", "_key", lit(schema.description), row_json
        )


def _summarize_definition_usage(changes: DataFrame) -> DataFrame:
    """Return, per definition, the position of its last change and whether all its changes were keyed by `id`."""
    all_keyed_by_id = "every(identity <=> row_key AND old_identity <=> old_key)"
    usage = aggregate(
        changes,
        [*_DEFINITION_KEY, "rel_id", *TABLE_KEY],
        last="max(struct(seq, msg_idx))",
        only_ids=all_keyed_by_id,
    )
    return usage.selectExpr("* EXCEPT (last)", "last.*")


def _each(tables: DataFrame) -> Iterator[Row]:
    """Iterate over one catalog entry per table. Each table has its own schema, so it needs its own query plan."""
    return tables.distinct().toLocalIterator()
