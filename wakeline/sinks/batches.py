"""Parquet tables written incrementally, one numbered batch at a time.

Batch N reads the output of earlier batches and writes only to its own folder. Retrying a failed
batch is therefore idempotent, and readers never see a partially written batch.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterable, Iterator, Sequence
from typing import ClassVar, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, expr, lit, xxhash64
from pyspark.sql.types import StructType

from wakeline.plans.grouping import last_per_group
from wakeline.plans.lookup import LookupTable
from wakeline.plans.pruning import build_range_predicate
from wakeline.plans.scratch import UNENCODED_OPTIONS, broadcast_if_small, fits_broadcast
from wakeline.sinks.tables import UNPARTITIONED, PartitionLayout, claim_table_path
from wakeline.sources import files
from wakeline.sources.tables import create_empty_df

MAX_PARTS = 16
RETAINED_VERSIONS = 16

_SUCCESS_MARKER_OPTIONS = {
    "partitionOverwriteMode": "static",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
}


class BatchLog:
    """An append-only table with one folder per batch."""

    _write_options: ClassVar[dict[str, str]] = _SUCCESS_MARKER_OPTIONS

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        layout: PartitionLayout = UNPARTITIONED,
    ) -> None:
        self._spark = spark
        self._path = path
        self._folders = layout
        self._schema = StructType.fromDDL(f"{schema}, batch_id BIGINT")
        self.columns = [f"`{name}`" for name in self._schema.names[:-1]]

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Write a batch, overwriting any previous attempt."""
        claim_table_path(self._spark, self._path)
        writer = self._folders.writer(df.selectExpr(*self.columns))
        writer.mode("overwrite").options(**self._write_options).parquet(
            self.folder(batch_id)
        )

    def batch_ids(self, before: float = math.inf) -> list[int]:
        """Return the committed batch IDs in ascending order."""
        names = files.list_completed_folders(self._spark, self._path)
        return sorted(
            batch_id
            for name in names
            if (batch_id := int(name.partition("=")[2])) < before
        )

    def has_batch(self, batch_id: int) -> bool:
        """Return whether the batch is committed, i.e. has a `_SUCCESS` marker."""
        return files.exists(self._spark, f"{self.folder(batch_id)}/_SUCCESS")

    def last_batch_id(self, before: float = math.inf) -> int | None:
        """Return the latest committed batch ID, checking `before - 1` first to avoid a directory listing."""
        if before < math.inf and self.has_batch(int(before) - 1):
            return int(before) - 1
        started_ids = sorted(
            files.list_numeric_suffixes(self._spark, self._path, "batch_id="),
            reverse=True,
        )
        return next(
            (
                batch_id
                for batch_id in started_ids
                if batch_id < before and self.has_batch(batch_id)
            ),
            None,
        )

    def next_batch_id(self) -> int:
        """Return the ID after the latest committed batch, or 0 if there is none."""
        last_id = self.last_batch_id()
        return 0 if last_id is None else last_id + 1

    def read(self, since: float = -math.inf, before: float = math.inf) -> DataFrame:
        """Read the batches in the range [`since`, `before`), including the `batch_id` column."""
        return self.read_batches(
            [batch_id for batch_id in self.batch_ids(before) if batch_id >= since]
        )

    def read_batches(self, batch_ids: Sequence[int]) -> DataFrame:
        """Read the given batches, including the `batch_id` column."""
        if not batch_ids:
            return create_empty_df(self._spark, self._schema)
        reader = self._spark.read.schema(self._schema).option("basePath", self._path)
        return reader.parquet(*map(self.folder, batch_ids)).selectExpr(
            *self.columns, "batch_id"
        )

    def folder(self, batch_id: int) -> str:
        """Return the path of a batch's folder."""
        return f"{self._path}/batch_id={batch_id}"


class PathRetentionTracker:
    """Tracks one writer's paths and deletes those that none of its last `RETAINED_VERSIONS` batches references.

    The retention window gives readers time to finish and preserves the state needed to retry a batch.
    """

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._recent: list[int] = []
        self._last_needed: dict[str, int] = {}

    def add(self, batch_id: int, paths: Iterable[str]) -> None:
        """Register the `paths` that a batch has just written."""
        self._last_needed |= dict.fromkeys(paths, batch_id)

    def sweep(self, batch_id: int, referenced_paths: Iterable[str] = ()) -> None:
        """Finish a batch: extend retention of `referenced_paths` and delete expired paths. Ignores untracked paths."""
        self._recent = sorted({*self._recent, batch_id})[-RETAINED_VERSIONS:]
        for path in self._last_needed.keys() & referenced_paths:
            self._last_needed[path] = max(self._last_needed[path], batch_id)
        for path in [
            path
            for path, last_id in self._last_needed.items()
            if last_id < self._recent[0]
        ]:
            files.remove(self._spark, path)
            del self._last_needed[path]


class StateTable(BatchLog):
    """A versioned table in which each batch writes a full snapshot.

    An instance deletes a version it wrote once it has written `RETAINED_VERSIONS` newer ones.
    """

    _write_options = _SUCCESS_MARKER_OPTIONS | UNENCODED_OPTIONS

    def __init__(self, spark: SparkSession, path: str, schema: str) -> None:
        super().__init__(spark, path, schema)
        self._own = PathRetentionTracker(spark)

    def write(self, df: DataFrame, batch_id: int) -> None:
        super().write(df, batch_id)
        self._own.add(batch_id, [self.folder(batch_id)])
        self._own.sweep(batch_id)

    def latest(self, before: float = math.inf) -> DataFrame:
        """Return the latest version before the given batch, or an empty DataFrame if there is none."""
        last_id = self.last_batch_id(before)
        return self.read_batches([] if last_id is None else [last_id]).drop("batch_id")

    def lookup(self, before: float = math.inf) -> DataFrame:
        """Return the `latest` version for a lookup join, with a broadcast hint only if it is small enough."""
        return (
            broadcast(self.latest(before))
            if self.is_small(before)
            else self.latest(before)
        )

    def is_small(self, before: float = math.inf) -> bool:
        """Return whether the `latest` version exists and is within the broadcast threshold."""
        last_id = self.last_batch_id(before)
        return last_id is not None and fits_broadcast(self._spark, self.folder(last_id))


class _Part(NamedTuple):
    """One batch's delta or, if `is_merged`, the compacted deltas of several batches up to `batch_id`."""

    batch_id: int
    is_merged: bool


class KeyedTable:
    """A merge-on-read table with upserts and deletes. Batches write only changed keys; reads take each key's latest row.

    Each batch also writes a manifest of the table's current parts. At `max_parts`, the newest parts are compacted.
    An older part is included only once their combined size reaches its own, so a large table is rarely rewritten.

    `sorted_by` names the source and position columns of the key. Parts are sorted by them, so a read whose
    `matching` contains both can skip data outside their ranges. This suits keys that increase over time. For
    lookups by any other kind of key, use a `BucketedTable`.

    With `keep_history`, the table supports time travel to any batch, and `deltas` is a complete changelog. Otherwise,
    an instance deletes files it wrote once its last `RETAINED_VERSIONS` batches no longer reference them, so storage
    scales with table size rather than age.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        sorted_by: tuple[str, str] | None = None,
        max_parts: int = MAX_PARTS,
        keep_history: bool = True,
    ) -> None:
        self._spark = spark
        self._path = path
        self.schema = schema
        self.key = list(key)
        self._sorted_by = sorted_by
        self._max_parts = max_parts
        self.keeps_history = keep_history
        self._own = PathRetentionTracker(spark)
        self.deltas = BatchLog(spark, f"{path}/deltas", f"{schema}, _removed BOOLEAN")
        self._merged = BatchLog(spark, f"{path}/merged", f"{schema}, _removed BOOLEAN")
        self._columns = self.deltas.columns[:-1]

    def last_batch_id(self, before: float = math.inf) -> int | None:
        """Return the ID of the latest batch that modified the table, if any."""
        return self.deltas.last_batch_id(before)

    def replace(self, df: DataFrame, batch_id: int) -> None:
        """Replace the table's contents with `df` as of the given batch."""
        self._write([], df.withColumn("_removed", lit(False)), batch_id)

    def upsert(self, df: DataFrame, batch_id: int, remove_if: str = "false") -> None:
        """Upsert `df`, deleting keys whose row matches the SQL predicate `remove_if`. Keys in `df` must be unique."""
        parts = self._parts(batch_id)
        base_parts = (
            self._compacted(parts, batch_id) if len(parts) >= self._max_parts else parts
        )
        self._write(base_parts, df.withColumn("_removed", expr(remove_if)), batch_id)

    def read(
        self,
        before: float = math.inf,
        matching: DataFrame | None = None,
        columns: Sequence[str] | None = None,
    ) -> DataFrame:
        """Read the table as it was before the given batch.

        `matching` filters by key column values and `columns` selects non-key columns. Both apply before the merge.
        """
        projection = self._columns if columns is None else [*self.key, *columns]
        return (
            self._last_words(self._parts(before), projection, matching)
            .where("NOT _removed")
            .selectExpr(*projection)
        )

    def _write(self, base_parts: list[_Part], df: DataFrame, batch_id: int) -> None:
        claim_table_path(self._spark, f"{self._path}/parts")
        files.write_text(
            self._spark,
            self._note(batch_id),
            json.dumps([*base_parts, _Part(batch_id, is_merged=False)]),
        )
        self.deltas.write(
            df.sortWithinPartitions(*self._sorted_by) if self._sorted_by else df,
            batch_id,
        )
        self._remove_when_superseded(
            batch_id, self.deltas.folder(batch_id), self._note(batch_id)
        )
        self._own.sweep(batch_id, self._paths(base_parts))

    def _remove_when_superseded(self, batch_id: int, *paths: str) -> None:
        if not self.keeps_history:
            self._own.add(batch_id, paths)

    def _paths(self, parts: Iterable[_Part]) -> Iterator[str]:
        """Yield the data and manifest paths that must be retained while `parts` are in use."""
        for part in parts:
            yield self._folder(part)
            if not part.is_merged:
                yield self._note(part.batch_id)

    def _note(self, batch_id: int) -> str:
        return f"{self._path}/parts/{batch_id}.json"

    def _parts(self, before: float) -> list[_Part]:
        last_id = self.last_batch_id(before)
        manifest = (
            []
            if last_id is None
            else json.loads(files.read_text(self._spark, self._note(last_id)))
        )
        return [_Part(*part) for part in manifest]

    def _folder(self, part: _Part) -> str:
        return (self._merged if part.is_merged else self.deltas).folder(part.batch_id)

    def _compacted(self, parts: list[_Part], batch_id: int) -> list[_Part]:
        sizes = [
            files.get_stored_bytes(self._spark, self._folder(part)) for part in parts
        ]
        start = len(parts) - 2
        while start > 0 and sizes[start - 1] <= sum(sizes[start:]):
            start -= 1
        merged_df = self._last_words(parts[start:], self._columns)
        if start == 0:
            merged_df = merged_df.where("NOT _removed")
        if self._sorted_by:
            merged_df = merged_df.repartitionByRange(
                *self._sorted_by, xxhash64(*self.key)
            )
            merged_df = merged_df.sortWithinPartitions(*self._sorted_by)
        self._merged.write(merged_df, parts[-1].batch_id)
        self._remove_when_superseded(batch_id, self._merged.folder(parts[-1].batch_id))
        return [*parts[:start], _Part(parts[-1].batch_id, is_merged=True)]

    def _last_words(
        self,
        parts: list[_Part],
        columns: Sequence[str],
        matching: DataFrame | None = None,
    ) -> DataFrame:
        versions = self._versions(parts, columns, matching)
        return (
            last_per_group(versions, self.key, ["batch_id"])
            if len(parts) > 1
            else versions
        )

    def _versions(
        self, parts: list[_Part], columns: Sequence[str], matching: DataFrame | None
    ) -> DataFrame:
        if matching is None or not parts:
            return self._scan(parts).selectExpr(*columns, "batch_id", "_removed")
        lookup_keys = LookupTable(matching.distinct())
        versions = self._scan_for(lookup_keys, parts).selectExpr(
            *columns, "batch_id", "_removed"
        )
        return lookup_keys.join_to(
            versions, matching.columns, "left_semi", salt_by=self.key
        )

    def _scan(self, parts: Sequence[_Part]) -> DataFrame:
        merged_df = self._merged.read_batches(
            [part.batch_id for part in parts if part.is_merged]
        )
        return merged_df.unionByName(
            self.deltas.read_batches(
                [part.batch_id for part in parts if not part.is_merged]
            )
        )

    def _scan_for(self, lookup_keys: LookupTable, parts: list[_Part]) -> DataFrame:
        """Scan `parts` with range pruning where useful, returning a superset of the rows matching `lookup_keys`."""
        # Computing the ranges triggers a Spark job, which is not worth it for a small table.
        is_large = not all(
            fits_broadcast(self._spark, self._folder(part)) for part in parts
        )
        if (
            is_large
            and self._sorted_by
            and set(self._sorted_by) <= set(lookup_keys.rows.columns)
        ):
            return self._scan(parts).where(
                build_range_predicate(lookup_keys.rows, *self._sorted_by)
            )
        return self._scan(parts)


class DeduplicationStore:
    """Stores SHA-256 digests of the `identity` columns of all previously processed rows to detect late duplicates.

    Duplicates share the same source and log `position`. The store is sorted by these, so a batch reads only
    the position range it covers for each source, regardless of how much history is stored.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        identity: Sequence[str],
        position: str = "lsn",
    ) -> None:
        self._digest = (
            f"unhex(sha2(to_json(struct({', '.join(identity)})), 256)) AS digest"
        )
        self._entry = ("source_id", f"{position} AS position", self._digest)
        schema = "source_id STRING, position BIGINT, digest BINARY"
        key = ["source_id", "position", "digest"]
        self._table = KeyedTable(
            spark,
            path,
            schema,
            key,
            sorted_by=("source_id", "position"),
            keep_history=False,
        )

    def unseen(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Return the rows of `df` that no earlier batch has added. `df` should already be materialized."""
        if self._table.last_batch_id(batch_id) is None:
            return df
        seen_df = self._table.read(
            before=batch_id, matching=df.selectExpr(*self._entry)
        )
        seen_digests = broadcast_if_small(seen_df.select("digest"))
        return (
            df.selectExpr("*", self._digest)
            .join(seen_digests, "digest", "left_anti")
            .drop("digest")
        )

    def add(self, df: DataFrame, batch_id: int) -> None:
        """Record the rows of `df` as seen. They must be distinct and not already in the store."""
        self._table.upsert(df.selectExpr(*self._entry), batch_id)
