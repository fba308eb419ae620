"""Keyed tables whose lookup cost scales with the result size, regardless of history length or key distribution.

A *bucket* is a range of key hashes. Batches are written to the root bucket, which covers the full hash range. A bucket
with too many parts merges its newest ones, and a bucket over the size limit splits its rows into child buckets. Buckets
are compacted independently, so no batch has to rewrite the table. See Wu, Xu, Shao and Jiang, "LSM-trie" (2015).

A lookup prunes its scan in three steps: to the buckets that its keys hash to, to the parts of those buckets whose
Bloom filters match a key, and, for a small number of keys, to the Parquet pages that contain them.
"""

from __future__ import annotations

import json
import math
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import broadcast, expr
from pyspark.sql.types import StructType

from wakeline.plans import bloom
from wakeline.plans.grouping import aggregate, last_per_group
from wakeline.plans.lookup import LookupTable
from wakeline.plans.pruning import MAX_PUSHED_VALUES, build_in_predicate
from wakeline.plans.scratch import materialize
from wakeline.sinks.batches import MAX_PARTS, BatchLog, KeyedTable
from wakeline.sinks.tables import PartitionLayout, claim_table_path
from wakeline.sources import files
from wakeline.sources.tables import create_empty_df

BUCKET_BYTES_CONF = "spark.wakeline.bucketBytes"
DEFAULT_BUCKET_BYTES = 128 * 1024 * 1024

_FAN_OUT_BITS = 4
_PAGE_ROWS = 512
_MAX_WRITE_AMPLIFICATION = 64
"""Approximate limit on the bytes a batch compacts, as a multiple of the bytes ingested since the last compaction."""

_ROOT_BUCKET = 1


class _Part(NamedTuple):
    """The delta of one batch or, if `is_merged`, the output for one bucket of the compaction after that batch."""

    batch_id: int
    n_bytes: int
    oldest_batch_id: int
    is_merged: bool = False
    bucket: int = _ROOT_BUCKET
    filter_depth: int = 0


class _MergeTask(NamedTuple):
    """The `parts` of one bucket to merge, and the `depth` of the target buckets."""

    parts: list[_Part]
    depth: int


class _BucketFiles(BatchLog):
    """Parquet files partitioned by batch and `_bucket`, sorted within each partition and written with small pages."""

    _write_options = BatchLog._write_options | {
        "parquet.page.row.count.limit": str(_PAGE_ROWS)
    }

    def __init__(
        self, spark: SparkSession, path: str, schema: str, order: Sequence[str]
    ) -> None:
        super().__init__(
            spark,
            path,
            f"{schema}, _bucket BIGINT",
            PartitionLayout({"_bucket": "_bucket"}, order, True),
        )

    def read_parts(self, parts: Sequence[_Part]) -> DataFrame:
        """Read only the given parts."""
        if not parts:
            return create_empty_df(self._spark, self._schema)
        reader = self._spark.read.schema(self._schema).option("basePath", self._path)
        return reader.parquet(*map(self.part_folder, parts))

    def part_folder(self, part: _Part) -> str:
        """Return the partition directory of a part."""
        return f"{self.folder(part.batch_id)}/_bucket={part.bucket}"


class BucketedTable(KeyedTable):
    """A `KeyedTable` bucketed by a hash of the key columns in `by`, which defaults to the full key.

    A read is pruned if `matching` includes all of those columns. Batches are not compacted for size until they total
    a sixteenth of a bucket, so a small table is simply scanned and has no maintenance overhead.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        by: Sequence[str] | None = None,
        max_parts: int = MAX_PARTS,
        keep_history: bool = True,
    ) -> None:
        super().__init__(
            spark, path, schema, key, max_parts=max_parts, keep_history=keep_history
        )
        self._by = list(by or key)
        bucket_schema = f"{schema}, _removed BOOLEAN, _written_in BIGINT, _merged_in BIGINT, _spot BIGINT"
        self._buckets = _BucketFiles(
            spark, f"{path}/buckets", bucket_schema, ["_spot", *key]
        )
        self._filters = _BucketFiles(
            spark, f"{path}/filters", "word BIGINT, bits BIGINT", ["word"]
        )

    def upsert(self, df: DataFrame, batch_id: int, remove_if: str = "false") -> None:
        self._write(
            self._parts(batch_id), df.withColumn("_removed", expr(remove_if)), batch_id
        )

    def _write(self, existing_parts: list[_Part], df: DataFrame, batch_id: int) -> None:
        """Write a batch, then compact if needed. The batch stays committed even if the compaction fails."""
        last_batch_id = self.last_batch_id(batch_id)
        delta_parts = [part for part in existing_parts if not part.is_merged]
        compaction_id = self._layout(last_batch_id)[0] if existing_parts else None
        claim_table_path(self._spark, f"{self._path}/parts")
        files.write_text(
            self._spark, self._note(batch_id), json.dumps([compaction_id, delta_parts])
        )
        self.deltas.write(df, batch_id)
        self._remove_when_superseded(
            batch_id, self.deltas.folder(batch_id), self._note(batch_id)
        )

        delta_parts.append(self._loose_part(batch_id))
        if len(delta_parts) >= self._max_parts or _total_bytes(
            delta_parts
        ) > get_scan_threshold_bytes(self._spark):
            self._compact([*existing_parts, delta_parts[-1]], batch_id)
        manifest_dirs = (
            [] if compaction_id is None else [self.deltas.folder(compaction_id)]
        )
        self._own.sweep(batch_id, [*manifest_dirs, *self._paths(existing_parts)])

    def _paths(self, parts: Iterable[_Part]) -> Iterator[str]:
        for part in parts:
            if part.is_merged:
                for store in (self._buckets, self._filters):
                    yield from (store.part_folder(part), store.folder(part.batch_id))
            else:
                yield from (
                    self.deltas.folder(part.batch_id),
                    self._note(part.batch_id),
                )

    def _parts(self, before: float) -> list[_Part]:
        last_batch_id = self.last_batch_id(before)
        compaction_id, delta_parts = (
            (None, []) if last_batch_id is None else self._layout(last_batch_id)
        )
        manifest = (
            []
            if compaction_id is None
            else json.loads(
                files.read_text(self._spark, self._directory(compaction_id))
            )
        )
        return [*(_Part(*part) for part in manifest), *delta_parts]

    def _layout(self, batch_id: int) -> tuple[int | None, list[_Part]]:
        """Return the batch ID of the last compaction and the delta parts written since, as of `batch_id`."""
        if files.exists(self._spark, self._directory(batch_id)):
            return batch_id, []
        compaction_id, delta_parts = json.loads(
            files.read_text(self._spark, self._note(batch_id))
        )
        return compaction_id, [
            *(_Part(*part) for part in delta_parts),
            self._loose_part(batch_id),
        ]

    def _directory(self, batch_id: int) -> str:
        """Return the path of the manifest that lists all parts after a compaction.

        The manifest is stored with its batch, so rerunning the batch invalidates it.
        """
        return f"{self.deltas.folder(batch_id)}/_buckets.json"

    def _loose_part(self, batch_id: int) -> _Part:
        return _Part(
            batch_id,
            files.get_stored_bytes(self._spark, self.deltas.folder(batch_id)),
            batch_id,
        )

    def _scan(
        self, parts: Sequence[_Part], predicate: Column | None = None
    ) -> DataFrame:
        merged_df = self._buckets.read_parts([part for part in parts if part.is_merged])
        merged_df = merged_df if predicate is None else merged_df.where(predicate)
        delta_df = self.deltas.read_batches(
            [part.batch_id for part in parts if not part.is_merged]
        )
        return delta_df.selectExpr("*", f"{_ROOT_BUCKET}L AS _bucket").union(
            merged_df.selectExpr(*self.deltas.columns, "_written_in", "_bucket")
        )

    def _scan_for(self, lookup: LookupTable, parts: list[_Part]) -> DataFrame:
        merged_parts = [part for part in parts if part.is_merged]
        if _total_bytes(merged_parts) <= get_scan_threshold_bytes(
            self._spark
        ) or not set(self._by) <= set(lookup.rows.columns):
            return self._scan(parts)
        key_schema = StructType(
            [StructType.fromDDL(self.schema)[name] for name in self._by]
        )
        hashes_df = (
            lookup.rows.to(key_schema)
            .selectExpr(bloom.key_hash_sql(self._by))
            .distinct()
        )
        hits_df = self._admitted(
            hashes_df, _prune_parts_by_keys(hashes_df, merged_parts)
        )
        hits, predicate = hits_df.take(MAX_PUSHED_VALUES + 1), None
        if len(hits) <= MAX_PUSHED_VALUES:
            predicate = _build_scan_predicate(hits)
        else:
            hits = hits_df.drop("_spot").distinct().collect()
        candidate_ids = {(hit["batch_id"], hit["_bucket"]) for hit in hits}
        return self._scan(
            [
                p
                for p in parts
                if not p.is_merged or (p.batch_id, p.bucket) in candidate_ids
            ],
            predicate,
        )

    def _admitted(self, hashes_df: DataFrame, parts: list[_Part]) -> DataFrame:
        """Return each key hash (`_spot`) with the `batch_id` and `_bucket` of the parts whose Bloom filters match it."""
        filters_df = self._filters.read_parts(parts)
        probes_df = bloom.build_probes(hashes_df, {0, *(p.filter_depth for p in parts)})
        key_hashes = [key_hash for (key_hash,) in hashes_df.take(MAX_PUSHED_VALUES + 1)]
        if len(key_hashes) <= MAX_PUSHED_VALUES:
            words = _get_filter_words(key_hashes, parts)
            probes_df = broadcast(probes_df)
            filters_df = (
                filters_df.where(build_in_predicate("word", words))
                if len(words) <= MAX_PUSHED_VALUES
                else filters_df
            )
        return materialize(
            bloom.probe_filters(filters_df, probes_df).select(
                "batch_id", "_bucket", "_spot"
            )
        )

    def _compact(self, parts: list[_Part], batch_id: int) -> None:
        merges = _plan_merges(parts, get_max_bucket_bytes(self._spark), self._max_parts)
        input_parts = {part for merge in merges for part in merge.parts}
        remaining_parts = [part for part in parts if part not in input_parts]
        source_buckets = [merge.parts[0].bucket for merge in merges]
        plan = {
            "_bucket": source_buckets,
            "_depth": [merge.depth for merge in merges],
            "_horizon": _find_oldest_overlapping_batches(
                source_buckets, remaining_parts, otherwise=batch_id + 1
            ),
        }
        latest_df = last_per_group(
            self._scan(list(input_parts)), self.key, ["batch_id"]
        ).join(self._listed(plan), "_bucket")
        # A tombstone can be dropped once no remaining part could contain an older row for its key.
        retained_df = latest_df.where(
            "NOT _removed OR batch_id >= _horizon"
        ).selectExpr(
            *self.deltas.columns,
            "batch_id AS _written_in",
            bloom.key_hash_sql(self._by),
            "_depth",
        )
        bucket_expr = f"shiftright(_spot, int({bloom.HASH_BITS} - _depth)) AS _bucket"
        self._buckets.write(
            retained_df.selectExpr("*", bucket_expr, f"{batch_id}L AS _merged_in"),
            batch_id,
        )

        new_parts = self._filtered_parts(batch_id)
        self._remove_when_superseded(
            batch_id, self._buckets.folder(batch_id), *self._paths(new_parts)
        )
        files.write_text(
            self._spark,
            f"{self._directory(batch_id)}.staged",
            json.dumps([*remaining_parts, *new_parts]),
        )
        files.move_into(
            self._spark,
            f"{self._directory(batch_id)}.staged",
            self._directory(batch_id),
        )

    def _filtered_parts(self, batch_id: int) -> list[_Part]:
        """Write a Bloom filter for each part that a compaction produced, and return the parts' metadata."""
        compacted_df = self._buckets.read_batches([batch_id])
        bucket_stats = aggregate(
            compacted_df, ["_bucket"], n_rows="count(*)", oldest="min(_written_in)"
        ).collect()
        if not bucket_stats:
            return []
        avg_row_bytes = files.get_stored_bytes(
            self._spark, self._buckets.folder(batch_id)
        ) / sum(row[1] for row in bucket_stats)
        parts = [
            _Part(
                batch_id,
                round(n_rows * avg_row_bytes),
                oldest_id,
                True,
                bucket,
                _depth(bucket) + bloom.compute_filter_depth(n_rows),
            )
            for bucket, n_rows, oldest_id in bucket_stats
        ]
        depths = {
            "_bucket": [part.bucket for part in parts],
            "filter_depth": [part.filter_depth for part in parts],
        }
        self._filters.write(
            bloom.build_filters(
                compacted_df.join(self._listed(depths), "_bucket"), ["_bucket"]
            ),
            batch_id,
        )
        return parts

    def _listed(self, columns: dict[str, list[int]]) -> DataFrame:
        """Build a broadcast DataFrame with one row per bucket that a compaction reads or writes.

        It is small enough to broadcast because each row describes megabytes of data.
        """
        return broadcast(self._spark.createDataFrame(pa.table(columns)))


class SecondaryIndex:
    """A secondary index on `columns` of an upsert-only keyed `table`.

    The index is a copy of the rows under `path`, bucketed by those columns. It is updated lazily: a lookup scans the
    unindexed batches, or refreshes the index first if there are too many. The table's writers need not maintain it.
    """

    def __init__(
        self, spark: SparkSession, table: KeyedTable, path: str, columns: Sequence[str]
    ) -> None:
        if not table.keeps_history:
            raise ValueError(
                "an index catches up from the history of its table, which this one does not keep"
            )
        self._spark = spark
        self._table = table
        self._columns = list(columns)
        key = list(dict.fromkeys([*columns, *table.key]))
        self._copy = BucketedTable(
            spark, path, table.schema, key, by=columns, keep_history=False
        )

    def rows_with(self, values_df: DataFrame, before: int) -> DataFrame:
        """Return the rows that matched `values_df` prior to batch `before`. Earlier batches must not be rewritten."""
        lookup = LookupTable(values_df.select(*self._columns).distinct())
        key = self._table.key
        unindexed_df = self._table.deltas.read_batches(self._unindexed(before))
        indexed_df = self._copy.read(before + 1, matching=lookup.rows)
        matched_df = lookup.join_to(
            unindexed_df.where("NOT _removed"), self._columns, "left_semi", salt_by=key
        )
        latest_batch_df = aggregate(unindexed_df, key, newest_batch_id="max(batch_id)")
        candidates_df = indexed_df.unionByName(
            matched_df, allowMissingColumns=True
        ).join(latest_batch_df, key, "left")
        return candidates_df.where("batch_id <=> newest_batch_id").select(
            *indexed_df.columns
        )

    def _unindexed(self, before: int) -> list[int]:
        """Return the IDs of the unindexed batches, refreshing the index first if the backlog is too large.

        Each batch of the index takes the ID of the first table batch that it does not cover.
        """
        deltas = self._table.deltas
        start_batch_id = self._copy.last_batch_id(before + 1) or 0
        batch_ids = [
            batch_id
            for batch_id in range(start_batch_id, before)
            if deltas.has_batch(batch_id)
        ]
        sizes = (
            files.get_stored_bytes(self._spark, deltas.folder(batch_id))
            for batch_id in batch_ids
        )
        if len(batch_ids) < MAX_PARTS and sum(sizes) <= get_scan_threshold_bytes(
            self._spark
        ):
            return batch_ids

        entries_df = last_per_group(
            deltas.read_batches(batch_ids), self._table.key, ["batch_id"]
        )
        if len(self._copy.key) > len(self._table.key):
            # A row's indexed values may have changed, so its previous index entry needs a tombstone.
            previous_df = self._table.read(
                start_batch_id,
                matching=deltas.read_batches(batch_ids).select(*self._table.key),
            )
            tombstones_df = previous_df.selectExpr(
                *self._copy.key, "true AS _removed", "-1L AS batch_id"
            )
            changes_df = entries_df.where("NOT _removed").unionByName(
                tombstones_df, allowMissingColumns=True
            )
            entries_df = last_per_group(changes_df, self._copy.key, ["batch_id"])
        self._copy.upsert(
            entries_df.dropna(subset=self._columns), before, remove_if="_removed"
        )
        return []


def get_max_bucket_bytes(spark: SparkSession) -> int:
    """Return the on-disk size above which a bucket is split into child buckets."""
    return int(spark.conf.get(BUCKET_BYTES_CONF, str(DEFAULT_BUCKET_BYTES)))


def get_scan_threshold_bytes(spark: SparkSession) -> int:
    """Return the size up to which a lookup does a full scan instead of pruning."""
    return get_max_bucket_bytes(spark) >> _FAN_OUT_BITS


def _total_bytes(parts: Sequence[_Part]) -> int:
    return sum(part.n_bytes for part in parts)


def _depth(bucket: int) -> int:
    return bucket.bit_length() - 1


def _iter_bucket_and_ancestors(bucket: int) -> Iterator[int]:
    """Iterate over a bucket and its ancestors, up to the root."""
    return (bucket >> bits for bits in range(0, bucket.bit_length(), _FAN_OUT_BITS))


def _get_filter_words(key_hashes: list[int], parts: list[_Part]) -> set[int]:
    """Return the Bloom filter word indexes of `key_hashes`, for the `parts` whose buckets cover them."""
    filter_depths = defaultdict(set)
    for part in parts:
        filter_depths[part.bucket].add(part.filter_depth)
    max_depth = max(map(_depth, filter_depths), default=0)
    hash_buckets = (
        (h, bucket)
        for h in key_hashes
        for bucket in _iter_bucket_and_ancestors(bloom.get_hash_range(h, max_depth))
    )
    return {
        bloom.get_hash_range(h, depth)
        for h, bucket in hash_buckets
        for depth in filter_depths[bucket]
    }


def _build_scan_predicate(hits: list[Row]) -> Column:
    """Build a predicate that selects each key hash only in the parts whose Bloom filters matched it."""
    hashes_by_batch = defaultdict(list)
    for hit in hits:
        hashes_by_batch[hit["batch_id"]].append(hit["_spot"])
    clauses = (
        f"_merged_in = {batch_id}L AND ({build_in_predicate('_spot', hashes)})"
        for batch_id, hashes in hashes_by_batch.items()
    )
    return expr(" OR ".join(clauses) or "false")


def _prune_parts_by_keys(hashes_df: DataFrame, parts: list[_Part]) -> list[_Part]:
    max_depth = max(_depth(part.bucket) for part in parts)
    if not max_depth:
        return parts
    leaf_buckets = (
        hashes_df.selectExpr(f"shiftright(_spot, {bloom.HASH_BITS - max_depth})")
        .distinct()
        .collect()
    )
    matching_buckets = {
        bucket
        for (leaf,) in leaf_buckets
        for bucket in _iter_bucket_and_ancestors(leaf)
    }
    return [part for part in parts if part.bucket in matching_buckets]


def _plan_merges(
    parts: list[_Part], max_bucket_bytes: int, max_parts: int
) -> list[_MergeTask]:
    """Plan a merge of the root bucket, then the largest other merges until the write amplification budget is spent."""

    def compute_split_bits(n_bytes: int) -> int:
        return _FAN_OUT_BITS * math.ceil(
            (2 * n_bytes // max_bucket_bytes).bit_length() / _FAN_OUT_BITS
        )

    def plan_bucket_merge(bucket_parts: list[_Part]) -> _MergeTask | None:
        depth = _depth(bucket_parts[0].bucket)
        n_merged = sum(part.is_merged for part in bucket_parts)
        # Rows with the same hash cannot be split, so cap the depth at what the total table size requires.
        if _total_bytes(bucket_parts) > max_bucket_bytes and depth < max_depth:
            return _MergeTask(
                bucket_parts,
                min(depth + compute_split_bits(_total_bytes(bucket_parts)), max_depth),
            )
        if n_merged == len(bucket_parts) < max_parts:
            return None
        start = min(n_merged, max_parts - 2)
        while start > 0 and bucket_parts[start - 1].n_bytes <= _total_bytes(
            bucket_parts[start:]
        ):
            start -= 1
        return _MergeTask(bucket_parts[start:], depth)

    max_depth = compute_split_bits(_total_bytes(parts))
    parts_by_bucket = defaultdict(list)
    for part in parts:
        parts_by_bucket[part.bucket].append(part)
    merges = [plan_bucket_merge(parts_by_bucket.pop(_ROOT_BUCKET))]
    candidates = filter(None, map(plan_bucket_merge, parts_by_bucket.values()))
    budget_bytes = _MAX_WRITE_AMPLIFICATION * _total_bytes(
        [part for part in parts if not part.is_merged]
    )
    for merge in sorted(candidates, key=lambda merge: -_total_bytes(merge.parts)):
        if budget_bytes > 0:
            merges.append(merge)
            budget_bytes -= _total_bytes(merge.parts)
    return merges


def _find_oldest_overlapping_batches(
    buckets: list[int], parts: list[_Part], otherwise: int
) -> list[int]:
    """For each bucket, return the oldest batch ID with rows in any of the `parts` that overlap its hash range."""
    oldest_in_bucket, oldest_in_subtree = (
        defaultdict(lambda: otherwise) for _ in range(2)
    )
    for part in parts:
        oldest_in_bucket[part.bucket] = min(
            oldest_in_bucket[part.bucket], part.oldest_batch_id
        )
        for ancestor in _iter_bucket_and_ancestors(part.bucket):
            oldest_in_subtree[ancestor] = min(
                oldest_in_subtree[ancestor], part.oldest_batch_id
            )
    return [
        min(
            oldest_in_subtree[bucket],
            *(
                oldest_in_bucket[ancestor]
                for ancestor in _iter_bucket_and_ancestors(bucket)
            ),
        )
        for bucket in buckets
    ]
