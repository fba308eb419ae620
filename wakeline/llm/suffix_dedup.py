"""Cross-document substring deduplication using a distributed suffix array.

A *window* is the first `min_bytes` of a suffix. The suffix array of a corpus does not fit on one machine,
but it is enough for equal windows to land in the same partition:

1. Each window is bucketed by its *anchor* (minimizer), the lowest-ranked q-gram it contains. Consecutive
   windows usually share an anchor and are shuffled together as one *segment* of text.
2. Anchors are counted across the corpus. Singleton buckets need no sorting, so most text is never shuffled.
3. The remaining segments are shuffled by bucket, and each task sorts its suffixes by bucket-pointer
   refinement. Equal windows are then adjacent, and those outside the first document are marked as duplicates.

Identical segments are deduplicated both before and after the shuffle. To mitigate skew, the bucket of a
very common anchor is split by hashing the full window.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from wakeline.functions.workers import register_module_by_value
from wakeline.llm.arrays import (
    binary_column,
    flatten_binary,
    to_numpy,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
    mix_hash64,
    to_contiguous_array,
)
from wakeline.llm.bucket_pointers import GRAM_BYTES, rank_prefixes, gram_offsets, grams
from wakeline.llm.copies import find_exact_duplicates, select_text_variants
from wakeline.llm.resources import run_in_steps
from wakeline.llm.shared_keys import KeyCountLookup, map_with_key_counts
from wakeline.plans.grouping import aggregate
from wakeline.plans.scratch import broadcast_if_small

register_module_by_value(__name__)

_SEGMENT_SCHEMA = (
    "bucket BIGINT, doc_id BIGINT, variant BIGINT, start INT, end INT, content BINARY"
)
"""Bytes `start` to `end` of a text. A null `content` marks a known duplicate."""
_SPAN_SCHEMA = "doc_id BIGINT, variant BIGINT, start INT, end INT"
_SPAN_COLUMNS = ["doc_id", "variant", "start", "end"]

_POSITION_BITS = 20
_STRIDE = 1 << 15
"""Number of windows ranked per chunk, small enough to fit in the CPU cache."""


def remove_duplicate_substrings(
    docs: DataFrame,
    min_bytes: int = 50,
    *,
    hot_bucket: int = 2048,
    piece_bytes: int = 1 << 18,
) -> DataFrame:
    """Remove every byte covered by a `min_bytes` substring that also occurs in a document with a smaller `doc_id`.

    Texts are compared as UTF-8 bytes in their original form, before any removal. Returns one row per
    input row: `doc_id`, `n_bytes`, the maximal removed `spans` (`start`, exclusive `end`) and the `kept`
    bytes. A span may split a multi-byte character; use `make_valid_utf8` to convert the result back to text.

    Null text is treated as empty. Rows that share a `doc_id` are processed independently and are not
    deduplicated against each other. Rows with a null `doc_id` are kept intact and excluded from matching.
    Other columns are ignored, and empty input produces an empty result.

    The last two arguments only affect performance: buckets with more than `hot_bucket` segments are
    split, and texts longer than `piece_bytes` are distributed across several tasks.
    """
    if not GRAM_BYTES <= min_bytes <= _STRIDE:
        raise ValueError(f"min_bytes must be between {GRAM_BYTES} and {_STRIDE}")
    matcher = _WindowMatcher(min_bytes, max(GRAM_BYTES, min_bytes // 2), hot_bucket)
    duplicates = run_in_steps(
        docs.sparkSession, lambda: _find_duplicate_spans(docs, matcher, piece_bytes)
    )

    texts = select_text_variants(docs).selectExpr(
        "doc_id", "variant", "binary(text) AS content"
    )
    with_spans = texts.join(
        broadcast_if_small(duplicates), ["doc_id", "variant"], "left"
    ).selectExpr(
        "doc_id",
        "content",
        f"""CASE WHEN is_copy AND length(content) >= {min_bytes}
                 THEN array(named_struct('start', 0, 'end', length(content)))
                 ELSE coalesce(spans, array()) END AS spans""",
    )
    kept_parts_expr = """zip_with(concat(array(0), spans.end), concat(spans.start, array(length(content))),
                          (start, end) -> string(substring(content, start + 1, end - start)))"""
    return with_spans.selectExpr(
        "doc_id",
        "bigint(length(content)) AS n_bytes",
        "spans",
        f"binary(array_join({kept_parts_expr}, '')) AS kept",
    )


def _find_duplicate_spans(
    docs: DataFrame, matcher: _WindowMatcher, piece_bytes: int
) -> DataFrame:
    """Return the texts with duplicate content: `is_copy` for exact duplicates, otherwise the duplicate `spans`."""
    exact_duplicates = find_exact_duplicates(docs.where("doc_id IS NOT NULL"))
    pieces = (
        exact_duplicates.first.selectExpr(
            "doc_id", "variant", "binary(text) AS content"
        )
        .where(f"length(content) >= {matcher.size}")
        .selectExpr(
            "*",
            f"explode(sequence(0, length(content) - {matcher.size}, {piece_bytes})) AS start",
        )
        .selectExpr(
            "doc_id",
            "variant",
            "start",
            f"substring(content, start + 1, {piece_bytes + matcher.size - 1}) AS content",
        )
    )
    segments = map_with_key_counts(
        pieces,
        ["doc_id", "variant", "start"],
        exact_duplicates.total_bytes,
        matcher.anchors,
        matcher.shared_segments,
        _SEGMENT_SCHEMA,
    )
    sorted_segments = segments.repartition("bucket").sortWithinPartitions(
        "bucket", "doc_id"
    )
    spans = _merged(
        sorted_segments.mapInArrow(
            lambda batches: matcher.repeated_spans(batches), _SPAN_SCHEMA
        )
    )
    return spans.unionByName(
        exact_duplicates.later.selectExpr("doc_id", "variant", "true AS is_copy"),
        allowMissingColumns=True,
    )


def _merged(spans: DataFrame) -> DataFrame:
    """Merge adjacent or overlapping spans and collect them into one sorted array per text."""
    window_spec = "PARTITION BY doc_id, variant ORDER BY start, end ROWS BETWEEN UNBOUNDED PRECEDING"
    with_run_ids = spans.selectExpr(
        "*", f"start > max(end) OVER ({window_spec} AND 1 PRECEDING) AS after_gap"
    ).selectExpr(
        "*", f"count_if(after_gap) OVER ({window_spec} AND CURRENT ROW) AS run"
    )
    merged_spans = aggregate(
        with_run_ids, ["doc_id", "variant", "run"], start="min(start)", end="max(end)"
    )
    return aggregate(
        merged_spans,
        ["doc_id", "variant"],
        spans="sort_array(collect_list(struct(start, end)))",
    )


@dataclass(frozen=True)
class _WindowMatcher:
    """Executor-side matching of `size`-byte windows using `anchor_size`-byte anchors."""

    size: int
    anchor_size: int
    hot_bucket: int

    def anchors(self, block: pa.Table) -> np.ndarray:
        """Return the bucket key of each segment in a block of texts."""
        return self._segments(*flatten_binary(block["content"]))[0]

    def shared_segments(
        self, block: pa.Table, lookup_counts: KeyCountLookup
    ) -> pa.Table:
        """Return the segments of a block whose bucket contains more than one segment."""
        data, offsets = flatten_binary(block["content"])
        doc_ids = to_numpy(block["doc_id"])
        variants = to_numpy(block["variant"])
        shifts = to_numpy(block["start"]) - offsets[:-1]

        def build_segments(
            buckets: np.ndarray, starts: np.ndarray, n_windows: np.ndarray
        ) -> pa.Table:
            row_indices = np.searchsorted(offsets, starts, "right") - 1
            lengths = n_windows + self.size - 1
            return pa.table(
                {
                    "bucket": buckets,
                    "doc_id": doc_ids[row_indices],
                    "variant": variants[row_indices],
                    "start": (starts + shifts[row_indices]).astype(np.int32),
                    "end": (starts + shifts[row_indices] + lengths).astype(np.int32),
                    "content": _extract_substrings(data, starts, lengths),
                }
            )

        buckets, starts, n_windows = self._segments(data, offsets)
        counts = lookup_counts(buckets)
        buckets, starts, n_windows, counts = (
            column[counts > 1] for column in (buckets, starts, n_windows, counts)
        )
        segments = build_segments(buckets, starts, n_windows)
        is_duplicate = _SegmentGroups(segments).is_later

        is_hot = (counts > self.hot_bucket) & ~is_duplicate
        hot_starts = concat_ranges(starts[is_hot], n_windows[is_hot])
        hot_windows = build_segments(
            _compute_fingerprints(grams(data), hot_starts, self.size),
            hot_starts,
            np.ones_like(hot_starts),
        )
        is_duplicate_window = _SegmentGroups(hot_windows).is_later

        duplicates = pa.concat_tables(
            [segments.filter(is_duplicate), hot_windows.filter(is_duplicate_window)]
        )
        return pa.concat_tables(
            [
                segments.filter(~is_duplicate & ~is_hot),
                hot_windows.filter(~is_duplicate_window),
                _duplicates_to_spans(duplicates),
            ]
        )

    def repeated_spans(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield duplicate spans from segments sorted by bucket and `doc_id`.

        Segments are only compared with earlier ones, so a batch carries over just its last bucket's distinct segments.
        """
        carryover: list[pa.Table] = []
        for batch in batches:
            yield batch.filter(batch["content"].is_null()).select(_SPAN_COLUMNS)
            segments = pa.concat_tables(
                [*carryover, pa.table(batch).drop_null()]
            ).combine_chunks()
            if not segments.num_rows:
                continue
            groups = _SegmentGroups(segments)
            yield from segments.select(_SPAN_COLUMNS).filter(
                groups.is_later
            ).to_batches()

            originals = segments.filter(~groups.is_later)
            codes = groups.codes[~groups.is_later]
            bucket_offsets = run_offsets(to_numpy(originals["bucket"]))
            is_mixed = np.minimum.reduceat(
                codes, bucket_offsets[:-1]
            ) < np.maximum.reduceat(codes, bucket_offsets[:-1])
            if is_mixed.any():
                yield self._later_windows(
                    originals.filter(np.repeat(is_mixed, np.diff(bucket_offsets)))
                )
            carryover = [
                originals.take(
                    bucket_offsets[-2]
                    + np.unique(codes[bucket_offsets[-2] :], return_index=True)[1]
                )
            ]

    def _later_windows(self, segments: pa.Table) -> pa.RecordBatch:
        """Sort the suffixes of `segments` and return the runs of windows that also occur in an earlier document."""
        data, offsets = flatten_binary(segments["content"])
        n_windows = np.diff(offsets) - self.size + 1
        starts = concat_ranges(offsets[:-1], n_windows)
        row_indices = np.repeat(np.arange(segments.num_rows), n_windows)
        is_duplicate = _has_earlier_doc(
            rank_prefixes(data, starts, self.size),
            to_numpy(segments["doc_id"])[row_indices],
        )

        starts = starts[is_duplicate]
        row_indices = row_indices[is_duplicate]
        runs = run_offsets(starts - np.arange(len(starts)))
        row_indices = row_indices[runs[:-1]]
        span_starts = (
            starts[runs[:-1]]
            - offsets[row_indices]
            + to_numpy(segments["start"])[row_indices]
        )
        return pa.record_batch(
            {
                "doc_id": to_numpy(segments["doc_id"])[row_indices],
                "variant": to_numpy(segments["variant"])[row_indices],
                "start": span_starts.astype(np.int32),
                "end": (span_starts + np.diff(runs) + self.size - 1).astype(np.int32),
            }
        )

    def _segments(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the bucket key, start offset and window count of each run of windows that share an anchor."""
        in_bounds = np.ones(len(data), bool)
        in_bounds[(offsets[1:, None] - np.arange(1, self.size)).ravel()] = False
        chunk_segments = []
        for base in range(0, len(data) - self.size + 1, _STRIDE):
            keys = grams(data[base : base + _STRIDE + self.size - 1])
            anchors = self._lowest_grams(keys)
            anchors[~in_bounds[base : base + len(anchors)]] = -1
            runs = run_offsets(anchors)
            is_valid = anchors[runs[:-1]] >= 0
            starts = runs[:-1][is_valid]
            buckets = _compute_fingerprints(keys, anchors[starts], self.anchor_size)
            chunk_segments.append((buckets, base + starts, np.diff(runs)[is_valid]))
        return tuple(np.concatenate(column) for column in zip(*chunk_segments))

    def _lowest_grams(self, keys: np.ndarray) -> np.ndarray:
        """Return the start offset of each window's anchor. Grams are ranked by hash, with ties going to the leftmost."""
        n_candidates = self.size - self.anchor_size + 1
        positions = np.arange(len(keys), dtype=np.uint64)
        # Fibonacci hashing: an odd multiplier, 2^64 over the golden ratio, mixes all bytes of a gram into the high bits.
        rolling_min = (
            keys * 0x9E3779B97F4A7C15
        ) >> _POSITION_BITS << _POSITION_BITS | positions
        width = 1
        while width < n_candidates:
            step = min(width, n_candidates - width)
            rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
            width = width + step
        return (
            rolling_min[: len(keys) - self.size + 1] & ((1 << _POSITION_BITS) - 1)
        ).view(np.int64)


class _SegmentGroups:
    """Dictionary-encodes segment content and flags exact duplicates of segments from earlier documents."""

    def __init__(self, segments: pa.Table) -> None:
        self.codes = to_numpy(
            to_contiguous_array(segments["content"]).dictionary_encode().indices
        )
        self.is_later = _has_earlier_doc(self.codes, to_numpy(segments["doc_id"]))


def _has_earlier_doc(group_ids: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
    """Return a mask of the rows whose group contains a smaller `doc_id`. Group ids must be contiguous from 0."""
    min_doc_ids = np.full(len(group_ids), np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, group_ids, doc_ids)
    return doc_ids > min_doc_ids[group_ids]


def _compute_fingerprints(
    keys: np.ndarray, starts: np.ndarray, length: int
) -> np.ndarray:
    """Hash `length` bytes from each start offset. Only used for bucketing, so collisions do not affect the result."""
    hashes = np.zeros(len(starts), np.int64)
    for offset in gram_offsets(length):
        hashes = mix_hash64(hashes + keys[starts + offset].view(np.int64))
    return hashes


def _extract_substrings(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> pa.Array:
    max_length = int(lengths.max(initial=1))
    rows = sliding_window_view(
        np.concatenate([data, np.zeros(max_length, np.uint8)]), max_length
    )[starts]
    return binary_column(
        rows[np.arange(max_length) < lengths[:, None]], lengths_to_offsets(lengths)
    )


def _duplicates_to_spans(segments: pa.Table) -> pa.Table:
    """Convert known duplicates to null-content spans, one per overlapping run, hashed across buckets to avoid skew."""
    doc_ids, variants, starts, ends = (
        to_numpy(segments[name]) for name in _SPAN_COLUMNS
    )
    extends_previous = (
        (np.roll(starts, 1) <= starts)
        & (starts <= np.roll(ends, 1))
        & (np.roll(ends, 1) <= ends)
    )
    runs = run_offsets(doc_ids, variants, np.cumsum(~extends_previous))
    first, last = runs[:-1], runs[1:] - 1
    return pa.table(
        {
            "bucket": mix_hash64(mix_hash64(doc_ids[first]) + starts[first]),
            "doc_id": doc_ids[first],
            "variant": variants[first],
            "start": starts[first],
            "end": ends[last],
            "content": pa.nulls(len(first), pa.binary()),
        }
    )
