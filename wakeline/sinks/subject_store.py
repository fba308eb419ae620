"""Storage for outgoing messages, partitioned by subject, with a file manifest and compaction."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from wakeline.columns import (
    ENVELOPE_KEY,
    LOCATION_COLUMNS,
    LOCATION_SCHEMA,
    POSITION_COLUMNS,
    POSITION_TYPE,
)
from wakeline.plans.grouping import aggregate
from wakeline.plans.lookup import LookupTable
from wakeline.plans.scratch import broadcast_if_small, materialize, scratch_scope
from wakeline.plans.timeline import add_running_aggregates, running_sum
from wakeline.sinks.listed import ListedFiles, Listing, file_names
from wakeline.sinks.tables import BY_SUBJECT

DEFAULT_FILE_BYTES = 64 * 1024 * 1024
STORED_COLUMNS = (*LOCATION_COLUMNS, "outcome", "subject", "payload")

_SCHEMA = f"{LOCATION_SCHEMA}, outcome STRING, subject STRING, payload STRING, payload_bytes BIGINT"
_MANIFEST_LISTING = Listing(
    f"subject STRING, source_id STRING, first {POSITION_TYPE}, last {POSITION_TYPE}, messages BIGINT, "
    "payload_bytes BIGINT, packed_to BIGINT",
    group=("subject", "source_id"),
    aggregates={
        "first": "min(struct(seq, msg_idx))",
        "last": "max(struct(seq, msg_idx))",
        "messages": "count(*)",
        "payload_bytes": "sum(payload_bytes)",
    },
)
_SOURCE_ORDER = "xxhash64(source_id)"
_SUBJECT_SOURCE_EXPR = "struct(subject, source_id) AS lane"


class SubjectStore:
    """Stores deduplicated messages under `path`. Each file contains one subject, sorted by position within each source.

    Readers and writers rely on the manifest, which records each file's position range per source. They never list
    the store's directories, so files written by an interrupted append or compaction are ignored.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark

        self.files = ListedFiles(spark, path, _SCHEMA, _MANIFEST_LISTING, BY_SUBJECT)
        """The data files and their manifest. Each append or compaction creates a new version."""

    def append(self, messages_df: DataFrame) -> None:
        """Append the materialized messages that are not in the store yet, reading only files with overlapping ranges."""
        version = self.files.next_version()
        new_df = messages_df.select(*STORED_COLUMNS)
        with scratch_scope(self._spark):
            if version and (
                overlapping_files := file_names(self._entries_meeting(messages_df))
            ):
                # Positions are enough to detect a replayed batch, in which case its payloads are never read.
                join_keys = list(ENVELOPE_KEY)
                new_keys_df = broadcast_if_small(
                    new_df.select(join_keys).join(
                        self.files.read(overlapping_files), join_keys, "left_anti"
                    )
                )
                if new_keys_df.isEmpty():
                    return
                new_df = new_df.join(new_keys_df, join_keys, "left_semi")
            # Rebalance to write one file per subject, unless the subject is large enough for several.
            sized_df = new_df.selectExpr(
                "*", "bigint(octet_length(payload)) AS payload_bytes"
            )
            self.files.write(
                sized_df.hint("rebalance", "subject"),
                version,
                packed_to=lit(None).cast("long"),
            )

    def read(
        self,
        subject: str | None = None,
        source_id: str | None = None,
        after_seq: int | None = None,
    ) -> DataFrame:
        """Read the messages, each with its `file_name` and the `batch_id` of the version that wrote that file.

        A consumer can filter by subject, source and last consumed `seq`. Only files with matching messages are opened.
        """

        def apply_filters(df: DataFrame, seq_column: str) -> DataFrame:
            for name, value in (("subject", subject), ("source_id", source_id)):
                df = df if value is None else df.where(col(name) == value)
            return df if after_seq is None else df.where(col(seq_column) > after_seq)

        return apply_filters(
            self.files.read(
                file_names(apply_filters(self.files.entries(), "last.seq"))
            ),
            "seq",
        )

    def compact(self, target_bytes: int = DEFAULT_FILE_BYTES) -> None:
        """Rewrite small, oversized and overlapping files into sorted files with about `target_bytes` of payload each.

        After compaction, only the last file of a subject can be under half the target, no file is over twice the target,
        and a source's ranges do not overlap. The size bounds hold if no single payload exceeds half the target. Files
        that already meet these conditions are skipped. Replaced files are deleted if this application wrote them.
        """
        with scratch_scope(self._spark):
            to_compact_df = materialize(
                _select_files_to_compact(self.files.entries(), target_bytes)
            )
            total_bytes = to_compact_df.selectExpr("sum(payload_bytes)").first()[0]
            if total_bytes is not None:
                compacted_df = _repartition_by_size(
                    self.files.read(file_names(to_compact_df)),
                    total_bytes,
                    target_bytes,
                )
                self.files.write(
                    compacted_df,
                    self.files.next_version(),
                    to_compact_df,
                    packed_to=lit(target_bytes).cast("long"),
                )
        self.files.remove_replaced(self.files.next_version() - 1)

    def stock(self) -> DataFrame:
        """Return the file count, message count and payload bytes per subject, using only the manifest."""
        sum_exprs = {name: f"sum({name})" for name in ("messages", "payload_bytes")}
        return aggregate(
            self.files.entries(),
            ["subject"],
            files="count(DISTINCT file_name)",
            **sum_exprs,
        )

    def _entries_meeting(self, messages_df: DataFrame) -> DataFrame:
        seq_ranges_df = aggregate(
            messages_df, ["source_id"], low="min(seq)", high="max(seq)"
        )
        return (
            self.files.entries()
            .join(seq_ranges_df, "source_id")
            .where("first.seq <= high AND last.seq >= low")
        )


def _select_files_to_compact(manifest_df: DataFrame, target_bytes: int) -> DataFrame:
    """Return the manifest entries to compact: per subject, all files from the first overlapping or badly sized one.

    Files are considered in write order. Only a suffix of that order is rewritten, so no new file
    can span a range that a retained file still covers.
    """
    ordered_df = manifest_df.selectExpr(
        "*",
        f"min(struct(version, {_SOURCE_ORDER}, first, file_name)) OVER (PARTITION BY file_name) AS place",
    )
    later_files_frame = (
        "ORDER BY place DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    )
    flagged_df = ordered_df.selectExpr(
        "*",
        f"last > min(first) OVER (PARTITION BY subject, source_id {later_files_frame}) AS overlaps",
    )
    file_stats_df = aggregate(
        flagged_df,
        ["subject", "file_name", "place"],
        size="sum(payload_bytes)",
        is_disordered="any(overlaps)",
        is_new=f"any(packed_to IS DISTINCT FROM {target_bytes})",
    )
    rewrite_starts_df = aggregate(
        file_stats_df,
        ["subject"],
        start=f"""least(
            min(place) FILTER (WHERE is_disordered OR size > {2 * target_bytes}),
            nullif(min(place) FILTER (WHERE 2 * size < {target_bytes}), max(place))
        )""",
        has_grown="any(is_new)",
    )
    return (
        ordered_df.join(rewrite_starts_df.where("has_grown"), "subject")
        .where("place >= start")
        .select(*manifest_df.columns)
    )


def _repartition_by_size(
    messages_df: DataFrame, total_bytes: int, target_bytes: int
) -> DataFrame:
    """Split each subject into chunks at multiples of `target_bytes`, with at most one chunk per subject in a partition.

    Chunk boundaries are computed from positions and sizes only, so the payloads are shuffled just once.
    """
    sizes_df = messages_df.selectExpr(
        "subject",
        "source_id",
        *POSITION_COLUMNS,
        "payload_bytes",
        f"{_SOURCE_ORDER} AS source_order",
    )
    cumulative_df = add_running_aggregates(
        sizes_df,
        ["subject"],
        ["source_order", *POSITION_COLUMNS],
        end=running_sum(col("payload_bytes")),
    )
    chunk_id = expr(f"(end - (payload_bytes + 1) div 2) div {target_bytes} AS piece")
    boundaries_df = aggregate(
        cumulative_df,
        ["subject", "source_id", chunk_id],
        first="min(struct(seq, msg_idx))",
    )
    chunk_lookup = LookupTable(
        aggregate(
            boundaries_df,
            [expr(_SUBJECT_SOURCE_EXPR)],
            pieces="sort_array(collect_list(struct(first, piece)))",
        )
    )

    # For each message, binary search for the last chunk of its source that starts at or before it.
    max_chunks = total_bytes // target_bytes + 1
    chunked_df = chunk_lookup.join_to(
        messages_df.selectExpr("*", _SUBJECT_SOURCE_EXPR),
        ["lane"],
        salt_by=POSITION_COLUMNS,
    ).withColumn("at", lit(0))
    for bit in reversed(range(max_chunks.bit_length())):
        probe_index = f"at + {1 << bit}"
        should_advance = f"get(pieces, {probe_index}).first <= struct(seq, msg_idx)"
        chunked_df = chunked_df.withColumn(
            "at", expr(f"if({should_advance}, {probe_index}, at)")
        )
    n_partitions = max(
        max_chunks, messages_df.sparkSession.sparkContext.defaultParallelism
    )
    partition_expr = (
        f"int(pmod(hash(subject) + pieces[at].piece, {n_partitions})) AS task"
    )
    return chunked_df.selectExpr(
        *STORED_COLUMNS, "payload_bytes", partition_expr
    ).repartitionById(n_partitions, "task")
