"""Binary storage for a corpus as a single sequence of token ids, with random access to any token.

Each task writes one file of *pages*. A page holds whole documents, about a million tokens in total:

    "WDAC"; u32 document count; per document: i64 doc_id, u8 has_id, u32 n_tokens; token ids (see `dac`)

The Parquet table `manifest` lists each page with its file offset and the `start` of its tokens in the
global sequence. It is written last, so a store is either complete or absent. Orphaned files from failed
tasks are not in the manifest and are never read.

Tasks access the files through PyArrow, so a store can be on a shared mount, HDFS, S3, GCS or Azure.
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Iterator, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, crc32, expr, spark_partition_id

from wakeline.functions.workers import register_module_by_value
from wakeline.llm.arrays import binary_column, lengths_to_offsets, text_slices
from wakeline.llm.dac import DacSequence, encode
from wakeline.llm.resources import limit_batch_bytes, shuffles_freed, resolve_arrow_uri
from wakeline.llm.tokenizing import TOKEN_ID_DTYPE, Encoder
from wakeline.plans.grouping import aggregate
from wakeline.plans.lookup import LookupTable
from wakeline.plans.scratch import materialize, scratch_scope
from wakeline.sources import files

register_module_by_value(__name__)

_MAGIC = b"WDAC"
_HEADER_FORMAT = "<4sI"
_HEADER_BYTES = struct.calcsize(_HEADER_FORMAT)
_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("has_id", "?"), ("n_tokens", "<u4")])
_MANIFEST_SCHEMA = (
    "part INT, file STRING, offset BIGINT, n_docs BIGINT, n_tokens BIGINT, start BIGINT"
)
_ZONE_TOKENS = 1 << 18
"""Bin size, in tokens, for the range join between positions and pages."""


def write_token_store(
    docs: DataFrame,
    path: str,
    encoder: Encoder,
    eos_id: int,
    *,
    order_by: Sequence[str] = ("doc_id",),
    page_tokens: int = 1 << 20,
) -> None:
    """Tokenize each `text` in full, append `eos_id`, and write a new store at `path` in ascending `order_by` order.

    Null or empty text is stored as just `eos_id`. Every row is written, including duplicates and rows with a null
    `doc_id`. Nulls sort first, and ties are broken by the CRC-32 of the text, then by id. Other columns are ignored,
    and empty input produces an empty store. One file is written per non-empty shuffle partition.
    """
    spark = docs.sparkSession
    if files.exists(spark, f"{path}/manifest"):
        raise FileExistsError(f"{path} already holds a token store")
    limit_batch_bytes(spark)
    sort_keys = {f"key_{i}": col(name) for i, name in enumerate(order_by)}
    # `origin` only breaks ties between otherwise equal rows, so heavily duplicated rows can span range partitions.
    sort_keys |= {
        "tie": crc32(col("text").cast("binary")),
        "tied_id": col("doc_id"),
        "origin": spark_partition_id(),
    }
    keyed_docs = docs.select(
        col("doc_id").cast("bigint"),
        "text",
        *(key.alias(name) for name, key in sort_keys.items()),
    )
    sorted_docs = (
        keyed_docs.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .select("doc_id", "text")
    )

    broadcast_encoder = encoder.broadcast(spark.sparkContext)
    store_uri = resolve_arrow_uri(spark, path)
    written_pages = sorted_docs.mapInArrow(
        lambda batches: _write_file(
            _encode_pages(batches, broadcast_encoder.value, eos_id, page_tokens),
            store_uri,
        ),
        _MANIFEST_SCHEMA,
    )
    with scratch_scope(spark), shuffles_freed(spark):
        pages = materialize(written_pages)
        # The unpartitioned window only sees one row per task, regardless of corpus size.
        partition_offsets = aggregate(
            pages, ["part"], tokens="sum(n_tokens)"
        ).selectExpr("part", "sum(tokens) OVER (ORDER BY part) - tokens AS before")
        manifest = (
            pages.join(broadcast(partition_offsets), "part")
            .withColumn("start", expr("start + before"))
            .drop("before")
        )
        manifest.write.parquet(f"{path}/manifest")
    broadcast_encoder.unpersist()


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Read the manifest of the store at `path`, with one row per page."""
    return spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{path}/manifest")


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Decode a store into one row per document: `doc_id`, `start`, `n_tokens` and `token_ids` (little-endian uint32)."""
    store_uri = resolve_arrow_uri(spark, path)
    pages = read_manifest(spark, path).repartition(
        int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    return pages.mapInArrow(
        lambda batches: (
            _decode_page(store_uri, page)
            for batch in batches
            for page in batch.to_pylist()
        ),
        "doc_id BIGINT, start BIGINT, n_tokens BIGINT, token_ids BINARY",
    )


def read_tokens_at(positions: DataFrame, path: str) -> DataFrame:
    """Look up the `token_id` at each distinct in-range `position` without decoding any other tokens."""
    store_uri = resolve_arrow_uri(positions.sparkSession, path)
    zones_expr = f"explode(sequence(start div {_ZONE_TOKENS}, (start + n_tokens - 1) div {_ZONE_TOKENS})) AS zone"
    pages = LookupTable(
        read_manifest(positions.sparkSession, path).selectExpr("*", zones_expr)
    )
    requests = positions.selectExpr(
        "bigint(position) AS position", f"position div {_ZONE_TOKENS} AS zone"
    ).distinct()
    matched = pages.join_to(requests, ["zone"], salt_by=["position"]).where(
        "position - start BETWEEN 0 AND n_tokens - 1"
    )
    return matched.groupBy("file", "offset").applyInArrow(
        lambda page_requests: _lookup_tokens(store_uri, page_requests),
        "position BIGINT, token_id BIGINT",
    )


def _encode_pages(
    batches: Iterator[pa.RecordBatch], encoder: Encoder, eos_id: int, page_tokens: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Tokenize the batches and yield the document table and token ids of each page."""
    doc_tables, ids = [], []
    for rows in (
        batch[row_slice]
        for batch in batches
        for row_slice in text_slices(batch["text"])
    ):
        encoded, offsets = encoder.encode(rows["text"])
        doc_table = np.empty(rows.num_rows, _DOCUMENT_DTYPE)
        doc_table["doc_id"], doc_table["has_id"] = (
            rows["doc_id"].fill_null(0),
            rows["doc_id"].is_valid(),
        )
        doc_table["n_tokens"] = np.diff(offsets) + 1
        doc_tables.append(doc_table)
        ids.append(np.insert(encoded, offsets[1:], eos_id))
        if sum(map(len, ids)) >= page_tokens:
            yield np.concatenate(doc_tables), np.concatenate(ids)
            doc_tables, ids = [], []
    if doc_tables:
        yield np.concatenate(doc_tables), np.concatenate(ids)


def _write_file(
    pages: Iterator[tuple[np.ndarray, np.ndarray]], store_uri: str
) -> Iterator[pa.RecordBatch]:
    """Write pages to a file unique to this task attempt and yield manifest entries with a file-relative `start`."""
    if (first_page := next(pages, None)) is None:
        return
    partition_id, (fs, root) = TaskContext.get().partitionId(), FileSystem.from_uri(
        store_uri
    )
    filename = f"tokens-{partition_id:06d}-{uuid.uuid4().hex}.dac"
    entries = []
    start = 0
    fs.create_dir(root)
    with fs.open_output_stream(f"{root}/{filename}") as file:
        for doc_table, ids in chain([first_page], pages):
            entries.append(
                {
                    "offset": file.tell(),
                    "n_docs": len(doc_table),
                    "n_tokens": len(ids),
                    "start": start,
                }
            )
            file.write(
                struct.pack(_HEADER_FORMAT, _MAGIC, len(doc_table))
                + doc_table.tobytes()
                + encode(ids)
            )
            start += len(ids)
    yield pa.RecordBatch.from_pylist(
        [
            {"part": np.int32(partition_id), "file": filename, **entry}
            for entry in entries
        ]
    )


def _open_file(store_uri: str, filename: str) -> pa.NativeFile:
    fs, root = FileSystem.from_uri(store_uri)
    return fs.open_input_file(f"{root}/{filename}")


def _open_page_tokens(file: pa.NativeFile, offset: int) -> DacSequence:
    magic, n_docs = struct.unpack(_HEADER_FORMAT, file.read_at(_HEADER_BYTES, offset))
    if magic != _MAGIC:
        raise ValueError(f"no page of tokens starts at byte {offset}")
    tokens_offset = offset + _HEADER_BYTES + n_docs * _DOCUMENT_DTYPE.itemsize
    return DacSequence(lambda start, size: file.read_at(size, tokens_offset + start))


def _decode_page(store_uri: str, page: dict) -> pa.RecordBatch:
    with _open_file(store_uri, page["file"]) as file:
        ids = (
            _open_page_tokens(file, page["offset"])
            .decode()
            .astype(TOKEN_ID_DTYPE, copy=False)
        )
        doc_table_bytes = file.read_at(
            page["n_docs"] * _DOCUMENT_DTYPE.itemsize, page["offset"] + _HEADER_BYTES
        )
    doc_table = np.frombuffer(doc_table_bytes, _DOCUMENT_DTYPE)
    offsets = lengths_to_offsets(doc_table["n_tokens"])
    return pa.record_batch(
        {
            "doc_id": pa.array(doc_table["doc_id"].copy(), mask=~doc_table["has_id"]),
            "start": page["start"] + offsets[:-1],
            "n_tokens": np.diff(offsets),
            "token_ids": binary_column(
                ids.view(np.uint8), offsets * TOKEN_ID_DTYPE.itemsize
            ),
        }
    )


def _lookup_tokens(store_uri: str, requests: pa.Table) -> pa.Table:
    page = requests.slice(0, 1).to_pylist()[0]
    with _open_file(store_uri, page["file"]) as file:
        tokens = _open_page_tokens(file, page["offset"])
        ids = [
            tokens[position - page["start"]]
            for position in requests["position"].to_pylist()
        ]
    return pa.table({"position": requests["position"], "token_id": ids})
