"""Mix data sources to target weights using Poisson resampling.

A source's sampling *rate* is its target size in bytes divided by its actual size. Each document's copy
count is drawn from a Poisson distribution with that mean, so the same rule downsamples large sources
and upsamples small ones. The draw is derived from a hash of the document, so it needs no coordination
between tasks and is deterministic across retries and repartitioning.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    explode,
    floor,
    least,
    lit,
    map_from_arrays,
    octet_length,
    row_number,
    sequence,
    shiftrightunsigned,
    sqrt,
    struct,
    try_element_at,
    when,
    xxhash64,
)

from wakeline.functions.workers import register_module_by_value
from wakeline.llm.arrays import to_numpy
from wakeline.llm.resources import compute_partition_count
from wakeline.plans.grouping import aggregate
from wakeline.plans.lookup import LookupTable
from wakeline.plans.scratch import broadcast_if_small, materialize

register_module_by_value(__name__)

MAX_LOCAL_RATE = 16
"""Maximum sampling rate at which a document is replicated in the task that reads it. Does not affect results."""
MAX_COPIES_PER_GROUP = 4096
"""Maximum number of copies of a document shuffled to one task for renumbering. Does not affect results."""

STORED_ORDER = {
    "path_length": "length(input_file_name())",
    "path": "input_file_name()",
    "split": "input_file_block_start()",
    "row": "monotonically_increasing_id()",
}
"""Sort keys for a row's position in the input. Path length is first because file numbers can outgrow their padding."""

_TAIL_STDDEVS = 12
"""Beyond this many standard deviations, the Poisson tail mass is below the resolution of a 53-bit uniform draw."""


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    *,
    exponent: float = 0.5,
    scale: float = 1.0,
    seed: int = 0,
) -> DataFrame:
    """Resample and shuffle `docs` so that each `source` has its target share of `scale` times the input bytes.

    `weights` are normalized over the sources present, and unlisted sources are dropped. Without `weights`,
    each source is weighted by its size raised to `exponent`, which upweights small sources.

    Each row keeps its columns and gains a zero-based `copy` index and a `shuffle_key`, by which the result is
    globally sorted. Existing columns with those names are replaced. Null is treated as a regular source.
    A document's size is its text's byte length plus one, so null and empty texts are included. Rows with the same
    `doc_id` and `text` get the same number of copies. Long texts are replicated or dropped whole, and empty
    input produces an empty result.
    """
    if scale < 0 or any(weight < 0 for weight in (weights or {}).values()):
        raise ValueError("scale and weights must not be negative")
    # Wrap the source in a one-element array to make the join key null-safe.
    rows = docs.select(
        struct("*").alias("doc"), array(col("source").cast("string")).alias("source")
    )
    sizes = rows.groupBy("source").agg(
        F.sum(coalesce(octet_length("doc.text"), lit(0)) + 1).alias("size")
    )
    weighted = materialize(
        sizes.withColumn("weight", _source_weight(weights, exponent))
    )
    total_size, total_weight = (
        total or 0 for total in weighted.selectExpr("sum(size)", "sum(weight)").first()
    )
    bytes_per_weight = scale * total_size / total_weight if total_weight else 0.0
    rates = LookupTable(
        weighted.select(
            "source", (col("weight") * bytes_per_weight / col("size")).alias("rate")
        )
    )

    doc_hash = _document_hash(col("doc.doc_id"), col("doc.text"), seed)
    with_rates = rates.join_to(
        rows.withColumn("identity", doc_hash), ["source"], salt_by=["identity"]
    )
    uniform = shiftrightunsigned("identity", 11) / float(1 << 53)
    with_counts = with_rates.withColumn(
        "n_copies", arrow_udf(_poisson_counts, "BIGINT")(uniform, "rate")
    )
    n_partitions = compute_partition_count(docs.sparkSession, scale * total_size)

    # A small, heavily weighted source is read by only a few tasks, so distribute its replication to avoid skew.
    is_high_rate = col("rate") > MAX_LOCAL_RATE
    replicated = _copies(with_counts.where(~is_high_rate), lit(0), col("n_copies"))
    if not rates.rows.where(is_high_rate).isEmpty():
        replicated = replicated.union(
            _replicate_rows(with_counts.where(is_high_rate), n_partitions)
        )
    keyed = replicated.withColumn(
        "shuffle_key", _shuffle_key(col("identity"), col("copy"))
    )

    # The keys are uniformly distributed, so range partition boundaries are known without sampling.
    partition_id = F.expr(
        f"int(shuffle_key div {min(2**63 // n_partitions + 1, 2**63 - 1)})"
    )
    shuffled = keyed.repartitionById(n_partitions, partition_id).sortWithinPartitions(
        "shuffle_key"
    )
    annotated_doc = (
        col("doc")
        .withField("copy", col("copy"))
        .withField("shuffle_key", col("shuffle_key"))
    )
    return shuffled.select(annotated_doc.alias("doc")).select("doc.*")


def with_stored_order(mixed: DataFrame) -> DataFrame:
    """Select `doc_id`, `text` and the `STORED_ORDER` keys that recover the write order of a mix read from files.

    No shuffle is needed. If the mix has since been reordered, use `restore_shuffle_keys`.
    """
    return mixed.selectExpr(
        "doc_id", "text", *(f"{expr} AS {name}" for name, expr in STORED_ORDER.items())
    )


def restore_shuffle_keys(mixed: DataFrame, seed: int = 0) -> DataFrame:
    """Return `doc_id`, `text` and the recomputed `shuffle_key` for each row of a mix stored without its keys.

    Each document's copies are numbered in one window partition. Hot keys are counted and re-replicated instead.
    """
    doc_hash = _document_hash(col("doc_id"), col("text"), seed)
    rows = mixed.select(
        struct("doc_id", "text").alias("doc"), doc_hash.alias("identity")
    )
    hot_keys = broadcast_if_small(
        rows.groupBy("identity").count().where(col("count") > MAX_COPIES_PER_GROUP)
    )
    copy_index = (
        row_number().over(Window.partitionBy("identity").orderBy("doc.doc_id")) - 1
    )
    numbered = rows.join(hot_keys, "identity", "left_anti").withColumn(
        "copy", copy_index
    )
    if not hot_keys.isEmpty():
        copy_counts = aggregate(
            rows.join(hot_keys, "identity", "left_semi"),
            ["doc", "identity"],
            n_copies="count(*)",
        )
        numbered = numbered.unionByName(
            _replicate_rows(copy_counts, compute_partition_count(mixed.sparkSession, 0))
        )
    return numbered.select(
        "doc.*", _shuffle_key(col("identity"), col("copy")).alias("shuffle_key")
    )


def poisson_quantiles(probabilities: np.ndarray, mean: float) -> np.ndarray:
    """Return the smallest count at which the Poisson CDF exceeds each of the `probabilities`."""
    if mean == 0:
        return np.zeros(len(probabilities), np.int64)
    half_width = _TAIL_STDDEVS * (math.sqrt(mean) + 2)
    counts = np.arange(max(0, int(mean - half_width)), int(mean + half_width))
    # Compute masses relative to the first in log space, since exp(-mean) underflows for large means.
    log_masses = np.concatenate([[0.0], np.cumsum(np.log(mean / counts[1:]))])
    cumulative = np.cumsum(np.exp(log_masses - log_masses.max()))
    return counts[np.searchsorted(cumulative / cumulative[-1], probabilities, "right")]


def _copies(rows: DataFrame, first: Column, end: Column) -> DataFrame:
    """Explode each `doc` and its `identity` into one row per `copy` index in [`first`, `end`)."""
    return rows.select(
        "doc",
        "identity",
        explode(when(first < end, sequence(first, end - 1))).alias("copy"),
    )


def _replicate_rows(rows: DataFrame, n_partitions: int) -> DataFrame:
    """Replicate each row `n_copies` times, repartitioning chunks of about sqrt(`n_copies`) before exploding them."""
    start = col("first")
    n_copies = col("n_copies")
    chunk_size = floor(sqrt(n_copies)) + 1
    chunks = rows.select(
        "doc",
        "identity",
        n_copies,
        explode(sequence(lit(0), n_copies, chunk_size)).alias("first"),
    )
    return _copies(
        chunks.repartition(n_partitions, "identity", start),
        start,
        least(start + chunk_size, n_copies),
    )


def _poisson_counts(uniforms: pa.Array, rates: pa.Array) -> pa.Array:
    draws, means = to_numpy(uniforms), to_numpy(rates)
    counts = np.zeros(len(draws), np.int64)
    for mean in np.unique(means):
        counts[means == mean] = poisson_quantiles(draws[means == mean], mean)
    return pa.array(counts)


def _source_weight(
    weights: Mapping[str | None, float] | None, exponent: float
) -> Column:
    if weights is None:
        return F.pow("size", exponent)
    sources = array(*(array(lit(source).cast("string")) for source in weights)).cast(
        "ARRAY<ARRAY<STRING>>"
    )
    weight_map = map_from_arrays(
        sources, lit([float(weight) for weight in weights.values()])
    )
    return coalesce(try_element_at(weight_map, "source"), lit(0.0))


def _document_hash(doc_id: Column, text: Column, seed: int) -> Column:
    return xxhash64(lit(seed), doc_id, text)


def _shuffle_key(identity: Column, copy: Column) -> Column:
    return shiftrightunsigned(xxhash64(identity, copy.cast("bigint")), 1)
