"""Store the nodes of a neighbour graph as a table partitioned by shard.

Tasks read the shards named in their requests directly, so a search shuffles only the requests, never the index.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from wakeline.functions.workers import register_module_by_value
from wakeline.llm.arrays import to_numpy, run_offsets, mix_hash64
from wakeline.llm.resources import resolve_arrow_uri
from wakeline.plans.scratch import (
    UNENCODED_OPTIONS,
    get_table_path,
    materialize,
    release,
)

register_module_by_value(__name__)


def get_shard_ids(nodes: np.ndarray, n_shards: int) -> np.ndarray:
    """Return the shard id of each node, using the narrowest dtype because it sorts fastest."""
    return ((mix_hash64(nodes).view(np.uint64) >> 32) * n_shards >> 32).astype(
        np.min_scalar_type(n_shards)
    )


def shard_column(node_col: str, n_shards: int) -> Column:
    """Apply `get_shard_ids` to a column of node ids."""

    def compute_shard_ids(nodes: pa.Array) -> pa.Array:
        return pa.array(get_shard_ids(to_numpy(nodes), n_shards), pa.int32())

    return arrow_udf(compute_shard_ids, "INT")(node_col)


def group_by_shard(
    nodes: np.ndarray, n_shards: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Group `nodes` by shard, yielding each shard id with the ascending indices of its nodes."""
    shard_ids = get_shard_ids(nodes, n_shards)
    order = np.argsort(shard_ids, kind="stable")
    return (
        (int(shard_ids[order[start]]), order[start:end])
        for start, end in pairwise(run_offsets(shard_ids[order]))
    )


@dataclass(frozen=True)
class ShardStore:
    """Reader for the `count` shards stored under the URI `folder`."""

    folder: str
    count: int

    def meet(
        self, batches: Iterator[pa.RecordBatch], column: str
    ) -> Iterator[tuple[pa.Table, pa.RecordBatch]]:
        """Pair requests with their shard's table of `node` and `column`, ordered by `node`.

        Requests must be sorted by `shard`. They are streamed, and only one shard is held in memory at a time.
        """
        current_shard = shard_table = None
        for batch in batches:
            shard_ids = to_numpy(batch["shard"])
            for start, end in pairwise(run_offsets(shard_ids)):
                if shard_ids[start] != current_shard:
                    current_shard = shard_ids[start]
                    shard_table = self._read(shard_ids[start], column)
                if shard_table.num_rows:
                    yield shard_table, batch[start:end]

    def _read(self, shard: int, column: str) -> pa.Table:
        filesystem, root = FileSystem.from_uri(self.folder)
        table = pq.read_table(
            f"{root}/shard={shard}",
            columns=["node", column],
            filesystem=filesystem,
            use_threads=False,
        )
        return (
            table.sort_by("node")
            .slice(0, table.num_rows - table["node"].null_count)
            .combine_chunks()
        )


@contextmanager
def stored_shards(nodes: DataFrame, count: int) -> Iterator[ShardStore]:
    """Materialize `nodes` as `count` shards in shared storage and release them on exit.

    Each shard gets a placeholder row with a null node, so empty shards have a directory and a missing one is an error.
    """
    spark = nodes.sparkSession
    sharded = nodes.select(
        "node", "vector", "links", shard_column("node", count).alias("shard")
    )
    padded = sharded.unionByName(
        spark.range(count).toDF("shard"), allowMissingColumns=True
    )
    materialized = materialize(
        padded.repartition("shard"), "shard", options=UNENCODED_OPTIONS
    )
    try:
        yield ShardStore(resolve_arrow_uri(spark, get_table_path(materialized)), count)
    finally:
        release(materialized)
