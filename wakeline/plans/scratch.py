"""Materialize intermediate tables in the cluster's shared checkpoint directory.

A result that several plans read is written once as Parquet. Unlike a cache, it survives
executor loss, and each reader still gets column pruning and predicate pushdown.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps
from inspect import signature
from typing import ParamSpec, TypeVar
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import broadcast

from wakeline.errors import MissingSharedDirectoryError
from wakeline.sources import files

BROADCAST_BYTES_SETTING = "spark.wakeline.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 32 * 1024 * 1024

UNENCODED_OPTIONS = {"compression": "none", "parquet.enable.dictionary": "false"}
"""Parquet options that make a table's size on disk reflect its size in memory."""

# These columns are nearly unique per event, so dictionary encoding costs time and saves no space.
_HIGH_CARDINALITY_COLUMNS = ("seq", "lsn", "xid", "data", "captured_at")

COMPRESSED_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    **{
        f"parquet.enable.dictionary#{name}": "false"
        for name in _HIGH_CARDINALITY_COLUMNS
    },
}
"""Parquet options that compress payloads much better than the defaults, at little extra CPU cost."""

Arguments = ParamSpec("Arguments")
Result = TypeVar("Result")

_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)
_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Name a folder that nothing else uses, inside the one set as `spark.checkpoint.dir`."""
    return f"{_get_checkpoint_dir(spark)}/wakeline-{label}-{uuid.uuid4().hex}"


def materialize(
    rows: DataFrame, *partition_by: str, options: Mapping[str, str] | None = None
) -> DataFrame:
    """Eagerly write `rows` to a scratch table with the given Parquet `options` and read it back, truncating lineage."""
    return _write_scratch_table(
        rows,
        rows.write.partitionBy(*partition_by).options(**options or {}),
        _scope.get(),
    )


def materialize_and_clean_up(
    spark: SparkSession, build: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of `build`, then delete the intermediate scratch tables that it created."""
    outer_scope = _scope.get()
    with scratch_scope(spark):
        rows = build()
        return _write_scratch_table(rows, rows.write, outer_scope)


def get_table_path(table: DataFrame) -> str:
    """Return the storage path of a table returned by `materialize`."""
    return _folders[table]


def release(*tables: DataFrame) -> None:
    """Delete tables returned by `materialize`. They must not be read afterwards."""
    for table in tables:
        files.remove(table.sparkSession, _folders.pop(table))


def materialize_and_check_size(rows: DataFrame) -> tuple[DataFrame, bool]:
    """Materialize `rows`, returning the table and whether it is small enough to broadcast."""
    # These tables are usually small, so one file per shuffle partition would be mostly Parquet footer overhead.
    spark = rows.sparkSession
    n_partitions = max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")) // 16,
    )
    materialized = _write_scratch_table(
        rows,
        rows.coalesce(n_partitions).write.options(**UNENCODED_OPTIONS),
        _scope.get(),
    )
    return materialized, fits_broadcast(spark, _folders[materialized])


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Materialize the lookup side of a join and add a broadcast hint if it is small enough.

    A larger table falls back to a shuffle join. Both sides then read directly from an exchange, which
    adaptive query execution requires to split skewed partitions. Use `LookupTable` when both a large
    table and hot keys are expected.
    """
    materialized, is_small = materialize_and_check_size(rows)
    return broadcast(materialized) if is_small else materialized


def fits_broadcast(spark: SparkSession, path: str) -> bool:
    """Return whether the table at `path`, written with `UNENCODED_OPTIONS`, is within the broadcast threshold."""
    return files.get_stored_bytes(spark, path) <= int(
        spark.conf.get(BROADCAST_BYTES_SETTING, str(DEFAULT_BROADCAST_BYTES))
    )


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete scratch tables created inside the block when it exits, rather than at application shutdown."""
    scope_dir = new_scratch_path(spark, "scope")
    token = _scope.set(scope_dir)
    try:
        yield
    finally:
        _scope.reset(token)
        files.remove(spark, scope_dir)


def releases_scratch(job: Callable[Arguments, Result]) -> Callable[Arguments, Result]:
    """Decorate `job` to run in a `scratch_scope`.

    Its first argument must be a DataFrame, and its result must depend only on durably stored data.
    """

    @wraps(job)
    def wrapper(*args: Arguments.args, **kwargs: Arguments.kwargs) -> Result:
        with scratch_scope(signature(job).bind(*args, **kwargs).args[0].sparkSession):
            return job(*args, **kwargs)

    return wrapper


def _write_scratch_table(
    rows: DataFrame, writer: DataFrameWriter, scope_dir: str | None
) -> DataFrame:
    spark = rows.sparkSession
    path = (
        f"{scope_dir}/{uuid.uuid4().hex}"
        if scope_dir
        else new_scratch_path(spark, "table")
    )
    writer.parquet(path)
    if not scope_dir:
        file_system, hadoop_path = files.resolve_hadoop_path(spark, path)
        file_system.deleteOnExit(hadoop_path)
    materialized = spark.read.schema(rows.schema).parquet(path)
    _folders[materialized] = path
    return materialized


def _get_checkpoint_dir(spark: SparkSession) -> str:
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not context.master.startswith("local"):
        raise MissingSharedDirectoryError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="wakeline-"))
    return context.getCheckpointDir()
