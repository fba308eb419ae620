"""Idempotent table writes that make jobs safe to rerun."""

from __future__ import annotations

import random
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import expr

from wakeline.columns import POSITION_COLUMNS
from wakeline.errors import UnmanagedDirectoryError
from wakeline.plans.pruning import build_range_predicate
from wakeline.sources import files


def folder_name_expr(column: str) -> str:
    """Return SQL for a portable directory name: the value itself if it is safe, else a sanitized prefix and a hash."""
    sanitized = f"left(regexp_replace({column}, '[^A-Za-z0-9_.-]', '_'), 100)"
    return f"if({column} = {sanitized} AND {column} != '', {column}, concat({sanitized}, '~', hex(xxhash64({column}))))"


@dataclass(frozen=True)
class PartitionLayout:
    """The physical layout of a table: partition columns as SQL expressions, and the sort order within each partition.

    The partition columns are derived, and the original values stay in the files, because subjects and
    table names can contain characters that are unsafe in directory names. Each task writes its own sorted
    files without a shuffle. With `files_in_order`, the rows are repartitioned by range first, so that each
    directory has few files and their names follow the sort order.
    """

    columns: Mapping[str, str] = field(default_factory=dict)
    order: Sequence[str] = ()
    files_in_order: bool = False

    def arrange(self, df: DataFrame) -> DataFrame:
        """Add the partition columns and sort `df` for writing. A large table partition is always spread across tasks."""
        if not self.columns:
            return df
        output_df = df.withColumns(
            {name: expr(sql) for name, sql in self.columns.items()}
        )
        if self.files_in_order:
            output_df = output_df.repartitionByRange(*self.columns, *self.order)
        return output_df.sortWithinPartitions(*self.columns, *self.order)

    def writer(self, df: DataFrame) -> DataFrameWriter:
        """Return a writer that writes `df` in this layout."""
        return self.arrange(df).write.partitionBy(*self.columns)


UNPARTITIONED = PartitionLayout()
BY_SUBJECT = PartitionLayout(
    {"subject_folder": folder_name_expr("subject")},
    order=("source_id", *POSITION_COLUMNS),
)
BY_SUBJECT_IN_ORDER = replace(BY_SUBJECT, files_in_order=True)
BY_TABLE = PartitionLayout(
    {
        "schema_folder": folder_name_expr("schema_name"),
        "table_folder": folder_name_expr("table_name"),
    }
)


def claim_table_path(spark: SparkSession, path: str) -> None:
    """Mark `path` as managed by this library before the first write. Raise if it already exists without a marker."""
    parent, _, name = path.rpartition("/")
    file_system, marker_path = files.resolve_hadoop_path(
        spark, f"{parent}/_wakeline.{name}"
    )
    if not file_system.exists(marker_path):
        if files.exists(spark, path):
            raise UnmanagedDirectoryError(
                f"{path} was not created by this job; choose another output folder"
            )
        file_system.create(marker_path).close()


def replace_table(
    df: DataFrame,
    path: str,
    layout: PartitionLayout = UNPARTITIONED,
    partition: str | None = None,
) -> DataFrame:
    """Overwrite a derived table, or one `partition` such as `day=1`, with `df`, and read the result back."""
    claim_table_path(df.sparkSession, path)
    target_path = f"{path}/{partition}" if partition else path
    layout.writer(df).mode("overwrite").option(
        "partitionOverwriteMode", "static"
    ).parquet(target_path)
    return read_with_schema_of(df, target_path)


def append_missing(
    df: DataFrame,
    path: str,
    key: Sequence[str],
    layout: PartitionLayout = UNPARTITIONED,
) -> DataFrame:
    """Append the rows whose `key` is not in the table, creating the table if needed, and return the full table.

    Existing data is never rewritten, so a rerun adds no duplicates and completes an interrupted write.
    `key` must start with a source and a position column. Only the range that `df` spans is read for each source.
    """
    if files.exists(df.sparkSession, path):
        existing_df = read_with_schema_of(df, path).where(
            build_range_predicate(df, *key[:2])
        )
        new_df = df.join(existing_df.select(*key), list(key), "left_anti").select(
            *df.columns
        )
    else:
        new_df = df
    # A distinct attempt ID prevents this write from committing files left pending by a killed attempt.
    writer = layout.writer(new_df).option(
        "mapreduce.job.application.attempt.id", random.randrange(2**31)
    )
    writer.mode("append").parquet(path)
    return read_with_schema_of(df, path)


def read_with_schema_of(df: DataFrame, path: str) -> DataFrame:
    """Read the table at `path` with the schema and column order of `df`."""
    return (
        df.sparkSession.read.schema(df.schema)
        .parquet(path)
        .selectExpr(*(f"`{name}`" for name in df.columns))
    )
