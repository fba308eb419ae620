"""Landing directories that expose batch data as a streaming source."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from wakeline.plans.parallel import repartition_if_small
from wakeline.plans.scratch import COMPRESSED_OPTIONS
from wakeline.sources import files
from wakeline.sources.tables import Table

ROW_GROUP_BYTES = 4 * 1024 * 1024
"""Each row group is read by one task, so small row groups let all cores read a batch of a few large files in parallel."""


class Inbox:
    """A landing directory under `output` from which a job streams the files of one table."""

    def __init__(self, spark: SparkSession, table: Table, output: str) -> None:
        self._spark = spark
        self._table = table
        self._path = f"{output}/inbox/{table.name}"

    def land(self, df: DataFrame) -> DataFrame:
        """Publish `df` atomically as a new subdirectory and return a streaming DataFrame over the whole inbox."""
        dir_name = uuid.uuid4().hex
        writer = repartition_if_small(df, *self._table.identity).write.options(
            **COMPRESSED_OPTIONS
        )
        writer.option("parquet.block.size", ROW_GROUP_BYTES).parquet(
            f"{self._path}_staged/{dir_name}"
        )
        files.move_into(
            self._spark, f"{self._path}_staged/{dir_name}", f"{self._path}/{dir_name}"
        )
        return self._table.stream(self._spark, f"{self._path}/*")
