"""The dry-run log: one JSON line per envelope, partitioned by source."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from wakeline.columns import (
    ENVELOPE_KEY,
    LOCATION_COLUMNS,
    LOCATION_SCHEMA,
    POSITION_COLUMNS,
)
from wakeline.plans.grouping import aggregate
from wakeline.plans.lookup import LookupTable
from wakeline.plans.parallel import run_concurrently
from wakeline.plans.pruning import build_range_predicate
from wakeline.plans.scratch import COMPRESSED_OPTIONS, materialize
from wakeline.plans.timeline import add_running_aggregates, running_count, running_sum
from wakeline.sinks.batches import BatchLog
from wakeline.sinks.tables import PartitionLayout, claim_table_path, folder_name_expr
from wakeline.sources import files
from wakeline.sources.tables import create_empty_df

_SOURCE_FOLDER_EXPR = folder_name_expr("source_id")
_LINES_SCHEMA = "source_folder STRING, batch_id BIGINT, part BIGINT, block BIGINT, place BIGINT, line STRING"
_BLOCK_KEY = ("source_folder", "batch_id", "part", "block")
"""Identifies a file split, which is read by a single task."""
_STATIC_OVERWRITE_OPTIONS = {
    "partitionOverwriteMode": "static",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
}


class TextLog:
    """An append-only UTF-8 text log under `output/log`.

    Sorted by path, a source's files contain its lines in order, without duplicates. The table `output/logged` maps
    each line to its envelope. A batch is first written to `output/staged` and only moved into the log on commit,
    so any program can read or tail the files without seeing lines from an aborted attempt.
    """

    def __init__(self, spark: SparkSession, output: str) -> None:
        self._spark = spark
        self._output = output
        self._path = f"{output}/log"
        self.logged = BatchLog(spark, f"{output}/logged", LOCATION_SCHEMA)
        self._staged_envelopes = BatchLog(
            spark, f"{output}/staged/logged", LOCATION_SCHEMA
        )
        self._staged_here: set[int] = set()

    def append(self, envelopes_df: DataFrame) -> None:
        """Append a new batch with the `payload` of each envelope that has not been logged yet."""
        batch_id = self.logged.next_batch_id()
        if batch_id:
            self.commit(batch_id - 1)
            existing_df = self.logged.read().where(
                build_range_predicate(envelopes_df, "source_id", "seq")
            )
            envelopes_df = materialize(
                envelopes_df.select(*LOCATION_COLUMNS, "payload").join(
                    existing_df, list(ENVELOPE_KEY), "left_anti"
                )
            )
            if envelopes_df.isEmpty():
                return
        self.stage(envelopes_df, batch_id)
        self.commit(batch_id)

    def stage(self, envelopes_df: DataFrame, batch_id: int) -> None:
        """Write a batch to the staging directory, overwriting any previous attempt."""
        claim_table_path(self._spark, f"{self._output}/staged/log")
        partition_exprs = {
            "source_folder": _SOURCE_FOLDER_EXPR,
            "batch": f"'{batch_id:012}'",
        }
        layout = PartitionLayout(partition_exprs, POSITION_COLUMNS, files_in_order=True)
        lines_df = layout.arrange(
            envelopes_df.select("source_id", *POSITION_COLUMNS, "payload")
        ).select(*layout.columns, "payload")
        writer = (
            lines_df.write.partitionBy(*layout.columns)
            .options(**_STATIC_OVERWRITE_OPTIONS)
            .mode("overwrite")
        )
        run_concurrently(
            self._spark,
            lambda: writer.text(self._staged_lines(batch_id)),
            lambda: self._staged_envelopes.write(envelopes_df, batch_id),
            lambda: claim_table_path(self._spark, self._path),
            lambda: claim_table_path(self._spark, f"{self._output}/logged"),
        )
        self._staged_here.add(batch_id)

    def commit(self, batch_id: int) -> None:
        """Move a staged batch into the log. Idempotent: a retry completes an interrupted move or is a no-op."""
        files.move_into(
            self._spark,
            self._staged_envelopes.folder(batch_id),
            self.logged.folder(batch_id),
        )
        files.move_into(self._spark, self._staged_lines(batch_id), self._path)
        if batch_id in self._staged_here:
            files.remove(self._spark, self._staged_lines(batch_id))
            self._staged_here.remove(batch_id)

    def lines(self) -> DataFrame:
        """Return every `line` of the log with its `source_folder`."""
        return self._placed_lines().select("source_folder", "line")

    def numbered_lines(self) -> DataFrame:
        """Return every `line` of the log with its envelope's location and its `line_no` within its source."""
        raw_lines_df = materialize(self._placed_lines(), options=COMPRESSED_OPTIONS)
        # `place` is consecutive within a split, so lines are numbered in place with an offset from the preceding splits.
        splits_df = aggregate(
            raw_lines_df, _BLOCK_KEY, n_lines="count(*)", last_place="max(place)"
        )
        cumulative_df = add_running_aggregates(
            materialize(splits_df),
            _BLOCK_KEY[:1],
            _BLOCK_KEY[1:],
            last_no=running_sum(col("n_lines")),
        )
        offset_lookup = LookupTable(
            cumulative_df.selectExpr(*_BLOCK_KEY, "last_no - last_place AS shift")
        )
        lines_df = offset_lookup.join_to(
            raw_lines_df, _BLOCK_KEY, salt_by=["place"]
        ).withColumn("line_no", expr("place + shift"))
        logged_df = self.logged.read().selectExpr(
            "*", f"{_SOURCE_FOLDER_EXPR} AS source_folder"
        )
        envelopes_df = add_running_aggregates(
            logged_df,
            ["source_folder"],
            ["batch_id", *POSITION_COLUMNS],
            line_no=running_count(),
        )
        return envelopes_df.join(lines_df, ["source_folder", "line_no"]).select(
            *LOCATION_COLUMNS, "line_no", "line"
        )

    def _staged_lines(self, batch_id: int) -> str:
        return f"{self._output}/staged/log/{batch_id}"

    def _placed_lines(self) -> DataFrame:
        if not files.exists(self._spark, self._path):
            return create_empty_df(self._spark, _LINES_SCHEMA)

        def extract_from_path(pattern: str) -> str:
            return f"regexp_extract(_metadata.file_path, '.*/{pattern}')"

        return self._spark.read.text(
            self._path, lineSep="\n", recursiveFileLookup=True
        ).selectExpr(
            f"{extract_from_path('source_folder=([^/]+)')} AS source_folder",
            f"bigint({extract_from_path('batch=([0-9]+)')}) AS batch_id",
            f"bigint({extract_from_path('part-([0-9]+)')}) AS part",
            "_metadata.file_block_start AS block",
            "monotonically_increasing_id() AS place",
            "value AS line",
        )
