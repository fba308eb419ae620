"""Input table definitions with explicit schemas. Schemas are never inferred from the data."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wakeline.errors import SchemaMismatchError


@dataclass(frozen=True)
class Table:
    """A Parquet table with a fixed DDL `schema`. The `identity` columns form its deduplication key."""

    name: str
    schema: str
    identity: tuple[str, ...]

    def path_in(self, data_dir: str) -> str:
        """Return the table's path under the input data directory."""
        return f"{data_dir}/{self.name}.parquet"

    def load(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the table from the input data directory."""
        return self.read(spark, self.path_in(data_dir))

    def read(self, spark: SparkSession, path: str) -> DataFrame:
        """Read the table from the Parquet file or directory at `path`."""
        return spark.read.schema(self.schema).parquet(path)

    def read_checked(self, spark: SparkSession, path: str) -> DataFrame:
        """Read the table, raising on missing or mistyped columns that would otherwise be read as null."""
        actual_types = dict(spark.read.parquet(path).dtypes)
        mismatches = [
            f"{field.name} should be {field.dataType.simpleString()} but is {actual_types.get(field.name, 'missing')}"
            for field in StructType.fromDDL(self.schema)
            if actual_types.get(field.name) != field.dataType.simpleString()
        ]
        if mismatches:
            raise SchemaMismatchError(f"{self.name} at {path}: {'; '.join(mismatches)}")
        return self.read(spark, path)

    def stream(
        self, spark: SparkSession, path: str, max_files_per_batch: int | None = None
    ) -> DataFrame:
        """Read the files that land in `path` as a stream, oldest first."""
        reader = spark.readStream.schema(self.schema)
        if max_files_per_batch:
            reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
        return reader.parquet(path)


def create_empty_df(spark: SparkSession, schema: str | StructType) -> DataFrame:
    """Create an empty DataFrame. The filter lets the optimizer detect that it is empty and eliminate joins with it."""
    return spark.createDataFrame([], schema).where("false")


WAL_EVENTS = Table(
    "wal_events",
    "source_id STRING, run_id BIGINT, seq BIGINT, kind STRING, xid BIGINT, lsn BIGINT, data BINARY, "
    "captured_at TIMESTAMP",
    identity=("source_id", "seq"),
)
CONNECTORS = Table(
    "connectors",
    "source_id STRING, slot_name STRING, publication_name STRING, broker_url STRING, subject_prefix STRING, "
    "dlq_subject STRING, max_payload_bytes STRING, oversized_policy STRING, log_envelope STRING, "
    "max_attempts STRING, retry_initial_ms STRING, retry_max_ms STRING, wal_keep_bytes BIGINT, "
    "slot_created_at TIMESTAMP, snapshot_lsn BIGINT",
    identity=("source_id",),
)
BROKER_MESSAGES = Table(
    "broker_messages",
    "source_id STRING, stream_seq BIGINT, subject STRING, payload STRING, published_at TIMESTAMP",
    identity=("source_id", "stream_seq"),
)
LOG_LINES = Table(
    "log_lines",
    "source_id STRING, line_seq BIGINT, line_text STRING",
    identity=("source_id", "line_seq"),
)
SNAPSHOT_ROWS = Table(
    "snapshot_rows",
    "source_id STRING, id STRING, correlation_id STRING, kind STRING, claim_uri STRING, claim_meta STRING, "
    "created_at TIMESTAMP",
    identity=("source_id", "id"),
)
CLAIM_OBJECTS = Table(
    "claim_objects",
    "uri STRING, size_bytes BIGINT, checksum STRING, stored_at TIMESTAMP",
    identity=("uri", "size_bytes", "checksum", "stored_at"),
)
SLOT_SAMPLES = Table(
    "slot_samples",
    "source_id STRING, sampled_at TIMESTAMP, active BOOLEAN, current_lsn STRING, restart_lsn STRING, "
    "confirmed_flush_lsn STRING",
    identity=("source_id", "sampled_at"),
)
PUBLICATION_TABLES = Table(
    "publication_tables",
    "source_id STRING, schema_name STRING, table_name STRING",
    identity=("source_id", "schema_name", "table_name"),
)
SUBSCRIPTIONS = Table(
    "subscriptions",
    "consumer_id BIGINT, source_id STRING, filter_subject STRING",
    identity=("consumer_id",),
)
