"""Helpers for building input tables from row dictionaries."""

import json
from datetime import timedelta

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tests.wire import WEEK_START


def create_arrow_table(table, rows):
    return pa.Table.from_pylist(rows, to_arrow_schema(StructType.fromDDL(table.schema)))


def create_df(spark, table, rows):
    """Create a DataFrame with the table's schema, filling missing columns with null."""
    return spark.createDataFrame(create_arrow_table(table, rows), table.schema)


def store(data_dir, table, rows):
    pq.write_table(create_arrow_table(table, rows), table.path_in(str(data_dir)))


def make_broker_message(
    stream_seq, lsn, op, row, *, old_row=None, table="billing.accounts", hours=0
):
    """Build a broker table row with a CDC envelope as its payload."""
    schema_name, table_name = table.split(".")
    envelope = {
        "lsn_hex": f"0/{lsn:X}",
        "op": op,
        "schema": schema_name,
        "table": table_name,
        "rel_id": 1,
        "row": row,
    }
    return {
        "source_id": "shop",
        "stream_seq": stream_seq,
        "subject": f"cdc.{table}",
        "payload": json.dumps(envelope | ({"old_row": old_row} if old_row else {})),
        "published_at": WEEK_START + timedelta(hours=hours),
    }
