"""Key columns and schema fragments shared across the library."""

RUN_KEY = ("source_id", "run_id")
"""Identifies a run: one connection to one replication slot. Runs share no state."""

POSITION_COLUMNS = ("seq", "msg_idx")
"""Sort key for a source's captured messages. It is monotonic, whereas LSNs and timestamps can go backwards."""

LOCATION_COLUMNS = (*RUN_KEY, *POSITION_COLUMNS)
"""Locates a message in the capture."""

ENVELOPE_KEY = ("source_id", *POSITION_COLUMNS)
"""Identifies a captured envelope. A replayed envelope has a different key."""

TABLE_KEY = ("schema_name", "table_name")

SOURCE_TABLE_KEY = ("source_id", *TABLE_KEY)

ROW_KEY = (*SOURCE_TABLE_KEY, "key")
"""Identifies the replicated row that a change upserts or deletes."""

MESSAGE_KEY = ("source_id", "stream_seq")
"""Identifies a broker message."""

POSITION_TYPE = "STRUCT<seq BIGINT, msg_idx INT>"
LOCATION_SCHEMA = "source_id STRING, run_id BIGINT, seq BIGINT, msg_idx INT"
ROW_SCHEMA = "source_id STRING, schema_name STRING, table_name STRING, key STRING"
