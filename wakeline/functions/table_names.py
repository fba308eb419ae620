"""Names of the replicated tables, and a predicate to filter by them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, lit

TableName = tuple[str, str]
"""A (schema, table) pair. Both names are case- and whitespace-sensitive."""

EVENTS_TABLE: TableName = ("public", "events")
ACCOUNTS_TABLE: TableName = ("billing", "accounts")
PAYMENTS_TABLE: TableName = ("billing", "payments")


def is_table(*tables: TableName) -> Column:
    """Check whether an envelope belongs to one of `tables`."""
    matches = lit(False)
    for schema_name, table_name in tables:
        matches |= (col("schema_name") == schema_name) & (
            col("table_name") == table_name
        )
    return matches
