"""Change-data capture for PostgreSQL logical replication, as Spark jobs."""

__version__ = "0.1.0"
