"""Sinks for output tables, state tables persisted across batches, and message brokers."""
