"""Structured Streaming jobs. Each resumes from its output directory and processes batches idempotently."""
