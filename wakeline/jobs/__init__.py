"""Batch jobs that write their results under an output directory and are safe to rerun."""
