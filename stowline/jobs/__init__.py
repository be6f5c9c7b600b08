"""Batch jobs that write tables. All of them are safe to rerun."""
