"""Batch jobs that write to a lakehouse. Each is safe to rerun after a failure."""
