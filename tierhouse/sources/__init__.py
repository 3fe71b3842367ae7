"""Readers and writers for exported tables, landing batches, databases and lakehouse tables."""
