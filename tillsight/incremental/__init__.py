"""Persisted tables that are updated incrementally, without a full rebuild.

Incoming lines are first written to a deduplicated table, whose batches feed all downstream
tables. Ingestion is therefore idempotent: redelivering rows or restarting at any point produces
the same tables. Batch and streaming jobs share these classes.
"""
