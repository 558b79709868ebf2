"""Batch jobs: each reads a data folder, applies operators, and writes or returns the result."""
