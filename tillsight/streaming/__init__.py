"""Structured Streaming jobs that update tables as invoice lines, files and scores arrive."""
