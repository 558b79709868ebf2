"""Readers and writers: input tables, CSV exports, job outputs and scratch tables."""
