"""Sinks for any Hadoop-compatible file system: idempotent append outputs, state tables and scratch storage."""
