"""Structured Streaming jobs that keep tables and metrics current as files land."""
