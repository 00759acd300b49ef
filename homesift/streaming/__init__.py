"""Structured Streaming jobs that read snapshots or raw records from landing folders."""
