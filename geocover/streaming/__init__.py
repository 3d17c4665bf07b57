"""Restartable incremental jobs on Structured Streaming."""
