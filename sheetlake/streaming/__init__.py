"""Structured Streaming versions of the lake's incremental jobs."""
