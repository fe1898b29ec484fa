"""Structured Streaming jobs.

Each job is a single query with one checkpoint and idempotent sinks, so a restart neither loses nor
duplicates data. No job sets a watermark, because late data must still be processed.
"""
