"""Structured Streaming jobs: bounded-state deduplication and watermarked
hourly counts, written to folders with checkpointed progress."""

from dimforge.streaming.jobs import (
    dedup_stream,
    hourly_counts_stream,
    run_available,
)

__all__ = ["dedup_stream", "hourly_counts_stream", "run_available"]
