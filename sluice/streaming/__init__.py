"""Structured Streaming versions of the dataflow."""

from sluice.streaming.ingest import ingested, latest_counts, read_stream, start_ingest, start_reject_counts

__all__ = ["ingested", "latest_counts", "read_stream", "start_ingest", "start_reject_counts"]
