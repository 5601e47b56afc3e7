"""Structured Streaming versions of the incremental jobs.

Each job reads files as they land in a folder, keeps its progress in a
checkpoint folder, and can be stopped and restarted at any point without
losing or double-counting input.  ``available_now`` runs process what has
landed and stop, which suits scheduled runs; without it the query keeps
running and picks up new files as they arrive.
"""

from tern.streaming.incremental import (
    access_status_counts_stream,
    ingest_arrival_files_stream,
    plays_per_hour_stream,
    read_ingested_arrivals,
    read_latest,
)

__all__ = [
    "access_status_counts_stream",
    "plays_per_hour_stream",
    "read_ingested_arrivals",
    "read_latest",
]
