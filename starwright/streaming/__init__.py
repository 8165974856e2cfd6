"""Continuous ingestion of landing files into the typed line store."""

from starwright.streaming.feed_stream import (
    compact_line_store, read_line_store, stream_feed_to_master,
)

__all__ = ["stream_feed_to_master", "read_line_store", "compact_line_store"]
