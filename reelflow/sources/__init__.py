"""Readers for the record tables, dump folders and streaming sources."""

from reelflow.sources.tables import (
    catalog_records,
    dump_lines,
    playback_records,
    read_table,
    view_requests,
)

__all__ = ["catalog_records", "dump_lines", "playback_records", "read_table", "view_requests"]
