"""Structured Streaming jobs of the playback analytics application."""
