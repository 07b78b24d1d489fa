"""reelflow: playback analytics for a video-on-demand service, on Spark.

The package turns a raw topic of playback events (JSON text, possibly dirty)
and a content-catalog changelog into dead letters, deduplicated view counts,
trending windows, buffering-storm alerts and viewing sessions. Every job is a
DataFrame function, so the same logic serves batch tables and Structured
Streaming micro-batches.

Subpackages:

* ``sources``   - readers for the record tables and topic-dump folders.
* ``functions`` - column-level helpers: tolerant/strict JSON decoding,
  ISO-8601 instants, JSON message encoding.
* ``operators`` - DataFrame -> DataFrame jobs (validation, dedup, views,
  catalog, trending, alerts, sessions, replay, lateness, stream-time rules).
* ``plans``     - named queries ``(spark, folder) -> DataFrame`` that wire
  sources to operators, plus DuckDB reference SQL used by the tests.
* ``streaming`` - Structured Streaming jobs with checkpointed, idempotent
  per-batch outputs.
"""

__all__ = ["config"]
