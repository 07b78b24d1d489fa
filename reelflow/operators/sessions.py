"""Viewing sessions: a user's events with no gap over 30 minutes.

Per user, events in event-time order form a session until the gap to the
previous event exceeds the inactivity gap (exactly 30 minutes does not
split). Event types do not matter: a STOP does not end a session.

Events are first reduced to one interval per user and minute, within which
no gap can be too long. Only intervals are put in order and merged, so a
shared account that sends a large share of all events costs one row a minute.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelflow import config
from reelflow.operators.ordering import first_by_arrival

SESSION_COLUMNS = ("user_id", "session_start", "session_end", "duration_seconds", "event_count",
                   "last_content_id")
#: An interval of activity; ``last_event_id`` settles which of two intervals with the same end has the last content.
INTERVAL = ("user_id string, session_start timestamp, session_end timestamp, event_count bigint, last_event_id string, "
            "last_content_id string")


def first_arrivals(valid: DataFrame) -> DataFrame:
    """Valid events of all types, one per event_id (its first arrival)."""
    events = valid.select("event_id", "user_id", "content_id", "event_time", "record_ts", "offset")
    return first_by_arrival(events, ["event_id"])


def minute_intervals(events: DataFrame) -> DataFrame:
    """One interval per user and minute of ``events`` (user_id, event_id, content_id, event_time)."""
    last = F.max(F.struct("event_time", "event_id", "content_id")).alias("_last")
    return (events.groupBy("user_id", F.date_trunc("minute", "event_time").alias("_minute"))
            .agg(F.min("event_time").alias("session_start"), F.count(F.lit(1)).alias("event_count"), last)
            .select("user_id", "session_start", F.col("_last.event_time").alias("session_end"), "event_count",
                    F.col("_last.event_id").alias("last_event_id"), F.col("_last.content_id").alias("last_content_id")))


def merge_intervals(intervals: DataFrame, gap_minutes: int = config.SESSION_GAP_MINUTES) -> DataFrame:
    """Join the intervals of each user that overlap or are at most ``gap_minutes`` apart; merged ones can be merged again."""
    by_start = Window.partitionBy("user_id").orderBy("session_start", "session_end")
    before = F.max("session_end").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    is_new = before.isNull() | (F.col("session_start") - before > F.expr(f"INTERVAL {gap_minutes} MINUTES"))
    merged_into = F.max("_new").over(by_start.rowsBetween(Window.unboundedPreceding, 0))
    return (intervals.withColumn("_new", F.when(is_new, F.col("session_start"))).withColumn("_start", merged_into)
            .groupBy("user_id", F.col("_start").alias("session_start"))
            .agg(F.sum("event_count").alias("event_count"),
                 F.max(F.struct("session_end", "last_event_id", "last_content_id")).alias("_last"))
            .select("user_id", "session_start", "_last.session_end", "event_count", "_last.last_event_id", "_last.last_content_id"))


def with_duration(merged: DataFrame) -> DataFrame:
    """Merged intervals as sessions."""
    duration = (F.unix_micros("session_end") - F.unix_micros("session_start")) / F.lit(1_000_000.0)
    return merged.withColumn("duration_seconds", duration).select(*SESSION_COLUMNS)


def sessions(events: DataFrame, gap_minutes: int = config.SESSION_GAP_MINUTES) -> DataFrame:
    """Sessions of ``events`` (user_id, event_id, content_id, event_time); the gap is a minute at least."""
    return with_duration(merge_intervals(minute_intervals(events), gap_minutes))


def session_length_profile(sessions_df: DataFrame, bucket_minutes: int = 5) -> DataFrame:
    """Sessions per duration bucket (whole ``bucket_minutes`` steps): how
    many sessions, events and distinct users, to size the inactivity gap."""
    bucket = (F.floor(F.col("duration_seconds") / F.lit(60.0 * bucket_minutes)) * bucket_minutes).cast("int")
    return (sessions_df.groupBy(bucket.alias("duration_minutes"))
            .agg(F.count(F.lit(1)).alias("sessions"), F.sum("event_count").alias("events"),
                 F.countDistinct("user_id").alias("users")))
