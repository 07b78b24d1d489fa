"""Diagnostics over valid events: lateness, repeated messages, id conflicts."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelflow.operators.plays import payload_digest

EVENT_IDENTITY = ("event_type", "user_id", "content_id", "device", "region", "position_seconds",
                  "bitrate_kbps", "event_time")


def _lateness_micros():
    return F.unix_micros("record_ts") - F.unix_micros("event_time")


def late_events(valid: DataFrame, min_lateness: timedelta = timedelta(minutes=30)) -> DataFrame:
    """Valid events whose record time trails their event time by at least
    ``min_lateness`` (repeats included)."""
    seconds = _lateness_micros() / F.lit(1_000_000.0)
    return (valid.select("offset", "event_id", "event_type", "user_id", "content_id", "event_time", "record_ts",
                         seconds.alias("lateness_seconds"))
            .where(F.col("lateness_seconds") >= F.lit(min_lateness.total_seconds())))


def lateness_profile(valid: DataFrame) -> DataFrame:
    """Valid events and plays per whole minute of delay (floor; negative when
    the device clock runs ahead)."""
    minutes = F.floor(_lateness_micros() / F.lit(60_000_000)).cast("bigint")
    return (valid.groupBy(minutes.alias("lateness_minutes"))
            .agg(F.count(F.lit(1)).alias("events"),
                 F.count(F.when(F.col("event_type") == "PLAY", 1)).alias("plays")))


def duplicate_event_report(classified: DataFrame) -> DataFrame:
    """Per event_id with two or more valid copies: how many, how far apart,
    whether their texts are identical, and the first copy's type.

    One aggregation on event_id; texts are compared by digest (min == max).
    """
    valid = classified.where(F.col("reason").isNull()).select(
        "event_id", "event_type", "record_ts", "offset", payload_digest(classified).alias("_digest"))
    grouped = valid.groupBy("event_id").agg(
        F.count(F.lit(1)).alias("copies"),
        F.min("record_ts").alias("first_record_ts"),
        F.max("record_ts").alias("last_record_ts"),
        (F.min("_digest") == F.max("_digest")).alias("identical"),
        F.min(F.struct("record_ts", "offset", "event_type")).alias("_first"))
    return grouped.where(F.col("copies") >= 2).select(
        "event_id", "copies", "first_record_ts", "last_record_ts", "identical",
        F.col("_first.event_type").alias("event_type"))


def event_id_conflicts(valid: DataFrame) -> DataFrame:
    """Event ids shared by valid rows that are different events.

    Rows are the same event when all identity fields match, nulls equal
    (grouping treats nulls as equal). Two aggregations: per (id, identity),
    then per id.
    """
    variants = valid.groupBy("event_id", *EVENT_IDENTITY).agg(F.count(F.lit(1)).alias("_n"))
    per_id = variants.groupBy("event_id").agg(
        F.sum("_n").alias("records"),
        F.count(F.lit(1)).alias("variants"),
        F.sort_array(F.collect_set("event_type")).alias("types"))
    return per_id.where(F.col("variants") >= 2)
