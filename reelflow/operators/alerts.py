"""Buffering storms: one-minute counts of BUFFERING events and alerts.

BUFFERING events are counted per (content_id, region, minute) without
deduplication - a repeated message counts again, as the running job does -
unless the dedup variant is asked for. A storm is a window with at least
30 events; regions and minutes are never added together. Grouping is on
the two columns, never on a concatenated key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelflow import config
from reelflow.operators.ordering import first_by_arrival

ALERT_COLUMNS = ("content_id", "region", "window_start", "window_end", "buffering_count")


def buffering_events(valid: DataFrame) -> DataFrame:
    return valid.where(F.col("event_type") == "BUFFERING")


def minute_windows(df: DataFrame, time_col: str = "event_time",
                   minutes: int = config.ALERT_WINDOW_MINUTES) -> DataFrame:
    w = F.window(F.col(time_col), f"{minutes} minutes")
    return (df.select("*", w.alias("_w")).withColumn("window_start", F.col("_w.start"))
            .withColumn("window_end", F.col("_w.end")).drop("_w"))


def buffering_per_minute(valid: DataFrame, time_col: str = "event_time",
                         minutes: int = config.ALERT_WINDOW_MINUTES) -> DataFrame:
    """BUFFERING records per (content_id, region, tumbling window)."""
    windows = minute_windows(buffering_events(valid).select("content_id", "region", time_col), time_col, minutes)
    return (windows.groupBy("content_id", "region", "window_start", "window_end")
            .agg(F.count(F.lit(1)).alias("buffering_count")).select(*ALERT_COLUMNS))


def storm_alerts(per_minute: DataFrame, threshold: int = config.STORM_THRESHOLD) -> DataFrame:
    """Windows with at least ``threshold`` events: 30 alerts, 29 does not."""
    return per_minute.where(F.col("buffering_count") >= threshold).select(*ALERT_COLUMNS)


def storm_alerts_dedup(valid: DataFrame, threshold: int = config.STORM_THRESHOLD) -> DataFrame:
    """Storm alerts counting each BUFFERING event_id once (its first arrival)."""
    first = first_by_arrival(
        buffering_events(valid).select("event_id", "content_id", "region", "event_time", "record_ts", "offset"),
        ["event_id"])
    return storm_alerts(buffering_per_minute(first.withColumn("event_type", F.lit("BUFFERING"))), threshold)


def storm_episodes(alerts: DataFrame) -> DataFrame:
    """Runs of consecutive alerting minutes per (content_id, region).

    Classic gaps-and-islands: within a run, window_start minus rank minutes
    is constant. Alert rows are few (a storm is rare), so the window per
    (content, region) is small.
    """
    w = Window.partitionBy("content_id", "region").orderBy("window_start")
    islands = alerts.withColumn(
        "_island", F.col("window_start") - F.make_dt_interval(mins=F.row_number().over(w).cast("int")))
    return (islands.groupBy("content_id", "region", "_island")
            .agg(F.min("window_start").alias("episode_start"), F.max("window_end").alias("episode_end"),
                 F.count(F.lit(1)).cast("int").alias("minutes"),
                 F.max("buffering_count").alias("peak_count"),
                 F.sum("buffering_count").alias("total_buffering"))
            .drop("_island"))


def buffering_rate_by_device(valid: DataFrame) -> DataFrame:
    """Per device and UTC hour of event time: valid events, BUFFERING events
    and their share - which clients stall, and when."""
    hourly = (valid.groupBy("device", F.date_trunc("hour", "event_time").alias("hour_start"))
              .agg(F.count(F.lit(1)).alias("events"),
                   F.count(F.when(F.col("event_type") == "BUFFERING", 1)).alias("buffering")))
    return hourly.select("device", "hour_start", "events", "buffering",
                         (F.col("buffering") / F.col("events")).alias("share"))
