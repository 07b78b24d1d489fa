"""What the running job publishes: stream time, grace and update streams.

The streaming application advances a *stream time* record by record: the
largest event time among the relevant events that have arrived so far,
the current one included (arrival order is ``record_ts``, then ``offset``).
A window accepts an event only while ``window_end + grace > stream time``;
a later event is dropped from that window but counts everywhere else.

These functions compute the same outcome over a table of arrived events,
so a replay, a backfill or a test can see exactly what the job publishes.
Stream time is a running max in arrival order, computed without a global
sort (see ``ordering.running_max``); each micro-batch of the streaming jobs
uses the same functions with the stream time carried over from the
previous batch (``initial``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelflow import config
from reelflow.operators.alerts import ALERT_COLUMNS, buffering_events, minute_windows
from reelflow.operators.ordering import materialize, running_count, running_max
from reelflow.operators.trending import hopping_windows


def _minutes(n: int) -> Column:
    return F.expr(f"INTERVAL {n} MINUTES")


def with_stream_time(events: DataFrame, time_col: str = "event_time", initial=None,
                     out_col: str = "stream_time") -> DataFrame:
    """Add the stream time at each event's arrival (itself included).

    ``initial`` is a stream time carried in from earlier input (a timestamp
    or None).
    """
    timed = running_max(events, time_col, out_col)
    if initial is not None:
        timed = timed.withColumn(out_col, F.greatest(F.col(out_col), F.lit(initial).cast("timestamp")))
    return timed


# --- trending under the 180-minute grace ---------------------------------

def counted_play_windows(unique: DataFrame, grace_minutes: int = config.TRENDING_GRACE_MINUTES,
                         initial=None, checkpoint: bool = True) -> DataFrame:
    """Every (unique play, hopping window) in which the play counts.

    Columns: offset, event_id, content_id, event_time, record_ts,
    stream_time, window_start, window_end. ``checkpoint`` cuts the lineage
    before and after the stream time; callers whose input is already persisted (a
    streaming micro-batch) can skip it.
    """
    plays = unique.select("offset", "event_id", "content_id", "event_time", "record_ts")
    if checkpoint:  # before the stream time too, which reads the plays twice
        timed = materialize(with_stream_time(materialize(plays), initial=initial))
    else:
        timed = with_stream_time(plays, initial=initial)
    windows = hopping_windows(timed)
    return windows.where(F.col("window_end") + _minutes(grace_minutes) > F.col("stream_time"))


def windows_counted(event_time: Column, stream_time: Column,
                    grace_minutes: int = config.TRENDING_GRACE_MINUTES,
                    size_minutes: int = config.TRENDING_SIZE_MINUTES) -> Column:
    """How many of a play's hopping windows still accept it (0 to 10).

    The windows end at m + 1, ..., m + 10 minutes (m = the play's minute);
    a window counts while its end exceeds stream_time - grace. With x the
    number of minutes from m to stream_time - grace, the ends at m + j with
    j > x count: 10 - clamp(floor(x), 0, 10).
    """
    minute = F.date_trunc("minute", event_time)
    limit = stream_time - _minutes(grace_minutes)
    x = (F.unix_micros(limit) - F.unix_micros(minute)) / F.lit(60_000_000)
    return (F.lit(size_minutes) - F.least(F.greatest(F.floor(x), F.lit(0)), F.lit(size_minutes))).cast("int")


def grace_dropped_plays(unique: DataFrame, grace_minutes: int = config.TRENDING_GRACE_MINUTES) -> DataFrame:
    """Unique plays that miss at least one of their ten windows."""
    timed = with_stream_time(materialize(unique.select("offset", "event_id", "content_id", "event_time", "record_ts")))
    counted = timed.withColumn("windows_counted",
                               windows_counted(F.col("event_time"), F.col("stream_time"), grace_minutes))
    return counted.where(F.col("windows_counted") < config.TRENDING_SIZE_MINUTES).select(
        "offset", "event_id", "content_id", "event_time", "record_ts", "stream_time", "windows_counted")


def trending_updates(unique: DataFrame, grace_minutes: int = config.TRENDING_GRACE_MINUTES) -> DataFrame:
    """Each counted (play, window) with the window's new running count."""
    counted = counted_play_windows(unique, grace_minutes)
    ranked = running_count(counted.select("offset", "content_id", "window_start", "window_end", "record_ts"),
                           "count", ["content_id", "window_start"])
    return ranked.select("offset", "content_id", "window_start", "window_end", "count")


def trending_stream_counts(unique: DataFrame, grace_minutes: int = config.TRENDING_GRACE_MINUTES) -> DataFrame:
    """Final count per (content_id, window) of counted plays, with the
    arrival time of the row's last counted play (``last_record_ts``)."""
    counted = counted_play_windows(unique, grace_minutes)
    return (counted.groupBy("content_id", "window_start", "window_end")
            .agg(F.count(F.lit(1)).alias("count"), F.max(F.struct("record_ts", "offset")).alias("_last"))
            .select("content_id", "window_start", "window_end", "count",
                    F.col("_last.record_ts").alias("last_record_ts")))


# --- storm alerts under the 2-minute grace --------------------------------

def timed_buffering(valid: DataFrame, initial=None, checkpoint: bool = True) -> DataFrame:
    """Valid BUFFERING events with their one-minute window and stream time
    (lineage cut before and after the stream time, which reads the events
    twice, unless ``checkpoint`` is False)."""
    events = buffering_events(valid).select("offset", "content_id", "region", "event_time", "record_ts")
    timed = with_stream_time(materialize(events) if checkpoint else events, initial=initial)
    return minute_windows(materialize(timed) if checkpoint else timed)


def _accepted(grace_minutes: int) -> Column:
    return F.col("window_end") + _minutes(grace_minutes) > F.col("stream_time")


def grace_dropped_buffering(valid: DataFrame, grace_minutes: int = config.ALERT_GRACE_MINUTES) -> DataFrame:
    """BUFFERING events that arrive after their window closed."""
    return timed_buffering(valid).where(~_accepted(grace_minutes)).select(
        "offset", "content_id", "region", "event_time", "record_ts", "window_start", "stream_time")


def storm_alert_updates(valid: DataFrame, grace_minutes: int = config.ALERT_GRACE_MINUTES,
                        threshold: int = config.STORM_THRESHOLD) -> DataFrame:
    """One row per counted event after which its window holds >= threshold.

    Few windows ever get there, so windows are counted first and only the
    events of those that do are put in order.
    """
    window = ["content_id", "region", "window_start"]
    counted = timed_buffering(valid).where(_accepted(grace_minutes))
    storms = counted.groupBy(*window).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= threshold)
    ranked = running_count(counted.join(storms, window, "left_semi"), "buffering_count", window)
    return ranked.where(F.col("buffering_count") >= threshold).select(
        "offset", "content_id", "region", "window_start", "window_end", "buffering_count")


def storm_alert_stream_counts(valid: DataFrame, grace_minutes: int = config.ALERT_GRACE_MINUTES) -> DataFrame:
    """Final accepted count per (content_id, region, window) and the window's
    largest stream time at an accepted arrival."""
    return _accepted_counts(timed_buffering(valid), grace_minutes)


def _accepted_counts(timed: DataFrame, grace_minutes: int) -> DataFrame:
    return (timed.where(_accepted(grace_minutes)).groupBy("content_id", "region", "window_start", "window_end")
            .agg(F.count(F.lit(1)).alias("buffering_count")))


def storm_alert_stream(valid: DataFrame, grace_minutes: int = config.ALERT_GRACE_MINUTES,
                       threshold: int = config.STORM_THRESHOLD) -> DataFrame:
    """Final alerts of the running job: accepted counts >= threshold."""
    counts = storm_alert_stream_counts(valid, grace_minutes)
    return counts.where(F.col("buffering_count") >= threshold).select(*ALERT_COLUMNS)


def final_storm_alerts(valid: DataFrame, grace_minutes: int = config.ALERT_GRACE_MINUTES,
                       threshold: int = config.STORM_THRESHOLD) -> DataFrame:
    """Alerts of windows already closed when the input ends.

    The closing stream time S is the largest BUFFERING event time; it is a
    one-row aggregate, joined to the window counts as a broadcast. Both come
    from the same checkpointed events, so the records are decoded once.
    """
    timed = timed_buffering(valid)
    closing = timed.agg(F.max("event_time").alias("_s")).select(F.lit(1).alias("_one"), "_s")
    alerts = _accepted_counts(timed, grace_minutes).where(F.col("buffering_count") >= threshold).withColumn("_one", F.lit(1))
    closed = alerts.join(F.broadcast(closing), "_one").where(
        F.col("window_end") + _minutes(grace_minutes) <= F.col("_s"))
    return closed.select(*ALERT_COLUMNS)
