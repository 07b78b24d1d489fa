"""Trending: deduplicated plays in 10-minute windows advancing every minute.

A play at time t belongs to the ten windows [start, start + 10 min) with a
whole-minute start and start <= t < start + 10 min. Plays are counted per
content and minute first, a hot title on every task before the shuffle, and
only those counts are spread over the windows. Rows are enriched with the
catalog - the current snapshot, or the version current when the window's
last play arrived - and ranked per genre for the trending-by-genre list.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelflow import config
from reelflow.operators.catalog import catalog_state_at, join_catalog, with_catalog_defaults

TRENDING_COLUMNS = ("content_id", "title", "genre", "window_start", "window_end", "count")
RANKED_COLUMNS = ("genre", "window_start", "window_end", "rank", "content_id", "title", "count")


def _interval(minutes: int) -> str:
    return f"{minutes} minutes"


def hopping_windows(df: DataFrame, time_col: str = "event_time",
                    size_minutes: int = config.TRENDING_SIZE_MINUTES,
                    advance_minutes: int = config.TRENDING_ADVANCE_MINUTES) -> DataFrame:
    """One row per (row, window containing its time), adding window_start/end."""
    w = F.window(F.col(time_col), _interval(size_minutes), _interval(advance_minutes))
    return (df.select("*", w.alias("_w"))
            .withColumn("window_start", F.col("_w.start"))
            .withColumn("window_end", F.col("_w.end")).drop("_w"))


def hopping_views(unique: DataFrame, time_col: str = "event_time",
                  size_minutes: int = config.TRENDING_SIZE_MINUTES,
                  advance_minutes: int = config.TRENDING_ADVANCE_MINUTES,
                  with_last_arrival: bool = False) -> DataFrame:
    """Unique plays per (content_id, window); counts sum to 10x the plays.

    With ``with_last_arrival`` the row also carries ``last_record_ts`` and
    ``last_offset`` of its latest-arriving play.
    """
    last = F.max(F.struct("record_ts", "offset")).alias("_last")
    # Windows begin and end on whole minutes, so the plays of a minute share all their windows.
    minutes = (unique.groupBy("content_id", F.date_trunc("minute", time_col).alias("_minute"))
               .agg(F.count(F.lit(1)).alias("_plays"), *([last] if with_last_arrival else [])))
    aggs = [F.sum("_plays").alias("count")] + ([F.max("_last").alias("_last")] if with_last_arrival else [])
    counted = (hopping_windows(minutes, "_minute", size_minutes, advance_minutes)
               .groupBy("content_id", "window_start", "window_end").agg(*aggs))
    if with_last_arrival:
        counted = counted.select("content_id", "window_start", "window_end", "count",
                                 F.col("_last.record_ts").alias("last_record_ts"),
                                 F.col("_last.offset").alias("last_offset"))
    return counted


def trending(hopping: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Hopping counts with title and genre from the current catalog snapshot.

    A left join that never drops or repeats a row (the snapshot has one row
    per content_id); missing content gets the placeholders, a matched null
    title or genre stays null.
    """
    joined = join_catalog(hopping, snapshot.select("content_id", "title", "genre"))
    title, genre = with_catalog_defaults(F.col("_matched"), F.col("title"), F.col("genre"))
    return joined.select("content_id", title.alias("title"), genre.alias("genre"),
                         "window_start", "window_end", "count")


def trending_with_catalog_at(hopping: DataFrame, decoded_catalog: DataFrame,
                             time_col: str = "last_record_ts") -> DataFrame:
    """Hopping counts enriched with the catalog version current at ``time_col``.

    Used when each window row should show the catalog as the running job saw
    it when the row's last counted play arrived.
    """
    enriched = catalog_state_at(decoded_catalog, hopping, "content_id", time_col)
    title, genre = with_catalog_defaults(F.col("_matched"), F.col("title"), F.col("genre"))
    return enriched.select("content_id", title.alias("title"), genre.alias("genre"),
                           "window_start", "window_end", "count")


def rank_by_genre(trending_rows: DataFrame, n: int = 10) -> DataFrame:
    """Top ``n`` per (genre, window_start) by count desc, then content_id.

    ``row_number`` so ties never share a rank. Spark turns the rank filter
    into a per-task group limit before the shuffle, so each task ships at
    most ``n`` rows per group.
    """
    if n < 1:
        raise ValueError("n must be at least 1")
    w = Window.partitionBy("genre", "window_start").orderBy(F.col("count").desc(), F.col("content_id").asc())
    ranked = trending_rows.withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= n).select(*RANKED_COLUMNS)


def current_top_by_genre(unique: DataFrame, snapshot: DataFrame, at, n: int = 10,
                         size_minutes: int = config.TRENDING_SIZE_MINUTES) -> DataFrame:
    """Top ``n`` per genre in the latest complete window before ``at``.

    The window is [e - 10 min, e) with e = ``at`` truncated to the minute.
    Only plays of that window are counted, so the job reads the plays once
    and aggregates a single window instead of every hopping window.
    """
    if isinstance(at, str):
        at = dt.datetime.fromisoformat(at.replace("Z", "+00:00"))
    end = F.date_trunc("minute", F.lit(at).cast("timestamp"))
    start = end - F.expr(f"INTERVAL {size_minutes} MINUTES")
    plays = unique.where((F.col("event_time") >= start) & (F.col("event_time") < end))
    counts = (plays.groupBy("content_id").agg(F.count(F.lit(1)).alias("count"))
              .select("content_id", start.alias("window_start"), end.alias("window_end"), "count"))
    return rank_by_genre(trending(counts, snapshot), n)
