"""Named batch queries over a folder of record tables.

Each function takes ``(spark, folder)`` - the folder holding
``playback_records.parquet``, ``catalog_records.parquet``,
``dump_lines.parquet`` and ``view_requests.parquet`` - and returns a lazy
DataFrame with flat, named columns. Parameters have keyword defaults.

The functions only wire sources to operators; the work is in
``reelflow.operators``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelflow import config
from reelflow.functions.messages import instant_text, json_object
from reelflow.operators import (alerts, audience, catalog, events, plays, recovery, replay, sessions, stream_time,
                                suggestions, trending, validation)
from reelflow.sources import tables

# Instants used when a caller gives no parameter: the middle of the second
# day of traffic, and an evening hour for the "trending now" list.
DEFAULT_AS_OF = dt.datetime(2026, 3, 3, 12, 0, 0, tzinfo=dt.timezone.utc)
DEFAULT_AT = dt.datetime(2026, 3, 3, 22, 0, 0, tzinfo=dt.timezone.utc)


def _instant(value) -> dt.datetime:
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value.replace("Z", "+00:00"))
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return value


# --- shared building blocks -------------------------------------------------

def _classified(spark: SparkSession, folder: str) -> DataFrame:
    return validation.classify(tables.playback_records(spark, folder))


def _valid(spark: SparkSession, folder: str) -> DataFrame:
    return validation.valid_events(validation.classify(tables.playback_records(spark, folder), keep_raw=False))


def _unique(spark: SparkSession, folder: str) -> DataFrame:
    return plays.unique_plays(_valid(spark, folder))


def _decoded_catalog(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.decode_catalog(tables.catalog_records(spark, folder))


def _snapshot(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.catalog_snapshot(_decoded_catalog(spark, folder))


def _scanned_dumps(spark: SparkSession, folder: str) -> DataFrame:
    return replay.dump_scan(tables.dump_lines(spark, folder))


# --- raw records and validation ---------------------------------------------

def raw_event_scan(spark: SparkSession, folder: str) -> DataFrame:
    """The raw event topic as text records, nothing parsed or dropped."""
    records = tables.playback_records(spark, folder)
    return records.select(F.lit(config.EVENTS_TOPIC).alias("topic"), "partition", "offset", "key", "value",
                          "record_ts")


def decode_events(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw record's payload decoded tolerantly: readable flag and typed fields."""
    return validation.decode_events(tables.playback_records(spark, folder))


def validation_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Each validation check evaluated separately on every raw record."""
    return validation.validation_flags(tables.playback_records(spark, folder))


def classified_events(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw record with decoded fields, event time and its first failing reason."""
    return _classified(spark, folder).select(*validation.CLASSIFIED_COLUMNS)


def valid_events(spark: SparkSession, folder: str) -> DataFrame:
    """Records that pass every check, as typed playback events (repeats kept)."""
    return _valid(spark, folder)


def dead_letters(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected records with their reason and untouched raw text."""
    return validation.dead_letters(_classified(spark, folder))


def rejection_report(spark: SparkSession, folder: str) -> DataFrame:
    """Records per reject reason (null = valid) and each reason's share of the input."""
    return validation.rejection_report(validation.classify(tables.playback_records(spark, folder), keep_raw=False))


def rejection_rate_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Input records, rejects and reject share per UTC hour of record time."""
    return validation.rejection_rate_by_hour(
        validation.classify(tables.playback_records(spark, folder), keep_raw=False))


def payload_field_profile(spark: SparkSession, folder: str) -> DataFrame:
    """The fields and JSON types that players really send, and since when."""
    return validation.payload_field_profile(tables.playback_records(spark, folder))


def dead_letter_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Dead letters as keyed JSON messages {reason, raw}, nulls written."""
    dead = dead_letters(spark, folder)
    return dead.select("offset", F.col("key").alias("message_key"),
                       json_object(reason=F.col("reason"), raw=F.col("raw")).alias("value"))


# --- deduplication and views --------------------------------------------------

def unique_plays(spark: SparkSession, folder: str) -> DataFrame:
    """Valid PLAY events deduplicated by event_id, keeping the first arrival."""
    return _unique(spark, folder)


def _classified_digests(spark: SparkSession, folder: str) -> DataFrame:
    return validation.classify(tables.playback_records(spark, folder), keep_raw="digest")


def dropped_duplicate_plays(spark: SparkSession, folder: str) -> DataFrame:
    """Valid PLAY copies that dedup discards, with the kept record and payload equality."""
    return plays.dropped_duplicate_plays(_classified_digests(spark, folder))


def duplicate_event_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per repeated event_id: copies, arrival spread, identical texts, first type."""
    return events.duplicate_event_report(_classified_digests(spark, folder))


def event_id_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Event ids shared by valid rows that are different events."""
    return events.event_id_conflicts(_valid(spark, folder))


def views_by_content(spark: SparkSession, folder: str) -> DataFrame:
    """Unique plays per content id over the whole history."""
    return plays.views_by_content(_unique(spark, folder))


def approx_views_by_content(spark: SparkSession, folder: str) -> DataFrame:
    """HyperLogLog estimate of unique plays per content, without the dedup shuffle."""
    return plays.approx_views_by_content(_valid(spark, folder))


def views_changelog(spark: SparkSession, folder: str) -> DataFrame:
    """The view counter's update stream: each unique play's new running count."""
    return plays.views_changelog(_unique(spark, folder))


def views_as_of(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """View counts over the records that arrived by ``as_of``; the record-time
    filter is applied to the raw records, so it reaches the Parquet scan."""
    records = tables.playback_records(spark, folder).where(F.col("record_ts") <= F.lit(_instant(as_of)))
    return plays.views_by_content(plays.unique_plays(validation.valid_events(validation.classify(records, False))))


def views_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Final view counts as JSON messages keyed by content id."""
    views = views_by_content(spark, folder)
    return views.select(F.col("content_id").alias("message_key"),
                        json_object(contentId=F.col("content_id"), count=F.col("count")).alias("value"))


def views_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Every lookup request answered with the exact content's view count."""
    requests = tables.view_requests(spark, folder)
    return plays.views_lookup(requests, views_by_content(spark, folder))


def views_lookup_at_request_time(spark: SparkSession, folder: str) -> DataFrame:
    """Every lookup answered with the view count as it stood at request time."""
    requests = tables.view_requests(spark, folder)
    return plays.views_lookup_at_request_time(requests, _unique(spark, folder))


def views_by_genre(spark: SparkSession, folder: str) -> DataFrame:
    """Unique plays and distinct contents per current catalog genre.

    Plays are first counted per content (tiny), then joined to the
    snapshot, then summed per genre.
    """
    views = plays.views_by_content(_unique(spark, folder))
    joined = catalog.join_catalog(views, _snapshot(spark, folder).select("content_id", "genre"))
    genre = F.when(F.col("_matched"), F.col("genre")).otherwise(F.lit(config.UNKNOWN_GENRE))
    return (joined.groupBy(genre.alias("genre"))
            .agg(F.sum("count").alias("plays"), F.count(F.lit(1)).alias("contents")))


def orphan_content_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Content ids of valid events with no live catalog entry."""
    valid = _valid(spark, folder)
    used = valid.groupBy("content_id").agg(F.count(F.lit(1)).alias("valid_events"))
    snapshot = _snapshot(spark, folder).select("content_id")
    orphans = used.join(snapshot, "content_id", "left_anti")
    views = plays.views_by_content(plays.unique_plays(valid)).withColumnRenamed("count", "plays")
    listed = (tables.catalog_records(spark, folder).where(F.col("value").isNotNull())
              .select(F.col("key").alias("content_id")).distinct().withColumn("ever_listed", F.lit(True)))
    return (orphans.join(views, "content_id", "left").join(listed, "content_id", "left")
            .select("content_id", "valid_events", F.coalesce("plays", F.lit(0)).alias("plays"),
                    F.coalesce("ever_listed", F.lit(False)).alias("ever_listed")))


# --- catalog ------------------------------------------------------------------

def decode_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Every catalog changelog record decoded strictly; deletions kept as such."""
    return _decoded_catalog(spark, folder)


def catalog_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """The latest live item per content id."""
    return _snapshot(spark, folder)


def catalog_snapshot_as_of(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The catalog as it stood at record time ``as_of``."""
    records = tables.catalog_records(spark, folder).where(F.col("record_ts") <= F.lit(_instant(as_of)))
    return catalog.catalog_snapshot(catalog.decode_catalog(records))


def catalog_history(spark: SparkSession, folder: str) -> DataFrame:
    """Versions of every catalog item with validity intervals and deletions."""
    return catalog.catalog_history(tables.catalog_records(spark, folder))


def catalog_churn(spark: SparkSession, folder: str) -> DataFrame:
    """Titles added, deleted, added again and renamed per day."""
    return catalog.catalog_churn(_decoded_catalog(spark, folder))


# --- trending -----------------------------------------------------------------

def hopping_views(spark: SparkSession, folder: str) -> DataFrame:
    """Unique plays per content in 10-minute windows advancing every minute."""
    return trending.hopping_views(_unique(spark, folder))


def approx_hopping_views(spark: SparkSession, folder: str) -> DataFrame:
    """Hopping-window play estimates from HyperLogLog sketches.

    Sketches of PLAY event ids are built per (content, minute) straight
    from the valid events - no dedup shuffle - and each window merges the
    ten minute sketches it spans (``hll_union_agg``), so repeated messages
    never raise an estimate. With lgK = 14 the relative standard error is
    about 0.8%, so the 5% bound is six standard errors; small counts are
    kept exactly by the sketch's list and set modes.
    """
    valid = _valid(spark, folder).where(F.col("event_type") == "PLAY")
    minutes = (valid.groupBy("content_id", F.date_trunc("minute", "event_time").alias("_minute"))
               .agg(F.hll_sketch_agg("event_id", 14).alias("_sketch")))
    windows = trending.hopping_windows(minutes, "_minute")
    return (windows.groupBy("content_id", "window_start", "window_end")
            .agg(F.hll_sketch_estimate(F.hll_union_agg("_sketch")).cast("double").alias("approx_count")))


def trending_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Hopping counts with title and genre from the current catalog (placeholders when missing)."""
    return trending.trending(hopping_views(spark, folder), _snapshot(spark, folder))


def trending_as_of_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Hopping counts with the catalog version current when each window's last play arrived."""
    hopping = trending.hopping_views(_unique(spark, folder), with_last_arrival=True)
    return trending.trending_with_catalog_at(hopping, _decoded_catalog(spark, folder))


def trending_on_record_time(spark: SparkSession, folder: str) -> DataFrame:
    """Trending with windows on record (ingestion) time instead of event time."""
    hopping = trending.hopping_views(_unique(spark, folder), time_col="record_ts")
    return trending.trending(hopping, _snapshot(spark, folder))


def trending_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Trending rows as JSON messages keyed by content id."""
    return encode_trending(trending_rows(spark, folder))


def encode_trending(rows: DataFrame) -> DataFrame:
    """Trending rows as JSON messages keyed by content id."""
    value = json_object(contentId=F.col("content_id"), title=F.col("title"), genre=F.col("genre"),
                        windowStart=instant_text(F.col("window_start")),
                        windowEnd=instant_text(F.col("window_end")), count=F.col("count"))
    return rows.select(F.col("content_id").alias("message_key"), "window_start", value.alias("value"))


def top_by_genre(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """Top ``n`` trending titles per genre and window."""
    return trending.rank_by_genre(trending_rows(spark, folder), n)


def current_top_by_genre(spark: SparkSession, folder: str, at=DEFAULT_AT, n: int = 10) -> DataFrame:
    """Top ``n`` titles per genre in the latest complete window before ``at``."""
    return trending.current_top_by_genre(_unique(spark, folder), _snapshot(spark, folder), _instant(at), n)


def trending_updates(spark: SparkSession, folder: str) -> DataFrame:
    """Each counted (play, window) with the window's new count, under the 180-minute grace."""
    return stream_time.trending_updates(_unique(spark, folder))


def grace_dropped_plays(spark: SparkSession, folder: str) -> DataFrame:
    """Unique plays too late for some of their trending windows."""
    return stream_time.grace_dropped_plays(_unique(spark, folder))


def trending_stream_replay(spark: SparkSession, folder: str) -> DataFrame:
    """What the streaming trending job ends with, computed in one batch."""
    counts = stream_time.trending_stream_counts(_unique(spark, folder))
    return trending.trending_with_catalog_at(counts, _decoded_catalog(spark, folder))


# --- buffering storms ---------------------------------------------------------

def buffering_per_minute(spark: SparkSession, folder: str) -> DataFrame:
    """Valid BUFFERING events per content, region and UTC minute of event time."""
    return alerts.buffering_per_minute(_valid(spark, folder))


def storm_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Content-and-region minutes with at least 30 BUFFERING events."""
    return alerts.storm_alerts(buffering_per_minute(spark, folder))


def storm_alerts_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Storm alerts counting each BUFFERING event id once."""
    return alerts.storm_alerts_dedup(_valid(spark, folder))


def storm_alerts_on_record_time(spark: SparkSession, folder: str) -> DataFrame:
    """Storm alerts with minute windows on record (ingestion) time."""
    return alerts.storm_alerts(alerts.buffering_per_minute(_valid(spark, folder), time_col="record_ts"))


def storm_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Consecutive alerting minutes of a content and region merged into episodes."""
    return alerts.storm_episodes(storm_alerts(spark, folder))


def alert_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Storm alerts as JSON messages keyed ``content_id|region``."""
    return encode_alerts(storm_alerts(spark, folder))


def encode_alerts(rows: DataFrame) -> DataFrame:
    """Alerts as JSON messages keyed ``content_id|region``."""
    value = json_object(contentId=F.col("content_id"), region=F.col("region"),
                        windowStart=instant_text(F.col("window_start")),
                        windowEnd=instant_text(F.col("window_end")), bufferingCount=F.col("buffering_count"))
    key = F.concat(F.col("content_id"), F.lit("|"), F.col("region"))
    return rows.select(key.alias("message_key"), "window_start", value.alias("value"))


def storm_alert_updates(spark: SparkSession, folder: str) -> DataFrame:
    """Each counted BUFFERING event after which its window holds 30 or more."""
    return stream_time.storm_alert_updates(_valid(spark, folder))


def grace_dropped_buffering(spark: SparkSession, folder: str) -> DataFrame:
    """BUFFERING events too late for their window under the 2-minute grace."""
    return stream_time.grace_dropped_buffering(_valid(spark, folder))


def final_storm_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """One alert per storm window already closed when the input ends."""
    return stream_time.final_storm_alerts(_valid(spark, folder))


def storm_alert_stream_replay(spark: SparkSession, folder: str) -> DataFrame:
    """Final alerts of the streaming alert job, computed in one batch."""
    return stream_time.storm_alert_stream(_valid(spark, folder))


# --- sessions and lateness ----------------------------------------------------

def viewing_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Viewing sessions per user with a 30-minute inactivity gap."""
    return sessions.sessions(sessions.first_arrivals(_valid(spark, folder)))


def viewing_sessions_stream_replay(spark: SparkSession, folder: str) -> DataFrame:
    """Sessions the streaming job ends with: events over 180 minutes behind
    the stream time at their arrival are dropped first."""
    first = sessions.first_arrivals(_valid(spark, folder))
    timed = stream_time.with_stream_time(first)
    lateness = F.expr(f"INTERVAL {config.SESSION_LATENESS_MINUTES} MINUTES")
    kept = timed.where(F.col("event_time") >= F.col("stream_time") - lateness)
    return sessions.sessions(kept)


def session_length_profile(spark: SparkSession, folder: str, bucket_minutes: int = 5) -> DataFrame:
    """Sessions, events and users per duration bucket, to size the inactivity gap."""
    return sessions.session_length_profile(viewing_sessions(spark, folder), bucket_minutes)


def buffering_rate_by_device(spark: SparkSession, folder: str) -> DataFrame:
    """Share of BUFFERING among valid events per device and UTC hour."""
    return alerts.buffering_rate_by_device(_valid(spark, folder))


def late_events(spark: SparkSession, folder: str, min_lateness: dt.timedelta = dt.timedelta(minutes=30)) -> DataFrame:
    """Valid events that reached the topic at least ``min_lateness`` late."""
    return events.late_events(_valid(spark, folder), min_lateness)


def lateness_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Valid events and plays per whole minute of delay."""
    return events.lateness_profile(_valid(spark, folder))


# --- audience -------------------------------------------------------------------

def co_watched_titles(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """For each title the ``n`` others that most of its viewers also played."""
    return audience.co_watched_titles(_unique(spark, folder), n)


def concurrent_viewers(spark: SparkSession, folder: str) -> DataFrame:
    """Users watching per minute, by region and in total."""
    return audience.concurrent_viewers(_valid(spark, folder))


def audience_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each title's viewers that reach each tenth of its length."""
    return audience.audience_retention(_valid(spark, folder), _snapshot(spark, folder))


def storm_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Viewers that each buffering storm reached, affected and drove away."""
    return audience.storm_impact(_valid(spark, folder), lambda valid: alerts.storm_episodes(
        alerts.storm_alerts(alerts.buffering_per_minute(valid))))


def daily_title_report(spark: SparkSession, folder: str) -> DataFrame:
    """Plays, viewers, time watched and buffering per day and title."""
    return audience.daily_title_report(_valid(spark, folder), _snapshot(spark, folder))


def dead_letter_recovery(spark: SparkSession, folder: str) -> DataFrame:
    """Events rejected only for how an enum value is written, corrected, and whether they add a view."""
    classified = validation.classify(tables.playback_records(spark, folder), keep_raw=False)
    recovered, _ = recovery.split_dead_letters(classified)
    return recovery.with_new_views(recovered, validation.valid_events(classified))


def shared_accounts(spark: SparkSession, folder: str, max_gap: dt.timedelta = audience.SCREEN_GAP) -> DataFrame:
    """Accounts that watch on several screens at once."""
    return audience.shared_accounts(_valid(spark, folder), max_gap)


def title_recommendations(spark: SparkSession, folder: str, n: int = 10, until=None) -> DataFrame:
    """The ``n`` titles to suggest to each user next, learned from all plays, or from those before ``until``."""
    unique = _unique(spark, folder)
    if until is not None:
        unique = unique.where(F.col("event_time") < F.lit(_instant(until)))
    return suggestions.title_recommendations(unique, _snapshot(spark, folder), n)


# --- topic dumps ----------------------------------------------------------------

def dump_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of topic-dump files parsed into records tagged by topic."""
    return _scanned_dumps(spark, folder)


def dump_merge(spark: SparkSession, folder: str) -> DataFrame:
    """All dump records in one chronological sequence numbered from 0."""
    return replay.dump_merge(_scanned_dumps(spark, folder))


def topic_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Dump messages per topic plus a total row."""
    return replay.topic_counts(_scanned_dumps(spark, folder))


def dump_replay(spark: SparkSession, folder: str, out_folder: str | None = None) -> DataFrame:
    """Replay the dump lines: deliver every record to its topic's output with
    its original record time, report the counts, and return the merged
    sequence that was delivered."""
    merged = replay.dump_merge(_scanned_dumps(spark, folder))
    target = out_folder or config.fresh_folder(spark, "dump-replay")
    counts = replay.replay(merged, target)
    counts.write.mode("overwrite").parquet(target.rstrip("/") + "-counts")
    return replay.replayed(spark, target)


def topic_dump_export(spark: SparkSession, folder: str, out_folder: str | None = None) -> DataFrame:
    """Save the event and catalog topics as dump files, one per topic, and return their lines."""
    topics = {config.EVENTS_TOPIC: tables.playback_records(spark, folder), config.CATALOG_TOPIC: tables.catalog_records(spark, folder)}
    lines = replay.dump_lines_of(topics)
    replay.write_dump_folder(lines, out_folder or config.fresh_folder(spark, "topic-dumps"),
                             [f"{topic}{replay.DUMP_SUFFIX}" for topic in topics])
    return lines
