"""Streaming jobs of the playback analytics application.

Every job reads a record table as a stream (one or more micro-batches) and
processes each batch with the batch operators. Event ids seen before are kept
in Spark's state store (``_new_events``), other things that must survive
between batches in versioned tables (see ``runtime``):

* the stream time - the largest relevant event time so far;
* open windows / open sessions - pruned as soon as the grace period (or
  the lateness bound) makes them final, so state stays bounded by the
  grace horizon instead of growing with history;
* published updates - one folder per batch, the job's output stream.

Each public function takes ``(spark, folder)`` like the batch queries, runs
the stream to the end of the available input and returns the consumer's
view of the output (the last published value per key). ``root`` places the
outputs and checkpoints; by default a fresh folder under the session's
checkpoint root. ``max_files_per_trigger`` splits the input into several
micro-batches. Restarting with the same ``root`` resumes from the
checkpoint without recounting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelflow import config
from reelflow.functions.messages import instant_text, json_object
from reelflow.operators import catalog, sessions, stream_time, trending, validation
from reelflow.operators.alerts import ALERT_COLUMNS, buffering_events
from reelflow.operators.ordering import ARRIVAL, running_count
from reelflow.sources import tables
from reelflow.streaming.runtime import StateTables, record_stream, run_to_completion, scalar, start

PROGRESS = "stream_time timestamp"
VIEW_UPDATES = "content_id string, count bigint, message_key string, value string"
LIVE_WINDOWS = "content_id string, window_start timestamp, window_end timestamp, count bigint"
TRENDING_UPDATES = ("content_id string, title string, genre string, window_start timestamp, "
                    "window_end timestamp, count bigint, message_key string, value string")
LIVE_ALERT_WINDOWS = ("content_id string, region string, window_start timestamp, window_end timestamp, "
                      "buffering_count bigint")
ALERT_UPDATES = LIVE_ALERT_WINDOWS + ", message_key string, value string"
SESSIONS = ("user_id string, session_start timestamp, session_end timestamp, duration_seconds double, "
            "event_count bigint, last_content_id string")
CATALOG_STATE = ("content_id string, record_ts timestamp, offset bigint, is_deletion boolean, title string, "
                 "type string, genre string, duration_seconds int, released_year int")
NEW_PLAYS = "event_id string, record_ts timestamp, offset bigint, content_id string, event_time timestamp"
VALID = ("offset bigint, key string, event_id string, event_type string, user_id string, content_id string, "
         "device string, region string, position_seconds int, bitrate_kbps int, event_time timestamp, "
         "record_ts timestamp")
DLQ = "offset bigint, key string, reason string, raw string, message_key string, value string"
SESSION_MESSAGES = SESSIONS + ", message_key string, value string"
ANSWERS = "request_id bigint, content_id string, requested_at timestamp, found boolean, count bigint"


def _schema(spark: SparkSession, ddl: str):
    return spark.createDataFrame([], ddl).schema


def _minutes(n: int):
    return F.expr(f"INTERVAL {n} MINUTES")


def _root(spark: SparkSession, root: str | None, name: str) -> str:
    return root.rstrip("/") if root else config.fresh_folder(spark, name)


def _new_events(events: DataFrame) -> DataFrame:
    """The events of a stream whose id no earlier micro-batch brought, one per id: its first arrival.

    Run the result in update mode. Spark's state store holds the ids, so a
    batch costs what its own events cost, however long the history. With each
    id it keeps the times of the first and the last batch that brought it;
    they are equal in the batch in which the id is new.
    """
    rest = [c for c in events.columns if c not in ("event_id", *ARRIVAL)]
    ids = (events.withColumn("_batch", F.current_timestamp()).groupBy("event_id")
           .agg(F.min(F.struct(*ARRIVAL, *rest)).alias("_first"), F.min("_batch").alias("_since"),
                F.max("_batch").alias("_last")))
    return ids.where(F.col("_since") == F.col("_last")).select("event_id", "_first.*")


def valid_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None) -> DataFrame:
    return _valid(record_stream(spark, folder, "playback_records", max_files_per_trigger))


def _valid(records: DataFrame, clock: str = "event_time") -> DataFrame:
    return _on_clock(validation.valid_events(validation.classify(records, keep_raw=False)), clock)


def _on_clock(valid: DataFrame, clock: str) -> DataFrame:
    """Valid events whose ``event_time``, which all windows and sessions go by, is the column ``clock``."""
    return valid.withColumn("event_time", F.col(clock))


def _new_plays(valid: DataFrame) -> DataFrame:
    plays = valid.where(F.col("event_type") == "PLAY")
    return _new_events(plays.select("event_id", "record_ts", "offset", "content_id", "event_time"))


def _advance(st: StateTables, batch_id: int, events: DataFrame, state: str):
    """(stream time before the batch, stream time after it); records the latter."""
    before = scalar(st.latest(state, batch_id, _schema(st.spark, PROGRESS)), "stream_time")
    batch_max = scalar(events.agg(F.max("event_time").alias("m")), "m")
    after = max([t for t in (before, batch_max) if t is not None], default=None)
    st.replace(state, batch_id, st.spark.createDataFrame([(after,)], PROGRESS))
    return before, after


# --- ingestion and dead letters ------------------------------------------------

def _encode_dead_letters(dead: DataFrame) -> DataFrame:
    return dead.select("offset", "key", "reason", "raw", F.col("key").alias("message_key"),
                       json_object(reason=F.col("reason"), raw=F.col("raw")).alias("value"))


def _ingest_handler(st: StateTables, group: str, clock: str = "event_time"):
    def handle(batch: DataFrame, batch_id: int) -> None:
        if st.is_finished("valid_events", batch_id):
            return  # repeated after a failure; consumers may be reading its files
        # Decoded once for both sides. As a compressed table it takes far less than in memory, and no task reads more
        # of it than a split; only rejects keep their raw text.
        decoded = validation.classify(batch).select(*validation.VALID_EVENT_COLUMNS, "reason",
                                                    F.when(F.col("reason").isNotNull(), F.col("value")).alias("value"))
        st.replace("_state/ingest/classified", batch_id, decoded)
        classified = st.read_versions("_state/ingest/classified", [batch_id], decoded.schema)
        st.publish(f"{group}.{config.OUTPUT_DLQ}", batch_id, _encode_dead_letters(validation.dead_letters(classified)))
        st.write("valid_events", batch_id, _on_clock(validation.valid_events(classified), clock))
        st.finish("valid_events", batch_id)
    return handle


def event_ingest_dlq(spark: SparkSession, folder: str, root: str | None = None, group: str = config.DEFAULT_GROUP,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Validate the raw event stream: typed valid events to one table, rejects
    with reason and raw text to ``<group>.dlq``. Returns the valid events."""
    root = _root(spark, root, "event-ingest")
    st = StateTables(spark, root)
    stream = record_stream(spark, folder, "playback_records", max_files_per_trigger)
    run_to_completion(stream, _ingest_handler(st, group), f"{root}/_checkpoints/ingest", "event_ingest_dlq")
    return st.all("valid_events", _schema(spark, VALID))


def dead_letter_output(spark: SparkSession, root: str, group: str = config.DEFAULT_GROUP) -> DataFrame:
    return StateTables(spark, root).all(f"{group}.{config.OUTPUT_DLQ}", _schema(spark, DLQ))


# --- view counter ----------------------------------------------------------------

def _typed(batch: DataFrame, landed: bool) -> DataFrame:
    """Valid typed events of a micro-batch: decoded here from raw records, or
    read as they were landed by the ingestion query."""
    if landed:
        return batch.select(*validation.VALID_EVENT_COLUMNS)
    return _valid(batch)


def _running_counts(st: StateTables) -> DataFrame:
    """Plays per content of all landed plays, as a stream; Spark's state store holds the counts."""
    return (st.landed("new_plays", _schema(st.spark, NEW_PLAYS)).groupBy("content_id")
            .agg(F.count(F.lit(1)).alias("count"), F.max("record_ts").alias("last_record_ts")))


def _views_handler(st: StateTables, group: str, on_counts=None):
    """Handler of batches of changed counts."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        changed = batch.persist()
        st.publish(f"{group}.{config.OUTPUT_VIEWS}", batch_id, changed.select(
            "content_id", "count", F.col("content_id").alias("message_key"),
            json_object(contentId=F.col("content_id"), count=F.col("count")).alias("value")))
        if on_counts is not None:
            on_counts(changed, batch_id)
        changed.unpersist()
    return handle


def _count_views(spark: SparkSession, folder: str, st: StateTables, group: str, max_files_per_trigger: int | None,
                 on_counts=None) -> None:
    """Land the new plays of all input, then count what was landed."""
    run_to_completion(_new_plays(valid_stream(spark, folder, max_files_per_trigger)), _plays_handler(st),
                      f"{st.root}/_checkpoints/new_plays", "land_new_plays", "update")
    run_to_completion(_running_counts(st), _views_handler(st, group, on_counts), _counter(st.root), "count_views", "update")


def _counter(root: str) -> str:
    return f"{root}/_checkpoints/views"


def current_views(spark: SparkSession, counter: str, batch_id: int | None = None) -> DataFrame:
    """The counts (content_id, count) that the running counter with the checkpoint ``counter`` holds in Spark's state store.

    They are those of the last finished batch, or of the one given. Reading
    does not disturb the counter.
    """
    reader = spark.read.format("statestore")
    if batch_id is not None:
        reader = reader.option("batchId", str(batch_id))
    return reader.load(counter).select("key.content_id", "value.count")


def views_counter_stream(spark: SparkSession, folder: str, root: str | None = None,
                         group: str = config.DEFAULT_GROUP, max_files_per_trigger: int | None = None) -> DataFrame:
    """Running unique-play counts per content; every change is published to
    ``<group>.views.by-title``. Returns the final count per content."""
    root = _root(spark, root, "views-counter")
    st = StateTables(spark, root)
    _count_views(spark, folder, st, group, max_files_per_trigger)
    return st.latest_per_key(f"{group}.{config.OUTPUT_VIEWS}", ["content_id"],
                             _schema(spark, VIEW_UPDATES)).select("content_id", "count")


def live_views_endpoint(spark: SparkSession, folder: str, root: str | None = None,
                        group: str = config.DEFAULT_GROUP, max_files_per_trigger: int | None = None) -> DataFrame:
    """Answer view-count lookups from the running counter's state.

    A request asked while the plays of a batch were arriving (after the
    previous batch's latest one, up to this batch's) is answered with that
    batch: from the counts it changed, and for other titles from the state
    store. Requests after the end of the stream get the final counts. Content
    ids are matched exactly; null or empty ids are not found.
    """
    root = _root(spark, root, "views-endpoint")
    st = StateTables(spark, root)
    requests = tables.view_requests(spark, folder)

    def answer(changed: DataFrame, batch_id: int) -> None:
        asked_before = scalar(st.latest("_state/endpoint/answered_until", batch_id, _schema(spark, PROGRESS)), "stream_time")
        until = scalar(changed.agg(F.max("last_record_ts").alias("m")), "m")
        until = max([t for t in (asked_before, until) if t is not None], default=None)
        st.replace("_state/endpoint/answered_until", batch_id, spark.createDataFrame([(until,)], PROGRESS))
        due = requests.where(F.col("requested_at") <= F.lit(until)) if until is not None else requests.limit(0)
        if asked_before is not None:
            due = due.where(F.col("requested_at") > F.lit(asked_before))
        counts = changed.select("content_id", "count")
        if batch_id:
            earlier = current_views(spark, _counter(root), batch_id - 1)
            counts = counts.union(earlier.join(changed, "content_id", "left_anti"))
        st.write("answers", batch_id, _answer(due, counts))

    _count_views(spark, folder, st, group, max_files_per_trigger, answer)
    answered = st.all("answers", _schema(spark, ANSWERS))
    rest = requests.join(answered.select("request_id"), "request_id", "left_anti")
    return answered.unionByName(_answer(rest, current_views(spark, _counter(root))))


def _answer(requests: DataFrame, counts: DataFrame) -> DataFrame:
    asked = requests.withColumn("_cid", F.when(F.col("content_id") != "", F.col("content_id")))
    joined = asked.join(counts.select(F.col("content_id").alias("_cid"), "count"), "_cid", "left")
    return joined.select("request_id", "content_id", "requested_at", F.col("count").isNotNull().alias("found"),
                         "count")


# --- trending --------------------------------------------------------------------

def encode_trending(rows: DataFrame) -> DataFrame:
    value = json_object(contentId=F.col("content_id"), title=F.col("title"), genre=F.col("genre"),
                        windowStart=instant_text(F.col("window_start")),
                        windowEnd=instant_text(F.col("window_end")), count=F.col("count"))
    return rows.select("*", F.col("content_id").alias("message_key"), value.alias("value"))


def _trending_handler(st: StateTables, folder: str, group: str,
                      grace_minutes: int = config.TRENDING_GRACE_MINUTES):
    """Handler of batches of new plays."""
    spark = st.spark

    def handle(batch: DataFrame, batch_id: int) -> None:
        new = batch.persist()
        before, after = _advance(st, batch_id, new, "_state/trending/progress")
        counted = stream_time.counted_play_windows(new, grace_minutes, initial=before, checkpoint=False)
        delta = (counted.groupBy("content_id", "window_start", "window_end")
                 .agg(F.count(F.lit(1)).alias("_delta"), F.max("record_ts").alias("last_record_ts")))
        prev = st.latest("_state/trending/open_windows", batch_id, _schema(spark, LIVE_WINDOWS))
        merged = (prev.join(delta, ["content_id", "window_start", "window_end"], "full_outer")
                  .select("content_id", "window_start", "window_end",
                          (F.coalesce("count", F.lit(0)) + F.coalesce("_delta", F.lit(0))).cast("bigint").alias("count"),
                          "_delta", "last_record_ts")
                  .persist())
        # The catalog is re-read every batch, so edits are seen without a restart.
        decoded_catalog = catalog.decode_catalog(tables.catalog_records(spark, folder))
        changed = merged.where(F.col("_delta").isNotNull()).select(
            "content_id", "window_start", "window_end", "count", "last_record_ts")
        enriched = trending.trending_with_catalog_at(changed, decoded_catalog)
        st.publish(f"{group}.{config.OUTPUT_TRENDING}", batch_id, encode_trending(enriched))
        still_open = merged.where(F.col("window_end") + _minutes(grace_minutes) > F.lit(after)) \
            if after is not None else merged
        st.replace("_state/trending/open_windows", batch_id, still_open.select("content_id", "window_start", "window_end", "count"))
        merged.unpersist()
        new.unpersist()
    return handle


def trending_stream(spark: SparkSession, folder: str, root: str | None = None, group: str = config.DEFAULT_GROUP,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Hopping-window trending counts with 180 minutes of grace, enriched with
    the catalog as it stood; updates go to ``<group>.trending``. Returns the
    final row per (content, window)."""
    root = _root(spark, root, "trending")
    st = StateTables(spark, root)
    stream = _new_plays(valid_stream(spark, folder, max_files_per_trigger))
    run_to_completion(stream, _trending_handler(st, folder, group), f"{root}/_checkpoints/trending",
                      "trending_stream", "update")
    return final_trending(st, group).select(*trending.TRENDING_COLUMNS)


def final_trending(st: StateTables, group: str) -> DataFrame:
    return st.latest_per_key(f"{group}.{config.OUTPUT_TRENDING}", ["content_id", "window_start"],
                             _schema(st.spark, TRENDING_UPDATES))


# --- buffering storms --------------------------------------------------------------

def encode_alerts(rows: DataFrame) -> DataFrame:
    value = json_object(contentId=F.col("content_id"), region=F.col("region"),
                        windowStart=instant_text(F.col("window_start")),
                        windowEnd=instant_text(F.col("window_end")), bufferingCount=F.col("buffering_count"))
    key = F.concat(F.col("content_id"), F.lit("|"), F.col("region"))
    return rows.select("*", key.alias("message_key"), value.alias("value"))


def _alerts_handler(st: StateTables, group: str, grace_minutes: int = config.ALERT_GRACE_MINUTES,
                    threshold: int = config.STORM_THRESHOLD, landed: bool = False):
    spark = st.spark
    keys = ["content_id", "region", "window_start", "window_end"]

    def handle(batch: DataFrame, batch_id: int) -> None:
        buffering = buffering_events(_typed(batch, landed)).persist()
        before, after = _advance(st, batch_id, buffering, "_state/alerts/progress")
        timed = stream_time.timed_buffering(buffering, initial=before, checkpoint=False)
        accepted = timed.where(F.col("window_end") + _minutes(grace_minutes) > F.col("stream_time")).persist()
        delta = accepted.groupBy(*keys).agg(F.count(F.lit(1)).alias("_delta"))
        prev = st.latest("_state/alerts/open_windows", batch_id, _schema(spark, LIVE_ALERT_WINDOWS))
        merged = (prev.join(delta, keys, "full_outer")
                  .select(*keys, (F.coalesce("buffering_count", F.lit(0)) + F.coalesce("_delta", F.lit(0)))
                          .cast("bigint").alias("buffering_count"), "_delta")
                  .persist())
        # One message for each event from the threshold on; only events of such windows are put in order.
        storms = merged.where(F.col("_delta").isNotNull() & (F.col("buffering_count") >= threshold))
        ordered = running_count(
            accepted.join(storms.select(*keys, (F.col("buffering_count") - F.col("_delta")).alias("_before")), keys),
            "_nth", ["content_id", "region", "window_start"])
        alerts = ordered.select(*keys, (F.col("_before") + F.col("_nth")).alias("buffering_count"))
        st.publish(f"{group}.{config.OUTPUT_ALERTS}", batch_id,
                   encode_alerts(alerts.where(F.col("buffering_count") >= threshold)))
        still_open = merged.where(F.col("window_end") + _minutes(grace_minutes) > F.lit(after)) \
            if after is not None else merged
        st.replace("_state/alerts/open_windows", batch_id, still_open.select(*keys, "buffering_count"))
        merged.unpersist()
        accepted.unpersist()
        buffering.unpersist()
    return handle


def storm_alert_stream(spark: SparkSession, folder: str, root: str | None = None,
                       group: str = config.DEFAULT_GROUP, max_files_per_trigger: int | None = None) -> DataFrame:
    """One-minute BUFFERING counts with two minutes of grace; an alert is
    published to ``<group>.alerts.qoe`` each time a window's count reaches
    or passes 30, while the window is open. Returns the final alerts."""
    root = _root(spark, root, "storm-alerts")
    st = StateTables(spark, root)
    stream = record_stream(spark, folder, "playback_records", max_files_per_trigger)
    run_to_completion(stream, _alerts_handler(st, group), f"{root}/_checkpoints/alerts", "storm_alert_stream")
    return final_alerts(st, group).select(*ALERT_COLUMNS)


def final_alerts(st: StateTables, group: str) -> DataFrame:
    return st.latest_per_key(f"{group}.{config.OUTPUT_ALERTS}", ["content_id", "region", "window_start"],
                             _schema(st.spark, ALERT_UPDATES))


def valid_schema(spark: SparkSession):
    return _schema(spark, VALID)


def run_on_landed(st: StateTables, name: str, folder: str, group: str) -> None:
    """Run the trending and alert jobs over the valid events landed as ``name``."""
    events = validation.typed_events(st.landed(name, valid_schema(st.spark)))
    run_to_completion(_new_plays(events), _trending_handler(st, folder, group), f"{st.root}/_checkpoints/trending",
                      "trending_stream", "update")
    run_to_completion(events, _alerts_handler(st, group, landed=True), f"{st.root}/_checkpoints/alerts", "storm_alert_stream")


# --- viewing sessions ------------------------------------------------------------

def _encode_sessions(rows: DataFrame) -> DataFrame:
    value = json_object(userId=F.col("user_id"), sessionStart=instant_text(F.col("session_start"), "SSS"),
                        sessionEnd=instant_text(F.col("session_end"), "SSS"), durationSeconds=F.col("duration_seconds"),
                        eventCount=F.col("event_count"), lastContentId=F.col("last_content_id"))
    return rows.select("*", F.col("user_id").alias("message_key"), value.alias("value"))


def _sessions_handler(st: StateTables, output: str = "sessions", gap_minutes: int = config.SESSION_GAP_MINUTES,
                      lateness_minutes: int = config.SESSION_LATENESS_MINUTES):
    spark = st.spark

    def handle(batch: DataFrame, batch_id: int) -> None:
        new = batch.persist()
        before, after = _advance(st, batch_id, new, "_state/sessions/progress")
        timed = stream_time.with_stream_time(new, initial=before)
        kept = timed.where(F.col("event_time") >= F.col("stream_time") - _minutes(lateness_minutes))
        live = st.latest("_state/sessions/open", batch_id, _schema(spark, sessions.INTERVAL))
        merged = sessions.merge_intervals(live.unionByName(sessions.minute_intervals(kept)), gap_minutes).persist()
        # no event that is still accepted can reach a session that ended before the horizon
        horizon = F.lit(after).cast("timestamp") - _minutes(lateness_minutes) - _minutes(gap_minutes)
        is_final = F.coalesce(F.col("session_end") < horizon, F.lit(False))
        st.publish(output, batch_id, _encode_sessions(sessions.with_duration(merged.where(is_final))))
        st.replace("_state/sessions/open", batch_id, merged.where(~is_final))
        merged.unpersist()
        new.unpersist()
    return handle


def viewing_sessions_stream(spark: SparkSession, folder: str, root: str | None = None,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Sessions from the event stream (30-minute gap); events more than 180
    minutes behind the stream time are dropped. A session is written once
    no future event can extend it; sessions still open at the end of the
    input are returned as they stand."""
    root = _root(spark, root, "sessions")
    st = StateTables(spark, root)
    stream = _new_session_events(valid_stream(spark, folder, max_files_per_trigger))
    run_to_completion(stream, _sessions_handler(st), f"{root}/_checkpoints/sessions", "viewing_sessions_stream", "update")
    return _all_sessions(st, "sessions").select(*sessions.SESSION_COLUMNS)


def _new_session_events(valid: DataFrame) -> DataFrame:
    return _new_events(valid.select("event_id", "record_ts", "offset", "user_id", "content_id", "event_time"))


def _all_sessions(st: StateTables, output: str) -> DataFrame:
    """The sessions published so far and, as they stand, those still open."""
    live = st.latest("_state/sessions/open", 1 << 62, _schema(st.spark, sessions.INTERVAL))
    return st.all(output, _schema(st.spark, SESSION_MESSAGES)).unionByName(_encode_sessions(sessions.with_duration(live)))


# --- catalog table -------------------------------------------------------------------

def _catalog_handler(st: StateTables):
    spark = st.spark
    state_cols = _schema(spark, CATALOG_STATE).fieldNames()

    def handle(batch: DataFrame, batch_id: int) -> None:
        decoded = catalog.decode_catalog(batch)
        latest = (decoded.groupBy("key")
                  .agg(F.max(F.struct("record_ts", "offset", "is_deletion", *catalog.ITEM_FIELDS)).alias("_l"))
                  .select(F.col("key").alias("content_id"), *[F.col(f"_l.{c}") for c in state_cols[1:]]))
        prev = st.latest("catalog", batch_id, _schema(spark, CATALOG_STATE))
        both = prev.unionByName(latest)
        merged = (both.groupBy("content_id")
                  .agg(F.max(F.struct(*state_cols[1:])).alias("_l"))
                  .select("content_id", *[F.col(f"_l.{c}") for c in state_cols[1:]]))
        st.replace("catalog", batch_id, merged)
    return handle


def catalog_upsert(spark: SparkSession, folder: str, root: str | None = None,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep a catalog table current from the changelog stream: per batch, the
    latest record per key upserts its row, a tombstone deletes it. Returns
    the table after all input."""
    root = _root(spark, root, "catalog-upsert")
    st = StateTables(spark, root)
    stream = record_stream(spark, folder, "catalog_records", max_files_per_trigger)
    run_to_completion(stream, _catalog_handler(st), f"{root}/_checkpoints/catalog", "catalog_upsert")
    return current_catalog(spark, root)


def current_catalog(spark: SparkSession, root: str) -> DataFrame:
    table = StateTables(spark, root).latest("catalog", 1 << 62, _schema(spark, CATALOG_STATE))
    return table.where(~F.col("is_deletion")).select(*catalog.SNAPSHOT_COLUMNS)


# --- the whole application --------------------------------------------------------------

def _plays_handler(st: StateTables):
    def handle(batch: DataFrame, batch_id: int) -> None:
        st.land("new_plays", batch_id, batch)
        if not st.is_finished("new_plays", batch_id):
            st.finish("new_plays", batch_id)
    return handle


def _start_producers(st: StateTables, records: DataFrame, group: str, clock: str = "event_time", **trigger) -> list:
    """Land the valid events with their dead letters, and the plays without repeats."""
    checkpoints = f"{st.root}/_checkpoints/{group}"
    return [start(records, _ingest_handler(st, group, clock), f"{checkpoints}.{config.OUTPUT_DLQ}",
                  f"app_{config.OUTPUT_DLQ}", **trigger),
            start(_new_plays(_valid(records, clock)), _plays_handler(st), f"{checkpoints}.new_plays", "app_new_plays",
                  output_mode="update", **trigger)]


def _start_consumers(st: StateTables, folder: str, group: str, max_batches: int | None, **trigger) -> list:
    views = start(_running_counts(st), _views_handler(st, group), f"{st.root}/_checkpoints/{group}.{config.OUTPUT_VIEWS}",
                  f"app_{config.OUTPUT_VIEWS}", output_mode="update", **trigger)
    consumers = [(config.OUTPUT_TRENDING, "new_plays", NEW_PLAYS, _trending_handler(st, folder, group)),
                 (config.OUTPUT_ALERTS, "valid_events", VALID, _alerts_handler(st, group, landed=True))]
    return [views] + [
            start(st.follow(landed, max_batches),
                  st.whole_batches(landed, _schema(st.spark, schema), f"_state/{output}/landed", handler),
                  f"{st.root}/_checkpoints/{group}.{output}", f"app_{output}", **trigger)
            for output, landed, schema, handler in consumers]


def start_application(spark: SparkSession, folder: str, root: str, group: str = config.DEFAULT_GROUP,
                      records: DataFrame | None = None, sink=None, processing_time: str = "30 seconds",
                      max_files_per_trigger: int | None = None, clock: str = "event_time",
                      with_sessions: bool = False) -> list:
    """Start the outputs of the application together and keep them running; returns the streaming queries.

    ``records`` is the stream of raw events, by default the files of
    ``playback_records`` as they arrive; ``kafka_record_stream`` gives one
    from a topic. ``sink(output, messages)`` receives each published batch,
    for instance to pass it to ``publish_to_kafka``. Started again with the
    same ``root``, all outputs go on where they stopped. ``clock`` is the
    column that windows, sessions and grace periods go by: the time of the
    event, or ``record_ts``. ``with_sessions`` adds viewing sessions as a fifth
    output, ``<group>.sessions``. The queries come in an order in which each
    one reads what those before it write.
    """
    st = StateTables(spark, root, sink)
    raw = record_stream(spark, folder, "playback_records", max_files_per_trigger) if records is None else records
    live = {"available_now": False, "processing_time": processing_time}
    started = _start_producers(st, raw, group, clock, **live)
    if with_sessions:
        output = f"{group}.{config.OUTPUT_SESSIONS}"
        started.append(start(_new_session_events(_valid(raw, clock)), _sessions_handler(st, output),
                             f"{st.root}/_checkpoints/{output}", f"app_{config.OUTPUT_SESSIONS}", output_mode="update", **live))
    return [*started, *_start_consumers(st, folder, group, 1, **live)]


def playback_analytics_app(spark: SparkSession, folder: str, root: str | None = None,
                           group: str = config.DEFAULT_GROUP, max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the four outputs of the application over all events there are.

    ``<group>.dlq`` (dead letters), ``<group>.views.by-title`` (view count
    updates), ``<group>.trending`` (trending window updates, enriched from
    the catalog as it changes) and ``<group>.alerts.qoe`` (storm alerts).

    One query validates the raw records, writes the dead letters and lands
    the valid events per batch; another lands the plays without repeats, for
    views and trending alike. The views, trending and alerts queries take
    landed batches whole and in order, so neither the number of files in a
    batch nor their times matter.
    Each output is its own query with its own checkpoint and resumes
    independently. ``start_application`` runs the same queries continuously.

    Returns the final message of every output key: every dead letter, the
    last view count per content, the last trending row per (content,
    window) and the last alert per window.
    """
    root = _root(spark, root, "playback-app")
    st = StateTables(spark, root)
    raw = record_stream(spark, folder, "playback_records", max_files_per_trigger)
    for query in _start_producers(st, raw, group):
        query.awaitTermination()
    for query in _start_consumers(st, folder, group, max_files_per_trigger and 1):
        query.awaitTermination()
    return app_messages(spark, root, group)


def app_messages(spark: SparkSession, root: str, group: str = config.DEFAULT_GROUP, with_sessions: bool = False) -> DataFrame:
    """The final messages of the outputs as (output, message_key, value)."""
    st = StateTables(spark, root)
    dlq = dead_letter_output(spark, root, group)
    views = st.latest_per_key(f"{group}.{config.OUTPUT_VIEWS}", ["content_id"], _schema(spark, VIEW_UPDATES))
    parts = [
        dlq.select(F.lit(f"{group}.{config.OUTPUT_DLQ}").alias("output"), "message_key", "value"),
        views.select(F.lit(f"{group}.{config.OUTPUT_VIEWS}").alias("output"), "message_key", "value"),
        final_trending(st, group).select(F.lit(f"{group}.{config.OUTPUT_TRENDING}").alias("output"),
                                          "message_key", "value"),
        final_alerts(st, group).select(F.lit(f"{group}.{config.OUTPUT_ALERTS}").alias("output"),
                                        "message_key", "value"),
    ]
    if with_sessions:
        output = f"{group}.{config.OUTPUT_SESSIONS}"
        parts.append(_all_sessions(st, output).select(F.lit(output).alias("output"), "message_key", "value"))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
