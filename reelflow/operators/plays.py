"""Deduplicated plays and view counts.

Only valid PLAY events are views. Repeated messages carry the same
``event_id``; the first arrival (by ``record_ts``, then ``offset``) is kept
and later copies are dropped even when their payload differs. Views are
counted per ``content_id`` exactly as stored (case, spaces, the empty id).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelflow.operators.ordering import first_by_arrival, running_count

UNIQUE_PLAY_COLUMNS = ("offset", "key", "event_id", "user_id", "content_id", "device", "region",
                       "position_seconds", "bitrate_kbps", "event_time", "record_ts")


def unique_plays(valid: DataFrame) -> DataFrame:
    """One row per PLAY event_id: its first arrival.

    The type filter comes first, so a HEARTBEAT with the same id never hides
    a PLAY. One shuffle on event_id, with partial aggregation.
    """
    plays = valid.where(F.col("event_type") == "PLAY").select(*UNIQUE_PLAY_COLUMNS)
    return first_by_arrival(plays, ["event_id"])


def payload_digest(df: DataFrame):
    """SHA-256 of the raw value text (null for null): compares payloads exactly
    without moving multi-KB texts through a shuffle. Uses ``value_digest``
    when the classification already computed it."""
    if "value_digest" in df.columns:
        return F.col("value_digest")
    return F.sha2(F.col("value"), 256)


def dropped_duplicate_plays(classified: DataFrame) -> DataFrame:
    """Valid PLAY records that deduplication discards, with the kept record.

    ``same_payload`` compares the dropped and kept value texts through their
    SHA-256 digests. The kept record is the minimum by arrival per event_id,
    found by a partial aggregate; only ids with copies meet in the join.
    """
    plays = (classified.where(F.col("reason").isNull() & (F.col("event_type") == "PLAY"))
             .select("offset", "event_id", "content_id", "record_ts", payload_digest(classified).alias("_digest")))
    kept = (plays.groupBy("event_id")
            .agg(F.min(F.struct("record_ts", "offset", "_digest")).alias("_k"), F.count(F.lit(1)).alias("_n"))
            .where(F.col("_n") > 1)
            .select("event_id", F.col("_k.offset").alias("kept_offset"), F.col("_k._digest").alias("_kept_digest")))
    dropped = plays.join(kept, "event_id").where(F.col("offset") != F.col("kept_offset"))
    same = F.coalesce(F.col("_digest") == F.col("_kept_digest"),
                      F.col("_digest").isNull() & F.col("_kept_digest").isNull())
    return dropped.select("offset", "event_id", "content_id", "record_ts", "kept_offset",
                          same.alias("same_payload"))


def views_by_content(unique: DataFrame) -> DataFrame:
    """Unique plays per content_id (partial + final hash aggregate)."""
    return unique.groupBy("content_id").agg(F.count(F.lit(1)).alias("count"))


def views_changelog(unique: DataFrame) -> DataFrame:
    """The view counter's update stream: each play's new running count."""
    counted = running_count(unique.select("offset", "content_id", "record_ts"), "count", ["content_id"])
    return counted.select("offset", "content_id", "count")


def views_as_of(unique: DataFrame, as_of) -> DataFrame:
    """View counts over the records that arrived at or before ``as_of``.

    First-arrival deduplication is prefix-stable: if any copy of an id
    arrived by ``as_of``, its first copy did, so filtering the unique plays
    equals classifying and deduplicating the prefix. The filter is pushed
    to the scan.
    """
    return views_by_content(unique.where(F.col("record_ts") <= F.lit(as_of).cast("timestamp")))


def views_lookup(requests: DataFrame, views: DataFrame) -> DataFrame:
    """Answer every lookup with the exact content's count (no trimming)."""
    answers = views.select(F.col("content_id").alias("_cid"), F.col("count"))
    asked = requests.withColumn("_cid", F.when(F.col("content_id") != "", F.col("content_id")))
    joined = asked.join(answers, "_cid", "left")
    return joined.select("request_id", "content_id", F.col("count").isNotNull().alias("found"), "count")


def views_lookup_at_request_time(requests: DataFrame, unique: DataFrame,
                                 bucket_unit: str = "minute") -> DataFrame:
    """Answer every lookup with the count as it stood when it was asked.

    For request r on content c: the unique plays of c with record_ts <= r.
    Per (content, minute) play counts are summed into prefixes per content;
    the plays of the request's own minute are counted by a window over that
    single (content, minute), into which the request is merged as a
    zero-weight row ordered after plays of the same instant.
    """
    plays = unique.select("content_id", F.col("record_ts").alias("_t"))
    asked = requests.where(F.col("content_id").isNotNull() & (F.col("content_id") != ""))
    probe = asked.select("content_id", F.col("requested_at").alias("_t"), "request_id")
    merged = (plays.select("content_id", "_t", F.lit(None).cast("bigint").alias("request_id"),
                           F.lit(1).alias("_w"), F.lit(0).alias("_kind"))
              .unionByName(probe.select("content_id", "_t", "request_id", F.lit(0).alias("_w"),
                                        F.lit(1).alias("_kind"))))
    counted = running_count(merged, "_n", ["content_id"], order=("_t", "_kind", "request_id"),
                            bucket_unit=bucket_unit, weight="_w")
    answers = counted.where(F.col("_kind") == 1).select("request_id", "_n")
    joined = requests.join(answers, "request_id", "left")
    found = F.coalesce(F.col("_n") > 0, F.lit(False))
    return joined.select("request_id", "content_id", found.alias("found"),
                         F.when(found, F.col("_n")).alias("count"))


def approx_views_by_content(valid: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated unique plays per content without the exact dedup shuffle.

    Counts distinct PLAY event ids per content with HyperLogLog++
    (``approx_count_distinct``) straight from the valid events: each task
    keeps one fixed-size sketch per content and only sketches are shuffled,
    so a hot title costs no more than a cold one. Repeated messages carry
    the same id and cannot raise an estimate, and sketches merge in any
    order, so the result does not depend on row order.
    """
    plays = valid.where(F.col("event_type") == "PLAY")
    return (plays.groupBy("content_id")
            .agg(F.approx_count_distinct("event_id", rsd).cast("double").alias("approx_count")))
