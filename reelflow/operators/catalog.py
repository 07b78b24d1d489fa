"""The content catalog as a changelog: strict decoding, snapshots, history.

``catalog_records`` is a compacted topic keyed by content id. Each record's
value is a JSON catalog item, or null for a deletion of its key; the latest
record per key (by ``record_ts``, then ``offset``) is the key's state. The
catalog is not validated like events: a malformed non-null value is a
broken feed and fails the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelflow import config
from reelflow.functions.json_fields import decode_json
from reelflow.operators.ordering import materialize, running_max

CATALOG_STRING_FIELDS = ("content_id", "title", "type", "genre")
CATALOG_INT_FIELDS = ("duration_seconds", "released_year")
ITEM_FIELDS = ("title", "type", "genre", "duration_seconds", "released_year")
SNAPSHOT_COLUMNS = ("content_id", *ITEM_FIELDS)


def decode_catalog(records: DataFrame, keep=()) -> DataFrame:
    """offset, key, record_ts, is_deletion and the typed item fields.

    A non-null value that is not one well-typed JSON object raises an error
    naming its offset; the check sits in ``is_deletion``, which every
    consumer reads, so column pruning cannot skip it.
    """
    decoded = decode_json(records, "value", CATALOG_STRING_FIELDS, CATALOG_INT_FIELDS, readable_col="_ok",
                          strict=True)
    is_deletion = (F.when(F.col("value").isNull(), F.lit(True))
                   .when(~F.col("_ok"), F.raise_error(F.concat(
                       F.lit("malformed catalog value at offset "), F.col("offset").cast("string"))).cast("boolean"))
                   .otherwise(F.lit(False)))
    flagged = decoded.select("*", is_deletion.alias("is_deletion"))
    return flagged.select("offset", "key", "record_ts", *keep, "is_deletion",
                          *[F.when(~F.col("is_deletion"), F.col(f)).alias(f)
                            for f in (*CATALOG_STRING_FIELDS, *CATALOG_INT_FIELDS)])


def _latest_state(decoded: DataFrame) -> DataFrame:
    """Per key, the latest record's deletion flag and item fields."""
    latest = F.max(F.struct("record_ts", "offset", "is_deletion", *ITEM_FIELDS)).alias("_l")
    return (decoded.groupBy("key").agg(latest)
            .select(F.col("key").alias("content_id"), "_l.is_deletion", *[F.col(f"_l.{f}") for f in ITEM_FIELDS]))


def catalog_snapshot(decoded: DataFrame) -> DataFrame:
    """Latest item per key, deleted keys dropped; content_id is the record key.

    One aggregation with partial aggregation; the result has one row per
    live title and is small enough to join to anything.
    """
    return _latest_state(decoded).where(~F.col("is_deletion")).select(*SNAPSHOT_COLUMNS)


def catalog_snapshot_as_of(decoded: DataFrame, as_of) -> DataFrame:
    """The catalog as it stood at record time ``as_of`` (inclusive)."""
    return catalog_snapshot(decoded.where(F.col("record_ts") <= F.lit(as_of).cast("timestamp")))


def catalog_history(records: DataFrame, bucket_unit: str = "day") -> DataFrame:
    """Versions of every item: runs of identical value text per key.

    Records of a key in arrival order form runs of the same text (null equal
    to null); each run is a version valid from its first record until the
    next run starts. Texts are compared by SHA-256 digest, so multi-KB
    synopses are not carried through the sorts.

    A key's changelog is split into (key, day) buckets, so even a key with
    a huge share of the records is spread over tasks: the record before a
    bucket's first record is the last record of the key's previous
    non-empty bucket, and the run after a bucket's last run is the first
    run of its next non-empty bucket - both read from small per-bucket
    summaries.
    """
    order = ("record_ts", "offset")
    rows = (decode_catalog(records.withColumn("_digest", F.sha2(F.col("value"), 256)), keep=("_digest",))
            .withColumn("_b", F.date_trunc(bucket_unit, F.col("record_ts"))))
    in_bucket = Window.partitionBy("key", "_b").orderBy(*order)
    buckets = Window.partitionBy("key").orderBy("_b")
    last_in_bucket = (rows.groupBy("key", "_b")
                      .agg(F.max(F.struct(*order, F.col("_digest").alias("d"))).alias("_last"))
                      .select("key", "_b", F.lag("_last").over(buckets).alias("_prev_bucket")))
    prev = F.coalesce(F.lag(F.struct(*order, F.col("_digest").alias("d"))).over(in_bucket), F.col("_prev_bucket"))
    marked = rows.join(last_in_bucket, ["key", "_b"], "left").withColumn("_prev", prev)
    starts = materialize(marked.where(F.col("_prev").isNull() | ~F.col("_digest").eqNullSafe(F.col("_prev.d")))
                         .drop("_prev", "_prev_bucket", "_digest"))
    first_in_bucket = (starts.groupBy("key", "_b").agg(F.min("record_ts").alias("_first"))
                       .select("key", "_b", F.lead("_first").over(buckets).alias("_next_bucket")))
    valid_to = F.coalesce(F.lead("record_ts").over(in_bucket), F.col("_next_bucket"))
    return (starts.join(first_in_bucket, ["key", "_b"], "left")
            .select(F.col("offset").alias("first_offset"), F.col("key").alias("content_id"),
                    F.col("record_ts").alias("valid_from"), valid_to.alias("valid_to"),
                    F.col("is_deletion").alias("is_deleted"), *ITEM_FIELDS))


def catalog_churn(decoded: DataFrame, bucket_unit: str = "day") -> DataFrame:
    """Per UTC day, how many titles were added, deleted, added again and renamed.

    Each record is compared with the one before it of its key. That one lies in
    the same day, or is the last of the key's previous day with records, so no
    sort holds more than a key's day.
    """
    order = ("record_ts", "offset")
    state = F.struct(*order, "is_deletion", "title")
    rows = materialize(decoded.select("key", F.date_trunc(bucket_unit, "record_ts").alias("_b"), state.alias("_now")))
    buckets = Window.partitionBy("key").orderBy("_b")
    days = rows.groupBy("key", "_b").agg(F.max("_now").alias("_last")).select(
        "key", "_b", F.lag("_last").over(buckets).alias("_earlier"))
    listed = rows.where("not _now.is_deletion").groupBy("key").agg(F.min("_now").alias("_first"))
    before = F.lag("_now").over(Window.partitionBy("key", "_b").orderBy("_now.record_ts", "_now.offset"))
    compared = (rows.withColumn("_before", before).join(days, ["key", "_b"]).join(listed, "key", "left")
                .withColumn("_before", F.coalesce("_before", "_earlier")))
    is_first = F.coalesce((F.col("_now.record_ts") == F.col("_first.record_ts")) & (F.col("_now.offset") == F.col("_first.offset")),
                          F.lit(False))
    gone, was_gone = F.col("_now.is_deletion"), F.col("_before.is_deletion")
    return (compared.groupBy(F.to_date("_now.record_ts").alias("day"))
            .agg(F.count_if(is_first).alias("added"), F.count_if(gone & ~was_gone).alias("deleted"),
                 F.count_if(~gone & was_gone & ~is_first).alias("readded"),
                 F.count_if(~gone & ~was_gone & ~F.col("_now.title").eqNullSafe(F.col("_before.title"))).alias("retitled")))


def catalog_state_at(decoded: DataFrame, probes: DataFrame, key_col: str, time_col: str,
                     fields=("title", "genre")) -> DataFrame:
    """Attach to every probe the catalog state of its key at its instant.

    The state at T is the key's record with the largest (record_ts, offset)
    among those with record_ts <= T; a deletion means no entry. Probes and
    catalog records are merged per key in time order (records before probes
    of the same instant), and the state is a running max of
    struct(record_ts, offset, item) over the records - computed with the
    bucketed running max, so a key with a huge changelog is still spread
    over many tasks. The merged rows (the changelog and the probes, both
    far smaller than the event stream) are checkpointed first, so the
    probes' upstream is computed once. Adds ``_matched`` and the requested
    fields (null when not matched).
    """
    item = F.struct(F.col("record_ts").alias("t"), F.col("offset").alias("o"), F.col("is_deletion"),
                    *[F.col(f) for f in fields])
    facts = decoded.select(
        F.col("key").alias("_key"), F.col("record_ts").alias("_t"), F.lit(0).alias("_kind"),
        F.col("offset").alias("_tie"), item.alias("_item"))
    asks = probes.select("*", F.col(key_col).alias("_key"), F.col(time_col).alias("_t"),
                         F.lit(1).alias("_kind"), F.lit(None).cast("long").alias("_tie"))
    merged = materialize(facts.unionByName(asks, allowMissingColumns=True))
    state = (running_max(merged, "_item", "_state", keys=["_key"], order=("_t", "_kind", "_tie"),
                         bucket_unit="day")
             .where(F.col("_kind") == 1))
    matched = F.coalesce(~F.col("_state.is_deletion"), F.lit(False))
    return (state.select("*", matched.alias("_matched"))
            .select(*probes.columns, "_matched",
                    *[F.when(F.col("_matched"), F.col(f"_state.{f}")).alias(f) for f in fields]))


def with_catalog_defaults(matched: Column, title: Column, genre: Column) -> tuple[Column, Column]:
    """Title and genre of a trending row: the catalog's when matched (null kept),
    placeholders when there is no live entry."""
    return (F.when(matched, title).otherwise(F.lit(config.UNKNOWN_TITLE)),
            F.when(matched, genre).otherwise(F.lit(config.UNKNOWN_GENRE)))


def join_catalog(left: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Left-join rows on content_id to the snapshot, adding ``_matched``.

    A plain join: Spark broadcasts the snapshot (one row per live title) if
    its measured size is within the session's limit.
    """
    right = snapshot.select(F.col("content_id").alias("_cid"), F.lit(True).alias("_matched"),
                            *[F.col(c) for c in snapshot.columns if c != "content_id"])
    joined = left.join(right, left["content_id"] == right["_cid"], "left").drop("_cid")
    return joined.withColumn("_matched", F.coalesce(F.col("_matched"), F.lit(False)))
