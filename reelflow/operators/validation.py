"""Validation of raw playback records and routing of rejects.

A raw record is ``offset, partition, key, value, record_ts``. Its value is
decoded tolerantly (an unreadable payload is marked, never an error), then
checked:

* ``readable`` - exactly one JSON object with well-typed known fields;
* ``required`` - event_id, event_type, user_id, content_id and timestamp
  are non-null (empty strings pass);
* ``bounds``   - position_seconds is non-null and >= 0 (bitrate unchecked);
* ``instant``  - timestamp is an ISO-8601 instant;
* ``enums``    - event_type, device and region are in their domains.

The first failing check gives the record's reject reason; a record with no
reason is valid. Everything is one projection over the scan: no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelflow import config
from reelflow.functions.instants import parse_instant
from reelflow.functions.json_fields import decode_json, parse_all_fields, single_object

EVENT_STRING_FIELDS = ("event_id", "event_type", "user_id", "content_id", "device", "region", "timestamp")
EVENT_INT_FIELDS = ("position_seconds", "bitrate_kbps")
EVENT_FIELDS = EVENT_STRING_FIELDS[:-1] + EVENT_INT_FIELDS + ("timestamp",)
FLAG_COLUMNS = ("required", "bounds", "instant", "enums")
VALID_EVENT_COLUMNS = ("offset", "key", "event_id", "event_type", "user_id", "content_id", "device",
                       "region", "position_seconds", "bitrate_kbps", "event_time", "record_ts")


def _decoded(records: DataFrame) -> DataFrame:
    """Records with the decoded event fields added as columns."""
    return decode_json(records, "value", EVENT_STRING_FIELDS, EVENT_INT_FIELDS)


def _barrier(df: DataFrame) -> DataFrame:
    """Stop later filters from being pushed below this point.

    A filter on a derived column (``reason is null``) would otherwise be
    rewritten in terms of the JSON parse and pushed to the scan, repeating
    the parse inside the filter. A one-element ``explode`` is opaque to
    predicate pushdown, so the parse stays single.
    """
    cols = df.columns
    return (df.select(F.explode(F.array(F.struct(*cols))).alias("_r"))
            .select(*[F.col(f"_r.`{c}`").alias(c) for c in cols]))


def decode_events(records: DataFrame) -> DataFrame:
    """offset, readable and the decoded event fields of every raw record."""
    return _barrier(_decoded(records).select("offset", "readable", *EVENT_FIELDS))


def _with_flags(decoded: DataFrame) -> DataFrame:
    readable = F.col("readable")
    required = F.col("event_id").isNotNull()
    for name in ("event_type", "user_id", "content_id", "timestamp"):
        required = required & F.col(name).isNotNull()
    bounds = F.coalesce(F.col("position_seconds") >= 0, F.lit(False))
    instant = F.col("_event_ts").isNotNull()
    enums = (F.coalesce(F.col("event_type").isin(*config.EVENT_TYPES), F.lit(False))
             & F.coalesce(F.col("device").isin(*config.DEVICES), F.lit(False))
             & F.coalesce(F.col("region").isin(*config.REGIONS), F.lit(False)))
    parsed = decoded.select("*", parse_instant(F.col("timestamp")).alias("_event_ts"))
    return parsed.select(
        *decoded.columns,
        F.when(readable, F.col("_event_ts")).alias("event_time"),
        F.when(readable, required).alias("required"),
        F.when(readable, bounds).alias("bounds"),
        F.when(readable, instant).alias("instant"),
        F.when(readable, enums).alias("enums"),
    )


def validation_flags(records: DataFrame) -> DataFrame:
    """Each check evaluated on its own for every raw record (null when unreadable)."""
    return _barrier(_with_flags(_decoded(records)).select("offset", "readable", *FLAG_COLUMNS))


def classify(records: DataFrame, keep_raw: bool | str = True) -> DataFrame:
    """Every raw record with decoded fields, flags, event_time and reason.

    With ``keep_raw`` all input columns are kept (including the raw
    ``value``), so dead letters and duplicate reports can be derived from
    the same single parse; jobs that only need typed events pass False and
    do not carry the multi-KB payload texts past the decode; ``"digest"``
    keeps only ``value_digest``, the SHA-256 of the text, for jobs that
    compare payloads without needing them.
    """
    flagged = _with_flags(_decoded(records))
    reason = (F.when(~F.col("readable"), F.lit(config.REASON_UNREADABLE))
              .when(~F.col("required"), F.lit(config.REASON_MISSING_FIELD))
              .when(~F.col("bounds") | ~F.col("instant"), F.lit(config.REASON_BAD_VALUE))
              .when(~F.col("enums"), F.lit(config.REASON_UNKNOWN_ENUM)))
    out = flagged.select("*", reason.alias("reason"))
    if keep_raw == "digest":
        out = out.withColumn("value_digest", F.sha2(F.col("value"), 256)).drop("value", "partition")
    elif not keep_raw:
        out = out.drop("value", "partition")
    return _barrier(out)


CLASSIFIED_COLUMNS = ("offset", "key", "event_id", "event_type", "user_id", "content_id", "device", "region",
                      "position_seconds", "bitrate_kbps", "timestamp", "event_time", "record_ts", "reason")


def classified_events(records: DataFrame) -> DataFrame:
    return classify(records).select(*CLASSIFIED_COLUMNS)


def valid_events(classified: DataFrame) -> DataFrame:
    """Valid records as typed playback events (repeats kept)."""
    return classified.where(F.col("reason").isNull()).select(*VALID_EVENT_COLUMNS)


def typed_events(stored: DataFrame) -> DataFrame:
    """Valid events read back from where they were stored, with filters kept apart from the scan as after a decode."""
    return _barrier(stored.select(*VALID_EVENT_COLUMNS))


def dead_letters(classified: DataFrame) -> DataFrame:
    """Rejected records with their reason and the untouched raw text."""
    return (classified.where(F.col("reason").isNotNull())
            .select("offset", "key", "reason", F.col("value").alias("raw")))


def rejection_report(classified: DataFrame) -> DataFrame:
    """Records per reason (null = valid) and each group's share of the input.

    One aggregation: a partial count per reason on every task, then a
    handful of rows; the total is a window over those few rows.
    """
    counts = classified.groupBy("reason").agg(F.count(F.lit(1)).alias("records"))
    total = F.sum("records").over(_whole())
    return counts.select("reason", "records", (F.col("records") / total).alias("share"))


def rejection_rate_by_hour(classified: DataFrame) -> DataFrame:
    """Input records, rejects and reject share per hour of record time."""
    hourly = (classified
              .groupBy(F.date_trunc("hour", "record_ts").alias("hour_start"))
              .agg(F.count(F.lit(1)).alias("records"),
                   F.count("reason").alias("rejected")))
    return hourly.select("hour_start", "records", "rejected",
                         (F.col("rejected") / F.col("records")).alias("share"))


def _whole():
    from pyspark.sql import Window
    return Window.partitionBy(F.lit(0))


def payload_field_profile(records: DataFrame) -> DataFrame:
    """Which fields the payloads carry at their top level, in which JSON types, how often and since when.

    Covers every payload that is one JSON object, valid or not. Fields are
    reduced to their names and types within the tasks, so neither long values
    nor a field that all players send cost more than a count.
    """
    # An object inside a payload may repeat a name, which by default fails the parse.
    records.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    parsed = records.select("record_ts", parse_all_fields(F.col("value")).alias("_w"))

    def named(entry: Column) -> Column:
        kind = F.schema_of_variant(entry["value"])
        name = (F.when(kind == "VOID", "null").when(kind == "STRING", "string").when(kind == "BOOLEAN", "boolean")
                .when(kind.startswith("OBJECT"), "object").when(kind.startswith("ARRAY"), "array").otherwise("number"))
        return F.struct(entry["key"].alias("field"), name.alias("type"))

    fields = F.array_distinct(F.transform(F.map_entries(F.get("_w.v", F.lit(0))), named))
    return (parsed.select("record_ts", F.inline(F.when(single_object(F.col("_w")), fields))).groupBy("field", "type")
            .agg(F.count(F.lit(1)).alias("records"), F.min("record_ts").alias("first_seen"), F.max("record_ts").alias("last_seen")))
