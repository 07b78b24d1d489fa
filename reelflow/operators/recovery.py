"""Dead letters that can be won back: known enum values that were only written differently."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelflow import config
from reelflow.operators.ordering import first_by_arrival, materialize
from reelflow.operators.validation import VALID_EVENT_COLUMNS

_DOMAINS = {"event_type": config.EVENT_TYPES, "device": config.DEVICES, "region": config.REGIONS}


def _corrected(name: str) -> F.Column:
    """The value without surrounding white space and with a-z in upper case; other letters stay as they are."""
    return F.translate(F.regexp_replace(F.col(name), r"\A[ \t\r\n]+|[ \t\r\n]+\z", ""),
                       "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ")


def split_dead_letters(classified: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(recovered events, remaining dead letters) of classified records.

    An event rejected for an unknown enum value is recovered if all three enum
    fields are known once they are corrected. It has the columns of valid
    events. All other dead letters stay as they are, with reason and raw text;
    for them the records must carry their ``value``.
    """
    known = F.lit(True)
    for name, domain in _DOMAINS.items():
        known = known & F.coalesce(_corrected(name).isin(*domain), F.lit(False))
    recovers = (F.col("reason") == config.REASON_UNKNOWN_ENUM) & known
    recovered = classified.where(recovers).select(
        *(_corrected(c).alias(c) if c in _DOMAINS else F.col(c) for c in VALID_EVENT_COLUMNS))
    rest = classified.where(F.col("reason").isNotNull() & ~recovers)
    return recovered, rest.select("offset", "key", "reason", *([F.col("value").alias("raw")] if "value" in rest.columns else []))


def with_new_views(recovered: DataFrame, valid: DataFrame) -> DataFrame:
    """``recovered`` events and whether each adds a view: the first PLAY of an id that no valid PLAY has.

    The recovered ids are few. They are looked up among the valid plays by a
    semi-join, so that Spark can filter the plays by them before any exchange.
    """
    recovered = materialize(recovered)
    first = first_by_arrival(recovered.where("event_type = 'PLAY'").select("event_id", "record_ts", "offset"), ["event_id"])
    known = (valid.where("event_type = 'PLAY'").select("event_id")
             .join(first.select("event_id"), "event_id", "left_semi").distinct())
    new = first.join(known, "event_id", "left_anti").select("offset", F.lit(True).alias("_new"))
    return recovered.join(new, "offset", "left").select(*recovered.columns, F.coalesce("_new", F.lit(False)).alias("new_view"))
