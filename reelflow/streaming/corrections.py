"""Corrections of live outputs that late events left wrong.

The live jobs drop events that come after the grace period of their windows.
The full history has them, so its counts are compared with the last published
ones, and every window that differs is published again with the right count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelflow import config
from reelflow.operators import alerts, catalog, plays, trending, validation
from reelflow.operators.ordering import materialize
from reelflow.sources import tables
from reelflow.streaming import jobs
from reelflow.streaming.runtime import StateTables, run_to_completion

#: Corrections are batches of the output they correct, numbered from here on: no live batch gets that far.
FIRST_BATCH = 1 << 30
_LANDED = "counted_events"
COLUMNS = ("output", "message_key", "window_start", "published_count", "correct_count", "value")


def wrong_windows(published: DataFrame, correct: DataFrame, keys: list[str], count: str) -> DataFrame:
    """The rows of ``correct`` that were never published, or with another ``count``, with the ``published_count``."""
    known = published.select(*keys, F.col(count).alias("published_count"))
    return correct.join(known, keys, "left").where(~F.col(count).eqNullSafe(F.col("published_count")))


def publish_corrections(spark: SparkSession, folder: str, root: str, group: str = config.DEFAULT_GROUP, sink=None,
                        valid: DataFrame | None = None) -> DataFrame:
    """Correct the trending and alert outputs of the live jobs under ``root``; returns the corrections.

    They go to the outputs they correct (and to ``sink``, see ``StateTables``),
    whose readers then see the right counts. Run it once the windows in
    question are closed: an open one that still fills is wrong again with the
    next event, until the next run. ``valid`` gives the valid plays and
    buffering events of the full history where they are at hand; by default
    they are decoded from the records.
    """
    st = StateTables(spark, root, sink)
    if valid is None:
        valid = materialize(_counted(validation.valid_events(
            validation.classify(tables.playback_records(spark, folder), keep_raw=False))))
    snapshot = catalog.catalog_snapshot(catalog.decode_catalog(tables.catalog_records(spark, folder)))
    windows = trending.trending(trending.hopping_views(plays.unique_plays(valid)), snapshot)
    storms = alerts.storm_alerts(alerts.buffering_per_minute(valid))
    found = []
    for output, wrong, encode, count in (
            (config.OUTPUT_TRENDING, wrong_windows(jobs.final_trending(st, group), windows, ["content_id", "window_start"], "count"),
             jobs.encode_trending, "count"),
            (config.OUTPUT_ALERTS, wrong_windows(jobs.final_alerts(st, group), storms, ["content_id", "region", "window_start"],
                                                 "buffering_count"), jobs.encode_alerts, "buffering_count")):
        messages = materialize(encode(wrong))
        name = f"{group}.{output}"
        st.publish(name, max([FIRST_BATCH, *(batch + 1 for batch in st.versions(name))]), messages.drop("published_count"))
        found.append(messages.select(F.lit(output).alias("output"), "message_key", "window_start", "published_count",
                                     F.col(count).alias("correct_count"), "value"))
    return found[0].unionByName(found[1]).select(*COLUMNS)


def live_output_corrections(spark: SparkSession, folder: str, root: str | None = None, group: str = config.DEFAULT_GROUP,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the trending and alert jobs over all events there are, then correct what they published.

    Both jobs and the full history read the events as they were landed, so
    every record is decoded once. Under a ``root`` where the jobs ran before
    on their own, they go on from their checkpoints instead.
    """
    root = root.rstrip("/") if root else config.fresh_folder(spark, "corrections")
    st = StateTables(spark, root)
    if not st.versions(_LANDED) and any(st.versions(f"{group}.{o}") for o in (config.OUTPUT_TRENDING, config.OUTPUT_ALERTS)):
        jobs.trending_stream(spark, folder, root, group, max_files_per_trigger)
        jobs.storm_alert_stream(spark, folder, root, group, max_files_per_trigger)
        return publish_corrections(spark, folder, root, group)
    run_to_completion(_counted(jobs.valid_stream(spark, folder, max_files_per_trigger)),
                      lambda batch, batch_id: st.land(_LANDED, batch_id, batch), f"{root}/_checkpoints/{_LANDED}", "land_events")
    jobs.run_on_landed(st, _LANDED, folder, group)
    return publish_corrections(spark, folder, root, group, valid=st.all(_LANDED, jobs.valid_schema(spark)))


def _counted(valid: DataFrame) -> DataFrame:
    return valid.where(F.col("event_type").isin("PLAY", "BUFFERING"))
