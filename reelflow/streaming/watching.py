"""Titles that viewers began and did not finish, with the place to resume from.

A streaming aggregation keeps the latest position of every viewer and title
in Spark's state store, so a micro-batch costs what its own events cost and
neither repeated nor late messages move a position back. The catalog is read
anew for every batch and for every list: titles that were added, deleted or
got another length show without a restart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelflow import config
from reelflow.functions.messages import instant_text, json_object
from reelflow.operators import catalog
from reelflow.sources import tables
from reelflow.streaming.jobs import valid_stream
from reelflow.streaming.runtime import StateTables, run_to_completion

#: Name of the output with every changed position.
OUTPUT = "continue-watching"
LIST_COLUMNS = ("user_id", "rank", "content_id", "title", "position_seconds", "duration_seconds", "last_watched")


def latest_positions(valid: DataFrame) -> DataFrame:
    """(user_id, content_id, last) of valid events, in batch or as a stream: the latest one, at a tie the furthest."""
    return valid.groupBy("user_id", "content_id").agg(F.max(F.struct("event_time", "position_seconds")).alias("last"))


def unfinished(positions: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Positions (user_id, content_id, last) in titles of the catalog before their end; a title of unknown length has none."""
    titles = snapshot.select("content_id", "title", "duration_seconds")
    return (positions.join(titles, "content_id")
            .where(F.col("duration_seconds").isNull() | (F.col("last.position_seconds") < F.col("duration_seconds")))
            .select("user_id", "content_id", "title", "last.position_seconds", "duration_seconds",
                    F.col("last.event_time").alias("last_watched")))


def watch_lists(positions: DataFrame, snapshot: DataFrame) -> DataFrame:
    """The unfinished titles of every viewer, the one watched last first."""
    latest_first = Window.partitionBy("user_id").orderBy(F.desc("last_watched"), "content_id")
    return unfinished(positions, snapshot).withColumn("rank", F.row_number().over(latest_first)).select(*LIST_COLUMNS)


def current_positions(spark: SparkSession, root: str) -> DataFrame:
    """What the job under ``root`` holds in Spark's state store after its last finished batch."""
    state = spark.read.format("statestore").load(_checkpoint(root))
    return state.select("key.user_id", "key.content_id", F.col("value.max").alias("last"))


def _checkpoint(root: str) -> str:
    return f"{root.rstrip('/')}/_checkpoints/{OUTPUT}"


def _snapshot(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.catalog_snapshot(catalog.decode_catalog(tables.catalog_records(spark, folder)))


def continue_watching(spark: SparkSession, folder: str, root: str | None = None, group: str = config.DEFAULT_GROUP,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Bring the positions under ``root`` up to date with the event stream and return everybody's list.

    Every batch publishes the positions it changed to
    ``<group>.continue-watching``, keyed by viewer and title; a null value
    takes a title off the list.
    """
    root = root or config.fresh_folder(spark, OUTPUT)
    st = StateTables(spark, root)

    def publish(changed: DataFrame, batch_id: int) -> None:
        listed = unfinished(changed, _snapshot(spark, folder))
        value = json_object(title=F.col("title"), positionSeconds=F.col("position_seconds"),
                            durationSeconds=F.col("duration_seconds"), lastWatched=instant_text(F.col("last_watched"), "SSS"))
        key = json_object(userId=F.col("user_id"), contentId=F.col("content_id")).alias("message_key")
        rows = (changed.select("user_id", "content_id")
                .join(listed.select("user_id", "content_id", value.alias("value")), ["user_id", "content_id"], "left"))
        st.publish(f"{group}.{OUTPUT}", batch_id, rows.select(key, "value"))

    run_to_completion(latest_positions(valid_stream(spark, folder, max_files_per_trigger)), publish, _checkpoint(root),
                      "continue_watching", "update")
    return watch_lists(current_positions(spark, root), _snapshot(spark, folder))
