"""Replay of topic dumps through the running application.

The merged dump is cut into steps of equal size in the order of time. While the
application runs, the steps are put one after the other into the folder that
it reads, each by renaming a finished folder: a step is there as a whole or
not at all. The next one follows when the last has been taken in, so a
replay of any length never piles up.

Everything lies under one root folder. Started again with the same root after
a stop, the replay goes on with the first step that was not delivered, and the
application with its checkpoints.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelflow import config
from reelflow.operators import replay
from reelflow.sources import tables
from reelflow.sources.tables import RECORD_SCHEMA
from reelflow.streaming.jobs import app_messages, start_application

#: Parts in which a replay is fed to the application.
STEPS = 3


class DumpFeed:
    """The steps of a replay under ``root``: prepared once, then delivered in order."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self.incoming = f"{self.root}/replay/incoming"

    def _path(self, name: str):
        path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.root}/replay/{name}")
        return path, path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def prepare(self, lines: DataFrame, steps: int = STEPS) -> None:
        """Merge the dump lines and write the steps, the catalog and the counts; does nothing if that was done before."""
        done, fs = self._path("counts/_SUCCESS")
        if fs.exists(done):
            return
        merged = replay.dump_merge(replay.dump_scan(lines))
        records = merged.select("topic", F.col("seq").alias("offset"), F.lit(0).alias("partition"), "key", "value", "record_ts")
        total = merged.count()
        events = records.where(F.col("topic") == config.EVENTS_TOPIC).drop("topic")
        step = F.floor(F.col("offset") * steps / F.lit(max(total, 1))).cast("int")
        (events.withColumn("step", step).repartitionByRange("offset").sortWithinPartitions("offset")
         .write.mode("overwrite").partitionBy("step").parquet(f"{self.root}/replay/steps"))
        (records.where(F.col("topic") == config.CATALOG_TOPIC).drop("topic")
         .write.mode("overwrite").parquet(tables.table_path(f"{self.root}/replay", "catalog_records")))
        replay.topic_counts(merged).write.mode("overwrite").parquet(f"{self.root}/replay/counts")

    def records(self) -> DataFrame:
        """The delivered events as a stream."""
        path, fs = self._path("incoming")
        fs.mkdirs(path)
        return self.spark.readStream.schema(RECORD_SCHEMA).option("recursiveFileLookup", "true").parquet(self.incoming)

    def waiting(self) -> list[int]:
        """Steps that have not been delivered."""
        path, fs = self._path("steps")
        names = [status.getPath().getName() for status in fs.listStatus(path)]
        return sorted(int(name.removeprefix("step=")) for name in names if name.startswith("step="))

    def deliver(self, step: int) -> None:
        source, fs = self._path(f"steps/step={step}")
        if not fs.rename(source, self._path(f"incoming/step-{step}")[0]):
            raise OSError(f"cannot deliver {source}")

    def counts(self) -> DataFrame:
        """Messages per topic, and in total with a null topic."""
        return self.spark.read.schema("topic string, messages bigint").parquet(f"{self.root}/replay/counts")


def replay_dump(spark: SparkSession, lines: DataFrame, root: str, group: str = config.DEFAULT_GROUP, steps: int = STEPS,
                stop_after: int | None = None) -> DataFrame:
    """Feed dump lines (file_name, line_no, line) to the running application; returns the final messages of its five outputs.

    All windows, sessions and grace periods go by the record time, at which
    the messages were first taken in, so nothing is late. ``stop_after`` ends
    the run early, after so many steps; a run with the same ``root`` goes on
    from there.
    """
    config.ensure_utc(spark)
    feed = DumpFeed(spark, root)
    feed.prepare(lines, steps)
    queries = start_application(spark, f"{feed.root}/replay", feed.root, group, feed.records(), processing_time="0 seconds",
                                clock="record_ts", with_sessions=True)
    try:
        for step in feed.waiting()[:stop_after]:
            feed.deliver(step)
            queries[0].processAllAvailable()
        for query in queries if stop_after is None else ():
            query.processAllAvailable()
    finally:
        for query in queries:
            query.stop()
    return app_messages(spark, feed.root, group, with_sessions=True)


def replay_through_app(spark: SparkSession, folder: str, root: str | None = None, steps: int = STEPS) -> DataFrame:
    """Replay the dumps of ``folder`` through the running application; (output, message_key, value) of every final message."""
    return replay_dump(spark, tables.dump_lines(spark, folder), root or config.fresh_folder(spark, "replay-app"), steps=steps)
