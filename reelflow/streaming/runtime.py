"""Micro-batch runtime: stream sources, versioned state tables, runner.

The streaming jobs run as ``foreachBatch`` queries. Each micro-batch is a
static DataFrame, processed with the same operators as the batch jobs, and
everything it writes goes to a folder named after its batch id:

* outputs (``<root>/<output>/batch_id=N``) - the messages published by
  batch N, so a consumer reads them in batch order;
* state (``<root>/_state/<name>/batch_id=N``) - the version of a state
  table after batch N.

Writes overwrite their batch folder and a batch only reads state versions
of earlier batches, so when Spark re-runs a batch after a failure or a
restart (same batch id, from the checkpoint), it produces exactly the same
files: no record is lost or counted twice. A version counts once its
``_SUCCESS`` marker exists, so a half-written folder of a crashed attempt
is never read.

Folders live under the checkpoint root of the session (the shared
``spark.checkpoint.dir``), never on a machine-local path of a cluster.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from reelflow.config import ensure_utc
from reelflow.sources.tables import RECORD_SCHEMA


def record_stream(spark: SparkSession, folder: str, name: str,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of table ``name`` in ``folder``.

    Accepts a folder holding ``<name>.parquet`` (a file or a folder of
    part files); new files that land there are picked up by later batches.
    On a cluster fed by Kafka, ``kafka_record_stream`` gives the same
    columns.
    """
    ensure_utc(spark)
    reader = spark.readStream.schema(RECORD_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    table = os.path.join(folder, f"{name}.parquet")
    if _is_dir(spark, table):
        return reader.parquet(table)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder)


def _is_dir(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, on any Hadoop file system (local, HDFS, S3)."""
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs.exists(jpath) and fs.getFileStatus(jpath).isDirectory()


def kafka_record_stream(spark: SparkSession, bootstrap: str, topic: str) -> DataFrame:
    """Records of a Kafka topic with the record-table columns.

    ``startingOffsets=earliest`` as the application replays a topic from
    its start; key and value are read as text so no payload can fail the
    read. Needs the spark-sql-kafka package on the cluster.
    """
    raw = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", bootstrap)
           .option("subscribe", topic).option("startingOffsets", "earliest").load())
    return raw.select(F.col("offset").cast("bigint"), F.col("partition").cast("int"),
                      F.col("key").cast("string"), F.col("value").cast("string"),
                      F.col("timestamp").alias("record_ts"))


def publish_to_kafka(messages: DataFrame, bootstrap: str, topic: str) -> None:
    """Write (message_key, value) rows of one batch to a Kafka topic.

    Call it from a ``foreachBatch`` handler next to the per-batch folder
    writes to feed consumers through Kafka; delivery is at-least-once, so
    consumers keep the last value per key (the outputs are idempotent
    updates). Needs the spark-sql-kafka package on the cluster.
    """
    (messages.select(F.col("message_key").alias("key"), F.col("value"))
     .write.format("kafka").option("kafka.bootstrap.servers", bootstrap).option("topic", topic).save())


#: Versions of a state table that a run keeps of those it wrote: a repeated batch needs the one before, readers may lag.
KEPT_VERSIONS = 3
_LAST_SCHEMA = StructType().add("finished", LongType())


class StateTables:
    """Per-batch versions of output and state tables under one root folder.

    ``sink``, if given, also receives the messages of every published batch
    as ``sink(output name, rows of (message_key, value))``, for instance to
    write them to a topic. A batch repeated after a failure reaches it again.
    """

    def __init__(self, spark: SparkSession, root: str, sink: Callable[[str, DataFrame], None] | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.sink = sink
        self._replaceable: dict[str, list[int]] = {}

    def _fs_path(self, path: str):
        jvm = self.spark._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p, p.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def folder(self, name: str) -> str:
        return f"{self.root}/{name}"

    def versions(self, name: str) -> list[int]:
        """Committed batch ids of table ``name``, ascending."""
        path, fs = self._fs_path(self.folder(name))
        if not fs.exists(path):
            return []
        out = []
        jvm = self.spark._jvm
        for status in fs.listStatus(path):
            child = status.getPath()
            base = child.getName()
            if base.startswith("batch_id=") and fs.exists(jvm.org.apache.hadoop.fs.Path(child, "_SUCCESS")):
                out.append(int(base.split("=", 1)[1]))
        return sorted(out)

    def write(self, name: str, batch_id: int, df: DataFrame) -> None:
        df.write.mode("overwrite").parquet(f"{self.folder(name)}/batch_id={batch_id}")

    def land(self, name: str, batch_id: int, df: DataFrame) -> None:
        """Add a batch to a table that others read with ``landed``; its files appear together, and only once."""
        path, fs = self._fs_path(f"{self.folder(name)}/batch_id={batch_id}")
        if fs.exists(path):  # repeated after a failure, when others may have read it
            df.write.format("noop").mode("overwrite").save()  # the state store still needs this batch
            return
        self.write(f"_drafts/{name}", batch_id, df)
        fs.mkdirs(path.getParent())
        if not fs.rename(self._fs_path(f"{self.folder('_drafts/' + name)}/batch_id={batch_id}")[0], path):
            raise OSError(f"cannot write {path}")

    def landed(self, name: str, schema: StructType) -> DataFrame:
        """Stream the rows of a table filled by ``land``."""
        path, fs = self._fs_path(self.folder(name))
        fs.mkdirs(path)
        # without recursive lookup Spark would add the number of the batch as a column
        return self.spark.readStream.schema(schema).option("recursiveFileLookup", "true").parquet(self.folder(name))

    def replace(self, name: str, batch_id: int, df: DataFrame) -> None:
        """Write a state table's next version; of the versions this object made, only the last few stay."""
        path, fs = self._fs_path(f"{self.folder(name)}/batch_id={batch_id}")
        is_new = not fs.exists(path)
        self.write(name, batch_id, df)
        if is_new:
            made = self._replaceable.setdefault(name, [])
            made.append(batch_id)
            while len(made) > KEPT_VERSIONS:
                path, fs = self._fs_path(f"{self.folder(name)}/batch_id={made.pop(0)}")
                fs.delete(path, True)

    def publish(self, name: str, batch_id: int, messages: DataFrame) -> None:
        """Write one batch of an output and hand its messages to the sink."""
        self.write(name, batch_id, messages)
        if self.sink is not None:
            written = self.spark.read.parquet(f"{self.folder(name)}/batch_id={batch_id}")
            self.sink(name, written.select("message_key", "value"))

    def _marker(self, name: str, batch_id: int) -> str:
        return f"{self.folder(name)}_finished/batch-{batch_id}"

    def is_finished(self, name: str, batch_id: int) -> bool:
        path, fs = self._fs_path(self._marker(name, batch_id))
        return fs.exists(path)

    def finish(self, name: str, batch_id: int) -> None:
        """Tell the readers of ``follow`` that a batch of ``name`` is complete.

        The marker appears under its name with its content in place, and only once.
        """
        path, fs = self._fs_path(self._marker(name, batch_id))
        draft = self.spark._jvm.org.apache.hadoop.fs.Path(path.getParent(), f".draft-{batch_id}")
        out = fs.create(draft, True)
        out.write(bytearray(f"{batch_id}\n".encode()))
        out.close()
        if not fs.rename(draft, path) and not fs.exists(path):
            raise OSError(f"cannot write {path}")

    def follow(self, name: str, max_batches: int | None = None) -> DataFrame:
        """Stream the ids of finished batches of ``name``; use with ``whole_batches``."""
        path, fs = self._fs_path(f"{self.folder(name)}_finished")
        fs.mkdirs(path)
        reader = self.spark.readStream.schema("finished bigint")
        if max_batches:
            reader = reader.option("maxFilesPerTrigger", str(max_batches))
        return reader.csv(f"{self.folder(name)}_finished")

    def whole_batches(self, name: str, schema: StructType, progress: str, handler) -> Callable[[DataFrame, int], None]:
        """A ``foreachBatch`` handler for ``follow`` that gives ``handler`` whole batches of ``name`` in their order.

        Batches are finished in the order of their ids. So when an id shows
        up, all earlier ones are complete, and those not handled yet are taken
        with it, whatever order the markers are listed in.
        """
        def handle(markers: DataFrame, batch_id: int) -> None:
            done = scalar(self.latest(progress, batch_id, _LAST_SCHEMA), "finished")
            first = 0 if done is None else done + 1
            last = scalar(markers.agg(F.max("finished").alias("finished")), "finished")
            if last is None or last < first:
                return
            handler(self.read_versions(name, list(range(first, last + 1)), schema), batch_id)
            self.replace(progress, batch_id, self.spark.createDataFrame([(last,)], _LAST_SCHEMA))
        return handle

    def read_versions(self, name: str, ids: list[int], schema: StructType) -> DataFrame:
        """The given versions of ``name``, unioned (empty when none)."""
        return self._read(name, ids, schema)

    def _read(self, name: str, ids: list[int], schema: StructType) -> DataFrame:
        if not ids:
            return self.spark.createDataFrame([], schema)
        paths = [f"{self.folder(name)}/batch_id={i}" for i in ids]
        return self.spark.read.schema(schema).parquet(*paths)

    def latest(self, name: str, before: int, schema: StructType) -> DataFrame:
        """The latest version written by a batch before ``before`` (empty if none)."""
        ids = [i for i in self.versions(name) if i < before]
        return self._read(name, ids[-1:], schema)

    def all(self, name: str, schema: StructType, with_batch_id: bool = False) -> DataFrame:
        ids = self.versions(name)
        if not ids:
            empty = self.spark.createDataFrame([], schema)
            return empty.withColumn("batch_id", F.lit(None).cast("int")) if with_batch_id else empty
        df = (self.spark.read.schema(schema).option("basePath", self.folder(name))
              .parquet(*[f"{self.folder(name)}/batch_id={i}" for i in ids]))
        if not with_batch_id:
            return df.drop("batch_id")
        return df

    def latest_per_key(self, name: str, keys: list[str], schema: StructType) -> DataFrame:
        """Consumer view of an update stream: the last published row per key."""
        updates = self.all(name, schema, with_batch_id=True)
        rest = [c for c in schema.fieldNames() if c not in keys]
        last = F.max(F.struct(F.col("batch_id"), *[F.col(c) for c in rest])).alias("_last")
        return updates.groupBy(*keys).agg(last).select(*keys, *[F.col(f"_last.`{c}`").alias(c) for c in rest])


def run_to_completion(stream: DataFrame, handler, checkpoint: str, name: str, output_mode: str = "append"):
    """Run a ``foreachBatch`` query over everything available, then stop.

    ``availableNow`` processes the backlog in one or more micro-batches
    (respecting ``maxFilesPerTrigger``) and ends; on a live deployment use a
    processing-time trigger instead. Restarting with the same checkpoint
    resumes after the last committed batch.
    """
    query = start(stream, handler, checkpoint, name, output_mode=output_mode)
    query.awaitTermination()
    return query


def start(stream: DataFrame, handler, checkpoint: str, name: str, available_now: bool = True,
          processing_time: str | None = None, output_mode: str = "append"):
    """Start a ``foreachBatch`` query and return it without waiting."""
    writer = (stream.writeStream.queryName(name).outputMode(output_mode).foreachBatch(handler)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=processing_time or "30 seconds")
    return writer.start()


def scalar(df: DataFrame, column: str):
    """The single value of a one-row DataFrame column (None when empty)."""
    rows = df.select(column).limit(1).collect()
    return rows[0][0] if rows else None
