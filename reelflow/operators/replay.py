"""Topic dumps: scan, chronological merge, per-topic counts and replay.

A replay folder holds one ``<topic>.jsonl`` file per topic; each line is a
JSON object ``{"key", "value", "ts_ms"}``. Lines are stripped of white
space and blank ones skipped; any other line must be one JSON object, or
the job fails (a corrupt dump must not be replayed silently). Defaults: an
absent or null key is ``''``, an absent value is ``''``, a null value stays
null (a catalog deletion) and an absent or null ``ts_ms`` is 0.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelflow.config import fresh_folder
from reelflow.functions.json_fields import json_text, parse_object, single_object
from reelflow.functions.messages import json_object
from reelflow.operators.ordering import materialize, number_rows

DUMP_SUFFIX = ".jsonl"
# White space removed around a dump line: Unicode white space as Python's
# str.strip() knows it (ASCII space and controls, NEL, NBSP, the Unicode
# spaces and separators).
_SPACE = r"[\s\x1c-\x1f\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"
SCAN_COLUMNS = ("topic", "file_name", "line_no", "key", "value", "ts_ms")
MERGE_COLUMNS = ("seq", "topic", "key", "value", "ts_ms", "record_ts")
_MERGED = "seq bigint, topic string, key string, value string, ts_ms bigint, record_ts timestamp"


def read_dump_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of the ``*.jsonl`` files of a folder as (file_name, line_no, line).

    Large files are read in several splits. A line's number is its place
    within its split plus the lines of all splits of the file before it, which
    come from one count per split.
    """
    lines = (spark.read.option("pathGlobFilter", f"*{DUMP_SUFFIX}").option("lineSep", "\n").text(folder)
             .select(F.col("_metadata.file_name").alias("file_name"), F.col("_metadata.file_block_start").alias("_split"),
                     F.monotonically_increasing_id().alias("_at"), F.col("value").alias("line")))
    lines = materialize(lines)  # the splits of a second scan could differ
    splits = lines.groupBy("file_name", "_split").agg(F.min("_at").alias("_first"), F.count(F.lit(1)).alias("_lines"))
    earlier = Window.partitionBy("file_name").orderBy("_split").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select("file_name", "_split",
                            (F.coalesce(F.sum("_lines").over(earlier), F.lit(0)) - F.col("_first") + 1).alias("_offset"))
    return (lines.join(offsets, ["file_name", "_split"])
            .select("file_name", (F.col("_at") + F.col("_offset")).alias("line_no"), "line"))


def dump_scan(lines: DataFrame) -> DataFrame:
    """Parse dump lines into records tagged by topic (the file stem)."""
    dumps = lines.where(F.col("file_name").endswith(DUMP_SUFFIX))
    stripped = F.regexp_replace(F.col("line"), f"^{_SPACE}+|{_SPACE}+$", "")
    kept = (dumps.select("file_name", "line_no", stripped.alias("_text"))
            .where(F.col("_text") != ""))
    whole = kept.select("*", parse_object(F.col("_text"), ("key", "value", "ts_ms")).alias("_w"))
    parsed = whole.select("file_name", "line_no", "_text", F.get("_w.v", F.lit(0)).alias("_p"), single_object(F.col("_w")).alias("_single"))
    typed = parsed.select(
        "file_name", "line_no", "_text", "_single", "_p",
        F.schema_of_variant("_p.key").alias("_kk"), F.schema_of_variant("_p.value").alias("_kv"),
        F.schema_of_variant("_p.ts_ms").alias("_kt"))
    ok = F.col("_single")
    failed = F.raise_error(F.concat(F.lit("malformed dump line "), F.col("file_name"), F.lit(":"),
                                    F.col("line_no").cast("string")))
    ts_double = F.try_variant_get("_p.ts_ms", "$", "double")
    ts_text = F.trim(F.try_variant_get("_p.ts_ms", "$", "string"))
    ts_ms = (F.when(F.col("_kt").isNull() | (F.col("_kt") == "VOID"), F.lit(0).cast("bigint"))
             .when(F.col("_kt") == "BOOLEAN", F.try_variant_get("_p.ts_ms", "$", "boolean").cast("bigint"))
             .when(F.col("_kt") == "STRING", F.when(ts_text.rlike(r"^[+-]?[0-9]+$"), ts_text.try_cast("bigint")))
             .when(F.col("_kt").isin("TINYINT", "SMALLINT", "INT", "BIGINT"),
                   F.try_variant_get("_p.ts_ms", "$", "bigint"))
             .otherwise(F.when(ts_double >= 0, F.floor(ts_double)).otherwise(F.ceil(ts_double)).cast("bigint")))
    key = (F.when(F.col("_kk").isNull() | (F.col("_kk") == "VOID"), F.lit(""))
           .otherwise(json_text(F.col("_text"), "key", F.col("_kk"), F.try_variant_get("_p.key", "$", "string"))))
    value = (F.when(F.col("_kv").isNull(), F.lit(""))
             .when(F.col("_kv") == "VOID", F.lit(None).cast("string"))
             .otherwise(json_text(F.col("_text"), "value", F.col("_kv"), F.try_variant_get("_p.value", "$", "string"))))
    checked = typed.select(
        "file_name", "line_no", F.when(ok & ts_ms.isNotNull(), F.lit(True)).otherwise(failed.cast("boolean"))
        .alias("_ok"), key.alias("key"), value.alias("value"), ts_ms.alias("ts_ms"))
    topic = F.expr(f"substring(file_name, 1, length(file_name) - {len(DUMP_SUFFIX)})")
    return checked.where(F.col("_ok")).select(topic.alias("topic"), "file_name", "line_no", "key", "value", "ts_ms")


def dump_merge(scanned: DataFrame) -> DataFrame:
    """All dump records in one chronological sequence numbered from 0.

    Order is (ts_ms, topic, line_no); any number of records of one time spread
    over tasks.
    """
    numbered = number_rows(scanned.select("topic", "line_no", "key", "value", "ts_ms"), "_number", ("ts_ms", "topic", "line_no"))
    return numbered.select((F.col("_number") - 1).alias("seq"), "topic", "key", "value", "ts_ms",
                           F.timestamp_millis("ts_ms").alias("record_ts"))


def topic_counts(scanned: DataFrame) -> DataFrame:
    """Messages per topic plus a total row (topic null), by ``rollup``."""
    return scanned.rollup("topic").agg(F.count(F.lit(1)).alias("messages"))


def replay(merged: DataFrame, out_folder: str) -> DataFrame:
    """Deliver merged records to per-topic outputs and report counts.

    Writes ``output=<topic>/`` Parquet folders of the merged columns under
    ``out_folder`` - one output per topic, every record stamped with its
    original record time - and returns the per-topic and total message counts
    of what was written.
    """
    (merged.withColumn("output", F.col("topic")).sortWithinPartitions("output", "seq")
     .write.mode("overwrite").partitionBy("output").parquet(out_folder))
    return topic_counts(replayed(merged.sparkSession, out_folder))


def replayed(spark: SparkSession, out_folder: str) -> DataFrame:
    """The records that ``replay`` delivered to all topics; a topic named like a number stays a string."""
    return spark.read.schema(f"{_MERGED}, output string").parquet(out_folder).select(*MERGE_COLUMNS)


def replay_output(spark: SparkSession, out_folder: str, topic: str) -> DataFrame:
    """The records delivered to one topic; only its folder is read."""
    delivered = spark.read.schema(f"{_MERGED}, output string").parquet(out_folder)
    mine = F.col("output") == topic if topic else F.col("output").isNull()
    return delivered.where(mine).select(*MERGE_COLUMNS)


def dump_lines_of(topics: dict[str, DataFrame]) -> DataFrame:
    """The records of each topic as the lines of a dump file (file_name, line_no, line), in order of arrival.

    ``dump_scan`` gives every record back with its value and time in
    milliseconds; a null key becomes the empty one.
    """
    files = None
    for topic, records in topics.items():
        line = json_object(key=F.col("key"), value=F.col("value"), ts_ms=F.unix_millis("record_ts"))
        one = records.select(F.lit(f"{topic}{DUMP_SUFFIX}").alias("file_name"), "record_ts", "offset", line.alias("line"))
        files = one if files is None else files.unionByName(one)
    return number_rows(files, "line_no", ("record_ts", "offset"), ("file_name",)).select("file_name", "line_no", "line")


def write_dump_folder(lines: DataFrame, folder: str, file_names: Sequence[str]) -> None:
    """Write dump lines as one text file each in ``folder``, in order of their numbers; an existing file is an error.

    The tasks sort and write the parts of a file side by side, compressed. The
    parts are then unpacked and appended to each other in their order, a piece
    at a time, as a single file needs on stores that can't join files.
    """
    spark = lines.sparkSession
    hadoop, conf = spark._jvm.org.apache.hadoop, spark._jsc.hadoopConfiguration()
    for name in file_names:
        parts = fresh_folder(spark, "dump-parts")
        (lines.where(F.col("file_name") == name).repartitionByRange("line_no").sortWithinPartitions("line_no")
         .select("line").write.option("lineSep", "\n").option("compression", "snappy").text(parts))
        source, target = hadoop.fs.Path(parts), hadoop.fs.Path(folder, name)
        fs = source.getFileSystem(conf)
        paths = {status.getPath().getName(): status.getPath() for status in fs.listStatus(source)}
        codecs = hadoop.io.compress.CompressionCodecFactory(conf)
        out = target.getFileSystem(conf).create(target, False)
        try:
            for part in sorted(part for part in paths if part.startswith("part-")):
                written = codecs.getCodec(paths[part]).createInputStream(fs.open(paths[part]))
                try:
                    hadoop.io.IOUtils.copyBytes(written, out, 1 << 20, False)
                finally:
                    written.close()
        finally:
            out.close()
