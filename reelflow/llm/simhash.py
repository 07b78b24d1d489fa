"""Near-duplicate documents by SimHash fingerprints, found through Golay-code keys."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from reelflow.llm.components import connected_components
from reelflow.llm.golay import near_indices
from reelflow.llm.shared import binary_views, cut_lineage, id_and_bytes, read_documents

#: Words per shingle, seed of the shingle hash, and bits in which linked fingerprints may differ.
SHINGLE_WORDS, HASH_SEED, MAX_BITS = 3, 42, 2
#: (lowest bit, bits) of the three fingerprint segments.
SEGMENTS = ((0, 22), (22, 21), (43, 21))
#: Up to this many fingerprints under one key are compared pair by pair; larger sets are linked through shared neighbours.
PAIRWISE_LIMIT = 24
_HASHES_AT_ONCE = 1 << 16


def simhash(body: bytes, shingle: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash of a whole text, given as UTF-8 bytes.

    A-Z are lower-cased, words are separated by ASCII white space, shingles
    count as often as they occur. A text with fewer words than ``shingle``
    has one shingle, a text without words the fingerprint 0.
    """
    words = body.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    last = ends[shingle - 1:].tolist() or [len(joined)]
    first = [0, *(ends[:len(last) - 1] + 1).tolist()]
    ones = np.zeros(64, np.int64)
    for at in range(0, len(last), _HASHES_AT_ONCE):
        hashes = np.array([xxh64_intdigest(joined[a:b], HASH_SEED) for a, b in
                           zip(first[at:at + _HASHES_AT_ONCE], last[at:at + _HASHES_AT_ONCE])], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(last), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int = SHINGLE_WORDS) -> DataFrame:
    """(id, fingerprint) of every row; the fingerprint is the unsigned value's bits as a bigint."""
    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.array([simhash(bytes(v), shingle) for v in binary_views(batch.column("body"))], np.uint64)
            yield pa.record_batch([batch.column("id"), pa.array(values.view(np.int64))], ["id", "fingerprint"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return id_and_bytes(docs).mapInArrow(compute, f"id {kind}, fingerprint bigint")


def golay_keys(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(position in ``values``, key) of every search key of the fingerprints.

    With at most 2 wrong bits over three segments, one segment is free of
    errors and the one after it has 2 at most. A key is the exact value of a
    segment with a Golay index near the next one: any two such fingerprints
    share a key, and a fingerprint has 18 keys at most.
    """
    parts = [(values.view(np.uint64) >> np.uint64(low)).astype(np.int64) & ((1 << bits) - 1) for low, bits in SEGMENTS]
    rows, keys = [], []
    for i, part in enumerate(parts):
        index = near_indices(parts[(i + 1) % len(parts)])
        row, column = np.nonzero(index >= 0)
        rows.append(row)
        keys.append((part[row] * len(parts) + i) << 12 | index[row, column])
    return np.concatenate(rows), np.concatenate(keys)


def _with_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        row, key = golay_keys(batch.column("fingerprint").to_numpy())
        yield pa.record_batch([pa.array(key), *(c.take(pa.array(row)) for c in batch.columns)],
                              ["key", "fingerprint", "node"])


def fingerprint_links(nodes: DataFrame) -> DataFrame:
    """Links (u, v) that join all of ``nodes`` (fingerprint, node) within 2 bits of each other.

    ``fingerprint`` must be distinct. Fingerprints under one key are compared
    in pairs while they are few. Where many meet, each is spread to the 65
    values within 1 bit of it instead: two fingerprints are within 2 bits
    exactly if they share such a value, and linking each to the least node of
    a value needs no pairs. Both ways are exact.
    """
    kind = nodes.schema["node"].dataType.simpleString()
    keyed = nodes.select("fingerprint", "node").mapInArrow(_with_keys, f"key bigint, fingerprint bigint, node {kind}")
    met = cut_lineage(keyed.join(keyed.groupBy("key").agg(F.count("*").alias("n")).where("n > 1"), "key"))
    few = met.where(F.col("n") <= PAIRWISE_LIMIT)
    other = few.select("key", F.col("fingerprint").alias("fingerprint2"), F.col("node").alias("v"))
    pairs = (few.join(other, (few["key"] == other["key"]) & (F.col("fingerprint") < F.col("fingerprint2"))
                      & (F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("fingerprint2"))) <= MAX_BITS))
             .select(F.col("node").alias("u"), "v"))
    flips = F.array(F.lit(0).cast("bigint"), *(F.lit(1 << b if b < 63 else -(1 << 63)).cast("bigint") for b in range(64)))
    spread = (met.where(F.col("n") > PAIRWISE_LIMIT).select("fingerprint", "node").distinct()
              .select("node", F.explode(flips).alias("flip"), "fingerprint")
              .select("node", F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("value")))
    hubs = spread.groupBy("value").agg(F.min("node").alias("v"), F.count("*").alias("n")).where("n > 1")
    return pairs.union(spread.join(hubs, "value").select(F.col("node").alias("u"), "v")).where("u <> v").distinct()


def simhash_groups(docs: DataFrame, shingle: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row of ``docs``.

    ``component_id`` is the smallest doc_id reachable over links of at most 2
    differing bits. Texts are read whole; a null text is an empty one and,
    like all texts without words, has the fingerprint 0. Rows with equal
    fingerprints meet before any search, so a group of copies of any size
    costs one row. Columns other than doc_id and text are ignored.
    """
    prints = cut_lineage(fingerprints(docs, shingle))
    nodes = cut_lineage(prints.groupBy("fingerprint").agg(F.min("id").alias("node")).where("node is not null"))
    found = connected_components(fingerprint_links(nodes))
    named = (nodes.join(found, "node", "left")
             .select("fingerprint", F.coalesce("component", "node").alias("component_id")))
    return prints.join(named, "fingerprint", "left").select(F.col("id").alias("doc_id"), "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle: int = SHINGLE_WORDS) -> DataFrame:
    """``docs`` with exactly one row of each near-duplicate group, its columns unchanged.

    The row with the least doc_id stays. Rows without an id take part like all
    others and stay where no row of their group has one. Of rows that share
    id and text one stays; rows that share an id only are judged by their
    texts. Texts are read as in ``simhash_groups``.
    """
    digest = F.xxhash64("text")
    prints = cut_lineage(fingerprints(docs.select(F.struct("doc_id", digest.alias("digest")).alias("doc_id"), "text"), shingle))
    nodes = cut_lineage(prints.select("fingerprint", F.col("fingerprint").alias("node")).distinct())
    found = connected_components(fingerprint_links(nodes))
    first = F.min(F.struct(F.col("id.doc_id").isNull().alias("no_id"), "id.doc_id", "id.digest"))
    kept = (prints.join(found, F.col("fingerprint") == F.col("node"), "left")
            .groupBy(F.coalesce("component", "fingerprint")).agg(first.alias("first"))
            .select(F.xxhash64("first.doc_id", "first.digest").alias("_key"), F.col("first.doc_id").alias("_id"),
                    F.col("first.digest").alias("_digest")))
    rows = docs.withColumn("_key", F.xxhash64("doc_id", digest))
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.xxhash64("text") == F.col("_digest"))
    repeat = F.row_number().over(Window.partitionBy("_key", "_id", "_digest").orderBy(F.xxhash64(*docs.columns)))
    return (rows.join(kept, "_key").where(same).withColumn("_repeat", repeat).where("_repeat = 1").select(docs.columns))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group all documents by SimHash; fingerprints as 16 hexadecimal digits."""
    return simhash_groups(read_documents(spark, folder)).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
