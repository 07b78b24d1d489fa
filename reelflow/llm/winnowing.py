"""Document fingerprints by winnowing, and the likeness of texts that follow each other."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelflow.llm.minimizers import BLOCK, mix, prefix_sums, sliding_least, span_hash
from reelflow.llm.shared import binary_views, id_and_bytes, read_documents

#: Bytes per gram and grams per window: texts that share ``GRAM + WINDOW - 1`` bytes share a fingerprint entry.
GRAM, WINDOW = 12, 16
#: Text bytes that one task compares in a row, about.
NEIGHBOURHOOD_BYTES = 64 << 20


def winnow(body: bytes, gram: int = GRAM, window: int = WINDOW) -> tuple[np.ndarray, np.ndarray]:
    """(positions, hashes) of the selected grams of a whole text.

    In every window of consecutive grams the least hash is selected, the
    rightmost of equal ones. A text shorter than a window has one selected
    gram, one shorter than a gram is a gram of its own, an empty one has none.
    """
    if len(body) <= gram:
        return np.zeros(min(len(body), 1), np.int64), mix(prefix_sums(np.frombuffer(body, np.uint8))[-1:])[:len(body)]
    positions, hashes = [], []
    low = np.uint64(0xFFFFFFFF)
    for offset in range(0, max(len(body) - gram - window + 2, 1), BLOCK):
        data = np.frombuffer(body[offset:offset + BLOCK + gram + window - 2], np.uint8)
        found = span_hash(prefix_sums(data), slice(0, len(data) - gram + 1), slice(gram, None))
        place = np.arange(len(found), dtype=np.uint64)
        least = sliding_least((found & ~low) | (low - place), min(window, len(found)))
        at = (low - (least[np.append(True, least[1:] != least[:-1])] & low)).astype(np.int64)
        at = at[np.append(True, at[1:] != at[:-1])]
        if positions and len(at) and positions[-1][-1] == at[0] + offset:
            at = at[1:]
        positions.append(at + offset)
        hashes.append(found[at])
    return np.concatenate(positions), np.concatenate(hashes)


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Dice coefficient of two fingerprints' hashes with their repeats, from 0 to 1; two empty ones are alike."""
    if not len(a) + len(b):
        return 1.0
    values, side = np.unique(np.concatenate([a, b]), return_inverse=True)
    mine, other = np.bincount(side[:len(a)], minlength=len(values)), np.bincount(side[len(a):], minlength=len(values))
    return float(2 * np.minimum(mine, other).sum() / (len(a) + len(b)))


def digest(hashes: np.ndarray) -> str:
    """A fingerprint as 32 hexadecimal digits: equal for equal selected grams in equal order."""
    return hashlib.sha256(hashes.astype("<u8").tobytes()).hexdigest()[:32]


def selected_grams(docs: DataFrame) -> DataFrame:
    """(doc_id, position, hash) of every selected gram, to find and join the places where texts are equal.

    Positions count UTF-8 bytes. ``digest`` of a text's hashes in their order is its fingerprint.
    """
    def select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, body in enumerate(binary_views(batch.column("body"))):
                positions, hashes = winnow(bytes(body))
                yield pa.record_batch([batch.column("id").take(pa.array(np.full(len(positions), row))), pa.array(positions),
                                       pa.array(hashes.view(np.int64))], ["doc_id", "position", "hash"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return id_and_bytes(docs).mapInArrow(select, f"doc_id {kind}, position bigint, hash bigint")


def _neighbourhoods(docs: DataFrame) -> DataFrame:
    """(part, tail, doc_id, text): documents in parts of consecutive ids, each followed by a copy of the next document.

    Only part bounds reach the driver, 8 bytes for every ``NEIGHBOURHOOD_BYTES`` of text.
    """
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).where("doc_id is not null")
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(size // NEIGHBOURHOOD_BYTES + 1, rows.sparkSession.sparkContext.defaultParallelism)
    shares = [i / parts for i in range(1, parts)]
    bounds = np.unique(np.array(rows.stat.approxQuantile("doc_id", shares, 0.1 / parts) if shares else [], float))

    @F.arrow_udf("int")
    def part_of(ids: pa.Array) -> pa.Array:
        return pa.array(np.searchsorted(bounds, ids.to_numpy(zero_copy_only=False).astype(float)).astype(np.int32))

    placed = rows.select(part_of("doc_id").alias("part"), F.lit(False).alias("tail"), "doc_id", "text")
    # the largest id of a part comes after the smallest of the next part up; after the last document comes the first
    order = Window.orderBy("part")
    heads = placed.groupBy("part").agg(F.max("doc_id").alias("doc_id")).select(
        F.coalesce(F.lead("part").over(order), F.min("part").over(Window.partitionBy())).alias("part"), "doc_id")
    copies = (rows.join(F.broadcast(heads), "doc_id").dropDuplicates(["doc_id"])
              .select("part", F.lit(True).alias("tail"), "doc_id", "text"))
    return placed.union(copies).repartition("part").sortWithinPartitions("part", "tail", F.desc("doc_id"))


def fingerprint_changes(docs: DataFrame) -> DataFrame:
    """Fingerprint every whole text and compare it with an edited version and with the next document.

    Documents follow each other by descending id, the first after the last;
    rows without an id are left out, as they have no place in that order. The
    edited text ends in the beginning of the next document instead of its own
    last third (in characters). A null text is empty; a single document is
    its own successor.
    """
    columns = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
    schema = "doc_id bigint, n_chars bigint, edited_sha256 string, fingerprint string, edited_fingerprint string, " \
             "near_edited double, near_next double"

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = None
        for batch in batches:
            rows = []
            for tail, i, text in zip(*(batch.column(c).to_pylist() for c in ("tail", "doc_id", "text"))):
                own = winnow(text.encode())[1]
                if before is not None:
                    last_id, last_text, last = before
                    cut = len(last_text) // 3
                    edited = (last_text[:len(last_text) - cut] + text[:cut]).encode()
                    changed = winnow(edited)[1]
                    rows.append((last_id, len(last_text), hashlib.sha256(edited).hexdigest(), digest(last),
                                 digest(changed), likeness(last, changed), likeness(last, own)))
                before = None if tail else (i, text, own)
            if rows:
                yield pa.record_batch([pa.array(c) for c in zip(*rows)], columns)

    return _neighbourhoods(docs).select("tail", F.col("doc_id").cast("bigint"), "text").mapInArrow(compare, schema)


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint all documents and measure how well fingerprints tell edited from different texts."""
    return fingerprint_changes(read_documents(spark, folder))
