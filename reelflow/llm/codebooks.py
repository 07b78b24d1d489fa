"""Compression of vectors to short codes: each part is replaced by its nearest entry in a codebook.

All arithmetic is on integers, so the codes are the same on every machine and
in every order of the rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelflow.llm.shared import cut_lineage
from reelflow.llm.vectors import array_column, is_complete, matrix, read_embeddings

#: Parts of a vector, entries of each part's codebook, and rounds in which the codebooks are adapted.
PARTS, ENTRIES, ROUNDS = 16, 64, 2
#: Steps into which the unit is divided when components become integers.
STEPS = 256
#: Largest integer component; squared differences of transformed parts then fit into 64 bits.
LARGEST = 1 << 24
_ROWS_AT_ONCE = 4096


def walsh_transform(parts: np.ndarray) -> np.ndarray:
    """Walsh-Hadamard transform of each row, padded with zeros to a power of two, in sequency order.

    The squared distance of two transformed rows is that of the rows
    themselves, times the padded length.
    """
    bits = max(parts.shape[1] - 1, 0).bit_length()
    size = 1 << bits
    out = np.zeros((len(parts), size), np.int64)
    out[:, :parts.shape[1]] = parts
    for step in (1 << b for b in range(bits)):
        pairs = out.reshape(len(parts), -1, 2, step)
        out = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], 2).reshape(len(parts), size)
    sequency = np.arange(size)
    gray, natural = sequency ^ sequency >> 1, np.zeros(size, np.int64)
    for b in range(bits):
        natural |= (gray >> b & 1) << (bits - 1 - b)
    return out[:, natural]


def nearest_entry(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(index, squared distance) of the entry nearest to each part, both transformed; ties go to the lower index.

    The entry closest in the first coefficient sets a limit. The others are
    given up as soon as the coefficients added so far exceed it.
    """
    index, distance = np.empty(len(parts), np.int64), np.empty(len(parts), np.int64)
    for at in range(0, len(parts), _ROWS_AT_ONCE):
        chunk = parts[at:at + _ROWS_AT_ONCE]
        first = (chunk[:, :1] - entries[:, 0]) ** 2
        limit = ((chunk - entries[first.argmin(1)]) ** 2).sum(1)
        row, entry = np.nonzero(first <= limit[:, None])
        total = first[row, entry]
        for i in range(1, entries.shape[1]):
            total += (chunk[row, i] - entries[entry, i]) ** 2
            left = total <= limit[row]
            row, entry, total = row[left], entry[left], total[left]
        least = np.minimum.reduceat(total, np.searchsorted(row, np.arange(len(chunk))))
        best = np.flatnonzero(total == least[row])
        best = best[np.searchsorted(row[best], np.arange(len(chunk)))]
        index[at:at + len(chunk)], distance[at:at + len(chunk)] = entry[best], total[best] // entries.shape[1]
    return index, distance


def assign(vectors: np.ndarray, codebooks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(code, error) of integer vectors: the entry of each part, and the squared distances summed over the parts.

    ``codebooks`` has the entries of each part: (parts, entries, components).
    """
    if np.abs(vectors).max(initial=0) > LARGEST:
        raise ValueError(f"integer components must be within {LARGEST}")
    codes, errors = np.empty((len(vectors), len(codebooks)), np.uint8), np.zeros(len(vectors), np.int64)
    for p, (part, entries) in enumerate(zip(np.split(vectors, len(codebooks), 1), codebooks)):
        codes[:, p], distance = nearest_entry(walsh_transform(part), walsh_transform(entries))
        errors += distance
    return codes, errors


def _adapted(vectors: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """The codebooks with each entry moved to the mean of its parts, rounded down; unused entries stay."""
    parts, entries, width = codebooks.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros((parts * entries, width), np.int64), np.zeros(parts * entries, np.int64)
        for batch in batches:
            rows = matrix(batch.column(0))
            codes, _ = assign(rows, codebooks)
            place = codes.astype(np.int64) + np.arange(parts) * entries
            np.add.at(sums, place.ravel(), rows.reshape(-1, width))
            counts += np.bincount(place.ravel(), minlength=parts * entries)
        used = np.flatnonzero(counts)
        yield pa.record_batch([pa.array(used), pa.array(counts[used]), array_column(sums[used])], ["place", "n", "sums"])

    added = vectors.mapInArrow(add_up, "place bigint, n bigint, sums array<bigint>")
    means = (added.groupBy("place").agg(F.sum("n").alias("n"), *(F.sum(F.get("sums", F.lit(i))).alias(f"s{i}")
                                                                 for i in range(width))).collect())
    adapted = codebooks.reshape(-1, width).copy()
    for place, n, *sums in means:
        adapted[place] = [s // n for s in sums]
    return adapted.reshape(codebooks.shape)


def compress(vectors: DataFrame, id_col: str, vector_col: str, parts: int = PARTS, entries: int = ENTRIES,
             rounds: int = ROUNDS) -> tuple[DataFrame, np.ndarray]:
    """``vectors`` with the columns ``code`` (binary, one byte a part) and ``error``, and the codebooks.

    The two new columns take the place of ``vector_col`` and of any of their name.

    ``vector_col`` holds arrays of integers without nulls, all of one length,
    a multiple of ``parts``. The codebooks start from the vectors with the
    smallest ids, null ids last and ties by content; with fewer vectors than
    ``entries`` they are smaller. Every vector takes part in every round, and
    repeated rows count each time. Only codebooks and their sums reach the
    driver. An empty table gives an empty result.
    """
    column = vectors.select(F.col(vector_col).cast("array<bigint>").alias("vector"))
    first = (vectors.select(F.col(vector_col).cast("array<bigint>").alias("vector"), F.col(id_col).alias("id"))
             .orderBy(F.col("id").asc_nulls_last(), "vector").limit(entries).collect())
    width, rest = divmod(len(first[0].vector) if first else 0, parts)
    if rest:
        raise ValueError(f"vectors of {len(first[0].vector)} components cannot be cut into {parts} equal parts")
    codebooks = np.array([r.vector for r in first], np.int64).reshape(len(first), parts, width).swapaxes(0, 1)
    for _ in range(rounds if len(first) else 0):
        codebooks = _adapted(column, codebooks)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes, errors = assign(matrix(batch.column("vector")), codebooks)
            yield pa.record_batch([batch.column("row"), pa.array([c.tobytes() for c in codes], pa.binary()),
                                   pa.array(errors)], ["row", "code", "error"])

    packed = vectors.select(F.struct(*(F.col(f"`{c}`") for c in vectors.columns
                                        if c not in (vector_col, "code", "error"))).alias("row"),
                            F.col(vector_col).cast("array<bigint>").alias("vector"))
    schema = packed.select("row", F.lit(b"").alias("code"), F.lit(0).cast("bigint").alias("error")).schema
    return packed.mapInArrow(encode, schema).select("row.*", "code", "error"), codebooks


def vector_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Code, error and codebook digest of every complete vector, with the total error of its label."""
    quantised = F.transform("embedding", lambda x: F.floor(x.cast("double") * STEPS))
    vectors = read_embeddings(spark, folder).where(is_complete(F.col("embedding"))).select(
        "vec_id", "label", quantised.alias("vector"))
    codes, codebooks = compress(vectors, "vec_id", "vector")
    codes = cut_lineage(codes)
    totals = codes.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    return codes.join(totals, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
