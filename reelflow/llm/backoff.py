"""How predictable a document's words are, by a stupid-backoff language model of the corpus itself.

The model is a table of the corpus's n-grams, partitioned by their hash. The
documents are dealt into chunks, and each chunk exchanges blocks with each
partition of the table: sorted gram hashes with their counts go there, and
corpus totals come back in the same order. A gram therefore travels once per
chunk, however often it occurs in it, and its total needs a byte or two.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from reelflow.llm.minimizers import mix
from reelflow.llm.shared import binary_views, id_and_bytes, read_documents

#: Factor for falling back from a word pair to the word alone.
BACKOFF = 0.4
#: Documents a pair must occur in to be part of the model; with one, each document would vouch for itself.
LEAST_DOCUMENTS = 2
#: Text bytes of a chunk, about. Larger chunks take more memory and exchange fewer and larger blocks.
CHUNK_BYTES = 16 << 20
#: Grams besides the words and word pairs: the start of a text, and the empty gram, found at every word.
START, EMPTY = np.uint64(0), np.uint64(1)


def word_hashes(body: bytes) -> np.ndarray:
    """64-bit hashes of the words of a text, with A-Z lower-cased and white space between them."""
    words = body.lower().split()
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def _grams(bodies: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """(words per text, grams): each word, then each word with the one before it, then ``START`` and ``EMPTY``."""
    texts = [word_hashes(bytes(v)) for part in bodies.chunks for v in binary_views(part)]
    sizes = np.array([len(t) for t in texts])
    words = np.concatenate(texts)
    before = np.append(START, words[:-1])[:len(words)]
    before[(sizes.cumsum() - sizes)[sizes > 0]] = START
    return sizes, np.concatenate([words, mix(mix(before) + words), [START, EMPTY]])


def _to_bytes(values: np.ndarray) -> bytes:
    """All lowest bytes, then all second ones and so on: the shuffle's compression removes those that are zero."""
    return values.astype("<u8").view(np.uint8).reshape(-1, 8).T.tobytes()


def _from_bytes(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T).view("<u8")[:, 0]


def _count_chunk(slot_bits: int, chunk: pa.Table) -> pa.Table:
    """One block of sorted grams, with their occurrences and documents in the chunk, per partition of the table."""
    sizes, grams = _grams(chunk["body"])
    owner = np.repeat(np.arange(len(sizes)), sizes)
    owner = np.concatenate([owner, owner, [0, 0]])
    times = np.ones(len(grams), np.int64)
    times[-2:] = np.count_nonzero(sizes), sizes.sum()
    order = np.argsort(grams, kind="stable")  # keeps the texts of a gram in order
    grams, owner = grams[order], owner[order]
    new = np.append(True, grams[1:] != grams[:-1])
    first = np.flatnonzero(new)
    new[1:] |= owner[1:] != owner[:-1]
    grams, times, documents = grams[first], np.add.reduceat(times[order], first), np.add.reduceat(new.astype(np.int64), first)
    slots = (grams >> np.uint64(64 - slot_bits)).astype(np.int64)
    edges = [0, *(np.flatnonzero(slots[1:] != slots[:-1]) + 1), len(slots)]
    blocks = [slice(a, b) for a, b in zip(edges, edges[1:])]
    return pa.table({"chunk": pa.array([chunk["chunk"][0].as_py()] * len(blocks), pa.int64()), "slot": slots[edges[:-1]],
                     "grams": [_to_bytes(np.diff(grams[b], prepend=np.uint64(0))) for b in blocks],
                     "times": [_to_bytes(times[b]) for b in blocks],
                     "documents": [_to_bytes(documents[b]) for b in blocks]})


def _add_up(blocks: pa.Table) -> pa.Table:
    """For each block its grams' totals in the corpus, doubled, plus one for those in enough documents."""
    grams, times, documents = ([_from_bytes(v) for v in blocks[c].to_pylist()] for c in ("grams", "times", "documents"))
    _, at = np.unique(np.concatenate([g.cumsum(dtype=np.uint64) for g in grams]), return_inverse=True)
    total = np.bincount(at, np.concatenate(times)).astype(np.int64)
    known = np.bincount(at, np.concatenate(documents)) >= LEAST_DOCUMENTS
    parts = np.split((2 * total + known)[at], np.cumsum([len(g) for g in grams])[:-1])
    return pa.table({"chunk": blocks["chunk"], "slot": blocks["slot"], "totals": [_to_bytes(p) for p in parts]})


def _score_chunk(chunk: pa.Table, blocks: pa.Table) -> pa.Table:
    sizes, grams = _grams(chunk["body"])
    _, at = np.unique(grams, return_inverse=True)
    totals = np.concatenate([_from_bytes(v) for v in blocks.sort_by("slot")["totals"].to_pylist()]).astype(np.int64)[at]
    n = int(sizes.sum())
    word, pair, (start, corpus) = totals[:n] >> 1, totals[n:2 * n], totals[2 * n:] >> 1
    before = np.append(start, word[:-1])[:n]
    before[(sizes.cumsum() - sizes)[sizes > 0]] = start
    known = pair & 1 == 1
    value = np.log(np.where(known, (pair >> 1) / before, BACKOFF * word / max(corpus, 1)))
    owner = np.repeat(np.arange(len(sizes)), sizes)
    score = np.bincount(owner, value, len(sizes)) / np.maximum(sizes, 1)
    return pa.table({"doc_id": chunk["id"], "n_words": sizes,
                     "n_backed_off": np.bincount(owner, ~known, len(sizes)).astype(np.int64),
                     "score": pa.array(score, mask=sizes == 0)})


def language_model_scores(docs: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """(doc_id, n_words, n_backed_off, score) for every row of ``docs``.

    ``score`` is the mean natural logarithm of each word's stupid-backoff
    value: the share of its pair among all occurrences of the word before it,
    or, for a pair found in fewer than ``LEAST_DOCUMENTS`` rows, ``BACKOFF``
    times the word's own share of the corpus. Counts come from all of
    ``docs``. A text without words, null included, has a null score. Repeated
    rows and rows without an id count and are scored like any other. The
    result does not depend on ``chunk_bytes``.
    """
    source = id_and_bytes(docs)
    chunks = (source.agg(F.sum(F.octet_length("body"))).first()[0] or 0) // chunk_bytes + 1
    slot_bits = int(chunks).bit_length()
    texts = source.withColumn("chunk", F.pmod(F.xxhash64("id", "body"), F.lit(chunks)).cast("bigint"))
    blocks = texts.groupBy("chunk").applyInArrow(
        lambda chunk: _count_chunk(slot_bits, chunk),
        "chunk bigint, slot bigint, grams binary, times binary, documents binary")
    totals = blocks.groupBy("slot").applyInArrow(_add_up, "chunk bigint, slot bigint, totals binary")
    kind = source.schema["id"].dataType.simpleString()
    return texts.groupBy("chunk").cogroup(totals.groupBy("chunk")).applyInArrow(
        _score_chunk, f"doc_id {kind}, n_words bigint, n_backed_off bigint, score double")


def corpus_language_model(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document by a language model of all documents."""
    return language_model_scores(read_documents(spark, folder))
