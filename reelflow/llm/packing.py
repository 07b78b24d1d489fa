"""Length-bucketed batches for training: bucket bounds chosen by dynamic programming, batches by a token budget."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelflow.llm.shared import cut_lineage, read_documents

#: Bucket count and padded tokens per batch.
BUCKETS, BATCH_TOKENS = 16, 32_768
#: Histogram bins per doubling of the length; lengths of up to twice this have a bin each.
BINS_PER_OCTAVE = 128
#: Documents numbered together; more of them are split over more tasks.
NUMBERED_TOGETHER = 100_000


def word_count(text: Column) -> Column:
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(r"\S+"))


def _bin(length: Column) -> Column:
    """The length rounded up to the histogram's resolution."""
    octave = F.floor(F.log2(F.greatest(length, F.lit(1)).cast("double")))
    step = F.greatest(F.pow(F.lit(2.0), octave).cast("bigint") / F.lit(BINS_PER_OCTAVE), F.lit(1.0)).cast("bigint")
    return F.greatest(F.ceil(length / step).cast("bigint") * step, F.lit(1).cast("bigint"))


def best_bounds(lengths: np.ndarray, counts: np.ndarray, buckets: int) -> list[int]:
    """Upper bounds of at most ``buckets`` buckets that minimize the padded size of all documents.

    ``lengths`` ascend. ``least[j]`` is the padded size of the first ``j``
    lengths in the best division so far; each further bucket is one pass over
    all pairs of bounds.
    """
    total = np.concatenate([[0], np.cumsum(counts)]).astype(float)
    least = np.append(0.0, np.full(len(lengths), np.inf))
    choices = []
    for _ in range(min(buckets, len(lengths))):
        size = least[:-1, None] + (total[None, 1:] - total[:-1, None]) * lengths[None, :]
        size[np.tril_indices(len(lengths), -1)] = np.inf
        choice = size.argmin(0)
        choices.append(choice)
        least = np.append(0.0, size[choice, np.arange(len(lengths))])
    bounds, end = [], len(lengths)
    for choice in reversed(choices):
        if end == 0:
            break
        bounds.append(int(lengths[end - 1]))
        end = int(choice[end - 1])
    return bounds[::-1]


def pack(docs: DataFrame, length: Column | None = None, buckets: int = BUCKETS,
         batch_tokens: int = BATCH_TOKENS) -> DataFrame:
    """(doc_id, n_tokens, bucket, batch, slot) for every row of ``docs``.

    ``length`` gives a document's tokens; without it words are counted, null
    having none. ``bucket`` is the length to which the document is padded. A
    batch holds as many documents of one bucket as fit ``batch_tokens`` when
    padded, one at least; only the last batch of a bucket may be smaller.
    Rows keep their own slot even if they repeat, and no text is cut.
    Only the histogram, a few thousand bins at most, reaches the driver.
    """
    sized = cut_lineage(docs.select("doc_id", (word_count(F.col("text")) if length is None else length)
                                    .cast("bigint").alias("n_tokens")))
    histogram = (sized.groupBy(_bin(F.col("n_tokens")).alias("length")).agg(F.count("*").alias("n"))
                 .orderBy("length").toPandas())
    bounds = best_bounds(histogram["length"].to_numpy(), histogram["n"].to_numpy(), buckets) or [1]
    parts = int(histogram["n"].sum()) // NUMBERED_TOGETHER + 1
    limits = F.array(*(F.lit(b).cast("bigint") for b in bounds))
    placed = (sized.withColumn("bucket", F.array_min(F.filter(limits, lambda b: b >= F.col("n_tokens"))))
              .withColumn("part", F.pmod(F.xxhash64("doc_id", "n_tokens"), F.lit(parts))))
    before = Window.partitionBy("bucket").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (placed.groupBy("bucket", "part").agg(F.count("*").alias("n"))
               .select("bucket", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset")))
    rank = F.row_number().over(Window.partitionBy("bucket", "part").orderBy("n_tokens", "doc_id")) - 1
    room = F.greatest(F.floor(F.lit(batch_tokens) / F.col("bucket")), F.lit(1))
    return (placed.withColumn("rank", rank).join(offsets, ["bucket", "part"])
            .withColumn("place", F.col("offset") + F.col("rank"))
            .select("doc_id", "n_tokens", "bucket", F.floor(F.col("place") / room).alias("batch"),
                    (F.col("place") % room).cast("int").alias("slot")))


def packed_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Place every document in a batch of similar lengths."""
    return pack(read_documents(spark, folder))
