"""Helpers shared by the text operators: table access, checkpoints, Arrow text."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelflow.config import checkpoint_root


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared checkpoint folder, so that a lost executor costs no recomputation."""
    context = df.sparkSession.sparkContext
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(checkpoint_root(df.sparkSession))
    return df.checkpoint(eager=True)


def id_and_bytes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id and the UTF-8 bytes of the text as ``id`` and ``body``; a null text is empty."""
    return docs.select(F.col(id_col).alias("id"),
                       F.coalesce(F.col(text_col).cast("binary"), F.lit(b"")).alias("body"))


def binary_views(column: pa.Array) -> Iterator[memoryview]:
    """Each value of an Arrow binary column as a view on its buffer, without copying."""
    width = np.int64 if pa.types.is_large_binary(column.type) else np.int32
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, width, len(column) + 1, column.offset * np.dtype(width).itemsize).tolist()
    view = memoryview(data) if data is not None else memoryview(b"")
    for lo, hi in zip(ends, ends[1:]):
        yield view[lo:hi]


def in_holdout(id_col: str = "doc_id") -> F.Column:
    """True for the third of the documents that no classifier learns from: crc32 of the id as text, modulo 3, is 1."""
    return F.crc32(F.col(id_col).cast("string")) % 3 == 1


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, limit: int) -> DataFrame:
    """Up to ``limit`` labelled training documents as (doc_id, lang, text, label).

    Held-out documents never enter. Which rows are taken depends only on a
    hash of their id, so a rerun trains on the same ones. The label side is
    bounded by ``limit`` and is therefore safe to broadcast.
    """
    chosen = (labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull() & ~in_holdout())
              .groupBy("doc_id").agg(F.max(label).cast("int").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit))
    return docs.select("doc_id", "lang", "text").join(F.broadcast(chosen), "doc_id")
