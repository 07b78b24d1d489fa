"""Helpers shared by the operators on embedding vectors."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/embeddings.parquet")


def is_complete(vector: Column) -> Column:
    """Whether a vector exists, has entries, and all of them are finite numbers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf")))
    return F.coalesce((F.size(vector) > 0) & finite, F.lit(False))


def matrix(column: pa.Array) -> np.ndarray:
    """The vectors of an Arrow list column as the rows of a matrix of longs or doubles; all must have the same length."""
    lengths = np.unique(column.value_lengths().to_numpy(zero_copy_only=False))
    if len(lengths) > 1:
        raise ValueError(f"vectors of different lengths: {lengths[0]} and {lengths[-1]}")
    values = column.flatten().to_numpy(zero_copy_only=False)
    values = values.astype(np.float64 if values.dtype.kind == "f" else np.int64, copy=False)
    return values.reshape(len(column), lengths[0] if len(lengths) else 0)


def array_column(rows: np.ndarray) -> pa.Array:
    """The rows of a matrix as an Arrow list column."""
    return pa.ListArray.from_arrays(np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1], pa.array(rows.ravel()))
