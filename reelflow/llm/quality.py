"""Quality classifier: gradient-boosted trees over statistics of a document's text."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelflow.llm.boosting import Forest, fit_forest
from reelflow.llm.shared import binary_views, in_holdout, labelled_sample, read_documents

#: Labelled documents used for training, at most.
TRAINING_ROWS = 20_000
#: Documents whose score is below this are rejected.
QUALITY_THRESHOLD = 0.5

_SYMBOLS = b"|%&*#$@<>{}[]\\/=+~^_"
_GROUPS = {
    "lower": bytes(range(97, 123)), "upper": bytes(range(65, 91)), "digit": b"0123456789", "stop": b".!?",
    "comma": b",;:", "newline": b"\n", "blank": b" \t\r\x0b\x0c", "symbol": _SYMBOLS, "other": bytes(range(128, 256)),
}
_CLASS = np.zeros((256, len(_GROUPS)))
for _i, _members in enumerate(_GROUPS.values()):
    _CLASS[list(_members), _i] = 1

FEATURES = ("log_bytes", "log_words", *(f"share_{g}" for g in _GROUPS), "word_bytes", "long_words", "distinct_words",
            "top_word", "repeats_next", "symbol_ends", "line_words", "distinct_lines", "byte_entropy")


def text_statistics(body: bytes) -> list[float]:
    """The numbers in ``FEATURES`` for one whole text (UTF-8 bytes). An empty text gives zeros."""
    words = body.split()
    if not words:
        return [0.0] * len(FEATURES)
    n, size = len(words), len(body)
    counts = np.bincount(np.frombuffer(body, np.uint8), minlength=256)
    lengths = np.fromiter(map(len, words), np.int64, n)
    seen = Counter(words)
    share = counts[counts > 0] / size
    lines = [line for line in body.split(b"\n") if line.strip()]
    return [np.log1p(size), np.log1p(n), *(counts @ _CLASS / size), lengths.mean(), (lengths > 20).mean(),
            len(seen) / n, max(seen.values()) / n, sum(map(bytes.__eq__, words, words[1:])) / n,
            sum(w[-1] in _SYMBOLS for w in words) / n, n / len(lines), len(set(lines)) / len(lines),
            -(share * np.log(share)).sum()]


def _matrix(column: pa.Array) -> np.ndarray:
    return np.array([text_statistics(bytes(v)) for v in binary_views(column)]).reshape(-1, len(FEATURES))


def train_quality(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> Forest:
    """Fit on up to ``rows`` labelled documents; only their statistics reach the driver."""
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            stats = _matrix(batch.column("body"))
            yield pa.record_batch([batch.column("label"), pa.array(list(stats), pa.list_(pa.float64()))],
                                  ["label", "stats"])

    sample = labelled_sample(docs, labels, "quality", rows)
    table = (sample.select("label", F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("body"))
             .mapInArrow(measure, "label int, stats array<double>").toArrow())
    x = np.array(table["stats"].to_pylist(), float).reshape(-1, len(FEATURES))
    y = table["label"].to_numpy().astype(float)
    order = np.lexsort([*x.T, y])  # tasks end in any order; the same rows must give the same trees
    return fit_forest(x[order], y[order])


def quality_score(text: Column, model: Forest) -> Column:
    """The probability of good quality of a whole text, from nothing but the text. Null counts as empty."""
    @F.arrow_udf("double")
    def score(body: pa.Array) -> pa.Array:
        return pa.array(model.predict(_matrix(body)))

    return score(F.coalesce(text.cast("binary"), F.lit(b"")))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document and mark those that the training never saw."""
    docs = read_documents(spark, folder)
    model = train_quality(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    scored = docs.select("doc_id", in_holdout().alias("held_out"), quality_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= QUALITY_THRESHOLD).cast("int"))
