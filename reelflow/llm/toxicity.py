"""Toxicity scores of whole texts by a convolutional classifier, with decision thresholds by language."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelflow.llm.convnet import ConvNet, best_threshold, fit_convnet, word_ids
from reelflow.llm.shared import binary_views, cut_lineage, in_holdout, labelled_sample, read_documents

#: Labelled documents of each label used for training, at most.
TRAINING_ROWS = 2_500
#: Score from which a document counts as toxic when no language threshold is used.
TOXIC_SCORE = 0.7
#: Labelled texts of a language from which it gets a threshold of its own.
LANGUAGE_ROWS = 50
#: Steps of the score between which a threshold can lie.
SCORE_STEPS = 1_000


def train_toxicity(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> tuple[ConvNet, DataFrame]:
    """Fit on up to ``rows`` labelled documents of each label; only their hashed words reach the driver.

    Returns the model and the ids it has learned from. A fifth of all labelled
    documents is never among them, so that some are left for the thresholds.
    The language never enters a score.
    """
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = [word_ids(bytes(v)).astype(np.int32) for v in binary_views(batch.column("body"))]
            yield pa.record_batch([*(batch.column(c) for c in ("doc_id", "label")),
                                   pa.array(ids, pa.list_(pa.int32()))], ["doc_id", "label", "words"])

    known = labels.where(F.col("toxic").isNotNull() & ~in_holdout())
    total, toxic = known.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    free = known.where(F.crc32(F.col("doc_id").cast("string")) % 5 != 4)
    sample = labelled_sample(docs, free.where("toxic = 1"), "toxic", rows).union(
        labelled_sample(docs, free.where("toxic = 0"), "toxic", rows))
    table = (sample.select(F.col("doc_id").cast("bigint"), "label",
                           F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("body"))
             .mapInArrow(hashed, "doc_id bigint, label int, words array<int>").toArrow().sort_by("doc_id"))
    texts = [np.asarray(w.values, np.int64) for w in table["words"]]
    net = fit_convnet(texts, table["label"].to_numpy().astype(float), (toxic + 0.5) / (total + 1))
    net.thresholds[None] = TOXIC_SCORE
    return net, docs.sparkSession.createDataFrame(table.select(["doc_id"])).distinct()


def language_thresholds(scored: DataFrame, labels: DataFrame, fitted: DataFrame) -> dict[str | None, float]:
    """The threshold of best F1 for each language, and under None for all others.

    ``scored`` has doc_id, lang and score. All labelled documents count, except
    held-out ones and those in ``fitted``. The latter are not a fair share of
    both labels, so the rest is weighted to the shares among all of them.
    """
    known = (labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull() & ~in_holdout())
             .groupBy("doc_id").agg(F.max("toxic").cast("int").alias("label")))
    step = F.least(F.floor(F.col("score") * SCORE_STEPS), F.lit(SCORE_STEPS - 1)).cast("int")
    counts = (scored.join(known, "doc_id").join(F.broadcast(fitted.withColumn("seen", F.lit(True))), "doc_id", "left")
              .groupBy(F.col("lang").cast("string").alias("lang"), "label", F.when(F.col("seen").isNull(), step).alias("step"))
              .count().collect())

    def threshold(rows: list, least: int) -> float | None:
        free = np.zeros((2, SCORE_STEPS))
        total = np.zeros(2)
        for row in rows:
            total[row["label"]] += row["count"]
            if row["step"] is not None:
                free[row["label"], row["step"]] += row["count"]
        if free.sum() < least or not free.any(axis=1).all():
            return None
        clean, toxic = free * (total / free.sum(axis=1))[:, None]
        used = np.flatnonzero(clean + toxic)
        return best_threshold((used + 0.5) / SCORE_STEPS, toxic[used], (clean + toxic)[used])

    by_language: dict[str | None, list] = {None: counts}
    for row in counts:
        if row["lang"] is not None:
            by_language.setdefault(row["lang"], []).append(row)
    found = {name: threshold(rows, LANGUAGE_ROWS if name is not None else 0) for name, rows in by_language.items()}
    return {None: TOXIC_SCORE} | {name: value for name, value in found.items() if value is not None}


def toxicity_score(text: Column, model: ConvNet) -> Column:
    """The probability that a whole text is toxic, from nothing but the text. Null counts as empty."""
    @F.arrow_udf("double")
    def score(body: pa.Array) -> pa.Array:
        return pa.array(model.score([word_ids(bytes(v)) for v in binary_views(body)]))

    return score(F.coalesce(text.cast("binary"), F.lit(b"")))


def language_threshold(lang: Column, model: ConvNet) -> Column:
    """The score from which a document of this language is flagged; unknown languages share one."""
    known = [x for name, value in model.thresholds.items() if name is not None for x in (F.lit(name), F.lit(value))]
    common = F.lit(model.thresholds[None])
    return F.coalesce(F.create_map(*known)[lang], common) if known else common


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document; ``flagged`` applies the threshold of its language, ``predicted`` a fixed one."""
    docs = read_documents(spark, folder)
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    model, fitted = train_toxicity(docs, labels)
    scored = cut_lineage(docs.select("doc_id", "lang", toxicity_score(F.col("text"), model).alias("score")))
    model.thresholds = language_thresholds(scored, labels, fitted)
    scored = scored.select("doc_id", in_holdout().alias("held_out"), "score",
                           language_threshold(F.col("lang"), model).alias("threshold"))
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted"),
                         (F.col("score") >= F.col("threshold")).alias("flagged"))
