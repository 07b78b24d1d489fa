"""Turn raw documents into deduplicated, decontaminated training batches.

Each stage takes ``(spark, docs, folder)`` and works on all that the stage
before it kept. All but the last return documents with their original
columns. Between stages the documents are written as Parquet in the shared
checkpoint folder, so a failure repeats one stage at most. Rows without an id
go through all stages like others, null texts count as empty ones, and an
empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelflow.config import fresh_folder
from reelflow.llm.decontaminate import contamination
from reelflow.llm.packing import pack
from reelflow.llm.quality import QUALITY_THRESHOLD, quality_score, train_quality
from reelflow.llm.repeats import remove_repeats
from reelflow.llm.shared import read_documents
from reelflow.llm.simhash import drop_near_duplicates


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects; each row is judged by itself, repeated or not."""
    model = train_quality(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return docs.where(quality_score(F.col("text"), model) >= QUALITY_THRESHOLD)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one row of each near-duplicate group, that with the smallest id; repeated rows are such a group."""
    return drop_near_duplicates(docs)


def cut_repeated_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take long repeated strings out of the texts; a document that consists of them goes.

    All copies of a string go, so repeated rows should have been dropped
    before. Rows that share an id lose the strings found in any of them.
    """
    cut = remove_repeats(docs, carry=[c for c in docs.columns if c not in ("doc_id", "text", "n_chars")],
                         whole_characters=True)
    text = F.col("kept").cast("string")
    return (cut.where("octet_length(kept) > 0 or size(removed) = 0")
            .select("row.*", text.alias("text"), F.length(text).cast("bigint").alias("n_chars")).select(docs.columns))


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that hold a passage of the benchmark; each row is judged by its own text."""
    row = F.struct("doc_id", F.xxhash64("text").alias("digest"))
    found = contamination(docs.select(row.alias("doc_id"), "text"), spark.read.parquet(f"{folder}/benchmark.parquet"))
    bad = found.where("contaminated").select(F.col("doc_id").alias("row"))
    return docs.withColumn("row", row).join(bad, "row", "left_anti").select(docs.columns)


def batch_by_length(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Place the remaining documents in length-bucketed batches; every row gets a slot of its own."""
    return pack(docs)


STAGES = [
    ("quality classifier", keep_good_quality),
    ("simhash near-dedup", keep_one_of_each_group),
    ("suffix-array dedup", cut_repeated_text),
    ("benchmark decontamination", drop_contaminated),
    ("packing", batch_by_length),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder`` and return the batches."""
    docs = read_documents(spark, folder)
    for _, stage in STAGES[:-1]:
        path = fresh_folder(spark, "corpus")
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return STAGES[-1][1](spark, docs, folder)
