"""Benchmark decontamination by winnowing, with built-in column functions only.

A window is ``window`` consecutive words of a benchmark item. Both sides keep
the least hash of ``GRAM_WORDS``-word grams in every run of grams that fits a
window, so any window they share selects the same gram at the same place.
Those fingerprints are joined and each hit is extended word by word into the
windows around it; nothing rests on hashes alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelflow.llm.shared import cut_lineage, read_documents

WINDOW_WORDS, GRAM_WORDS = 10, 4
#: A benchmark table of fingerprints up to this many bytes is sent to every task; a larger one is joined by shuffling.
BROADCAST_BYTES = 32 << 20

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Everything in ASCII but digits and letters separates words; all other characters belong to words.
_SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_POSITION_BITS = 30


def text_words(text: Column) -> Column:
    """Words of a text with A-Z lower-cased; none for null."""
    lowered = F.translate(F.coalesce(text, F.lit("")), _UPPER, _LOWER)
    return F.array_remove(F.split(lowered, _SEPARATORS), "")


def _combine(df: DataFrame, column: str, length: int, join) -> DataFrame:
    """Replace the array ``column`` by ``join`` over every ``length`` consecutive elements, doubling the reach each step."""
    reach = 1
    while reach < length:
        step = min(reach, length - reach)
        longer = F.zip_with(F.slice(column, 1, F.greatest(F.size(column) - step, F.lit(0))),
                            F.slice(column, step + 1, F.greatest(F.size(column) - step, F.lit(0))), join)
        df = df.withColumn(column, longer)
        reach += step
    return df


def _seeds(df: DataFrame, gram: int, window: int) -> DataFrame:
    """Add ``seeds``: the selected grams of ``words`` as (gram, position, before, context).

    ``context`` holds the words that any window around the gram can reach, and
    ``before`` how many of them precede it. Of equal hashes in a window the
    rightmost is selected.
    """
    around = window - gram
    last = (1 << _POSITION_BITS) - 1
    df = df.withColumn("least", F.transform("words", lambda w: F.xxhash64(w)))
    df = _combine(df, "least", gram, lambda a, b: F.xxhash64(a, b))
    df = df.withColumn("least", F.transform("least", lambda h, i: F.shiftleft(F.shiftright(h, _POSITION_BITS), _POSITION_BITS)
                                            + (F.lit(last).cast("bigint") - i)))
    df = _combine(df, "least", around + 1, lambda a, b: F.least(a, b))

    def seed(key: Column) -> Column:
        position = (F.lit(last) - key.bitwiseAND(F.lit(last))).cast("int")
        before = F.least(position, F.lit(around))
        return F.struct(F.shiftright(key, _POSITION_BITS).alias("gram"), position.alias("position"),
                        before.alias("before"),
                        F.slice("words", position - before + 1, before + F.lit(gram + around)).alias("context"))

    return df.withColumn("seeds", F.transform(F.array_distinct("least"), seed)).drop("least")


def _windows_around(window: int, gram: int) -> Column:
    """Starts of the document windows around a hit that equal the item's words at the same place."""
    def same(back: Column) -> Column:
        mine = F.slice("seed.context", F.col("seed.before") - back + 1, window)
        its = F.slice("item.context", F.col("item.before") - back + 1, window)
        return (back <= F.least("seed.before", "item.before")) & (F.size(mine) == window) & (mine == its)

    reach = F.array(*(F.lit(i) for i in range(window - gram + 1)))
    # the first condition is repeated for slices, which accept no start before 1
    near = F.filter(reach, lambda b: b <= F.least("seed.before", "item.before"))
    return F.transform(F.filter(near, same), lambda b: F.struct((F.col("seed.position") - b).alias("start"),
                                                                F.lit(window).alias("length")))


def _matches(words: DataFrame, items: DataFrame, window: int, gram: int) -> DataFrame:
    """(doc_id, n_words, item_id, spans) of ``words`` (doc_id, words) against items of ``window`` words or more.

    Each document also gives one row without an item, so that none is lost.
    """
    index = cut_lineage(_seeds(items, gram, window).select("item_id", F.explode_outer("seeds").alias("item"))
                        .where("item is not null").groupBy("item").agg(F.collect_set("item_id").alias("item_ids")))
    size = index.agg(F.sum(F.length(F.to_json("item")) + 8 * F.size("item_ids") + 64)).first()[0] or 0
    if size <= BROADCAST_BYTES:
        index = F.broadcast(index)
    whole = F.struct(F.lit(None).cast("bigint").alias("gram"), F.lit(None).cast("int").alias("position"),
                     F.lit(None).cast("int").alias("before"), F.lit(None).cast("array<string>").alias("context"))
    docs = (_seeds(words, gram, window)
            # The words must be gone before the explode, which copies every column used after it. A plain explode would
            # also infer a filter on the size of its input and compute that input again, step within step, at the scan.
            .select("doc_id", F.size("words").cast("bigint").alias("n_words"), F.array_append("seeds", whole).alias("seeds"))
            .select("doc_id", "n_words", F.explode_outer("seeds").alias("seed")))
    hits = docs.join(index, F.col("seed.gram") == F.col("item.gram"), "left")
    return (hits.where(F.col("seed.gram").isNull() | F.col("item").isNotNull())
            .select("doc_id", "n_words", "item_ids",
                    F.when(F.col("item").isNotNull(), _windows_around(window, gram)).alias("spans"))
            .where("spans is null or size(spans) > 0"))


def contamination(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Benchmark words in every document: (doc_id, n_words, n_hit, item_ids, contaminated).

    ``benchmark`` has item_id and text. An item shorter than ``window`` words
    is one window; a null or empty one has none. A document word is hit if it
    lies in any occurrence of a window. ``item_ids`` lists the items found,
    sorted as strings; null ids are left out of it. ``doc_id`` must be
    distinct. Only doc_id and text of ``docs`` are read.
    """
    words = docs.select("doc_id", text_words(F.col("text")).alias("words"))
    items = cut_lineage(benchmark.select(F.col("item_id").cast("string").alias("item_id"),
                                         text_words(F.col("text")).alias("words")).where("size(words) > 0"))
    found = _matches(words, items.where(F.size("words") >= window), window, min(GRAM_WORDS, window))
    short = items.where(F.size("words") < window).select(F.size("words")).distinct().collect()  # fewer than `window` rows
    for (length,) in short:
        found = found.union(_matches(words, items.where(F.size("words") == length), length, length))
    spots = F.array_distinct(F.flatten(F.transform(
        F.flatten("spans"), lambda s: F.sequence(s["start"], s["start"] + s["length"] - 1))))
    return (found.groupBy("doc_id").agg(F.max("n_words").alias("n_words"), F.collect_set("spans").alias("spans"),
                                        F.collect_set("item_ids").alias("item_ids"))
            .select("doc_id", "n_words", F.size(spots).cast("bigint").alias("n_hit"),
                    F.array_sort(F.array_distinct(F.flatten("item_ids"))).alias("item_ids"))
            .withColumn("contaminated", F.col("n_hit") > 0))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Report the benchmark words and items in each document, items as a digest."""
    found = contamination(read_documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("bigint").alias("n_items"),
                        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), "contaminated")
