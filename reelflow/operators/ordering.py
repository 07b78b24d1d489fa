"""Running aggregates in arrival order, without a single hot partition.

Several jobs need, for every row, an aggregate over all rows that arrived
before it: the stream time (largest event time seen so far), a content's
running view count, a window's running count. The obvious window function
``partitionBy(key).orderBy(arrival)`` sends a whole key - or, with no key,
the whole table - to one task; with a hot title or one shared account that
is a third of the data in a single sort.

These helpers split arrival order into time buckets (a minute of record
time by default):

1. aggregate each (key, bucket) - a partial aggregation, so a hot key is
   combined on every task before the shuffle;
2. combine the buckets that come before each bucket with a window over the
   bucket summaries, whose size is bounded by keys x time span, not by rows;
3. finish inside the bucket with a window partitioned by (key, bucket), and
   join the bucket prefix back on (key, bucket) - the row side is already
   partitioned that way, so only the small summary side moves.

The rows are hash-partitioned on (key, bucket) once; the summary, the
window and the join all read that one exchange, so the input - usually a
JSON decode - is computed once, not once per branch.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelflow.config import checkpoint_root, fresh_folder

ARRIVAL = ("record_ts", "offset")


def _bucket(time_col: str, unit: str) -> Column:
    return F.date_trunc(unit, F.col(time_col))


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and cut its lineage with a reliable checkpoint.

    Used on narrow, filtered event sets that feed several branches of a
    plan (a stream time feeding running counts, sessions feeding their
    prefix scans): every branch then reads the checkpoint instead of
    decoding the raw records again, and a lost executor only costs the
    steps after it. The files go to the session's ``spark.checkpoint.dir``.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def _shared_rows(df: DataFrame, keys: list[str], bucket: Column, extra: dict | None = None) -> DataFrame:
    """``df`` hash-partitioned on (keys, bucket), as one exchange for all branches.

    The row is carried as one struct column, so column pruning cannot give
    the branches different projections below the exchange; they then share
    it (exchange reuse) and the input is computed once.
    """
    cols = [F.col(f"`{c}`") for c in df.columns]
    extra = extra or {}
    packed = df.select(*[F.col(f"`{k}`") for k in keys], bucket.alias("_bkt"),
                       *[v.alias(k) for k, v in extra.items()], F.struct(*cols).alias("_row"))
    return packed.repartition(*keys, "_bkt")


def _unpack(df: DataFrame, columns: list[str], added: list[str]) -> DataFrame:
    return df.select(*[F.col(f"_row.`{c}`").alias(c) for c in columns], *added)


def running_max(df: DataFrame, value_col: str, out_col: str, keys: Sequence[str] = (),
                order: Sequence[str] = ARRIVAL, bucket_unit: str = "minute") -> DataFrame:
    """Add ``out_col`` = max of ``value_col`` over rows at or before this one.

    Order is ``order`` (its first column must be a timestamp), within
    ``keys`` when given. Nulls are ignored, as in ``max``.
    """
    keys = list(keys)
    rows = _shared_rows(df, keys, _bucket(order[0], bucket_unit))
    summary = rows.groupBy(*keys, "_bkt").agg(F.max(f"_row.`{value_col}`").alias("_bmax"))
    before = Window.partitionBy(*keys).orderBy("_bkt").rowsBetween(Window.unboundedPreceding, -1)
    prefix = summary.select(*keys, "_bkt", F.max("_bmax").over(before).alias("_before"))
    within = (Window.partitionBy(*keys, "_bkt").orderBy(*[F.col(f"_row.`{c}`") for c in order])
              .rowsBetween(Window.unboundedPreceding, 0))
    ranked = rows.withColumn("_within", F.max(f"_row.`{value_col}`").over(within))
    joined = ranked.join(prefix, [*keys, "_bkt"], "left")
    return _unpack(joined, df.columns, [F.greatest("_before", "_within").alias(out_col)])


def running_count(df: DataFrame, out_col: str, keys: Sequence[str], order: Sequence[str] = ARRIVAL,
                  bucket_unit: str = "minute", weight: str | None = None) -> DataFrame:
    """Add ``out_col`` = number of rows of the same ``keys`` at or before this one.

    With ``weight`` the rows' weights are summed instead (rows of weight 0
    still receive the running total). ``order`` must make rows unique.
    """
    keys = list(keys)
    w = F.col(weight) if weight else F.lit(1)
    rows = _shared_rows(df, keys, _bucket(order[0], bucket_unit), {"_w": w.cast("long")})
    summary = rows.groupBy(*keys, "_bkt").agg(F.sum("_w").alias("_bsum"))
    before = Window.partitionBy(*keys).orderBy("_bkt").rowsBetween(Window.unboundedPreceding, -1)
    prefix = summary.select(*keys, "_bkt", F.coalesce(F.sum("_bsum").over(before), F.lit(0)).alias("_before"))
    within = (Window.partitionBy(*keys, "_bkt").orderBy(*[F.col(f"_row.`{c}`") for c in order])
              .rowsBetween(Window.unboundedPreceding, 0))
    ranked = rows.withColumn("_within", F.sum("_w").over(within))
    joined = ranked.join(prefix, [*keys, "_bkt"], "left")
    return _unpack(joined, df.columns, [(F.col("_before") + F.col("_within")).cast("long").alias(out_col)])


def first_by_arrival(df: DataFrame, keys: Sequence[str], order: Sequence[str] = ARRIVAL) -> DataFrame:
    """Keep, per ``keys``, the row that is first in ``order``.

    An aggregation of ``min(struct(order..., row))``: partial on every task,
    so repeated keys are collapsed before the shuffle and no key's rows are
    sorted together.
    """
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys and c not in order]
    packed = F.struct(*[F.col(c) for c in order], *[F.col(c) for c in rest])
    first = df.groupBy(*keys).agg(F.min(packed).alias("_first"))
    return first.select(*keys, *[F.col(f"_first.`{c}`").alias(c) for c in (*order, *rest)]).select(*df.columns)


def number_rows(df: DataFrame, out_col: str, order: Sequence[str], keys: Sequence[str] = ()) -> DataFrame:
    """Add ``out_col``: 1, 2, 3 and so on in the order of ``order``, counted anew for each value of ``keys``.

    The rows are sorted in ranges of (keys, order), whose bounds Spark
    samples, so that any number of rows with one key or time spread over
    tasks. A row's number is its place among the rows of its key in its range
    plus those of the key in all ranges before. These sums are sent to every
    task, so ``keys`` should have few different values. The sorted rows are
    kept as Parquet, which takes a fraction of a checkpoint of long texts.
    """
    keys, by = list(keys), [*keys, *order]
    # The id holds the number of the range in its upper and the place in its lower 33 bits.
    path = fresh_folder(df.sparkSession, "numbered")
    (df.repartitionByRange(*by).sortWithinPartitions(*by).withColumn("_id", F.monotonically_increasing_id())
     .select(*df.columns, F.shiftright("_id", 33).alias("_range"), F.col("_id").bitwiseAND((1 << 33) - 1).alias("_at"))
     .write.parquet(path))
    placed = df.sparkSession.read.parquet(path)
    earlier = Window.partitionBy(*keys).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = (placed.groupBy(*keys, "_range").agg(F.count(F.lit(1)).alias("_rows"), F.min("_at").alias("_first"))
              .select(*keys, "_range", (F.coalesce(F.sum("_rows").over(earlier), F.lit(0)) - F.col("_first") + 1).alias("_offset")))
    return placed.join(F.broadcast(ranges), [*keys, "_range"]).select(*df.columns, (F.col("_offset") + F.col("_at")).alias(out_col))
