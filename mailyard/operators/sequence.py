"""Ordered sequences within a key, without putting a hot key in one task.

A window partitioned by the key alone sends all rows of a key to one task. Here
rows are split by (key, bucket), where the bucket is a coarse, order-preserving
prefix of the sort order (for example the minute of the event time). Per-bucket
counts and last rows are aggregated with partial aggregation (a small shuffle of
pre-aggregated rows, reading only the columns they need), a running sum over each
key's few buckets gives every bucket's starting position and the row before it,
the rows are shuffled once by (key, bucket) to meet those offsets, and the final
window runs on that same partitioning. No task holds more than one bucket of one
key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def sequence_within(df: DataFrame, key: Sequence[str], order: Sequence[Column], bucket: Column,
                    carry: Sequence[str] = (), running: Sequence[str] = (),
                    running_max: Sequence[str] = (), one_pass: bool = False) -> DataFrame:
    """Add `seq` (1-based position within key by `order`), `prev_<c>` for each carry column,
    `run_<c>` (running sum up to and including the row) for each running column and
    `max_<c>` (running maximum up to and including the row, NULLs ignored) for each
    running_max column.

    bucket must not decrease along `order` within a key; `order` must be a total order
    (ties broken) for `seq` to be deterministic. With `one_pass`, `df` is computed once and
    its whole rows are shuffled once, for the counts too. That suits rows that are dear to
    compute and have few columns besides those named here; otherwise only the columns that
    the counts need are read a second time.
    """
    # The key travels as one struct so that NULL key values join to themselves.
    k = ["__k"]
    d = df.select(F.struct(*key).alias("__k"), bucket.alias("__b"), *[c for c in df.columns if c not in key])
    if one_pass:
        # The join needs a bucket; asking for it here keeps this shuffle the same for both of its readers.
        d = d.where(F.col("__b").isNotNull()).repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *k, "__b")
    sort_key = F.struct(*[o.alias(f"__o{i}") for i, o in enumerate(order)])
    last = F.max_by(F.struct(*[F.col(c) for c in carry]), sort_key)
    sums = [F.sum(c).alias(f"__s_{c}") for c in running]
    maxes = [F.max(c).alias(f"__m_{c}") for c in running_max]
    per_bucket = d.groupBy(*k, "__b").agg(F.count(F.lit(1)).alias("__n"), last.alias("__last"), *sums, *maxes)
    wb = Window.partitionBy(*k).orderBy("__b")
    before = Window.unboundedPreceding, -1
    offsets = per_bucket.select(
        *k, "__b",
        F.coalesce(F.sum("__n").over(wb.rowsBetween(*before)), F.lit(0)).alias("__start"),
        F.lag("__last").over(wb).alias("__before"),
        *[F.coalesce(F.sum(f"__s_{c}").over(wb.rowsBetween(*before)), F.lit(0)).alias(f"__o_{c}")
          for c in running],
        *[F.max(f"__m_{c}").over(wb.rowsBetween(*before)).alias(f"__p_{c}") for c in running_max])
    joined = d.join(offsets, [*k, "__b"], "inner")
    wr = Window.partitionBy(*k, "__b").orderBy(*order)
    out = joined.withColumn("__rn", F.row_number().over(wr))
    cols = [(F.col("__start") + F.col("__rn")).cast("int").alias("seq")]
    cols += [F.when(F.col("__rn") == 1, F.col("__before")[c]).otherwise(F.lag(c).over(wr)).alias(f"prev_{c}")
             for c in carry]
    cols += [(F.col(f"__o_{c}") + F.sum(c).over(wr.rowsBetween(Window.unboundedPreceding, 0))).alias(f"run_{c}")
             for c in running]
    cols += [F.greatest(F.col(f"__p_{c}"), F.max(c).over(wr.rowsBetween(Window.unboundedPreceding, 0)))
             .alias(f"max_{c}") for c in running_max]
    return out.select(*[F.col("__k")[c].alias(c) if c in key else F.col(c) for c in df.columns], *cols)
