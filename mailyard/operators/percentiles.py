"""Exact nearest-rank percentiles per group without gathering a group in one task.

The p-th percentile of n values is the value at rank ceil(p * n) in ascending
order. The values are read once, into a count per distinct value. Those counts
are summed per (group, bucket), where buckets are ranges of about 1/64 relative
width (at most about 8,000 per group whatever the data), so a running count over
a group's buckets finds the bucket and the rank inside it that hold each
percentile; a running count over the distinct values of just those buckets then
picks the exact value. Every step is an aggregation with partial aggregation,
or a window over pre-aggregated rows, so a group holding a third of all rows
costs no single task more than its distinct values.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_MANTISSA_BITS = 7


def _bucket_non_negative(v: Column) -> Column:
    length = F.length(F.bin(v))
    top = F.call_function("shiftright", v, F.greatest(length - F.lit(_MANTISSA_BITS), F.lit(0)))
    return length.cast("bigint") * F.lit(1 << _MANTISSA_BITS) + top


def order_bucket(v: Column) -> Column:
    """An integer that never decreases as v grows, with about 8,000 values over all longs."""
    return F.when(v >= 0, _bucket_non_negative(v)).otherwise(-_bucket_non_negative(-v) - F.lit(1))


def rank_of(p: Fraction, n: Column) -> Column:
    """ceil(p * n) in exact integer arithmetic."""
    return F.floor((n * F.lit(p.numerator) + F.lit(p.denominator - 1)) / F.lit(p.denominator)).cast("bigint")


def nearest_rank(values: DataFrame, group: Sequence[str], value: str,
                 percents: dict[str, Fraction | str | float]) -> DataFrame:
    """Per group: n, the named nearest-rank percentiles and the maximum of `value`.

    values: rows of (group..., value); NULL values are ignored.
    percents: output column name -> p in (0, 1], e.g. {"p50_ms": "1/2"}.
    """
    ps = {name: Fraction(str(p)) if not isinstance(p, Fraction) else p for name, p in percents.items()}
    # The group columns travel as one struct so that NULL group values join to themselves.
    g = ["__g"]
    v = (values.select(F.struct(*group).alias("__g"), F.col(value).cast("bigint").alias("v"))
         .where(F.col("v").isNotNull())
         .withColumn("b", order_bucket(F.col("v"))))

    # One pass over the values: a count per distinct value, reused for both steps below.
    counts = v.groupBy(*g, "b", "v").agg(F.count(F.lit(1)).alias("c"))
    per_bucket = counts.groupBy(*g, "b").agg(F.sum("c").alias("c"), F.max("v").alias("bmax"))
    w = Window.partitionBy(*g).orderBy("b")
    cum = per_bucket.select(
        *g, "b", "c", "bmax",
        F.sum("c").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("cum"),
        F.sum("c").over(Window.partitionBy(*g)).alias("n"),
        F.max("bmax").over(Window.partitionBy(*g)).alias("gmax"))

    # For each percentile: the bucket holding its rank and the rank inside that bucket.
    targets = None
    for name, p in ps.items():
        r = rank_of(p, F.col("n"))
        t = (cum.where((F.col("cum") >= r) & (F.col("cum") - F.col("c") < r))
             .select(*g, "b", "n", "gmax", F.lit(name).alias("pct"),
                     (r - (F.col("cum") - F.col("c"))).alias("r_in")))
        targets = t if targets is None else targets.unionByName(t)

    picked = counts.join(targets, [*g, "b"], "inner")
    wv = Window.partitionBy(*g, "b", "pct").orderBy("v")
    picked = picked.withColumn("cv", F.sum("c").over(wv.rowsBetween(Window.unboundedPreceding, 0)))
    chosen = (picked.where((F.col("cv") >= F.col("r_in")) & (F.col("cv") - F.col("c") < F.col("r_in")))
              .select(*g, "n", "gmax", "pct", "v"))
    wide = chosen.groupBy(*g, "n", "gmax").pivot("pct", list(ps)).agg(F.first("v"))
    return wide.select(*[F.col("__g")[c].alias(c) for c in group], F.col("n"),
                       *[F.col(name) for name in ps], F.col("gmax").alias("max"))
