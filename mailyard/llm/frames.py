"""Helpers for Spark jobs whose tasks work on bounded groups of rows."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def map_groups(df: DataFrame, keys: Sequence[str], work: Callable[[pd.DataFrame], pd.DataFrame | None],
               schema: str) -> DataFrame:
    """`work` on every group of two or more rows with equal integer keys; groups must be bounded by the caller.

    Rows are dealt out and sorted by key and stream through the task, so thousands of
    tiny groups cost one pass and only the current batch is in memory.
    """
    keys = list(keys)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest: pd.DataFrame | None = None
        for batch in batches:
            if rest is not None:
                batch = pd.concat([rest, batch])
            k = batch[keys].to_numpy()
            cuts = np.flatnonzero((k[1:] != k[:-1]).any(axis=1)) + 1
            # The last group may go on in the next batch.
            rest = batch.iloc[cuts[-1] if len(cuts) else 0 :]
            cuts = np.concatenate([[0], cuts])
            large = np.flatnonzero(np.diff(cuts) > 1)
            done = [work(batch.iloc[cuts[i] : cuts[i + 1]]) for i in large]
            if done := [x for x in done if x is not None and len(x)]:
                yield pd.concat(done)
        if rest is not None and len(rest) > 1 and (last := work(rest)) is not None:
            yield last

    # With a given number of partitions, small inputs of heavy work are not drawn together.
    partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(partitions, *keys).sortWithinPartitions(*keys).mapInPandas(run, schema)


def numbered(df: DataFrame, group: Sequence[str], spread: str, name: str, parts: int = 512) -> DataFrame:
    """Add `name`: 0, 1, 2, ... within each group, without bringing a group into one task.

    Rows of a group are split into `parts` by a hash of `spread` (unique in its
    group); counts per part give where each part begins, and a window numbers
    rows inside a part.
    """
    split = df.withColumn("__part", F.pmod(F.xxhash64(spread), F.lit(parts)).cast("int"))
    before = Window.partitionBy(*group).orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    begins = (split.groupBy(*group, "__part").agg(F.count(F.lit(1)).alias("__n"))
              .withColumn("__from", F.coalesce(F.sum("__n").over(before), F.lit(0))).drop("__n"))
    inside = F.row_number().over(Window.partitionBy(*group, "__part").orderBy(spread))
    return (split.join(begins, [*group, "__part"])
            .withColumn(name, (F.col("__from") + inside - 1).cast("long")).drop("__part", "__from"))
