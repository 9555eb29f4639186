"""Keyed tables kept current from a stream: one row per key, merged batch by batch.

Each micro-batch is reduced to one row per key and written as a run of its own. As runs
pile up they are merged key by key into larger ones: `FAN_OUT` runs of one size give one of
the next. So after n batches a table has at most about FAN_OUT * log(n) runs, reading it
costs little more than reading one row per key, and a row is rewritten only log(n) times
instead of with every batch. Rows merge in any order, so a late batch cannot overwrite a
later value, and nothing is held in streaming state.

Runs are sorted by a hash of the key, so looking up some keys skips most pages of each file.
A run is named by the streaming query's id, which its checkpoint keeps, and by the batches
it covers: a batch replayed after a restart replaces its own runs, and a query with a new
checkpoint adds to the table. Only finished runs are read. Runs that a larger one covers
stay on disk for running readers; `superseded_runs` lists them for their owner to retire.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

FAN_OUT = 8
HASH_COLUMN = "key_hash"


def query_id(batch: DataFrame) -> str:
    """Id of the streaming query that a foreachBatch function runs in; it outlives restarts."""
    found = batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")
    if not found:
        raise RuntimeError("not called from a streaming query")
    return found


def start_upserts(events: DataFrame, partials: Callable[[DataFrame], DataFrame], merged: Callable[[DataFrame], DataFrame],
                  key: str, table_path: str, checkpoint: str, *, fan_out: int = FAN_OUT,
                  trigger: Mapping[str, object] | None = None) -> StreamingQuery:
    """Merge each micro-batch of `events` into the table.

    partials: a batch's events to one row per key.
    merged: rows of the same keys to one row per key, with the same columns.
    """
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        merge_batch(partials(batch), batch_id, f"{table_path.rstrip('/')}/writer={query_id(batch)}", merged, key, fan_out)

    return (events.writeStream.foreachBatch(write_batch)
            .option("checkpointLocation", checkpoint)
            .trigger(**dict(trigger or {"availableNow": True})).start())


def merge_batch(rows: DataFrame, batch_id: int, writer_path: str, merged: Callable[[DataFrame], DataFrame], key: str,
                fan_out: int = FAN_OUT) -> None:
    """Add one batch's rows below `writer_path`, and merge the runs that this completes."""
    spark = rows.sparkSession
    _write_run(rows, f"{writer_path}/{batch_id}-{batch_id}", key)
    size = fan_out
    while (batch_id + 1) % size == 0:
        parts = [f"{writer_path}/{first}-{first + size // fan_out - 1}" for first in range(batch_id + 1 - size, batch_id + 1, size // fan_out)]
        _write_run(merged(spark.read.parquet(*parts).drop(HASH_COLUMN)), f"{writer_path}/{batch_id + 1 - size}-{batch_id}", key)
        size *= fan_out


def current_rows(spark: SparkSession, table_path: str, merged: Callable[[DataFrame], DataFrame],
                 key: str | None = None, values: Sequence[object] | None = None) -> DataFrame:
    """The table as of the last batch, or only its rows whose `key` is one of `values`."""
    rows = spark.read.parquet(*live_runs(spark, table_path))
    if key is not None and values is not None:
        wanted = spark.createDataFrame([(v,) for v in values], f"{key} {rows.schema[key].dataType.simpleString()}")
        hashes = [h for (h,) in wanted.select(F.xxhash64(key)).collect()]
        rows = rows.where(F.col(HASH_COLUMN).isin(hashes) & F.col(key).isin(list(values)))
    return merged(rows.drop(HASH_COLUMN))


def live_runs(spark: SparkSession, table_path: str) -> list[str]:
    """Paths of the runs that make up the table: of each writer the largest finished ones."""
    return [path for path, live in _runs(spark, table_path) if live]


def superseded_runs(spark: SparkSession, table_path: str) -> list[str]:
    """Paths of runs that larger ones cover; they may be deleted once no reader uses them."""
    return [path for path, live in _runs(spark, table_path) if not live]


def _runs(spark: SparkSession, table_path: str) -> list[tuple[str, bool]]:
    """(path, whether it is live) of every finished run."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    root = path(table_path)
    storage = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = []
    for writer in storage.listStatus(root):
        spans = []
        for run in storage.listStatus(writer.getPath()):
            name = re.fullmatch(r"(\d+)-(\d+)", run.getPath().getName())
            if name and storage.exists(path(run.getPath(), "_SUCCESS")):
                spans.append((int(name[1]), -int(name[2]), run.getPath().toString()))
        after = 0
        for first, last, where in sorted(spans):
            found.append((where, first >= after))
            after = max(after, 1 - last)
    return found


def _write_run(rows: DataFrame, path: str, key: str) -> None:
    rows.select("*", F.xxhash64(key).alias(HASH_COLUMN)).sortWithinPartitions(HASH_COLUMN).write.mode("overwrite").parquet(path)
