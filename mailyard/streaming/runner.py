"""Running streaming queries to a file sink.

An append-mode aggregation emits a window once the watermark passes its end. A run over
the files at hand (trigger availableNow, the default) ends with the last windows still
open; a later run from the same checkpoint emits them when newer events have landed.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

DEFAULT_TRIGGER = {"availableNow": True}


def stream_table(spark: SparkSession, path: str, schema: T.StructType, *,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the Parquet files landing below `path`, oldest first."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def start_append(stream: DataFrame, output: str, checkpoint: str, *,
                 trigger: Mapping[str, object] | None = None, fmt: str = "parquet") -> StreamingQuery:
    """Append the stream's rows to files below `output`, exactly once per row."""
    return (stream.writeStream.format(fmt).outputMode("append")
            .option("checkpointLocation", checkpoint)
            .trigger(**dict(trigger or DEFAULT_TRIGGER)).start(output))


def run_append(stream: DataFrame, output: str, checkpoint: str, **kwargs) -> StreamingQuery:
    """Start an append query and wait for it to finish (bounded triggers)."""
    q = start_append(stream, output, checkpoint, **kwargs)
    q.awaitTermination()
    return q
