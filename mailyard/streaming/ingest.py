"""Streaming ingest: conform raw JSON event files as they land.

One query covers all seven classes. It is stateless and append-only, so late
and repeated events pass through unchanged; the file sink's commit log and the
query's checkpoint make a restart skip every file already committed and never
write a file twice. Records that cannot be conformed go to a quarantine folder
from a second query over the same files, with its own checkpoint.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, SparkSession
from pyspark.sql.streaming import StreamingQuery

from mailyard.etl import quarantined, readable
from mailyard.operators.conform import conform
from mailyard.sinks import files
from mailyard.sources.json_files import read_event_files

DEFAULT_TRIGGER = {"availableNow": True}


def start_ingest(spark: SparkSession, input_path: str, output: str, checkpoint: str, *,
                 quarantine: str | None = None, file_uri: Callable[[Column], Column] | None = None,
                 trigger: Mapping[str, object] | None = None, max_files_per_trigger: int | None = None,
                 tagged: bool = False, extra_columns: Mapping[str, Column] | None = None) -> list[StreamingQuery]:
    """Start the ingest query (and the quarantine query when a folder is given).

    trigger: keyword arguments of DataStreamWriter.trigger, availableNow by default; pass
        {"processingTime": "1 minute"} to run until stopped.
    tagged, file_uri: as in `read_event_files`.
    extra_columns: constant columns to add to every conformed row (for example a run tag).
    """
    trig = dict(trigger or DEFAULT_TRIGGER)
    raw = read_event_files(spark, input_path, streaming=True, tagged=tagged, file_uri=file_uri,
                           max_files_per_trigger=max_files_per_trigger)
    conformed = files.with_hour_partitions(conform(readable(raw)))
    if extra_columns:
        conformed = conformed.withColumns(dict(extra_columns))
    queries = [
        conformed.writeStream.format("json").outputMode("append")
        .option("checkpointLocation", f"{checkpoint.rstrip('/')}/conformed")
        .option("timestampFormat", files.JSON_TIMESTAMP_FORMAT)
        .partitionBy(*files.CONFORMED_PARTITION_COLUMNS)
        .trigger(**trig).start(output)
    ]
    if quarantine is not None:
        queries.append(
            quarantined(raw).writeStream.format("json").outputMode("append")
            .option("checkpointLocation", f"{checkpoint.rstrip('/')}/quarantine")
            .partitionBy("reason").trigger(**trig).start(quarantine))
    return queries


def await_all(queries: list[StreamingQuery]) -> None:
    """Wait until every query has finished (for bounded triggers such as availableNow)."""
    for q in queries:
        q.awaitTermination()
