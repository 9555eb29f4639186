"""One entry point for writing conformed events: a stream goes to the streaming file
sink with its checkpoint, a batch goes to files or, when asked, to a JDBC table."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from mailyard.sinks import files, jdbc


def write_events(df: DataFrame, output: str, *, sink: str = "files", checkpoint: str | None = None,
                 jdbc_url: str | None = None, jdbc_table: str | None = None,
                 jdbc_properties: Mapping[str, str] | None = None,
                 trigger: Mapping[str, object] | None = None, mode: str = "append"
                 ) -> dict[str, int] | StreamingQuery | None:
    """Write conformed events and return what the sink reports.

    Streaming DataFrames need a checkpoint and return the running query; batch file
    writes return the rows written per class; JDBC writes return None.
    """
    if df.isStreaming:
        if checkpoint is None:
            raise ValueError("a streaming write needs a checkpoint location")
        if sink == "jdbc":
            return jdbc.stream_to_jdbc(df, jdbc_url, jdbc_table, jdbc_properties or {}, checkpoint, trigger)
        return (files.with_hour_partitions(df).writeStream.format("json").outputMode("append")
                .option("checkpointLocation", checkpoint)
                .option("timestampFormat", files.JSON_TIMESTAMP_FORMAT)
                .partitionBy(*files.CONFORMED_PARTITION_COLUMNS)
                .trigger(**dict(trigger or {"availableNow": True})).start(output))
    if sink == "jdbc":
        if not (jdbc_url and jdbc_table):
            raise ValueError("a JDBC write needs jdbc_url and jdbc_table")
        jdbc.write_jdbc(df, jdbc_url, jdbc_table, jdbc_properties or {}, mode=mode)
        return None
    if sink != "files":
        raise ValueError(f"unknown sink {sink!r}")
    return files.write_conformed(df, output, mode=mode)
