"""Partitioned files of conformed events.

Rows are written under event_class=/year=/month=/day=/hour= of their own etl_time
in UTC, so a long-running stream rolls over hours by itself, and read back with an
explicit schema: partition values stay zero-padded strings and timestamps keep
microseconds.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mailyard.functions import times
from mailyard.schema import CONFORMED_PARTITIONED, EVENT_CLASSES, HOUR_PARTITIONS

__all__ = ["CONFORMED_PARTITIONED", "HOUR_PARTITIONS", "JSON_TIMESTAMP_FORMAT", "CONFORMED_PARTITION_COLUMNS",
           "with_hour_partitions", "class_counters", "write_conformed", "read_conformed"]

# Timestamps in written JSON keep microseconds and an explicit offset.
JSON_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

CONFORMED_PARTITION_COLUMNS = ("event_class", *HOUR_PARTITIONS)


def with_hour_partitions(df: DataFrame) -> DataFrame:
    """Add zero-padded UTC year, month, day and hour of etl_time."""
    parts = times.utc_parts(F.col("etl_time"))
    return df.select("*", *[parts[c].alias(c) for c in HOUR_PARTITIONS])


def class_counters() -> list:
    """Aggregates counting written rows in total and per event class."""
    return [F.count(F.lit(1)).alias("records")] + [
        F.count_if(F.col("event_class") == c).alias(c) for c in EVENT_CLASSES]


def write_conformed(df: DataFrame, path: str, *, mode: str = "append", fmt: str = "json",
                    partition_by: Sequence[str] = CONFORMED_PARTITION_COLUMNS) -> dict[str, int]:
    """Write conformed events partitioned by class and hour; return the rows written per class.

    The counts are observed during the write itself, so the input is read once.
    """
    obs = Observation("conformed_write")
    out = df if all(c in df.columns for c in HOUR_PARTITIONS) else with_hour_partitions(df)
    (out.observe(obs, *class_counters())
     .write.mode(mode).partitionBy(*partition_by).format(fmt)
     .option("timestampFormat", JSON_TIMESTAMP_FORMAT)
     .save(path))
    return dict(obs.get)


def read_conformed(spark: SparkSession, path: str, *, fmt: str = "json",
                   schema: T.StructType = CONFORMED_PARTITIONED) -> DataFrame:
    """Read written conformed events back with an explicit schema."""
    return (spark.read.schema(schema).format(fmt)
            .option("timestampFormat", JSON_TIMESTAMP_FORMAT)
            .load(path)
            .select(*schema.fieldNames()))
