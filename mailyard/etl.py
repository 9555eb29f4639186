"""Batch ETL: read raw event files, conform them, write the partitioned table.

All seven classes are conformed in one scan: each row's payload is chosen by its
own lower-cased eventType, and one partitioned write routes rows to their class
folder and hour. Records that cannot be conformed go to a quarantine folder with
a reason, and the rows written per class are observed during the write, so the
input is read once.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from mailyard.functions import payload as P
from mailyard.functions import uri
from mailyard.operators.conform import conform, with_payload
from mailyard.sinks import files
from mailyard.sources.json_files import bad_record_reason, read_event_files
from mailyard.schema import CORRUPT_COLUMN, EVENT_CLASSES, RAW_EVENT


@dataclass
class BatchResult:
    """Rows written per class, and rows left out per class folder."""

    written: dict[str, int] = field(default_factory=dict)
    left_out: dict[str, int] = field(default_factory=dict)


def readable(raw: DataFrame) -> DataFrame:
    """Raw records without those that the file reader could not read in full."""
    return raw.where(F.col(CORRUPT_COLUMN).isNull()) if CORRUPT_COLUMN in raw.columns else raw


def unusable(raw: DataFrame, slot: str | None = None) -> Column:
    """True for raw records that cannot be conformed."""
    payload = F.col(slot) if slot else P.slot_of_class(F.lower(F.col("eventType")))
    no_payload = payload.isNull()
    return no_payload | F.col(CORRUPT_COLUMN).isNotNull() if CORRUPT_COLUMN in raw.columns else no_payload


def quarantined(raw: DataFrame, slot: str | None = None) -> DataFrame:
    """Raw records that cannot be conformed, with the reason and their file.

    `record` is the whole line as it was read; rows of a stored table, which have no line,
    are written out as JSON with all their event columns.
    """
    if CORRUPT_COLUMN not in raw.columns:
        raw = raw.withColumn(CORRUPT_COLUMN, F.lit(None).cast("string"))
    df = with_payload(raw, slot)
    text = F.col("line") if "line" in raw.columns else F.to_json(F.struct(*[f.name for f in RAW_EVENT.fields]))
    return (df.withColumn("reason", bad_record_reason(F.col("__payload")))
            .where(F.col("reason").isNotNull())
            .select("source_uri", "arrived_at", "reason", text.alias("record")))


def left_out_counters(raw: DataFrame, slot: str | None = None,
                      roots: Sequence[str] = uri.ROOT_FOLDERS) -> list[Column]:
    """Aggregates counting, per class folder, the rows that have no payload to conform."""
    payload = F.col(slot) if slot else P.slot_of_class(F.lower(F.col("eventType")))
    folder = uri.class_folder(F.col("source_uri"), roots)
    return [F.count_if(payload.isNull() & (folder == c)).alias(c) for c in EVENT_CLASSES]


def conform_and_write(raw: DataFrame, output: str, *, quarantine: str | None = None,
                      slot: str | None = None, mode: str = "append",
                      etl_time: Column | None = None,
                      roots: Sequence[str] = uri.ROOT_FOLDERS) -> BatchResult:
    """Conform raw events, write them partitioned by class and hour, and count what was
    written per class and left out per class folder during that same write.

    With a quarantine folder, records that cannot be conformed are written there with a
    reason. Only when the first write met such records is the input read again for them.
    `roots` names the folders that hold class folders, for the counts of rows left out.
    """
    observed_in = Observation("left_out")
    bad = F.count_if(unusable(raw, slot)).alias("bad")
    counted = raw.observe(observed_in, bad, *left_out_counters(raw, slot, roots))
    written = files.write_conformed(conform(readable(counted), slot=slot, etl_time=etl_time), output, mode=mode)
    left_out = dict(observed_in.get)
    if left_out.pop("bad") and quarantine is not None:
        quarantined(raw, slot).write.mode(mode).partitionBy("reason").json(quarantine)
    return BatchResult(written=written, left_out=left_out)


def run_batch(spark: SparkSession, input_path: str, output: str, *, quarantine: str | None = None,
              file_uri: Callable[[Column], Column] | None = None, nested_only: bool = False,
              tagged: bool = False, mode: str = "append", roots: Sequence[str] = uri.ROOT_FOLDERS) -> BatchResult:
    """Read every raw event file below input_path (subfolders included), conform all
    classes in one scan and write them partitioned by class and hour.

    nested_only, tagged, file_uri: as in `read_event_files`.
    """
    raw = read_event_files(spark, input_path, file_uri=file_uri, nested_only=nested_only, tagged=tagged, roots=roots)
    return conform_and_write(raw, output, quarantine=quarantine, mode=mode, roots=roots)


def process_class(spark: SparkSession, input_root: str, event_class: str, output: str, *,
                  file_uri: Callable[[Column], Column] | None = None, mode: str = "append",
                  roots: Sequence[str] = uri.ROOT_FOLDERS) -> BatchResult:
    """Conform the files of one class folder, taking every payload from that class's slot."""
    if event_class not in EVENT_CLASSES:
        raise ValueError(f"unknown event class {event_class!r}")
    raw = read_event_files(spark, f"{input_root.rstrip('/')}/{event_class}", file_uri=file_uri)
    return conform_and_write(raw, output, slot=event_class, mode=mode, roots=roots)


def counts_table(spark: SparkSession, result: BatchResult) -> DataFrame:
    """The observed counts of a batch run as rows of (event_class, records, left_out);
    classes with neither written nor left-out rows are omitted."""
    rows = [(c, int(result.written.get(c, 0)), int(result.left_out.get(c, 0))) for c in EVENT_CLASSES
            if result.written.get(c, 0) or result.left_out.get(c, 0)]
    return spark.createDataFrame(rows, "event_class string, records bigint, left_out bigint")


def class_folder_rows(raw: DataFrame, event_class: str, roots: Sequence[str] = uri.ROOT_FOLDERS) -> DataFrame:
    """Rows of files below the folder /<event_class>/ after the root, subfolders included."""
    return raw.where(uri.class_folder(F.col("source_uri"), roots) == event_class)
