"""Readers of raw JSON event files, in batch or as a stream of landing files.

Files are read as lines, and each line is parsed under the fixed raw event schema:
nothing is inferred, and payload objects keep their text as written. Lines that are
not a single JSON object land in the corrupt-record column instead of failing the job.
Every row carries its line, the URI of its file and the file's modification time as its
arrival time.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mailyard.functions import uri
from mailyard.schema import CORRUPT_COLUMN
from mailyard.sources.lines import raw_events


def read_event_files(spark: SparkSession, path: str | list[str], *, streaming: bool = False,
                     recursive: bool = True, nested_only: bool = False, tagged: bool = False,
                     file_uri: Callable[[Column], Column] | None = None,
                     max_files_per_trigger: int | None = None,
                     roots: Sequence[str] = uri.ROOT_FOLDERS) -> DataFrame:
    """Raw events of every JSON lines file below `path`, with line, source_uri and arrived_at.

    recursive: also read files in subfolders of the class folders (for example replay/),
        which a flat folder read skips.
    nested_only: keep only files that sit in a subfolder below their class folder.
    tagged: the files are collected from many small ones, which would each cost a listing and
        a read of their own: every line starts with the path of the file it came from and a tab.
    file_uri: maps the file path as read to the URI recorded as source_uri (for example a
        mounted copy of an object store back to its bucket URI).
    roots: names of the folders that hold class folders, by which nested_only tells depth.
    """
    reader = spark.readStream if streaming else spark.read
    # A carriage return inside a line is white space between JSON tokens, not the end of a line.
    reader = reader.schema("value string").option("lineSep", "\n")
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    if streaming and max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    df = reader.text(path)
    line, source = F.col("value"), F.col("_metadata.file_path")
    if tagged:
        line, source = F.substr(line, F.instr(line, "\t") + F.lit(1)), F.substring_index(line, "\t", 1)
    if file_uri is not None:
        source = file_uri(source)
    df = df.select(line.alias("line"), source.alias("source_uri"),
                   F.col("_metadata.file_modification_time").alias("arrived_at"))
    if nested_only:
        df = df.where(uri.is_nested(F.col("source_uri"), roots))
    return raw_events(df)


def bad_record_reason(payload: Column) -> Column:
    """Why a raw record cannot be conformed, NULL when it can."""
    return (F.when(F.col(CORRUPT_COLUMN).rlike(r"^\s*$"), F.lit("empty"))
            .when(F.col(CORRUPT_COLUMN).isNotNull(), F.lit("malformed"))
            .when(F.col("eventType").isNull(), F.lit("no_event_type"))
            .when(payload.isNull(), F.lit("no_payload")))
