"""Few large files in place of the many small ones that small loads leave in a table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# A common block size of distributed storage.
TARGET_BYTES = 128 * 1024 * 1024


def folder_files(table: DataFrame, column: str) -> DataFrame:
    """Per partition folder of a table read from files: its rows, non-empty files and their bytes."""
    return (table.groupBy(column, F.col("_metadata.file_path").alias("file"))
            .agg(F.count(F.lit(1)).alias("rows"), F.max("_metadata.file_size").alias("bytes"))
            .groupBy(column).agg(F.sum("rows").alias("rows"), F.count(F.lit(1)).alias("files"),
                                 F.sum("bytes").alias("bytes")))


def compact_files(spark: SparkSession, path: str, output: str, column: str, target_bytes: int = TARGET_BYTES) -> str:
    """Write the Parquet table at `path`, partitioned by `column`, below the new folder `output` in
    as few files per partition folder as the target size allows; return where the compact table is.

    The old files stay, so readers are not disturbed; point them at the returned folder and then
    retire the old one. Rows that compress better together can need still fewer files, so passes
    go on until no folder has a file too many. A table that is compact already is not written
    again: its own path comes back.
    """
    passes = 0
    while _compacted(spark, path, f"{output}/pass-{passes + 1}", column, target_bytes):
        passes += 1
        path = f"{output}/pass-{passes}"
    return path


def _compacted(spark: SparkSession, path: str, output: str, column: str, target_bytes: int) -> bool:
    """One pass; False, and nothing written, when no folder has a file too many.

    Rows are dealt to files by their place in the old ones, so retried tasks deal alike.
    """
    table = spark.read.parquet(path)
    folders = folder_files(table, column).select(
        F.col(column).alias("folder"), "files",
        F.least("files", F.ceil(F.col("bytes") / F.lit(target_bytes))).alias("wanted"))
    before = Window.orderBy("folder").rowsBetween(Window.unboundedPreceding, -1)
    # One row per folder: far less than the list of files that the session holds to read the table.
    found = folders.withColumn("first", F.coalesce(F.sum("wanted").over(before), F.lit(0))).collect()
    if all(f.files == f.wanted for f in found):
        return False
    places = spark.createDataFrame([(f.folder, f.wanted, f.first) for f in found],
                                   f"folder {table.schema[column].dataType.simpleString()}, wanted bigint, first bigint")
    row = F.xxhash64("_metadata.file_path", "_metadata.row_index")
    dealt = (table.select("*", row.alias("__row")).join(F.broadcast(places), F.col(column).eqNullSafe(F.col("folder")))
             .repartitionById(sum(f.wanted for f in found),
                              (F.col("first") + F.pmod("__row", "wanted")).cast("int")))
    dealt.select(*table.columns).write.partitionBy(column).parquet(output)
    return True


def compaction_report(spark: SparkSession, path: str, compacted: str, column: str) -> DataFrame:
    """Rows of each partition folder of the compact table, and its files before and after."""
    old = folder_files(spark.read.parquet(path), column).select(F.col(column).alias("folder"),
                                                                F.col("files").alias("files_before"))
    new = folder_files(spark.read.parquet(compacted), column)
    return (new.join(old, F.col(column).eqNullSafe(F.col("folder")))
            .select(column, "rows", "files_before", F.col("files").alias("files_after")))
