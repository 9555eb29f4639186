"""Catalog tables and partition folders."""

from __future__ import annotations

from pyspark.sql import DataFrame


def save_if_absent(df: DataFrame, table: str, path: str | None = None) -> None:
    """Store `df` as `table` unless the table exists; a rerun changes nothing."""
    options = {"path": path} if path else {}
    df.write.mode("ignore").saveAsTable(table, **options)


def replace_partition(df: DataFrame, base_path: str, column: str, value: str,
                      fmt: str = "parquet") -> str:
    """Write `df` as the one partition column=value below base_path, replacing any earlier
    copy of that partition and leaving every other partition untouched. Reruns, and runs
    after a partial earlier write, leave the same content."""
    target = f"{base_path.rstrip('/')}/{column}={value}"
    df.drop(column).write.mode("overwrite").format(fmt).save(target)
    return target
