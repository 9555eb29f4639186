"""Relational tables over JDBC.

Databases without array columns store `from` and `to` as compact JSON array text.
All connection settings (url, table, user, password, driver) come from the caller.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mailyard.streaming.upserts import query_id

BATCH_COLUMN = "etl_batch_id"
PART_COLUMN = "etl_part"


def arrays_as_json(df: DataFrame) -> DataFrame:
    """Replace every array column by its JSON text."""
    return df.select(*[F.to_json(F.col(f.name)).alias(f.name) if isinstance(f.dataType, T.ArrayType)
                       else F.col(f.name) for f in df.schema.fields])


def write_jdbc(df: DataFrame, url: str, table: str, properties: Mapping[str, str],
               mode: str = "append") -> None:
    """Append (by default) the rows to a database table."""
    arrays_as_json(df).write.jdbc(url, table, mode=mode, properties=dict(properties))


def read_jdbc(spark: SparkSession, url: str, table: str, properties: Mapping[str, str]) -> DataFrame:
    return spark.read.jdbc(url, table, properties=dict(properties))


def in_parts(batch: DataFrame, batch_key: str, parts: int) -> DataFrame:
    """The rows of a micro-batch with its key and the number of the part that each belongs to.

    Parts depend on the rows alone, so a replayed batch falls into the same ones.
    """
    rows = arrays_as_json(batch)
    return rows.select("*", F.lit(batch_key).alias(BATCH_COLUMN),
                       F.pmod(F.xxhash64(*rows.columns), F.lit(parts)).cast("int").alias(PART_COLUMN))


def missing_parts(rows: DataFrame, stored: DataFrame | None, parts: int) -> DataFrame:
    """The parts that `stored`, the table's rows of this batch, doesn't hold, each as one partition of its own."""
    if stored is not None:
        held = stored.select(PART_COLUMN).distinct().collect()  # one row per part
        rows = rows.where(~F.col(PART_COLUMN).isin([n for (n,) in held]))
    return rows.repartitionById(parts, PART_COLUMN)


def stream_to_jdbc(stream: DataFrame, url: str, table: str, properties: Mapping[str, str],
                   checkpoint: str, trigger: Mapping[str, object] | None = None, parts: int = 16):
    """Write each micro-batch to the table once, in `parts` parallel transactions, surviving restarts.

    Every row carries the streaming query's id, which its checkpoint keeps, with its
    micro-batch id, and the number of its part. A part is written by one task in one
    transaction, so it is wholly there or not at all. A batch replayed after a restart
    writes only the parts that the table lacks; a query with a new checkpoint has a new id,
    so none of its batches is skipped.
    """
    props = dict(properties)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch_key = f"{query_id(batch)}/{batch_id}"
        try:
            stored = read_jdbc(batch.sparkSession, url, table, props).where(F.col(BATCH_COLUMN) == batch_key)
        except Exception as exc:  # the table does not exist before the first batch
            if "not exist" not in str(exc).lower() and "not found" not in str(exc).lower():
                raise
            stored = None
        write_jdbc(missing_parts(in_parts(batch, batch_key, parts), stored, parts), url, table, props)

    writer = stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer.start()
