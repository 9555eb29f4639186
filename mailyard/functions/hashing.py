"""Deterministic hash draws used in place of random numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def md5_prefix_int(text: Column) -> Column:
    """The first eight hex digits of md5(text) as a non-negative integer."""
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")


def row_digest(*cols: Column) -> Column:
    """A 128-bit digest of a row's values; equal rows (NULL equal to NULL) give equal digests.

    The values are written out as one JSON text that keeps NULL fields and the borders of
    arrays, so a value in another column or array is another row. Two 64-bit hashes of
    that text, from different seeds, stand in for the row as a grouping key.
    """
    text = F.to_json(F.struct(*cols), {"ignoreNullFields": "false"})
    return F.struct(F.xxhash64(F.lit(0x5EED0001), text).alias("h1"),
                    F.xxhash64(F.lit(0x5EED0002), text).alias("h2"))
