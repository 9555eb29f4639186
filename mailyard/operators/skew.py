"""Joins of many rows to one row per key, where a few keys may hold most of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Keys with more than one row in so many are hot. There are always fewer hot keys than this number.
HOT_SHARE = 1000


def join_hot_keys(rows: DataFrame, per_key: DataFrame, key: str, count: str, total: int) -> DataFrame:
    """Inner join of `rows` to `per_key` on `key`, in which no task gets all rows of a hot key.

    `per_key` has one row per key and in `count` the number of `rows` that hold it; `total`
    is the sum of these numbers or more. Fewer than HOT_SHARE keys can hold more than total /
    HOT_SHARE rows each. Those travel to the rows, which stay where they are; the rows of all
    other keys are shuffled. Rows with a NULL key meet nothing.
    """
    is_hot = F.col(count) > total // HOT_SHARE + 1
    hot, others = F.broadcast(per_key.where(is_hot)), per_key.where(~is_hot)
    calm = rows.join(hot.select(key), key, "left_anti")
    return rows.join(hot, key).unionByName(calm.join(others, key))
