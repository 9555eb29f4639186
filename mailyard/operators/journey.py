"""Event flags and the message journey: one row per message with a count per class.

The journey is one hash-partitioned aggregation on message_id. Partial
aggregation runs before the shuffle, so a message holding a large share of all
events (a newsletter sent to a list address) costs one pre-aggregated row per
input partition, not a hot task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailyard.operators.conform import effective_time
from mailyard.schema import COUNT_OF_CLASS, JOURNEY_COUNTS

# Flag columns of event_flags, in their order.
FLAG_ORDER = ("rejected", "sent", "delivered", "bounced", "opened", "complained", "clicked")
CLASS_OF_COUNT = {v: k for k, v in COUNT_OF_CLASS.items()}


def event_flags(conformed: DataFrame) -> DataFrame:
    """One row per conformed event with its effective time and seven 0/1 class flags."""
    flags = [F.when(F.col("event_class") == CLASS_OF_COUNT[n], 1).otherwise(0).alias(n)
             for n in FLAG_ORDER]
    return conformed.select(
        "message_id", F.col("to").alias("recipient"),
        effective_time().alias("completion_time"), *flags)


def message_journey(conformed: DataFrame) -> DataFrame:
    """One row per message_id (NULL is one group): greatest recipient list, latest
    effective time, and the number of events of each class."""
    counts = [F.count_if(F.col("event_class") == CLASS_OF_COUNT[n]).alias(n) for n in JOURNEY_COUNTS]
    return (conformed
            .select("message_id", "to", "event_class", effective_time().alias("t"))
            .groupBy("message_id")
            .agg(F.max("to").alias("recipient"), F.max("t").alias("completion_time"), *counts))
