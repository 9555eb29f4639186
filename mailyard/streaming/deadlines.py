"""Send requests whose mail wasn't delivered in time, found while both streams come in."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailyard.operators.conform import conform
from mailyard.streaming.analytics import WATERMARK


def overdue_requests(requests: DataFrame, raw: DataFrame, deadline: str = "15 minutes", lateness: str = WATERMARK) -> DataFrame:
    """Requests without a delivery of their message from the request until `deadline` after it.

    requests: request_id, message_id, request_time, region; raw: landed events. Both may be streams.
    An event counts if it lands within `lateness` after it happened. A request waits in the
    state of an outer join until no such delivery can come any more, and comes out at most
    once; requests and deliveries past that time are dropped from the state.
    """
    asked = requests.select("request_id", "message_id", "request_time", "region").withWatermark("request_time", lateness)
    delivered = (conform(raw).where((F.col("event_class") == "delivery") & F.col("message_id").isNotNull() & F.col("completion_time").isNotNull())
                 .select(F.col("message_id").alias("delivered_id"), F.col("completion_time").alias("delivered_at"))
                 .withWatermark("delivered_at", lateness))
    in_time = F.expr(f"message_id = delivered_id AND delivered_at >= request_time AND delivered_at <= request_time + INTERVAL {deadline}")
    return asked.join(delivered, in_time, "left_outer").where(F.col("delivered_at").isNull()).select(*asked.columns)
