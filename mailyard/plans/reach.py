"""Who was reached: overlapping campaigns, and distinct people in any period."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailyard.functions import addresses, times
from mailyard.functions import payload as P
from mailyard.operators.conform import conform
from mailyard.plans.engagement import campaign_tag

# Registers of a sketch as a power of two: a standard error of 0.8% in at most 16 KB.
SKETCH_REGISTERS = 14


def campaign_overlap(raw: DataFrame, hours: int = 72) -> DataFrame:
    """Per campaign and other campaign: how many of its reaches the other came within `hours` of, and their open rate.

    A reach is a message delivered to an address. Reaches without any other campaign near
    them make up one more row with `other` NULL. Time is cut into spans of `hours`; of each
    address, campaign and span only the first and last reach matter to the reaches of the same
    and the next spans, so reaches never meet in pairs, however much mail an address gets.
    """
    c = conform(raw.withColumn("campaign", campaign_tag(F.col("mail.tags"))), carry=("campaign",)).where(F.col("message_id").isNotNull())
    messages = (c.groupBy("message_id").agg(F.min("campaign").alias("campaign"), F.max(F.col("event_class") == "open").alias("opened"))
                .where(F.col("campaign").isNotNull()))
    named = F.transform(P.string_array(P.payload_map(F.col("event_data"))["recipients"]), addresses.normalize)
    reaches = (c.where((F.col("event_class") == "delivery") & F.col("completion_time").isNotNull())
               .select("message_id", F.unix_micros("completion_time").alias("t"), F.explode(named).alias("address"))
               .where(F.col("address") != "").groupBy("message_id", "address").agg(F.min("t").alias("t")).join(messages, "message_id"))
    width = hours * 3_600_000_000
    reaches = reaches.withColumn("span", F.floor(F.col("t") / F.lit(width)))
    ends = reaches.groupBy("address", "campaign", "span").agg(F.min("t").alias("first"), F.max("t").alias("last"))
    # What a reach of a span has to know of another campaign: its last reach in the span before, any in the same, its first in the next.
    near = (ends.select("address", F.col("campaign").alias("other"), "first", "last", F.explode(F.array(F.lit(-1), F.lit(0), F.lit(1))).alias("step"), "span")
            .groupBy("address", "other", (F.col("span") + F.col("step")).alias("span"))
            .agg(F.max(F.when(F.col("step") == 1, F.col("last"))).alias("before"), F.max(F.col("step") == 0).alias("same"),
                 F.min(F.when(F.col("step") == -1, F.col("first"))).alias("after")))
    meets = (F.col("same") | F.coalesce(F.col("t") - F.col("before") <= width, F.lit(False))
             | F.coalesce(F.col("after") - F.col("t") <= width, F.lit(False)))
    r, o = reaches.alias("r"), near.alias("o")
    met = r.join(o, (F.col("r.address") == F.col("o.address")) & (F.col("r.span") == F.col("o.span"))
                 & (F.col("campaign") != F.col("other")) & meets, "left")
    return met.groupBy("campaign", "other").agg(F.count(F.lit(1)).alias("reaches"), F.avg(F.col("opened").cast("int")).alias("open_rate"))


def daily_recipient_sketches(conformed: DataFrame) -> DataFrame:
    """(account, day, recipients): a sketch of the addresses mailed by each account on each UTC day.

    A sketch has a fixed greatest size and holds no address. Sketches of any days can be
    merged, and someone mailed on several of them counts once.
    """
    sent = times.instant(F.col("timestamp"))
    return (conformed.where((F.col("event_class") == "send") & sent.isNotNull())
            .select("account", times.utc_date(sent).alias("day"), F.explode_outer(F.transform("to", addresses.normalize)).alias("address"))
            .groupBy("account", "day").agg(F.hll_sketch_agg(F.nullif(F.col("address"), F.lit("")), SKETCH_REGISTERS).alias("recipients")))


def recipients_by_period(sketches: DataFrame, periods: Sequence[str] = ("month", "week")) -> DataFrame:
    """Estimated distinct recipients per account and calendar period, from daily sketches alone."""
    starts = F.explode(F.array(*[F.struct(F.lit(p).alias("period"), F.trunc("day", p).alias("period_start")) for p in periods]))
    return (sketches.select("account", "recipients", starts.alias("p")).groupBy("account", "p.period", "p.period_start")
            .agg(F.count(F.lit(1)).alias("days"), F.hll_sketch_estimate(F.hll_union_agg("recipients")).cast("double").alias("recipients_est")))
