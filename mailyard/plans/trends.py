"""How engagement and bounces develop over time, per sending account."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mailyard.operators.dedup import distinct_conformed
from mailyard.operators.sequence import sequence_within

_HOUR_MICROS = 3_600_000_000


def time_to_open_curve(conformed: DataFrame) -> DataFrame:
    """Per account and hour since delivery: the share of mail opened by then.

    Mail that is still unopened counts as at risk up to its age at the latest event (a
    Kaplan-Meier estimate), so young mail doesn't lower the share. Messages are counted by
    account, age and outcome first; everything after that works on those few counts.
    """
    rows = conformed.where(F.col("message_id").isNotNull() & F.col("completion_time").isNotNull())

    def first(event_class: str) -> F.Column:
        return F.min(F.when(F.col("event_class") == event_class, F.col("completion_time")))

    messages = rows.groupBy("message_id").agg(F.min("account").alias("account"), first("delivery").alias("delivered"), first("open").alias("opened"))
    end = F.coalesce("opened", rows.agg(F.max("completion_time")).scalar())
    age = F.greatest(F.lit(0), F.floor((F.unix_micros(end) - F.unix_micros("delivered")) / F.lit(_HOUR_MICROS))).cast("bigint")
    ages = (messages.where(F.col("delivered").isNotNull()).groupBy("account", age.alias("hour"))
            .agg(F.count(F.lit(1)).alias("messages"), F.count("opened").alias("opened")))
    from_here = Window.partitionBy("account").orderBy(F.desc("hour"))
    so_far = Window.partitionBy("account").orderBy("hour")
    return (ages.withColumn("at_risk", F.sum("messages").over(from_here)).where(F.col("opened") > 0)
            .select("account", "hour", "at_risk", "opened",
                    (1 - F.product(1 - F.col("opened") / F.col("at_risk")).over(so_far)).alias("opened_share")))


def bounce_rate_shift(raw: DataFrame) -> DataFrame:
    """Per account: the moment that best parts its deliveries and bounces into two different rates.

    That is where the running number of bounces is farthest from what the account's overall rate
    leads to (a cumulative-sum test). Running sums go on from hour to hour, so no task holds
    all events of a large account.
    """
    wanted = F.col("event_class").isin("delivery", "bounce") & F.col("account").isNotNull() & F.col("completion_time").isNotNull()
    times = (distinct_conformed(raw, ["account", "event_class", "completion_time"], where=wanted)
             .groupBy("account", F.col("completion_time").alias("t"))
             .agg(F.count(F.lit(1)).alias("events"), F.count_if(F.col("event_class") == "bounce").alias("bounces")))
    totals = (times.groupBy("account").agg(F.sum("events").alias("n"), F.sum("bounces").alias("b"))
              .where((F.col("b") > 0) & (F.col("b") < F.col("n"))))
    hour = F.floor(F.unix_micros("t") / F.lit(_HOUR_MICROS))
    running = sequence_within(times, ["account"], [F.col("t")], hour, running=["events", "bounces"]).join(totals, "account")
    gap = F.abs(F.col("n") * F.col("run_bounces") - F.col("b") * F.col("run_events"))
    widest = F.min(F.struct((-gap).alias("gap"), "t", "run_events", "run_bounces", "n", "b"))
    after = F.col("w.n") - F.col("w.run_events")
    return (running.groupBy("account").agg(widest.alias("w")).where(F.col("w.gap") < 0)
            .select("account", F.col("w.t").alias("shift_time"),
                    F.col("w.run_events").alias("events_before"), (F.col("w.run_bounces") / F.col("w.run_events")).alias("rate_before"),
                    after.alias("events_after"), ((F.col("w.b") - F.col("w.run_bounces")) / after).alias("rate_after"),
                    (-F.col("w.gap") / F.sqrt(F.col("w.n").cast("double") * F.col("w.b") * (F.col("w.n") - F.col("w.b")))).alias("strength")))
