"""What became of each recipient, and which requests should not have been made."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailyard.functions import addresses
from mailyard.functions import payload as P

# Outcomes an event can name an address with, the decisive one first.
OUTCOME_OF_CLASS = {"complaint": "complained", "bounce": "bounced", "delivery": "delivered"}


def _asked(requests: DataFrame, *columns: str) -> DataFrame:
    """One row per request and distinct address that it mails."""
    return (requests.select("request_id", *columns, F.explode(addresses.normalized_set(F.col("recipient"))).alias("recipient"))
            .where(F.col("recipient") != ""))


def _named(conformed: DataFrame, *columns: str) -> DataFrame:
    """One row per event and address that its payload names, for deliveries, bounces and complaints."""
    m = P.payload_map(F.col("event_data"))

    def elements(key: str) -> Column:
        return F.transform(P.recipient_elements(m[key]), lambda r: r["emailAddress"])

    listed = (F.when(F.col("event_class") == "delivery", P.string_array(m["recipients"]))
              .when(F.col("event_class") == "bounce", elements("bouncedRecipients"))
              .when(F.col("event_class") == "complaint", elements("complainedRecipients")))
    permanent = (F.lower(m["bounceType"]) == "permanent").alias("permanent")
    return (conformed.where(F.col("event_class").isin(*OUTCOME_OF_CLASS))
            .select("event_class", "completion_time", *columns, permanent,
                    F.explode(addresses.normalized_set(listed)).alias("recipient"))
            .where(F.col("recipient") != ""))


def recipient_outcomes(requests: DataFrame, conformed: DataFrame) -> DataFrame:
    """Per request and address: complained, bounced, delivered, rejected or unreported, and since when.

    Events are reduced to one row per message and address before they meet the requests.
    """
    def first(event_class: str) -> Column:
        is_class = F.col("event_class") == event_class
        return F.struct(F.max(is_class).alias("seen"), F.min(F.when(is_class, F.col("completion_time"))).alias("at"))

    named = (_named(conformed.where(F.col("message_id").isNotNull()), "message_id").groupBy("message_id", "recipient")
             .agg(*[first(c).alias(c) for c in OUTCOME_OF_CLASS]))
    rejected = (conformed.where((F.col("event_class") == "reject") & F.col("message_id").isNotNull())
                .groupBy("message_id").agg(first("reject").alias("reject")))
    joined = (_asked(requests, "message_id").join(named, ["message_id", "recipient"], "left")
              .join(rejected, "message_id", "left"))
    outcome = F.coalesce(*[F.when(F.col(c)["seen"], F.struct(F.lit(name).alias("name"), F.col(c)["at"].alias("at")))
                           for c, name in (OUTCOME_OF_CLASS | {"reject": "rejected"}).items()],
                         F.struct(F.lit("unreported").alias("name"), F.lit(None).cast("timestamp").alias("at")))
    return (joined.withColumn("o", outcome)
            .select("request_id", "recipient", "message_id", F.col("o.name").alias("outcome"),
                    F.col("o.at").alias("outcome_time")))


def requests_after_suppression(requests: DataFrame, conformed: DataFrame) -> DataFrame:
    """Requests to addresses that had hard-bounced or complained before the request was made.

    The first bounce and the first complaint of an address decide for every request, so each
    address brings one row to the join however often it was warned about.
    """
    warned = _named(conformed.where(F.col("completion_time").isNotNull()))
    is_complaint = F.col("event_class") == "complaint"
    hard = (F.col("event_class") == "bounce") & F.col("permanent")
    first = (warned.where(is_complaint | hard).groupBy("recipient")
             .agg(F.min(F.when(hard, F.col("completion_time"))).alias("bounced"),
                  F.min(F.when(is_complaint, F.col("completion_time"))).alias("complained")))
    after_bounce, after_complaint = (F.col(c) < F.col("request_time") for c in ("bounced", "complained"))
    reason = (F.when(after_bounce & after_complaint, "both").when(after_bounce, "bounce")
              .when(after_complaint, "complaint"))
    return (_asked(requests, "message_id", "request_time").join(first, "recipient")
            .withColumn("reason", reason).where(F.col("reason").isNotNull())
            .select("request_id", "recipient", "message_id", "request_time", "reason",
                    F.least("bounced", "complained").alias("suppressed_since")))


def pseudonymous_events(conformed: DataFrame, secret: str) -> DataFrame:
    """Conformed events with a stable token in place of every recipient address.

    A token is the SHA-256 digest of the secret and the normalized address. Columns that may
    hold addresses in other forms (sender, subject, payload) are left out.
    """
    def token(address: Column) -> Column:
        return F.sha2(F.concat(F.lit(secret), addresses.normalize(address)), 256)

    affected = F.transform(P.recipient_elements(F.col("event_recipients")), lambda r: token(r["emailAddress"]))
    return conformed.select("event_class", "timestamp", "account", "message_id", F.transform("to", token).alias("to"),
                            "event_type", "event_subclass", affected.alias("affected"), "completion_time")
