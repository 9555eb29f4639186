"""Jobs over a directory of stored tables: each takes (spark, tables_dir) and returns
the result DataFrame. They read the tables, call the operators and plans, and
leave execution to the caller's action.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailyard import etl, session
from mailyard.functions import times
from mailyard.operators import conform as C
from mailyard.operators import dedup
from mailyard.operators import journey as J
from mailyard.operators import requests as R
from mailyard.plans import (engagement, envelope, funnel, models, quality, reach, recipients, reputation, sampling, threads,
                            trends, volume)
from mailyard.sinks import files
from mailyard.sinks import tables as sink_tables
from mailyard.sources import lines, recovery, tables


def conformed_events(spark: SparkSession, tables_dir: str, **kwargs) -> DataFrame:
    """Conformed events of the landed-events table."""
    return C.conform(tables.mail_events(spark, tables_dir), **kwargs)


def conform_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed event flattened to the 18-column conformed table with file lineage."""
    return conformed_events(spark, tables_dir)


def event_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Conformed events with seven class indicators and their effective time."""
    return J.event_flags(conformed_events(spark, tables_dir))


def message_journey(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per message with a count per class and the latest event time."""
    return J.message_journey(conformed_events(spark, tables_dir))


def derive_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stand-in requests, one per message."""
    return R.derive_requests(conformed_events(spark, tables_dir), "message")


def derive_requests_per_event(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stand-in requests, one per conformed event."""
    return R.derive_requests(conformed_events(spark, tables_dir), "event")


def region_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Funnel per region of the stored send requests."""
    journeys = J.message_journey(conformed_events(spark, tables_dir))
    return funnel.region_funnel(tables.send_requests(spark, tables_dir), journeys)


def region_funnel_derived(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Funnel per region of the message-grain stand-in requests."""
    return funnel.derived_region_funnel(conformed_events(spark, tables_dir))


def region_funnel_per_event(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Funnel per region of the event-grain stand-in requests (one request per event)."""
    return funnel.per_event_region_funnel(conformed_events(spark, tables_dir))


def opened_not_clicked(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Send requests whose message was opened and never clicked."""
    journeys = J.message_journey(conformed_events(spark, tables_dir))
    return funnel.opened_not_clicked(tables.send_requests(spark, tables_dir), journeys)


def unmatched_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Send requests with no reported event."""
    return funnel.unmatched_requests(tables.send_requests(spark, tables_dir),
                                     conformed_events(spark, tables_dir))


def orphan_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages with events but no send request."""
    return funnel.orphan_events(tables.send_requests(spark, tables_dir),
                                conformed_events(spark, tables_dir))


def funnel_rates_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-region message counts and delivery, open and click rates."""
    journeys = J.message_journey(conformed_events(spark, tables_dir))
    return funnel.funnel_rates_by_region(tables.send_requests(spark, tables_dir), journeys)


# Envelope, payload and lineage views.

def payload_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payload time, type, subclass and recipients of every conformed event."""
    return envelope.payload_fields(tables.mail_events(spark, tables_dir))


def file_lineage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bucket, object key and row count of every input file."""
    return envelope.file_lineage(tables.mail_events(spark, tables_dir))


def envelope_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The message envelope of every landed row as flat columns."""
    return envelope.envelope_fields(tables.mail_events(spark, tables_dir))


def event_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Message tags, one row per message, tag name and value."""
    return envelope.event_tags(tables.mail_events(spark, tables_dir))


def event_time_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Effective time of every conformed event and where it came from."""
    return envelope.event_time_parse(tables.mail_events(spark, tables_dir))


def affected_recipients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per recipient named by a bounce or complaint."""
    return envelope.affected_recipients(conformed_events(spark, tables_dir))


# Data quality.

def dedup_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per distinct event: its earliest-landed copy and the number of copies."""
    return dedup.dedup_report(tables.mail_events(spark, tables_dir))


def duplicate_event_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeated rows and re-delivered events per event class."""
    return dedup.duplicate_report(tables.mail_events(spark, tables_dir))


def validation_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows breaking each rule of the raw event schema."""
    return quality.validation_report(tables.mail_events(spark, tables_dir))


def unknown_event_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Event types the conform step does not know, per class folder."""
    return quality.unknown_event_types(tables.mail_events(spark, tables_dir))


def payload_slot_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events whose payload is not in the slot their type names."""
    return quality.payload_slot_mismatch(tables.mail_events(spark, tables_dir))


def late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events that landed more than an hour after they happened."""
    return quality.late_arrivals(tables.mail_events(spark, tables_dir))


def unparseable_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Conformed events whose payload time text cannot be read."""
    return quality.unparseable_times(tables.mail_events(spark, tables_dir))


def duplicate_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages requested more than once."""
    return quality.duplicate_requests(tables.send_requests(spark, tables_dir))


def null_message_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events without a message id, per class folder and event type."""
    return quality.null_message_ids(tables.mail_events(spark, tables_dir))


# Reputation.

def classify_bounces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bounce events per account, bounce type and subtype."""
    return reputation.classify(conformed_events(spark, tables_dir), "bounce")


def classify_complaints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Complaint events per account, complaint subtype and feedback type."""
    return reputation.classify(conformed_events(spark, tables_dir), "complaint")


def account_daily_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily bounce and complaint rates per sending account."""
    return reputation.account_daily_rates(tables.mail_events(spark, tables_dir))


def suppression_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Addresses that must not be mailed again."""
    return reputation.suppression_list(conformed_events(spark, tables_dir))


def delivery_latency_by_account(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact median and 95th percentile send-to-delivery time per account."""
    return reputation.delivery_latency_by_account(tables.mail_events(spark, tables_dir))


def approx_delivery_latency_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate 50/95/99th percentile send-to-delivery time per account."""
    return reputation.approx_delivery_latency_quantiles(tables.mail_events(spark, tables_dir))


def request_to_delivery_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Request-to-first-delivery time per region."""
    return reputation.request_to_delivery_latency(tables.send_requests(spark, tables_dir),
                                                  conformed_events(spark, tables_dir))


def anomalous_bounce_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hours in which an account's bounces spike far above its normal level."""
    return reputation.anomalous_bounce_hours(tables.mail_events(spark, tables_dir))


# Engagement.

def recipient_domain_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivery, bounce and open outcomes per recipient domain."""
    return engagement.recipient_domain_stats(J.message_journey(conformed_events(spark, tables_dir)))


def campaign_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Funnel per campaign tag."""
    return engagement.campaign_funnel(tables.mail_events(spark, tables_dir))


def top_clicked_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five most clicked links of each campaign."""
    return engagement.top_clicked_links(tables.mail_events(spark, tables_dir))


def message_status_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each message's current status."""
    return engagement.message_status_latest(conformed_events(spark, tables_dir))


def time_to_first_open(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Time from first delivery to first open per message."""
    return engagement.time_to_first_open(conformed_events(spark, tables_dir))


def recipient_engagement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Engagement per recipient address."""
    return engagement.recipient_engagement(J.message_journey(conformed_events(spark, tables_dir)))


def funnel_by_send_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Opens and clicks by the UTC hour a message was sent."""
    return engagement.funnel_by_send_hour(conformed_events(spark, tables_dir))


def weekly_cohort_engagement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recipients still opening, per first-delivery week cohort and week offset."""
    return engagement.weekly_cohort_engagement(conformed_events(spark, tables_dir))


def message_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each message's events in time order with the previous event and the gap to it."""
    return engagement.message_timeline(conformed_events(spark, tables_dir, carry=("source_uri", "line_no")))


def soft_bounce_streaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recipients with repeated soft bounces in a row."""
    return engagement.soft_bounce_streaks(tables.mail_events(spark, tables_dir))


# Volume.

def send_volume_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Event counts by account and class with subtotals."""
    return volume.send_volume_rollup(conformed_events(spark, tables_dir))


def class_mix_pivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One column per event class for each sending account."""
    return volume.class_mix_pivot(conformed_events(spark, tables_dir))


def top_recipients_by_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty addresses with the most deliveries."""
    return volume.top_recipients_by_events(tables.mail_events(spark, tables_dir))


def approx_distinct_recipients_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct recipients per account and day."""
    return volume.approx_distinct_recipients_daily(conformed_events(spark, tables_dir))


# Sinks and batch ETL over the landed-events table. Outputs go to a fresh folder
# below the session's shared folder unless a location is given.

def sink_json_roundtrip(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Conformed events written as partitioned JSON and read back with the conformed schema."""
    output = output or session.fresh_dir(spark, "conformed-json")
    files.write_conformed(conformed_events(spark, tables_dir), output)
    return files.read_conformed(spark, output)


def etl_all_classes(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """All classes conformed in one scan and written to one folder per class and hour."""
    output = output or session.fresh_dir(spark, "conformed-all-classes")
    etl.conform_and_write(tables.mail_events(spark, tables_dir), output)
    return files.read_conformed(spark, output)


def processed_counts(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Rows written per class and rows left out per class folder, observed during the write."""
    output = output or session.fresh_dir(spark, "conformed-counted")
    result = etl.conform_and_write(tables.mail_events(spark, tables_dir), output)
    return etl.counts_table(spark, result)


def process_one_class(spark: SparkSession, tables_dir: str, event_class: str = "bounce") -> DataFrame:
    """The events of one class folder, each payload taken from that class's slot."""
    raw = etl.class_folder_rows(tables.mail_events(spark, tables_dir), event_class)
    return C.conform(raw, slot=event_class)


def daily_partition_rewrite(spark: SparkSession, tables_dir: str, day: str = "2024-03-10",
                            output: str | None = None) -> DataFrame:
    """One UTC day of conformed events written as the partition event_day=day, twice; the
    second run replaces the first and leaves other days untouched."""
    output = output or session.fresh_dir(spark, "conformed-daily")
    conformed = conformed_events(spark, tables_dir)
    day_rows = conformed.where(times.utc_date(C.effective_time()) == F.to_date(F.lit(day)))
    for _ in range(2):
        sink_tables.replace_partition(day_rows, output, "event_day", day)
    return spark.read.parquet(output).where(F.col("event_day") == F.to_date(F.lit(day)))


def save_requests_if_absent(spark: SparkSession, tables_dir: str, table: str = "ses_requests",
                            path: str | None = None) -> DataFrame:
    """The message-grain stand-in requests stored once; a second run, and a run that finds the
    table there already, leave it as it is."""
    path = path or session.fresh_dir(spark, table)
    requests = R.derive_requests(conformed_events(spark, tables_dir), "message")
    for _ in range(2):
        sink_tables.save_if_absent(requests, table, path)
    return spark.table(table)


def quarantine_bad_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw lines that cannot be conformed, with the reason."""
    return lines.quarantine_lines(tables.mail_event_lines(spark, tables_dir))


def recover_quarantined_events(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Quarantined lines that held a whole event, as they were added to the conformed table."""
    output = output or session.fresh_dir(spark, "recovered-events")
    recovery.load_lines(tables.mail_event_lines(spark, tables_dir), output)
    return recovery.recover(spark, output, 1)


def unexpected_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top-level fields the raw event schema does not know, per file."""
    return lines.unexpected_fields(tables.mail_event_lines(spark, tables_dir))


# Threads, samples and models.

def message_thread_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages grouped into conversation threads by reply headers."""
    return threads.message_thread_components(tables.mail_events(spark, tables_dir))


def thread_depth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Longest reply chain and duration of every conversation thread, support desk included."""
    return threads.thread_depth(tables.mail_events(spark, tables_dir).unionByName(
        tables.desk_mail_events(spark, tables_dir)))


def sampled_event_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A 1% stratified random sample of conformed events per class."""
    return sampling.sampled_event_audit(tables.mail_events(spark, tables_dir))


def open_propensity_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Open probability of held-out delivered messages, from a model trained on the rest."""
    return models.open_propensity_model(tables.mail_events(spark, tables_dir))


def complaint_risk_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Complaint probability of held-out delivered messages, from a model trained on the rest."""
    return models.complaint_risk_model(tables.mail_events(spark, tables_dir))


def repeat_bouncers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Addresses that hard-bounced for two or more distinct messages."""
    return reputation.repeat_bouncers(tables.mail_events(spark, tables_dir))


def subject_line_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivered, opened and clicked messages and open rate per account and subject line."""
    return engagement.subject_line_performance(conformed_events(spark, tables_dir))


# Recipients.

def recipient_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What became of every address of every send request."""
    return recipients.recipient_outcomes(tables.send_requests(spark, tables_dir), conformed_events(spark, tables_dir))


def requests_after_suppression(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Send requests to addresses that had already hard-bounced or complained."""
    return recipients.requests_after_suppression(tables.send_requests(spark, tables_dir),
                                                 conformed_events(spark, tables_dir))


def pseudonymous_events(spark: SparkSession, tables_dir: str, secret: str = "example-secret") -> DataFrame:
    """Conformed events with stable tokens in place of recipient addresses."""
    return recipients.pseudonymous_events(conformed_events(spark, tables_dir), secret)


def journey_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages whose history lacks an event that must have happened."""
    return quality.journey_gaps(J.message_journey(conformed_events(spark, tables_dir)))


# Trends and reach.

def time_to_open_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of mail opened by each hour since delivery, per account, allowing for mail that may still be opened."""
    return trends.time_to_open_curve(conformed_events(spark, tables_dir))


def bounce_rate_shift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The moment at which each account's bounce rate shifted most, with the rates before and after."""
    return trends.bounce_rate_shift(tables.mail_events(spark, tables_dir))


def campaign_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Open rates of mail that another campaign came within three days of, at the same address."""
    return reach.campaign_overlap(tables.mail_events(spark, tables_dir))


def recipients_by_period(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Estimated distinct people mailed per account, month and week, from stored daily sketches."""
    output = output or session.fresh_dir(spark, "recipient-sketches")
    reach.daily_recipient_sketches(conformed_events(spark, tables_dir)).write.parquet(output)
    return reach.recipients_by_period(spark.read.parquet(output))
