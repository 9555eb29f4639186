"""Readers of the stored tables: events as read from landed files, raw lines, requests.

Tables are Parquet folders or files named after the table under one directory.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

MAIL_EVENTS = "mail_events"
MAIL_EVENT_LINES = "mail_event_lines"
SEND_REQUESTS = "send_requests"
DESK_MAIL_EVENTS = "desk_mail_events"


def table_path(tables_dir: str, name: str) -> str:
    """Path of table `name` under `tables_dir`."""
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read a stored Parquet table; columns and nested fields a query does not use are
    pruned from the scan by the optimizer."""
    return spark.read.parquet(table_path(tables_dir, name))


def mail_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw events as read from landed JSON files, with source_uri, line_no and arrived_at."""
    return read_table(spark, tables_dir, MAIL_EVENTS)


def mail_event_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw physical lines of event files, before any parsing."""
    return read_table(spark, tables_dir, MAIL_EVENT_LINES)


def send_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The application's send requests."""
    return read_table(spark, tables_dir, SEND_REQUESTS)


def desk_mail_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw events of a support desk's conversations, in the columns of mail_events."""
    return read_table(spark, tables_dir, DESK_MAIL_EVENTS)
