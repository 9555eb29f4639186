"""Conversation threads: messages linked by reply headers, as connected components."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailyard.functions import times
from mailyard.operators.chains import chain_lengths
from mailyard.operators.components import connected_components
from mailyard.session import shared_dir

# Header names that point at an earlier message's header id.
REPLY_HEADERS = ("in-reply-to", "references")


def reply_links(raw: DataFrame) -> DataFrame:
    """Distinct (src, dst): a reply header of message src names message dst by its header id."""
    msgs = raw.where(F.col("mail.messageId").isNotNull()).select(
        F.col("mail.messageId").alias("message_id"), F.col("mail.commonHeaders.messageId").alias("header_id"),
        F.col("mail.headers").alias("headers"))
    nodes = msgs.select("message_id", "header_id").where(F.col("header_id").isNotNull()).distinct()
    refs = (msgs.select("message_id", F.explode("headers").alias("h"))
            .where(F.lower(F.col("h.name")).isin(*REPLY_HEADERS))
            .select("message_id", F.col("h.value").alias("ref")).distinct())
    return (refs.join(nodes.withColumnRenamed("message_id", "target"), refs["ref"] == nodes["header_id"])
            .select(F.col("message_id").alias("src"), F.col("target").alias("dst")).distinct())


def message_thread_components(raw: DataFrame) -> DataFrame:
    """Messages in threads of two or more, with the thread's smallest message_id and size."""
    comp = connected_components(reply_links(raw))
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("thread_size"))
    return (comp.join(sizes, "component")
            .select(F.col("node").alias("message_id"), F.col("component").alias("thread_id"), "thread_size"))


def thread_depth(raw: DataFrame) -> DataFrame:
    """Per thread of two or more messages: its longest chain of replies and its duration.

    A message replies to the latest-sent of the messages its headers name that were sent
    before it (ties: the smallest message_id). Messages without a readable send time
    belong to their thread but neither reply nor are replied to. A thread without replies
    has depth 0 and no last_reply or span_s.
    """
    shared_dir(raw.sparkSession)
    links = reply_links(raw).checkpoint()
    sent = (raw.where(F.col("mail.messageId").isNotNull())
            .select(F.col("mail.messageId").alias("node"), times.instant(F.col("mail.timestamp")).alias("sent"))
            .groupBy("node").agg(F.min("sent").alias("sent")))
    earlier = sent.select(F.col("node").alias("dst"), F.col("sent").alias("dst_sent"))
    replies = (links.join(sent.withColumnRenamed("node", "src"), "src").join(earlier, "dst")
               .where(F.col("dst_sent") < F.col("sent"))
               .groupBy("src").agg(F.min_by("dst", F.struct(-F.unix_micros("dst_sent"), "dst")).alias("dst")))
    depths = chain_lengths(replies)
    threads = (connected_components(links).join(sent, "node").join(depths, "node", "left")
               .groupBy(F.col("component").alias("thread_id"))
               .agg(F.count(F.lit(1)).alias("thread_size"),
                    F.coalesce(F.max("length"), F.lit(0)).cast("bigint").alias("depth"),
                    F.min("sent").alias("first_sent"),
                    F.max(F.when(F.col("length").isNotNull(), F.col("sent"))).alias("last_reply")))
    return threads.withColumn("span_s", times.seconds_between(F.col("last_reply"), F.col("first_sent")))
