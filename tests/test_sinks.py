"""Writers: JSON round trip, partition replacement, create-if-absent, observed counts."""

from __future__ import annotations

import glob
import os
import tempfile
from collections import Counter

from pyspark.sql import functions as F

from mailyard import etl, jobs
from mailyard.operators.conform import conform
from mailyard.sinks import compaction, files, jdbc
from mailyard.sinks import tables as sink_tables
from mailyard.sources.json_files import read_event_files
from tests.compare import normalized
from tests.rows import event, golden_events, rows_frame


def _fresh():
    return tempfile.mkdtemp(prefix="run-sinks-", dir="/tmp")


def test_json_round_trip_is_exact(spark):
    out = os.path.join(_fresh(), "conformed")
    written = files.with_hour_partitions(conform(golden_events(spark))).cache()
    counts = files.write_conformed(written, out)
    back = files.read_conformed(spark, out)
    assert counts["records"] == 11 and counts["open"] == 3
    assert back.columns == written.columns
    assert normalized(back.collect(), back.columns, ()) == normalized(written.collect(), written.columns, ())
    hours = back.select("month", "day", "hour").distinct().collect()
    assert all(len(v) == 2 for r in hours for v in r)


def test_replace_partition_is_idempotent(spark):
    base = _fresh()
    day = golden_events(spark).limit(3)
    other = golden_events(spark).limit(5)
    sink_tables.replace_partition(other, base, "event_day", "2024-01-02")
    for df in (golden_events(spark), day, day):
        sink_tables.replace_partition(df, base, "event_day", "2024-01-01")
    back = spark.read.parquet(base)
    got = Counter(str(r.event_day) for r in back.select("event_day").collect())
    assert got == {"2024-01-01": 3, "2024-01-02": 5}


def test_save_if_absent_leaves_the_table(spark):
    path = os.path.join(_fresh(), "t")
    sink_tables.save_if_absent(spark.range(3), "absent_probe_t", path)
    sink_tables.save_if_absent(spark.range(10), "absent_probe_t", path)
    assert spark.table("absent_probe_t").count() == 3


def test_counts_observed_during_the_write(spark):
    rows = [event("Open", '{"timestamp":"2024-01-01T10:00:00.000Z"}', "a", uri="s3a://b/landing/open/1.json"),
            event("Open", None, "b", uri="s3a://b/landing/open/2.json"),
            event("Click", '{}', "c", slot="open", uri="s3a://b/landing/click/3.json"),
            event("Bounce", '{}', "d", uri="s3a://b/landing/bounce/4.json")]
    res = etl.conform_and_write(rows_frame(spark, rows), os.path.join(_fresh(), "out"))
    assert res.written["records"] == 2 and res.written["open"] == 1 and res.written["bounce"] == 1
    assert res.left_out["open"] == 1 and res.left_out["click"] == 1
    table = {r.event_class: (r.records, r.left_out) for r in etl.counts_table(spark, res).collect()}
    assert table == {"open": (1, 1), "bounce": (1, 0), "click": (0, 1)}


def test_processed_counts_cover_every_row(spark, sf001):
    raw = spark.read.parquet(f"{sf001}/mail_events.parquet")
    counts = jobs.processed_counts(spark, sf001).collect()
    in_folders = raw.where(F.regexp_extract("source_uri", "/landing/([^/]+)/", 1).isin(
        "send", "delivery", "open", "click", "bounce", "complaint", "reject")).count()
    assert sum(r.records + r.left_out for r in counts) == in_folders


def test_write_events_picks_the_sink(spark):
    from mailyard.sinks.choose import write_events
    out = os.path.join(_fresh(), "files")
    counts = write_events(conform(golden_events(spark)), out)
    assert counts["records"] == 11
    try:
        write_events(conform(golden_events(spark)), out, sink="jdbc")
    except ValueError as exc:
        assert "jdbc_url" in str(exc)
    else:
        raise AssertionError("a JDBC write without settings must be refused")


def test_stored_requests_stay_when_the_table_exists(spark, sf0001):
    spark.sql("DROP TABLE IF EXISTS ses_requests_kept")
    spark.range(3).write.saveAsTable("ses_requests_kept")
    assert jobs.save_requests_if_absent(spark, sf0001, "ses_requests_kept").count() == 3


def test_compaction_keeps_every_row_in_as_few_files_as_the_target_allows(spark):
    root = _fresh()
    for load in range(6):
        # Class a holds most rows; some rows have no class, and every load repeats a row.
        rows = spark.range(4000).select(F.lit(load).alias("load"), F.sha2(F.col("id").cast("string"), 256).alias("text"),
                                        F.when(F.col("id") > 50, "a").when(F.col("id") > 5, "b").alias("class"))
        rows.unionByName(rows.limit(1)).coalesce(2).write.mode("append").partitionBy("class").parquet(f"{root}/old")
    old = spark.read.parquet(f"{root}/old")
    sizes = {r["class"]: r.bytes for r in compaction.folder_files(old, "class").collect()}
    target = sizes["a"] // 3 + 1
    compact = compaction.compact_files(spark, f"{root}/old", f"{root}/new", "class", target)
    new = spark.read.parquet(compact)
    assert old.exceptAll(new).isEmpty() and new.exceptAll(old).isEmpty()
    for r in compaction.folder_files(new, "class").collect():
        assert r.files == -(-r.bytes // target)
    report = {r["class"]: (r.rows, r.files_before) for r in
              compaction.compaction_report(spark, f"{root}/old", compact, "class").collect()}
    stored = {name: len(glob.glob(f"{root}/old/class={folder}/*.parquet"))
              for name, folder in (("a", "a"), ("b", "b"), (None, "__HIVE_DEFAULT_PARTITION__"))}
    assert report == {"a": (6 * 3949, stored["a"]), "b": (6 * 45, stored["b"]), None: (6 * 7, stored[None])}
    again = compaction.compact_files(spark, compact, f"{root}/again", "class", target)
    assert again == compact and not os.path.exists(f"{root}/again")


def test_class_folders_below_a_root_of_any_name(spark):
    root = _fresh()
    # Made-up records: one opened message in the class folder, one in a subfolder, one without payload.
    for folder, text in (("open", '{"eventType":"Open","mail":{"messageId":"m"},"open":{}}'),
                         ("open/again", '{"eventType":"Open","mail":{"messageId":"n"},"open":{}}'),
                         ("click", '{"eventType":"Click","mail":{"messageId":"m"}}')):
        spark.createDataFrame([(text,)], "line string").write.text(f"{root}/mail.in/{folder}")
    result = etl.run_batch(spark, f"{root}/mail.in", f"{root}/out", roots=["mail.in"])
    assert result.written["open"] == 2 and result.left_out["click"] == 1
    nested = read_event_files(spark, f"{root}/mail.in", nested_only=True, roots=["mail.in"])
    assert [r.mail.messageId for r in nested.collect()] == ["n"]


def test_a_replayed_batch_fills_up_the_parts_that_a_database_lacks(spark):
    batch = conform(golden_events(spark)).drop("etl_time")
    rows = jdbc.in_parts(batch, "query/7", 4)
    stored = rows.where(F.col(jdbc.PART_COLUMN).isin(1, 2))  # as if two tasks had committed before the crash
    missing = jdbc.missing_parts(jdbc.in_parts(batch.repartition(3), "query/7", 4), stored, 4)
    assert 0 < missing.count() < batch.count()
    whole = stored.unionByName(missing)
    assert sorted(map(str, whole.collect())) == sorted(map(str, rows.collect()))
    tasks = jdbc.missing_parts(rows, None, 4).groupBy(F.spark_partition_id()).agg(F.count_distinct(jdbc.PART_COLUMN).alias("n"))
    assert {r.n for r in tasks.collect()} == {1}
