"""Streaming ingest over JSON files the test writes: equal to batch, and a restart
reads only the new files."""

from __future__ import annotations

import datetime as dt
import json
import os
import random
import tempfile
from collections import Counter

from pyspark.sql import functions as F

from mailyard import etl
from mailyard.sinks import files
from mailyard.sources.json_files import read_event_files
from mailyard.streaming import analytics, ingest, runner, upserts
from tests.rows import MAIL_EVENTS, event, rows_frame

# Made-up raw event lines for the test, one bad line among them.
def _line(kind, mid, payload):
    return json.dumps({"eventType": kind, "mail": {"messageId": mid, "timestamp": "2024-01-01T10:00:00.000Z",
                                                    "tags": {"campaign": ["c1"]},
                                                    "commonHeaders": {"to": [f"{mid}@example.com"]}},
                       kind.lower(): payload})


def _write(root, name, lines):
    path = os.path.join(root, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("\n".join(lines) + "\n")


def _rows(df):
    return Counter(tuple(r) for r in df.select("event_class", "message_id", "event_time").collect())


def test_stream_equals_batch_and_resumes(spark):
    root = tempfile.mkdtemp(prefix="run-stream-", dir="/tmp")
    landing = os.path.join(root, "landing")
    _write(landing, "open/a.json", [_line("Open", "m1", {"timestamp": "2024-01-01T10:05:00.000Z"}),
                                    '{"eventType":"Open","mail":{"mess', ""])
    _write(landing, "open/replay/b.json", [_line("Open", "m2", {"timestamp": "2024-01-01T10:06:00.000Z"})])
    _write(landing, "click/c.json", [_line("Click", "m1", {"timestamp": "2024-01-01T10:07:00.000Z"})])
    out, ckpt, quarantine = (os.path.join(root, d) for d in ("out", "ckpt", "quarantine"))
    ingest.await_all(ingest.start_ingest(spark, landing, out, ckpt, quarantine=quarantine))
    first = files.read_conformed(spark, out)
    assert _rows(first) == {("open", "m1", "2024-01-01T10:05:00.000Z"): 1,
                            ("open", "m2", "2024-01-01T10:06:00.000Z"): 1,
                            ("click", "m1", "2024-01-01T10:07:00.000Z"): 1}
    assert spark.read.json(quarantine).where(F.col("reason") == "malformed").count() == 1

    _write(landing, "send/d.json", [_line("Send", "m3", {})])
    ingest.await_all(ingest.start_ingest(spark, landing, out, ckpt, quarantine=quarantine))
    second = files.read_conformed(spark, out)
    assert sum(_rows(second).values()) == 4

    batch_out = os.path.join(root, "batch")
    etl.run_batch(spark, landing, batch_out)
    assert _rows(files.read_conformed(spark, batch_out)) == _rows(second)


# Made-up lines: records that can be conformed, and lines of every kind that can't.
GOOD = ['{"eventType":"Open","mail":{"messageId":"m1"}, "open" : {"timestamp": "2024-01-01T10:05:00.000Z",  "n": 1.50, "x": "}\\u00e9"}}',
        '{"note":{"click":{}},\r"eventType":"CLICK","click":{"a":[ 1, {"b":"\\""} ]},"mail":{"messageId":"m2"}}\r']
BAD = {f"[{GOOD[0]}]": "malformed", f"{GOOD[0]} and more": "malformed", GOOD[0] + GOOD[0]: "malformed", '"text"': "malformed", "7": "malformed",
       '{"eventType":"Open","open":{},"mail":7}': "malformed", '{"eventType":"Open","mail":{"mess': "malformed", "  ": "empty",
       '{"open":{"a": 1}}': "no_event_type", '{"eventType":"Open", "click": {"a": 1}}': "no_payload", '{"eventType":"Other","open":{}}': "no_payload"}


def test_tagged_lines_are_read_as_the_lines_of_their_own_files(spark):
    root = tempfile.mkdtemp(prefix="run-tagged-", dir="/tmp")
    texts = [*GOOD, *BAD, '{"eventType":"Open",\t"open":{"tab":"before"}}', ""]
    where = [f"s3a://b/landing/open/{'replay/' if n % 2 else ''}{n} +%.json" for n in range(len(texts))]
    os.makedirs(f"{root}/landing")
    with open(f"{root}/landing/all.txt", "w", encoding="utf-8", newline="") as out:
        out.writelines(f"{path}\t{text}\n" for path, text in zip(where, texts, strict=True))
    want = set(zip(where, texts, strict=True))
    for nested in (False, True):
        got = read_event_files(spark, f"{root}/landing", tagged=True, nested_only=nested)
        assert {(r.source_uri, r.line) for r in got.collect()} == {w for w in want if not nested or "/replay/" in w[0]}
    etl.run_batch(spark, f"{root}/landing", f"{root}/batch", tagged=True)
    ingest.await_all(ingest.start_ingest(spark, f"{root}/landing", f"{root}/stream", f"{root}/ck", tagged=True))
    for way in ("batch", "stream"):
        assert {r.filename for r in files.read_conformed(spark, f"{root}/{way}").collect()} == {
            where[n].removeprefix("s3a://b/") for n in (0, 1, len(texts) - 2)}


def test_quarantined_rows_of_a_table_keep_their_payload(spark):
    row = event("Open", '{"link":"x"}', "m1", slot="click")
    kept = json.loads(etl.quarantined(rows_frame(spark, [row])).first().record)
    assert kept["click"] == '{"link":"x"}' and kept["mail"]["messageId"] == "m1"


def _landing_parts(spark, parts, run):
    """Land each part of made-up events as Parquet and run the stream over what has landed."""
    root = tempfile.mkdtemp(prefix="run-parts-", dir="/tmp")
    for rows in parts:
        rows_frame(spark, rows).coalesce(1).write.mode("append").parquet(f"{root}/landing")
        run(runner.stream_table(spark, f"{root}/landing", MAIL_EVENTS), root)
    return root


def _appended(spark, parts, fn):
    root = _landing_parts(spark, parts, lambda stream, r: runner.run_append(fn(stream), f"{r}/out", f"{r}/ck"))
    return spark.read.parquet(f"{root}/out")


def _at(kind, when, mid="m", n=0, arrived=None):
    text = when.strftime("%Y-%m-%dT%H:%M:%S.000Z")
    return event(kind, f'{{"timestamp":"{text}","n":{n}}}', mid, line_no=n, arrived=arrived or when)


BASE = dt.datetime(2024, 1, 1, 10, 0)
# Made-up events long after all others: they close every window and stay open themselves.
CLOSING = [_at(kind, dt.datetime(2100, 1, 1), "closing", n) for n, kind in enumerate(("Delivery", "Open", "Click"))]


def test_streamed_click_attribution_equals_batch_counting(spark):
    rng = random.Random(5)
    rows = []
    for i in range(300):
        t = BASE + dt.timedelta(days=i // 15, seconds=rng.randint(0, 6 * 3600))
        rows.append(_at("Open" if rng.random() < 0.6 else "Click", t, "hot" if i % 3 else f"m{i % 5}", i))
    got = _appended(spark, [rows[:150], rows[150:], CLOSING], analytics.click_open_attribution)
    want = analytics.click_open_attribution(rows_frame(spark, rows))
    assert got.count() > 0
    assert Counter(tuple(r) for r in got.collect()) == Counter(tuple(r) for r in want.collect())


def test_clicks_and_opens_share_one_state_that_drops_copies(spark):
    hour, second = dt.timedelta(hours=1), dt.timedelta(seconds=1)
    opens = [_at("Open", t, n=i) for i, t in enumerate((BASE - second, BASE, BASE, BASE + hour, BASE + hour + second))]
    clicks = [_at("Click", BASE + hour, n=9), _at("Click", BASE - second * 2, n=10)]
    copies = [row | {"line_no": 100} for row in (opens[1], clicks[0])]
    queries = []
    root = _landing_parts(spark, [[*opens, *clicks], copies, CLOSING], lambda stream, r: queries.append(
        runner.run_append(analytics.click_open_attribution(stream), f"{r}/out", f"{r}/ck")))
    assert {len(q.lastProgress["stateOperators"]) for q in queries} == {1}
    got = [(r.click_time, r.opens_in_hour, r.last_open) for r in spark.read.parquet(f"{root}/out").collect()]
    assert sorted(got) == [(BASE - second * 2, 0, None), (BASE + hour, 3, BASE + hour)]


def test_windows_come_out_of_the_stream_itself(spark):
    rows = [_at("Open", BASE + dt.timedelta(minutes=20 * i), n=i) for i in range(6)]
    got = _appended(spark, [rows[:3], rows[3:], CLOSING], analytics.hourly_class_counts)
    assert {(r.window_start, r.events) for r in got.collect()} == {(BASE, 3), (BASE + dt.timedelta(hours=1), 3)}


def test_first_copy_of_an_event_is_kept(spark):
    copies = [event("Open", "{}", "m", line_no=i, arrived=BASE + dt.timedelta(days=i)) for i in range(3)]
    got = _appended(spark, [[copies[1], copies[0]], copies[2:], CLOSING], analytics.first_seen_events)
    assert [(r.message_id, r.first_arrival) for r in got.collect()] == [("m", BASE)]


def test_only_events_behind_the_watermark_are_reported_as_dropped(spark):
    first = [_at("Open", BASE + dt.timedelta(hours=10), n=1)]
    second = [_at("Open", BASE, n=2), _at("Open", BASE + dt.timedelta(hours=9, minutes=30), n=3)]
    in_time = _appended(spark, [first, second, CLOSING], analytics.events_in_time)
    dropped = analytics.events_dropped(rows_frame(spark, first + second), in_time)
    assert [r.line_no for r in dropped.collect()] == [2]


def test_upserts_under_a_new_checkpoint_lose_nothing(spark):
    table = tempfile.mkdtemp(prefix="run-upserts-", dir="/tmp") + "/table"
    for n in range(2):
        rows = [_at("Open", BASE + dt.timedelta(hours=n)), _at("Click", BASE, f"m{n}")]
        _landing_parts(spark, [rows], lambda stream, root: upserts.start_upserts(
            stream, analytics.journey_partials, analytics.journeys_combined, "message_id", table, f"{root}/ck").awaitTermination())
    got = upserts.current_rows(spark, table, analytics.journeys_combined)
    assert {(r.message_id, r.opened, r.clicked, r.completion_time) for r in got.collect()} == {
        ("m", 2, 0, BASE + dt.timedelta(hours=1)), ("m0", 0, 1, BASE), ("m1", 0, 1, BASE)}


def test_a_keyed_table_stays_in_few_runs_after_many_batches(spark):
    def merged(rows):
        return rows.groupBy("key").agg(F.sum("n").alias("n"), F.max("at").alias("at"))

    root = tempfile.mkdtemp(prefix="run-merges-", dir="/tmp")
    table, want, rng = f"{root}/table", {}, random.Random(3)
    for batch in range(30):
        rows = {f"k{rng.randint(0, 20)}": (1, rng.randint(0, 99)) for _ in range(5)} if batch != 4 else {}
        for again in range(1 + (batch in (8, 17))):  # two batches are replayed after a restart
            frame = spark.createDataFrame([(k, *v) for k, v in rows.items()], "key string, n long, at int").coalesce(1)
            upserts.merge_batch(frame, batch, f"{table}/writer=a", merged, "key", fan_out=3)
        for k, (n, at) in rows.items():
            want[k] = (want.get(k, (0, 0))[0] + n, max(want.get(k, (0, 0))[1], at))
    assert {r.key: (r.n, r.at) for r in upserts.current_rows(spark, table, merged).collect()} == want
    assert [p.rsplit("/", 1)[1] for p in upserts.live_runs(spark, table)] == ["0-26", "27-29"]
    assert len(upserts.superseded_runs(spark, table)) == 42
    some = upserts.current_rows(spark, table, merged, "key", ["k1", "k7", "unknown"])
    assert {r.key: (r.n, r.at) for r in some.collect()} == {k: v for k, v in want.items() if k in ("k1", "k7")}
    os.remove(f"{table}/writer=a/0-26/_SUCCESS")  # as if its writer had died before the end
    assert {r.key: (r.n, r.at) for r in upserts.current_rows(spark, table, merged).collect()} == want
