"""Operators against brute-force versions on rows the tests build, with a hot key and NULLs."""

from __future__ import annotations

import math
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from mailyard.functions.hashing import row_digest
from mailyard.functions.times import instant
from mailyard.operators.chains import chain_lengths
from mailyard.operators.components import connected_components
from mailyard.operators.percentiles import nearest_rank, order_bucket
from mailyard.operators.sequence import sequence_within
from mailyard.operators.skew import join_hot_keys
from mailyard.plans.sampling import sampled_event_audit
from mailyard.plans.threads import thread_depth
from tests.rows import event, rows_frame


def _values():
    rng = random.Random(7)
    rows = [("hot", rng.randint(0, 5000)) for _ in range(3000)]
    rows += [(f"g{i % 7}", rng.randint(-300, 10 ** 9)) for i in range(700)]
    rows += [(None, rng.randint(0, 50)) for _ in range(40)]
    rows += [("one", 42)]
    return rows


def test_nearest_rank_matches_sorting(spark):
    rows = _values()
    df = spark.createDataFrame(rows, "g string, v bigint")
    got = {r.g: r for r in nearest_rank(df, ["g"], "v", {"p50": "1/2", "p95": "19/20", "p99": 0.99}).collect()}
    by = defaultdict(list)
    for g, v in rows:
        by[g].append(v)
    for g, vs in by.items():
        vs.sort()
        n = len(vs)
        for name, p in (("p50", 0.5), ("p95", 0.95), ("p99", 0.99)):
            assert got[g][name] == vs[math.ceil(round(p * n, 9)) - 1], (g, name)
        assert got[g]["n"] == n and got[g]["max"] == vs[-1]


def test_order_bucket_never_decreases(spark):
    vals = sorted({0, 1, -1, 63, 64, 127, 128, 129, 2 ** 40, -(2 ** 40), 2 ** 62, -(2 ** 62), 7, -7, 1000, -1000})
    df = spark.createDataFrame([(v,) for v in vals], "v bigint")
    b = [r.b for r in df.select(order_bucket(F.col("v")).alias("b"), "v").orderBy("v").collect()]
    assert b == sorted(b)


@pytest.mark.parametrize("one_pass", [False, True])
def test_sequence_within_matches_a_window(spark, one_pass):
    rng = random.Random(3)
    rows = [("hot", rng.randint(0, 10 ** 6), i) for i in range(2000)]
    rows += [(f"k{i % 13}", rng.randint(0, 10 ** 6), 10_000 + i) for i in range(300)]
    rows += [(None, rng.randint(0, 10 ** 6), 20_000 + i) for i in range(20)]
    df = spark.createDataFrame(rows, "k string, t long, id long")
    out = sequence_within(df.withColumn("one", F.lit(1)), ["k"], [F.col("t"), F.col("id")],
                          F.floor(F.col("t") / 10_000), carry=["id"], running=["one"], one_pass=one_pass).collect()
    by = defaultdict(list)
    for k, t, i in rows:
        by[k].append((t, i))
    want = {}
    for k, items in by.items():
        items.sort()
        for pos, (t, i) in enumerate(items, start=1):
            want[i] = (pos, items[pos - 2][1] if pos > 1 else None)
    assert {r.id: (r.seq, r.prev_id) for r in out} == want
    assert all(r.run_one == r.seq for r in out)


def test_connected_components_match_union_find(spark):
    edges = [(1, 2), (2, 3), (4, 5), (6, 6), (7, 8), (8, 9), (9, 7), (10, 11), (12, 11)]
    got = {r.node: r.component for r in connected_components(
        spark.createDataFrame(edges, "src long, dst long")).collect()}
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x
    for a, b in edges:
        if a != b:
            ra, rb = find(a), find(b)
            parent[max(ra, rb)] = min(ra, rb)
    want = {n: min(m for m in parent if find(m) == find(n)) for n in parent}
    assert got == want


def test_sample_is_stable_and_within_bounds(spark):
    rows = [event("Open", '{"timestamp":"2024-01-01T10:00:00.000Z"}', f"m{i}", line_no=i,
                  uri=f"s3a://b/landing/open/f{i % 50}.json") for i in range(20000)]
    raw = rows_frame(spark, rows)
    a = sampled_event_audit(raw)
    k = a.count()
    n = 20000
    assert abs(k - 0.01 * n) <= 4 * math.sqrt(0.01 * 0.99 * n) + 1
    assert sorted(map(tuple, a.select("source_uri", "line_no").collect())) == sorted(
        map(tuple, sampled_event_audit(raw).select("source_uri", "line_no").collect()))


def test_click_attribution_counts_like_pairs(spark):
    import datetime as dt
    from mailyard.streaming.analytics import click_open_attribution

    base = dt.datetime(2024, 1, 1, 10, 0)
    rng = random.Random(11)
    rows, clicks, opens = [], [], []
    for i in range(400):
        t = base + dt.timedelta(seconds=rng.randint(0, 4 * 3600))
        mid = "hot" if i % 4 else f"m{i % 7}"
        kind = "Open" if rng.random() < 0.6 else "Click"
        text = t.strftime("%Y-%m-%dT%H:%M:%S.000Z")
        rows.append(event(kind, f'{{"timestamp":"{text}","n":{i}}}', mid, line_no=i))
        (opens if kind == "Open" else clicks).append((mid, t))
    # An open exactly one hour before a click counts; one a millisecond earlier does not.
    rows.append(event("Click", '{"timestamp":"2024-01-01T20:00:00.000Z"}', "edge", line_no=900))
    rows.append(event("Open", '{"timestamp":"2024-01-01T19:00:00.000Z"}', "edge", line_no=901))
    rows.append(event("Open", '{"timestamp":"2024-01-01T18:59:59.999Z"}', "edge", line_no=902))
    clicks.append(("edge", dt.datetime(2024, 1, 1, 20, 0)))
    opens += [("edge", dt.datetime(2024, 1, 1, 19, 0)), ("edge", dt.datetime(2024, 1, 1, 18, 59, 59, 999000))]
    got = sorted((r.message_id, r.click_time, r.opens_in_hour, r.last_open)
                 for r in click_open_attribution(rows_frame(spark, rows)).collect())
    want = []
    for mid, ct in clicks:
        inside = [ot for m, ot in opens if m == mid and ct - dt.timedelta(hours=1) <= ot <= ct]
        want.append((mid, ct, len(inside), max(inside) if inside else None))
    assert got == sorted(want)


def test_a_chain_of_a_thousand_nodes_is_one_component(spark):
    edges = spark.range(999).selectExpr("id as src", "id + 1 as dst")
    found = connected_components(edges).collect()
    assert len(found) == 1000 and {r.component for r in found} == {0}


def test_hot_keys_join_like_others(spark):
    rows = spark.range(6000).select(F.when(F.col("id") % 3 == 0, F.lit(7)).when(F.col("id") % 100 != 1, F.col("id")).alias("k"), "id")
    per_key = rows.groupBy("k").agg(F.count(F.lit(1)).alias("n"), F.max("id").alias("last"))
    found = join_hot_keys(rows, per_key, "k", "n", rows.count())
    assert found.columns == ["k", "id", "n", "last"]
    assert sorted(map(tuple, found.collect())) == sorted(map(tuple, rows.join(per_key, "k").collect()))


def test_a_star_of_many_leaves_is_one_component(spark):
    edges = spark.range(1, 5000).select(F.lit(5000).alias("src"), F.col("id").alias("dst"))
    found = connected_components(edges.unionByName(spark.createDataFrame([(6001, 6002)], "src long, dst long")))
    assert found.groupBy("component").count().orderBy("component").collect() == [(1, 5000), (6001, 2)]


def test_row_digest_tells_moved_values_apart(spark):
    rows = [(None, "x", ["a"], ["b"]), ("x", None, ["a"], ["b"]), ("x", None, ["a", "b"], []), ("x", None, [], ["a", "b"])]
    df = spark.createDataFrame(rows, "one string, two string, `to` array<string>, `from` array<string>")
    assert df.select(row_digest(*[F.col(c) for c in df.columns]).alias("d")).distinct().count() == 4


def test_only_full_instants_parse(spark):
    texts = ["2024-03-10T10:00:00Z", "2024-03-10T12:00:00+02:00", "2024", "2024-03-10", "10:00:00", "T10:00", "2024-03-10T10:00:00", "", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string").select(F.unix_timestamp(instant(F.col("t"))).alias("s"))
    assert [r.s for r in df.collect()] == [1710064800, 1710064800] + [None] * 7


def test_chain_lengths_reach_the_start_of_long_and_wide_trees(spark):
    links = [(i, i - 1) for i in range(1, 500)] + [(1000 + i, 250) for i in range(300)]
    got = {r.node: r.length for r in chain_lengths(spark.createDataFrame(links, "src long, dst long")).collect()}
    assert got == {i: i for i in range(1, 500)} | {1000 + i: 251 for i in range(300)}
    assert chain_lengths(spark.createDataFrame([], "src long, dst long")).count() == 0


def test_thread_depth_follows_the_latest_earlier_message(spark):
    def at(minute):
        return f"2024-01-01T10:{minute:02d}:00.000Z"

    # Made-up messages: c answers b and a, d names a later message, e has no readable time.
    rows = [event("Send", "{}", "a", send_time=at(0)),
            event("Send", "{}", "b", send_time=at(1), headers=[("In-Reply-To", "<h-a>")]),
            event("Send", "{}", "c", send_time=at(2), headers=[("in-reply-to", "<h-b>"), ("References", "<h-a>")]),
            event("Send", "{}", "d", send_time=at(0), headers=[("References", "<h-c>")]),
            event("Send", "{}", "e", send_time="soon", headers=[("References", "<h-c>")]),
            event("Send", "{}", "x", send_time=at(5), headers=[("References", "<h-y>")]),
            event("Send", "{}", "y", send_time=at(5)), event("Send", "{}", "alone", send_time=at(5))]
    got = {r.thread_id: (r.thread_size, r.depth, r.span_s) for r in thread_depth(rows_frame(spark, rows * 2)).collect()}
    assert got == {"a": (5, 2, 120.0), "x": (2, 0, None)}
