"""Reach and trends on built events (all made up) and against exact counts."""

from __future__ import annotations

import datetime as dt

import pytest
from mailyard.plans import trends
from tests.rows import event, rows_frame

START = dt.datetime(2024, 1, 1)


def _at(kind, hours, mid, n=0):
    text = (START + dt.timedelta(hours=hours)).strftime("%Y-%m-%dT%H:%M:%S.000Z")
    return event(kind, f'{{"timestamp":"{text}","n":{n}}}', mid, line_no=n)


def test_planted_shift_is_found(spark):
    rows = [_at("Bounce" if i % (20 if i < 300 else 4) == 0 else "Delivery", i / 10, f"m{i}", i) for i in range(600)]
    found = trends.bounce_rate_shift(rows_frame(spark, rows + rows[:50])).collect()
    assert len(found) == 1 and abs((found[0].shift_time - START).total_seconds() / 3600 - 30) < 1
    assert found[0].rate_before < 0.06 and found[0].rate_after > 0.24 and found[0].strength > 1.36
    same = [_at(kind, 1, kind) for kind in ("Bounce", "Delivery")]
    assert trends.bounce_rate_shift(rows_frame(spark, same)).count() == 0
