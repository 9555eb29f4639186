"""Stratified random samples of conformed events for manual audit."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailyard.operators.conform import conform


def uniform_draw(seed: int, *cols: str) -> Column:
    """A draw in [0, 1) from a hash of the seed and the row's key: independent per row and
    the same on every rerun, whatever the partitioning."""
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in cols])
    return (h.bitwiseAND(F.lit(0x7FFFFFFFFFFFFFFF)) / F.lit(float(2 ** 63)))


def sampled_event_audit(raw: DataFrame, fraction: float = 0.01, seed: int = 20240301,
                        fractions: dict[str, float] | None = None) -> DataFrame:
    """Each conformed event (one per file and line) drawn with probability `fraction`, or
    the per-class probability in `fractions`, independently."""
    c = conform(raw, carry=("source_uri", "line_no"))
    p = F.lit(fraction)
    for cls, f in (fractions or {}).items():
        p = F.when(F.col("event_class") == cls, F.lit(f)).otherwise(p)
    drawn = c.where(uniform_draw(seed, "event_class", "source_uri", "line_no") < p)
    # Exact repeats of a file line draw alike; keep one of them, after sampling.
    return (drawn.select("source_uri", "line_no", "event_class", "message_id", "event_data", "completion_time")
            .dropDuplicates(["source_uri", "line_no"]))
