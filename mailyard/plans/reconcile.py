"""Compare a stored conformed event table with what its raw files should have given."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailyard.functions.hashing import row_digest
from mailyard.schema import CONFORMED_COLUMNS

# Columns that tell which event a stored row reports, and those that differ between runs.
EVENT_COLUMNS = ("bucket", "filename", "event_class", "message_id", "event_data")
VOLATILE_COLUMNS = ("etl_time",)


def differing_events(expected: DataFrame, stored: DataFrame, event: Sequence[str] = EVENT_COLUMNS) -> DataFrame:
    """Events whose expected and stored rows differ, repeats counted: 'lost', 'added' or 'changed'.

    Both sides are counted together by two digests, of the event and of the whole row, so
    neither side is joined to the other and payload texts are read again only for the
    events that differ.
    """
    compared = [c for c in CONFORMED_COLUMNS if c not in VOLATILE_COLUMNS]

    def side(rows: DataFrame, name: str) -> DataFrame:
        keyed = rows.select(*event, row_digest(*event).alias("event"), row_digest(*compared).alias("row"))
        return keyed.select("*", *[F.lit(int(name == n)).alias(n) for n in ("expected_rows", "stored_rows")])

    rows = side(expected, "expected_rows").unionByName(side(stored, "stored_rows"))
    alike = rows.groupBy("event", "row").agg(F.sum("expected_rows").alias("expected_rows"), F.sum("stored_rows").alias("stored_rows"))
    differing = (alike.groupBy("event").agg(
        F.sum("expected_rows").alias("expected_rows"), F.sum("stored_rows").alias("stored_rows"),
        F.bool_or(F.col("expected_rows") != F.col("stored_rows")).alias("differs")).where("differs").drop("differs"))
    finding = (F.when(F.col("stored_rows") < F.col("expected_rows"), "lost").when(F.col("stored_rows") > F.col("expected_rows"), "added")
               .otherwise("changed"))
    named = rows.select("event", *event).join(differing.select("event"), "event", "left_semi").dropDuplicates(["event"])
    return named.join(differing, "event").select(*event, finding.alias("finding"), "expected_rows", "stored_rows")
