"""Shards of equal bytes by a k-d tree over document metadata.

The tree starts with all documents and all shards. A node with several shards splits at a
weighted median: half of its shards, and the share of its bytes that they are due, go to
the left. It splits along the metadata dimension in which its documents spread widest.
Medians of all nodes of a level are found together by sums over cells of the dimension,
refined inside the one cell that holds the median. All dimensions are read from the text, so
equal texts lie at one place, and equal values are told apart by a hash of the text. Copies
stay together; only a group at a border that is too large to go to one side whole is split,
by a hash of the id. The driver sees one row per node and cell, never documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailyard.llm.frames import numbered
from mailyard.session import shared_dir

#: Bits of a document's place along a dimension: its value, then its text's hash, then its id's.
VALUE_BITS, TEXT_BITS, ID_BITS = 20, 20, 20
PLACE_BITS = VALUE_BITS + TEXT_BITS + ID_BITS
CELL_BITS = 10
#: Length, bytes per character (which tells scripts apart) and length of lines.
DIMENSIONS = ("by_size", "by_script", "by_line")
#: A median may miss its aim by this share of one shard.
SLACK = 0.0005
#: Equal texts at a border stay together up to this share of one shard.
GROUP_SLACK = 0.02


def shard_of(docs: DataFrame, shards: int = 40) -> DataFrame:
    """(doc_id, size, text_crc32, shard, slot) for every row of docs (doc_id, text).

    size is the text's UTF-8 bytes plus 16; a NULL text has none and the CRC of an empty
    one. Shards are numbered from 0 and hold nearly equal sizes; slots count from 0 inside
    a shard without gaps. One document larger than a shard's share makes its shard larger.
    Equal texts, repeated rows among them, share a shard unless together they hold more than
    GROUP_SLACK of one. Other columns are ignored, whatever their names.
    """
    shared_dir(docs.sparkSession)
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = docs.select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.log(F.octet_length(text) + 16.0).alias("by_size"),
        ((F.octet_length(text) + 1.0) / (F.length(text) + 1)).alias("by_script"),
        F.log((F.octet_length(text) + 1.0) / (F.regexp_count(text, F.lit("\n")) + 1)).alias("by_line"),
        F.shiftrightunsigned(F.xxhash64(text), 64 - TEXT_BITS).alias("text_hash"),
        F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(1)), 64 - ID_BITS).alias("id_hash"), F.lit(0).alias("shard")).checkpoint()
    wide = {0: shards}
    whole = None
    while any(n > 1 for n in wide.values()):
        spread = {r["shard"]: r for r in rows.groupBy("shard").agg(
            F.sum("size").alias("size"), *[f(d).alias(f"{f.__name__}_{d}") for d in DIMENSIONS for f in (F.min, F.max)]).collect()}
        if not spread:
            break
        whole = whole or {d: (spread[0][f"max_{d}"] - spread[0][f"min_{d}"]) or 1.0 for d in DIMENSIONS}
        nodes = {}
        for first, n in wide.items():
            if n > 1 and (r := spread.get(first)):
                along = max(DIMENSIONS, key=lambda d: (r[f"max_{d}"] - r[f"min_{d}"]) / whole[d])
                nodes[first] = {"along": along, "low": r[f"min_{along}"], "range": (r[f"max_{along}"] - r[f"min_{along}"]) or 1.0,
                                "aim": r["size"] * (n // 2) / n, "slack": SLACK * r["size"] / n, "group_slack": GROUP_SLACK * r["size"] / n}
        placed = rows.withColumn("place", _place(nodes))
        borders = _medians(placed, nodes)
        right = F.element_at(_literal({k: k + wide[k] // 2 for k in nodes}), F.col("shard"))
        rows = (placed.withColumn("shard", F.when(F.col("place") >= F.element_at(_literal(borders), F.col("shard")), right)
                                  .otherwise(F.col("shard"))).drop("place").checkpoint())
        wide = {k: v for first, n in wide.items() for k, v in (((first, n // 2), (first + n // 2, n - n // 2)) if n > 1 else ((first, n),))}
    return numbered(rows.select("doc_id", "size", "text_crc32", "shard"), ["shard"], "doc_id", "slot")


def _literal(values: dict[int, float | int]) -> Column:
    return F.create_map(*[F.lit(x) for pair in values.items() for x in pair])


def _place(nodes: dict[int, dict]) -> Column:
    """Where a document lies along its node's dimension, as a number of PLACE_BITS; NULL in nodes that stay whole."""
    value = F.lit(None).cast("double")
    for d in DIMENSIONS:
        if mine := {k: v for k, v in nodes.items() if v["along"] == d}:
            low, width = (F.element_at(_literal({k: v[x] for k, v in mine.items()}), F.col("shard")) for x in ("low", "range"))
            value = F.when(F.col("shard").isin(*mine), (F.col(d) - low) / width).otherwise(value)
    cell = F.least(F.floor(value * 2**VALUE_BITS), F.lit(2**VALUE_BITS - 1)).cast("long")
    return F.shiftleft(cell, TEXT_BITS + ID_BITS) + F.shiftleft("text_hash", ID_BITS) + F.col("id_hash")


def _medians(placed: DataFrame, nodes: dict[int, dict]) -> dict[int, int]:
    """For each node the place from which on documents go to the right."""
    borders, open_nodes = {}, {k: (0, v["aim"]) for k, v in nodes.items()}
    left = PLACE_BITS
    while open_nodes:
        left -= CELL_BITS
        cells = F.element_at(_literal({k: c for k, (c, _) in open_nodes.items()}), F.col("shard"))
        inside = placed.where(F.col("shard").isin(*open_nodes)).where(F.shiftright("place", left + CELL_BITS) == cells)
        sums: dict[int, list] = {k: [] for k in open_nodes}
        for r in inside.groupBy("shard", F.shiftright("place", left).alias("cell")).agg(F.sum("size").alias("size")).collect():
            sums[r["shard"]].append((r["cell"], r["size"]))
        after = {}
        for node, (_, aim) in open_nodes.items():
            for cell, size in sorted(sums[node]):
                if aim < size:
                    break
                aim -= size
            # From here on a cell holds one text only.
            slack = nodes[node]["slack" if left > ID_BITS else "group_slack"]
            if left and size > slack and aim > 0:
                after[node] = (cell, aim)
            else:
                borders[node] = (cell + (2 * aim > size)) << left
        open_nodes = after
    return borders
