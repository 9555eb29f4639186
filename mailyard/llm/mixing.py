"""Mix sources to target weights by hash thresholds, without sorting documents.

Every document draws a number by a hash of its id. Words are summed by source and by the
leading bits of that number. A source takes all its documents a whole number of times and
once more those below a threshold. The threshold is found by running sums over the sums:
first the cell of leading bits in which the budget ends, then finer cells inside that one
only. Documents are filtered by comparing their number with it. Thresholds are nested: a
larger budget takes the same documents and more.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mailyard.operators.skew import join_hot_keys
from mailyard.session import shared_dir

#: Bits of a document's number that one pass of sums tells apart, and passes.
CELL_BITS, PASSES = 12, 3
DRAW_BITS = CELL_BITS * PASSES
#: Up to so many sources (a row of about 50 bytes each), their thresholds all travel to the documents, which are then read once.
BROADCAST_SOURCES = 100_000


def word_count(text: Column) -> Column:
    """Runs of characters other than space and the control characters 9 to 13; NULL has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def draw(doc_id: Column) -> Column:
    """A document's number, DRAW_BITS long, even over all documents and equal in every run."""
    return F.shiftrightunsigned(F.xxhash64(F.lit("mix"), doc_id), 64 - DRAW_BITS)


def source_key(source: Column) -> Column:
    """Text that joins NULL to NULL."""
    return F.coalesce(F.concat(F.lit("="), source), F.lit(""))


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (5, 2, 1), most: float = 3) -> DataFrame:
    """(key, source_size, sums, docs, target) for sizes of (key, source, size, docs); sums counts their rows.

    Sources in code point order, NULL last, get `weights` in turn and share the sum of all
    sizes in their proportion. No target is above `most` times its source's size; what
    stops there goes to the others by weight, until none is above.
    """
    each = sizes.groupBy("key").agg(F.first("source").alias("source"), F.sum("size").alias("source_size"),
                                    F.count(F.lit(1)).alias("sums"), F.sum("docs").alias("docs"))
    turn = F.row_number().over(Window.orderBy(F.col("source").isNull(), "source")) - 1
    each = each.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn % len(weights) + 1).cast("int")))
    each = each.withColumn("bound", most * F.col("source_size")).withColumn("ratio", F.col("bound") / F.col("weight"))
    # Sources reach their bound in the order of bound to weight; the level is what a weight of 1 gets once no more do.
    order = Window.orderBy("ratio", "key")
    before, after = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    whole = Window.partitionBy(F.lit(1))
    each = each.withColumn("level", (F.sum("source_size").over(whole) - F.coalesce(F.sum("bound").over(before), F.lit(0)))
                           / F.sum("weight").over(after))
    each = each.withColumn("level", F.min(F.when(F.col("level") <= F.col("ratio"), F.struct("ratio", "key", "level"))).over(whole)["level"])
    return each.select("key", "source_size", "sums", "docs", F.least(F.col("bound").cast("double"), F.coalesce(F.col("weight") * F.col("level"), F.col("bound").cast("double"))).alias("target"))


def mix_plan(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), most: int = 3) -> DataFrame:
    """(key, source_size, docs, target, times, below): the source has `docs` documents; each is
    taken `times` times, and once more when its draw is smaller than `below`."""
    shared_dir(docs.sparkSession)
    rows = docs.select(source_key(F.col("source")).alias("key"), "source", word_count(F.col("text")).alias("size"),
                       draw(F.col("doc_id")).alias("draw"))
    # The finest sums that later passes need, so texts are read once.
    sizes = rows.groupBy("key", "draw").agg(F.first("source").alias("source"), F.sum("size").alias("size"),
                                        F.count(F.lit(1)).alias("docs")).checkpoint()
    total = sizes.count()
    plan = source_targets(sizes, weights, most)
    times = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    state = (plan.withColumn("times", times.cast("int"))
             .withColumn("budget", F.col("target") - F.col("times") * F.col("source_size"))
             .withColumn("cell", F.lit(0).cast("long")).withColumn("last", F.lit(0).cast("long")))
    for done in range(PASSES):
        left = DRAW_BITS - CELL_BITS * (done + 1)
        inside = (join_hot_keys(sizes.drop("docs"), state.select("key", "cell", "budget", "sums"), "key", "sums", total)
                  .where(F.shiftright("draw", left + CELL_BITS) == F.col("cell")))
        cells = (inside.groupBy("key", "budget", F.shiftright("draw", left).alias("finer")).agg(F.sum("size").alias("held")))
        upto = F.sum("held").over(Window.partitionBy("key").orderBy("finer"))
        ends = (cells.withColumn("upto", upto).where(F.col("upto") > F.col("budget")).groupBy("key")
                .agg(F.min(F.struct("finer", "upto", "held")).alias("end")))
        state = (state.join(ends, "key", "left")
                 .select("key", "source_size", "sums", "docs", "target", "times",
                         (F.col("budget") - F.coalesce(F.col("end.upto") - F.col("end.held"), F.lit(0))).alias("budget"),
                         F.coalesce("end.finer", F.shiftleft(F.col("cell") + 1, CELL_BITS)).alias("cell"),
                         F.coalesce("end.held", F.lit(0)).alias("last")).checkpoint())
    # The document in which the budget ends is taken when most of it fits.
    return state.select("key", "source_size", "docs", "target", "times",
                        (F.col("cell") + F.when(2 * F.col("budget") > F.col("last"), 1).otherwise(0)).alias("below"))


def mixed(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), most: int = 3) -> DataFrame:
    """docs with source_size, target and copies: how often the mix takes the document.

    Sizes are words. Every source's taken words come within half a document of its target,
    and no document is taken more than `most` times. Reruns take the same documents. NULL is
    a source of its own. Rows that repeat a doc_id draw the same number and go together.
    """
    plan = mix_plan(docs, weights, most).select(
        F.col("key").alias("__key"), F.struct("source_size", "target", "times", "below").alias("__plan"), F.col("docs").alias("__docs"))
    sources, total = plan.agg(F.count(F.lit(1)), F.coalesce(F.sum("__docs"), F.lit(0))).first()
    kept = docs.drop("source_size", "target", "copies")
    keyed = kept.withColumn("__key", source_key(F.col("source")))
    planned = keyed.join(F.broadcast(plan), "__key") if sources <= BROADCAST_SOURCES else join_hot_keys(keyed, plan, "__key", "__docs", total)
    more = F.when(draw(F.col("doc_id")) < F.col("__plan.below"), 1).otherwise(0)
    return planned.select(*kept.columns, F.col("__plan.source_size").alias("source_size"), F.col("__plan.target").alias("target"),
                          F.least(F.col("__plan.times") + more, F.lit(most)).cast("int").alias("copies"))
