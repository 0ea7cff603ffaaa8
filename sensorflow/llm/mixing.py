"""Mixing sources to target weights without repeating any source too often."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorflow.llm.expressions import WORD
from sensorflow.llm.storage import discard, stored
from sensorflow.operators.enrich import bounded_broadcast

#: A source's documents are dealt over this many slices, whose words are summed before any order is needed.
SLICES = 1024
#: Hashes of 63 bits that agree but for so many of the last bits are one slice.
SLICE_BITS = 51


def word_count(text: Column) -> Column:
    """Words of a text between ASCII white space, 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, max_epochs: float) -> DataFrame:
    """``source, source_size, target`` from each source's size.

    Sources in code point order, null last, weigh ``weights`` in turn.  Together they get ``share``
    times all words, in proportion to their weights.  A source whose part exceeds ``max_epochs``
    times its size is clamped there and the rest is shared out again, until no source is above.
    Raising one level for all sources does this at once: sorted by the level at which they are
    clamped, the level after clamping the first k is known from running sums, and the highest is
    the final one.
    """
    order = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    full = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before, after = full.rowsBetween(Window.unboundedPreceding, -1), full.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy(F.lit(0))
    return (sizes.withColumn("weight", F.element_at(cycle, ((order - 1) % len(weights) + 1).cast("int")))
            .withColumn("cap", F.col("source_size") * float(max_epochs))
            .withColumn("total", F.sum("source_size").over(everything) * float(share))
            .withColumn("level", (F.col("total") - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) / F.sum("weight").over(after))
            .withColumn("level", F.max("level").over(everything))
            .select("source", "source_size", F.least("cap", F.col("level") * F.col("weight")).alias("target")))


def mixed_by_weight(docs: DataFrame, size_col: str = "size", source_col: str = "source", id_col: str = "doc_id",
                    weights: Sequence[float] = (5, 2, 1), share: float = 1.5, max_epochs: float = 2, seed: int = 42) -> DataFrame:
    """``docs`` with ``source_size, target, taken``: how many words the mix takes of each document.

    Every document of a source is taken as many whole times as the target allows.  The words that
    are then missing come from documents in a seeded order, which reruns repeat; the last of them
    gives only as many words as are still missing, so a source's words add up to its target.  A
    null source is a source of its own; documents without words take none.  Repeated rows count as
    often as they occur.  Any columns of ``docs`` stay, except for the three of the result.
    """
    rows = docs.drop("source_size", "target", "taken")
    mark = F.xxhash64(F.lit(seed), id_col)
    sums = rows.groupBy(F.col(source_col).alias("source"), F.pmod(mark, F.lit(SLICES)).alias("_slice")).agg(
        F.sum(size_col).alias("words"))
    sums = sums.withColumn("before", F.sum("words").over(
        Window.partitionBy("source").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)))
    plan = source_targets(sums.groupBy("source").agg(F.sum("words").alias("source_size")), weights, share, max_epochs)
    plan = plan.withColumn("_epochs", F.coalesce(F.floor(F.col("target") / F.when(F.col("source_size") > 0, F.col("source_size"))), F.lit(0)))
    plan = plan.withColumn("_rest", F.round(F.col("target") - F.col("_epochs") * F.col("source_size")).cast("long"))
    plan = sums.withColumnRenamed("source", "_of").join(plan, F.col("_of").eqNullSafe(F.col("source"))).select(
        "_of", F.col("_slice").alias("_nr"), F.coalesce("before", F.lit(0)).alias("_before"), "source_size", "target", "_epochs", "_rest")
    rows = rows.withColumn("_mark", mark).withColumn("_slice", F.pmod("_mark", F.lit(SLICES)))
    running = F.sum(size_col).over(Window.partitionBy(source_col, "_slice").orderBy("_mark", id_col).rowsBetween(Window.unboundedPreceding, Window.currentRow))
    rows = rows.withColumn("_running", running).join(plan, F.col(source_col).eqNullSafe(F.col("_of")) & (F.col("_slice") == F.col("_nr")))
    left = F.col("_rest") - F.col("_before") - F.col("_running") + F.col(size_col)
    taken = F.col("_epochs") * F.col(size_col) + F.greatest(F.lit(0), F.least(left, F.col(size_col)))
    return rows.withColumn("taken", taken.cast("long")).drop("_mark", "_slice", "_running", "_of", "_nr", "_before", "_epochs", "_rest")


def mixed_texts(docs: DataFrame, text_col: str = "text", source_col: str = "source", id_col: str = "doc_id",
                weights: Sequence[float] = (5, 2, 1), share: float = 1.5, max_epochs: float = 2, seed: int = 42) -> DataFrame:
    """Every row of ``docs`` as often as the mix takes it, whole and unchanged.

    All documents of a source come as many times as its target allows.  The words that are then
    missing come from one more copy of some, in a seeded order, which reruns repeat; it ends at the
    document that brings the source nearest to its target.  Only hashes and sizes are put in order,
    and only those among which that document lies; the texts stay where they are.  Texts without
    words, null ones too, are left out.  A null source is a source of its own; repeated rows count as often as they
    occur and share their place in the order.
    """
    mark = F.shiftrightunsigned(F.xxhash64(F.lit(seed), id_col, text_col), 1)
    sizes = docs.select(F.col(source_col).alias("source"), mark.alias("mark"), word_count(F.col(text_col)).alias("size")).where("size > 0")
    sizes = stored(sizes.groupBy("source", "mark").agg(F.sum("size").alias("size")), "sizes")
    slice_ = F.shiftright("mark", SLICE_BITS)
    # From here on tables have a row for each source, or for each of its slices: written, so that plans stay short.
    sums = stored(sizes.groupBy("source", slice_.alias("slice")).agg(F.sum("size").alias("words")), "slices")
    targets = source_targets(sums.groupBy("source").agg(F.sum("words").alias("source_size")), weights, share, max_epochs)
    epochs = F.floor(F.col("target") / F.col("source_size"))
    targets = stored(targets.select(F.col("source").alias("of"), epochs.alias("epochs"), (F.col("target") - epochs * F.col("source_size")).alias("rest")), "targets")

    # The slice in which a source's last copies end, and within it the nearest end of a document.
    upto = F.sum("words").over(Window.partitionBy("source").orderBy("slice"))
    last = sums.withColumn("upto", upto).join(targets, F.col("source").eqNullSafe(F.col("of"))).where("upto >= rest").groupBy("of", "epochs", "rest").agg(
        F.min(F.struct("slice", (F.col("upto") - F.col("words")).alias("before"))).alias("last"))
    last = stored(last.select("of", "epochs", "rest", "last.*"), "last_slices")
    near = sizes.join(bounded_broadcast(last), F.col("source").eqNullSafe(F.col("of")) & (slice_ == F.col("slice")))
    ends = near.select("of", "epochs", "mark", "rest", (F.col("before") + F.sum("size").over(Window.partitionBy("of").orderBy("mark"))).alias("words"))
    start = last.select("of", "epochs", (F.shiftleft("slice", SLICE_BITS) - 1).alias("mark"), "rest", F.col("before").alias("words"))
    cut = F.min_by("mark", F.struct(F.abs(F.col("words") - F.col("rest")), "mark"))
    plan = stored(ends.union(start).groupBy(F.col("of").alias("_of"), F.col("epochs").alias("_epochs")).agg(cut.alias("_cut")), "plan")
    for done in (sizes, sums, targets, last):
        discard(done)
    rows = docs.where(F.col(text_col).rlike(WORD)).join(bounded_broadcast(plan), F.col(source_col).eqNullSafe(F.col("_of")))
    copies = (F.col("_epochs") + (mark <= F.col("_cut")).cast("int")).cast("int")
    return rows.withColumn("_copy", F.explode(F.array_repeat(F.lit(0), copies))).drop("_of", "_epochs", "_cut", "_copy")
