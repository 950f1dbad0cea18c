"""Mixing sources to target weights along a curriculum.

Each source has a weight that may change in the course of training. The
integral of its weight gives the number of words it contributes; the running
integral says how far its demand has come at any moment. A source's documents
stand in a fixed pseudo-random order, end to end and over again if the demand
is above the source's size. The moment at which the cumulative demand reaches
a document is its training position, and sorting by position gives the mix.

Everything runs as DataFrame operations. A source may hold most of the rows:
its running total is summed in slices that each fit a task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
MAX_REPEATS = 3
SLICE_ROWS = 5_000


def source_targets(sources: DataFrame, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Words each source contributes: ``sources`` (``source, source_size, weights``) with ``target``.

    ``weights`` are the source's weights at evenly spaced moments from the
    start to the end of training, linear in between. The targets add up to the
    size of all sources and follow the integrated weights, but none is above
    ``max_repeats`` times its source's size; what is cut off goes to the other
    sources by weight. There is one row for each source, so one task sorts them.
    """
    inner = F.aggregate("weights", F.lit(0.0), lambda a, w: a + w)
    weight = (inner - (F.element_at("weights", 1) + F.element_at("weights", -1)) / 2) / (F.size("weights") - 1)
    cap = F.col("source_size") * F.lit(float(max_repeats))
    fill = Window.orderBy(F.try_divide("cap", "weight").asc_nulls_last(), "source")
    capped_before = F.coalesce(F.sum("cap").over(fill.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    weight_left = F.sum("weight").over(fill.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    all_rows = Window.partitionBy()
    # The sources with the least room are cut first. The level is what the others get for each unit of weight: it
    # rises while sources are cut that must be, and falls with the first one too many.
    level = F.try_divide(F.sum("source_size").over(all_rows) - F.col("capped_before"), F.col("weight_left"))
    return (
        sources.withColumns({"weight": weight, "cap": cap})
        .withColumns({"capped_before": capped_before, "weight_left": weight_left})
        .withColumn("level", level)
        .withColumn("target", F.least("cap", F.coalesce(F.max("level").over(all_rows) * F.col("weight"), F.lit(0.0))))
        .select("source", "source_size", "weights", "target")
    )


def _moment(weights: Column, share: Column) -> Column:
    """The moment (0 to 1) at which the running integral of ``weights`` reaches ``share`` of the whole."""
    steps = F.size(weights) - 1
    pieces = F.transform(F.sequence(F.lit(1), steps), lambda i: F.struct(F.element_at(weights, i).alias("a"), F.element_at(weights, i + 1).alias("b")))
    total = F.aggregate(pieces, F.lit(0.0), lambda s, p: s + (p.a + p.b) / 2)
    start = F.struct((share * total).alias("left"), F.lit(0.0).alias("moment"))

    def walk(state: Column, piece: Column) -> Column:
        area = (piece.a + piece.b) / 2
        part = F.least(state.left, area)
        root = F.sqrt(F.greatest(piece.a * piece.a + 2 * (piece.b - piece.a) * part, F.lit(0.0)))
        inside = F.when(part >= area, F.lit(1.0)).otherwise(F.coalesce(F.try_divide(2 * part, piece.a + root), F.lit(0.0)))
        return F.struct((state.left - part).alias("left"), (state.moment + inside).alias("moment"))

    return F.aggregate(pieces, start, walk, lambda s: s.moment / steps)


def plan_mix(docs: DataFrame, weights: DataFrame, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """``docs`` with the words the mix takes of each document and the moments at which it takes them.

    ``weights`` (``source, weights``) has one row for each source, the null
    source included; documents of a source without weights are not taken.
    Adds ``size`` (words of the text, null: 0), ``source_size``, ``target``,
    ``positions`` (one moment from 0 to 1 for each time the document is taken)
    and ``taken`` (``size`` times their number). Columns of ``docs`` with
    these names are replaced. The order within a source depends only on
    ``doc_id`` and size, so reruns agree; equal rows are interchangeable.
    """
    sized = docs.withColumn("size", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long"))
    slices = docs.count() // SLICE_ROWS + 1
    place = F.xxhash64("doc_id")
    keys = sized.select("source", "size", F.pmod(place, F.lit(slices)).alias("_slice"))
    by_slice = keys.groupBy("source", "_slice").agg(F.sum("size").alias("slice_size"))
    totals = by_slice.groupBy("source").agg(F.sum("slice_size").alias("source_size"))
    targets = source_targets(
        totals.join(weights.select(F.col("source").alias("_source"), "weights"), F.col("source").eqNullSafe(F.col("_source"))).drop("_source"),
        max_repeats,
    )
    running = Window.partitionBy("source").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    begins = by_slice.withColumn("_begin", F.coalesce(F.sum("slice_size").over(running), F.lit(0)))
    plan = begins.alias("b").join(targets.alias("t"), F.col("b.source").eqNullSafe(F.col("t.source")), "left").select(
        F.struct(F.col("b.source"), F.col("b._slice")).alias("_key"), "_begin", "source_size", "target", "weights"
    )
    within = Window.partitionBy("_key").orderBy("_place", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    before = F.col("_begin") + F.coalesce(F.sum("size").over(within), F.lit(0))
    middle = F.col("_before") + F.col("size") / 2
    times = F.ceil(F.try_divide(F.col("target") - middle, F.col("source_size")))
    times = F.when(F.col("size") > 0, F.greatest(F.coalesce(times, F.lit(0)), F.lit(0))).otherwise(0).cast("int")

    def moment(k: Column) -> Column:
        return _moment(F.col("weights"), (k * F.col("source_size") + middle) / F.col("target"))

    new = ["size", "source_size", "target", "positions", "taken"]
    return (
        sized.drop("source_size", "target", "positions", "taken")
        .withColumns({"_place": place, "_key": F.struct("source", F.pmod(place, F.lit(slices)).alias("_slice"))})
        .join(plan, "_key")
        .withColumn("_before", before)
        .withColumn("_times", times)
        .withColumn("positions", F.when(F.col("_times") > 0, F.transform(F.sequence(F.lit(0), F.col("_times") - 1), moment)).otherwise(F.array().cast("array<double>")))
        .withColumn("taken", F.col("_times") * F.col("size"))
        .select(*[F.col(f"`{c}`") for c in docs.columns if c not in new], *new)
    )


def mixed(docs: DataFrame, weights: DataFrame, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """The training mix: ``docs`` in the order of their positions, each as often as it is taken."""
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")
    packed = docs.select(row, "doc_id", "text", "source")
    taken = plan_mix(packed, weights, max_repeats).select("row", F.explode("positions").alias("position"))
    return taken.orderBy("position", "row.doc_id").select("row.*")


def repeating_weights(docs: DataFrame, weights: tuple[float, ...]) -> DataFrame:
    """Give the sources of ``docs``, in code point order with null last, these average weights in turn.

    Sources alternate between fading out and fading in: the weight falls from
    one and a half times its average to half of it, or rises the other way.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    average = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), F.pmod("place", F.lit(len(weights))) + 1)
    fades = F.when(F.col("place") % 2 == 0, F.array(1.5 * average, 0.5 * average)).otherwise(F.array(0.5 * average, 1.5 * average))
    return docs.select("source").distinct().withColumn("place", place).select("source", fades.alias("weights"))
