"""Mixing sources to target weights along a time-varying curriculum.

Each source has a target: its share of a total budget by weight, at most
``max_repeats`` times its own size, with the excess reshared by weight among
the others. Within the run, a source's weight follows a linear schedule over
training time t in [0, 1]; its integral is the source's cumulative demand.
Documents of a source stand in a fixed pseudo-random order and are taken pass
by pass until the target is met; the words taken before a document, inverted
through the cumulative demand, give its training position. Sorting by that
position interleaves the sources as the schedule asks.

Only built-in functions are used. Running sums are kept per (source, hash
bucket) with a prefix over buckets, so a source that holds a third of all rows
never stands in one task. Documents are taken whole: the mix stops within half
a document of the target. Sizes are words; a null or blank text has size 0 and
is never taken. A null source is a source of its own, last in order. Equal
tables give equal mixes, whatever their partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from searchboard.llm.components import kept

WEIGHT_CYCLE = (3.0, 1.0, 2.0)
BUDGET = 1.5
MAX_REPEATS = 2
#: Rise of the weight over the run, from 1 - slope to 1 + slope times its mean, repeating by source.
SLOPES = (-0.5, 0.5, 0.0)
BUCKETS = 4096


def word_count(text: Column) -> Column:
    """Number of runs of characters other than space, tab, newline, vertical tab, form feed and return."""
    parts = F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+")
    blank_ends = (F.get(parts, F.lit(0)) == "").cast("int") + (F.get(parts, F.size(parts) - 1) == "").cast("int")
    return F.greatest(F.size(parts) - blank_ends, F.lit(0)).cast("long")


def capped_targets(sizes: Sequence[int], weights: Sequence[float], budget: float, max_repeats: float) -> list[float]:
    """Split ``budget * sum(sizes)`` by weight, none above ``max_repeats`` times its size; the excess is reshared."""
    total = budget * sum(sizes)
    targets = [0.0] * len(sizes)
    free = {i for i, s in enumerate(sizes) if s > 0}
    while free:
        left = total - sum(targets[i] for i in range(len(sizes)) if i not in free)
        weight = sum(weights[i] for i in free)
        full = {i for i in free if left * weights[i] / weight > max_repeats * sizes[i]}
        for i in full or free:
            targets[i] = float(max_repeats * sizes[i]) if full else left * weights[i] / weight
        free = free - full if full else set()
    return targets


def source_plan(sized: DataFrame, budget: float = BUDGET, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """(source, source_size, target, slope) per source, from (source, size) rows.

    Only one row per source reaches the Spark driver.
    """
    sums = sized.groupBy("source").agg(F.sum("size").alias("size")).collect()
    named = sorted((r for r in sums if r["source"] is not None), key=lambda r: r["source"].encode("utf-8"))
    ordered = named + [r for r in sums if r["source"] is None]
    sizes = [r["size"] or 0 for r in ordered]
    weights = [WEIGHT_CYCLE[i % len(WEIGHT_CYCLE)] for i in range(len(ordered))]
    targets = capped_targets(sizes, weights, budget, max_repeats)
    rows = [(r["source"], s, t, SLOPES[i % len(SLOPES)]) for i, (r, s, t) in enumerate(zip(ordered, sizes, targets))]
    return sized.sparkSession.createDataFrame(rows, "source string, source_size long, target double, slope double")


def _before(sized: DataFrame) -> DataFrame:
    """Adds ``before``: words of the same source that stand before the document in its fixed order.

    ``bucket`` and ``nth`` tell the rows of a source apart.
    """
    placed = sized.withColumn("place", F.xxhash64("doc_id", F.lit(17))).withColumn("bucket", F.pmod("place", F.lit(BUCKETS)))
    by_bucket = placed.groupBy("source", "bucket").agg(F.sum("size").alias("words"))
    ahead = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = by_bucket.select(F.col("source").alias("s"), F.col("bucket").alias("b"), F.coalesce(F.sum("words").over(ahead), F.lit(0)).alias("start"))
    order = Window.partitionBy("source", "bucket").orderBy("place", "doc_id", "size")
    inside = order.rowsBetween(Window.unboundedPreceding, -1)
    return (
        placed.withColumns({"within": F.coalesce(F.sum("size").over(inside), F.lit(0)), "nth": F.row_number().over(order)})
        .join(starts, F.col("source").eqNullSafe(F.col("s")) & (F.col("bucket") == F.col("b")))
        .withColumn("before", F.col("start") + F.col("within"))
    )


def training_time(share: Column, slope: Column) -> Column:
    """The time t at which a source whose weight runs from 1 - slope to 1 + slope has given ``share`` of its words.

    Inverts the integral (1 - slope) t + slope t^2 = share.
    """
    level = 1 - slope
    root = F.sqrt(level * level + 4 * slope * share)
    return F.when(slope == 0, share).otherwise((root - level) / (2 * slope))


def scheduled(documents: DataFrame, budget: float = BUDGET, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """(doc_id, source, size, source_size, target, times, bucket, nth, row), one for each row of ``documents``.

    ``times`` are the training times of the passes that take the document,
    source, ``bucket`` and ``nth`` identify it and ``row`` holds its columns;
    Spark drops them from the plan when unused.
    """
    sized = documents.select("doc_id", "source", word_count(F.col("text")).alias("size"), F.struct("*").alias("row"))
    plan = source_plan(sized, budget, max_repeats).withColumnRenamed("source", "s2")
    rows = _before(sized).join(F.broadcast(plan), F.col("source").eqNullSafe(F.col("s2")))

    def pass_time(number: Column) -> Column:
        middle = F.col("before") + number * F.col("source_size") + F.col("size") / 2
        return F.when((F.col("size") > 0) & (middle < F.col("target")), training_time(middle / F.col("target"), F.col("slope")))

    times = F.filter(F.transform(F.sequence(F.lit(0), F.lit(max_repeats - 1)), pass_time), lambda t: t.isNotNull())
    return rows.select("doc_id", "source", "size", "source_size", "target", times.alias("times"), "bucket", "nth", "row")


def mixed_documents(documents: DataFrame, budget: float = BUDGET, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """The training mix: each document once per pass that takes it, range-sorted by training time, with its own columns."""
    taken = scheduled(documents, budget, max_repeats).select("row", "doc_id", F.explode("times").alias("training_time"))
    return taken.orderBy("training_time", "doc_id").select("row.*")


def mix_places(documents: DataFrame, budget: float = BUDGET, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """(doc_id, source, size, source_size, target, taken, times, places), one for each row of ``documents``.

    The mix is put in training order and numbered from 0, as ``mixed_documents``
    writes it. ``places`` are the document's numbers there and ``taken`` the words
    that it gives at these places. Numbers are counted within short spans of
    training time, so no task holds the whole mix.
    """
    document = ["doc_id", "source", "size", "source_size", "target", "bucket", "nth"]
    passes = kept(scheduled(documents, budget, max_repeats).select(*document, F.explode_outer("times").alias("time")))
    span = F.floor(F.col("time") * BUCKETS)
    mix = passes.where("time IS NOT NULL").withColumn("span", span)
    ahead = Window.orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    starts = mix.groupBy("span").count().select("span", F.coalesce(F.sum("count").over(ahead), F.lit(0)).alias("start"))
    order = Window.partitionBy("span").orderBy("time", "doc_id", "source", "bucket", "nth")
    numbered = mix.withColumn("number", F.row_number().over(order)).join(F.broadcast(starts), "span")
    found = numbered.groupBy(*document).agg(
        F.sum("size").alias("taken"), F.sort_array(F.collect_list("time")).alias("times"), F.sort_array(F.collect_list(F.col("start") + F.col("number") - 1)).alias("places"))
    left_out = passes.where("time IS NULL").select(
        *document, F.lit(0).cast("long").alias("taken"), F.array().cast("array<double>").alias("times"), F.array().cast("array<long>").alias("places"))
    return found.unionByName(left_out).drop("bucket", "nth")
