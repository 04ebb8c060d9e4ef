"""Mixing sources to target weights along a time-varying curriculum.

Every source has a weight at the start and at the end of training, linear in
between. The integral of its weight is its share of the mix; a source never
gives more than ``MAX_REPEATS`` times its words, and what it can't give is
shared among the others by weight.

The words a source has delivered by any moment are the integral of its weight up
to then. Inverting that curve turns the place of a document in its source's
queue into a position in training, from 0 to 1, and sorting all copies by
position gives the training order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from segmentary.llm.running import running_totals
from segmentary.llm.text import ROW_KEY, keyed, words
from segmentary.runtime import cut_lineage

MAX_REPEATS = 3
# Share of its target by which a source may miss it before documents are looked for that fill the gap.
TOLERANCE = 0.005


def cyclic_schedule(sources: DataFrame) -> DataFrame:
    """A schedule for rows of one column ``source``: weights 1, 2, 3, repeating, in code point order.

    NULL comes last. Sources of odd rank fade out over training, the others
    fade in. The ranking sees one row per source.
    """
    rank = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    weight = 1 + rank % 3
    fading = F.when(rank % 2 == 0, 1.5).otherwise(0.5)
    return sources.select("source", (weight * fading).alias("start"), (weight * (2 - fading)).alias("end"))


def source_targets(sizes: DataFrame, schedule: DataFrame) -> DataFrame:
    """Words that each source gives to a mix as large as all sources together.

    ``sizes`` has (source, source_size), ``schedule`` has (source, start, end).
    Sources are filled in proportion to their weights up to their caps: in the
    order of cap per weight, the first source that isn't capped sets the level.
    """
    joined = sizes.alias("s").join(schedule.alias("w"), F.col("s.source").eqNullSafe(F.col("w.source"))).select(
        "s.source", "source_size", "start", "end", ((F.col("start") + F.col("end")) / 2).alias("weight"))
    by_room = Window.orderBy(F.col("source_size") / F.col("weight"), F.asc_nulls_last("source"))
    cap = MAX_REPEATS * F.col("source_size")
    everything = Window.partitionBy(F.lit(1))
    capped_before = F.coalesce(F.sum(cap).over(by_room.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    level = (F.sum("source_size").over(everything) - capped_before) / F.sum("weight").over(
        by_room.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    fits = F.col("level") <= cap / F.col("weight") * (1 + 1e-12)
    return (
        joined.withColumn("level", level)
        .withColumn("level", F.max(F.when(fits, F.col("level"))).over(everything))
        .select("source", "source_size", "start", "end",
                F.least(cap.cast("double"), F.col("level") * F.col("weight")).alias("target")))


def mix_plan(docs: DataFrame, schedule: DataFrame | None = None, seed: int = 17) -> DataFrame:
    """What the mix takes of every document of ``docs`` (doc_id, text, source).

    Returns doc_id, source, size (words), source_size, target (of the source)
    and copies, an array of (position, words, taken) with an entry for each time
    the document's turn comes. Documents queue in a random order that the seed
    fixes. ``words`` is the part of the source's target that falls on the
    document, ``taken`` what the mix takes. Texts stay whole: a document that is longer
    than what its source still lacks is passed over, and later ones that fit fill the rest.
    NULL and empty texts have size 0 and no copies. Equal
    rows share the queue as separate documents. ``schedule`` (source, start, end)
    defaults to ``cyclic_schedule``.
    """
    return _row_plans(keyed(docs.select("doc_id", "text", "source")), schedule, seed).drop(*ROW_KEY)


def _position(done: Column) -> Column:
    """Moment of training at which a source with weights ``start`` to ``end`` has given a share of its words."""
    a, b = F.col("start"), F.col("end")
    position = (a + b) * done / (a + F.sqrt(F.greatest(a * a + (b * b - a * a) * done, F.lit(0.0))))
    return F.coalesce(position, F.lit(0.0))


def _row_plans(rows: DataFrame, schedule: DataFrame | None, seed: int) -> DataFrame:
    """``mix_plan`` for keyed rows, with their keys."""
    sized = cut_lineage(rows.select(
        *ROW_KEY, "row.doc_id", "row.source", F.size(words(F.col("row.text"))).cast("bigint").alias("size")))
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(sizes, schedule or cyclic_schedule(sizes.select("source"))).withColumnRenamed("source", "_source")
    turn = F.xxhash64(F.coalesce("doc_id", ROW_KEY[0]), F.lit(seed))
    queued = running_totals(sized.withColumn("turn", turn), "source", ["turn", *ROW_KEY], "size", "before")
    # One row per source; Spark broadcasts it if it is small, and splits hot sources if it isn't.
    known = queued.join(targets, F.col("source").eqNullSafe(F.col("_source"))).withColumn("want", F.round("target").cast("bigint"))

    def use(k):
        begin = k * F.col("source_size") + F.col("before")
        share = F.least(F.col("size"), F.greatest(F.col("want") - begin, F.lit(0)))
        done = F.least((begin + share / 2) / F.greatest("want", F.lit(1)), F.lit(1.0))
        return F.struct(_position(done).alias("position"), share.alias("words"),
                        F.when(share == F.col("size"), share).otherwise(0).alias("taken"))

    copies = F.filter(F.transform(F.sequence(F.lit(0), F.lit(MAX_REPEATS - 1)), use), lambda c: c["words"] > 0)
    return _filled(known.withColumn("copies", copies)).select(
        *ROW_KEY, "doc_id", "source", "size", "source_size", "target", "copies")


def _filled(plan: DataFrame) -> DataFrame:
    """Give sources that miss their target by over ``TOLERANCE`` more documents, while any fits.

    Large sources are near enough at once; each further pass reads the plan, not the texts.
    """
    plan = cut_lineage(plan)
    taken = F.aggregate("copies", F.lit(0).cast("bigint"), lambda total, c: total + c["taken"])
    passes = F.floor(F.col("want") / F.greatest("source_size", F.lit(1)))
    used = F.size(F.filter("copies", lambda c: c["taken"] > 0))
    while True:
        lacking = plan.groupBy(F.col("source").alias("_lacking")).agg(
            (F.max("want") - F.sum(taken)).alias("rest"), F.max("want").alias("_want")).filter(
            F.col("rest") > TOLERANCE * F.col("_want")).drop("_want")
        joined = plan.join(lacking, F.col("source").eqNullSafe(F.col("_lacking")), "left")
        free = (used == passes) & (passes < MAX_REPEATS) & (F.col("size") <= F.col("rest"))
        fitting = cut_lineage(joined.select(
            *plan.columns, "rest", F.when(free, F.col("size")).otherwise(0).alias("fits")))
        if fitting.filter("fits > 0").isEmpty():
            return plan
        queued = running_totals(fitting, "source", ["turn", *ROW_KEY], "fits", "_ahead")
        done = (F.col("want") - F.col("rest") + F.col("_ahead") + F.col("fits") / 2) / F.col("want")
        more = F.struct(_position(done).alias("position"), F.lit(0).cast("bigint").alias("words"), F.col("fits").alias("taken"))
        fills = (F.col("fits") > 0) & (F.col("_ahead") + F.col("fits") <= F.col("rest"))
        plan = cut_lineage(queued.withColumn(
            "copies", F.when(fills, F.concat("copies", F.array(more))).otherwise(F.col("copies"))).select(*plan.columns))


def mix(docs: DataFrame, schedule: DataFrame | None = None, seed: int = 17) -> tuple[DataFrame, DataFrame]:
    """The plan of ``mix_plan`` and the mix that follows it."""
    rows = keyed(docs)
    plan = cut_lineage(_row_plans(rows, schedule, seed))
    used = F.filter("copies", lambda c: c["taken"] > 0)
    places = plan.select(*ROW_KEY, F.explode(used["position"]).alias("position"))
    # Equal rows have a plan each; one of the rows stands for all of them.
    ordered = rows.dropDuplicates(ROW_KEY).join(places, ROW_KEY).select("row", "position").repartitionByRange(
        "position").sortWithinPartitions("position")
    return plan.drop(*ROW_KEY), ordered.select("row.*")


def mixed_documents(docs: DataFrame, schedule: DataFrame | None = None, seed: int = 17) -> DataFrame:
    """The training mix itself: rows of ``docs`` in training order, repeated as planned.

    Keeps the columns of ``docs`` and their whole texts.
    """
    return mix(docs, schedule, seed)[1]
