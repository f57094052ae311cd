"""Mixing sources to target weights by Pareto order sampling.

Every source gets a target in words. If the target asks for more than the
source holds, every document first gets the certain whole copies. The rest is
a sample of fixed size in words, drawn by Pareto order sampling: documents are
ranked by their random odds divided by their inclusion odds, and the lowest
ranks are taken until the size is reached. Inclusion odds follow a merit that
the caller may give to each document; one whose chance would pass 1 is certain.

The cut in that ranking is found by summing sizes over 1,024 intervals of the
rank and then over 1,024 parts of the interval that holds the cut, so no task
ever sorts or holds a source. A document on the cut that is too long for the
rest is skipped, and the ranking goes on with the documents that fit.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mixtape.llm.columns import held_columns
from mixtape.session import ensure_checkpoint_dir

_PARTS = 1024
_STEPS = "array<struct<after: bigint, cut: bigint, most: double>>"
MOST_BROADCAST_SOURCES = 100_000


def word_count(text_col: str = "text") -> Column:
    """Words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(F.col(text_col), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def length_merit(words: Column) -> Column:
    """Inclusion merit that grows slowly with a text's length: long texts are rare, and fewer of them are left out."""
    return F.log2(words + 2)


def source_targets(sizes: DataFrame, weights: Sequence[float], most: float) -> DataFrame:
    """``source_size`` and ``target`` for every ``_source``.

    Sources in code-point order, null last, take the weights in turn and share
    the size of the whole collection. No target exceeds ``most`` times its
    source's size; what is cut there is shared again by weight. Sources are
    capped in the order in which a rising common level meets their caps, so one
    pass over one row a source settles all of them.
    """
    totals = sizes.groupBy("_source").agg(F.sum("_size").alias("source_size"))
    turn = F.row_number().over(Window.orderBy(F.col("_source") == "", "_source")) - 1
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), (turn % len(weights) + 1).cast("int"))
    weighed = totals.withColumn("_weight", weight).withColumn("_cap", F.col("source_size") * F.lit(float(most)))
    order = Window.orderBy(F.col("_cap") / F.col("_weight"), "_source")
    onward = order.rowsBetween(0, Window.unboundedFollowing)
    everything = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    earlier = F.coalesce(F.sum("_cap").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    level = (F.sum("source_size").over(everything) - earlier) / F.sum("_weight").over(onward)
    levelled = weighed.withColumn("_level", level)
    free = F.when(F.col("_level") * F.col("_weight") <= F.col("_cap"), F.col("_level"))
    settled = levelled.withColumn("_level", F.first(free, ignorenulls=True).over(everything))
    target = F.least("_cap", F.coalesce(F.col("_level") * F.col("_weight"), F.col("_cap")))
    return settled.select("_source", "source_size", target.alias("target"))


def draw_levels(sizes: DataFrame, plan: DataFrame) -> DataFrame:
    """Add ``_level`` to every source: a document's chance in the draw is its merit times this level, at most 1.

    The level makes the chances, weighed with sizes, add up to ``_wanted``. It is
    found from one row per source and merit, of which there are at most 641 a
    source: going down the merits, the first that is not certain sets it.
    """
    merits = sizes.groupBy("_source", "_merit").agg(F.sum("_size").alias("_sum")).where(F.col("_sum") > 0)
    order = Window.partitionBy("_source").orderBy(F.desc("_merit"))
    certain = F.coalesce(F.sum("_sum").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    onward = F.sum(F.col("_sum") * F.col("_merit")).over(order.rowsBetween(0, Window.unboundedFollowing))
    levelled = merits.join(plan.select("_source", "_wanted"), "_source").withColumn("_level", (F.col("_wanted") - certain) / onward)
    free = levelled.where(F.col("_level") * F.col("_merit") <= 1)
    levels = free.groupBy("_source").agg(F.max_by("_level", "_merit").alias("_level"))
    return plan.join(levels, "_source", "left").withColumn("_level", F.coalesce("_level", F.lit(0.0)))


def _cut(ranked: DataFrame, part: Column, wanted: str) -> DataFrame:
    """Per source, the part of the ranking in which the running size passes ``wanted`` (null if none), and the size before it."""
    sums = ranked.groupBy("_source", part.alias("_part")).agg(F.sum("_size").alias("_sum"), F.first(wanted).alias("_wanted"))
    running = Window.partitionBy("_source").orderBy("_part").rowsBetween(Window.unboundedPreceding, 0)
    passed = F.sum("_sum").over(running) > F.col("_wanted")
    return sums.withColumn("_passed", passed).groupBy("_source").agg(
        F.min(F.when(F.col("_passed"), F.col("_part"))).alias("_part"),
        F.sum(F.when(F.col("_passed"), 0).otherwise(F.col("_sum"))).alias("_before"),
    )


def _within(steps: str) -> Column:
    """True for documents that one of the steps down the ranking takes."""
    return F.exists(
        steps, lambda s: (F.col("_place") > s["after"]) & (F.col("_place") < s["cut"]) & (F.col("_size") <= s["most"])
    )


def _ranked(docs: DataFrame, plan: DataFrame, id_col: str, seed: int) -> DataFrame:
    """Add each document's draw and its place in the Pareto order, cut into whole numbers."""
    end = _PARTS * _PARTS
    chance = (F.shiftrightunsigned(F.col("_draw"), 11) + 0.5) / float(1 << 53)
    odds = chance / (1 - chance) * (1 - F.col("_share")) / F.col("_share")
    drawn_place = F.least(F.greatest(F.floor(odds / (1 + odds) * end), F.lit(1)), F.lit(end - 1))
    place = F.when(F.col("_share") >= 1, 0).when(F.col("_share") > 0, drawn_place).otherwise(end)
    drawn = docs.withColumn("_draw", F.xxhash64(F.col(id_col), F.lit(seed)))
    return drawn.join(plan, "_source").withColumn("_share", F.col("_level") * F.col("_merit")).withColumn("_place", place.cast("long"))


def mix_sources(
    docs: DataFrame,
    size: Column,
    source_col: str = "source",
    id_col: str = "doc_id",
    weights: Sequence[float] = (1, 2, 3),
    most: float = 3.0,
    seed: int = 42,
    merit: Column | None = None,
) -> DataFrame:
    """Add ``size``, ``source_size``, ``target`` and ``copies`` to every row.

    ``copies`` (0 to ``most``) says how often the mix takes the document. The
    words taken from a source differ from its target by a small part of one
    document, or by a millionth of the source if that is more; the gap is larger
    only where every document short enough for it is already taken. Where only some
    of a source's documents get a further copy, a document's chance is proportional
    to its ``merit`` (rounded to the nearest eighth of a doubling, and to 40
    doublings; 1 if not given, null, not finite or not above 0), up to certainty. Draws depend on
    the id and the seed alone, so reruns agree; rows repeated with their id are
    taken or left together. Null sources form one source, rows of size 0 weigh
    nothing, an empty table gives no rows, and input columns with one of the
    four names are replaced.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    key = F.coalesce(F.concat(F.lit("="), F.col(source_col).cast("string")), F.lit(""))
    given = F.lit(1.0) if merit is None else merit.cast("double")
    usable = F.when((given > 0) & (given < float("inf")), given).otherwise(1.0)
    sized = docs.select(
        F.struct("*").alias("row"),
        F.col(id_col).alias("_id"),
        key.alias("_source"),
        size.cast("long").alias("_size"),
        F.pow(F.lit(2.0), F.round(F.greatest(F.least(F.log2(usable), F.lit(40.0)), F.lit(-40.0)) * 8) / 8).alias("_merit"),
    )
    sizes = sized.drop("row").checkpoint()

    def small(table: DataFrame) -> DataFrame:
        """One row a source: broadcast while that is a bounded number of rows."""
        return F.broadcast(table) if table.count() <= MOST_BROADCAST_SOURCES else table

    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    plan = source_targets(sizes, weights, most).withColumn("_whole", F.floor(rate + 1e-12).cast("int"))
    plan = plan.withColumn("_wanted", F.greatest(F.lit(0.0), F.col("target") - F.col("_whole") * F.col("source_size")))
    end = _PARTS * _PARTS
    state = draw_levels(sizes, plan).withColumns(
        {
            "_open": F.col("_level") > 0,
            "_after": F.lit(-1).cast("long"),
            "_gap": F.col("_wanted"),
            "_steps": F.array().cast(_STEPS),
            "_best_steps": F.array().cast(_STEPS),
            "_best_last": F.lit(None).cast("long"),
            "_best_miss": F.col("_wanted"),
        }
    ).checkpoint()
    while not (going := state.where("_open")).isEmpty():
        ranked = _ranked(sizes, small(going), "_id", seed).where(
            (F.col("_place") > F.col("_after")) & (F.col("_place") < end) & (F.col("_size") <= F.col("_gap"))
        )
        coarse = _cut(ranked, F.floor(F.col("_place") / _PARTS), "_gap").select(
            "_source", F.col("_part").alias("_coarse"), F.col("_before").alias("_early")
        ).checkpoint()
        inside = ranked.join(small(coarse), "_source").where(F.floor(F.col("_place") / _PARTS) == F.col("_coarse"))
        fine = _cut(inside.withColumn("_rest", F.col("_gap") - F.col("_early")), F.col("_place"), "_rest")
        cut = F.coalesce("_part", F.lit(end).cast("long"))
        step = F.struct(F.col("_after").alias("after"), cut.alias("cut"), F.col("_gap").alias("most"))
        cuts = going.join(coarse, "_source", "left").join(fine, "_source", "left").withColumns(
            {
                "_after": cut,
                "_gap": F.col("_gap") - F.coalesce("_early", F.lit(0)) - F.coalesce("_before", F.lit(0)),
                "_steps": F.concat("_steps", F.array(step)),
            }
        ).select(*state.columns).checkpoint()

        # One more document may end nearer to the target, also beyond it.
        miss = F.abs(F.col("_gap") - F.col("_size"))
        last = (
            _ranked(sizes, small(cuts), "_id", seed)
            .where(~_within("_steps") & (miss < F.col("_gap")))
            .groupBy("_source")
            .agg(F.min(F.struct(miss.alias("miss"), F.col("_draw").alias("draw"))).alias("_last"))
        )
        now = F.coalesce("_last.miss", "_gap")
        nearer = now < F.col("_best_miss")
        least = F.least(now, F.col("_best_miss"))
        # Sizes are whole numbers: nothing comes nearer than a half, and nothing fits a gap below 1.
        settled = cuts.join(last, "_source", "left").withColumns(
            {
                "_open": (F.col("_after") < end) & (F.col("_gap") >= 1) & (least > 0.5),
                "_best_steps": F.when(nearer, F.col("_steps")).otherwise(F.col("_best_steps")),
                "_best_last": F.when(nearer, F.col("_last.draw")).otherwise(F.col("_best_last")),
                "_best_miss": least,
            }
        )
        state = state.where(~F.col("_open")).unionByName(settled.select(*state.columns)).checkpoint()

    taken = _within("_best_steps") | F.coalesce(F.col("_draw") == F.col("_best_last"), F.lit(False))
    results = ("size", "source_size", "target", "copies")
    return _ranked(sized, small(state), "_id", seed).withColumns(
        {"size": F.col("_size"), "copies": F.col("_whole") + taken.cast("int")}
    ).select(*held_columns(docs, results), *results)
