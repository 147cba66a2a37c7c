"""Mix sources to target weights by entropy balancing.

Every source gets a target number of words.  A document's rate, how often the
mix takes it, starts at 1.  Among all rates that meet the targets, those with
the least relative entropy to 1 are

    rate = min(cap, exp(lambda * size))

with one multiplier per source.  The multipliers solve a convex dual, which
Newton steps find: each step sums words and slopes over the table of document
sizes in Spark, and a bracket around every root keeps the steps safe.

Rates become whole copies in two moves.  Running sums of the rates, from long
documents to short ones, are rounded, which leaves a source at most about one
long document from its target; shorter documents then make up for the rest.

All of it is DataFrame code.  Sums are exact decimals, so the order in which
Spark adds them changes nothing, and equal inputs give equal mixes.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sluice.llm.storage import stored

EXACT = "decimal(38,6)"
NEAR = 1e-7  # a source is solved when its words are this close to the target, relatively
SLICE_ROWS = 100_000  # documents of one source and size that one task numbers
MOST_STEPS = 60


def word_count(text: F.Column) -> F.Column:
    """Words between spaces and the control characters 9 to 13; null has none."""
    words = F.split(F.translate(text, "\t\n\x0b\x0c\r", "     "), " ")
    return F.coalesce(F.size(F.array_remove(words, "")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], cap: float) -> DataFrame:
    """(source, source_size) with a number and a target for every source.

    Sources take the weights in turn, by code point with null last, and share
    the sum of all sizes by them.  A target stops at ``cap`` times its source's
    size; the excess goes to the others by weight.  Sources are ordered by the
    level at which they stop, so running sums tell who stops."""
    by_name, by_stop = Window.orderBy(F.asc_nulls_last("source")), Window.orderBy("stop", "nth")
    dealt = sizes.withColumn("nth", F.row_number().over(by_name) - 1)
    dealt = dealt.withColumn("weight", F.get(F.array(*(F.lit(float(w)) for w in weights)), F.col("nth") % len(weights)))
    dealt = dealt.withColumn("most", cap * F.col("source_size").cast("double")).withColumn("stop", F.col("most") / F.col("weight"))
    taken = F.coalesce(F.sum("most").over(by_stop.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    total, left = F.sum("source_size").over(Window.partitionBy()), F.sum("weight").over(by_stop.rowsBetween(0, Window.unboundedFollowing))
    dealt = dealt.withColumn("level", (total - taken) / left)
    level = F.max(F.when(F.col("stop") > F.col("level"), F.col("level"))).over(Window.partitionBy())
    return dealt.select("source", "nth", "source_size", F.least("most", F.coalesce(F.col("weight") * level, "most")).alias("target"))


def _rate(cap: float) -> F.Column:
    power = F.col("tilt") * F.col("size") / F.col("scale")
    return F.when(power < math.log(cap), F.exp(power)).otherwise(float(cap))


def solve_tilts(sizes: DataFrame, targets: DataFrame, cap: float) -> DataFrame:
    """(nth, target, scale, tilt): the multiplier of every source that has
    words.  ``sizes`` holds (nth, size, n), n documents of a size."""
    words = F.col("size") * F.col("n")
    shape = sizes.where("size > 0").groupBy("nth").agg((F.sum((words * F.col("size")).cast(EXACT)) / F.sum(words)).cast("double").alias("scale"), F.min("size").alias("least"))
    # roots lie between these tilts: a sum of exponentials is no less than that of the mean size
    share, steepest = F.log(F.col("target") / F.col("source_size")), F.col("scale") / F.col("least")
    more = F.col("target") > F.col("source_size")
    full = F.col("target") >= cap * (1 - NEAR) * F.col("source_size")
    state = targets.join(shape, "nth").select("nth", "target", "scale", F.when(full, math.log(cap) * steepest).otherwise(share).alias("tilt"), F.when(more, F.lit(0.0)).otherwise(share * steepest).alias("low"), F.when(more, math.log(cap) * steepest).otherwise(share).alias("high"), full.alias("solved"))
    state = stored(state, "tilts")
    for _ in range(MOST_STEPS):
        rate = _rate(cap)
        slope = F.when(rate < float(cap), words * rate * F.col("size") / F.col("scale")).otherwise(0.0)
        sums = sizes.join(state.where("not solved"), "nth").groupBy("nth").agg(F.sum((words * rate).cast(EXACT)).cast("double").alias("words"), F.sum(slope.cast(EXACT)).cast("double").alias("slope"))
        found = state.join(sums, "nth", "left")
        miss = F.log(F.col("words") / F.col("target"))
        low, high = F.when(miss < 0, F.col("tilt")).otherwise(F.col("low")), F.when(miss > 0, F.col("tilt")).otherwise(F.col("high"))
        # Newton on the logarithm, which is nearly straight
        step = F.col("tilt") - miss * F.col("words") / F.nullif(F.col("slope"), F.lit(0.0))
        next_tilt = F.when((step > low) & (step < high), step).otherwise((low + high) / 2)
        solved = F.col("solved") | (F.abs(miss) <= NEAR) | (high - low <= 1e-14 * F.greatest(F.abs(low), F.abs(high)))
        state = stored(found.select("nth", "target", "scale", F.when(solved, F.col("tilt")).otherwise(next_tilt).alias("tilt"), F.when(solved, F.col("low")).otherwise(low).alias("low"), F.when(solved, F.col("high")).otherwise(high).alias("high"), solved.alias("solved")), "tilts")
        if state.where("not solved").isEmpty():
            break
    return state.select("nth", "target", "scale", "tilt")


def whole_copies(sizes: DataFrame, tilts: DataFrame, cap: float) -> DataFrame:
    """(nth, size, n, rate, copies): how many copies the n documents of a size
    get together."""
    rated = sizes.join(tilts, "nth").withColumn("rate", _rate(cap))
    down = Window.partitionBy("nth").orderBy(F.desc("size"))
    upto = F.sum(F.col("n") * F.col("rate")).over(down)
    rated = rated.withColumn("upto", F.round(upto).cast("long"))
    most = F.floor(F.col("n") * F.lit(cap))
    rated = rated.withColumn("most", most).withColumn("first", F.least("most", F.col("upto") - F.coalesce(F.lag("upto").over(down), F.lit(0))))
    # one size of every power of two, the most frequent one, evens out what is left
    miss = (F.col("target") - F.sum(F.col("first") * F.col("size")).over(Window.partitionBy("nth"))).alias("miss")
    rated = rated.select("*", miss)
    coins = rated.groupBy("nth", F.floor(F.log2("size")).alias("power")).agg(F.max_by(F.struct("size", "first", "most"), F.struct("n", "size")).alias("coin"), F.first("miss").alias("miss"))
    purse = coins.groupBy("nth").agg(F.sort_array(F.collect_list("coin"), False).alias("coins"), F.first("miss").alias("miss"))  # 63 at most
    start = F.struct(F.col("miss").alias("left"), F.array().cast("array<struct<size:bigint,change:bigint>>").alias("moves"))

    def spend(state, coin):
        wanted = F.round(state["left"] / coin["size"]).cast("long")
        change = F.greatest(-coin["first"], F.least(coin["most"] - coin["first"], wanted))
        return F.struct((state["left"] - change * coin["size"]).alias("left"), F.concat(state["moves"], F.array(F.struct(coin["size"].alias("size"), change.alias("change")))).alias("moves"))

    moves = purse.select("nth", F.explode(F.aggregate("coins", start, spend)["moves"]).alias("move")).select("nth", "move.*")
    return rated.join(moves, ["nth", "size"], "left").select("nth", "size", "n", "rate", (F.col("first") + F.coalesce("change", F.lit(0))).alias("copies"))


def mix_sources(docs: DataFrame, weights: Sequence[float] = (1, 2, 3), cap: float = 3, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """Per row: the id, size (words), source_size, target (the source's
    words in the mix), taken (the row's words in the mix, repeats counted),
    copies and rate.

    ``weights`` are dealt to the sources in turn, by code point with null
    last; see ``source_targets``.  No row is taken more than ``cap`` times, 1
    at least.  Null and empty texts have no words and no copies.  Rows with
    one id are rows of their own; other columns of ``docs`` play no part."""
    if cap < 1:
        raise ValueError("cap must be 1 or more, or the sources cannot fill the mix")
    sized = stored(docs.select(F.col(id_col).alias("id"), F.col(source_col).cast("string").alias("source"), word_count(F.col(text_col).cast("string")).alias("size")), "sizes")
    counts = sized.groupBy("source", "size").agg(F.count(F.lit(1)).alias("n"))
    counts = stored(counts, "size-counts")
    targets = stored(source_targets(counts.groupBy("source").agg(F.sum(F.col("size") * F.col("n")).alias("source_size")), weights, cap), "targets")
    named = counts.join(targets.select(F.col("source").alias("of"), "nth"), F.col("source").eqNullSafe(F.col("of"))).select("nth", "size", "n")
    some = named.where("size > 0")
    copies = whole_copies(some, solve_tilts(some, targets, cap), cap)
    plan = named.select("nth", "size", F.col("n").alias("held")).join(copies.drop("n"), ["nth", "size"], "left").join(targets, "nth")
    plan = stored(plan.select(F.col("source").alias("of"), F.col("size").alias("length"), "held", "source_size", "target", F.coalesce("copies", F.lit(0)).alias("shared"), F.coalesce("rate", F.lit(1.0)).alias("rate")), "copies")

    # number the documents of one source and size, in slices where they are many
    rows = sized.join(plan, F.col("source").eqNullSafe(F.col("of")) & (F.col("size") == F.col("length")))
    rows = rows.withColumn("slice", F.pmod(F.xxhash64("id"), F.ceil(F.col("held") / SLICE_ROWS)))
    before = Window.partitionBy("source", "size").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy("source", "size", "slice").agg(F.count(F.lit(1)).alias("m")).where("slice is not null")
    starts = starts.select(F.col("source").alias("of"), F.col("size").alias("length"), F.col("slice").alias("part"), F.coalesce(F.sum("m").over(before), F.lit(0)).alias("start"))
    nth = F.row_number().over(Window.partitionBy("source", "size", "slice").orderBy(F.xxhash64("id", F.lit(1)), "id"))
    rows = rows.drop("of", "length").withColumn("row", nth)
    rows = rows.join(starts, F.col("source").eqNullSafe(F.col("of")) & (F.col("size") == F.col("length")) & (F.col("slice") == F.col("part")))
    upto = lambda k: F.expr(f"cast(({k}) as decimal(19,0)) * cast(shared as decimal(19,0)) div held")
    own = upto("start + row") - upto("start + row - 1")
    return rows.withColumn("copies", own.cast("long")).select(F.col("id").alias(id_col), "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies", "rate")
