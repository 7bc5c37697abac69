"""Mix documents of several sources so that each source gives its share of words.

Entropy balancing: among all ways to repeat documents that meet every source's
target of words, take the one closest (in relative entropy) to using each
document once. Its rates are ``exp(tilt * size)``, at most ``max_copies``, with
one tilt per source. The tilts solve the convex dual problem; Newton's method
finds them with one distributed aggregation per step over (source, size)
counts. Rates are then rounded to whole copies so that the errors cancel out
along the documents of a source.

All steps are DataFrame expressions. Sums are taken over decimals and whole
numbers, which do not depend on the order of rows, so reruns agree.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from proteodelta.sources.storage import materialize

#: Sources up to this number are broadcast to the tasks; more are joined by shuffle.
BROADCAST_SOURCES = 50_000
NEWTON_STEPS = 60
#: Newton's method ends when every source is this near to its target.
TOLERANCE = 1e-6
#: Documents of a source are dealt to this many buckets within a size class.
BUCKETS = 64
#: Fractions of a copy are counted in units of 2 ** -UNIT_BITS.
UNIT_BITS = 30

_EXACT = "decimal(38,9)"


def word_count(text: str):
    """Column: the number of words between white space; 0 for null."""
    return F.coalesce(F.regexp_count(F.col(text).cast("string"), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def share_targets(totals: DataFrame, weights: Sequence[float], ratio: float, max_copies: int) -> DataFrame:
    """Adds ``target`` to (source, source_size): each source's words in the mix.

    Sources in code-point order, null last, take the ``weights`` in turn and share
    ``ratio`` times all words by them. No target exceeds ``max_copies`` times its
    source's size; what is above goes to the others by weight.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.row_number().over(order) - 1) % len(weights) + 1)
    cap = F.col("source_size") * max_copies
    filled = Window.orderBy("level", F.col("source").asc_nulls_last())
    rows = totals.select("*", weight.alias("weight")).withColumn("level", cap / F.col("weight"))
    # If all sources before this one are full, the rest share what is left at this level.
    before = F.coalesce(F.sum(cap).over(filled.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    open_weight = F.sum("weight").over(filled.rowsBetween(0, Window.unboundedFollowing))
    everything = Window.partitionBy()
    rows = rows.withColumn("fair", (F.sum("source_size").over(everything) * ratio - before) / open_weight)
    level = F.max(F.when(F.col("fair") <= F.col("level"), F.col("fair"))).over(everything)
    target = F.least(cap.cast("double"), F.coalesce(level, F.lit(float("inf"))) * F.col("weight"))
    return rows.select("source", "source_size", target.alias("target"))


def _tilts(sizes: DataFrame, targets: DataFrame, max_copies: int) -> DataFrame:
    """(key, unit, tilt) per source: rates exp(tilt * size / unit) meet its target."""
    few = targets.count() <= BROADCAST_SOURCES
    small = F.broadcast if few else (lambda df: df)
    state = materialize(
        targets.where((F.col("target") > 0) & (F.col("target") < F.col("source_size") * max_copies)).select(
            "key",
            "target",
            (F.col("source_size") / F.col("documents")).alias("unit"),
            F.lit(0.0).alias("tilt"),
            F.lit(float("-inf")).alias("low"),
            F.lit(float("inf")).alias("high"),
        )
    )
    for _ in range(NEWTON_STEPS):
        x = F.col("size") / F.col("unit")
        rate = F.least(F.exp(F.col("tilt") * x), F.lit(float(max_copies)))
        words = F.col("documents") * F.col("size") * rate
        sums = (
            sizes.join(small(state), "key")
            .groupBy("key")
            .agg(
                F.sum(words.cast(_EXACT)).cast("double").alias("taken"),
                F.sum(F.when(rate < max_copies, words * x).otherwise(0.0).cast(_EXACT)).cast("double").alias("slope"),
            )
        )
        # Newton's step on log(words), which is nearly straight; bisection guards it.
        low = F.when(F.col("taken") < F.col("target"), F.col("tilt")).otherwise(F.col("low"))
        high = F.when(F.col("taken") >= F.col("target"), F.col("tilt")).otherwise(F.col("high"))
        step = F.col("tilt") - F.log(F.col("taken") / F.col("target")) * F.col("taken") / F.col("slope")
        inside = (F.col("slope") > 0) & (F.col("taken") > 0) & (step > F.col("new_low")) & (step < F.col("new_high"))
        middle = (
            F.when(F.col("new_low") == float("-inf"), F.col("new_high") * 2 - 1)
            .when(F.col("new_high") == float("inf"), F.col("new_low") * 2 + 1)
            .otherwise((F.col("new_low") + F.col("new_high")) / 2)
        )
        near = F.abs(F.col("taken") - F.col("target")) <= TOLERANCE * F.col("target")
        state = materialize(
            state.join(small(sums), "key")
            .select("*", low.alias("new_low"), high.alias("new_high"), near.alias("near"))
            .select(
                "key",
                "target",
                "unit",
                F.when(F.col("near"), F.col("tilt")).when(inside, step).otherwise(middle).alias("tilt"),
                F.col("new_low").alias("low"),
                F.col("new_high").alias("high"),
                "near",
            )
        )
        if state.where(~F.col("near")).isEmpty():
            break
        state = state.drop("near")
    return state.select("key", "unit", "tilt")


def mix_copies(
    docs: DataFrame,
    weights: Sequence[float],
    ratio: float = 1.5,
    max_copies: int = 2,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """(id, size, source_size, target, rate, copies): one row per row of ``docs``.

    ``copies`` (0 to ``max_copies``) says how often the mix takes a document;
    ``target`` is its source's share as in ``share_targets``. A null source is a
    source of its own. Null and empty texts have size 0 and one copy where their
    source is not empty of words, else none. Repeated rows count as documents of
    their own. Other columns are not read.
    """
    sized = materialize(
        docs.select(
            F.col(id_col).alias("id"),
            F.col(source_col).cast("string").alias("source"),
            F.coalesce(F.concat(F.lit("="), F.col(source_col).cast("string")), F.lit("")).alias("key"),
            word_count(text_col).alias("size"),
        )
    )
    sizes = materialize(sized.groupBy("key", "source", "size").agg(F.count(F.lit(1)).alias("documents")))
    totals = sizes.groupBy("key", "source").agg(
        F.sum(F.col("size") * F.col("documents")).alias("source_size"), F.sum("documents").alias("documents")
    )
    shares = share_targets(totals.select("source", "source_size"), weights, ratio, max_copies)
    targets = materialize(totals.join(shares.select(F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("key"), "target"), "key"))
    small = F.broadcast if targets.count() <= BROADCAST_SOURCES else (lambda df: df)
    plan = targets.join(_tilts(sizes, targets, max_copies), "key", "left").select("key", "source_size", "target", "unit", "tilt")
    rate = (
        F.when(F.col("target") <= 0, 0.0)
        .when(F.col("tilt").isNull(), float(max_copies))
        .otherwise(F.least(F.exp(F.col("tilt") * F.col("size") / F.col("unit")), F.lit(float(max_copies))))
    )
    rated = sized.join(small(plan), "key").withColumn("rate", rate)
    # Along the documents of a source, large ones first, a copy is added whenever
    # the fractions so far pass another half. Size classes and buckets keep the
    # running sums short; their totals are added up apart.
    part = F.floor((F.col("rate") - F.floor("rate")) * (1 << UNIT_BITS)).cast("long")
    cells = ["key", "shelf", "bucket"]
    dealt = rated.select(
        "*",
        part.alias("part"),
        (-F.floor(4 * F.log2(F.col("size") + 1))).alias("shelf"),
        F.pmod(F.xxhash64("id"), F.lit(BUCKETS)).alias("bucket"),
    )
    along = Window.partitionBy("key").orderBy("shelf", "bucket").rowsBetween(Window.unboundedPreceding, -1)
    before = dealt.groupBy(*cells).agg(F.sum("part").alias("cell")).select(*cells, F.coalesce(F.sum("cell").over(along), F.lit(0)).alias("before"))
    within = Window.partitionBy(*cells).orderBy(F.desc("size"), F.xxhash64("id", F.lit(1)), "id").rowsBetween(Window.unboundedPreceding, 0)
    half = 1 << (UNIT_BITS - 1)
    upto = F.col("before") + F.col("so_far") + half
    extra = F.shiftright(upto, UNIT_BITS) - F.shiftright(upto - F.col("part"), UNIT_BITS)
    counted = dealt.withColumn("so_far", F.sum("part").over(within)).join(before, cells)
    return counted.select(
        F.col("id").alias(id_col), "size", "source_size", "target", "rate", (F.floor("rate") + extra).cast("int").alias("copies")
    )


def mix(docs: DataFrame, weights: Sequence[float], id_col: str = "doc_id", **how) -> DataFrame:
    """The mix itself: the rows of ``docs``, each as often as it has copies.

    Rows that share an id are taken as often as the least of them; rows without
    an id are taken once.
    """
    copies = mix_copies(docs, weights, id_col=id_col, **how).groupBy(id_col).agg(F.min("copies").alias("_copies"))
    times = F.coalesce("_copies", F.lit(1))
    taken = docs.join(copies, id_col, "left").where(times > 0)
    return taken.withColumn("_copy", F.explode(F.sequence(F.lit(1), times))).select(docs.columns)
