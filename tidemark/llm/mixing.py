"""Mixing sources to target weights by weighted sampling without replacement.

Every source gets a share of the mixture. Where the share is larger than the
source, whole epochs of it come first; the rest is a fraction of an epoch,
filled by Efraimidis-Spirakis sampling: each document draws an exponential key
divided by its quality weight, and documents are taken in order of their keys
until the budget is used up.

The order within a source is never established as a whole. Keys are counted
in fixed intervals first; only the interval in which the budget runs out is
sorted, so a source with a third of all documents is no burden to one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.plans.store import new_workspace, write_table

C = F.col
#: Intervals in which keys are counted, per unit of their natural logarithm. Whatever its quality weight, a document
#: falls into any one interval with a probability below 0.37 / INTERVALS, so none of them can get crowded.
INTERVALS = 1 << 10


def targets(sizes: DataFrame, weights: Column, share: float = 1.0, epochs: int = 3) -> DataFrame:
    """``sizes`` (one row per source, with ``source_size``) plus ``target``, its part of the mixture.

    The mixture holds ``share`` of all sizes, dealt out by ``weights``. A
    target stops at ``epochs`` times its source's size and the excess goes to
    the others by weight, until none is above. With the sources ordered by size
    per weight, those that stop come first, so running totals give the result.
    """
    everything = Window.partitionBy()
    by_ratio = Window.orderBy("ratio", "source").rowsBetween(Window.unboundedPreceding, -1)
    ranked = (
        sizes.withColumn("weight", weights.cast("double"))
        .withColumn("most", epochs * C("source_size"))
        .withColumn("ratio", C("most") / C("weight"))
        .withColumn("left", share * F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(by_ratio), F.lit(0)))
        .withColumn("open", F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(by_ratio), F.lit(0)))
        .withColumn("level", C("left") / C("open"))
    )
    # The first source that is not full at its level fixes the level of all after it.
    first = F.min(F.when(C("level") <= C("ratio"), F.struct("ratio", "level"))).over(everything)
    return (
        ranked.withColumn("first", first)
        .withColumn("target", F.when(C("ratio") >= C("first.ratio"), C("first.level") * C("weight")).otherwise(C("most")))
        .select(*sizes.columns, "target")
    )


def mix(
    docs: DataFrame,
    size: Column,
    quality: Column,
    weight_cycle: tuple[float, ...] = (5, 2, 1),
    share: float = 1.0,
    epochs: int = 3,
    seed: int = 7,
    doc_id: str = "doc_id",
    source: str = "source",
) -> DataFrame:
    """How often the mixture takes each document: one row per input row.

    Columns: ``doc_id``, ``size``, ``source_size``, ``target`` (both of its
    source), ``copies`` and ``taken`` (size times copies). Sources are ordered by code
    point, NULL last, and weigh ``weight_cycle``, repeating. A NULL size counts
    as 0; a quality that is NULL or not positive as the least. Keys are hashes
    of id and seed, so reruns agree; rows that repeat an id share its key and
    are taken or left together. Of the document at which a source's
    budget runs out, the mixture takes just the words that still fit; its
    ``copies`` count whole ones only.
    """
    spark = docs.sparkSession
    # 53 bits of the hash make a uniform number between 0 and 1, both excluded.
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), C(doc_id)), 11) + 0.5) / float(1 << 53)
    worth = F.greatest(F.coalesce(quality.cast("double"), F.lit(0.0)), F.lit(1e-6))
    drawn = docs.select(
        C(doc_id).alias("doc_id"),
        C(source).alias("source"),
        F.coalesce(size, F.lit(0)).cast("long").alias("size"),
        (-F.log(uniform) / worth).alias("key"),
    ).withColumn("interval", F.floor(INTERVALS * F.log("key")).cast("int"))
    drawn = write_table(drawn, new_workspace(spark, "mixture-keys"))
    counted = write_table(drawn.groupBy("source", "interval").agg(F.sum("size").alias("held")), new_workspace(spark, "mixture-intervals"))
    sizes = counted.groupBy("source").agg(F.sum("held").alias("source_size"))
    position = F.row_number().over(Window.orderBy(C("source").asc_nulls_last())) - 1
    cycle = F.array(*[F.lit(float(w)) for w in weight_cycle])
    goals = targets(sizes, F.element_at(cycle, (F.pmod(position, F.lit(len(weight_cycle))) + 1).cast("int")), share, epochs)
    goals = goals.withColumn("copies", F.when(C("source_size") > 0, F.floor(C("target") / C("source_size"))).otherwise(0))
    goals = goals.withColumn("budget", F.floor("target") - C("copies") * C("source_size"))
    running = Window.partitionBy("source").orderBy("interval").rowsBetween(Window.unboundedPreceding, -1)
    before = counted.withColumn("before", F.coalesce(F.sum("held").over(running), F.lit(0)))
    plan = before.join(goals, before["source"].eqNullSafe(goals["source"])).select(
        before["source"], "interval", "held", "before", "source_size", "target", "copies", "budget"
    )
    plan = write_table(plan, new_workspace(spark, "mixture-plan"))
    last = (C("before") < C("budget")) & (C("before") + C("held") > C("budget"))
    dealt = drawn.join(
        plan.withColumnsRenamed({"source": "s", "interval": "i"}), C("source").eqNullSafe(C("s")) & (C("interval") == C("i"))
    )
    by_key = Window.partitionBy("source", "interval").orderBy("key", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    cut = dealt.filter(last).withColumn("room", C("budget") - C("before") - F.coalesce(F.sum("size").over(by_key), F.lit(0)))
    whole = dealt.filter(~last).withColumn("room", C("budget") - C("before"))
    part = F.least("size", F.greatest("room", F.lit(0)))
    copies = C("copies") + (part == C("size")).cast("long")
    return whole.unionByName(cut).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (C("copies") * C("size") + part).alias("taken"),
        copies.alias("copies"),
    )
