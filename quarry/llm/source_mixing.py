"""Mix sources to target weights by weighted fair queueing.

Every source puts its documents in a shuffled order.  A document's virtual finish
time is the source's words up to and including it, divided by the source's weight.
The mix takes documents in order of finish time until the word budget is spent, so
that at any point each source has had its weighted share.  A source may go round
``max_epochs`` times; once it is used up, the others share what it leaves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.shared import stored, without
from quarry.llm.words import row_key, word_count
from quarry.operators.sequence import running_totals, with_consecutive_ids


def source_targets(sizes: DataFrame, weights: list[float], share: float, max_epochs: int) -> DataFrame:
    """One row per source: ``rank``, ``weight``, ``source_size`` and ``target``.

    Sources in code-point order, null last, get the weights in turn.  The targets
    share ``share`` times all words by weight; a target stops at ``max_epochs``
    times its source's size and the rest is shared anew among the others.
    Windows without partitions run over one row per source.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    ranked = totals.withColumn("rank", F.row_number().over(by_name) - 1).withColumn(
        "weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("rank") % len(weights) + 1).cast("int")))
    # Sources fill up in order of size by weight.  The level is what one unit of
    # weight gets once all those before have stopped at their limits.
    everyone = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    filling = Window.orderBy(F.col("limit") / F.col("weight"), "rank")
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    levels = (
        ranked.withColumn("limit", F.col("source_size") * float(max_epochs))
        .withColumn("level", (F.sum("source_size").over(everyone) * share - F.coalesce(F.sum("limit").over(before), F.lit(0.0)))
                    / F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing)))
        .withColumn("open", F.col("level") * F.col("weight") < F.col("limit"))
        .withColumn("final", F.min(F.when(F.col("open"), F.struct(F.col("limit") / F.col("weight"), "rank", "level"))).over(everyone)["level"]))
    target = F.least("limit", F.coalesce(F.col("final") * F.col("weight"), F.col("limit")))
    return levels.select("source", "rank", "weight", "source_size", target.alias("target"))


def mix_sources(docs: DataFrame, weights: list[float] = (3, 1, 2), share: float = 1.5, max_epochs: int = 2,
                seed: int = 17) -> DataFrame:
    """What the mix takes of each document of ``docs`` (doc_id, text, source).

    Returns doc_id, row_key, source, size (words), source_size, target, copies (how often
    the document enters the mix, 0 to ``max_epochs``) and taken (size times
    copies), one row per input row.  Null texts have size 0; null is a source of
    its own.  Equal rows are told apart only by their place in the shuffled order,
    so the result as a set is the same in every run.
    """
    sizes = stored(docs.select("doc_id", "source", row_key(docs, "doc_id", "text").alias("row_key"),
                               word_count(F.col("text")).alias("size")), "document-sizes")
    targets = source_targets(sizes, list(weights), share, max_epochs)
    before = Window.orderBy("rank").rowsBetween(Window.unboundedPreceding, -1)
    starts = targets.withColumn("start", F.coalesce(F.sum("source_size").over(before), F.lit(0)))
    shuffled = sizes.join(starts.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of"))).drop("of")
    shuffled = shuffled.withColumn("turn", F.xxhash64(F.lit(seed), "row_key"))
    queued = running_totals(shuffled, ["rank", "turn", "doc_id"], ["size"])
    finish = (F.col("size_cum") - F.col("start") + F.col("epoch") * F.col("source_size")) / F.col("weight")
    copies = (
        queued.withColumn("place", F.col("_pos"))
        .withColumn("epoch", F.explode(F.sequence(F.lit(0), F.lit(max_epochs - 1))))
        .select("doc_id", "row_key", "source", "rank", "size", "source_size", "target", "place", "epoch", finish.alias("finish")))
    budget = sizes.agg((F.coalesce(F.sum("size"), F.lit(0)) * share).alias("budget"))  # one row
    served = running_totals(copies, ["finish", "rank", "place", "epoch"], ["size"]).join(F.broadcast(budget))
    return (
        served.groupBy("place").agg(
            *[F.first(c).alias(c) for c in ("doc_id", "row_key", "source", "size", "source_size", "target")],
            F.sum((F.col("size_cum") <= F.col("budget")).cast("int")).cast("int").alias("copies"))
        .withColumn("taken", F.col("size") * F.col("copies")).drop("place"))


def mixed_documents(docs: DataFrame, seed: int = 17, **options) -> DataFrame:
    """The rows of ``docs`` as often as the mix takes them, with the same columns.

    Rows that agree in id, text and source share what the mix takes of them: their
    copies differ by one at most.  Null texts and ids are values like others.

    In each of its rounds, a source gives its documents in shuffled order up to some
    point.  So these points, a few per source, tell how often each document is taken, and
    texts needn't be shuffled.  Only equal rows where a round ends get different numbers.
    """
    taken = stored(mix_sources(docs, seed=seed, **options).groupBy(F.col("row_key").alias("_row_key"), F.col("source").alias("_source"))
                   .agg(F.sum("copies").alias("_taken"), F.count(F.lit(1)).alias("_rows"), F.first("doc_id").alias("_id")).where("_taken > 0"), "copies-taken")
    plain = without(docs, "_key", "_n", "_place", "_copies", "_taken", "_rows", "_row_key", "_source", "_id", "_ends", "_of")
    even, each = F.col("_taken") % F.col("_rows") == 0, F.expr("_taken div _rows")
    ends = (taken.where(even).select("_source", F.struct(F.xxhash64(F.lit(seed), "_row_key"), "_id").alias("_end"), F.explode(F.sequence(F.lit(1), each)).alias("_round"))
            .groupBy("_source", "_round").agg(F.max("_end").alias("_end")).groupBy(F.col("_source").alias("_of")).agg(F.collect_list("_end").alias("_ends")))
    split = taken.where(~even).drop("_id")  # at most one group for each round of a source
    keyed = plain.withColumn("_key", row_key(plain, "doc_id", "text"))
    same = (F.col("_key") == F.col("_row_key")) & F.col("source").eqNullSafe(F.col("_source"))
    place = F.struct(F.xxhash64(F.lit(seed), "_key"), "doc_id")
    mixed = (keyed.join(F.broadcast(split), same, "left_anti").join(F.broadcast(ends), F.col("source").eqNullSafe(F.col("_of")))
             .withColumn("_copies", F.size(F.filter("_ends", lambda end: place <= end))).where("_copies > 0").select(*[f"`{c}`" for c in plain.columns], "_copies"))
    if not split.isEmpty():
        # Equal rows get consecutive numbers, so each remainder by their count comes once.
        uneven = keyed.join(F.broadcast(split), same).withColumn("_place", F.monotonically_increasing_id())
        numbered = with_consecutive_ids(uneven, ["_row_key", "_source", "_place"], "_n")
        more = (F.col("_n") % F.col("_rows") < F.col("_taken") % F.col("_rows")).cast("int")
        mixed = mixed.unionByName(numbered.withColumn("_copies", (each + more).cast("int")).where("_copies > 0").select(*[f"`{c}`" for c in plain.columns], "_copies"))
    return (mixed.withColumn("_copies", F.explode(F.sequence(F.lit(1), F.col("_copies"))))
            .select(*[f"`{c}`" for c in plain.columns]))
