"""Mix sources to target weights by weighted fair queueing.

The documents of a source queue in shuffled order. A document's virtual finish
time is the number of words its source has sent when it ends, divided by the
source's weight. Serving all queues in the order of finish time gives every
source its share of any prefix, and the mix ends where the word budget does. A
source that runs out may queue a second time; after that its share goes to the
others by weight, since they are served on until the budget is spent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticklens.llm.scratch import small_side, written

WEIGHTS = (3, 1, 2)
BUDGET_SHARE = 1.5
MOST_PASSES = 2
# Queues are summed in so many pieces, so that no task handles a whole source.
PIECES = 4096
ADDED = ("size", "source_size", "target", "taken", "finish", "second_finish")


def source_targets(sizes: DataFrame) -> DataFrame:
    """Words to take from each source, from a table of ``source`` and ``source_size``.

    Sources by code point, null last, have the weights 3, 1, 2, repeating. The
    mix ends at virtual time T, where the budget is spent; a source has sent
    weight * T words by then, or all it has. With sources sorted by when they
    run out, T is the largest of the times that follow from assuming that the
    first k sources have run out.
    """
    ranks = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, WEIGHTS)), (F.row_number().over(ranks) - 1) % len(WEIGHTS) + 1)
    most = MOST_PASSES * F.col("source_size")
    by_end = Window.orderBy(most / F.col("weight"), "source")
    sent = F.coalesce(F.sum(most).over(by_end.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    active = F.sum("weight").over(by_end.rowsBetween(0, Window.unboundedFollowing))
    everything = Window.partitionBy()
    budget = BUDGET_SHARE * F.sum("source_size").over(everything)
    return (sizes.withColumn("weight", weight)
            .withColumn("ends", (budget - sent) / active)
            .withColumn("ends", F.max("ends").over(everything))
            .select("source", "source_size", "weight",
                    F.least(most.cast("double"), F.col("weight") * F.col("ends")).alias("target")))


def fair_queue(docs: DataFrame) -> DataFrame:
    """Queue all documents; adds the columns ``ADDED`` to ``docs``.

    ``size`` counts words between ASCII white space, ``target`` is how many
    words the mix takes from the document's source, ``taken`` how many it takes
    from this document (up to twice its size) and ``finish`` its virtual finish
    time. The last document of a source is taken in part, so that a source's
    sum meets its target to the word. Rows come in the order of ``finish``.

    A document that is used twice has the finish time of its second use, of
    ``taken - size`` words, in ``second_finish``; it is null for all others.
    The whole mix is in order when every use stands at its own finish time.

    A null text has no words and takes part with size 0. Rows without a source
    form a source of their own. Repeated rows queue separately, and the result
    depends on the rows alone, not on their order. Columns of ``docs`` that
    have one of the added names are replaced.
    """
    words = F.coalesce(F.regexp_count(F.col("text").cast("string"), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0))
    # Separate columns, not one struct: those the caller does not use, such as the text, are then not shuffled.
    kept = {f"kept_{k}": c for k, c in enumerate(docs.columns) if c not in ADDED}
    sized = docs.select(*(F.col(f"`{c}`").alias(k) for k, c in kept.items()),
                        F.col("source").cast("string").alias("source"),
                        words.cast("long").alias("size"), F.xxhash64("doc_id", F.lit("mix")).alias("place"))
    piece = F.shiftrightunsigned("place", 64 - PIECES.bit_length() + 1).cast("int")
    sized = sized.withColumn("piece", piece)

    sums = written(sized.groupBy("source", "piece").agg(F.sum("size").alias("piece_size")), "piece-sizes")
    targets = source_targets(sums.groupBy("source").agg(F.sum("piece_size").alias("source_size")))
    targets = small_side(written(targets, "source-targets").withColumnRenamed("source", "named"))
    earlier = Window.partitionBy("source").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    sums = small_side(written(sums.select(F.col("source").alias("of"), F.col("piece").alias("at"),
                                          F.coalesce(F.sum("piece_size").over(earlier), F.lit(0)).alias("earlier")),
                              "queue-pieces"))
    within = Window.partitionBy("source", "piece").orderBy("place", "size").rowsBetween(Window.unboundedPreceding, 0)
    queued = (sized.withColumn("sent", F.sum("size").over(within))
              .join(sums, F.col("source").eqNullSafe(F.col("of")) & (F.col("piece") == F.col("at")))
              .join(targets, F.col("source").eqNullSafe(F.col("named")))
              .withColumn("sent", F.col("sent") + F.col("earlier")))
    left = F.round("target").cast("long") - F.col("sent") + F.col("size")
    taken = sum((F.greatest(F.lit(0), F.least("size", left - k * F.col("source_size")))
                 for k in range(MOST_PASSES)), F.lit(0))
    return (queued.select(*(F.col(k).alias(c) for k, c in kept.items()), "size", "source_size", "target",
                          taken.cast("long").alias("taken"),
                          (F.col("sent") / F.col("weight")).alias("finish"),
                          F.when(taken > F.col("size"), (F.col("sent") + F.col("source_size")) / F.col("weight"))
                          .alias("second_finish"))
            .orderBy("finish"))


def mixed(docs: DataFrame) -> DataFrame:
    """The documents of the mix by first use; ``taken`` says how many words of each to use.

    Second uses have their place in the mix in ``second_finish``.
    """
    return fair_queue(docs).where("taken > 0")
