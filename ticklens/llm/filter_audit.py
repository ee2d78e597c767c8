"""Audit how document filters interact: what each one removes in every possible order.

A filter chain removes a document at the first filter that it fails, so what a
filter removes depends on the filters before it. Documents are reduced to
counts per mask of failed filters. In lexicographic order, the permutations
that start with the same filters have consecutive ranks. A mask's documents
are removed at step k exactly in the permutations that start with k - 1
filters it passes and one it fails: one interval of ranks per such start. Each
interval adds its count at its first rank and takes it off behind its last; a
running sum over the ranks then gives what every step of every order removes.
"""

from __future__ import annotations

from itertools import permutations
from math import factorial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticklens.llm.scratch import written

FILTERS = "ABCDE"
LEAST_WORDS = 100
LEAST_DISTINCT_PERCENT = 80
MOST_CAPITALS_PERCENT = 10
MARKS = "[#$%&*|]"
_SPACES = r"[\x20\x09-\x0D]+"


def removal_intervals(filters: int) -> list[tuple[int, int, int, int]]:
    """For each mask of failed filters: the ranks at which a step removes its documents.

    Rows are (mask, step, first rank, rank behind the last); bit k of a mask
    stands for filter k. A start's first rank is its Lehmer code read in the
    factorial number system.
    """
    found = []
    for mask in range(1, 1 << filters):
        fails = [k for k in range(filters) if mask >> k & 1]
        passes = [k for k in range(filters) if not mask >> k & 1]
        for step in range(1, len(passes) + 2):
            length = factorial(filters - step)
            for before in permutations(passes, step - 1):
                for last in fails:
                    start = (*before, last)
                    first = sum(sum(x < place for x in range(filters) if x not in start[:k]) * factorial(filters - 1 - k)
                                for k, place in enumerate(start))
                    found.append((mask, step, first, first + length))
    return found


def failed_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Per row of ``docs``: its ``part``, the ``mask`` of filters it fails, and whether it is ``good`` or ``toxic``.

    Filter A fails texts of few words, B those that repeat their words, C those
    with many capitals, D those with certain marks, and E copies: texts that
    equal the text of a smaller ``doc_id``, wherever that one is.

    A null text counts as empty, a null ``lang`` as the part ''. Rows without
    ``doc_id`` are nobody's copies and have no label. Rows that share an id and
    its text are no copies of each other. Several labels of one id count
    together: one that says good or toxic suffices.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    words = F.array_remove(F.split("whole", _SPACES), "")
    capitals = F.length(F.regexp_replace("whole", "[^A-Z]+", ""))
    read = docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                       F.coalesce(F.col("lang").cast("string"), F.lit("")).alias("part"), text.alias("whole"))
    fails = [F.size("words") < LEAST_WORDS,
             100 * F.size(F.array_distinct("words")) < LEAST_DISTINCT_PERCENT * F.size("words"),
             100 * capitals.cast("long") > MOST_CAPITALS_PERCENT * F.length("whole").cast("long"),
             F.col("whole").rlike(MARKS)]
    bits = sum((F.when(failed, 1 << k).otherwise(0) for k, failed in enumerate(fails)), F.lit(0))
    # Texts are compared by a cryptographic hash, so no text is shuffled.
    seen = written(read.withColumn("words", words)
                   .select("doc_id", "part", bits.alias("bits"), F.unhex(F.sha2("whole", 256)).alias("digest")),
                   "failed-filters")

    originals = (seen.where("doc_id is not null").groupBy("digest").agg(F.min("doc_id").alias("doc_id"))
                 .withColumn("original", F.lit(True)))
    marked = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.max(F.coalesce(F.col("quality") == 1, F.lit(False))).alias("good"),
        F.max(F.coalesce(F.col("toxic") == 1, F.lit(False))).alias("toxic"))
    # The first join is on the id as well, so a text with many copies is no hot key.
    copied = F.col("doc_id").isNotNull() & F.col("original").isNull()
    return (seen.join(originals, ["doc_id", "digest"], "left").join(marked, "doc_id", "left")
            .select("doc_id", "part", (F.col("bits") + F.when(copied, 1 << 4).otherwise(0)).alias("mask"),
                    F.coalesce("good", F.lit(False)).alias("good"), F.coalesce("toxic", F.lit(False)).alias("toxic")))


def order_audit(failed: DataFrame, filters: str = FILTERS) -> DataFrame:
    """What every filter removes at every step of every order, per part.

    ``failed`` has a row per document with ``part``, ``mask`` (bit k: fails the
    k-th of ``filters``), ``good`` and ``toxic``. One row per part, order and
    step, zeros included; ``kept`` counts after the step, ``redundant`` those
    that fail the filter but went earlier, ``unique_fails`` those that fail no
    other one, and ``shapley`` sums what the filter removes over all orders.
    An empty table gives an empty result. Made for up to six filters, since
    the result has a row for each permutation.
    """
    orders = ["".join(order) for order in permutations(filters)]
    counted = written(failed.groupBy("part", "mask").agg(
        F.count("*").alias("removed"), F.count_if("good").alias("good_lost"), F.count_if("toxic").alias("toxic_lost")),
        "mask-counts")
    measures = ["removed", "good_lost", "toxic_lost"]

    intervals = failed.sparkSession.createDataFrame(removal_intervals(len(filters)),
                                                    "mask int, step int, first int, behind int")
    ends = F.explode(F.array(F.struct(F.col("first").alias("rank"), F.lit(1).alias("sign")),
                             F.struct(F.col("behind").alias("rank"), F.lit(-1).alias("sign")))).alias("end")
    changes = (counted.join(F.broadcast(intervals), "mask").select("part", "step", *measures, ends)
               .select("part", "step", "end.rank", *((F.col(m) * F.col("end.sign")).alias(m) for m in measures)))

    def per_filter(hits) -> Column:
        """An array with the documents of the part whose mask hits each filter."""
        return F.array(*(F.sum(F.when(hits(1 << k), F.col("removed")).otherwise(0)) for k in range(len(filters))))

    parts = counted.groupBy("part").agg(
        F.sum("removed").alias("documents"),
        per_filter(lambda bit: F.col("mask").bitwiseAND(bit) != 0).alias("fails"),
        per_filter(lambda bit: F.col("mask") == bit).alias("only"))
    steps = F.explode(F.sequence(F.lit(1), F.lit(len(filters)))).alias("step")
    grid = (parts.select("part", F.explode(F.sequence(F.lit(0), F.lit(len(orders) - 1))).alias("rank"))
            .select("part", steps, "rank", *(F.lit(0).cast("long").alias(m) for m in measures)))

    up_to = Window.partitionBy("part", "step").orderBy("rank")
    removed = (changes.unionByName(grid).groupBy("part", "step", "rank").agg(*(F.sum(m).alias(m) for m in measures))
               .select("part", "step", "rank", *(F.sum(m).over(up_to).alias(m) for m in measures))
               .where(F.col("rank") < len(orders)))

    order = F.element_at(F.array(*map(F.lit, orders)), F.col("rank") + 1)
    place = F.instr(F.lit(filters), F.col("letter")).cast("int")
    so_far = Window.partitionBy("part", "rank").orderBy("step")
    return (removed.withColumn("filter_order", order)
            .withColumn("letter", F.expr("substring(filter_order, step, 1)"))
            .withColumn("gone", F.sum("removed").over(so_far))
            .withColumn("shapley", F.sum("removed").over(Window.partitionBy("part", "letter")))
            .join(parts, "part")
            .select("part", "filter_order", "step", (F.col("documents") - F.col("gone")).alias("kept"), "removed",
                    (F.element_at("fails", place) - F.col("removed")).alias("redundant"),
                    F.element_at("only", place).alias("unique_fails"), "good_lost", "toxic_lost", "shapley"))
