"""Find benchmark items inside documents by MinHash containment.

An item is short and a document may be long, so their Jaccard similarity says
little; what counts is the share of the item's five-word shingles that the
document contains. Items are partitioned by size. Each partition has its own
MinHash signature length (an item's smallest shingle hashes) and number of
signature hashes that a document must contain to be a candidate. Candidates are
verified on the shingles themselves.

An item of three or four words has no shingle. It is found where its words stand
consecutively, by runs of just that length. One or two words are everyday speech,
so such an item is found only as a whole text, unless ``least_words`` is lowered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticklens.llm.scratch import small_side, written

WIDTH = 5
PERCENT = 75
# Signature length of the largest partition; an item of no more shingles is its own signature.
SIGNATURE = 16
# A signature hash is found with a probability of at least 0.75, so that 16 of them give fewer
# than 5 hits for one true case in 25,000.
LEAST_HITS = 5
# Items of fewer words count only where they are the whole text.
LEAST_WORDS = 3


def words(text: Column) -> Column:
    """Lower-case words; every ASCII character other than letters and digits separates them."""
    return F.array_remove(F.split(F.lower(text.cast("string")), r"[\x00-/:-`{-\x7F]+"), "")


def _hashed(of: str, short_runs: list[int] = ()) -> Column:
    """Hashes of all runs of five words, or of a shorter text as one, and of all runs of the ``short_runs`` lengths."""
    size, text = F.size(of), F.col(of)

    def starts(width: int) -> Column:
        return F.sequence(F.lit(0), size - width)

    marks = (F.when(size >= WIDTH, F.transform(starts(WIDTH), lambda i: F.xxhash64(*(F.get(text, i + k)
                                                                                      for k in range(WIDTH)))))
             .when(size > 0, F.array(F.xxhash64(text))))
    # A text of fewer than five words has its own length covered already.
    shorter = [F.when(size > n, F.transform(starts(n), lambda i: F.xxhash64(F.slice(text, i + 1, n))))
               .otherwise(F.array().cast("array<bigint>")) for n in short_runs]
    return F.concat(marks, *shorter) if shorter else marks


def _spelled(of: str) -> Column:
    return F.array_distinct(
        F.when(F.size(of) >= WIDTH, F.transform(F.sequence(F.lit(1), F.size(of) - WIDTH + 1),
                                                lambda i: F.array_join(F.slice(F.col(of), i, WIDTH), " ")))
        .otherwise(F.array(F.array_join(of, " "))))


def _padded(of: str) -> Column:
    return F.concat(F.lit(" "), F.array_join(of, " "), F.lit(" "))


def leaked_texts(docs: DataFrame, benchmark: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """Texts that contain an item: ``text_key`` (MD5), ``item_id``, ``containment``."""
    items = (benchmark.select("item_id", words(F.col("text")).alias("item_words")).where("size(item_words) > 0")
             .distinct().withColumn("item_key", F.xxhash64("item_id", "item_words")))
    items = written(items.withColumn("marks", F.array_distinct(_hashed("item_words"))), "items")
    n_words = F.size("item_words")
    is_short = (n_words >= least_words) & (n_words < WIDTH)
    # At most four lengths.
    short_runs = sorted(n for n, in items.where(is_short).select(n_words).distinct().collect())
    whole = F.size("marks") <= SIGNATURE
    signatures = items.select(
        "item_key", F.explode(F.slice(F.sort_array("marks"), 1, SIGNATURE)).alias("mark"),
        F.when(whole, F.ceil(F.size("marks") * PERCENT / 100)).otherwise(LEAST_HITS).alias("least_hits"))
    signatures = small_side(written(signatures, "signatures"))

    texts = docs.select(F.md5(F.col("text").cast("string").cast("binary")).alias("text_key"),
                        words(F.col("text")).alias("doc_words"))
    hits = (texts.select("text_key", F.explode(_hashed("doc_words", short_runs)).alias("mark")).join(signatures, "mark")
            .groupBy("text_key", "item_key", "mark").agg(F.first("least_hits").alias("least_hits"))
            .groupBy("text_key", "item_key").agg(F.count("*").alias("hits"), F.first("least_hits").alias("least_hits"))
            .where("hits >= least_hits").select("text_key", "item_key"))
    hits = written(hits, "leak-candidates")

    keys = small_side(written(hits.select("text_key").distinct(), "leak-texts"))
    suspects = (texts.join(keys, "text_key").groupBy("text_key").agg(F.first("doc_words").alias("doc_words"))
                .withColumn("doc_runs", _spelled("doc_words")))
    # No broadcast hint: the items' texts may be large, and Spark knows the size of their files.
    pairs = (hits.join(items.select("item_key", "item_id", _spelled("item_words").alias("item_runs"),
                                    F.when(is_short, _padded("item_words")).alias("phrase")), "item_key")
             .join(suspects, "text_key"))
    shared = (F.when(F.col("phrase").isNotNull(), F.contains(_padded("doc_words"), F.col("phrase")).cast("int"))
              .otherwise(F.size(F.array_intersect("item_runs", "doc_runs"))))
    return written(pairs.where(100 * shared >= PERCENT * F.size("item_runs"))
                   .select("text_key", "item_id", (shared / F.size("item_runs")).alias("containment")), "leaks")


def _text_key() -> Column:
    return F.md5(F.col("text").cast("string").cast("binary"))


def contaminated(docs: DataFrame, benchmark: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """Documents that contain at least 75% of an item's shingles: ``doc_id``, ``item_id``, ``containment``.

    One row per document row and item. Null and empty texts and items match
    nothing. An item of fewer than five words is found where its words stand
    consecutively, and one of fewer than ``least_words`` only as a whole text.
    Repeated items count once, repeated documents each; a null ``doc_id`` or
    ``item_id`` is passed on. Other columns are ignored.
    """
    leaks = leaked_texts(docs, benchmark, least_words)
    return (docs.select(F.col("doc_id"), _text_key().alias("text_key")).join(small_side(leaks), "text_key")
            .select("doc_id", "item_id", "containment"))


def decontaminated(docs: DataFrame, benchmark: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """The rows of ``docs`` that contain no benchmark item, with their columns as they are."""
    leaks = small_side(written(leaked_texts(docs, benchmark, least_words).select("text_key").distinct(), "leaked"))
    return docs.join(leaks, _text_key() == leaks["text_key"], "left_anti")
