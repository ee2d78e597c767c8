"""Corpus jobs over a folder of tables: ``job(spark, data_dir) -> DataFrame``.

The folder holds ``documents`` (``doc_id``, ``text``, ``lang``, ``source``),
``labels``, ``benchmark``, ``pages`` and ``embeddings`` as Parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticklens.llm import (decontamination, filter_audit, language, licenses, mixing, neardup, pii, quality, toxicity,
                          vectors, warc)
from ticklens.llm.samples import held_out, labelled_sample
from ticklens.llm.scratch import small_side, written
from ticklens.session import fresh_dir


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, the near-duplicate group it belongs to and whether it is the one to keep."""
    return neardup.near_duplicates(table(spark, data_dir, "documents"))


def licence_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, the licence notices in its text and how much they restrict reuse."""
    return licenses.licence_scan(table(spark, data_dir, "documents"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, the places of personal data in its text."""
    return pii.find_personal_data(table(spark, data_dir, "documents"))


def _labelled(spark: SparkSession, data_dir: str, label: str, per_label: int) -> DataFrame:
    """Texts of a bounded sample of the labelled documents outside the held-out third.

    The sample is drawn from the narrow labels table, so that texts are not shuffled.
    """
    labels = (table(spark, data_dir, "labels").where(~held_out(folds=3, fold=1))
              .select("doc_id", label).where(F.col(label).isNotNull()))
    chosen = written(labelled_sample(labels, label, per_label), "labelled")
    return table(spark, data_dir, "documents").select("doc_id", "text").join(small_side(chosen), "doc_id")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, the quality that similar labelled documents suggest.

    A third of the ids is held out: their labels are never learned from.
    """
    apart = held_out(folds=3, fold=1)
    model = quality.fit_quality(_labelled(spark, data_dir, "quality", quality.SAMPLE_PER_LABEL))
    return (quality.quality_scores(table(spark, data_dir, "documents"), model)
            .select("doc_id", apart.alias("held_out"), "score",
                    F.when(F.col("score") >= 0.5, 1).otherwise(0).alias("predicted")))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, the likelihood of each toxicity category and whether the text counts as toxic."""
    apart = held_out(folds=3, fold=1)
    model = toxicity.fit_toxicity(_labelled(spark, data_dir, "toxic", toxicity.SAMPLE_PER_LABEL))
    return (toxicity.toxicity_scores(table(spark, data_dir, "documents"), model)
            .select("doc_id", apart.alias("held_out"), F.col("toxic").alias("score"),
                    F.when(F.col("toxic") >= 0.5, 1).otherwise(0).alias("predicted"), "insult", "contempt"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, its language by the nearest centroid. A quarter of the ids is held out."""
    apart = held_out(folds=4, fold=2)
    docs = table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    model = language.fit_languages(docs.where(~apart))
    return (language.identify(docs.select("doc_id", "text"), model)
            .select("doc_id", apart.alias("held_out"), "lang_pred", F.col("lang_score").alias("score"),
                    F.col("lang_rejected").alias("rejected")))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, how many of its words a mix of the sources by weight takes."""
    docs = table(spark, data_dir, "documents").select("doc_id", "source", "text")
    return mixing.fair_queue(docs).select("doc_id", "size", "source_size", "target", "taken")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that contain benchmark items, with the items."""
    return decontamination.contaminated(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def page_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages as WARC files in a new folder on shared storage, and list the records read back."""
    path = fresh_dir(spark, "archives")
    warc.write_archives(table(spark, data_dir, "pages"), path)
    return warc.read_archives(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type",
                                                  "refers_to")


def near_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per vector, how many near-duplicates it has and the group they form."""
    return vectors.vector_groups(table(spark, data_dir, "embeddings"))


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each of five document filters removes at every step of every order, per language."""
    docs = table(spark, data_dir, "documents")
    return filter_audit.order_audit(filter_audit.failed_filters(docs, table(spark, data_dir, "labels")))
