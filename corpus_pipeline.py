"""The corpus pipeline: from raw documents to a clean training mix.

``run(spark, data_dir)`` applies ``STAGES`` to the ``documents`` table in turn.
Each stage takes ``(spark, docs, data_dir)`` and returns what is left of
``docs``; all but the last keep its columns. Stages work on everything their
predecessor kept, and every stage passes on rows with nulls unless its
docstring says otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticklens.llm import decontamination, language, mixing, neardup, pii
from ticklens.llm.jobs import table
from ticklens.llm.scratch import small_side, written


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop texts without letters and those that are like no language in the ``lang`` column.

    Without any labelled text there is nothing to compare with, and all rows stay.
    """
    model = language.fit_languages(docs)
    if not len(model.centroids):
        return docs
    rows = docs.select(F.struct("*").alias("row"), "text")
    return language.identify(rows, model).where("not lang_rejected").select("row.*")


def one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates.

    Rows that share an id count as one document and are reduced to one row.
    Rows without an id are compared with each other only, by their whole text.
    """
    found = written(neardup.near_duplicates(docs).groupBy(F.col("doc_id").alias("id"))
                    .agg(F.max("kept").alias("kept"), F.count("*").alias("rows")), "duplicate-ids")

    def having(ids: DataFrame, how: str, rows: DataFrame) -> DataFrame:
        ids = small_side(written(ids.select("id"), "ids"))
        return rows.join(ids, rows["doc_id"] == ids["id"], how)

    left = having(found.where("id is not null and not kept"), "left_anti", docs)
    repeated = found.where("id is not null and kept and rows > 1")
    if not repeated.isEmpty():
        left = having(repeated, "left_anti", left).unionByName(
            having(repeated, "left_semi", left).dropDuplicates(["doc_id"]))
    if not found.where("id is null").isEmpty():
        left = left.where("doc_id is not null").unionByName(left.where("doc_id is null").dropDuplicates(["text"]))
    return left


def without_benchmarks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain an item of the ``benchmark`` table."""
    return decontamination.decontaminated(docs, table(spark, data_dir, "benchmark"))


def without_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data in every text by its kind."""
    return pii.redacted(docs)


def source_mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Order the documents into a mix of their sources; ``taken`` says how many words of each to use."""
    return mixing.mixed(docs)


STAGES = [
    ("language", known_language),
    ("near_duplicates", one_of_each),
    ("decontamination", without_benchmarks),
    ("personal_data", without_personal_data),
    ("mixing", source_mix),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table; each result is written before the next stage reads it."""
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), name)
    return docs
