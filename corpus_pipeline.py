"""From raw documents to a training corpus, stage by stage.

Each stage takes (spark, docs, data_dir) and returns the documents that it keeps, with
the columns of ``documents``; the last adds one. Stages are written out and read again in
between, so a lost executor costs no more than its part of one stage. Rows that share a
doc_id count as one document and stay or go together; each row without one is a document
of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridfall.llm import decontaminate, language, line_dedup, mixture, ngram_join
from gridfall.llm.runtime import rows_without_id, stored, table


@rows_without_id("doc_id")
def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold no text in any of the corpus's languages."""
    return docs.join(language.documents_with_language(docs).where("kept"), "doc_id", "left_semi")


@rows_without_id("doc_id")
def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut long passages that an earlier document holds too; drop documents with nothing else."""
    cut = line_dedup.remove_repeated_passages(docs)
    cut = cut.where((F.col("n_chunks_removed") == 0) | F.col("text").rlike(r"\S"))
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


@rows_without_id("doc_id")
def keep_one_of_similar(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies."""
    return docs.join(ngram_join.similar_groups(docs).where("doc_id = component_id"), "doc_id", "left_semi")


@rows_without_id("doc_id")
def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents with passages of benchmark items."""
    found = decontaminate.contamination(docs, table(spark, data_dir, "benchmark"))
    return docs.join(found.where("not contaminated"), "doc_id", "left_semi")


@rows_without_id("doc_id")
def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources meet their weights; ``copy`` numbers the repeats."""
    taken = mixture.mix(docs).groupBy("doc_id").agg(F.max("copies").alias("copies")).where("copies > 0")
    return docs.join(taken, "doc_id").select(*[docs[c] for c in docs.columns], F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))).alias("copy"))


STAGES = [
    ("language", keep_known_languages),
    ("repeated passages", cut_repeated_passages),
    ("near copies", keep_one_of_similar),
    ("benchmark passages", drop_benchmark_passages),
    ("source mixture", mix_sources),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``."""
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
