"""The corpus pipeline: from raw documents to packed training sequences.

Stages run in this order, each over everything its predecessor kept: drop toxic
documents, keep one document of each near-duplicate group, replace personal data
by pseudonyms, take documents as often as the source mix wants them, and pack
the result into sequences.  Between stages the documents are written as Parquet,
so a lost executor costs a part of one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crosswalk.llm import mixing, near_duplicates, packing, pseudonyms, queries, toxicity
from crosswalk.session import scratch_path


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the classifier, trained on the folder's labels, doesn't call toxic."""
    model = toxicity.train(docs, queries.labels(spark, sf_dir))
    return toxicity.score(docs, model).where("predicted = 0").select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of every group of near-duplicates, on shingles of five words.

    Rows get a number of their own and are written with it, so that different
    texts under one ``doc_id``, or none, are different documents.
    """
    path = scratch_path(spark, "numbered-documents")
    docs.withColumn("_row", F.monotonically_increasing_id()).write.parquet(path)
    rows = spark.read.parquet(path)
    groups = near_duplicates.near_duplicates(rows.select(F.col("_row").alias("doc_id"), "text"))
    copies = groups.where("not kept").select(F.col("doc_id").alias("_row"))
    return rows.join(copies, "_row", "left_anti").select(docs.columns)


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with pseudonyms in their texts."""
    hidden = pseudonyms.pseudonymise(docs, queries.pseudonym_key(spark))
    return _measured(hidden).select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix takes them: not at all, once or repeatedly."""
    mixed = mixing.mix_sources(docs).where("copies > 0")
    copies = F.explode(F.array_repeat(F.lit(0), F.col("copies")))
    return mixed.withColumn("_copy", copies).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The pieces of all documents in sequences of 4096 tokens."""
    return packing.pack_documents(docs, queries.tokenizer_file(), queries.END_ID)


def _measured(docs: DataFrame) -> DataFrame:
    """``docs`` with ``n_chars``, if there is one, in line with the text."""
    return docs.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else docs


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", hide_personal_data),
    ("source_mix", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    docs = queries.documents(spark, sf_dir)
    for name, stage in STAGES:
        path = scratch_path(spark, f"pipeline-{name}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
