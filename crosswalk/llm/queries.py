"""The corpus jobs over a folder of tables, each ``(spark, folder) -> DataFrame``.

Every job reads its whole table, applies one operator with the settings used in
production and reports one row per document, vector or piece.
"""

from __future__ import annotations

import os
import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crosswalk.llm import decontamination, language_model, long_matches, mixing, near_duplicates, packing, periodic_runs, prefix_trie, pseudonyms, quality, sharding, toxicity, vectors
from crosswalk.llm.words import word_count

# The tokenizer that training uses, in the folder $TOKENIZER_DIR, and the id
# that ends a document.
TOKENIZER = "word_bpe_49k.json"
END_ID = 2
# The session setting that holds the secret key of pseudonyms.
PSEUDONYM_KEY = "spark.crosswalk.pseudonymKey"


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def labels(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/labels.parquet")


def held_out() -> Column:
    """Whether a document is kept from training, to measure the classifier on."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))


def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Deal all documents into 40 shards of equal row counts, in random order."""
    text = F.coalesce("text", F.lit(""))
    rows = documents(spark, folder).select(
        "doc_id",
        (F.octet_length(text) + 16).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"),
    )
    return sharding.shard_rows(rows, shards=40).select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def mix_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document the source mix takes."""
    rows = documents(spark, folder).select("doc_id", "source", word_count(F.col("text")).alias("words"))
    mixed = mixing.mix_sources(rows, size=F.col("words"))
    return mixed.select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source", "copies"
    )


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where every piece of every tokenised document lies in the training sequences."""
    pieces = packing.pack_documents(documents(spark, folder), tokenizer_file(), END_ID)
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def deduplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document, on shingles of two words."""
    return near_duplicates.near_duplicates(documents(spark, folder), shingle_words=2)


def clean_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The figures and the verdict of line-first cleaning for every document."""
    return quality.clean_lines(documents(spark, folder).select("doc_id", "text")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "n_bad_lines",
    )


def pseudonym_key(spark: SparkSession) -> str:
    """The key in the session's settings; without one, a random key that holds for this session."""
    key = spark.conf.get(PSEUDONYM_KEY, None)
    if not key:
        key = secrets.token_hex(32)
        spark.conf.set(PSEUDONYM_KEY, key)
    return key


def pseudonymise_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with personal data replaced by pseudonyms of the same format."""
    rows = documents(spark, folder).select("doc_id", "text")
    return pseudonyms.pseudonymise(rows, pseudonym_key(spark))


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document, learnt from the labels that aren't held out."""
    docs = documents(spark, folder).select("doc_id", "text")
    model = toxicity.train(docs, labels(spark, folder).where(~held_out()))
    scored = toxicity.score(docs, model)
    return scored.select("doc_id", held_out().alias("held_out"), "score", "predicted")


def link_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The links and the near-duplicate group of every embedding."""
    return vectors.near_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))


def score_language(spark: SparkSession, folder: str) -> DataFrame:
    """The probability of every document under a model of those that aren't held out."""
    docs = documents(spark, folder).select("doc_id", "text")
    apart = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2, F.lit(False))
    texts = language_model.store_texts(docs, learn=~apart)
    scored = language_model.score_texts(texts, language_model.train(texts))
    return scored.select("doc_id", apart.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def remove_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages of 100 bytes that occur earlier."""
    cleaned = long_matches.remove_repeats(documents(spark, folder))
    return cleaned.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("text", 256).alias("kept_sha256"))


def mark_benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document lies in passages of the benchmark, and of which items."""
    docs = documents(spark, folder).select("doc_id", "text")
    found = decontamination.find_benchmark(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def periodic_run_report(docs: DataFrame) -> DataFrame:
    """The longest run of every document, and digests of all runs and of the collapsed text."""
    found = periodic_runs.collapse_runs(docs.select("doc_id", "text"))
    # Of runs of one length the earliest counts, then the one with the smallest period.
    rank = lambda run: F.struct(run["length"].alias("length"), (-run["start"]).alias("s"), (-run["period"]).alias("p"))
    line = lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n"))
    longest = F.col("longest")
    return found.withColumn("longest", F.array_max(F.transform("runs", rank))).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-longest["s"]).alias("start"),
        longest["length"].alias("length"),
        (-longest["p"]).alias("period"),
        F.floor(1000 * longest["length"] / -longest["p"]).cast("long").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform("runs", line), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed_text", 256).alias("collapsed_sha256"),
    )


def prefix_trie_report(turns: DataFrame, heads: DataFrame) -> DataFrame:
    """Every shared beginning of the conversations: who shares it and what that saves."""
    trie = prefix_trie.prefix_trie(turns, heads)
    nothing = F.sha2(F.lit(""), 256)
    return trie.nodes.join(prefix_trie.ends_digests(trie.ends), "node", "left").select(
        "conv_id",
        "depth",
        "parent_conv_id",
        "n_convs",
        "n_children",
        "n_leaves",
        F.col("saved_chars").alias("saved_tokens"),
        F.coalesce("sha256", nothing).alias("ends_sha256"),
    )
