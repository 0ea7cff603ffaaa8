"""The text operators applied to a folder of Parquet tables.

Each function takes ``(spark, tables_dir)`` and covers the whole table.  ``documents`` has
``doc_id, text, lang, source``, ``labels`` has ``doc_id, quality``, ``benchmark`` has ``item_id,
text`` and ``embeddings`` has ``vec_id, embedding``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorflow.llm import chat, contamination, language, mixing, neighbours, pseudonyms, quality, repeats, secrets, simhash, token_counts, vector_codes
from sensorflow.llm.storage import stored
from sensorflow.llm.training import held_out
from sensorflow.sources import read_table

#: From this score on a text counts as good.
GOOD = 0.7
#: Longest text, in tokens, that fits a training sequence.
MAX_TOKENS = 1024


def pseudonym_key() -> str:
    """The secret behind pseudonyms, from the environment; the default is public and for trials only."""
    return os.environ.get("SENSORFLOW_PSEUDONYM_KEY", "public example key")


def without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without 20-word sequences that occur earlier, as a digest."""
    kept = repeats.without_repeats(read_table(spark, tables_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document comes from benchmark items, and from which."""
    found = contamination.contamination(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    items = F.array_sort(F.transform("items", lambda i: i.cast("string")))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"), "contaminated")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quality score for each document, learnt from three quarters of the labelled ones."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, tables_dir, "labels")
    model = quality.trained(docs, labels.where(~held_out(F.col("doc_id"))))
    return quality.with_quality(docs, model).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words a mix of all sources takes of each document."""
    docs = read_table(spark, tables_dir, "documents")
    sizes = stored(docs.select("doc_id", "source", mixing.word_count(F.col("text")).alias("size")), "sizes")
    return mixing.mixed_by_weight(sizes).select("doc_id", "size", "source_size", "target", "taken")


def linked_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate embeddings: links and component of each vector."""
    return neighbours.linked_vectors(read_table(spark, tables_dir, "embeddings"))


def formatted_conversations(turns: DataFrame) -> DataFrame:
    """Digests of each conversation's turns and learnt text, read back from its formatted text."""
    chats = chat.read_back(chat.formatted(turns))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return chats.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
                        F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
                        F.length("formatted").cast("long").alias("formatted_chars"), "valid")


def pseudonymised_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents with pseudonyms for personal numbers, dates and addresses."""
    return pseudonyms.pseudonymised(read_table(spark, tables_dir, "documents"), pseudonym_key())


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of each document by the byte-level vocabulary in the folder ``TOKENIZER_DIR``."""
    counts = token_counts.with_token_counts(read_table(spark, tables_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return counts.withColumn("over_limit", F.col("n_tokens") > MAX_TOKENS)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of each document, learnt from three quarters of those that name theirs."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    network = language.trained(docs.where(~held_out(F.col("doc_id"))))
    return language.languages(docs.select("doc_id", "text"), network).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint and group of near copies of each document."""
    return simhash.near_duplicates(read_table(spark, tables_dir, "documents"))


def compressed_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The code of each embedding, its error, and the error of all embeddings with its label."""
    rows = read_table(spark, tables_dir, "embeddings").select("vec_id", "label", "embedding")
    books = vector_codes.trained(rows)
    coded = vector_codes.with_group_error(stored(vector_codes.with_codes(rows, books), "codes"), "label", total_col="label_error")
    return coded.select("vec_id", "code", "error", "label_error", F.lit(vector_codes.digest(books)).alias("codebooks_sha256"))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number and places of the secrets in each document."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = secrets.with_secrets(docs, secrets.trained(secrets.labelled_samples(docs)))

    def places(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of_kind(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")

    return found.select("doc_id", *[of_kind(kind).alias(f"n_{kind}") for kind in secrets.KINDS[:3]],
                        F.sha2(places(F.filter("secrets", lambda s: s["kind"] != "random")), 256).alias("base_sha256"), places(F.col("secrets")).alias("spans"))
