"""From raw documents to a training mix.

``STAGES`` lists the steps in order.  Each takes ``(spark, docs, tables_dir)`` and returns a
DataFrame, which ``run`` writes as Parquet and reads again for the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorflow.llm import contamination, language, mixing, pseudonyms, simhash
from sensorflow.llm.queries import pseudonym_key
from sensorflow.llm.storage import stored
from sensorflow.llm.training import held_out
from sensorflow.sources import read_table

#: From this probability on, a text that seems to be in no language is rejected.
CERTAIN = 0.8


def known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents in some language, or in several.

    Null texts and those without a letter go, and so do texts that the network takes for letters in
    random order.  Texts of which it isn't certain stay, such as very short ones.  If no document
    names its language, there is nothing to learn from, and every text with a letter stays.
    """
    network = language.trained(docs.where(~held_out(F.col("doc_id"))), reject=True)
    if network is None:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    rows = language.languages(docs, network, lang_col="_lang", score_col="_score")
    rejected = (F.col("_lang") == language.UNKNOWN) | ((F.col("_lang") == language.NO_LANGUAGE) & (F.col("_score") >= CERTAIN))
    return rows.where(~rejected).select(*docs.columns)


def one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.without_near_duplicates(docs)


def clean_of_benchmarks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that don't hold benchmark passages to speak of."""
    return contamination.without_contaminated(docs, read_table(spark, tables_dir, "benchmark"))


def without_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with pseudonyms for personal data."""
    return pseudonyms.pseudonymised(docs, pseudonym_key(), count_col="_replaced").drop("_replaced")


def training_mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents as often as the target weights of their sources ask for."""
    return mixing.mixed_texts(docs)


STAGES = [
    ("language", known_languages),
    ("near_duplicates", one_of_each),
    ("benchmarks", clean_of_benchmarks),
    ("personal_data", without_personal_data),
    ("mix", training_mix),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name)
    return docs
