"""A corpus pipeline: from raw documents to encoded training text.

Each stage takes (spark, docs, folder) and gives the documents that go on.  The result of a
stage is written before the next one reads it, so a lost executor costs one stage at most.

An empty table passes through every stage.  Rows that repeat an id are one document: the stages that
look for copies and benchmark items keep or drop them together.  A row without an id is kept by these
two, whatever it holds, since nothing can refer to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablewise.llm import decontamination, language, near_duplicates, pseudonyms, sentence_pieces
from tablewise.session import workspace


def known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents in which no language is recognised; a null text and one without letters go too."""
    return language.in_known_languages(docs)


def distinct_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies: the one with the smallest id."""
    return near_duplicates.one_of_each_class(docs)


def without_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that hold an item of the benchmark."""
    return decontamination.without_leaks(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def without_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data by pseudonyms; all rows stay, and a null text stays null."""
    return pseudonyms.without_personal_data(docs)


def encoded(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Encode the documents, with the text decoded again beside the pieces."""
    return sentence_pieces.as_pieces(docs)


STAGES = [
    ("known languages", known_languages),
    ("distinct documents", distinct_documents),
    ("without benchmarks", without_benchmarks),
    ("without personal data", without_personal_data),
    ("encoded", encoded),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``."""
    docs, path = spark.read.parquet(f"{folder}/documents.parquet"), workspace(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{path}/{number}")
        docs = spark.read.parquet(f"{path}/{number}")
    return docs
