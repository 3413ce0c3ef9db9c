"""From raw documents to a tokenised training mix, in five stages.

Every stage takes the documents that the one before it kept, as a written table, and decides over all
of them.  All but the last return the columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from finledger.llm import byte_bpe, language_id, line_dedup, mixing, queries, simhash
from finledger.workspace import materialize

#: Confidence under which a document's language counts as not recognised.
MIN_LANGUAGE_SCORE = 0.25


def with_length(docs: DataFrame, columns: list[str]) -> DataFrame:
    """``docs`` with the given columns and ``n_chars`` brought up to date with the text."""
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(columns)


def recognised_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose language is recognised."""
    judged = language_id.identify_languages(docs, language_id.train(docs))
    recognised = (F.col("lang_pred") != language_id.UNKNOWN) & (F.col("score") >= MIN_LANGUAGE_SCORE)
    return judged.where(recognised).select(docs.columns)


def first_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the lines that an earlier one has."""
    return with_length(line_dedup.remove_repeated_lines(docs), docs.columns)


def distinct_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.keep_one_of_each(docs).select(docs.columns)


def source_mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in the proportions of the training mix, repeated as often as they were drawn."""
    return with_length(mixing.draw_mix(mixing.mix_sources(docs)), docs.columns)


def tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with their packed token ids and token end offsets."""
    return byte_bpe.encode_texts(docs, queries.multilingual_ranks())


STAGES = [
    ("language", recognised_language),
    ("lines", first_lines),
    ("near_duplicates", distinct_documents),
    ("mix", source_mix),
    ("tokens", tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents table of ``data_dir``, each written before the next reads it."""
    docs = queries.documents(spark, data_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), name)
    return docs
