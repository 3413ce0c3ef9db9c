"""The corpus operations applied to the ``documents`` table of a data folder.

Every query takes ``(spark, data_dir)``, reads the whole table and returns one row per document with
counts, digests and positions; the operations themselves return texts, spans and token ids.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from finledger.llm import byte_bpe, language_id, lexical_search, line_dedup, mixing, order_minhash, personal_data, quality_rules, repeated_passages, secrets, simhash


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def language_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learnt from the two thirds of the labelled ones not held out."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    docs = documents(spark, data_dir).select("doc_id", "text", "lang", held_out.alias("held_out"))
    model = language_id.train(docs.where(~F.col("held_out")))
    return language_id.identify_languages(docs, model).select("doc_id", "held_out", "lang_pred", "score")


def span_list(spans: Column) -> Column:
    """``kind:start:end`` of each span, comma-joined."""
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")


def span_digests(found: DataFrame, column: str, kinds: tuple[str, ...], is_base) -> DataFrame:
    base = F.filter(column, is_base)
    base_kinds = base["kind"]
    counts = [(F.size(base) - F.size(F.array_remove(base_kinds, k))).cast("bigint").alias(f"n_{k}") for k in kinds]
    return found.select("doc_id", *counts, F.sha2(span_list(base), 256).alias("base_sha256"), span_list(F.col(column)).alias("spans"))


def secrets_in_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets per document, in plain sight (counted, digested) and under layers of encoding."""
    found = secrets.scan_secrets(documents(spark, data_dir).select("doc_id", "text"))
    return span_digests(found, "findings", secrets.KINDS, lambda x: x["layer"] == 0)


def personal_data_in_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data per document, by plain patterns (counted, digested) and by the span model."""
    docs = documents(spark, data_dir).select("doc_id", "text")
    found = personal_data.find_personal_data(docs, personal_data.train(docs))
    return span_digests(found, "entities", personal_data.KINDS, lambda x: x["by_rule"])


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that the standard training mix takes of every document."""
    mixed = mixing.mix_sources(documents(spark, data_dir).select("doc_id", "text", "source"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken")


def multilingual_ranks() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts, and digests of the token ids and of the text decoded from them."""
    ranks = multilingual_ranks()
    encoded = byte_bpe.encode_texts(documents(spark, data_dir).select("doc_id", "text"), ranks).drop("text", "token_ends")
    return byte_bpe.decode_texts(encoded, ranks).select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def quality_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics of every document and whether it passes the quality rules."""
    judged = quality_rules.quality_verdicts(documents(spark, data_dir).select("doc_id", "text"))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint of every document and the group of near duplicates it is in."""
    found = simhash.near_duplicates(documents(spark, data_dir))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def edit_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order MinHash fingerprint of every document, and how it follows an edit of half the text."""
    return order_minhash.compare_with_edits(documents(spark, data_dir))


def repeated_passages_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the passages that earlier documents have."""
    cleaned = repeated_passages.remove_repeated_passages(documents(spark, data_dir))
    return cleaned.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def repeated_lines_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the lines that earlier ones have, exactly or nearly."""
    cleaned = line_dedup.remove_repeated_lines(documents(spark, data_dir).select("doc_id", "text"))
    return cleaned.select("doc_id", "n_lines", "n_lines_removed", F.sha2("text", 256).alias("kept_sha256"))


def documents_for_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best, to look for leaked passages and sources."""
    return lexical_search.search(documents(spark, data_dir), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
