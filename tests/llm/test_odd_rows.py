"""Every operation on nulls, empty and long texts, repeated rows, clashing columns and empty tables."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from finledger.llm import (
    byte_bpe, language_id, line_dedup, mixing, order_minhash, periodic_runs, personal_data, quality_rules, repeated_passages, secrets, simhash,
)
from tests.llm.corpora import SCHEMA

ranks = lambda: os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
no_weights = np.zeros((len(personal_data.KINDS), len(personal_data.FEATURES))) - 1

OPERATIONS = {
    "languages": lambda d: language_id.identify_languages(d, language_id.train(d)),
    "secrets": secrets.scan_secrets,
    "mix": mixing.mix_sources,
    "tokens": lambda d: byte_bpe.decode_texts(byte_bpe.encode_texts(d, ranks()), ranks()),
    "personal data": lambda d: personal_data.find_personal_data(d, no_weights),
    "edits": order_minhash.compare_with_edits,
    "lines": line_dedup.remove_repeated_lines,
    "near duplicates": simhash.near_duplicates,
    "passages": repeated_passages.remove_repeated_passages,
    "runs": periodic_runs.collapse_runs,
    "quality": quality_rules.quality_verdicts,
}


@pytest.fixture(scope="module")
def odd_rows(spark):
    rows = [
        (None, None, None, None, None), (None, "No id here.", "en", None, 11), (1, None, "en", "a", None), (2, "", None, "a", 0),
        (3, " \n\t ", "en", "b", 4), (4, "12 34 !?", "en", "b", 8), (5, "word " * 20000, "en", "b", 100000), (6, "x" * 30000, "en", "c", 30000),
        (7, "Same row.", "en", "c", 9), (7, "Same row.", "en", "c", 9), (7, "Same id, other text.", "fr", "c", 20),
    ]
    clashing = ("size", "target", "findings", "score", "id", "text_hash", "fingerprint", "token_ids", "kept", "lines", "mix_key")
    return spark.createDataFrame(rows, SCHEMA).withColumns({c: F.lit("theirs") for c in clashing}).cache()


@pytest.mark.parametrize("name", OPERATIONS)
def test_every_row_comes_back(odd_rows, name):
    assert len(OPERATIONS[name](odd_rows).collect()) == odd_rows.count()


@pytest.mark.parametrize("name", OPERATIONS)
def test_empty_table_stays_empty(spark, name):
    assert OPERATIONS[name](spark.createDataFrame([], SCHEMA)).collect() == []
