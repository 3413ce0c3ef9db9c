"""Suggesting the report that a question wants, learnt from the questions that the keyword rules recognise.

The rules need certain words in a certain order and fail on a missing accent or another form of a word.
A linear model over words, their beginnings and ordered pairs of words carries over to such questions.
Texts are dealt into folds by a hash; each fold is judged by the model of the other folds, so no
suggestion is learnt from the question's own text.
"""

from __future__ import annotations

import re
import unicodedata
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from finledger.operators.questions import with_labels
from finledger.plans.restatement import SPACE_AT_ENDS

UNRECOGNISED = "general"
FOLDS = 3
FEATURES = 4096
#: Words of a pair stand at most this far apart; words count by their first letters, too.
REACH, BEGINNING = 8, 5
#: Different texts of each report that the models are fitted to, at most; one takes 4 KB.
SAMPLE_TEXTS = 1500

WORD = re.compile(r"[^\W_]+")


def features(text: str) -> np.ndarray:
    """Which hashed features a text has, whatever its case and accents."""
    plain = "".join(c for c in unicodedata.normalize("NFD", text.lower()) if not unicodedata.combining(c))
    words = [w[:BEGINNING] for w in WORD.findall(plain)]
    names = set(words) | {f"{a} {b}" for i, a in enumerate(words) for b in words[i + 1 : i + 1 + REACH]}
    out = np.zeros(FEATURES, np.uint8)
    out[[zlib.crc32(name.encode()) % FEATURES for name in names]] = 1
    return out


def fit(x: np.ndarray, y: np.ndarray, classes: int, rounds: int = 120, decay: float = 1e-5) -> np.ndarray:
    """Weights (features and a constant, by class) of a softmax regression; rows of x have length 1."""
    weights = ahead = np.zeros((x.shape[1], classes), np.float32)
    wanted = np.eye(classes, dtype=np.float32)[y]
    for k in range(rounds):  # accelerated gradient steps
        slope = x.T @ (softmax(x @ ahead) - wanted) / len(x) + decay * ahead
        new = ahead - 2 * slope
        ahead = new + k / (k + 3) * (new - weights)
        weights = new
    return weights


def softmax(scores: np.ndarray) -> np.ndarray:
    powers = np.exp(scores - scores.max(axis=1, keepdims=True))
    return powers / powers.sum(axis=1, keepdims=True)


def scaled(rows: np.ndarray) -> np.ndarray:
    """Feature rows with a constant, scaled to length 1."""
    x = np.concatenate([rows, np.ones((len(rows), 1))], axis=1).astype(np.float32)
    return x / np.sqrt(x.sum(axis=1, keepdims=True))


def train(texts: DataFrame) -> tuple[list[str], list[np.ndarray | None]]:
    """The reports, and for each fold the weights fitted to the other folds (None without any text).

    ``texts`` (plain, fold, intent) holds each text once.  The sample is the same number of texts of
    every report, chosen by hash; their features are gathered and fitted where the job is started.
    """
    in_turn = Window.partitionBy("intent").orderBy(F.xxhash64("plain"), "plain")
    sample = texts.where(F.col("intent") != UNRECOGNISED).withColumn("turn", F.row_number().over(in_turn)).where(F.col("turn") <= SAMPLE_TEXTS)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = [np.packbits(features(t)).tobytes() for t in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(1), batch.column(2), pa.array(bits, pa.binary())], ["fold", "intent", "bits"])

    rows = sample.select("plain", "fold", "intent").mapInArrow(describe, "fold int, intent string, bits binary").orderBy("intent", "bits").collect()
    reports = sorted({r["intent"] for r in rows})
    if not rows:
        return reports, [None] * FOLDS
    x = scaled(np.stack([np.unpackbits(np.frombuffer(r["bits"], np.uint8)) for r in rows]))
    y, fold = np.array([reports.index(r["intent"]) for r in rows]), np.array([r["fold"] for r in rows])
    return reports, [fit(x[fold != k], y[fold != k], len(reports)) if (fold != k).any() else None for k in range(FOLDS)]


def suggest_reports(questions: DataFrame) -> DataFrame:
    """(question_id, intent, suggested_intent, confidence): one row for each question_id.

    Case and white space at the ends change nothing.  Texts without a visible character, and all texts
    if no other text was recognised, get neither suggestion nor confidence.
    """
    once = with_labels(questions.dropDuplicates(["question_id"]), labels=("intent",))
    asked = once.select("question_id", "intent", F.lower(F.regexp_replace("text", SPACE_AT_ENDS, "")).alias("plain"))
    fold = F.pmod(F.xxhash64("plain"), F.lit(FOLDS)).cast("int")
    texts = asked.where(F.length("plain") > 0).groupBy("plain").agg(F.min("intent").alias("intent")).withColumn("fold", fold)
    model = questions.sparkSession.sparkContext.broadcast(train(texts))

    def suggest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reports, weights = model.value
        for batch in batches:
            names, sure = [None] * batch.num_rows, [None] * batch.num_rows
            folds = batch.column(1).to_numpy()
            for k in np.unique(folds):
                rows = np.flatnonzero(folds == k)
                if weights[k] is None:
                    continue
                for part in np.array_split(rows, len(rows) // 1000 + 1):
                    chances = softmax(scaled(np.stack([features(batch.column(0)[int(i)].as_py()) for i in part])) @ weights[k])
                    for i, best, chance in zip(part, chances.argmax(axis=1), chances.max(axis=1)):
                        names[i], sure[i] = reports[best], float(chance)
            columns = [batch.column(0), pa.array(names, pa.string()), pa.array(sure, pa.float64())]
            yield pa.RecordBatch.from_arrays(columns, ["plain", "suggested_intent", "confidence"])

    suggested = texts.select("plain", "fold").mapInArrow(suggest, "plain string, suggested_intent string, confidence double")
    return asked.join(suggested, "plain", "left").select("question_id", "intent", "suggested_intent", "confidence")
