"""Language identification in two steps: the language family first, then the language within it.

Families are told apart by one linear support vector machine each (against all others), closely
related languages by one-versus-one machines, each trained on just its two languages.  Features are
hashed counts of byte sequences (one to three bytes) over the whole text.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from finledger.llm.text_map import add_text_columns

UNKNOWN = "und"
FEATURES = 4096
#: Language families by ISO 639 code; a language that is not listed forms a family of its own.
FAMILIES = {
    "germanic": "en de nl af fy lb yi sv da no nb nn is fo",
    "romance": "fr es it pt ro ca gl oc",
    "slavic": "ru uk be pl cs sk sl hr sr bs mk bg",
    "baltic": "lt lv",
    "finno-ugric": "fi et hu",
    "turkic": "tr az kk ky uz tk tt",
    "semitic": "ar he mt am",
    "indo-aryan": "hi ur bn mr gu pa ne",
    "iranian": "fa ps ku tg",
    "malayic": "id ms jv su",
}
FAMILY_OF = {code: family for family, codes in FAMILIES.items() for code in codes.split()}
#: Everything in ASCII that is no letter becomes a blank.
LETTERS_ONLY = bytes(c if c >= 128 or chr(c).isalpha() else 32 for c in range(256))


def features(text: str) -> np.ndarray:
    """Length-normalised square roots of the hashed sequence counts."""
    words = text.lower().encode("utf-8", "replace").translate(LETTERS_ONLY).split()
    data = np.frombuffer(b" " + b" ".join(words) + b"  ", np.uint8).astype(np.uint32)
    counts = np.zeros(FEATURES)
    code = data
    for length in (1, 2, 3):
        if length > 1:
            code = code[:-1] << np.uint32(8) | data[length - 1 :]
        buckets = (code + np.uint32(length)) * np.uint32(2654435761) >> np.uint32(20)
        counts += np.bincount(buckets, minlength=FEATURES)
    roots = np.sqrt(counts)
    return roots / max(np.linalg.norm(roots), 1e-9)


def packed_features(text: str) -> tuple[bytes]:
    """The features of a text in about an eighth of their size: most are zero and the others seldom differ."""
    return (zlib.compress(features(text).astype("<f4").tobytes(), 1),)


def training_matrix(packed: list[bytes]) -> np.ndarray:
    """One row for each text, with the bias last."""
    x = np.ones((len(packed), FEATURES + 1), np.float32)
    for row, data in zip(x, packed):
        row[:-1] = np.frombuffer(zlib.decompress(data), "<f4")
    return x


def confidence(margin: float) -> float:
    """0 to 1 over the width of a machine's margin."""
    return min(1.0, max(0.0, (1 + margin) / 2))


def fit_svm(x: np.ndarray, positive: np.ndarray, rounds: int = 150, decay: float = 1e-4) -> np.ndarray:
    """Weights of a linear machine with squared hinge loss; both classes weigh the same."""
    sign = np.where(positive, 1.0, -1.0).astype(np.float32)
    share = np.where(positive, 0.5 / max(1, positive.sum()), 0.5 / max(1, (~positive).sum())).astype(np.float32)
    weights = ahead = np.zeros(x.shape[1], np.float32)
    for k in range(rounds):  # accelerated gradient steps; rows have norm sqrt(2) with the bias
        short = np.maximum(0, 1 - sign * (x @ ahead))
        slope = decay * ahead - 2 * x.T @ (share * sign * short)
        new = ahead - slope / 4
        ahead = new + k / (k + 3) * (new - weights)
        weights = new
    return weights


@dataclass
class LanguageModel:
    """Weights (bias last) for each family and for each pair of languages of one family."""

    families: list[str] = field(default_factory=list)
    languages: dict[str, list[str]] = field(default_factory=dict)
    family_weights: list[np.ndarray] = field(default_factory=list)
    pair_weights: dict[tuple[str, str], np.ndarray] = field(default_factory=dict)

    def predict(self, text: str | None) -> tuple[str, float]:
        """The language and a confidence from 0 to 1; ``und`` for texts without a letter."""
        if not self.families or not text or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0
        x = np.append(features(text), 1.0)
        family, sure = self.families[0], 1.0
        if len(self.families) > 1:
            margins = [float(weights @ x) for weights in self.family_weights]
            best = int(np.argmax(margins))
            family, sure = self.families[best], confidence(margins[best])
        languages = self.languages[family]
        if len(languages) == 1:
            return languages[0], sure
        support = dict.fromkeys(languages, 0.0)
        for (a, b), weights in self.pair_weights.items():
            if a in support and b in support:
                for_b = confidence(float(weights @ x))
                support[a] += 1 - for_b
                support[b] += for_b
        best = max(languages, key=support.get)
        return best, sure * support[best] / (len(languages) - 1)


def train(labelled: DataFrame, sample_texts: int = 3000, least_texts: int = 10) -> LanguageModel:
    """A model of all languages in ``labelled`` (text, lang).

    ``sample_texts`` different texts at most are used, as many of each language, but up to
    ``least_texts`` of each however many languages there are.  They are chosen by a hash of the text;
    their features are gathered, packed, and the machines fitted where the job is started.  Rows
    without a letter or language are not used.  Without any labelled text the model knows no language.
    """
    usable = labelled.select("text", "lang", F.xxhash64("text").alias("place")).where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    found = usable.groupBy("lang").agg(F.approx_count_distinct("place").alias("texts")).collect()  # a row for each language
    if not found:
        return LanguageModel()
    most = max(least_texts, sample_texts // len(found))
    # A hash lets about four times as many texts through; the exact number is then taken of different ones.
    share = F.create_map(*[F.lit(x) for r in found for x in (r["lang"], 4 * most / max(r["texts"], 1))])
    drawn = usable.where(F.abs(F.col("place") % 1_000_000) / 1e6 < F.element_at(share, F.col("lang")))
    in_turn = Window.partitionBy("lang").orderBy("place")
    sample = drawn.dropDuplicates(["lang", "place"]).withColumn("turn", F.row_number().over(in_turn)).where(F.col("turn") <= most)
    packed = add_text_columns(sample, "text", "x binary", lambda: packed_features)
    rows = sorted(packed.select("lang", "x").collect(), key=lambda r: (r["lang"], zlib.decompress(r["x"])))
    names = np.array([r["lang"] for r in rows])
    x = training_matrix([r["x"] for r in rows])

    members: dict[str, list[str]] = {}
    for code in sorted(set(names.tolist())):
        members.setdefault(FAMILY_OF.get(code.lower(), code), []).append(code)
    model = LanguageModel(sorted(members), members)
    if len(members) > 1:
        model.family_weights = [fit_svm(x, np.isin(names, members[f])) for f in model.families]
    for languages in members.values():
        for a, b in combinations(languages, 2):
            two = np.isin(names, (a, b))
            model.pair_weights[a, b] = fit_svm(x[two], names[two] == b)
    return model


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` (0 to 1), judged by the whole text alone.

    Null and empty texts and texts without a letter get ``und`` and 0.  Columns of those names are
    replaced; repeated rows get equal results; an empty table stays empty.
    """

    def predictor() -> Callable[[str | None], tuple[str, float]]:
        return model.predict

    return add_text_columns(docs, "text", "lang_pred string, score double", predictor)
