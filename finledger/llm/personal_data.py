"""Finding personal data with a semi-Markov conditional random field.

Plain patterns find e-mail addresses, IP addresses, card and phone numbers written in the usual
way.  A semi-Markov model adds what they miss: it scores whole candidate spans by their features
(digits, separators, checksum, the words before) and a dynamic program over segments of bounded
length chooses boundaries and kinds together.  The model is fitted by maximum likelihood to the
pattern findings in a bounded sample of passages and to the same passages with those findings
rewritten in ways people use instead (``name (at) domain``, ``phone (030) ...``).
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections.abc import Callable, Iterator
from itertools import accumulate

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from finledger.llm.text_map import add_text_columns

KINDS = ("email", "ip", "card", "phone")
LOCAL_PART = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"(?<![0-9])[0-9](?:[\x20-]?[0-9]){13,}")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

#: Characters kept on both sides of a digit or @ when passages are cut out of a text.
MARGIN = 48
SEED = re.compile(r"[0-9@]|\((?:at|AT)\)|\[(?:at|AT)\]")
TOKEN = re.compile(r"[^\W\d_]+|[0-9]+|\s+|.", re.DOTALL)
NUMBER_LIKE = re.compile(r"[0-9\s().+/-]+")
#: A mark and a letter or digit right at the edge of a span: it leaves out a part.
JOINED = re.compile(r"[.@+_-]\w")
#: Longest segment that the dynamic program considers, in tokens.
MAX_TOKENS = 24
#: No card or phone number has more digits.
MAX_DIGITS = 19
CONTEXT = {
    "phone": re.compile(r"\b(?:phone|tel|call|fax|mobile|cell)\b"),
    "card": re.compile(r"\b(?:card|visa|credit|account|iban)\b"),
    "email": re.compile(r"\b(?:e?-?mail|contact|write)\b"),
    "ip": re.compile(r"\b(?:ip|host|server|address)\b"),
}
FEATURES = (
    "any", "at sign", "written-out at", "dotted domain", "blank inside", "letters inside", "7-9 digits",
    "10-15 digits", "14-19 digits", "more digits", "checksum", "plus", "parentheses", "four small numbers",
    "even groups", "cut short", "phone before", "card before", "email before", "ip before",
)

ENTITIES = "entities array<struct<kind:string,start:int,end:int,by_rule:boolean>>"


def luhn(digits: str) -> bool:
    values = [int(d) for d in reversed(digits)]
    return (sum(values[::2]) + sum(sum(divmod(2 * v, 10)) for v in values[1::2])) % 10 == 0


def digits_of(text: str) -> str:
    return re.sub(r"[^0-9]", "", text)


def small_numbers(parts: list[str]) -> bool:
    return all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in parts)


def find_by_rule(text: str) -> Iterator[tuple[str, int, int]]:
    """(kind, start, end) of the plain patterns, leftmost and non-overlapping for each kind."""
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in LOCAL_PART:
            start -= 1
        if start < at and (m := DOMAIN.match(text, at + 1)):
            end = m.end()
            yield "email", start, end
        at = text.find("@", at + 1)
    for m in IP.finditer(text):
        if small_numbers(m[0].split(".")):
            yield "ip", *m.span()
    for m in CARD.finditer(text):
        if len(d := digits_of(m[0])) <= 19 and luhn(d):
            yield "card", *m.span()
    if "+" in text:
        for m in PHONE.finditer(text):
            if 10 <= len(digits_of(m[0])) <= 15:
                yield "phone", *m.span()


def passages(text: str) -> Iterator[tuple[int, int]]:
    """Bounds of the stretches around digits and at signs; personal data lies only there."""
    start = end = 0
    for m in SEED.finditer(text):
        if m.start() - MARGIN > end or not end:
            if end:
                yield start, end
            start = max(0, m.start() - MARGIN)
        end = min(len(text), m.end() + MARGIN)
    if end:
        yield start, end


def span_features(span: str, before: str, after: str) -> list[int]:
    """Numbers of the features that hold for a whole span, the words before it and what follows."""
    digits = digits_of(span)
    groups = re.findall(r"[0-9]+", span)
    n = len(digits)
    parts = re.split(r"@|\(at\)|\[at\]", span, flags=re.IGNORECASE)
    has = (
        True, "@" in span, len(parts) == 2 and "@" not in span, len(parts) == 2 and "." in parts[1],
        any(" " in p.strip() for p in parts),
        any(map(str.isalpha, span)), 7 <= n <= 9, 10 <= n <= 15, 14 <= n <= 19, n > 19, 13 <= n <= 19 and luhn(digits),
        span[0] == "+", "(" in span, len(groups) == 4 and span.count(".") == 3 and small_numbers(groups),
        len(groups) > 1 and len(set(map(len, groups))) == 1, bool(JOINED.match(after) or JOINED.match(before[:-3:-1])), *(bool(CONTEXT[k].search(before)) for k in ("phone", "card", "email", "ip")),
    )
    return [i for i, x in enumerate(has) if x]


class Lattice:
    """The tokens of a passage and the candidate segments over them."""

    def __init__(self, text: str, start: int, end: int):
        tokens = [(start + m.start(), start + m.end()) for m in TOKEN.finditer(text[start:end])]
        self.size = len(tokens)
        self.segments: list[tuple[int, int, int, int, list[int]]] = []  # first token, token after, start, end, features
        for i, (a, _) in enumerate(tokens):
            if not (text[a].isalnum() or text[a] in "+(") or (a and text[a].isalnum() and text[a - 1].isalnum()):
                continue
            digits, at_sign = 0, False
            for j in range(i, min(i + MAX_TOKENS, len(tokens))):
                c, b = tokens[j]
                piece = text[c:b]
                if "\n" in piece or len(piece) > 64:
                    break
                digits += (b - c) if "0" <= piece[0] <= "9" else 0
                if digits > MAX_DIGITS and not at_sign:
                    break
                at_sign |= piece == "@" or (piece.lower() == "at" and text[c - 1 : c] in ("(", "["))
                if not piece[-1].isalnum() or (b < len(text) and text[b].isalnum()):
                    continue
                if at_sign or (digits >= 4 and NUMBER_LIKE.fullmatch(text, a, b)):
                    self.segments.append((i, j + 1, a, b, span_features(text[a:b], text[max(0, a - 24) : a].lower(), text[b : b + 2])))

    def scores(self, weights: np.ndarray) -> np.ndarray:
        """Score of each segment under each kind."""
        return np.array([weights[:, f].sum(axis=1) for *_, f in self.segments]).reshape(-1, len(KINDS))

    def best(self, weights: np.ndarray) -> list[tuple[str, int, int]]:
        """Segments and kinds of the best labelling; tokens outside any segment score 0."""
        scores = self.scores(weights)
        ending: dict[int, list[int]] = {}
        for k, s in enumerate(self.segments):
            ending.setdefault(s[1], []).append(k)
        value, back = [0.0] * (self.size + 1), [None] * (self.size + 1)
        for t in range(1, self.size + 1):
            value[t] = value[t - 1]
            for k in ending.get(t, ()):
                if (v := value[self.segments[k][0]] + scores[k].max()) > value[t]:
                    value[t], back[t] = v, k
        found, t = [], self.size
        while t:
            if (k := back[t]) is None:
                t -= 1
            else:
                found.append((KINDS[int(scores[k].argmax())], *self.segments[k][2:4]))
                t = self.segments[k][0]
        return found[::-1]

    def expected(self, weights: np.ndarray) -> np.ndarray:
        """Probability of each segment and kind over all labellings (forward-backward)."""
        scores = self.scores(weights)
        total = np.logaddexp.reduce(scores, axis=1) if len(scores) else scores
        ahead, behind = [0.0] * (self.size + 1), [0.0] * (self.size + 1)
        ending: dict[int, list[int]] = {}
        starting: dict[int, list[int]] = {}
        for k, s in enumerate(self.segments):
            ending.setdefault(s[1], []).append(k)
            starting.setdefault(s[0], []).append(k)
        for t in range(1, self.size + 1):
            ahead[t] = log_sum([ahead[t - 1], *(ahead[self.segments[k][0]] + total[k] for k in ending.get(t, ()))])
        for t in range(self.size - 1, -1, -1):
            behind[t] = log_sum([behind[t + 1], *(behind[self.segments[k][1]] + total[k] for k in starting.get(t, ()))])
        outside = np.array([ahead[s[0]] + behind[s[1]] for s in self.segments]) - ahead[-1]
        return np.exp(scores + outside[:, None])


def log_sum(values: list[float]) -> float:
    top = max(values)
    return top + math.log(sum(math.exp(v - top) for v in values)) if len(values) > 1 else top


def rewritten(text: str, found: list[tuple[str, int, int]]) -> tuple[str, dict[tuple[int, int], int]]:
    """The text with its e-mail addresses, card and phone numbers written another way, and its spans."""
    out, known, at = "", {}, 0
    for kind, a, b in sorted(found, key=lambda x: x[1]):
        if a < at:
            continue
        out += text[at:a]
        span = text[a:b]
        if kind == "email":
            span = span.replace("@", " (at) ")
        elif kind == "phone":
            out += "phone "
            span = re.sub(r"^\+[0-9]+\x20*", "", span)
        elif kind == "card":
            out += "card "
            span = "-".join(re.findall(".{1,4}", digits_of(span)))
        known[len(out), len(out) + len(span)] = KINDS.index(kind)
        out, at = out + span, b
    return out + text[at:], known


def fit(texts: list[str], rounds: int = 40, rate: float = 0.5, decay: float = 0.01) -> np.ndarray:
    """Weights (kind by feature) that make the pattern findings in ``texts`` most likely."""
    examples = []
    rules = [(text, list(find_by_rule(text))) for text in texts]
    plain = [(text, {(a, b): KINDS.index(kind) for kind, a, b in found}) for text, found in rules]
    for text, known in plain + [rewritten(text, found) for text, found in rules if found]:
        lattice = Lattice(text, 0, len(text))
        if lattice.segments:
            target = np.zeros((len(lattice.segments), len(KINDS)))
            for k, (_, _, a, b, _) in enumerate(lattice.segments):
                if (a, b) in known:
                    target[k, known[a, b]] = 1
            members = np.zeros((len(lattice.segments), len(FEATURES)))
            for k, s in enumerate(lattice.segments):
                members[k, s[4]] = 1
            examples.append((lattice, target, members))
    weights = np.zeros((len(KINDS), len(FEATURES)))
    weights[:, 0] = -2.0  # most text is no personal data
    seen = np.full_like(weights, 1e-6)
    for _ in range(rounds if examples else 0):
        slope = sum((target - lattice.expected(weights)).T @ members for lattice, target, members in examples)
        slope = slope / len(examples) - decay * weights
        seen += slope**2
        weights += rate * slope / np.sqrt(seen)
    return weights


def train(docs: DataFrame, sample_texts: int = 400, sample_passages: int = 400) -> np.ndarray:
    """Weights fitted to passages of at most ``sample_texts`` texts with digits or at signs.

    The texts are those with the smallest hashes, which are found without moving any text; at most
    ``sample_passages`` passages of up to a few hundred characters reach the driver.
    """
    hashed = docs.select("text", F.xxhash64("text").alias("hash"))
    smallest = hashed.where(F.col("text").rlike("[0-9]{2}|@")).select("hash").distinct().orderBy("hash").limit(sample_texts).collect()
    texts = hashed.where(F.col("hash").isin([r["hash"] for r in smallest])).select("text")

    def cut() -> Callable[[str], tuple[list[str]]]:
        return lambda text: ([text[a : min(b, a + 400)] for a, b in passages(text)],)

    cut_out = add_text_columns(texts, "text", "passages array<string>", cut).select(F.explode("passages").alias("passage"))
    chosen = cut_out.distinct().orderBy(F.xxhash64("passage")).limit(sample_passages)
    return fit(sorted(r["passage"] for r in chosen.collect()))


def find_entities(text: str | None, weights: np.ndarray) -> list[dict]:
    """Pattern findings and the model's further spans, by start, then kind."""
    text = text or ""
    found = {x: True for x in find_by_rule(text)}
    settled = sorted((a, b) for _, a, b in found)
    starts, reach = [a for a, _ in settled], [0, *accumulate((b for _, b in settled), max)]
    for start, end in passages(text):
        for kind, a, b in Lattice(text, start, end).best(weights):
            if reach[bisect_left(starts, b)] <= a:  # no pattern finding that begins before b goes beyond a
                found[kind, a, b] = False
    order = sorted(found.items(), key=lambda x: (x[0][1], KINDS.index(x[0][0]), x[0][2]))
    return [{"kind": k, "start": a, "end": b, "by_rule": rule} for (k, a, b), rule in order]


def find_personal_data(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """``docs`` with ``entities``: kind, start, end (code points, end exclusive) and whether a plain
    pattern found it.

    The model's own spans never overlap a pattern finding, which always stays as it is.  Null and
    empty texts have no entities; a column named ``entities`` is replaced; repeated rows get equal
    results; an empty table stays empty.
    """
    return add_text_columns(docs, "text", ENTITIES, lambda: lambda text: (find_entities(text, weights),))
