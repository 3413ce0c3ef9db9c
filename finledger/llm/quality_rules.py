"""Line-first quality rules: clean a document line by line, then judge what is left.

Every line is tested on its own for navigation, boilerplate and missing sentence structure.  Lines
that fail are taken out; a document that loses more than ``max_lost`` of its text that way is
rejected.  Document-wide statistics (symbols, repeated lines and phrases) are returned beside the
verdict.
"""

from __future__ import annotations

import re
import unicodedata

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from finledger.llm.text_map import add_text_columns

SPACE = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
#: Words in the windows whose repetition is counted.
WINDOW = 5
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20

#: Phrases of site furniture: consent banners, legal footers, account and sharing prompts.
BOILERPLATE = re.compile(
    r"\b(?:enable javascript|(?:use|uses|accept) (?:of )?cookies|cookie policy|privacy policy|terms of (?:use|service)"
    r"|all rights reserved|subscribe to our newsletter|sign up for our|log ?in to your account|click here to"
    r"|share on (?:facebook|twitter)|follow us on|lorem ipsum|skip to (?:main )?content|back to top)\b"
)
#: Separators of menus and breadcrumbs, standing between short labels.
MENU = re.compile(r"[|>»•·›]")
#: Punctuation and symbols, but also the vowel signs of many scripts; Unicode categories tell them apart.
NO_LETTER = re.compile(r"[^\w\s]")
#: Marks that end a sentence in any script: Latin, Chinese, Indic, Arabic and Urdu, Armenian, Ethiopic,
#: Burmese, Khmer and Tibetan.
STOPS = ".!?。！？।॥؟۔։።။។།"
SENTENCE_END = re.compile(f"[{STOPS}]")
ENDS = tuple(STOPS + "…:;,\"'”’»)]")
#: Thai and Lao are written without such marks.
WITHOUT_STOPS = re.compile("[\u0e00-\u0eff]")

CLEANED = (
    "cleaned_text string, n_lines bigint, n_lines_removed bigint, lost_share double, "
    "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint"
)


def line_fails(line: str) -> bool:
    """Whether a line is navigation, boilerplate or has no sentence structure.

    * navigation: at least two menu separators and at most three words between them on average;
    * boilerplate: a short line (up to 30 words) with a phrase of site furniture;
    * punctuation: a line of ten words or more without any sentence mark, at its end or inside, in a
      script that has them, or a line in which over a quarter of the visible characters are
      punctuation or symbols.
    """
    words = line.split()
    marks = len(MENU.findall(line))
    if marks >= 2 and len(words) <= 4 * (marks + 1):
        return True
    if len(words) <= 30 and BOILERPLATE.search(line.lower()):
        return True
    if len(words) >= 10 and not line.rstrip().endswith(ENDS) and not SENTENCE_END.search(line) and not WITHOUT_STOPS.search(line):
        return True
    visible = sum(map(len, words))
    signs = NO_LETTER.findall(line)
    return 4 * len(signs) > visible and 4 * sum(unicodedata.category(c)[0] in "PS" for c in signs) > visible


def repeated_words(words: list[bytes]) -> int:
    """How many words lie in a window of five that occurs more than once."""
    n = len(words) - WINDOW + 1
    if n < 2:
        return 0
    codes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    windows = codes[:n].copy()
    for k in range(1, WINDOW):
        windows *= np.uint64(0x9E3779B97F4A7C15)
        windows += codes[k : k + n]
    _, which, counts = np.unique(windows, return_inverse=True, return_counts=True)
    if len(counts) == n:
        return 0
    again = counts[which] > 1
    covered = np.zeros(len(words), bool)
    for k in range(WINDOW):
        covered[k : k + n] |= again
    return int(covered.sum())


def clean_text(text: str | None) -> tuple:
    """The values of ``CLEANED`` for one text; a null text counts as empty."""
    text = text or ""
    words = text.encode("utf-8", "replace").split()
    lines = text.split("\n")
    written = [x for x in lines if x.strip(SPACE)]
    verdicts = {x: line_fails(x) for x in set(written)}
    failed = [x for x in written if verdicts[x]]
    kept = "\n".join(x for x in lines if not verdicts.get(x)) if failed else text
    total = sum(map(len, written))
    return (
        kept,
        len(written),
        len(failed),
        sum(map(len, failed)) / total if total else 0.0,
        len(words),
        len(text) - sum(map(text.count, SPACE)),
        sum(map(text.count, SYMBOLS)),
        len(written) - len(verdicts),
        repeated_words(words),
    )


def clean_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with the text left after the line rules and the statistics of the whole text.

    Adds ``cleaned_text``, ``n_lines`` (lines with a word), ``n_lines_removed``, ``lost_share`` (of
    the characters in those lines), ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``
    (lines equal to an earlier one) and ``n_repeat_words``; columns of those names are replaced.
    Null and empty texts have no lines and lose nothing.  Every row is judged by itself, so
    repeated rows get equal results, and an empty table stays empty.
    """
    return add_text_columns(docs, "text", CLEANED, lambda: clean_text)


def fails_base_rules() -> Column:
    """Too short, or too many words in repeated phrases."""
    return (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")
    )


def quality_verdicts(docs: DataFrame, max_lost: float = 0.5) -> DataFrame:
    """``clean_lines`` with ``base_failed`` and ``kept``: no base rule failed and at most
    ``max_lost`` of the text was in removed lines."""
    return clean_lines(docs).withColumn("base_failed", fails_base_rules()).withColumn(
        "kept", ~F.col("base_failed") & (F.col("lost_share") <= max_lost)
    )
