"""Periodic runs against a search of every period at every place."""

import random

from finledger.llm.periodic_runs import collapse_runs, runs_of_texts
from tests.llm.corpora import table


def plain_runs(words):
    """Every longest stretch that repeats, for each period in turn; the smallest period of a stretch counts."""
    found = {}
    for period in range(1, len(words) // 3 + 1):
        at = 0
        while at + period < len(words):
            start = at
            while at + period < len(words) and words[at] == words[at + period]:
                at += 1
            length = at - start + period
            if length >= max(24, 3 * period):
                found.setdefault((start, length), period)
            at += at == start
    return sorted([start, length, period] for (start, length), period in found.items())


def repetitive_words(rng):
    words = []
    for _ in range(rng.randint(0, 5)):
        letters = [bytes([97 + rng.randrange(rng.choice([1, 2, 5]))]) for _ in range(rng.randint(1, 40))]
        words += (letters * 90)[: rng.randint(1, 90)] if rng.random() < 0.6 else letters
    return words


def test_runs_equal_plain_search():
    rng = random.Random(3)
    for _ in range(300):
        texts = [repetitive_words(rng) for _ in range(rng.randint(1, 5))]
        assert [sorted(runs.tolist()) for runs in runs_of_texts(texts)] == [plain_runs(words) for words in texts]


def test_long_periods_and_long_runs():
    rng = random.Random(4)
    phrase = [b"%d" % rng.randrange(50) for _ in range(2000)]
    words = [b"before"] + phrase * 3 + phrase[:7] + [b"x"] * 5000
    assert runs_of_texts([words])[0].tolist() == [[1, 6007, 2000], [6008, 5000, 1]]


def test_collapsed_text_keeps_one_period(spark):
    noisy = "Now: " + "click  here\nplease " * 9 + "thank you"
    texts = [noisy, None, "", " \n", "Plain text\twith odd blanks.", "la " * 23, "la " * 24]
    rows = collapse_runs(table(spark, texts)).orderBy("doc_id").collect()
    assert [row.collapsed for row in rows] == [
        "Now: click here please thank you", "", "", "", "Plain text with odd blanks.", " ".join(["la"] * 23), "la",
    ]
    assert [[tuple(run) for run in row.runs] for row in rows] == [[(1, 27, 3)], [], [], [], [], [], [(0, 24, 1)]]
