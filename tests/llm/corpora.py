"""Small made-up documents for the tests of corpus operations."""

from __future__ import annotations

import random

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
SPACE = " \t\n\x0b\x0c\r"


def sentence(rng: random.Random, words: int) -> str:
    return " ".join("".join(rng.choices("abcdefgimnorstu", k=rng.randint(2, 8))) for _ in range(words)).capitalize() + "."


def copied_texts(seed: int = 5, n: int = 40) -> list[str]:
    """Invented texts with shared lines, shared passages, exact copies and copies with a word changed."""
    rng = random.Random(seed)
    common = [sentence(rng, 14) for _ in range(4)]
    texts = ["\n".join(rng.choice(common) if rng.random() < 0.3 else sentence(rng, rng.randint(3, 30)) for _ in range(rng.randint(1, 6))) for _ in range(n)]
    for k in range(n // 4):
        words = rng.choice(texts).split(" ")
        if k % 2:
            words[rng.randrange(len(words))] = "Änderung"
        texts.append(" ".join(words))
    return texts


def table(spark, texts, **columns):
    rows = [(i, t, "en", f"s{i % 3}", len(t or "")) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)
