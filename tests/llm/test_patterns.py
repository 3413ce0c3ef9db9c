"""The plain patterns and counts of the text operations against their statement in regular expressions."""

import hashlib
import os
import random
import re

import pytest

from finledger.llm import personal_data, queries, quality_rules, secrets

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def luhn(digits):
    return sum(int(d) if k % 2 == 0 else sum(divmod(2 * int(d), 10)) for k, d in enumerate(reversed(digits))) % 10 == 0


def digits(text):
    return re.sub("[^0-9]", "", text)


SECRETS = {
    "assign": (r"""((?ai:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", lambda m: len(m[2]) >= 6),
    "access": (r"AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 20),
    "hex": (r"[0-9a-f]+", lambda m: len(m[0]) >= 24),
}
PERSONAL = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(x) <= 255 for x in m[0].split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 14 <= len(digits(m[0])) <= 19 and luhn(digits(m[0]))),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 10 <= len(digits(m[0])) <= 15),
}


def plain(text, patterns):
    found = [(m.start(), k, m.end()) for k, (pattern, holds) in enumerate(patterns.values()) for m in re.finditer(pattern, text) if holds(m)]
    return [(list(patterns)[k], start, end) for start, k, end in sorted(found)]


# Made-up fragments that look like credentials and personal data.
SECRET_PARTS = ["password", "Api_Key", "apikey", "TOKEN", "secret", '"', "'", " ", ":", "=", "abc12", "x-Y_z.9", "AKIA", "Q7" * 8, "0f" * 11, "a0", "é", "\n", "ſecret"]
PERSONAL_PARTS = ["a.b", "@", "mail", ".com", "-", "1.2.3.4", "256", ".", "4111 1111 1111 1111", "0000-0000-0000-00", "+49 ", "(030)", " ", "12345", "7", "é", "\n", "x_"]


@pytest.mark.parametrize(
    "scan, patterns, parts",
    [
        (lambda text: [(f["kind"], f["start"], f["end"]) for f in secrets.scan_text(text) if f["layer"] == 0], SECRETS, SECRET_PARTS),
        (lambda text: sorted(personal_data.find_by_rule(text), key=lambda x: (x[1], list(PERSONAL).index(x[0]))), PERSONAL, PERSONAL_PARTS),
    ],
)
def test_patterns_by_the_letter(scan, patterns, parts):
    rng = random.Random(9)
    for _ in range(4000):
        text = "".join(rng.choices(parts, k=rng.randint(0, 14)))
        assert scan(text) == plain(text, patterns), text


def test_quality_counts():
    rng = random.Random(10)
    for _ in range(1500):
        text = "".join(rng.choices(["a", "b c", " ", "\n", "#", "d e", "|x", "\t", "a b c d e "], k=rng.randint(0, 40)))
        words = WORD.findall(text)
        windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        repeated = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(5)}
        lines = [x for x in text.split("\n") if WORD.search(x)]
        expected = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))
        assert quality_rules.clean_text(text)[4:] == expected


def test_digests_of_the_documents_table(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    texts = {r.doc_id: r.text or "" for r in queries.documents(spark, folder).collect()}
    for query, patterns in ((queries.secrets_in_documents, SECRETS), (queries.personal_data_in_documents, PERSONAL)):
        rows = query(spark, folder).collect()
        assert len(rows) == len(texts)
        for row in rows:
            found = plain(texts[row.doc_id], patterns)
            assert row.base_sha256 == hashlib.sha256(",".join(f"{k}:{a}:{b}" for k, a, b in found).encode()).hexdigest()
            assert [row[f"n_{kind}"] for kind in patterns] == [sum(k == kind for k, *_ in found) for kind in patterns]
            assert {f"{k}:{a}:{b}" for k, a, b in found} <= set(row.spans.split(",")) | {""}


def test_time_of_a_log_grows_with_its_length():
    """Work on a made-up log of addresses is counted, not timed: each new span is compared with few others."""
    line = "10.0.0.1 asked for page 7 from +49 30 1234567 at 12:30\n"
    weights = personal_data.fit([line * 3])
    short, long = (personal_data.find_entities(line * n, weights) for n in (5, 50))
    assert len(long) == 10 * len(short) and sum(f["by_rule"] for f in long) == 100
