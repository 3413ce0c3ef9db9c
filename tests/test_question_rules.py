"""Question labelling agrees with a plain-Python statement of the rules on random texts."""

import datetime as dt
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from finledger.operators import questions as Q

# Made-up vocabulary from which random question texts are built.
WORDS = [
    "revenue", "vs", "budget", "compared", "actual", "against", "trend", "over", "time", "last",
    "months", "month", "show", "gross", "margin", "percent", "profitability", "opex", "breakdown",
    "operating", "expense", "expenses", "break", "down", "categories", "spending", "category", "cash",
    "runway", "burn", "how", "long", "balance", "ebitda", "profit", "earnings", "this", "ytd", "year",
    "to", "date", "q1", "q4", "q5", "quarter", "jan", "january", "feb", "mar", "march", "apr", "may",
    "jun", "june", "jul", "july", "aug", "sep", "sept", "september", "oct", "nov", "dec", "2023",
    "2026", "2019", "12024", "3", "6", "13", "the", "for", "in", "REVENUE", "Margin", "éjan", "Ébitda",
    "marché", "junes", "x", "_jan", "jan_",
]
SEPARATORS = [" ", "  ", "\n", ", ", "?", "-", "/", " ", "é", "_", ""]

TEXTS = st.one_of(
    st.none(),
    st.lists(st.tuples(st.sampled_from(WORDS), st.sampled_from(SEPARATORS)), max_size=12).map(
        lambda parts: "".join(w + s for w, s in parts)
    ),
)

MONTHS = {m: i for i, m in enumerate(Q.MONTH_ABBREVIATIONS, start=1)}


def python_labels(text):
    """The rules as plain Python: lower-case, search each pattern, first intent wins."""
    t = (text or "").lower()
    intent = "general"
    for name, patterns in Q.INTENT_RULES:
        if any(re.search(p, t) for p in patterns):
            intent = name
            break
    period = None
    for name, p in Q.PERIOD_RULES:
        if re.search(p, t):
            period = name
            break
    if period is None:
        q = re.search(r"q([1-4])", t)
        period = f"q{q.group(1)}" if q else None
    y = re.search(r"202[3-6]", t)
    year = int(y.group()) if y else 2025
    word = re.search(
        r"\b(jan(?:uary)?|feb(?:ruary)?|mar(?:ch)?|apr(?:il)?|may|june?|july?|aug(?:ust)?|sep(?:t|tember)?"
        r"|oct(?:ober)?|nov(?:ember)?|dec(?:ember)?)\b",
        t,
        re.ASCII,
    )
    month = dt.date(year, MONTHS[word.group(1)[:3]], 1) if word else None
    sub = next((i for name, i in MONTHS.items() if name in t), None)
    return intent, period, month, (dt.date(year, sub, 1) if sub else None)


@settings(max_examples=30, deadline=None)
@given(st.lists(TEXTS, min_size=1, max_size=80))
def test_labels_match_python_rules(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "question_id bigint, text string")
    word = {r.question_id: r for r in Q.with_labels(df).collect()}
    sub = {r.question_id: r.specific_month for r in Q.extract_months(df, match="substring").collect()}
    for i, t in enumerate(texts):
        intent, period, month, sub_month = python_labels(t)
        got = word[i]
        assert (got.intent, got.period, got.specific_month, sub[i]) == (intent, period, month, sub_month), repr(t)
