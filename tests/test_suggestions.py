"""Suggested reports for questions: held-out accuracy, and texts that the rules miss."""

import datetime as dt

import numpy as np

from finledger import jobs
from finledger.operators.suggestions import suggest_reports
from finledger.schema import RAW_QUESTIONS

ASKED = dt.datetime(2025, 1, 1)


def test_recognised_questions_get_their_report(spark, sf01):
    rows = jobs.suggest_question_reports(spark, sf01).collect()
    assert len(rows) == len({r.question_id for r in rows})
    known = [r for r in rows if r.intent != "general"]
    assert len(known) >= 1000 and np.mean([r.suggested_intent == r.intent for r in known]) >= 0.95
    assert all(r.suggested_intent != "general" and 0 <= r.confidence <= 1 for r in rows if r.suggested_intent)


def test_accents_case_and_blank_texts(spark):
    months = ["January", "February", "March", "April", "May", "June", "July", "August"]
    # Made-up questions that the rules recognise, and some that they miss.
    texts = [f"{q} in {m}" for m in months for q in ("revenue trend", "gross margin", "cash balance", "ebitda")]
    asked = ["révenue trénd in May", "  RÉVENUE TRÉND in May ", "gröss märgin in June", None, "", "   ", "cash balance in May"]
    rows = [(i, t, ASKED) for i, t in enumerate(asked + texts)]
    found = {r.question_id: r for r in suggest_reports(spark.createDataFrame(rows + rows[:1], RAW_QUESTIONS)).collect()}
    assert len(found) == len(rows)
    assert [found[i].suggested_intent for i in range(7)] == ["revenue_trend", "revenue_trend", "gross_margin", None, None, None, "cash_trend"]
    assert found[0].intent == "general" and found[0].confidence == found[1].confidence and found[3].confidence is None


def test_nothing_to_learn_from(spark):
    for texts in (["hello", None], ["revenue trend"], []):
        rows = suggest_reports(spark.createDataFrame([(i, t, ASKED) for i, t in enumerate(texts)], RAW_QUESTIONS)).collect()
        assert len(rows) == len(texts) and all(r.suggested_intent is None for r in rows)
