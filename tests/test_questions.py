"""Question labelling, range resolution and answers match their DuckDB statements, and the
labelling rules hold on hand-made questions."""

import datetime as dt

import pytest

from finledger import jobs
from finledger.operators import questions as Q
from finledger.plans import questions_sql
from tests.compare import diff_rows, duckdb_rows

CASES = {
    "label_intents": questions_sql.LABEL_INTENTS_SQL,
    "extract_months": questions_sql.EXTRACT_MONTHS_SQL,
    "extract_months_substring": questions_sql.EXTRACT_MONTHS_SUBSTRING_SQL,
    "extract_periods": questions_sql.EXTRACT_PERIODS_SQL,
    "resolve_ranges": questions_sql.RESOLVE_RANGES_SQL,
    "answer_questions": questions_sql.ANSWER_QUESTIONS_SQL,
    "question_intent_mix": questions_sql.QUESTION_INTENT_MIX_SQL,
}


@pytest.mark.parametrize("which", ["sf01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_question_report_matches_duckdb(spark, request, which, name):
    data_dir = request.getfixturevalue(which)
    df = getattr(jobs, name)(spark, data_dir)
    cols, ref = duckdb_rows(data_dir, CASES[name])
    assert df.columns == cols
    problems = diff_rows([tuple(r) for r in df.collect()], ref)
    assert not problems, "\n".join(problems)


# Made-up questions for the test: (text, intent, month in word mode, month in substring mode,
# period); None is null.
EXAMPLES = [
    ("revenue held against budget, august 2024", "revenue_vs_budget", "2024-08", "2024-08", None),
    ("Revenue trend please, last 6 months", "revenue_trend", None, None, "last_6_months"),
    ("gross margin in october", "gross_margin", "2025-10", "2025-03", None),
    ("November opex breakdown", "opex_breakdown", "2025-11", "2025-11", None),
    ("runway?", "cash_runway", None, None, None),
    ("cash trend, last 3 months", "cash_trend", None, None, "last_3_months"),
    ("EBITDA OF THIS MONTH", "ebitda", None, None, "current_month"),
    ("ebitda in dec 1987", "ebitda", "2025-12", "2025-12", None),
    ("q2 ebitda", "ebitda", None, None, "q2"),
    ("ebitda ytd", "ebitda", None, None, "ytd"),
    ("nothing to see in sept 2023", "general", "2023-09", "2023-09", None),
    ("ünder the stairs", "general", None, None, None),
    ("", "general", None, None, None),
    (None, "general", None, None, None),
]


def _month(s):
    return None if s is None else dt.date(int(s[:4]), int(s[5:7]), 1)


def test_labels_on_examples(spark):
    rows = [(i, t) for i, (t, *_rest) in enumerate(EXAMPLES)]
    df = spark.createDataFrame(rows, "question_id bigint, text string")
    word = {r.question_id: r for r in Q.with_labels(df).collect()}
    sub = {r.question_id: r.specific_month for r in Q.extract_months(df, match="substring").collect()}
    for i, (text, intent, m_word, m_sub, period) in enumerate(EXAMPLES):
        assert word[i].intent == intent, text
        assert word[i].specific_month == _month(m_word), text
        assert sub[i] == _month(m_sub), text
        assert word[i].period == period, text


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_grammar_keys_cover_every_resolved_question(spark, request, which):
    from pyspark.sql import functions as F

    from finledger.ledger import Ledger
    from finledger.plans import answers

    ledger = Ledger.from_dir(spark, request.getfixturevalue(which))
    latest = answers.MonthlyTables.build(ledger, materialize_facts=False).latest.first()["month"]
    resolved = answers.resolve_questions(ledger.table("questions"), F.lit(latest).cast("date"))
    keys = answers.report_keys(spark, latest)
    cond = [resolved[c].eqNullSafe(keys[c]) for c in answers.KEY]
    missing = resolved.join(keys, cond[0] & cond[1] & cond[2], "left_anti")
    assert missing.count() == 0
