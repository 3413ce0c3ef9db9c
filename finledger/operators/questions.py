"""Labelling a log of plain-English finance questions with the report each one asks for.

The rules run as built-in column expressions over the whole table: text is lower-cased (Unicode),
null text counts as empty, and each rule is one regular expression searched anywhere in the text.
``(?d)`` makes ``.`` stop only at ``\\n``, the usual line-mode meaning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from finledger.functions.months import trailing_start, utc_month

# Intent rules, tried in this order; the first intent with a matching pattern wins, else 'general'.
INTENT_RULES = (
    (
        "revenue_vs_budget",
        (
            r"revenue.*vs.*budget",
            r"revenue.*compared.*budget",
            r"actual.*revenue.*budget",
            r"budget.*vs.*revenue",
            r"revenue.*against.*budget",
        ),
    ),
    (
        "revenue_trend",
        (r"revenue.*trend", r"revenue.*over.*time", r"revenue.*last.*months?", r"show.*revenue"),
    ),
    ("gross_margin", (r"gross.*margin", r"margin.*trend", r"margin.*percent", r"profitability")),
    (
        "opex_breakdown",
        (
            r"opex.*breakdown",
            r"operating.*expense",
            r"break.*down.*expense",
            r"expense.*categor",
            r"spending.*breakdown",
            r"break.*down.*opex",
            r"spending.*category",
        ),
    ),
    ("cash_runway", (r"cash.*runway", r"cash.*burn", r"how.*long.*cash", r"runway")),
    ("cash_trend", (r"cash.*trend", r"cash.*over.*time", r"cash.*balance")),
    ("ebitda", (r"ebitda", r"operating.*profit", r"earnings")),
)
GENERAL = "general"

# Relative period rules, first match wins; a quarter is 'q' followed by a digit 1-4.
PERIOD_RULES = (
    ("last_3_months", r"last.*3.*months?"),
    ("last_6_months", r"last.*6.*months?"),
    ("last_month", r"last.*month"),
    ("current_month", r"this.*month"),
    ("ytd", r"ytd|year.*to.*date"),
)
QUARTER_PATTERN = r"q([1-4])"

# Month words matched as whole ASCII words ('sept' included), and the three-letter forms.
MONTH_WORD_PATTERN = (
    r"(?<![A-Za-z0-9_])(jan(?:uary)?|feb(?:ruary)?|mar(?:ch)?|apr(?:il)?|may|june?|july?|aug(?:ust)?"
    r"|sep(?:t|tember)?|oct(?:ober)?|nov(?:ember)?|dec(?:ember)?)(?![A-Za-z0-9_])"
)
MONTH_ABBREVIATIONS = ("jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec")
YEAR_PATTERN = r"202[3-6]"
# The years YEAR_PATTERN can match.
PATTERN_YEARS = (2023, 2024, 2025, 2026)
DEFAULT_YEAR = 2025


def _search(text: Column, pattern: str) -> Column:
    return text.rlike("(?d)" + pattern)


def normalized_text(col: str = "text") -> Column:
    """Lower-cased text with null as empty."""
    return F.lower(F.coalesce(F.col(col), F.lit("")))


def intent(text: Column) -> Column:
    """The first intent whose rule matches the (lower-cased) text, else ``general``."""
    expr = None
    for name, patterns in INTENT_RULES:
        cond = _search(text, "(?:" + "|".join(patterns) + ")")
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr.otherwise(F.lit(GENERAL))


def _period(text: Column, quarter_digit: Column) -> Column:
    expr = None
    for name, pattern in PERIOD_RULES:
        cond = _search(text, pattern)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr.when(quarter_digit != F.lit(""), F.concat(F.lit("q"), quarter_digit))


def _month_number(abbreviation: Column) -> Column:
    expr = None
    for i, name in enumerate(MONTH_ABBREVIATIONS, start=1):
        cond = abbreviation == F.lit(name)
        expr = F.when(cond, F.lit(i)) if expr is None else expr.when(cond, F.lit(i))
    return expr


def _substring_month_number(text: Column) -> Column:
    expr = None
    for i, name in enumerate(MONTH_ABBREVIATIONS, start=1):
        cond = text.contains(name)
        expr = F.when(cond, F.lit(i)) if expr is None else expr.when(cond, F.lit(i))
    return expr


def _year(text: Column, default_year: int, year_pattern: str) -> Column:
    y = F.regexp_extract(text, year_pattern, 0)
    return F.when(y == F.lit(""), F.lit(default_year)).otherwise(y.cast("int"))


def with_labels(
    questions: DataFrame,
    match: str = "word",
    default_year: int = DEFAULT_YEAR,
    year_pattern: str = YEAR_PATTERN,
    labels=("intent", "specific_month", "period"),
) -> DataFrame:
    """Adds the requested labels: ``intent``, ``specific_month`` and ``period``.

    The work is staged so that every regular expression runs once per row: the lower-cased text,
    the matched month word, the year and the quarter digit are columns of their own that the labels
    then reference.

    ``match="word"`` takes the first whole month word ('sept' counts); ``match="substring"`` tests
    the three-letter names in calendar order anywhere in the text, even inside another word.  The
    year is the first match of ``year_pattern``, else ``default_year``; a year alone sets nothing.
    """
    if match not in ("word", "substring"):
        raise ValueError("match must be 'word' or 'substring'")
    t = F.col("_q_text")
    df = questions.withColumn("_q_text", normalized_text())
    stage = {}
    if "intent" in labels:
        stage["intent"] = intent(t)
    if "period" in labels:
        stage["_q_quarter"] = F.regexp_extract(t, QUARTER_PATTERN, 1)
    if "specific_month" in labels:
        stage["_q_year"] = _year(t, default_year, year_pattern)
        if match == "word":
            stage["_q_word"] = F.regexp_extract(t, MONTH_WORD_PATTERN, 1)
        else:
            stage["_q_number"] = _substring_month_number(t)
    df = df.withColumns(stage)
    if "specific_month" in labels and match == "word":
        word = F.col("_q_word")
        df = df.withColumn("_q_number", F.when(word != F.lit(""), _month_number(F.substring(word, 1, 3))))
    final = {}
    if "period" in labels:
        final["period"] = _period(t, F.col("_q_quarter"))
    if "specific_month" in labels:
        n = F.col("_q_number")
        final["specific_month"] = F.when(n.isNotNull(), F.make_date(F.col("_q_year"), n, F.lit(1)))
    df = df.withColumns(final)
    return df.drop(*[c for c in df.columns if c.startswith("_q_")])


def label_intents(questions: DataFrame) -> DataFrame:
    """``question_id, intent`` for every row of the question log, repeats included."""
    return with_labels(questions, labels=("intent",)).select("question_id", "intent")


def extract_months(questions: DataFrame, match: str = "word", default_year: int = DEFAULT_YEAR) -> DataFrame:
    """``question_id, specific_month`` in word or substring mode."""
    df = with_labels(questions, match=match, default_year=default_year, labels=("specific_month",))
    return df.select("question_id", "specific_month")


def extract_periods(questions: DataFrame) -> DataFrame:
    """``question_id, period``: the relative period a question names, or null."""
    return with_labels(questions, labels=("period",)).select("question_id", "period")


def label_questions(questions: DataFrame, match: str = "word", default_year: int = DEFAULT_YEAR) -> DataFrame:
    """Adds ``intent``, ``specific_month`` and ``period``."""
    return with_labels(questions, match=match, default_year=default_year)


def resolve_ranges(labelled: DataFrame, latest: Column) -> DataFrame:
    """Adds ``start_month`` and ``end_month`` to labelled questions.

    ``latest`` is the newest actuals month (a scalar column); trailing ranges end there.  With no
    month and no period the question is about ``latest``.
    """
    df = labelled.withColumn("_r_latest", latest)
    df = df.withColumn(
        "specific_month",
        F.when(F.col("specific_month").isNull() & F.col("period").isNull(), F.col("_r_latest")).otherwise(
            F.col("specific_month")
        ),
    )
    df = df.withColumns(
        {
            "_r_single": F.coalesce(F.col("specific_month"), F.col("_r_latest")),
            "_r_last3": F.coalesce(F.col("period") == F.lit("last_3_months"), F.lit(False)),
            "_r_trail3": trailing_start(F.col("_r_latest"), 3),
            "_r_trail6": trailing_start(F.col("_r_latest"), 6),
        }
    )
    i = F.col("intent")
    single, last3, latest_c = F.col("_r_single"), F.col("_r_last3"), F.col("_r_latest")
    start = (
        F.when(i.isin("revenue_vs_budget", "opex_breakdown", "ebitda"), single)
        .when(i == "revenue_trend", F.when(last3, F.col("_r_trail3")).otherwise(F.col("_r_trail6")))
        .when(i == "gross_margin", F.when(last3, F.col("_r_trail3")).otherwise(single))
        .when(i == "cash_trend", F.col("_r_trail6"))
    )
    end = (
        F.when(i.isin("revenue_vs_budget", "opex_breakdown", "ebitda"), single)
        .when(i.isin("revenue_trend", "cash_trend"), latest_c)
        .when(i == "gross_margin", F.when(last3, latest_c).otherwise(single))
    )
    df = df.withColumns({"start_month": start, "end_month": end})
    return df.drop("_r_latest", "_r_single", "_r_last3", "_r_trail3", "_r_trail6")


def intent_mix(questions: DataFrame) -> DataFrame:
    """Questions per intent and UTC month of asking: all rows, and distinct question ids."""
    labelled = with_labels(questions, labels=("intent",))
    return labelled.groupBy(utc_month("asked_at").alias("asked_month"), "intent").agg(
        F.count(F.lit(1)).cast("bigint").alias("questions"),
        F.count_distinct("question_id").cast("bigint").alias("distinct_questions"),
    )


def unanswered_terms(questions: DataFrame) -> DataFrame:
    """Words and word pairs of the questions that no report rule recognises.

    Counts the unanswered and all questions with each term; a question_id counts once.  Questions of
    the same text are counted together first, so a text is taken apart once.
    """
    texts = questions.dropDuplicates(["question_id"]).groupBy("text").agg(F.count("*").alias("asked"))
    words = F.regexp_extract_all(F.lower("text"), F.lit(r"[\p{L}\p{Nd}]+"), F.lit(0))
    pairs = F.zip_with(
        F.slice("words", 1, F.greatest(F.size("words") - 1, F.lit(0))), F.slice("words", 2, F.size("words")), lambda a, b: F.concat_ws(" ", a, b)
    )
    terms = (
        with_labels(texts, labels=("intent",))
        .select(F.when(F.col("intent") == "general", F.col("asked")).otherwise(0).alias("unanswered"), "asked", words.alias("words"))
        .select("unanswered", "asked", F.explode(F.array_distinct(F.concat("words", pairs))).alias("term"))
    )
    counted = terms.groupBy("term").agg(F.sum("unanswered").alias("unanswered_questions"), F.sum("asked").alias("all_questions"))
    return counted.where("unanswered_questions > 0").withColumn(
        "unanswered_pct", F.col("unanswered_questions") / F.col("all_questions") * 100
    )
