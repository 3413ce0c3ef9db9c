"""Independent SQL statements of the question-log reports, written for DuckDB over the raw tables.

DuckDB's regular expressions have no look-behind, so whole-word month matching uses a consuming
boundary group instead; the first match is the same.  ``answer_questions`` is stated per question
(no shared report keys), an independent formulation of the Spark job.
"""

from finledger.plans.ledger_sql import LEDGER_CTES, _BURN_ALL

_W = "[^A-Za-z0-9_]"

LABEL_CTES = rf"""
q AS (SELECT question_id, asked_at, lower(COALESCE(text, '')) AS t FROM questions),
lab AS (SELECT question_id, asked_at, t,
  CASE
    WHEN regexp_matches(t, 'revenue.*vs.*budget|revenue.*compared.*budget|actual.*revenue.*budget|budget.*vs.*revenue|revenue.*against.*budget') THEN 'revenue_vs_budget'
    WHEN regexp_matches(t, 'revenue.*trend|revenue.*over.*time|revenue.*last.*months?|show.*revenue') THEN 'revenue_trend'
    WHEN regexp_matches(t, 'gross.*margin|margin.*trend|margin.*percent|profitability') THEN 'gross_margin'
    WHEN regexp_matches(t, 'opex.*breakdown|operating.*expense|break.*down.*expense|expense.*categor|spending.*breakdown|break.*down.*opex|spending.*category') THEN 'opex_breakdown'
    WHEN regexp_matches(t, 'cash.*runway|cash.*burn|how.*long.*cash|runway') THEN 'cash_runway'
    WHEN regexp_matches(t, 'cash.*trend|cash.*over.*time|cash.*balance') THEN 'cash_trend'
    WHEN regexp_matches(t, 'ebitda|operating.*profit|earnings') THEN 'ebitda'
    ELSE 'general' END AS intent,
  CASE
    WHEN regexp_matches(t, 'last.*3.*months?') THEN 'last_3_months'
    WHEN regexp_matches(t, 'last.*6.*months?') THEN 'last_6_months'
    WHEN regexp_matches(t, 'last.*month') THEN 'last_month'
    WHEN regexp_matches(t, 'this.*month') THEN 'current_month'
    WHEN regexp_matches(t, 'ytd|year.*to.*date') THEN 'ytd'
    WHEN regexp_matches(t, 'q[1-4]') THEN 'q' || regexp_extract(t, 'q([1-4])', 1)
  END AS period,
  CASE WHEN regexp_extract(t, '202[3-6]', 0) = '' THEN 2025
       ELSE CAST(regexp_extract(t, '202[3-6]', 0) AS INTEGER) END AS yr,
  regexp_extract(t, '(^|{_W})(jan(uary)?|feb(ruary)?|mar(ch)?|apr(il)?|may|june?|july?|aug(ust)?|sep(t|tember)?|oct(ober)?|nov(ember)?|dec(ember)?)({_W}|$)', 2) AS word,
  CASE WHEN contains(t, 'jan') THEN 1 WHEN contains(t, 'feb') THEN 2 WHEN contains(t, 'mar') THEN 3
       WHEN contains(t, 'apr') THEN 4 WHEN contains(t, 'may') THEN 5 WHEN contains(t, 'jun') THEN 6
       WHEN contains(t, 'jul') THEN 7 WHEN contains(t, 'aug') THEN 8 WHEN contains(t, 'sep') THEN 9
       WHEN contains(t, 'oct') THEN 10 WHEN contains(t, 'nov') THEN 11 WHEN contains(t, 'dec') THEN 12 END AS sub_num
  FROM q),
lab2 AS (SELECT *,
  CASE WHEN word = '' THEN NULL
       ELSE list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'], substr(word, 1, 3)) END AS word_num
  FROM lab),
labs AS (SELECT question_id, asked_at, intent, period,
  CASE WHEN word_num IS NOT NULL THEN make_date(yr, word_num, 1) END AS specific_month,
  CASE WHEN sub_num IS NOT NULL THEN make_date(yr, sub_num, 1) END AS substring_month
  FROM lab2)"""

LABEL_INTENTS_SQL = "WITH " + LABEL_CTES + "\nSELECT question_id, intent FROM labs"
EXTRACT_MONTHS_SQL = "WITH " + LABEL_CTES + "\nSELECT question_id, specific_month FROM labs"
EXTRACT_MONTHS_SUBSTRING_SQL = (
    "WITH " + LABEL_CTES + "\nSELECT question_id, substring_month AS specific_month FROM labs"
)
EXTRACT_PERIODS_SQL = "WITH " + LABEL_CTES + "\nSELECT question_id, period FROM labs"

RESOLVE_CTES = (
    LEDGER_CTES
    + ",\n"
    + LABEL_CTES
    + """,
lm AS (SELECT MAX(month) AS l FROM ca),
r1 AS (SELECT labs.*, lm.l,
  CASE WHEN specific_month IS NULL AND period IS NULL THEN lm.l ELSE specific_month END AS sm
  FROM labs, lm),
res AS (SELECT question_id, asked_at, intent, sm AS specific_month, period,
  CASE WHEN intent IN ('revenue_vs_budget', 'opex_breakdown', 'ebitda') THEN COALESCE(sm, l)
       WHEN intent = 'revenue_trend' THEN CAST(l - (CASE WHEN period = 'last_3_months' THEN INTERVAL 2 MONTH ELSE INTERVAL 5 MONTH END) AS DATE)
       WHEN intent = 'gross_margin' THEN CASE WHEN period = 'last_3_months' THEN CAST(l - INTERVAL 2 MONTH AS DATE) ELSE COALESCE(sm, l) END
       WHEN intent = 'cash_trend' THEN CAST(l - INTERVAL 5 MONTH AS DATE) END AS start_month,
  CASE WHEN intent IN ('revenue_vs_budget', 'opex_breakdown', 'ebitda') THEN COALESCE(sm, l)
       WHEN intent IN ('revenue_trend', 'cash_trend') THEN l
       WHEN intent = 'gross_margin' THEN CASE WHEN period = 'last_3_months' THEN l ELSE COALESCE(sm, l) END
  END AS end_month
  FROM r1)"""
)

RESOLVE_RANGES_SQL = (
    "WITH "
    + RESOLVE_CTES
    + "\nSELECT question_id, intent, specific_month, period, start_month, end_month FROM res"
)

ANSWER_QUESTIONS_SQL = (
    "WITH "
    + RESOLVE_CTES
    + ",\n"
    + _BURN_ALL
    + """,
resq AS (SELECT DISTINCT question_id, intent, start_month, end_month FROM res),
pm AS (SELECT month,
    COALESCE(CAST(SUM(CASE WHEN cls='revenue' THEN x END) AS DOUBLE), 0) AS revenue_usd,
    COALESCE(CAST(SUM(CASE WHEN cls='cogs' THEN x END) AS DOUBLE), 0) AS cogs_usd,
    COALESCE(CAST(SUM(CASE WHEN cls='opex' THEN x END) AS DOUBLE), 0) AS opex_usd,
    COUNT(*) FILTER (WHERE cls='revenue') AS revenue_rows,
    COUNT(*) FILTER (WHERE cls='cogs') AS cogs_rows
  FROM uax GROUP BY month),
om AS (SELECT month, replace(account_category, 'Opex:', '') AS category,
    COALESCE(CAST(SUM(x) AS DOUBLE), 0) AS amount_usd FROM uax WHERE cls='opex' GROUP BY 1, 2),
bm AS (SELECT month, COALESCE(CAST(SUM(x) AS DOUBLE), 0) AS budget_usd FROM ubx
  WHERE account_category = 'Revenue' GROUP BY month),
rvbm AS (SELECT COALESCE(a.month, b.month) AS month, COALESCE(a.revenue_usd, 0) AS actual_usd,
    COALESCE(b.budget_usd, 0) AS budget_usd
  FROM (SELECT month, revenue_usd FROM pm WHERE revenue_rows > 0) a FULL OUTER JOIN bm b ON a.month = b.month),
f_rvb AS (
  SELECT r.question_id, r.intent, NULL::DATE AS month, NULL::VARCHAR AS category, u.metric, u.value
  FROM resq r JOIN rvbm v ON r.intent = 'revenue_vs_budget' AND v.month = r.end_month,
  LATERAL (VALUES ('actual_usd', v.actual_usd), ('budget_usd', v.budget_usd),
     ('variance_pct', CASE WHEN v.budget_usd > 0 THEN (v.actual_usd - v.budget_usd) / v.budget_usd * 100 ELSE 0 END)) u(metric, value)),
rt AS (SELECT r.question_id, r.intent, p.month, p.revenue_usd FROM resq r JOIN pm p
  ON r.intent = 'revenue_trend' AND p.revenue_rows > 0 AND p.month BETWEEN r.start_month AND r.end_month),
rtg AS (SELECT r.question_id, r.intent,
    (SELECT revenue_usd FROM rt WHERE rt.question_id = r.question_id ORDER BY month LIMIT 1) AS first_usd,
    (SELECT revenue_usd FROM rt WHERE rt.question_id = r.question_id ORDER BY month DESC LIMIT 1) AS last_usd,
    (SELECT COUNT(*) FROM rt WHERE rt.question_id = r.question_id) AS n
  FROM (SELECT DISTINCT question_id, intent FROM resq WHERE intent = 'revenue_trend') r),
f_rt AS (
  SELECT question_id, intent, month, NULL::VARCHAR AS category, 'revenue_usd' AS metric, revenue_usd AS value FROM rt
  UNION ALL
  SELECT question_id, intent, NULL, NULL, u.metric, u.value FROM rtg,
  LATERAL (VALUES ('first_usd', first_usd), ('last_usd', last_usd),
     ('growth_pct', CASE WHEN n < 2 THEN NULL WHEN first_usd > 0 THEN (last_usd - first_usd) / first_usd * 100 ELSE 0 END)) u(metric, value)),
gmr AS (SELECT r.question_id, r.intent, r.start_month, r.end_month, p.month, p.revenue_usd, p.cogs_usd,
    CASE WHEN p.revenue_usd = 0 THEN 0 ELSE (p.revenue_usd - p.cogs_usd) / p.revenue_usd * 100 END AS gross_margin_pct
  FROM resq r JOIN pm p ON r.intent = 'gross_margin' AND p.revenue_rows + p.cogs_rows > 0
   AND p.month BETWEEN r.start_month AND r.end_month),
f_gm AS (
  SELECT question_id, intent, month, NULL::VARCHAR AS category, u.metric, u.value FROM gmr,
  LATERAL (VALUES ('revenue_usd', revenue_usd), ('cogs_usd', cogs_usd), ('gross_margin_pct', gross_margin_pct)) u(metric, value)
  UNION ALL
  SELECT r.question_id, r.intent, NULL, NULL, 'avg_margin_pct',
    (SELECT AVG(gross_margin_pct) FROM gmr WHERE gmr.question_id = r.question_id)
  FROM (SELECT DISTINCT question_id, intent FROM resq
        WHERE intent = 'gross_margin' AND start_month IS DISTINCT FROM end_month) r),
ob AS (SELECT r.question_id, r.intent, r.end_month AS month, o.category, o.amount_usd
  FROM resq r JOIN om o ON r.intent = 'opex_breakdown' AND o.month = r.end_month),
obt AS (SELECT question_id, intent, SUM(amount_usd) AS total FROM ob GROUP BY question_id, intent),
f_ob AS (
  SELECT ob.question_id, ob.intent, ob.month, ob.category, u.metric, u.value FROM ob
  JOIN obt ON ob.question_id = obt.question_id,
  LATERAL (VALUES ('amount_usd', ob.amount_usd),
     ('share_pct', CASE WHEN obt.total = 0 THEN NULL ELSE ob.amount_usd / obt.total * 100 END)) u(metric, value)
  UNION ALL
  SELECT question_id, intent, NULL, NULL, 'total_opex_usd', total FROM obt),
f_cr AS (
  SELECT r.question_id, r.intent, NULL::DATE AS month, NULL::VARCHAR AS category, u.metric, u.value
  FROM resq r, w,
  LATERAL (VALUES ('cash_usd', w.cash_usd), ('avg_burn_usd', w.avg_burn_usd), ('runway_months', w.runway_months)) u(metric, value)
  WHERE r.intent = 'cash_runway'),
ctm AS (SELECT r.question_id, r.intent, b.month, b.balance FROM resq r JOIN bal b
  ON r.intent = 'cash_trend' AND b.month BETWEEN r.start_month AND r.end_month),
ctg AS (SELECT r.question_id, r.intent,
    (SELECT balance FROM ctm WHERE ctm.question_id = r.question_id ORDER BY month LIMIT 1) AS first_usd,
    (SELECT balance FROM ctm WHERE ctm.question_id = r.question_id ORDER BY month DESC LIMIT 1) AS last_usd,
    (SELECT COUNT(*) FROM ctm WHERE ctm.question_id = r.question_id) AS n
  FROM (SELECT DISTINCT question_id, intent FROM resq WHERE intent = 'cash_trend') r),
f_ct AS (
  SELECT question_id, intent, month, NULL::VARCHAR AS category, 'cash_balance_usd' AS metric, balance AS value FROM ctm
  UNION ALL
  SELECT question_id, intent, NULL, NULL, u.metric, u.value FROM ctg,
  LATERAL (VALUES ('first_usd', first_usd), ('last_usd', last_usd),
     ('net_change_usd', CASE WHEN n >= 2 THEN last_usd - first_usd END)) u(metric, value)),
eb AS (SELECT r.question_id, r.intent, r.end_month AS month,
    COALESCE(p.revenue_usd, 0) AS revenue, COALESCE(p.cogs_usd, 0) AS cogs, COALESCE(p.opex_usd, 0) AS opex
  FROM resq r LEFT JOIN pm p ON p.month = r.end_month WHERE r.intent = 'ebitda'),
f_eb AS (
  SELECT question_id, intent, month, NULL::VARCHAR AS category, u.metric, u.value FROM eb,
  LATERAL (VALUES ('revenue', revenue), ('cogs', cogs), ('opex', opex), ('ebitda', revenue - cogs - opex),
     ('ebitda_margin_pct', CASE WHEN revenue > 0 THEN (revenue - cogs - opex) / revenue * 100 END)) u(metric, value)),
allf AS (
  SELECT * FROM f_rvb UNION ALL SELECT * FROM f_rt UNION ALL SELECT * FROM f_gm UNION ALL SELECT * FROM f_ob
  UNION ALL SELECT * FROM f_cr UNION ALL SELECT * FROM f_ct UNION ALL SELECT * FROM f_eb),
per_q AS (SELECT question_id, intent, month, category, metric, value,
    COUNT(*) OVER (PARTITION BY question_id) AS k FROM allf)
SELECT res.question_id, res.intent, d.month, d.category, d.metric, d.value
FROM res
LEFT JOIN (SELECT DISTINCT question_id, intent, month, category, metric, value, k FROM per_q) d
  ON d.question_id = res.question_id AND d.intent = res.intent"""
)

STREAM_LABEL_INTENTS_SQL = (
    "WITH " + LABEL_CTES + "\nSELECT question_id, asked_at, intent, period, specific_month FROM labs"
)

QUESTION_INTENT_MIX_SQL = (
    "WITH "
    + LABEL_CTES
    + """
SELECT CAST(date_trunc('month', CAST(timezone('UTC', asked_at) AS DATE)) AS DATE) AS asked_month, intent,
  COUNT(*) AS questions, COUNT(DISTINCT question_id) AS distinct_questions
FROM labs GROUP BY 1, 2"""
)
