"""Independent SQL statements of the ledger reports, written for DuckDB over the raw tables.

Each constant is a complete query over views named ``actuals``, ``budget``, ``fx``, ``cash`` and
``questions``.  The tests run them in DuckDB and compare with the Spark jobs.  They are a second,
independent statement of each report (window ranking instead of ``max_by``, joins instead of
stacked aggregates) and use the same default report windows as ``finledger.jobs``.
"""

# The month rule: yyyy-MM / yyyy-M, or a valid yyyy-MM-dd date, as the first day of the month.
_MONTH = r"""CASE
  WHEN regexp_full_match({c}, '\d{{4}}-(0?[1-9]|1[0-2])')
    THEN make_date(CAST(substr({c}, 1, 4) AS INTEGER), CAST(substr({c}, 6) AS INTEGER), 1)
  WHEN regexp_full_match({c}, '\d{{4}}-\d{{2}}-\d{{2}}')
    THEN CAST(date_trunc('month', TRY_CAST({c} AS DATE)) AS DATE)
END"""


def month_rule(column: str = "month") -> str:
    return _MONTH.format(c=column)


LEDGER_CTES = f"""
ca AS (
  SELECT entry_id, {month_rule('month')} AS month, entity, account_category, amount, currency, posted_at
  FROM actuals WHERE {month_rule('month')} IS NOT NULL
),
cb AS (
  SELECT budget_line_id, {month_rule('month')} AS month, entity, account_category, amount, currency
  FROM budget WHERE {month_rule('month')} IS NOT NULL
),
cf AS (
  SELECT rate_id, {month_rule('month')} AS month, currency, rate_to_usd, loaded_at
  FROM fx WHERE {month_rule('month')} IS NOT NULL
),
cc AS (
  SELECT snapshot_id, {month_rule('month')} AS month, entity, cash_usd
  FROM cash WHERE {month_rule('month')} IS NOT NULL
),
lk AS (
  SELECT month, currency, rate_to_usd FROM (
    SELECT month, currency, rate_to_usd,
           row_number() OVER (PARTITION BY month, currency ORDER BY loaded_at DESC, rate_id DESC) AS rn
    FROM cf) WHERE rn = 1
),
ua AS (
  SELECT ca.*,
         CASE WHEN lk.month IS NULL THEN CAST(1 AS DECIMAL(12,6)) ELSE lk.rate_to_usd END AS rate_to_usd,
         lk.month IS NULL AS fx_missing
  FROM ca LEFT JOIN lk ON ca.month = lk.month AND ca.currency = lk.currency
),
ub AS (
  SELECT cb.*,
         CASE WHEN lk.month IS NULL THEN CAST(1 AS DECIMAL(12,6)) ELSE lk.rate_to_usd END AS rate_to_usd,
         lk.month IS NULL AS fx_missing
  FROM cb LEFT JOIN lk ON cb.month = lk.month AND cb.currency = lk.currency
),
uax AS (
  SELECT *, amount * rate_to_usd AS x,
         CASE WHEN account_category = 'Revenue' THEN 'revenue'
              WHEN account_category = 'COGS' THEN 'cogs'
              WHEN starts_with(account_category, 'Opex:') THEN 'opex'
              ELSE 'other' END AS cls
  FROM ua
),
ubx AS (SELECT *, amount * rate_to_usd AS x FROM ub),
bal AS (
  SELECT month, COALESCE(CAST(SUM(cash_usd) AS DOUBLE), 0) AS balance FROM cc GROUP BY month
),
ebal AS (
  SELECT entity, month, COALESCE(CAST(SUM(cash_usd) AS DOUBLE), 0) AS balance FROM cc GROUP BY entity, month
)"""


def _q(body: str) -> str:
    return "WITH " + LEDGER_CTES + ",\n" + body


def _usd(expr: str) -> str:
    return f"COALESCE(CAST(SUM({expr}) AS DOUBLE), 0)"


CLEAN_ACTUALS_SQL = _q("z AS (SELECT 1) SELECT * FROM ca")
CLEAN_BUDGET_SQL = _q("z AS (SELECT 1) SELECT * FROM cb")
CLEAN_CASH_SQL = _q("z AS (SELECT 1) SELECT * FROM cc")
FX_RATE_LOOKUP_SQL = _q("z AS (SELECT 1) SELECT * FROM lk")

USD_ACTUALS_SQL = _q(
    "z AS (SELECT 1) SELECT entry_id, month, entity, account_category, amount, currency, posted_at, "
    "rate_to_usd, CAST(amount * rate_to_usd AS DOUBLE) AS amount_usd, fx_missing FROM ua"
)
USD_BUDGET_SQL = _q(
    "z AS (SELECT 1) SELECT budget_line_id, month, entity, account_category, amount, currency, "
    "rate_to_usd, CAST(amount * rate_to_usd AS DOUBLE) AS amount_usd, fx_missing FROM ub"
)

MONTHLY_PNL_SQL = _q(
    f"""p AS (
  SELECT month,
    {_usd("CASE WHEN cls='revenue' THEN x END")} AS revenue_usd,
    {_usd("CASE WHEN cls='cogs' THEN x END")} AS cogs_usd,
    {_usd("CASE WHEN cls='opex' THEN x END")} AS opex_usd,
    COUNT(*) FILTER (WHERE cls='revenue') AS revenue_rows,
    COUNT(*) FILTER (WHERE cls='cogs') AS cogs_rows,
    COUNT(*) FILTER (WHERE cls='opex') AS opex_rows,
    COUNT(*) FILTER (WHERE cls='other') AS other_rows
  FROM uax GROUP BY month)
SELECT month, revenue_usd, cogs_usd, opex_usd, revenue_usd - cogs_usd - opex_usd AS ebitda_usd,
       revenue_rows, cogs_rows, opex_rows, other_rows FROM p"""
)

PNL_BY_ENTITY_MONTH_SQL = _q(
    f"""p AS (
  SELECT entity, month,
    {_usd("CASE WHEN cls='revenue' THEN x END")} AS revenue_usd,
    {_usd("CASE WHEN cls='cogs' THEN x END")} AS cogs_usd,
    {_usd("CASE WHEN cls='opex' THEN x END")} AS opex_usd,
    COUNT(*) FILTER (WHERE cls='revenue') AS revenue_rows,
    COUNT(*) FILTER (WHERE cls='cogs') AS cogs_rows,
    COUNT(*) FILTER (WHERE cls='opex') AS opex_rows,
    COUNT(*) FILTER (WHERE cls='other') AS other_rows
  FROM uax GROUP BY entity, month)
SELECT entity, month, revenue_usd, cogs_usd, opex_usd, revenue_usd - cogs_usd - opex_usd AS ebitda_usd,
       revenue_rows, cogs_rows, opex_rows, other_rows FROM p"""
)


def _rvb(keys: str, start: str, end: str) -> str:
    k = keys + ", " if keys else ""
    on = " AND ".join(f"a.{c.strip()} IS NOT DISTINCT FROM b.{c.strip()}" for c in (keys.split(",") if keys else []))
    on = (on + " AND " if on else "") + "a.month = b.month"
    sel = ", ".join(f"COALESCE(a.{c.strip()}, b.{c.strip()}) AS {c.strip()}" for c in (keys.split(",") if keys else []))
    sel = (sel + ", " if sel else "")
    return f"""ra AS (
  SELECT {k}month, {_usd("x")} AS actual_usd FROM uax
  WHERE account_category = 'Revenue' AND month BETWEEN DATE '{start}-01' AND DATE '{end}-01'
  GROUP BY {k}month),
rb AS (
  SELECT {k}month, {_usd("x")} AS budget_usd FROM ubx
  WHERE account_category = 'Revenue' AND month BETWEEN DATE '{start}-01' AND DATE '{end}-01'
  GROUP BY {k}month),
j AS (
  SELECT {sel}COALESCE(a.month, b.month) AS month,
         COALESCE(a.actual_usd, 0) AS actual_usd, COALESCE(b.budget_usd, 0) AS budget_usd
  FROM ra a FULL OUTER JOIN rb b ON {on})"""


REVENUE_VS_BUDGET_SQL = _q(
    _rvb("", "2024-07", "2025-12")
    + """
SELECT month, actual_usd, budget_usd, actual_usd - budget_usd AS variance_usd,
       CASE WHEN budget_usd = 0 THEN 0 ELSE (actual_usd - budget_usd) / budget_usd * 100 END AS variance_pct
FROM j"""
)

REVENUE_VS_BUDGET_BY_ENTITY_SQL = _q(
    _rvb("entity", "2024-07", "2025-12")
    + """
SELECT entity, month, actual_usd, budget_usd, actual_usd - budget_usd AS variance_usd,
       CASE WHEN budget_usd = 0 THEN 0 ELSE (actual_usd - budget_usd) / budget_usd * 100 END AS variance_pct
FROM j"""
)

BUDGET_STATUS_SQL = _q(
    _rvb("", "2025-06", "2025-06")
    + """,
s AS (SELECT month, actual_usd, budget_usd,
   CASE WHEN budget_usd > 0 THEN (actual_usd - budget_usd) / budget_usd * 100 ELSE 0 END AS variance_pct FROM j)
SELECT month, actual_usd, budget_usd, variance_pct,
       CASE WHEN variance_pct > 0 THEN 'Above budget' ELSE 'Below budget' END AS status FROM s"""
)

BUDGET_STATUS_BY_ENTITY_SQL = _q(
    _rvb("entity", "2025-06", "2025-06")
    + """,
s AS (SELECT entity, actual_usd, budget_usd,
   CASE WHEN budget_usd > 0 THEN (actual_usd - budget_usd) / budget_usd * 100 ELSE 0 END AS variance_pct FROM j)
SELECT entity, actual_usd, budget_usd, variance_pct,
       CASE WHEN variance_pct > 0 THEN 'Above budget' ELSE 'Below budget' END AS status FROM s"""
)

_REV_RANGE = "account_category = 'Revenue' AND month BETWEEN DATE '{s}-01' AND DATE '{e}-01'"

REVENUE_TREND_SQL = _q(
    f"""t AS (SELECT month, {_usd("x")} AS revenue_usd FROM uax
  WHERE {_REV_RANGE.format(s="2024-07", e="2025-12")} GROUP BY month)
SELECT month, revenue_usd FROM t"""
)

REVENUE_TREND_BY_ENTITY_SQL = _q(
    f"""t AS (SELECT entity, month, {_usd("x")} AS revenue_usd FROM uax
  WHERE {_REV_RANGE.format(s="2024-07", e="2025-12")} GROUP BY entity, month)
SELECT entity, month, revenue_usd FROM t"""
)

REVENUE_GROWTH_SQL = _q(
    f"""t AS (SELECT month, {_usd("x")} AS revenue_usd FROM uax
  WHERE {_REV_RANGE.format(s="2025-07", e="2025-12")} GROUP BY month),
e AS (SELECT
   (SELECT revenue_usd FROM t ORDER BY month LIMIT 1) AS first_usd,
   (SELECT revenue_usd FROM t ORDER BY month DESC LIMIT 1) AS last_usd,
   (SELECT COUNT(*) FROM t) AS n)
SELECT first_usd, last_usd,
  CASE WHEN n < 2 THEN NULL WHEN first_usd > 0 THEN (last_usd - first_usd) / first_usd * 100 ELSE 0 END AS growth_pct
FROM e"""
)

REVENUE_MONTH_OVER_MONTH_SQL = _q(
    f"""t AS (SELECT month, {_usd("x")} AS revenue_usd FROM uax WHERE account_category = 'Revenue' GROUP BY month),
l AS (SELECT month, revenue_usd, lag(revenue_usd) OVER (ORDER BY month) AS prev FROM t)
SELECT month, revenue_usd, revenue_usd - prev AS change_usd,
  CASE WHEN prev IS NULL OR prev = 0 THEN NULL ELSE (revenue_usd - prev) / prev * 100 END AS change_pct
FROM l"""
)


def _gm(keys: str, s: str, e: str) -> str:
    k = keys + ", " if keys else ""
    return f"""g AS (SELECT {k}month,
    {_usd("CASE WHEN cls='revenue' THEN x END")} AS revenue_usd,
    {_usd("CASE WHEN cls='cogs' THEN x END")} AS cogs_usd
  FROM uax WHERE cls IN ('revenue', 'cogs') AND month BETWEEN DATE '{s}-01' AND DATE '{e}-01'
  GROUP BY {k}month),
gm AS (SELECT {k}month, revenue_usd, cogs_usd, revenue_usd - cogs_usd AS gross_profit_usd,
   CASE WHEN revenue_usd = 0 THEN 0 ELSE (revenue_usd - cogs_usd) / revenue_usd * 100 END AS gross_margin_pct
  FROM g)"""


GROSS_MARGIN_TREND_SQL = _q(_gm("", "2024-07", "2025-12") + "\nSELECT * FROM gm")
GROSS_MARGIN_BY_ENTITY_SQL = _q(_gm("entity", "2024-07", "2025-12") + "\nSELECT * FROM gm")
AVERAGE_GROSS_MARGIN_SQL = _q(_gm("", "2025-10", "2025-12") + "\nSELECT AVG(gross_margin_pct) AS avg_margin_pct FROM gm")

_OPEX_CAT = "replace(account_category, 'Opex:', '')"

OPEX_BREAKDOWN_SQL = _q(
    f"""o AS (SELECT {_OPEX_CAT} AS category, {_usd("x")} AS amount_usd FROM uax
  WHERE cls = 'opex' AND month = DATE '2025-06-01' GROUP BY 1)
SELECT category, amount_usd, DATE '2025-06-01' AS month,
  CAST(row_number() OVER (ORDER BY amount_usd DESC, category ASC) AS INTEGER) AS position FROM o"""
)

OPEX_BREAKDOWN_BY_ENTITY_SQL = _q(
    f"""o AS (SELECT entity, {_OPEX_CAT} AS category, {_usd("x")} AS amount_usd FROM uax
  WHERE cls = 'opex' AND month = DATE '2025-06-01' GROUP BY 1, 2)
SELECT entity, category, amount_usd FROM o"""
)

OPEX_SHARE_SQL = _q(
    f"""o AS (SELECT {_OPEX_CAT} AS category, {_usd("x")} AS amount_usd FROM uax
  WHERE cls = 'opex' AND month = DATE '2025-06-01' GROUP BY 1),
t AS (SELECT SUM(amount_usd) AS total FROM o)
SELECT category, amount_usd, DATE '2025-06-01' AS month,
  CAST(row_number() OVER (ORDER BY amount_usd DESC, category ASC) AS INTEGER) AS position,
  t.total AS total_opex_usd,
  CASE WHEN t.total = 0 THEN NULL ELSE amount_usd / t.total * 100 END AS share_pct
FROM o, t"""
)

OPEX_TREND_SQL = _q(
    f"""o AS (SELECT month, {_usd("x")} AS opex_usd FROM uax
  WHERE cls = 'opex' AND month BETWEEN DATE '2024-07-01' AND DATE '2025-12-01' GROUP BY month)
SELECT month, opex_usd FROM o"""
)

OPEX_TREND_BY_CATEGORY_SQL = _q(
    f"""o AS (SELECT month, {_OPEX_CAT} AS category, {_usd("x")} AS amount_usd FROM uax
  WHERE cls = 'opex' AND month BETWEEN DATE '2024-07-01' AND DATE '2025-12-01' GROUP BY 1, 2)
SELECT month, category, amount_usd FROM o"""
)

_EBITDA_AGG = f"""{_usd("CASE WHEN cls='revenue' THEN x END")} AS revenue,
    {_usd("CASE WHEN cls='cogs' THEN x END")} AS cogs,
    {_usd("CASE WHEN cls='opex' THEN x END")} AS opex"""

EBITDA_SQL = _q(
    f"""e AS (SELECT {_EBITDA_AGG} FROM uax WHERE month = DATE '2025-06-01')
SELECT revenue, cogs, opex, revenue - cogs - opex AS ebitda, DATE '2025-06-01' AS month FROM e"""
)

EBITDA_BY_ENTITY_SQL = _q(
    f"""e AS (SELECT entity, {_EBITDA_AGG} FROM uax WHERE month = DATE '2025-06-01' GROUP BY entity)
SELECT entity, revenue, cogs, opex, revenue - cogs - opex AS ebitda FROM e"""
)

EBITDA_TREND_SQL = _q(
    f"""e AS (SELECT month, {_EBITDA_AGG} FROM uax
  WHERE month BETWEEN DATE '2024-07-01' AND DATE '2025-12-01' GROUP BY month)
SELECT revenue, cogs, opex, revenue - cogs - opex AS ebitda, month FROM e"""
)

EBITDA_MARGIN_SQL = _q(
    f"""e AS (SELECT {_EBITDA_AGG} FROM uax WHERE month = DATE '2025-06-01')
SELECT revenue, cogs, opex, revenue - cogs - opex AS ebitda, DATE '2025-06-01' AS month,
  CASE WHEN revenue > 0 THEN (revenue - cogs - opex) / revenue * 100 END AS ebitda_margin_pct FROM e"""
)

REVENUE_SHARE_BY_ENTITY_SQL = _q(
    f"""r AS (SELECT entity, {_usd("x")} AS revenue_usd FROM uax
  WHERE account_category = 'Revenue' AND month = DATE '2025-06-01' GROUP BY entity),
t AS (SELECT {_usd("x")} AS total FROM uax WHERE account_category = 'Revenue' AND month = DATE '2025-06-01')
SELECT entity, revenue_usd, CASE WHEN t.total = 0 THEN NULL ELSE revenue_usd / t.total * 100 END AS share_pct
FROM r, t"""
)

UNMAPPED_ACCOUNTS_SQL = _q(
    f"""u AS (SELECT account_category, COUNT(*) AS row_count, {_usd("x")} AS amount_usd,
  MIN(month) AS first_month, MAX(month) AS last_month FROM uax WHERE cls = 'other' GROUP BY account_category)
SELECT * FROM u"""
)

LATEST_MONTH_SQL = _q("z AS (SELECT 1) SELECT MAX(month) AS month FROM ca")

AVAILABLE_MONTHS_SQL = _q(
    "m AS (SELECT DISTINCT month FROM ca) "
    "SELECT month, CAST(row_number() OVER (ORDER BY month) AS INTEGER) AS position FROM m"
)

FX_MISSING_RATES_SQL = _q(
    """m AS (
  SELECT month, currency, amount, TRUE AS is_actual FROM ua WHERE fx_missing
  UNION ALL
  SELECT month, currency, amount, FALSE FROM ub WHERE fx_missing)
SELECT month, currency,
  COUNT(*) FILTER (WHERE is_actual) AS actual_rows,
  COUNT(*) FILTER (WHERE NOT is_actual) AS budget_rows,
  COALESCE(CAST(SUM(amount) FILTER (WHERE is_actual) AS DOUBLE), 0) AS actual_amount,
  COALESCE(CAST(SUM(amount) FILTER (WHERE NOT is_actual) AS DOUBLE), 0) AS budget_amount
FROM m GROUP BY month, currency"""
)

FX_RATE_CONFLICTS_SQL = _q(
    """c AS (SELECT month, currency, COUNT(DISTINCT rate_to_usd) AS rate_count,
   MIN(rate_to_usd) AS min_rate, MAX(rate_to_usd) AS max_rate
  FROM cf WHERE rate_to_usd IS NOT NULL GROUP BY month, currency HAVING COUNT(DISTINCT rate_to_usd) >= 2)
SELECT c.month, c.currency, c.rate_count, c.min_rate, c.max_rate, lk.rate_to_usd AS chosen_rate
FROM c JOIN lk ON c.month = lk.month AND c.currency = lk.currency"""
)

# ---- cash -------------------------------------------------------------------------------------

CASH_TREND_SQL = _q(
    "z AS (SELECT 1) SELECT month, balance AS cash_balance_usd FROM bal "
    "WHERE month BETWEEN DATE '2024-08-01' AND DATE '2026-01-01'"
)

CASH_TREND_BY_ENTITY_SQL = _q(
    "z AS (SELECT 1) SELECT entity, month, balance AS cash_usd FROM ebal "
    "WHERE month BETWEEN DATE '2024-08-01' AND DATE '2026-01-01'"
)

CURRENT_CASH_BALANCE_SQL = _q(
    "z AS (SELECT 1) SELECT (SELECT balance FROM bal ORDER BY month DESC LIMIT 1) AS cash_usd"
)

CURRENT_CASH_BY_ENTITY_SQL = _q(
    """r AS (SELECT entity, month, balance, row_number() OVER (PARTITION BY entity ORDER BY month DESC) AS rn FROM ebal)
SELECT entity, month, balance AS cash_usd FROM r WHERE rn = 1"""
)

LATEST_CASH_SNAPSHOT_SQL = _q(
    "z AS (SELECT 1) SELECT * FROM cc WHERE month = (SELECT MAX(month) FROM cc)"
)

_BURN = """r AS (SELECT {k}month, balance, row_number() OVER ({p} ORDER BY month DESC) AS rn FROM {src}),
k AS (SELECT * FROM r WHERE rn <= 3),
s AS (SELECT {k}
   MAX(CASE WHEN rn = 1 THEN balance END) AS newest,
   MAX(CASE WHEN rn = (SELECT MAX(rn) FROM k k2 {corr}) THEN balance END) AS oldest,
   COUNT(*) AS n
  FROM k {g}),
b AS (SELECT {k}newest AS cash_usd,
   CASE WHEN n >= 2 THEN (newest - oldest) / (n - 1) END AS avg_burn_usd, n FROM s),
w AS (SELECT {k}cash_usd, avg_burn_usd,
   CASE WHEN cash_usd <> 0 AND avg_burn_usd < 0 THEN cash_usd / abs(avg_burn_usd) END AS runway_months, n FROM b)"""

_BURN_ALL = _BURN.format(k="", p="", src="bal", corr="", g="")
_BURN_ENTITY = _BURN.format(
    k="entity, ", p="PARTITION BY entity", src="ebal", corr="WHERE k2.entity = k.entity", g="GROUP BY entity"
)
_RATING = """CASE WHEN runway_months < 6 THEN 'Critical' WHEN runway_months < 12 THEN 'Caution'
  WHEN runway_months IS NOT NULL THEN 'Healthy' END AS status"""

AVERAGE_BURN_RATE_SQL = _q(_BURN_ALL + "\nSELECT (SELECT avg_burn_usd FROM w) AS avg_burn_usd")
CASH_RUNWAY_SQL = _q(_BURN_ALL + "\nSELECT (SELECT runway_months FROM w) AS runway_months")
RUNWAY_STATUS_SQL = _q(
    _BURN_ALL
    + "\nSELECT (SELECT cash_usd FROM w) AS cash_usd, (SELECT avg_burn_usd FROM w) AS avg_burn_usd, "
    "(SELECT runway_months FROM w) AS runway_months, "
    "(SELECT " + _RATING.replace(" AS status", "") + " FROM w) AS status"
)
BURN_RATE_BY_ENTITY_SQL = _q(
    _BURN_ENTITY + "\nSELECT entity, avg_burn_usd, CAST(n AS INTEGER) AS months_used FROM w"
)
RUNWAY_STATUS_BY_ENTITY_SQL = _q(
    _BURN_ENTITY + "\nSELECT entity, cash_usd, avg_burn_usd, runway_months, " + _RATING + " FROM w"
)

CASH_NET_CHANGE_SQL = _q(
    """t AS (SELECT month, balance FROM bal WHERE month BETWEEN DATE '2025-08-01' AND DATE '2026-01-01'),
e AS (SELECT (SELECT balance FROM t ORDER BY month LIMIT 1) AS first_usd,
             (SELECT balance FROM t ORDER BY month DESC LIMIT 1) AS last_usd,
             (SELECT COUNT(*) FROM t) AS n)
SELECT first_usd, last_usd, CASE WHEN n >= 2 THEN last_usd - first_usd END AS net_change_usd FROM e"""
)

KPI_SNAPSHOT_SQL = _q(
    _BURN_ALL
    + f""",
lm AS (SELECT MAX(month) AS month FROM ca),
m AS (SELECT {_usd("CASE WHEN cls='revenue' THEN x END")} AS revenue_usd,
             {_usd("CASE WHEN cls='cogs' THEN x END")} AS cogs_usd
      FROM uax WHERE month = (SELECT month FROM lm))
SELECT (SELECT month FROM lm) AS month, revenue_usd,
  CASE WHEN revenue_usd = 0 THEN 0 ELSE (revenue_usd - cogs_usd) / revenue_usd * 100 END AS gross_margin_pct,
  (SELECT runway_months FROM w) AS runway_months
FROM m"""
)

REVENUE_FORECAST_SQL = _q(
    f"""t AS (SELECT month, {_usd("x")} AS y FROM uax WHERE account_category = 'Revenue' GROUP BY month),
t0 AS (SELECT MIN(month) AS m0 FROM t),
p AS (SELECT CAST(datediff('month', (SELECT m0 FROM t0), month) AS DOUBLE) AS t, y FROM t),
f AS (SELECT regr_slope(y, t) AS b, regr_intercept(y, t) AS a, COUNT(*) AS n FROM p),
h AS (SELECT CAST((SELECT MAX(month) FROM ca) + to_months(k) AS DATE) AS month FROM range(1, 4) r(k))
SELECT h.month, f.a + f.b * CAST(datediff('month', (SELECT m0 FROM t0), h.month) AS DOUBLE) AS forecast_usd
FROM h, f WHERE f.n >= 2"""
)

APPROX_ENTITIES_PER_MONTH_EXACT_SQL = _q(
    "z AS (SELECT 1) SELECT month, CAST(COUNT(DISTINCT entity) AS DOUBLE) AS entities_estimate FROM ca GROUP BY month"
)


def _status(table: str) -> str:
    return f"""CASE WHEN {table}.month IS NULL OR {table}.month = '' THEN 'blank'
      WHEN ({month_rule(table + '.month')}) IS NULL THEN 'invalid' ELSE 'ok' END"""


def _quality_part(table: str, value: str, cols: str, fx_cte: str | None) -> str:
    fx_part = (
        f"\n  UNION ALL SELECT '{table}', 'fx_missing', COUNT(*) FROM {fx_cte} WHERE fx_missing"
        if fx_cte
        else ""
    )
    return f"""
  SELECT '{table}' AS table_name, 'blank_month' AS reason, COUNT(*) AS row_count FROM {table} WHERE {_status(table)} = 'blank'
  UNION ALL SELECT '{table}', 'invalid_month', COUNT(*) FROM {table} WHERE {_status(table)} = 'invalid'
  UNION ALL SELECT '{table}', 'null_value', COUNT(*) FROM {table} WHERE {_status(table)} = 'ok' AND {value} IS NULL
  UNION ALL SELECT '{table}', 'repeated_row', COALESCE(SUM(n - 1), 0) FROM (SELECT COUNT(*) AS n FROM {table} GROUP BY {cols}){fx_part}"""


LEDGER_QUALITY_REPORT_SQL = _q(
    "qr AS ("
    + _quality_part("actuals", "amount", "entry_id, month, entity, account_category, amount, currency, posted_at", "ua")
    + "\n  UNION ALL"
    + _quality_part("budget", "amount", "budget_line_id, month, entity, account_category, amount, currency", "ub")
    + "\n  UNION ALL"
    + _quality_part("fx", "rate_to_usd", "rate_id, month, currency, rate_to_usd, loaded_at", None)
    + "\n  UNION ALL"
    + _quality_part("cash", "cash_usd", "snapshot_id, month, entity, cash_usd", None)
    + ")\nSELECT table_name, reason, CAST(row_count AS BIGINT) AS row_count FROM qr WHERE row_count > 0"
)

DUPLICATE_ENTRIES_SQL = """
SELECT entry_id, COUNT(*) AS copies, COUNT(DISTINCT posted_at) AS versions, COUNT(DISTINCT amount) AS amounts
FROM actuals GROUP BY entry_id HAVING COUNT(*) > 1"""

FORMATTED_BUDGET_REPORT_SQL = _q(
    _rvb("", "2024-07", "2025-12")
    + """,
v AS (SELECT month, actual_usd, budget_usd,
   CASE WHEN budget_usd = 0 THEN 0 ELSE (actual_usd - budget_usd) / budget_usd * 100 END AS variance_pct FROM j)
SELECT month, strftime(month, '%B %Y') AS month_label, actual_usd, budget_usd, variance_pct,
  '$' || printf('%.1f', actual_usd / 1e6) || 'M' AS actual_text,
  '$' || printf('%.1f', budget_usd / 1e6) || 'M' AS budget_text,
  CASE WHEN variance_pct >= 0 THEN '+' ELSE '' END || printf('%.1f', variance_pct) || '%' AS variance_text
FROM v"""
)

REPORT_JSON_ROUNDTRIP_SQL = REVENUE_VS_BUDGET_SQL

OPEX_VS_BUDGET_BY_CATEGORY_SQL = _q(
    f"""oa AS (SELECT month, {_OPEX_CAT} AS category, {_usd("x")} AS actual_usd FROM uax
  WHERE cls = 'opex' AND month BETWEEN DATE '2024-07-01' AND DATE '2025-12-01' GROUP BY 1, 2),
ob AS (SELECT month, {_OPEX_CAT} AS category, {_usd("x")} AS budget_usd FROM ubx
  WHERE starts_with(account_category, 'Opex:') AND month BETWEEN DATE '2024-07-01' AND DATE '2025-12-01' GROUP BY 1, 2),
j AS (SELECT COALESCE(oa.month, ob.month) AS month, COALESCE(oa.category, ob.category) AS category,
   COALESCE(actual_usd, 0) AS actual_usd, COALESCE(budget_usd, 0) AS budget_usd
  FROM oa FULL OUTER JOIN ob ON oa.month = ob.month AND oa.category = ob.category)
SELECT month, category, actual_usd, budget_usd, actual_usd - budget_usd AS variance_usd,
  CASE WHEN budget_usd = 0 THEN 0 ELSE (actual_usd - budget_usd) / budget_usd * 100 END AS variance_pct
FROM j"""
)

RUNWAY_HISTORY_SQL = _q(
    """h AS (SELECT month, balance AS cash_usd,
    first_value(balance) OVER (ORDER BY month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS oldest,
    COUNT(*) OVER (ORDER BY month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS n FROM bal),
b AS (SELECT month, cash_usd, CASE WHEN n >= 2 THEN (cash_usd - oldest) / (n - 1) END AS avg_burn_usd FROM h),
r AS (SELECT *, CASE WHEN cash_usd <> 0 AND avg_burn_usd < 0 THEN cash_usd / abs(avg_burn_usd) END AS runway_months FROM b)
SELECT month, cash_usd, avg_burn_usd, runway_months,
  CASE WHEN runway_months < 6 THEN 'Critical' WHEN runway_months < 12 THEN 'Caution'
       WHEN runway_months IS NOT NULL THEN 'Healthy' END AS status
FROM r"""
)

KPI_TILES_SQL = (
    "WITH k AS ("
    + KPI_SNAPSHOT_SQL
    + """)
SELECT month, strftime(month, '%B %Y') AS month_label, revenue_usd, gross_margin_pct, runway_months,
  '$' || printf('%.1f', revenue_usd / 1e6) || 'M' AS revenue_text,
  printf('%.1f', gross_margin_pct) || '%' AS margin_text,
  COALESCE(printf('%.1f', runway_months) || ' months', 'N/A') AS runway_text
FROM k"""
)

LATE_POSTINGS_BY_MONTH_SQL = _q(
    f"""l AS (SELECT month, x,
    CAST(timezone('UTC', posted_at) AS DATE) >= CAST(month + INTERVAL 2 MONTH AS DATE) AS late FROM uax)
SELECT month, COUNT(*) AS rows, COUNT(*) FILTER (WHERE late) AS late_rows,
  {_usd("x")} AS amount_usd, {_usd("CASE WHEN late THEN x END")} AS late_amount_usd
FROM l GROUP BY month"""
)

REVENUE_VS_BUDGET_YTD_SQL = _q(
    f"""ra AS (SELECT entity, {_usd("x")} AS actual_usd FROM uax
  WHERE account_category = 'Revenue' AND month BETWEEN DATE '2025-01-01' AND DATE '2025-06-01' GROUP BY entity),
rb AS (SELECT entity, {_usd("x")} AS budget_usd FROM ubx
  WHERE account_category = 'Revenue' AND month BETWEEN DATE '2025-01-01' AND DATE '2025-06-01' GROUP BY entity),
j AS (SELECT COALESCE(ra.entity, rb.entity) AS entity, COALESCE(actual_usd, 0) AS actual_usd, COALESCE(budget_usd, 0) AS budget_usd
  FROM ra FULL OUTER JOIN rb ON ra.entity = rb.entity)
SELECT entity, DATE '2025-01-01' AS start_month, DATE '2025-06-01' AS end_month, actual_usd, budget_usd,
  actual_usd - budget_usd AS variance_usd,
  CASE WHEN budget_usd = 0 THEN 0 ELSE (actual_usd - budget_usd) / budget_usd * 100 END AS variance_pct
FROM j"""
)

REVENUE_CONSTANT_CURRENCY_SQL = _q(
    f"""fr AS (SELECT currency, rate_to_usd AS c_rate FROM lk WHERE month = DATE '2025-06-01'),
r AS (SELECT u.entity, u.month, u.x,
    u.amount IS NOT NULL AS counts,
    u.amount * CASE WHEN fr.currency IS NULL AND u.fx_missing THEN CAST(1 AS DECIMAL(12,6)) ELSE fr.c_rate END AS c
  FROM uax u LEFT JOIN fr ON u.currency = fr.currency
  WHERE u.account_category = 'Revenue' AND u.month BETWEEN DATE '2024-07-01' AND DATE '2025-12-01'),
g AS (SELECT entity, month, {_usd("x")} AS revenue_usd, bool_or(counts AND c IS NULL) AS missing,
    CASE WHEN NOT bool_or(counts AND c IS NULL) THEN {_usd("c")} END AS revenue_usd_constant FROM r GROUP BY entity, month)
SELECT entity, month, revenue_usd, revenue_usd_constant, revenue_usd - revenue_usd_constant AS fx_effect_usd,
  missing AS fixed_rate_missing FROM g"""
)

REVENUE_FORECAST_BY_ENTITY_SQL = _q(
    f"""t AS (SELECT entity, month, {_usd("x")} AS y FROM uax WHERE account_category = 'Revenue' GROUP BY entity, month),
t0 AS (SELECT entity, MIN(month) AS m0 FROM t GROUP BY entity),
p AS (SELECT t.entity, CAST(datediff('month', t0.m0, t.month) AS DOUBLE) AS t, y FROM t JOIN t0 ON t.entity = t0.entity),
f AS (SELECT entity, regr_slope(y, t) AS b, regr_intercept(y, t) AS a, COUNT(*) AS n FROM p GROUP BY entity),
h AS (SELECT CAST((SELECT MAX(month) FROM ca) + to_months(k) AS DATE) AS month FROM range(1, 4) r(k))
SELECT f.entity, h.month, f.a + f.b * CAST(datediff('month', t0.m0, h.month) AS DOUBLE) AS forecast_usd
FROM f JOIN t0 ON f.entity = t0.entity, h WHERE f.n >= 2"""
)

CASH_CONVERSION_BY_ENTITY_SQL = _q(
    f"""c AS (SELECT entity, month, balance, lag(balance) OVER w AS prev, lag(month) OVER w AS prev_month
  FROM ebal WINDOW w AS (PARTITION BY entity ORDER BY month)),
p AS (SELECT entity, month,
    {_usd("CASE WHEN cls='revenue' THEN x END")} - {_usd("CASE WHEN cls='cogs' THEN x END")}
      - {_usd("CASE WHEN cls='opex' THEN x END")} AS ebitda_usd
  FROM uax GROUP BY entity, month),
s AS (SELECT c.entity, c.month, c.balance - c.prev AS change, SUM(p.ebitda_usd) AS ebitda_usd
  FROM c JOIN p ON p.entity = c.entity AND p.month <= c.month AND (p.month = c.month OR p.month > c.prev_month)
  GROUP BY ALL HAVING MAX(p.month) = c.month)
SELECT entity, month, ebitda_usd, change AS cash_change_usd,
  CASE WHEN ebitda_usd > 0 THEN change / ebitda_usd * 100 END AS conversion_pct FROM s"""
)

BUDGET_ACCURACY_BY_ENTITY_SQL = _q(
    _rvb("entity", "2024-07", "2025-12")
    + """,
e AS (SELECT entity, (actual_usd - budget_usd) / budget_usd * 100 AS err FROM j WHERE budget_usd > 0)
SELECT entity, AVG(abs(err)) AS mape_pct, AVG(err) AS bias_pct, COUNT(*) AS months_compared FROM e GROUP BY entity"""
)
