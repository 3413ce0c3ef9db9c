"""DuckDB statements of the subtotal, trailing-sum and posting-rate reports, for checking them."""

from finledger.plans.ledger_sql import MONTHLY_PNL_SQL, PNL_BY_ENTITY_MONTH_SQL, USD_ACTUALS_SQL, month_rule

LATEST = "SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY entry_id ORDER BY posted_at DESC) rn FROM actuals) WHERE rn = 1"

FX_POSTING_EFFECT_SQL = rf"""
WITH rates AS (SELECT *, {month_rule()} AS m FROM fx),
known AS (SELECT * FROM rates WHERE m IS NOT NULL AND rate_to_usd IS NOT NULL),
lookup AS (
  SELECT m, currency, rate_to_usd
  FROM (SELECT *, row_number() OVER (PARTITION BY m, currency ORDER BY loaded_at DESC, rate_id DESC) AS rn FROM rates WHERE m IS NOT NULL)
  WHERE rn = 1 AND rate_to_usd IS NOT NULL),
lines AS (
  SELECT {month_rule()} AS m, amount, posted_at,
    upper(regexp_replace(currency, '^[\s\x{{A0}}]+|[\s\x{{A0}}]+$', '', 'g')) AS cur,
    lower(regexp_replace(account_category, '^[\s\x{{A0}}]+|[\s\x{{A0}}]+$', '', 'g')) AS account
  FROM ({LATEST})),
priced AS (
  SELECT *,
    CASE WHEN account = 'revenue' THEN 'revenue' WHEN account = 'cogs' THEN 'cogs' WHEN starts_with(account, 'opex:') THEN 'opex' ELSE 'other' END AS class,
    CASE WHEN cur = 'USD' THEN 1 ELSE (SELECT max_by(rate_to_usd, k.m) FROM lookup k WHERE k.currency = cur AND k.m <= lines.m) END AS final_rate,
    CASE WHEN cur = 'USD' THEN 1 ELSE (
      SELECT arg_max(rate_to_usd, (k.m, loaded_at, rate_id)) FROM known k WHERE k.currency = cur AND k.m <= lines.m AND loaded_at <= posted_at) END AS posting_rate
  FROM lines WHERE m IS NOT NULL)
SELECT m AS month, cur AS currency, class AS account_class, count(*) AS line_count, count(*) FILTER (posting_rate IS NULL) AS unpriced_lines,
  coalesce(CAST(sum(amount * posting_rate) AS DOUBLE), 0) AS posted_usd,
  coalesce(CAST(sum(amount * final_rate) FILTER (posting_rate IS NOT NULL) AS DOUBLE), 0) AS final_usd,
  coalesce(CAST(sum(amount * final_rate - amount * posting_rate) AS DOUBLE), 0) AS effect_usd
FROM priced WHERE amount * final_rate IS NOT NULL GROUP BY ALL"""

PNL_SUBTOTALS_SQL = f"""
WITH usd AS (
  SELECT *, year(month) AS year,
    CASE WHEN account_category = 'Revenue' THEN 'revenue' WHEN account_category = 'COGS' THEN 'cogs' WHEN starts_with(account_category, 'Opex:') THEN 'opex' END AS account_class
  FROM ({USD_ACTUALS_SQL}))
SELECT entity, account_class, account_category, year, month,
  coalesce(sum(CASE WHEN account_class = 'revenue' THEN amount_usd ELSE -amount_usd END), 0.0) AS amount_usd, count(*) AS line_count
FROM usd WHERE account_class IS NOT NULL
GROUP BY GROUPING SETS (
  (entity, account_class, account_category, year, month), (entity, account_class, year, month), (entity, year, month),
  (entity, account_class, account_category, year), (entity, account_class, year), (entity, year),
  (account_class, account_category, year, month), (account_class, year, month), (year, month),
  (account_class, account_category, year), (account_class, year), (year))"""

TRAILING_TWELVE_MONTHS_SQL = f"""
WITH data AS (
  SELECT entity, month, revenue_usd, ebitda_usd FROM ({PNL_BY_ENTITY_MONTH_SQL})
  UNION ALL SELECT NULL, month, revenue_usd, ebitda_usd FROM ({MONTHLY_PNL_SQL})),
calendar AS (
  SELECT entity, CAST(unnest(generate_series(min(month), (SELECT max(month) FROM data), INTERVAL 1 MONTH)) AS DATE) AS month, min(month) AS first
  FROM data GROUP BY entity),
sums AS (
  SELECT c.entity, c.month,
    CASE WHEN c.month >= first + INTERVAL 11 MONTH THEN coalesce(sum(revenue_usd), 0) END AS revenue,
    CASE WHEN c.month >= first + INTERVAL 11 MONTH THEN coalesce(sum(ebitda_usd), 0) END AS ebitda,
    CAST(count(d.month) AS INT) AS reported
  FROM calendar c LEFT JOIN data d ON c.entity IS NOT DISTINCT FROM d.entity AND d.month <= c.month AND d.month > c.month - INTERVAL 12 MONTH
  GROUP BY c.entity, c.month, first)
SELECT s.entity, s.month, s.revenue AS revenue_ttm_usd, s.ebitda AS ebitda_ttm_usd, s.reported AS months_reported,
  CASE WHEN s.revenue > 0 THEN s.ebitda / s.revenue * 100 END AS ebitda_margin_pct,
  CASE WHEN p.revenue > 0 THEN (s.revenue - p.revenue) / p.revenue * 100 WHEN p.revenue <= 0 THEN 0.0 END AS revenue_growth_pct
FROM sums s LEFT JOIN sums p ON s.entity IS NOT DISTINCT FROM p.entity AND p.month = s.month - INTERVAL 12 MONTH"""
