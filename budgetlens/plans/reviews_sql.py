"""Reference SQL (DuckDB dialect) for the history of the key figures, split labels and section gaps.

Written the direct way -- one report per past month end, every posting compared with its section --
so that the tests can compare it with the operators.
"""

from __future__ import annotations

from budgetlens.plans.report_sql import MONTH_CASE, PREPARED_CTES, _d, _pct, _r2, _WS

REPORT_HISTORY_SQL = PREPARED_CTES + f""",
runs AS (
  SELECT unnest(generate_series(date_trunc('month', min(loaded_at)), date_trunc('month', max(loaded_at)),
                                INTERVAL 1 MONTH)) AS start FROM ledger_postings),
seen AS (SELECT r.start, s.* FROM runs r JOIN scoped s ON s.loaded_at < r.start + INTERVAL 1 MONTH),
done AS (SELECT DISTINCT start, year, month FROM seen WHERE is_revenue AND actual > 0 AND month IS NOT NULL),
span AS (SELECT start, year, min(month) AS m1, max(month) AS m2 FROM done GROUP BY start, year),
listed AS (SELECT DISTINCT r.start, l.year FROM runs r JOIN ledger_postings l
           ON l.loaded_at < r.start + INTERVAL 1 MONTH WHERE l.year IS NOT NULL),
t AS (
  SELECT s.start, s.year,
    sum(CASE WHEN is_revenue AND d.month IS NOT NULL THEN actual END) AS ra,
    sum(CASE WHEN is_revenue AND d.month IS NOT NULL THEN budget END) AS rb,
    sum(CASE WHEN NOT is_revenue AND d.month IS NOT NULL THEN actual END) AS ea,
    sum(CASE WHEN NOT is_revenue AND d.month IS NOT NULL THEN budget END) AS eb,
    sum(CASE WHEN is_revenue THEN budget END) AS rby, sum(CASE WHEN NOT is_revenue THEN budget END) AS eby,
    count(DISTINCT CASE WHEN is_revenue AND d.month IS NOT NULL THEN branch_id END) AS branches
  FROM seen s LEFT JOIN done d ON d.start = s.start AND d.year = s.year AND d.month = s.month
  GROUP BY s.start, s.year)
SELECT CAST(year(l.start) * 100 + month(l.start) AS INTEGER) AS run_period, l.year,
  CASE WHEN m1 IS NULL THEN CAST(l.year AS VARCHAR)
       ELSE {MONTH_CASE.format(m='m1')} || '-' || {MONTH_CASE.format(m='m2')} || ' ' || CAST(l.year AS VARCHAR)
  END AS period,
  CAST(coalesce(branches, 0) AS BIGINT) AS branch_count,
  {_r2(_d('ra'))} AS revenue_actual, {_r2(_d('rb'))} AS revenue_budget,
  {_r2(_d('ea'))} AS expense_actual, {_r2(_d('eb'))} AS expense_budget,
  {_r2(_d('rby'))} AS revenue_budget_year, {_r2(_d('eby'))} AS expense_budget_year,
  {_pct('ea', 'ra')} AS expense_pct, {_pct('eb', 'rb')} AS expense_budget_pct,
  {_r2('coalesce(ra, 0) - coalesce(ea, 0)')} AS net_result,
  {_pct('coalesce(ra, 0) - coalesce(rb, 0)', 'rb')} AS revenue_variance_pct,
  {_pct('coalesce(ea, 0) - coalesce(eb, 0)', 'eb')} AS expense_variance_pct
FROM listed l LEFT JOIN t ON t.start = l.start AND t.year = l.year
LEFT JOIN span s ON s.start = l.start AND s.year = l.year"""

LABEL_VARIANTS_SQL = PREPARED_CTES + f""",
labels AS (
  SELECT 'account_group' AS attribute, account_group AS label FROM scoped
  WHERE NOT is_revenue AND account_group IS NOT NULL
  UNION ALL SELECT 'region', region FROM scoped
  UNION ALL SELECT 'auditor', auditor FROM scoped),
counted AS (
  SELECT attribute, label, count(*) AS postings,
    upper(regexp_replace(regexp_replace(nfc_normalize(label), '^{_WS}+|{_WS}+$', '', 'g'), '{_WS}+', ' ', 'g')) AS key
  FROM labels GROUP BY attribute, label),
spelled AS (
  SELECT *, count(*) OVER (PARTITION BY attribute, key) AS spellings,
    first_value(label) OVER (PARTITION BY attribute, key ORDER BY postings DESC, label COLLATE "C") AS main_label
  FROM counted)
SELECT attribute, label, main_label, CAST(postings AS BIGINT) AS postings FROM spelled WHERE spellings > 1"""


def _gap(section: str, base: str, keys: str, kept: str) -> str:
    return f"""
  SELECT year, '{section}' AS section, is_revenue, actual FROM (
    SELECT *, bool_or(is_revenue) OVER (PARTITION BY year, {keys}) AS has_revenue,
           bool_or(NOT is_revenue) OVER (PARTITION BY year, {keys}) AS has_expense FROM {base})
  WHERE NOT ({kept})"""


_GAPS = [
    ("branch_summary", "comparable", "branch_id", "has_revenue"),
    ("monthly_summary", "scoped", "month", "month IS NOT NULL AND has_revenue AND has_expense"),
    ("branch_month_summary", "scoped", "branch_id, month", "month IS NOT NULL"),
    ("region_summary", "comparable", "region", "has_revenue AND has_expense"),
    ("auditor_summary", "comparable", "auditor", "has_revenue AND has_expense"),
    ("expense_group_summary", "(SELECT * FROM comparable WHERE NOT is_revenue)", "account_group",
     "account_group IS NOT NULL"),
    ("branch_expense_groups", "(SELECT * FROM comparable WHERE NOT is_revenue)", "branch_id, account_group",
     "account_group IS NOT NULL"),
]

SECTION_GAPS_SQL = PREPARED_CTES + f""",
names AS (SELECT unnest([{', '.join(repr(g[0]) for g in _GAPS)}]) AS section),
missed AS ({' UNION ALL '.join(_gap(*g) for g in _GAPS)})
SELECT y.year, n.section, CAST(count(m.section) AS BIGINT) AS postings,
  {_d('sum(CASE WHEN m.is_revenue THEN m.actual END)')} AS revenue_actual,
  {_d('sum(CASE WHEN NOT m.is_revenue THEN m.actual END)')} AS expense_actual
FROM years y CROSS JOIN names n LEFT JOIN missed m ON m.year = y.year AND m.section = n.section
GROUP BY y.year, n.section"""
