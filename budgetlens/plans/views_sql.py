"""Reference SQL (DuckDB dialect) for the seasonality, ranking and data-quality views.

Written from raw postings with window de-duplication and explicit joins,
independently of the Spark operators, so the tests can compare the two.
"""

from __future__ import annotations

from budgetlens.plans.report_sql import _BRANCH_SUMMARY_CTES, PREPARED_CTES, _d, _pct

POSTING_RELOAD_DEDUP_SQL = PREPARED_CTES + """
SELECT src_file, src_row, branch_id, year, month, account_group, actual, budget, loaded_at
FROM postings"""

REGION_MONTH_SUMMARY_SQL = PREPARED_CTES + f"""
SELECT year, region, month,
  {_d("sum(CASE WHEN is_revenue THEN actual END)")} AS revenue_actual,
  {_d("sum(CASE WHEN is_revenue THEN budget END)")} AS revenue_budget,
  {_d("sum(CASE WHEN NOT is_revenue THEN actual END)")} AS expense_actual,
  {_d("sum(CASE WHEN NOT is_revenue THEN budget END)")} AS expense_budget,
  {_pct("sum(CASE WHEN NOT is_revenue THEN actual END)",
        "sum(CASE WHEN is_revenue THEN actual END)")} AS expense_pct
FROM scoped WHERE month IS NOT NULL
GROUP BY year, region, month"""

YTD_CUMULATIVE_BY_MONTH_SQL = PREPARED_CTES + """,
m AS (SELECT DISTINCT year, month FROM scoped WHERE month BETWEEN 1 AND 12)
SELECT m.year, m.month,
  CAST(coalesce(sum(CASE WHEN s.is_revenue THEN s.actual END), 0) AS DOUBLE) AS ytd_revenue_actual,
  CAST(coalesce(sum(CASE WHEN s.is_revenue THEN s.budget END), 0) AS DOUBLE) AS ytd_revenue_budget,
  CAST(coalesce(sum(CASE WHEN NOT s.is_revenue THEN s.actual END), 0) AS DOUBLE)
    AS ytd_expense_actual,
  CAST(coalesce(sum(CASE WHEN NOT s.is_revenue THEN s.budget END), 0) AS DOUBLE)
    AS ytd_expense_budget
FROM m JOIN scoped s ON s.year = m.year AND s.month BETWEEN 1 AND m.month
GROUP BY m.year, m.month"""

TOP_EXPENSE_GROUPS_PER_BRANCH_SQL = PREPARED_CTES + """,
g AS (
  SELECT year, branch_id, account_group, CAST(coalesce(sum(actual), 0) AS DOUBLE) AS expense_actual,
         CAST(coalesce(sum(budget), 0) AS DOUBLE) AS expense_budget
  FROM comparable WHERE NOT is_revenue AND account_group IS NOT NULL
  GROUP BY year, branch_id, account_group),
r AS (
  SELECT *, row_number() OVER (PARTITION BY year, branch_id
         ORDER BY expense_actual DESC, account_group COLLATE "C" ASC) AS position FROM g)
SELECT year, branch_id, account_group, CAST(position AS INTEGER) AS position, expense_actual,
       expense_budget
FROM r WHERE position <= 3"""

EXPENSE_GROUP_MONTHLY_SQL = PREPARED_CTES + f"""
SELECT year, account_group, month, {_d("sum(actual)")} AS expense_actual,
  {_d("sum(budget)")} AS expense_budget,
  {_pct("coalesce(sum(actual), 0) - coalesce(sum(budget), 0)", "sum(budget)")}
    AS expense_variance_pct
FROM scoped WHERE NOT is_revenue AND month IS NOT NULL AND account_group IS NOT NULL
GROUP BY year, account_group, month"""

UNMAPPED_BRANCHES_SQL = PREPARED_CTES + """
SELECT p.branch_id, count(*) AS postings, CAST(coalesce(sum(p.actual), 0) AS DOUBLE) AS actual,
       min(p.year) AS first_year, max(p.year) AS last_year
FROM postings p
WHERE p.branch_id IS NOT NULL AND p.branch_id NOT IN (SELECT branch_id FROM latest)
GROUP BY p.branch_id"""

LEDGER_QUALITY_PROFILE_SQL = """
WITH loaded AS (SELECT year, count(*) AS loaded_rows FROM ledger_postings GROUP BY year),
p AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY src_file, src_row) AS rn FROM ledger_postings)
  WHERE rn = 1),
q AS (
  SELECT year, count(*) AS postings,
    count(*) FILTER (WHERE branch_id IS NULL) AS null_branch,
    count(*) FILTER (WHERE month IS NULL) AS null_month,
    count(*) FILTER (WHERE month IS NOT NULL AND month NOT BETWEEN 1 AND 12) AS bad_month,
    count(*) FILTER (WHERE account_group IS NULL) AS null_group,
    count(*) FILTER (WHERE actual IS NULL) AS null_actual,
    count(*) FILTER (WHERE budget IS NULL) AS null_budget,
    count(*) FILTER (WHERE actual < 0) AS negative_actual,
    count(*) FILTER (WHERE actual = 0) AS zero_actual
  FROM p GROUP BY year)
SELECT q.year, l.loaded_rows, q.postings, l.loaded_rows - q.postings AS reloaded_rows,
  q.null_branch, q.null_month, q.bad_month, q.null_group, q.null_actual, q.null_budget,
  q.negative_actual, q.zero_actual
FROM q JOIN loaded l ON q.year IS NOT DISTINCT FROM l.year"""

LATE_ARRIVALS_BY_MONTH_SQL = PREPARED_CTES + """,
m AS (
  SELECT *, loaded_at >= CAST(make_date(year, month, 1) + INTERVAL 2 MONTH AS TIMESTAMP) AS late
  FROM postings WHERE year IS NOT NULL AND month BETWEEN 1 AND 12)
SELECT year, month, count(*) AS postings, count(*) FILTER (WHERE late) AS late_postings,
  CAST(coalesce(sum(actual) FILTER (WHERE late), 0) AS DOUBLE) AS late_actual,
  max(loaded_at) AS last_loaded_at
FROM m GROUP BY year, month"""

EXCLUDED_SHARE_BY_YEAR_SQL = PREPARED_CTES + """
SELECT year, count(*) FILTER (WHERE by_code OR by_region) AS excluded_postings,
  CAST(coalesce(sum(actual) FILTER (WHERE (by_code OR by_region) AND is_revenue), 0) AS DOUBLE)
    AS excluded_revenue_actual,
  CAST(coalesce(sum(actual) FILTER (WHERE (by_code OR by_region) AND NOT is_revenue), 0)
    AS DOUBLE) AS excluded_expense_actual,
  CAST(coalesce(sum(actual) FILTER (WHERE is_revenue), 0) AS DOUBLE) AS total_revenue_actual
FROM flagged WHERE year IS NOT NULL GROUP BY year"""

UNBUDGETED_EXPENSES_SQL = PREPARED_CTES + """
SELECT year, account_group, count(*) AS postings, CAST(sum(actual) AS DOUBLE) AS actual
FROM scoped
WHERE NOT is_revenue AND account_group IS NOT NULL AND (budget IS NULL OR budget = 0)
  AND actual IS NOT NULL AND actual <> 0
GROUP BY year, account_group"""

UNREALIZED_MONTHS_SQL = PREPARED_CTES + """
SELECT s.year, s.month,
  CAST(coalesce(sum(s.budget) FILTER (WHERE s.is_revenue), 0) AS DOUBLE) AS revenue_budget,
  CAST(coalesce(sum(s.budget) FILTER (WHERE NOT s.is_revenue), 0) AS DOUBLE) AS expense_budget,
  CAST(coalesce(sum(s.actual) FILTER (WHERE s.is_revenue), 0) AS DOUBLE) AS revenue_actual
FROM scoped s
WHERE s.month BETWEEN 1 AND 12
  AND NOT EXISTS (SELECT 1 FROM realized r WHERE r.year = s.year AND r.month = s.month)
GROUP BY s.year, s.month"""

YEARS_TO_REFRESH_SQL = PREPARED_CTES + """
SELECT year, count(*) AS new_postings, min(month) AS oldest_month
FROM postings
WHERE year IS NOT NULL AND loaded_at >= TIMESTAMP '2026-06-01 00:00:00'
GROUP BY year"""

BRANCH_RANK_IN_REGION_SQL = PREPARED_CTES + _BRANCH_SUMMARY_CTES + """
SELECT year, region, branch_id, expense_pct,
  CAST(row_number() OVER (PARTITION BY year, region ORDER BY expense_pct, branch_id) AS INTEGER)
    AS position,
  count(*) OVER (PARTITION BY year, region) AS branches
FROM bs"""

QUARTERLY_BRANCH_VARIANCE_SQL = PREPARED_CTES + f"""
SELECT year, branch_id, CAST((month - 1) // 3 + 1 AS INTEGER) AS quarter,
  {_d("sum(CASE WHEN is_revenue THEN actual END)")} AS revenue_actual,
  {_d("sum(CASE WHEN is_revenue THEN budget END)")} AS revenue_budget,
  {_d("sum(CASE WHEN NOT is_revenue THEN actual END)")} AS expense_actual,
  {_d("sum(CASE WHEN NOT is_revenue THEN budget END)")} AS expense_budget,
  {_pct("coalesce(sum(CASE WHEN is_revenue THEN actual END), 0) - "
        "coalesce(sum(CASE WHEN is_revenue THEN budget END), 0)",
        "sum(CASE WHEN is_revenue THEN budget END)")} AS revenue_variance_pct,
  {_pct("coalesce(sum(CASE WHEN NOT is_revenue THEN actual END), 0) - "
        "coalesce(sum(CASE WHEN NOT is_revenue THEN budget END), 0)",
        "sum(CASE WHEN NOT is_revenue THEN budget END)")} AS expense_variance_pct
FROM scoped WHERE month BETWEEN 1 AND 12
GROUP BY year, branch_id, CAST((month - 1) // 3 + 1 AS INTEGER)"""

BRANCH_MONTH_KPIS_SQL = PREPARED_CTES + f"""
SELECT year, branch_id, month,
  {_d("sum(CASE WHEN is_revenue THEN actual END)")} AS revenue_actual,
  {_d("sum(CASE WHEN is_revenue THEN budget END)")} AS revenue_budget,
  {_d("sum(CASE WHEN NOT is_revenue THEN actual END)")} AS expense_actual,
  {_d("sum(CASE WHEN NOT is_revenue THEN budget END)")} AS expense_budget,
  {_pct("sum(CASE WHEN NOT is_revenue THEN actual END)",
        "sum(CASE WHEN is_revenue THEN actual END)")} AS expense_pct,
  {_pct("coalesce(sum(CASE WHEN is_revenue THEN actual END), 0) - "
        "coalesce(sum(CASE WHEN is_revenue THEN budget END), 0)",
        "sum(CASE WHEN is_revenue THEN budget END)")} AS revenue_variance_pct,
  {_pct("coalesce(sum(CASE WHEN NOT is_revenue THEN actual END), 0) - "
        "coalesce(sum(CASE WHEN NOT is_revenue THEN budget END), 0)",
        "sum(CASE WHEN NOT is_revenue THEN budget END)")} AS expense_variance_pct
FROM scoped WHERE month BETWEEN 1 AND 12
GROUP BY year, branch_id, month"""

REGION_YEAR_OVER_YEAR_SQL = PREPARED_CTES + f""",
months AS (SELECT DISTINCT year, month FROM comparable),
now AS (
  SELECT year, region, coalesce(sum(actual), 0) AS ra
  FROM comparable WHERE is_revenue GROUP BY year, region),
before AS (
  SELECT m.year, s.region, sum(s.actual) AS pa
  FROM scoped s JOIN months m ON m.year = s.year + 1 AND m.month = s.month
  WHERE s.is_revenue GROUP BY m.year, s.region)
SELECT now.year, now.region, {_d("ra")} AS revenue_actual, {_d("pa")} AS prior_revenue_actual,
  {_pct("ra - coalesce(pa, 0)", "pa")} AS growth_pct
FROM now LEFT JOIN before ON before.year = now.year AND before.region = now.region"""

_BRANCHES = """,
br AS (
  SELECT year, branch_id, any_value(auditor) AS auditor, sum(CASE WHEN is_revenue THEN actual END) AS ra,
    sum(CASE WHEN NOT is_revenue THEN actual END) AS ea
  FROM comparable GROUP BY year, branch_id HAVING bool_or(is_revenue))"""

BRANCH_LIKE_FOR_LIKE_GROWTH_SQL = PREPARED_CTES + _BRANCHES + f""",
prior AS (
  SELECT r.year, s.branch_id, sum(s.actual) AS pa
  FROM scoped s JOIN realized r ON r.year = s.year + 1 AND r.month = s.month
  WHERE s.is_revenue GROUP BY r.year, s.branch_id)
SELECT b.year, b.branch_id, {_d('ra')} AS revenue_actual, {_d('pa')} AS prior_revenue_actual,
  {_pct('coalesce(ra, 0) - coalesce(pa, 0)', 'pa')} AS growth_pct
FROM br b LEFT JOIN prior p ON p.year = b.year AND p.branch_id = b.branch_id"""

YEAR_END_PROJECTION_SQL = PREPARED_CTES + f""",
p AS (
  SELECT s.year, s.branch_id, s.is_revenue, CASE WHEN r.month IS NULL THEN s.budget ELSE s.actual END AS amount
  FROM scoped s LEFT JOIN realized r ON r.year = s.year AND r.month = s.month WHERE s.month BETWEEN 1 AND 12)
SELECT year, branch_id, {_d('sum(CASE WHEN is_revenue THEN amount END)')} AS revenue_projection,
  {_d('sum(CASE WHEN NOT is_revenue THEN amount END)')} AS expense_projection,
  {_d('sum(CASE WHEN is_revenue THEN amount ELSE -amount END)')} AS result_projection
FROM p GROUP BY year, branch_id"""

EXPENSE_PCT_DISTRIBUTION_SQL = PREPARED_CTES + _BRANCHES + f"""
SELECT year, CAST(floor({_pct('ea', 'ra')} / 10) * 10 AS INTEGER) AS band, count(*) AS branches,
  {_d('sum(ra)')} AS revenue_actual
FROM br GROUP BY year, band"""

MONTHLY_REVENUE_CHANGE_SQL = PREPARED_CTES + f""",
m AS (SELECT year, month, coalesce(sum(CASE WHEN is_revenue THEN actual END), 0) AS ra FROM scoped
      WHERE month IS NOT NULL GROUP BY year, month HAVING bool_or(is_revenue) AND bool_or(NOT is_revenue)),
b AS (SELECT a.year, a.month, a.ra, max(p.month) AS pm FROM m a LEFT JOIN m p ON p.year = a.year AND p.month < a.month
      GROUP BY a.year, a.month, a.ra)
SELECT b.year, b.month, {_d('b.ra')} AS revenue_actual, b.pm AS previous_month,
  CAST(p.ra AS DOUBLE) AS previous_revenue_actual,
  CASE WHEN b.pm IS NOT NULL THEN {_pct('b.ra - p.ra', 'p.ra')} END AS change_pct
FROM b LEFT JOIN m p ON p.year = b.year AND p.month = b.pm"""

BRANCH_ACTIVITY_SPAN_SQL = PREPARED_CTES + """
SELECT branch_id, CAST(min(year * 100 + month) AS INTEGER) AS first_period,
  CAST(max(year * 100 + month) AS INTEGER) AS last_period, count(DISTINCT year * 100 + month) AS active_months,
  count(DISTINCT CASE WHEN is_revenue AND actual > 0 THEN year * 100 + month END) AS revenue_months
FROM scoped WHERE month BETWEEN 1 AND 12 GROUP BY branch_id"""

AUDITOR_PORTFOLIO_SQL = PREPARED_CTES + _BRANCHES + f""",
ranked AS (SELECT *, {_pct('ea', 'ra')} AS pct FROM br),
placed AS (SELECT *, row_number() OVER (PARTITION BY year, auditor ORDER BY pct DESC, branch_id) AS place FROM ranked)
SELECT year, auditor, count(*) AS branches, {_d('sum(ra)')} AS revenue_actual,
  max(CASE WHEN place = 1 THEN branch_id END) AS worst_branch_id, max(CASE WHEN place = 1 THEN pct END) AS worst_expense_pct
FROM placed GROUP BY year, auditor"""

_ATTRIBUTES = ("branch_code", "store", "region", "auditor", "manager", "supervisor", "state")

DUPLICATE_BRANCH_RECORDS_SQL = PREPARED_CTES + f"""
SELECT l.branch_id, count(*) + 1 AS directory_rows, l.src_row AS winning_src_row,
  bool_or({' OR '.join(f'(l.{a} IS NULL AND d.{a} IS NOT NULL)' for a in _ATTRIBUTES)}) AS blanks_won,
  bool_or({' OR '.join(f'l.{a} IS DISTINCT FROM d.{a}' for a in _ATTRIBUTES)}) AS changed
FROM latest l JOIN branch_directory d ON d.branch_id = l.branch_id AND d.src_row <> l.src_row
GROUP BY l.branch_id, l.src_row"""

FALLBACK_CODE_BRANCHES_SQL = PREPARED_CTES + """
SELECT p.branch_id, 'F' || CAST(p.branch_id AS VARCHAR) AS branch_code, bool_or(l.branch_id IS NOT NULL) AS mapped,
  p.branch_id IN (2, 18, 33) AS excluded_by_code, count(*) AS postings
FROM postings p LEFT JOIN latest l ON l.branch_id = p.branch_id
WHERE p.branch_id IS NOT NULL AND l.branch_code IS NULL GROUP BY p.branch_id"""

INVALID_MONTH_POSTINGS_SQL = PREPARED_CTES + """
SELECT src_file, src_row, branch_id, year, month, account_group, actual, is_revenue,
  year IS NOT NULL AND NOT by_code AND NOT by_region AS in_scope,
  year IS NOT NULL AND NOT by_code AND NOT by_region AND is_revenue AND coalesce(actual > 0, false) AS blocks_export
FROM flagged WHERE month < 1 OR month > 12"""

REPEATED_VALUE_POSTINGS_SQL = PREPARED_CTES + """
SELECT branch_id, year, month, account_group, actual, budget, count(*) AS copies, count(DISTINCT src_file) AS files
FROM postings GROUP BY branch_id, year, month, account_group, actual, budget HAVING count(*) > 1"""
