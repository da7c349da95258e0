"""Reference SQL (DuckDB dialect) stating what the report queries return.

Each constant is a complete query over the views ``ledger_postings`` and
``branch_directory``.  It is written independently of the Spark operators --
raw postings, aggregate-then-join alignments, window de-duplication -- so the
tests can compare the two.  Amount columns are cast to DOUBLE at the end.
"""

from __future__ import annotations

# Outer white space: ASCII space class, vertical tab, U+001C..U+001F, U+0085
# and every Unicode separator (Zs, Zl, Zp).
_WS = r"[\s\v\x{1c}-\x{1f}\x{85}\p{Z}]"


def _norm(x: str) -> str:
    return f"upper(regexp_replace({x}, '^{_WS}+|{_WS}+$', '', 'g'))"


def _pct(n: str, d: str) -> str:
    nd, dd = f"CAST(coalesce({n}, 0) AS DOUBLE)", f"CAST(coalesce({d}, 0) AS DOUBLE)"
    return (f"(CASE WHEN {dd} = 0 THEN 0.0 "
            f"ELSE round_even(({nd} / {dd} * 100) * 100, 0) / 100 + 0.0 END)")


def _r2(x: str) -> str:
    return f"(round_even(CAST({x} AS DOUBLE) * 100, 0) / 100 + 0.0)"


def _d(x: str) -> str:
    return f"CAST(coalesce({x}, 0) AS DOUBLE)"


MONTH_CASE = ("CASE {m} WHEN 1 THEN 'Jan' WHEN 2 THEN 'Fev' WHEN 3 THEN 'Mar' WHEN 4 THEN 'Abr' "
              "WHEN 5 THEN 'Mai' WHEN 6 THEN 'Jun' WHEN 7 THEN 'Jul' WHEN 8 THEN 'Ago' "
              "WHEN 9 THEN 'Set' WHEN 10 THEN 'Out' WHEN 11 THEN 'Nov' WHEN 12 THEN 'Dez' END")

PREPARED_CTES = f"""
WITH postings AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY src_file, src_row) AS rn FROM ledger_postings)
  WHERE rn = 1
),
latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY branch_id ORDER BY src_row DESC) AS rn
    FROM branch_directory WHERE branch_id IS NOT NULL)
  WHERE rn = 1
),
enriched AS (
  SELECT p.src_file, p.src_row, p.branch_id, p.year, p.month, p.account_group, p.actual,
         p.budget, p.loaded_at,
         CASE WHEN l.branch_code IS NOT NULL THEN l.branch_code
              ELSE 'F' || CAST(p.branch_id AS VARCHAR) END AS branch_code,
         coalesce(l.store, 'N/D') AS store, coalesce(l.region, 'N/D') AS region,
         coalesce(l.auditor, 'N/D') AS auditor, coalesce(l.manager, 'N/D') AS manager,
         coalesce(l.supervisor, 'N/D') AS supervisor, coalesce(l.state, 'N/D') AS state
  FROM postings p LEFT JOIN latest l ON p.branch_id = l.branch_id
),
flagged AS (
  SELECT *,
    coalesce({_norm('branch_code')} IN ('F2', 'FAP', 'F18', 'F33', 'GRA'), false) AS by_code,
    coalesce({_norm('region')} = 'N/D', false) AS by_region,
    coalesce({_norm('account_group')} = '01-VENDAS DE MERCADORIAS', false) AS is_revenue
  FROM enriched
),
scoped AS (
  SELECT * EXCLUDE (by_code, by_region) FROM flagged
  WHERE year IS NOT NULL AND NOT by_code AND NOT by_region
),
realized AS (
  SELECT DISTINCT year, month FROM scoped WHERE is_revenue AND actual > 0 AND month IS NOT NULL
),
comparable AS (
  SELECT s.* FROM scoped s WHERE EXISTS (
    SELECT 1 FROM realized r WHERE r.year = s.year AND r.month = s.month)
),
years AS (SELECT DISTINCT year FROM ledger_postings WHERE year IS NOT NULL)
"""

_COLS = ("src_file, src_row, branch_id, year, month, account_group, actual, budget, loaded_at, "
         "branch_code, store, region, auditor, manager, supervisor, state")

LATEST_BRANCH_RECORD_SQL = PREPARED_CTES + """
SELECT branch_id, src_row, branch_code, store, region, auditor, manager, supervisor, state
FROM latest"""

ENRICHED_POSTINGS_SQL = PREPARED_CTES + "SELECT * FROM enriched"

ACCOUNT_GROUP_CLASSES_SQL = PREPARED_CTES + f"""
SELECT account_group, {_norm('account_group')} AS normalized_group,
       {_norm('account_group')} = '01-VENDAS DE MERCADORIAS' AS is_revenue
FROM (SELECT DISTINCT account_group FROM ledger_postings WHERE account_group IS NOT NULL)"""

EXCLUDED_POSTINGS_SQL = PREPARED_CTES + """
SELECT src_file, src_row, branch_id, year, branch_code, region, by_code, by_region
FROM flagged WHERE by_code OR by_region"""

SCOPED_POSTINGS_SQL = PREPARED_CTES + f"SELECT {_COLS}, is_revenue FROM scoped"

COMPARABLE_POSTINGS_SQL = PREPARED_CTES + f"SELECT {_COLS}, is_revenue FROM comparable"

LEDGER_YEARS_SQL = PREPARED_CTES + "SELECT CAST(year AS INTEGER) AS year FROM years"

ACTIVE_YEAR_SQL = PREPARED_CTES + """
SELECT CAST(max(year) AS INTEGER) AS active_year FROM years HAVING max(year) IS NOT NULL"""

REALIZED_MONTHS_SQL = PREPARED_CTES + "SELECT year, month FROM realized"

_PERIOD_LABEL_CTES = f""",
label AS (
  SELECT y.year, s.first_month, s.last_month,
    CASE WHEN s.first_month IS NULL THEN CAST(y.year AS VARCHAR)
         ELSE {MONTH_CASE.format(m='s.first_month')} || '-' || {MONTH_CASE.format(m='s.last_month')}
              || ' ' || CAST(y.year AS VARCHAR) END AS period
  FROM years y LEFT JOIN (
    SELECT year, min(month) AS first_month, max(month) AS last_month FROM realized GROUP BY year
  ) s ON y.year = s.year
)"""

PERIOD_LABEL_SQL = PREPARED_CTES + _PERIOD_LABEL_CTES + "\nSELECT * FROM label"


def _two_sided(src: str, keys: list[str], join: str) -> str:
    """Revenue sums joined to expense sums over ``src`` by ``keys``."""
    k = ", ".join(keys)
    on = " AND ".join(f"r.{c} IS NOT DISTINCT FROM e.{c}" for c in keys)
    pick = ", ".join(f"coalesce(r.{c}, e.{c}) AS {c}" for c in keys)
    return f"""
  SELECT {pick}, r.ra, r.rb, e.ea, e.eb FROM
    (SELECT {k}, sum(actual) AS ra, sum(budget) AS rb FROM {src} WHERE is_revenue GROUP BY {k}) r
  {join} JOIN
    (SELECT {k}, sum(actual) AS ea, sum(budget) AS eb FROM {src} WHERE NOT is_revenue
     GROUP BY {k}) e ON {on}"""


_M4 = (f"{_d('ra')} AS revenue_actual, {_d('rb')} AS revenue_budget, "
       f"{_d('ea')} AS expense_actual, {_d('eb')} AS expense_budget")

_BRANCH_SUMMARY_CTES = f""",
attrs AS (SELECT DISTINCT year, branch_id, branch_code, store, region, auditor, manager,
                 supervisor, state FROM comparable),
aligned_branch AS ({_two_sided('comparable', ['year', 'branch_id'], 'LEFT')}),
bs AS (
  SELECT a.year, a.branch_id, t.branch_code, t.store, t.region, t.auditor, t.manager,
         t.supervisor, t.state, {_M4},
         {_pct('ea', 'ra')} AS expense_pct,
         {_pct('coalesce(ra, 0) - coalesce(rb, 0)', 'rb')} AS revenue_variance_pct,
         {_pct('coalesce(ea, 0) - coalesce(eb, 0)', 'eb')} AS expense_variance_pct
  FROM aligned_branch a JOIN attrs t ON a.year = t.year AND a.branch_id = t.branch_id
)"""

BRANCH_SUMMARY_SQL = PREPARED_CTES + _BRANCH_SUMMARY_CTES + "\nSELECT * FROM bs"

MONTHLY_SUMMARY_SQL = PREPARED_CTES + f""",
m AS (SELECT * FROM scoped WHERE month IS NOT NULL),
aligned AS ({_two_sided('m', ['year', 'month'], 'INNER')})
SELECT year, month, {_M4}, {MONTH_CASE.format(m='month')} AS month_name,
       {_pct('ea', 'ra')} AS expense_pct
FROM aligned"""

BRANCH_MONTH_SUMMARY_SQL = PREPARED_CTES + f""",
m AS (SELECT * FROM scoped WHERE month IS NOT NULL),
aligned AS ({_two_sided('m', ['year', 'branch_id', 'month'], 'FULL OUTER')})
SELECT year, branch_id, month, {_M4} FROM aligned"""


def _dimension_sql(dim: str) -> str:
    return PREPARED_CTES + f""",
aligned AS ({_two_sided('comparable', ['year', dim], 'INNER')})
SELECT year, {dim}, {_M4}, {_pct('ea', 'ra')} AS expense_pct FROM aligned"""


REGION_SUMMARY_SQL = _dimension_sql("region")
AUDITOR_SUMMARY_SQL = _dimension_sql("auditor")
MANAGER_SUMMARY_SQL = _dimension_sql("manager")
SUPERVISOR_SUMMARY_SQL = _dimension_sql("supervisor")
STATE_SUMMARY_SQL = _dimension_sql("state")

_EXPENSE_GROUP_CTES = f""",
gs AS (
  SELECT year, account_group, {_d('sum(actual)')} AS expense_actual,
         {_d('sum(budget)')} AS expense_budget,
         {_pct('coalesce(sum(actual), 0) - coalesce(sum(budget), 0)', 'sum(budget)')}
           AS expense_variance_pct
  FROM comparable WHERE NOT is_revenue AND account_group IS NOT NULL
  GROUP BY year, account_group
)"""

EXPENSE_GROUP_SUMMARY_SQL = PREPARED_CTES + _EXPENSE_GROUP_CTES + "\nSELECT * FROM gs"

BRANCH_EXPENSE_GROUPS_SQL = PREPARED_CTES + f"""
SELECT year, branch_id, account_group, {_d('sum(actual)')} AS expense_actual,
       {_d('sum(budget)')} AS expense_budget
FROM comparable WHERE NOT is_revenue AND account_group IS NOT NULL
GROUP BY year, branch_id, account_group"""

_TOTALS_CTE = """,
tot AS (
  SELECT y.year,
    (SELECT sum(actual) FROM comparable c WHERE c.year = y.year AND c.is_revenue) AS ra,
    (SELECT sum(budget) FROM comparable c WHERE c.year = y.year AND c.is_revenue) AS rb,
    (SELECT sum(actual) FROM comparable c WHERE c.year = y.year AND NOT c.is_revenue) AS ea,
    (SELECT sum(budget) FROM comparable c WHERE c.year = y.year AND NOT c.is_revenue) AS eb,
    (SELECT sum(budget) FROM scoped s WHERE s.year = y.year AND s.is_revenue) AS rby,
    (SELECT sum(budget) FROM scoped s WHERE s.year = y.year AND NOT s.is_revenue) AS eby
  FROM years y
)"""

YEAR_TOTALS_SQL = PREPARED_CTES + _TOTALS_CTE + f"""
SELECT year, {_M4}, {_d('rby')} AS revenue_budget_year, {_d('eby')} AS expense_budget_year
FROM tot"""

YEAR_KPIS_SQL = PREPARED_CTES + _TOTALS_CTE + _PERIOD_LABEL_CTES + _BRANCH_SUMMARY_CTES + f"""
SELECT t.year, l.period,
  CAST((SELECT count(*) FROM bs WHERE bs.year = t.year) AS BIGINT) AS branch_count,
  {_r2(_d('ra'))} AS revenue_actual, {_r2(_d('rb'))} AS revenue_budget,
  {_r2(_d('ea'))} AS expense_actual, {_r2(_d('eb'))} AS expense_budget,
  {_r2(_d('rby'))} AS revenue_budget_year, {_r2(_d('eby'))} AS expense_budget_year,
  {_pct('ea', 'ra')} AS expense_pct, {_pct('eb', 'rb')} AS expense_budget_pct,
  {_r2('coalesce(ra, 0) - coalesce(ea, 0)')} AS net_result,
  {_pct('coalesce(ra, 0) - coalesce(rb, 0)', 'rb')} AS revenue_variance_pct,
  {_pct('coalesce(ea, 0) - coalesce(eb, 0)', 'eb')} AS expense_variance_pct
FROM tot t JOIN label l ON t.year = l.year"""

EXPORT_YEAR_VALIDATION_SQL = PREPARED_CTES + """
SELECT y.year,
  CAST((SELECT count(*) FROM scoped s WHERE s.year = y.year AND s.is_revenue) AS BIGINT)
    AS revenue_rows,
  CAST((SELECT count(*) FROM realized r WHERE r.year = y.year AND (r.month < 1 OR r.month > 12))
    AS BIGINT) AS bad_months,
  (SELECT count(*) FROM scoped s WHERE s.year = y.year AND s.is_revenue) > 0
    AND (SELECT count(*) FROM realized r WHERE r.year = y.year
         AND (r.month < 1 OR r.month > 12)) = 0 AS is_valid
FROM years y"""

BRANCH_REVENUE_RANKING_SQL = PREPARED_CTES + _BRANCH_SUMMARY_CTES + """
SELECT year, branch_id, revenue_actual,
  CAST(row_number() OVER (PARTITION BY year ORDER BY revenue_actual DESC, branch_id) AS INTEGER)
    AS position
FROM bs"""

EXPENSE_GROUP_RANKING_SQL = PREPARED_CTES + _EXPENSE_GROUP_CTES + """
SELECT year, account_group, expense_actual,
  CAST(row_number() OVER (PARTITION BY year ORDER BY expense_actual DESC,
                          account_group) AS INTEGER) AS position
FROM gs"""

CLASSIFICATION_AUDIT_SQL = PREPARED_CTES + f""",
g AS (
  SELECT account_group, count(actual) AS postings, {_d('sum(actual)')} AS actual,
    CASE WHEN {_norm('account_group')} = '01-VENDAS DE MERCADORIAS' THEN 'RECEITA'
         ELSE 'DESPESA' END AS classification
  FROM postings WHERE account_group IS NOT NULL GROUP BY account_group
)
SELECT account_group, classification, CAST(postings AS BIGINT) AS postings, actual,
  CAST(row_number() OVER (ORDER BY actual DESC, account_group) AS INTEGER)
    AS position
FROM g"""
