"""budgetlens: budget-versus-actual ledger analytics on Spark.

The library turns accounting ledger postings and a branch directory into
budget-versus-actual summaries (by year, branch, month, region, auditor and
account group), key figures and a multi-year JSON report.  Every operator is a
plain ``DataFrame -> DataFrame`` function built from Spark's DataFrame API, so
Catalyst plans the work and the same code runs on a laptop or a cluster.
"""

from budgetlens.config import ReportConfig, DEFAULT_CONFIG

__all__ = ["ReportConfig", "DEFAULT_CONFIG"]
