"""Assembly of the report sections from the ledger and the directory.

:class:`ReportPlan` builds the shared intermediates once (lazily) so that
every section of one run reads the same in-scope cells and the same realised
months.  Call :meth:`ReportPlan.persist` before running several actions to
compute the cells a single time.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame

from budgetlens.config import DEFAULT_CONFIG, ReportConfig
from budgetlens.operators import base, kpis, prepare, summaries


class ReportPlan:
    """Lazy DataFrames of one report run over ``ledger`` and ``directory``.

    With ``by``, columns that both have, every value of them is reported by itself.
    """

    def __init__(self, ledger: DataFrame, directory: DataFrame,
                 cfg: ReportConfig = DEFAULT_CONFIG, by: Sequence[str] = ()):
        self.by = tuple(by)
        self.ledger = ledger
        self.directory = directory
        self.cfg = cfg
        self._persisted: list[DataFrame] = []

    @cached_property
    def lookup(self) -> DataFrame:
        """Current branch attributes as a join side, broadcast when proven small."""
        return prepare.branch_lookup(prepare.latest_branch_record(self.directory, self.by), self.cfg, self.by)

    @cached_property
    def cells(self) -> DataFrame:
        return base.scoped_cells(self.ledger, self.directory, self.cfg, self.lookup, self.by)

    @cached_property
    def realized(self) -> DataFrame:
        # Once the cells are materialised they are the cheapest source; before
        # that, a narrow ledger scan avoids a second de-duplicating shuffle.
        if self._persisted or self.by:
            return base.realized_from(self.cells, self.by)
        return base.realized_months(self.ledger, self.lookup, self.cfg)

    @cached_property
    def comparable(self) -> DataFrame:
        return base.comparable_from(self.cells, self.realized, self.by)

    @cached_property
    def years(self) -> DataFrame:
        return prepare.ledger_years(self.ledger, self.cfg, self.by)

    def persist(self, checkpoint: bool = False) -> "ReportPlan":
        """Materialise the cells once; ``checkpoint`` also cuts their lineage.

        Checkpointing writes to the session's ``spark.checkpoint.dir`` (a
        shared folder on a cluster), so a lost executor does not force a
        recomputation from the raw ledger.
        """
        cells = self.cells.checkpoint(eager=True) if checkpoint else self.cells.persist()
        self._persisted.append(cells)
        self.__dict__["cells"] = cells
        for name in ("realized", "comparable"):
            self.__dict__.pop(name, None)
        return self

    def unpersist(self) -> None:
        for df in self._persisted:
            df.unpersist()
        self._persisted.clear()

    # ---- sections -----------------------------------------------------
    def branch_summary(self) -> DataFrame:
        return summaries.branch_summary(self.comparable, by=self.by)

    def monthly_summary(self) -> DataFrame:
        return summaries.monthly_summary(self.cells, self.cfg, by=self.by)

    def branch_month_summary(self) -> DataFrame:
        return summaries.branch_month_summary(self.cells, self.by)

    def region_summary(self) -> DataFrame:
        return summaries.region_summary(self.comparable, self.by)

    def auditor_summary(self) -> DataFrame:
        return summaries.auditor_summary(self.comparable, self.by)

    def dimension_summary(self, dim: str) -> DataFrame:
        return summaries.dimension_summary(self.comparable, dim, self.by)

    def expense_group_summary(self) -> DataFrame:
        return summaries.expense_group_summary(self.comparable, self.by)

    def branch_expense_groups(self) -> DataFrame:
        return summaries.branch_expense_groups(self.comparable, self.by)

    # ---- key figures ----------------------------------------------------
    def period_label(self) -> DataFrame:
        return kpis.period_label(self.years, self.realized, self.cfg, self.by)

    def year_totals(self) -> DataFrame:
        t = kpis.year_totals(self.years, self.cells, self.realized, self.by)
        return t.select(*self.by, "year", *kpis.TOTALS)

    def year_kpis(self) -> DataFrame:
        totals = kpis.year_totals(self.years, self.cells, self.realized, self.by)
        return kpis.year_kpis(totals, self.period_label(), self.by)

    def validation(self) -> DataFrame:
        return kpis.export_year_validation(self.years, self.cells, self.realized, self.by)

    def active_year(self) -> DataFrame:
        return prepare.active_year(self.years)
