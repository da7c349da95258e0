"""Report parameters.

All organisation-specific constants live in one frozen object so that every
operator takes them as arguments and Spark folds them into literals.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

# Portuguese short month names used by the report, month 1 to 12.
MONTH_NAMES = ("Jan", "Fev", "Mar", "Abr", "Mai", "Jun",
               "Jul", "Ago", "Set", "Out", "Nov", "Dez")

# Account group (normalised) that holds sales revenue; every other group is expense.
REVENUE_GROUPS = ("01-VENDAS DE MERCADORIAS",)

# Default of the scope filter: postings of branches with these codes, or in these regions, count
# in no section, total or key figure.
EXCLUDED_CODES = ("F2", "FAP", "F18", "F33", "GRA")
EXCLUDED_REGIONS = ("N/D",)

# Text given to missing branch attributes, and prefix of the fallback branch code.
MISSING_TEXT = "N/D"
CODE_PREFIX = "F"


@dataclass(frozen=True)
class ReportConfig:
    """Parameters of one report run.

    ``year`` None exports every year found in the ledger; an integer exports
    only that year.  ``broadcast_max_rows`` bounds the branch directory size
    below which it is shipped to every task instead of shuffled.
    """

    revenue_groups: tuple[str, ...] = REVENUE_GROUPS
    excluded_codes: tuple[str, ...] = EXCLUDED_CODES
    excluded_regions: tuple[str, ...] = EXCLUDED_REGIONS
    year: int | None = None
    missing_text: str = MISSING_TEXT
    code_prefix: str = CODE_PREFIX
    month_names: tuple[str, ...] = MONTH_NAMES
    broadcast_max_rows: int = 2_000_000

    def with_year(self, year: int | None) -> "ReportConfig":
        return replace(self, year=year)

    @property
    def revenue_keys(self) -> list[str]:
        return sorted({g.strip().upper() for g in self.revenue_groups})

    @property
    def code_keys(self) -> list[str]:
        return sorted({c.upper() for c in self.excluded_codes})

    @property
    def region_keys(self) -> list[str]:
        return sorted({r.upper() for r in self.excluded_regions})


DEFAULT_CONFIG = ReportConfig()
