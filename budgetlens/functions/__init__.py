"""Column expressions shared by the operators (all JVM-side, codegen friendly)."""

from budgetlens.functions.expressions import (
    normalize_key, round2, safe_pct, variance_pct, month_name, has_key, money, nan_to_null,
)

__all__ = ["has_key", "normalize_key", "round2", "safe_pct", "variance_pct", "month_name",
           "money", "nan_to_null"]
