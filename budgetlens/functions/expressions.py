"""Scalar column expressions.

Each function returns a ``Column`` built only from Spark built-ins, so it
stays inside whole-stage code generation and never calls back into Python.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from budgetlens.config import MONTH_NAMES

# Leading or trailing Unicode white space, including the information
# separators U+001C..U+001F that Python's str.strip() also removes.
_EDGE_SPACE = r"(?U)^[\s\x{1C}-\x{1F}]+|[\s\x{1C}-\x{1F}]+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_key(c: Column | str) -> Column:
    """Matching key of a label: text with outer white space removed, upper-cased.

    Inner spaces and accents are kept and no Unicode normalisation is applied.
    A null label stays null.
    """
    return F.upper(F.regexp_replace(_col(c).cast("string"), _EDGE_SPACE, ""))


def has_key(c: Column | str, keys: Sequence[str]) -> Column:
    """True when the matching key of a label is one of ``keys``; false for a null label.

    A plain search comes first, so that only labels that contain a key are normalised.
    """
    upper = F.upper(_col(c).cast("string"))
    near = reduce(lambda a, b: a | b, [upper.contains(k) for k in keys], F.lit(False))
    return F.when(near, normalize_key(c).isin(list(keys))).otherwise(F.lit(False))


def round2(c: Column | str) -> Column:
    """Round a double to 2 places, ties to even, on ``x * 100``; -0 becomes 0."""
    return F.rint(_col(c).cast("double") * F.lit(100.0)) / F.lit(100.0) + F.lit(0.0)


def money(c: Column | str) -> Column:
    """An exact decimal sum as a double; null (an empty sum) becomes 0."""
    return F.coalesce(_col(c).cast("double"), F.lit(0.0))


def safe_pct(numer: Column | str, denom: Column | str) -> Column:
    """``numer / denom * 100`` in doubles, rounded by :func:`round2`; 0 when denom is 0.

    Inputs are exact sums (decimal) or doubles; a null input counts as 0.
    """
    n = F.coalesce(_col(numer).cast("double"), F.lit(0.0))
    d = F.coalesce(_col(denom).cast("double"), F.lit(0.0))
    ratio = F.try_divide(n, d) * F.lit(100.0)
    return F.when(d == F.lit(0.0), F.lit(0.0)).otherwise(F.coalesce(round2(ratio), F.lit(0.0)))


def variance_pct(actual: Column | str, budget: Column | str) -> Column:
    """Budget variance: ``(actual - budget)`` as a percentage of budget."""
    a = F.coalesce(_col(actual), F.lit(0))
    b = F.coalesce(_col(budget), F.lit(0))
    return safe_pct(a - b, b)


def month_name(c: Column | str, names: Sequence[str] = MONTH_NAMES) -> Column:
    """Short month name for 1..12, null for any other value."""
    pairs = []
    for i, name in enumerate(names, start=1):
        pairs += [F.lit(i), F.lit(name)]
    return F.try_element_at(F.create_map(*pairs), _col(c).cast("int"))


def nan_to_null(c: Column | str) -> Column:
    """Turn a floating NaN into null so that ``> 0`` tests never see it."""
    col = _col(c)
    return F.when(F.isnan(col), F.lit(None)).otherwise(col)
