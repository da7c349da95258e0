"""From raw tables to the postings every report starts from.

Pipeline: distinct postings -> current branch record (one per branch) ->
enrichment with attributes and defaults -> exclusion flags -> year filter ->
revenue/expense flag.  The branch directory is joined by a broadcast only
after its size has been counted; above the bound the join shuffles and
adaptive execution splits hot branch keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from budgetlens.config import DEFAULT_CONFIG, ReportConfig
from budgetlens.functions import has_key, normalize_key
from budgetlens.sources.tables import BRANCH_ATTRS

LEDGER_COLUMNS = ("src_file", "src_row", "branch_id", "year", "month", "account_group",
                  "actual", "budget", "loaded_at")
ENRICHED_COLUMNS = LEDGER_COLUMNS + BRANCH_ATTRS
# Copies are looked for in blocks of two to this power sheet rows: one bit of a long for each row.
BLOCK_BITS = 6
# Rows that one task compares with each other, all of them in memory.
ROWS_PER_TASK = 500_000
DEFAULTED_ATTRS = ("store", "region", "auditor", "manager", "supervisor", "state")


def sheet_block():
    """Number of the block of sheet rows that a posting's row lies in."""
    return F.shiftright("src_row", BLOCK_BITS)


def row_bit():
    """A long with the bit set that stands for a posting's row within its block."""
    place = F.col("src_row").bitwiseAND(F.lit((1 << BLOCK_BITS) - 1)).cast("int")
    return F.call_function("shiftleft", F.lit(1).cast("bigint"), place)


def distinct_postings(ledger: DataFrame, broadcast_max_rows: int = 2_000_000) -> DataFrame:
    """One row per (src_file, src_row): a workbook loaded twice counts once.

    Rows sharing both keys are identical copies in every column, so a plain
    ``distinct`` over rows that include both keys keeps exactly one of them.
    Distinct sheet rows with equal values stay separate postings.

    Copies come from repeated loads, so most of a ledger has none.  A count per
    block of sheet rows runs first and finds the blocks that hold more rows than
    row numbers.  Only their rows are shuffled and compared; all others pass as
    they are.  Blocks are told apart by a hash: two that share one are compared
    together, which changes no result.
    """
    block = F.xxhash64("src_file", sheet_block()).alias("_block")
    blocks = ledger.groupBy(block).agg(
        F.count(F.lit(1)).alias("rows"), F.coalesce(F.bit_count(F.bit_or(row_bit())), F.lit(0)).alias("seen"))
    copied = F.col("rows") > F.col("seen")
    found = blocks.agg(F.count(F.when(copied, 1)).alias("blocks"), F.sum(F.when(copied, F.col("rows"))).alias("copied"),
                       F.sum("rows").alias("rows")).first()
    if not found["blocks"]:
        return ledger
    dealt = ledger.select("*", block)
    if found["blocks"] > broadcast_max_rows:
        return dealt.repartition(found["rows"] // ROWS_PER_TASK + 1, "_block").distinct().drop("_block")
    listed = F.broadcast(blocks.filter(copied).select("_block"))
    compared = (dealt.join(listed, "_block", "left_semi")
                .repartition(found["copied"] // ROWS_PER_TASK + 1, "_block").distinct())
    return dealt.join(listed, "_block", "left_anti").unionAll(compared).select(*ledger.columns)


def latest_branch_record(directory: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Current directory record per branch: the row with the largest ``src_row``.

    Every attribute comes from that row, nulls included; rows without a
    branch id are ignored.  Text is kept exactly as written.  ``by`` names columns
    that tell independent directories apart.
    """
    rec = F.struct("src_row", *BRANCH_ATTRS)
    return (directory.filter(F.col("branch_id").isNotNull())
            .groupBy(*by, "branch_id")
            .agg(F.max_by(rec, F.col("src_row")).alias("r"))
            .select(*by, "branch_id", "r.src_row", *[f"r.{a}" for a in BRANCH_ATTRS]))


def sized_broadcast(df: DataFrame, max_rows: int) -> DataFrame:
    """Broadcast ``df`` only when a row count proves it small; else leave it to shuffle."""
    return F.broadcast(df) if df.count() <= max_rows else df


def branch_lookup(dim: DataFrame, cfg: ReportConfig = DEFAULT_CONFIG,
                  by: Sequence[str] = ()) -> DataFrame:
    """The join side of :func:`attach_branch`, with the broadcast decided once.

    Build it once per run and pass it to :func:`attach_lookup` wherever
    branch attributes are needed, so the directory is counted (and shipped)
    a single time.
    """
    return sized_broadcast(
        dim.select(*by, "branch_id", *[F.col(a).alias(f"_d_{a}") for a in BRANCH_ATTRS]),
        cfg.broadcast_max_rows)


def attach_branch(rows: DataFrame, dim: DataFrame, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Left-join branch attributes on ``branch_id`` with defaults and fallback code.

    ``dim`` is the output of :func:`latest_branch_record`.  A null attribute,
    an unmapped branch or a null branch id gives ``cfg.missing_text``; a
    missing code becomes ``cfg.code_prefix`` plus the id (null for a null id).
    """
    return attach_lookup(rows, branch_lookup(dim, cfg), cfg)


def attach_lookup(rows: DataFrame, lookup: DataFrame, cfg: ReportConfig = DEFAULT_CONFIG,
                  by: Sequence[str] = ()) -> DataFrame:
    """:func:`attach_branch` with a prepared :func:`branch_lookup`."""
    joined = rows.join(lookup, [*by, "branch_id"], "left")
    code = F.coalesce(F.col("_d_branch_code"),
                      F.concat(F.lit(cfg.code_prefix), F.col("branch_id").cast("string")))
    attrs = [code.alias("branch_code")] + [
        F.coalesce(F.col(f"_d_{a}"), F.lit(cfg.missing_text)).alias(a) for a in DEFAULTED_ATTRS]
    keep = [c for c in rows.columns]
    return joined.select(*keep, *attrs)


def enriched_postings(ledger: DataFrame, directory: DataFrame,
                      cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Each distinct posting with its branch's current attributes."""
    rows = distinct_postings(ledger).select(*LEDGER_COLUMNS)
    return attach_branch(rows, latest_branch_record(directory), cfg).select(*ENRICHED_COLUMNS)


def exclusion_flags(df: DataFrame, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Add ``by_code`` and ``by_region``: the row's branch is on an exclusion list."""
    return (df.withColumn("by_code", has_key("branch_code", cfg.code_keys))
            .withColumn("by_region", has_key("region", cfg.region_keys)))


def revenue_flag(group: str = "account_group", cfg: ReportConfig = DEFAULT_CONFIG):
    """True when the normalised group is a revenue group; null groups are expense."""
    return has_key(group, cfg.revenue_keys)


def in_scope(df: DataFrame, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Rows with a year (the requested one, if any) whose branch is not excluded."""
    flagged = exclusion_flags(df, cfg)
    cond = F.col("year").isNotNull() & ~F.col("by_code") & ~F.col("by_region")
    if cfg.year is not None:
        cond = cond & (F.col("year") == F.lit(int(cfg.year)))
    return flagged.filter(cond).drop("by_code", "by_region")


def scoped_postings(ledger: DataFrame, directory: DataFrame,
                    cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Distinct, enriched, in-scope postings flagged ``is_revenue``."""
    ledger = ledger.filter(F.col("year").isNotNull())
    if cfg.year is not None:
        ledger = ledger.filter(F.col("year") == F.lit(int(cfg.year)))
    scoped = in_scope(enriched_postings(ledger, directory, cfg), cfg)
    return scoped.withColumn("is_revenue", revenue_flag("account_group", cfg))


def excluded_postings(ledger: DataFrame, directory: DataFrame,
                      cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Postings dropped by the exclusion lists, with the reason(s)."""
    flagged = exclusion_flags(enriched_postings(ledger, directory, cfg), cfg)
    return (flagged.filter(F.col("by_code") | F.col("by_region"))
            .select("src_file", "src_row", "branch_id", "year", "branch_code", "region",
                    "by_code", "by_region"))


def account_group_classes(ledger: DataFrame, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Each distinct raw account group with its matching key and revenue flag."""
    groups = ledger.select("account_group").filter(F.col("account_group").isNotNull()).distinct()
    return groups.select(
        "account_group",
        normalize_key("account_group").alias("normalized_group"),
        revenue_flag("account_group", cfg).alias("is_revenue"))


def ledger_years(ledger: DataFrame, cfg: ReportConfig = DEFAULT_CONFIG,
                 by: Sequence[str] = ()) -> DataFrame:
    """Years the export covers: distinct non-null years before exclusions.

    With a requested year, that year alone (whether or not the ledger has it,
    so that validation can reject it).
    """
    if cfg.year is not None:
        return ledger.sparkSession.range(1).select(F.lit(int(cfg.year)).cast("int").alias("year"))
    return ledger.select(*by, "year").filter(F.col("year").isNotNull()).distinct()


def active_year(years: DataFrame) -> DataFrame:
    """The latest exported year; no row when there is none."""
    return (years.agg(F.max("year").alias("active_year"))
            .filter(F.col("active_year").isNotNull()))
