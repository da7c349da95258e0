"""Structured Streaming jobs over ledger rows as workbooks arrive.

The stream is read from a folder of Parquet files (one or more per arrival)
in file order.  Every job keeps a checkpoint, so a restart resumes from the
last committed micro-batch; outputs are written so that a replayed batch
cannot change a result:

* the ingest writes through the file sink, which commits each batch once;
* live tables are **changelogs**: each micro-batch appends the rows that it
  changed with the batch id, and the current table is the latest row per
  key (:func:`current_rows`), so a replayed batch appends identical rows;
* the key figures are recomputed per affected year from the ingested ledger
  and replace that year's partition whole.

The (src_file, src_row) keys of all postings are kept for good, so a copy is
dropped whenever it arrives and no row is dropped for being late.  Live tables
keep them as a table with one row per block of sheet rows (:func:`new_postings`),
so a micro-batch looks up blocks, not postings.  The other jobs keep each key in
Spark's RocksDB state store, on disk, unless the session names another one.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from budgetlens.config import DEFAULT_CONFIG, ReportConfig
from budgetlens.operators.base import CELL_KEYS
from budgetlens.operators.prepare import attach_lookup, in_scope, revenue_flag, row_bit, sheet_block
from budgetlens.plans.report import ReportPlan
from budgetlens.sources.tables import LEDGER_SCHEMA, conform

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
# State on disk, of which each micro-batch saves its changes only, within a bound of memory per executor.
STATE_SETTINGS = {
    STATE_STORE: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
}


def read_ledger_stream(spark: SparkSession, folder: str, files_per_trigger: int = 1) -> DataFrame:
    """Ledger rows of the Parquet files under ``folder`` as a stream, oldest file first."""
    return (spark.readStream.schema(LEDGER_SCHEMA)
            .option("maxFilesPerTrigger", files_per_trigger)
            .option("recursiveFileLookup", "true")
            .parquet(folder))


def distinct_posting_stream(stream: DataFrame) -> DataFrame:
    """Drop every copy of a (src_file, src_row) already seen; no row is dropped for being late.

    The state holds one key for each posting ever loaded.
    """
    return stream.dropDuplicates(["src_file", "src_row"])


def new_postings(batch: DataFrame, batch_id: int, keys: str, broadcast_max_rows: int = 2_000_000) -> DataFrame:
    """Distinct postings of a micro-batch that no earlier one held.

    The table at ``keys`` has a row for each block of sheet rows of each batch, with a bit for every
    row that came.  Only postings of blocks with a row that came before, or twice, are compared.
    """
    spark, block = batch.sparkSession, ["src_file", "block"]
    numbered = batch.withColumn("block", sheet_block())
    (numbered.groupBy(*block).agg(F.count(F.lit(1)).alias("rows"), F.bit_or(row_bit()).alias("bits"))
     .withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("append").parquet(keys))
    known = spark.read.parquet(keys)
    # A replayed batch has written its blocks more than once, all alike.
    now = known.filter(F.col("batch_id") == batch_id).select(*block, "rows", "bits").distinct()
    before = (known.filter(F.col("batch_id") < batch_id).join(now.select(*block), block, "left_semi")
              .groupBy(*block).agg(F.bit_or("bits").alias("old")))
    old = F.coalesce("old", F.lit(0).cast("bigint"))
    doubtful = (now.join(before, block, "left").withColumn("old", old)
                .filter((F.col("rows") > F.bit_count("bits")) | (F.col("bits").bitwiseAND(F.col("old")) != 0))
                .select(*block, "old"))
    found = doubtful.count()
    if not found:
        return batch
    listed = F.broadcast(doubtful) if found <= broadcast_max_rows else doubtful
    compared = (numbered.join(listed, block).filter(F.col("old").bitwiseAND(row_bit()) == 0)
                .select(*batch.columns).distinct())
    return numbered.join(listed, block, "left_anti").select(*batch.columns).unionAll(compared)


def _scoped(cells: DataFrame, lookup: DataFrame, cfg: ReportConfig) -> DataFrame:
    return in_scope(attach_lookup(cells, lookup, cfg), cfg).withColumn(
        "is_revenue", revenue_flag("account_group", cfg))


def month_totals(postings: DataFrame, lookup: DataFrame, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Full-year sums and distinct postings per (year, month) of the postings in scope.

    Postings are summed per branch and group first; the directory is joined to these sums.
    """
    cells = postings.filter(F.col("year").isNotNull() & F.col("month").isNotNull()).groupBy(*CELL_KEYS).agg(
        F.sum("actual").alias("actual"), F.sum("budget").alias("budget"), F.count(F.lit(1)).alias("postings"))
    rev = F.col("is_revenue")
    return _scoped(cells, lookup, cfg).groupBy("year", "month").agg(
        F.sum(F.when(rev, F.col("actual"))).alias("revenue_actual"),
        F.sum(F.when(rev, F.col("budget"))).alias("revenue_budget"),
        F.sum(F.when(~rev, F.col("actual"))).alias("expense_actual"),
        F.sum(F.when(~rev, F.col("budget"))).alias("expense_budget"),
        F.sum("postings").alias("postings"))


def sales(postings: DataFrame, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Positive revenue postings with a year and a month: the only ones that can realise a month.

    Copies of a posting are alike, so a stream may be reduced to its sales before copies are dropped.
    """
    return postings.filter(F.col("year").isNotNull() & F.col("month").isNotNull() & (F.col("actual") > 0)
                           & revenue_flag("account_group", cfg))


def first_realized(postings: DataFrame, lookup: DataFrame, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Earliest load of a positive revenue posting in scope per (year, month), ties by src_file."""
    cells = sales(postings, cfg).groupBy(*CELL_KEYS).agg(F.min(F.struct("loaded_at", "src_file")).alias("first"))
    return in_scope(attach_lookup(cells, lookup, cfg), cfg).groupBy("year", "month").agg(F.min("first").alias("first"))


def _start(writer: DataStreamWriter, spark: SparkSession, once: bool) -> StreamingQuery:
    """Starts a job with its state on disk; a job takes the settings that hold when it starts."""
    ours = {k: v for k, v in STATE_SETTINGS.items() if spark.conf.get(k, None) is None}
    if spark.conf.get(STATE_STORE, None) not in (None, STATE_SETTINGS[STATE_STORE]):
        ours = {}
    for key, value in ours.items():
        spark.conf.set(key, value)
    try:
        return (writer.trigger(availableNow=True) if once else writer).start()
    finally:
        for key in ours:
            spark.conf.unset(key)


def start_ingest(postings: DataFrame, table: str, checkpoint: str, once: bool = True):
    """Append distinct streamed postings to the Parquet ledger table at ``table``."""
    w = (postings.writeStream.format("parquet").outputMode("append")
         .option("path", table).option("checkpointLocation", checkpoint))
    return _start(w, postings.sparkSession, once)


def start_changelog(stream: DataFrame, aggregate: Callable[[DataFrame], DataFrame],
                    merge: Callable[[str], Column], keys: Sequence[str], table: str, seen: str,
                    checkpoint: str, once: bool = True):
    """Keep an aggregate of all distinct postings current, appending the rows that a batch changes to ``table``.

    ``aggregate`` gives the rows per ``keys`` of some postings; ``merge``, such as ``F.sum``, unites
    the values of two such rows.  ``seen`` is the folder for the keys of loaded postings.
    """
    def append(batch: DataFrame, batch_id: int) -> None:
        rows = aggregate(new_postings(batch, batch_id, seen))
        if batch_id:
            earlier = batch.sparkSession.read.parquet(table).filter(F.col("batch_id") < batch_id)
            current = current_rows(earlier, keys).select(*rows.columns)
            merged = current.unionAll(rows).groupBy(*keys).agg(
                *[merge(f.name).cast(f.dataType).alias(f.name) for f in rows.schema if f.name not in keys])
            rows = merged.exceptAll(current)
        rows.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("append").parquet(table)

    w = stream.writeStream.foreachBatch(append).option("checkpointLocation", checkpoint)
    return _start(w, stream.sparkSession, once)


def current_rows(changelog: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Latest row per key of a changelog table written by :func:`start_changelog`."""
    values = [c for c in changelog.columns if c not in (*keys, "batch_id")]
    latest = changelog.groupBy(*keys).agg(
        F.max_by(F.struct(*values), F.col("batch_id")).alias("v"))
    return latest.select(*keys, *[F.col(f"v.{c}").alias(c) for c in values])


def start_kpi_refresh(postings: DataFrame, directory: DataFrame, ledger_table: str,
                      kpi_table: str, checkpoint: str, cfg: ReportConfig = DEFAULT_CONFIG,
                      once: bool = True):
    """Keep year_kpis current: per micro-batch, recompute only the years it touched.

    Each batch's distinct postings are appended to ``ledger_table``; copies
    appended by a replayed batch count once, because every report
    de-duplicates (src_file, src_row).  The touched years are then rebuilt
    from the whole ledger table and replace their partitions of ``kpi_table``.
    """
    def refresh(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        seen = Observation()
        batch.observe(seen, F.collect_set("year").alias("years")).write.mode("append").parquet(ledger_table)
        years = seen.get["years"]
        if not years:
            return
        ledger = conform(spark.read.parquet(ledger_table), LEDGER_SCHEMA).filter(
            F.col("year").isin(years))
        kpis = ReportPlan(ledger, directory, cfg).year_kpis()
        (kpis.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("year").parquet(kpi_table))

    w = (postings.writeStream.outputMode("append").foreachBatch(refresh)
         .option("checkpointLocation", checkpoint))
    return _start(w, postings.sparkSession, once)
