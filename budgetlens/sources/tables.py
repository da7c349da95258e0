"""Typed access to the three input tables.

The tables are read with Parquet, so filters on ``year`` and the column
projection reach the scan.  Each reader checks the declared columns up front:
a missing column fails the job before any work is scheduled.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BinaryType, DecimalType, IntegerType, LongType, StringType, StructField,
    StructType, TimestampType,
)

from budgetlens.functions import nan_to_null

MONEY = DecimalType(18, 4)

LEDGER_SCHEMA = StructType([
    StructField("src_file", StringType(), False),
    StructField("src_row", LongType(), False),
    StructField("branch_id", LongType()),
    StructField("year", IntegerType()),
    StructField("month", IntegerType()),
    StructField("account_group", StringType()),
    StructField("actual", MONEY),
    StructField("budget", MONEY),
    StructField("loaded_at", TimestampType(), False),
])

DIRECTORY_SCHEMA = StructType([
    StructField("src_row", LongType(), False),
    StructField("branch_id", LongType()),
    StructField("branch_code", StringType()),
    StructField("store", StringType()),
    StructField("region", StringType()),
    StructField("auditor", StringType()),
    StructField("manager", StringType()),
    StructField("supervisor", StringType()),
    StructField("state", StringType()),
])

LANDED_SCHEMA = StructType([
    StructField("path", StringType(), False),
    StructField("file_name", StringType(), False),
    StructField("modified_at", TimestampType(), False),
    StructField("size_bytes", LongType(), False),
    StructField("content", BinaryType(), False),
])

BRANCH_ATTRS = ("branch_code", "store", "region", "auditor", "manager", "supervisor", "state")


def conform(df: DataFrame, schema: StructType, name: str = "table") -> DataFrame:
    """Select and cast the declared columns, a NaN as null; raise if any is missing."""
    have = set(df.columns)
    missing = [f.name for f in schema.fields if f.name not in have]
    if missing:
        raise ValueError(f"{name}: missing column(s) {', '.join(missing)}")
    floats = {name for name, kind in df.dtypes if kind in ("float", "double")}
    return df.select([(nan_to_null(f.name) if f.name in floats else F.col(f.name))
                      .cast(f.dataType).alias(f.name) for f in schema.fields])


def _table_path(base: str, name: str) -> str:
    path = os.path.join(base, f"{name}.parquet")
    return path if os.path.exists(path) or "://" in base else os.path.join(base, name)


def read_ledger(spark: SparkSession, base: str) -> DataFrame:
    """Ledger postings under ``base`` with the declared schema."""
    return conform(spark.read.parquet(_table_path(base, "ledger_postings")), LEDGER_SCHEMA,
                   "ledger_postings")


def read_directory(spark: SparkSession, base: str) -> DataFrame:
    """Branch directory rows under ``base`` with the declared schema."""
    return conform(spark.read.parquet(_table_path(base, "branch_directory")), DIRECTORY_SCHEMA,
                   "branch_directory")


def read_folder(spark: SparkSession, folder: str) -> DataFrame:
    """All files below ``folder`` as landed files; ``path`` is relative to it.

    Contents are read only where a later step asks for them. As everywhere in Spark, files whose
    names begin with a dot or an underscore are passed over.
    """
    context = spark.sparkContext
    path = context._jvm.org.apache.hadoop.fs.Path(folder)
    root = path.getFileSystem(context._jsc.hadoopConfiguration()).makeQualified(path).toString().rstrip("/")
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
    below = F.substring("path", len(root) + 2, 1 << 30)
    return conform(files.select(
        below.alias("path"), F.substring_index("path", "/", -1).alias("file_name"), F.col("modificationTime").alias("modified_at"),
        F.col("length").alias("size_bytes"), "content"), LANDED_SCHEMA, folder)


def read_landed(spark: SparkSession, base: str) -> DataFrame:
    """Landed workbook files (a binary file listing) under ``base``."""
    return conform(spark.read.parquet(_table_path(base, "landed_workbooks")), LANDED_SCHEMA,
                   "landed_workbooks")
