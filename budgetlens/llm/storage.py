"""Tables and files that a job keeps between its steps, in the folder all executors share.

The folder is the session's ``spark.checkpoint.dir``. Everything written here belongs to the
running application and is deleted when it ends.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from budgetlens.plans.workspace import checkpoint_dir


def shared_folder(spark: SparkSession, name: str) -> str:
    """Path of a new folder, not yet made, that is deleted when the application ends."""
    path = f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"
    jvm = spark.sparkContext._jvm
    target = jvm.org.apache.hadoop.fs.Path(path)
    files = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    files.mkdirs(target)
    files.deleteOnExit(target)
    return files.makeQualified(target).toString()


def stored(df: DataFrame, name: str) -> DataFrame:
    """The rows of ``df``, written once; later steps and lost tasks read them from there."""
    spark = df.sparkSession
    path = f"{shared_folder(spark, name)}/rows"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
