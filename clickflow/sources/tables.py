"""Reading stored metric tables and commit markers."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickflow.session import new_run_dir

COMMITS_SCHEMA = T.StructType(
    [
        T.StructField("sink", T.StringType(), True),
        T.StructField("batch_id", T.LongType(), True),
        T.StructField("committed_at", T.TimestampType(), True),
    ]
)


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """A stored Parquet table, or no rows of ``schema`` if nothing has been written there yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as exc:
        if exc.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return spark.createDataFrame([], schema)


def staged(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared work folder and read back, for results that a job uses more than once."""
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_table(spark: SparkSession, path: str, schema: T.StructType | str | None = None) -> DataFrame:
    """A stored Parquet table, with ``batch_id`` as a bigint when present.

    With ``schema``, a table that does not exist has no rows.
    """
    df = read_or_empty(spark, path, schema) if schema else spark.read.parquet(path)
    if "batch_id" in df.columns:
        df = df.withColumn("batch_id", F.col("batch_id").cast("long"))
    return df


def read_commits(spark: SparkSession, path: str) -> DataFrame:
    """Commit markers (sink, batch_id, committed_at); an absent folder means no commits."""
    df = read_or_empty(spark, path, COMMITS_SCHEMA)
    return df.select(
        F.col("sink").cast("string"), F.col("batch_id").cast("long"), F.col("committed_at").cast("timestamp")
    )
