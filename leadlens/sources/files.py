"""File sinks and sources: Parquet tables, sharded stream files, CSV exports,
metrics tables and saved models."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write a Parquet table, replacing earlier output."""
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def write_shards(df: DataFrame, path: str, max_files: int = 100) -> None:
    """Write a table as at most ``max_files`` evenly sized Parquet files, replacing earlier output.
    Fewer rows than files give one file per row at most."""
    df.repartition(max_files).write.mode("overwrite").parquet(path)


def write_csv(df: DataFrame, path: str) -> None:
    """Write CSV with a header line; fails when the target exists.

    Every value is quoted so blanks, commas and quotes survive; an empty string is
    written as ``""`` and a null as ``\\N``, so both read back as they were.  A text that
    is itself ``\\N`` gets one more backslash, which reading takes off again.
    """
    for c in _texts(df.schema):
        df = df.withColumn(c, F.when(F.col(c).rlike(r"^\\+N$"), F.concat(F.lit("\\"), F.col(c))).otherwise(F.col(c)))
    df.write.format(CSV_FORMAT).mode("errorifexists").options(**CSV_WRITE_OPTIONS).save(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read CSV written by :func:`write_csv` back with a declared schema (never inferred)."""
    df = spark.read.format(CSV_FORMAT).schema(schema).options(**CSV_READ_OPTIONS).load(path)
    for c in _texts(schema):
        df = df.withColumn(c, F.when(F.col(c).rlike(r"^\\{2,}N$"), F.substring(c, 2, 2**31 - 1)).otherwise(F.col(c)))
    return df


def _texts(schema: T.StructType) -> list[str]:
    return [f.name for f in schema.fields if isinstance(f.dataType, T.StringType)]


# One format setting for the writer and the reader of exported CSV.
CSV_FORMAT = "csv"
_CSV_COMMON = {"header": "true", "sep": ",", "quote": '"', "escape": '"', "nullValue": "\\N",
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "encoding": "UTF-8"}
CSV_WRITE_OPTIONS = {**_CSV_COMMON, "quoteAll": "true", "emptyValue": '""'}
CSV_READ_OPTIONS = {**_CSV_COMMON, "multiLine": "true", "emptyValue": "", "mode": "FAILFAST"}


def save_model(model: PipelineModel, path: str) -> None:
    """Save a fitted pipeline, overwriting earlier output."""
    model.write().overwrite().save(path)


def load_model(path: str) -> PipelineModel:
    return PipelineModel.load(path)


def save_metrics(metrics: DataFrame, path: str) -> None:
    """Store evaluation results as a JSON table; write errors propagate."""
    metrics.coalesce(1).write.mode("overwrite").json(path)


def file_system(spark: SparkSession, path: str):
    """The path and the file system that holds it."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    p, fs = file_system(spark, path)
    return bool(fs.exists(p))
