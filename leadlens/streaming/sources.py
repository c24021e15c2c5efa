"""Streaming sources: landed lead files and served-score files, with declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from leadlens.spec import ARRIVAL_SCHEMA, MODEL_SCHEMA

SCORE_LOG_SCHEMA = T.StructType([
    T.StructField("score_id", T.LongType(), True),
    T.StructField("ProspectID", T.StringType(), True),
    T.StructField("LeadNumber", T.LongType(), True),
    T.StructField("model_version", T.StringType(), True),
    T.StructField("scored_at", T.TimestampType(), True),
    T.StructField("arrival_file", T.StringType(), True),
    T.StructField("probability", T.ArrayType(T.DoubleType()), True),
    T.StructField("prediction", T.DoubleType(), True),
])

# What the scorer needs: the modelling columns, capture time and delivery file.
SCORING_SCHEMA = T.StructType(list(MODEL_SCHEMA.fields) + [ARRIVAL_SCHEMA["EventTime"], ARRIVAL_SCHEMA["arrival_file"]])


_LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def share_listing(spark: SparkSession) -> None:
    """Let each task list many of the landed folders and files.

    By default Spark starts a task for every one of up to 10,000 paths, which takes far longer
    than the listing.  A stream lists its files while it runs, so the setting stays in the session;
    a lower one is kept."""
    tasks = 4 * spark.sparkContext.defaultParallelism
    spark.conf.set(_LISTING_TASKS, min(tasks, int(spark.conf.get(_LISTING_TASKS))))


def file_stream(spark: SparkSession, path: str, schema: T.StructType, max_files_per_trigger: int | None = 1,
                fmt: str = "parquet") -> DataFrame:
    """New files under ``path`` as a stream, oldest first, at most ``max_files_per_trigger``
    per micro-batch.  The schema is declared; a column a file lacks reads as null."""
    share_listing(spark)
    reader = spark.readStream.format(fmt).schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.load(path)


def arrival_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = 1,
                   schema: T.StructType = ARRIVAL_SCHEMA) -> DataFrame:
    return file_stream(spark, path, schema, max_files_per_trigger)


def score_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = 1) -> DataFrame:
    return file_stream(spark, path, SCORE_LOG_SCHEMA, max_files_per_trigger)
