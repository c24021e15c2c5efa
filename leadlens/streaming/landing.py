"""Landing streamed rows exactly once, however late or often they are delivered.

Copies of a row share its key and its time, so a new row can only repeat rows already
landed for the same days.  Each micro-batch compares its rows with those days alone and
writes what is new into folders by day and, within a day, by batch id.  It looks only at
earlier batches, so a batch replayed after a failure lands the same rows again in the same
place.  No state grows with the stream, nothing expires, and a batch opens no other days'
folders.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leadlens.functions.columns import utc_day
from leadlens.sources.files import exists


def _landed_schema(schema: T.StructType, day: str) -> T.StructType:
    return T.StructType([*schema.fields, T.StructField(day, T.DateType()), T.StructField("batch", T.LongType())])


def read_landed(spark: SparkSession, path: str, schema: T.StructType, day: str) -> DataFrame:
    """All landed rows with their day and batch; no rows before the first batch."""
    schema = _landed_schema(schema, day)
    return spark.read.schema(schema).parquet(path) if exists(spark, path) else spark.createDataFrame([], schema)


def _read_days(spark: SparkSession, path: str, schema: T.StructType, day: str, days: list[date | None], batch: str = "") -> DataFrame:
    """Landed rows of these days, and of one batch if its folder's name is given; only their folders are listed."""
    folders = [f"{path}/{day}={d or '__HIVE_DEFAULT_PARTITION__'}/{batch}".rstrip("/") for d in days]
    found = [f for f in folders if exists(spark, f)]
    schema = _landed_schema(schema, day)
    return spark.read.schema(schema).option("basePath", path).parquet(*found) if found else spark.createDataFrame([], schema)


def land_new(
    batch: DataFrame, batch_id: int, path: str, key: str, time: str, day: str, first_by: tuple[str, ...] = ()
) -> DataFrame:
    """Write the batch's rows whose ``key`` has not landed yet and return them.

    Of several copies in the batch the first by ``first_by`` stays; without it they must
    be identical.  The rows lie in folders by UTC ``day`` of ``time``, then by batch.
    """
    spark, schema = batch.sparkSession, batch.schema
    if first_by:
        order = Window.partitionBy(key).orderBy(*first_by)
        rows = batch.withColumn("_copy", F.row_number().over(order)).where("_copy = 1").drop("_copy")
    else:
        rows = batch.dropDuplicates([key])
    rows = rows.withColumn(day, utc_day(time))
    days = [r[0] for r in batch.select(utc_day(time)).distinct().collect()]
    if batch_id:
        earlier = _read_days(spark, path, schema, day, days).where(F.col("batch") < batch_id)
        rows = rows.join(earlier.select(key), key, "left_anti").select(*schema.names, day)
    # even files, with as many writers for a day as its rows need; a replay replaces its own folders only
    writer = rows.withColumn("batch", F.lit(batch_id)).hint("rebalance", day).write.mode("overwrite")
    writer.option("partitionOverwriteMode", "dynamic").partitionBy(day, "batch").parquet(path)
    return _read_days(spark, path, schema, day, days, f"batch={batch_id}").drop("batch")


def lander(
    path: str, key: str, time: str, day: str, first_by: tuple[str, ...] = (), then: Callable[[DataFrame, int], None] | None = None
) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that lands new rows and hands them to ``then``."""

    def run(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            new = land_new(batch, batch_id, path, key, time, day, first_by)
            if then:
                then(new, batch_id)
        finally:
            batch.unpersist()

    return run
