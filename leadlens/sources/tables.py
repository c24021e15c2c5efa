"""Reading the stored lead tables (Parquet, schema taken from the files)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

LEAD_TABLES = ("lead_records", "lead_export_lines", "lead_arrivals", "score_log", "model_registry", "city_regions")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet`` with its stored schema."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def lead_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "lead_records")


def lead_export_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "lead_export_lines")


def lead_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "lead_arrivals")


def score_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "score_log")


def model_registry(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "model_registry")


def city_regions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "city_regions")
