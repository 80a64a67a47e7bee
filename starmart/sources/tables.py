"""Readers for the input tables, stored as ``<source_dir>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """A lazy parquet scan; column pruning and filters reach the reader through Catalyst."""
    return spark.read.parquet(table_path(source_dir, name))
