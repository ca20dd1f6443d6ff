"""Catalog tables: replace a table with a frame, and derive a clean copy."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from riskloom.sources.sinks import output_dir


def _table_path(spark: SparkSession, name: str) -> str:
    return os.path.join(output_dir(spark), "catalog", name)


def replace_table(df: DataFrame, name: str) -> DataFrame:
    """Drop ``name`` if present and create it from ``df`` (files under the output folder)."""
    spark = df.sparkSession
    spark.sql(f"DROP TABLE IF EXISTS `{name}`")
    df.write.mode("overwrite").option("path", _table_path(spark, name)).saveAsTable(name)
    return spark.table(name)


def create_clean_table(spark: SparkSession, source: str, name: str, required: list[str]) -> DataFrame:
    """Drop ``name`` if present and recreate it from the rows of table ``source`` whose
    ``required`` columns are all present."""
    clean = spark.table(source).dropna(subset=required)
    spark.sql(f"DROP TABLE IF EXISTS `{name}`")
    clean.write.mode("overwrite").option("path", _table_path(spark, name)).saveAsTable(name)
    return spark.table(name)


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Replace the session view ``name`` and read it back by name."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def read_sql_table(spark: SparkSession, url: str, table: str, partition_column: str | None = None,
                   lower: int | None = None, upper: int | None = None, partitions: int = 8,
                   properties: dict | None = None) -> DataFrame:
    """Load a database table over JDBC, split into ``partitions`` range reads when a
    numeric partition column and its bounds are given."""
    props = dict(properties or {})
    if partition_column:
        return spark.read.jdbc(url, table, column=partition_column, lowerBound=lower, upperBound=upper,
                               numPartitions=partitions, properties=props)
    return spark.read.jdbc(url, table, properties=props)


def write_sql_table(df: DataFrame, url: str, table: str, mode: str = "overwrite",
                    properties: dict | None = None) -> None:
    """Replace (or append to) a database table with the frame over JDBC."""
    df.write.jdbc(url, table, mode=mode, properties=dict(properties or {}))
