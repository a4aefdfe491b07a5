"""Parquet table source: one table per file or folder under a tables location."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from reelscope import schemas


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read `<tables_dir>/<name>.parquet` with its declared schema."""
    schema = schemas.TABLES[name]
    return spark.read.schema(schema).parquet(table_path(tables_dir, name))


def feed_path(tables_dir: str, name: str) -> str:
    """Where to stream a table from, be it one Parquet file or a folder of them.

    Spark streams a single file only if a pattern finds it, so the path is one.
    """
    return os.path.join(tables_dir, f"{{{name}}}.parquet")


def movies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "movies")


def users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "users")


def ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "ratings")


def tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "tags")


def catalog_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "catalog_lines")
