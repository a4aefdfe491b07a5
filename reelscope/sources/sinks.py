"""Table sinks: write results as Parquet (or CSV) tables and read them back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

#: CSV with a header and every value as it is, spaces at its ends included.
CSV_OPTIONS = {"header": True, "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def write_table(df: DataFrame, path: str, fmt: str = "parquet", partition_by: list[str] | None = None) -> str:
    """Write `df` as a table at `path`, replacing what a previous write of this run left there."""
    writer = df.write.mode("overwrite").format(fmt)
    if fmt == "csv":
        writer = writer.options(**CSV_OPTIONS)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return path


def read_back(spark: SparkSession, path: str, schema=None, fmt: str = "parquet") -> DataFrame:
    """Read a table written by `write_table`, with the writer's schema."""
    reader = spark.read.format(fmt)
    if fmt == "csv":
        reader = reader.options(**CSV_OPTIONS)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)
