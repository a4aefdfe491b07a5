"""Helpers shared by the corpus operators: reading, storing and counting off rows."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from reelscope.workspace import join_path, new_run_dir


def read_parquet(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(join_path(folder, f"{name}.parquet"))


def _write(df: DataFrame, job: str) -> tuple[DataFrame, str]:
    path = new_run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path), path


def stored(df: DataFrame, job: str) -> DataFrame:
    """`df` written once to the shared folder and read back.

    Later steps reread the files instead of repeating the work, and a lost
    executor takes nothing with it.
    """
    return _write(df, job)[0]


@contextmanager
def stored_meanwhile(df: DataFrame, job: str) -> Iterator[DataFrame]:
    """Like `stored`, but the files are deleted at the end of the block: whatever is made from them must be written by then."""
    spark = df.sparkSession
    table, folder = _write(df, job)
    yield table
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def held_out(doc_id: Column) -> Column:
    """True for the quarter of documents that models never learn from (null ids included)."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(True))


def stored_positions(rows: DataFrame, position_col: str) -> DataFrame:
    """Add each row's place, from 0, in the files that `rows` is read from, one file after another by name."""
    found = rows.select("*", F.col("_metadata.file_name").alias("_file"), F.col("_metadata.row_index").alias("_row"))
    before = Window.orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)
    starts = found.groupBy("_file").count().select("_file", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_before"))
    return found.join(F.broadcast(starts), "_file").select(*rows.columns, (F.col("_before") + F.col("_row")).alias(position_col))
