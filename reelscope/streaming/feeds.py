"""Streaming sources and sinks shared by the streaming jobs.

Sources are Parquet folders read incrementally with Spark's file stream
source and a declared schema. Progress (which files were consumed, and
the aggregation state) lives in the query's checkpoint folder, so a
restarted query continues where it stopped, neither losing nor counting
a row twice.

Sinks:

* append-only results go to Spark's file sink, which is exactly-once;
* small complete results (one row per day or per group) are rewritten by
  `foreachBatch` after every micro-batch;
* keyed upserts go to a copy-on-write table of versions, one version per
  micro-batch id. Rebuilding version `b` always starts from the newest
  version below `b`, so replaying a micro-batch after a failure rewrites
  the same version with the same rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelscope import schemas
from reelscope.workspace import folder_names, join_path

VERSION_COL = "_version"
_STATE = "spark.sql.streaming.stateStore"


def table_stream(
    spark: SparkSession,
    source_dir: str,
    table: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream the Parquet files arriving in `source_dir` as rows of `table`.

    `max_files_per_trigger` bounds how much one micro-batch takes.
    """
    reader = spark.readStream.schema(schemas.TABLES[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


@contextmanager
def state_on_disk(spark: SparkSession, changelog: bool = True) -> Iterator[None]:
    """Streams started meanwhile keep their state on disk, in a few parts per core; settings of the session come back.

    Each part costs several files per micro-batch, however little it holds. A
    checkpoint that exists already keeps the kind and number of parts it was begun with.

    With `changelog`, a micro-batch stores what it changed, and a restart repeats
    all changes since the last snapshot. Without, it stores a snapshot itself, which
    suits streams that are restarted after every few micro-batches.
    """
    parts = min(int(spark.conf.get("spark.sql.shuffle.partitions")), 2 * spark.sparkContext.defaultParallelism)
    settings = {
        f"{_STATE}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        f"{_STATE}.rocksdb.changelogCheckpointing.enabled": str(changelog).lower(),
        f"{_STATE}.rocksdb.trackTotalNumberOfRows": "false",
        "spark.sql.shuffle.partitions": str(parts),
    }
    before = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def run_to_end(writer, checkpoint: str, changelog: bool = True) -> None:
    """Start a stream that processes everything available now, and wait for it; see `state_on_disk` for `changelog`."""
    with state_on_disk(SparkSession.active(), changelog):
        query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    try:
        query.awaitTermination()
    finally:
        if query.isActive:
            query.stop()
    if query.exception() is not None:
        raise query.exception()


# ------------------------------------------------------- versioned tables


def _versions(spark: SparkSession, path: str) -> list[int]:
    """Versions in the table's folder; only a missing folder counts as a table without any."""
    prefix = f"{VERSION_COL}="
    return sorted(int(name.removeprefix(prefix)) for name in folder_names(spark, path) if name.startswith(prefix))


def read_version(spark: SparkSession, path: str, schema, before: int | None = None) -> DataFrame | None:
    """The newest version of a versioned table (below `before`, if given), or None."""
    versions = [v for v in _versions(spark, path) if before is None or v < before]
    if not versions:
        return None
    newest = versions[-1]
    with_version = T.StructType([*schema.fields, T.StructField(VERSION_COL, T.LongType())])
    return spark.read.schema(with_version).parquet(path).where(F.col(VERSION_COL) == newest).drop(VERSION_COL)


def write_version(df: DataFrame, path: str, version: int) -> None:
    """Write `df` as version `version`, replacing any partial earlier write of it."""
    (
        df.withColumn(VERSION_COL, F.lit(version).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(VERSION_COL)
        .parquet(path)
    )


def upsert_by_key(path: str, keys: Sequence[str]) -> Callable[[DataFrame, int], None]:
    """A foreachBatch function replacing the rows of `keys` present in each micro-batch.

    The micro-batch must hold the complete current values of its keys (as
    an update-mode aggregation emits them), so replaying it is harmless.
    """

    def merge(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        previous = read_version(spark, path, batch.schema, before=batch_id)
        if previous is None:
            merged = batch
        else:
            merged = previous.join(batch.select(*keys), list(keys), "left_anti").unionByName(batch)
        write_version(merged, path, batch_id)

    return merge


def overwrite_each_batch(path: str, transform: Callable[[DataFrame], DataFrame] | None = None) -> Callable[[DataFrame, int], None]:
    """A foreachBatch function writing each (complete-mode) micro-batch result as a new version."""

    def write(batch: DataFrame, batch_id: int) -> None:
        out = transform(batch) if transform else batch
        write_version(out, path, batch_id)

    return write


def sink_path(run_dir: str, name: str) -> str:
    return join_path(run_dir, name)
