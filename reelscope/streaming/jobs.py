"""Structured Streaming jobs over the ratings and tags feeds.

Each job reads its feed incrementally, keeps its progress and state in a
checkpoint folder below `run_dir`, writes its result table(s) below
`run_dir`, and returns the result table as a DataFrame once everything
available has been processed. Calling a job again with the same
`run_dir` after new files arrived continues from the checkpoint.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelscope import schemas
from reelscope.functions.calendar import epoch_micros_ntz, utc_date, utc_year, year_bounds
from reelscope.functions.ratings import whole_stars
from reelscope.functions.text import normalize_tag
from reelscope.operators.movie_groups import attach_catalog, mean_of
from reelscope.operators.ranking import asc_nulls_last, desc_nulls_last, top_k
from reelscope.streaming.feeds import (
    overwrite_each_batch,
    read_version,
    run_to_end,
    sink_path,
    table_stream,
    upsert_by_key,
    write_version,
)
from reelscope.workspace import join_path, path_exists

RATING_COLUMNS = ["user_id", "movie_id", "rating", "ts", "received_at"]
LATE_AFTER_MICROS = 86_400 * 1_000_000


def _checkpoint(run_dir: str, name: str) -> str:
    return join_path(run_dir, "_checkpoints", name)


def _latest(spark: SparkSession, path: str, schema) -> DataFrame:
    out = read_version(spark, path, schema)
    if out is None:
        return spark.createDataFrame([], schema)
    return out


# ------------------------------------------------------------ daily counts

DAILY_SCHEMA = "event_date date, n_rows bigint, n_stars bigint, avg_rating double"


def streaming_daily_counts(spark: SparkSession, source_dir: str, run_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Per UTC event day (NULL for untimed rows): rows, non-null stars and their mean.

    The per-day sums live in the streaming state, so a late rating updates
    its day whenever it arrives; the complete per-day table (one row per
    calendar day) is rewritten after every micro-batch.
    """
    ratings = table_stream(spark, source_dir, "ratings", max_files_per_trigger)
    daily = (
        ratings.select(utc_date("ts").alias("event_date"), whole_stars("rating").alias("stars"))
        .groupBy("event_date")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.count("stars").alias("n_stars"), F.sum("stars").alias("sum_stars"))
    )
    out = sink_path(run_dir, "daily_counts")

    def finish(batch: DataFrame) -> DataFrame:
        return batch.select("event_date", "n_rows", "n_stars", mean_of().alias("avg_rating"))

    writer = daily.writeStream.outputMode("complete").foreachBatch(overwrite_each_batch(out, finish))
    run_to_end(writer, _checkpoint(run_dir, "daily_counts"))
    return _latest(spark, out, _schema(spark, DAILY_SCHEMA))


# ------------------------------------------- windowed counts with watermark


def streaming_windowed_counts_watermark(
    spark: SparkSession,
    source_dir: str,
    run_dir: str,
    lateness: str = "1 day",
    window: str = "1 hour",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Hourly event-time rating counts per movie, closing windows after a lateness allowance.

    Event time is ts. The watermark trails the largest event time seen by
    `lateness`; a window is emitted once (append mode) when the watermark
    passes its end, and rows arriving for an already closed window are
    dropped. Untimed rows have no event time and are not counted.
    """
    ratings = table_stream(spark, source_dir, "ratings", max_files_per_trigger)
    timed = ratings.where(F.col("ts").isNotNull()).select("movie_id", F.timestamp_seconds("ts").alias("event_time"))
    counts = (
        timed.withWatermark("event_time", lateness)
        .groupBy(F.window("event_time", window).alias("w"), "movie_id")
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "movie_id", "n_rows")
    )
    out = sink_path(run_dir, "windowed_counts")
    writer = counts.writeStream.outputMode("append").format("parquet").option("path", out)
    run_to_end(writer, _checkpoint(run_dir, "windowed_counts"))
    return spark.read.schema(counts.schema).parquet(out)


def streaming_windowed_counts_by_increment(
    spark: SparkSession, ratings: DataFrame, run_dir: str, lateness: str = "1 day", window: str = "1 hour"
) -> DataFrame:
    """Hourly rating counts per movie for closed windows, the feed arriving one calendar year at a time.

    The rows that were received in a year are one increment and one micro-batch,
    after which the watermark moves to the newest event so far minus `lateness`.
    A window closes when the watermark reaches its end, for all movies at once:
    rows that arrive for it later are dropped even if it had none before. Each
    window is written once, when it closes; those still open at the end are not
    in the result. A run that was stopped goes on in the same `run_dir`: years
    that have been delivered are not delivered again, and the checkpoint knows
    which of them were counted.
    """
    arrivals, out = sink_path(run_dir, "arrivals"), sink_path(run_dir, "closed_windows")
    received = F.year("received_at")
    years = [row[0] for row in ratings.select(received.alias("year")).distinct().orderBy("year").collect()]
    schema = T.StructType([T.StructField("window_start", T.TimestampNTZType()), T.StructField("movie_id", T.LongType()), T.StructField("n_rows", T.LongType())])
    for year in years:
        delivered = join_path(arrivals, f"{year}.parquet")
        if not path_exists(spark, join_path(delivered, "_SUCCESS")):
            ratings.where(received == year).write.mode("overwrite").parquet(delivered)
        feed = table_stream(spark, join_path(arrivals, "*.parquet"), "ratings")
        timed = feed.where(F.col("ts").isNotNull()).select("movie_id", F.timestamp_seconds("ts").alias("event_time"))
        counts = timed.withWatermark("event_time", lateness).groupBy(F.window("event_time", window).alias("w"), "movie_id").agg(F.count(F.lit(1)).alias("n_rows"))
        start = F.timestamp_add("SECOND", F.unix_seconds("w.start"), F.lit("1970-01-01").cast("timestamp_ntz"))
        writer = counts.select(start.alias("window_start"), "movie_id", "n_rows").writeStream.outputMode("append").format("parquet").option("path", out)
        # Every year restarts the stream, which must not repeat the changes of all years before.
        run_to_end(writer, _checkpoint(run_dir, "closed_windows"), changelog=False)
    return spark.read.schema(schema).parquet(out) if years else spark.createDataFrame([], schema)


# ------------------------------------------------- tags given while rating


def streaming_tags_while_rating(spark: SparkSession, tags: DataFrame, ratings: DataFrame, run_dir: str, seconds: int = 3600) -> DataFrame:
    """Every different tag with the number of its author's ratings at most `seconds` before or after it.

    Both feeds arrive one calendar year at a time: tags by the year in which they
    were given, ratings by that in which they were received. Ratings received more
    than a day after they were made are too late and ignored, as are rows without
    a time. So once a year has arrived, no rating still to come was made earlier than
    a day before the year's end. Tags that such a rating can't reach are written,
    with 0 if there was none. The others are stored for the next increment, with the
    ratings that they or coming tags can match; everything older is forgotten.
    A last increment closes both feeds, so that the newest tags are written too.

    A run that was stopped goes on in the same `run_dir`: years that have been
    delivered are not delivered again, and the checkpoint knows which were joined.
    A repeated increment starts from what was stored before it and replaces its own rows.
    """
    arrivals, out, stored = (sink_path(run_dir, name) for name in ("arrivals", "tags_while_rating", "still_open"))
    on_time = epoch_micros_ntz("received_at") - F.col("ts") * F.lit(1_000_000) <= F.lit(LATE_AFTER_MICROS)
    timed = {"tags": tags.where(F.col("ts").isNotNull()), "ratings": ratings.where(F.col("ts").isNotNull() & on_time)}
    arrived = {"tags": utc_year("ts"), "ratings": F.year("received_at")}
    found = timed["tags"].select(arrived["tags"].alias("year")).unionByName(timed["ratings"].select(arrived["ratings"].alias("year")))
    years = sorted(row["year"] for row in found.distinct().collect())
    key = ["user_id", "movie_id", "tag", "ts"]
    schema = _schema(spark, "user_id bigint, movie_id bigint, tag string, ts bigint, n_ratings bigint, rated_movie boolean")
    open_schema = _schema(spark, "user_id bigint, movie_id bigint, tag string, ts bigint, is_tag boolean")
    if not years:
        return spark.createDataFrame([], schema)

    def delivered(name: str, increment: str) -> bool:
        return path_exists(spark, join_path(arrivals, name, f"{increment}.parquet", "_SUCCESS"))

    def deliver(name: str, rows: DataFrame, increment: str) -> None:
        rows.write.mode("overwrite").parquet(join_path(arrivals, name, f"{increment}.parquet"))

    def match(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            match_rows(batch, batch_id)
        finally:
            batch.unpersist()

    def match_rows(batch: DataFrame, batch_id: int) -> None:
        _, year_end = year_bounds(batch.agg(F.max("year")).first()[0])
        settled_before = year_end - LATE_AFTER_MICROS // 1_000_000 - seconds
        rows = batch.where(F.col("ts").isNotNull()).select(open_schema.names)
        if batch_id:
            rows = rows.unionByName(batch.sparkSession.read.schema(open_schema).parquet(join_path(stored, str(batch_id - 1))))
        still_open = F.col("ts") >= F.when(F.col("is_tag"), settled_before).otherwise(settled_before - seconds)
        rows.where(still_open).write.mode("overwrite").parquet(join_path(stored, str(batch_id)))

        # Only ratings of the same stretch of time or of one beside it can be near enough.
        stretch = F.floor(F.col("ts") / max(seconds, 1))
        given = rows.where(F.col("is_tag") & (F.col("ts") < settled_before)).select(*key).distinct()
        around = given.withColumn("stretch", F.explode(F.array(stretch - 1, stretch, stretch + 1))).alias("t")
        rated = rows.where(~F.col("is_tag")).select("user_id", "movie_id", "ts", stretch.alias("stretch")).alias("r")
        near = (F.col("t.user_id") == F.col("r.user_id")) & (F.col("t.stretch") == F.col("r.stretch")) & (F.abs(F.col("t.ts") - F.col("r.ts")) <= seconds)
        matched = around.join(rated, near).groupBy(*[F.col(f"t.{c}") for c in key]).agg(
            F.count(F.lit(1)).alias("n_ratings"), F.max(F.col("r.movie_id") == F.col("t.movie_id")).alias("rated_movie")
        )
        without = given.select(*key, F.lit(0).cast("long").alias("n_ratings"), F.lit(False).alias("rated_movie"))
        counts = matched.unionByName(without).groupBy(*key).agg(F.sum("n_ratings").alias("n_ratings"), F.max("rated_movie").alias("rated_movie"))
        numbered = counts.withColumn("_batch", F.lit(batch_id).cast("long"))
        numbered.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("_batch").parquet(out)

    def join_arrivals() -> None:
        streams = {name: table_stream(spark, join_path(arrivals, name, "*.parquet"), name).withColumn("year", arrived[name]) for name in timed}
        given = streams["tags"].select(*key, F.lit(True).alias("is_tag"), "year")
        rated = streams["ratings"].select("user_id", "movie_id", F.lit(None).cast("string").alias("tag"), "ts", F.lit(False).alias("is_tag"), "year")
        run_to_end(given.unionByName(rated).writeStream.foreachBatch(match), _checkpoint(run_dir, "tags_while_rating"))

    # Both feeds are sorted into years once, instead of being searched for every year.
    new_years = [year for year in years if not all(delivered(name, str(year)) for name in timed)]
    by_year = join_path(run_dir, "by_year", uuid.uuid4().hex)
    for name, rows in timed.items():
        if new_years:
            rows.withColumn("year", arrived[name]).where(F.col("year").isin(new_years)).write.partitionBy("year").parquet(join_path(by_year, name))
    for year in years:
        for name in [name for name in timed if not delivered(name, str(year))]:
            with_year = T.StructType([*schemas.TABLES[name].fields, T.StructField("year", T.IntegerType())])
            deliver(name, spark.read.schema(with_year).parquet(join_path(by_year, name)).where(F.col("year") == year).drop("year"), str(year))
        join_arrivals()
    # A row without a time matches nothing; its arrival two years on tells that no other row will come.
    closing = {"user_id": F.lit(0), "received_at": F.make_timestamp_ntz(F.lit(years[-1] + 2), *[F.lit(n) for n in (1, 1, 0, 0, 0)])}
    row = [closing.get(field.name, F.lit(None)).cast(field.dataType).alias(field.name) for field in schemas.TABLES["ratings"]]
    if not delivered("ratings", "end"):
        deliver("ratings", spark.range(1).select(*row), "end")
    join_arrivals()
    return spark.read.schema(T.StructType([*schema.fields, T.StructField("_batch", T.LongType())])).parquet(out).drop("_batch")


# ------------------------------------------------ current rating per pair

CURRENT_SCHEMA = (
    "user_id bigint, movie_id bigint, rating string, stars int, ts bigint, received_at timestamp_ntz, n_versions bigint"
)


def streaming_latest_rating_upsert(
    spark: SparkSession, source_dir: str, run_dir: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Merge the ratings stream into a current-ratings table keyed by (user_id, movie_id).

    The newest event per pair wins (greatest ts, NULL losing; then received_at;
    then rating text), and n_versions counts the pair's rows. Each micro-batch is
    merged with the version of the table before it, so an older late row never
    replaces a newer one and a replayed micro-batch changes nothing. The table is
    all that has to be remembered.
    """
    order = F.struct(
        F.col("ts").isNotNull().alias("has_ts"),
        F.col("ts").alias("ts"),
        F.col("received_at").alias("received_at"),
        F.col("rating").isNotNull().alias("has_rating"),
        F.col("rating").alias("rating"),
    )
    out, schema = sink_path(run_dir, "current_ratings"), _schema(spark, CURRENT_SCHEMA)

    def merge(batch: DataFrame, batch_id: int) -> None:
        rows = batch.withColumn("n_versions", F.lit(1).cast("long"))
        previous = read_version(batch.sparkSession, out, schema, before=batch_id)
        if previous is not None:
            rows = rows.unionByName(previous.drop("stars"))
        newest = rows.groupBy("user_id", "movie_id").agg(F.max(order).alias("w"), F.sum("n_versions").alias("n_versions"))
        current = newest.select(
            "user_id", "movie_id", "w.rating", whole_stars(F.col("w.rating")).alias("stars"), "w.ts", "w.received_at", "n_versions"
        )
        write_version(current, out, batch_id)

    ratings = table_stream(spark, source_dir, "ratings", max_files_per_trigger)
    run_to_end(ratings.writeStream.foreachBatch(merge), _checkpoint(run_dir, "current_ratings"))
    return _latest(spark, out, schema)


# ------------------------------------------------------------ dedup ingest


def streaming_dedup_ingest(spark: SparkSession, source_dir: str, run_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Append each distinct ratings row to a table once, dropping exact repeats however late.

    Each micro-batch appends those of its distinct rows that the table doesn't
    hold yet, so no repeat is ever too late to be recognised. It writes them into
    its own batch folder, which a replayed batch overwrites.
    """
    out = sink_path(run_dir, "ratings_deduplicated")
    with_batch = T.StructType([*schemas.RATINGS.fields, T.StructField("_batch", T.LongType())])

    def append(batch: DataFrame, batch_id: int) -> None:
        new = batch.select(*RATING_COLUMNS).distinct()
        if path_exists(batch.sparkSession, out):
            held = batch.sparkSession.read.schema(with_batch).parquet(out).where(F.col("_batch") < batch_id).alias("held")
            new = new.alias("new").join(held, [F.col(f"new.{c}").eqNullSafe(F.col(f"held.{c}")) for c in RATING_COLUMNS], "left_anti")
        numbered = new.withColumn("_batch", F.lit(batch_id).cast("long"))
        numbered.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("_batch").parquet(out)

    ratings = table_stream(spark, source_dir, "ratings", max_files_per_trigger)
    run_to_end(ratings.writeStream.foreachBatch(append), _checkpoint(run_dir, "ratings_deduplicated"))
    if not path_exists(spark, out):
        return spark.createDataFrame([], schemas.RATINGS)
    return spark.read.schema(with_batch).parquet(out).drop("_batch")


# ------------------------------------------------ demographic activity

DEMOGRAPHIC_SCHEMA = "age int, gender string, n_rows bigint, share double"


def streaming_demographic_activity(
    spark: SparkSession,
    source_dir: str,
    users: DataFrame,
    run_dir: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Running rating counts per rater (age, gender), from the ratings stream and a static users table.

    Ratings by unknown users count for (NULL, NULL). Users without ratings
    are not counted. The share is each group's part of all ratings so far.
    """
    ratings = table_stream(spark, source_dir, "ratings", max_files_per_trigger)
    joined = ratings.select("user_id").join(users.select("user_id", "age", "gender"), "user_id", "left")
    counts = joined.groupBy("age", "gender").agg(F.count(F.lit(1)).alias("n_rows"))
    out = sink_path(run_dir, "demographic_activity")

    def finish(batch: DataFrame) -> DataFrame:
        total = F.sum("n_rows").over(Window.partitionBy())
        return batch.select("age", "gender", "n_rows", (F.col("n_rows") / total).alias("share"))

    writer = counts.writeStream.outputMode("complete").foreachBatch(overwrite_each_batch(out, finish))
    run_to_end(writer, _checkpoint(run_dir, "demographic_activity"))
    return _latest(spark, out, _schema(spark, DEMOGRAPHIC_SCHEMA))


# ------------------------------------------------------------ tag counts

TAG_COUNTS_SCHEMA = "movie_id bigint, tag string, n_rows bigint"


def streaming_tag_counts(spark: SparkSession, source_dir: str, run_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Running per-movie counts of normalized tags (NFC, trimmed, lower case) from the tag stream."""
    tags = table_stream(spark, source_dir, "tags", max_files_per_trigger)
    counts = (
        tags.select("movie_id", normalize_tag("tag").alias("tag"))
        .where(F.col("tag").isNotNull())
        .groupBy("movie_id", "tag")
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )
    out = sink_path(run_dir, "tag_counts")
    writer = counts.writeStream.outputMode("update").foreachBatch(upsert_by_key(out, ["movie_id", "tag"]))
    run_to_end(writer, _checkpoint(run_dir, "tag_counts"))
    return _latest(spark, out, _schema(spark, TAG_COUNTS_SCHEMA))


# ------------------------------------------------------- late row routing

ROUTED_SCHEMA = "user_id bigint, movie_id bigint, rating string, ts bigint, received_at timestamp_ntz, route string"
ROUTES = ("on_time", "late", "untimed")


def streaming_late_row_routing(spark: SparkSession, source_dir: str, run_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Route every arriving rating, by its own arrival delay, to an on-time, late or untimed table.

    Late means received more than a day after ts. Each micro-batch writes
    its rows into its own batch folder of each table, so a replayed batch
    overwrites exactly what it wrote before.
    """
    ratings = table_stream(spark, source_dir, "ratings", max_files_per_trigger)
    delay = epoch_micros_ntz("received_at") - F.col("ts") * F.lit(1_000_000)
    route = F.when(F.col("ts").isNull(), "untimed").when(delay > F.lit(LATE_AFTER_MICROS), "late").otherwise("on_time")
    routed = ratings.withColumn("route", route)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.withColumn("_batch", F.lit(batch_id).cast("long"))
        for name in ROUTES:
            part = batch.where(F.col("route") == name).drop("route")
            (
                part.write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy("_batch")
                .parquet(sink_path(run_dir, f"ratings_{name}"))
            )

    run_to_end(routed.writeStream.foreachBatch(write), _checkpoint(run_dir, "late_row_routing"))
    with_batch = _schema(spark, "user_id bigint, movie_id bigint, rating string, ts bigint, received_at timestamp_ntz, _batch bigint")
    parts = []
    for name in ROUTES:
        path = sink_path(run_dir, f"ratings_{name}")
        if path_exists(spark, path):
            parts.append(spark.read.schema(with_batch).parquet(path).drop("_batch").withColumn("route", F.lit(name)))
    if not parts:
        return spark.createDataFrame([], _schema(spark, ROUTED_SCHEMA))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# --------------------------------------------------------- top rated live

PUBLISHED_SCHEMA = "rank int, movie_id bigint, title string, avg_rating double"
MOVIE_SUMS_SCHEMA = "movie_id bigint, n_rows bigint, n_stars bigint, sum_stars bigint"


def streaming_top_rated(
    spark: SparkSession,
    source_dir: str,
    movies: DataFrame,
    run_dir: str,
    k: int = 10,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Keep the all-time top-k ranking current while ratings stream in, and publish it per micro-batch.

    Per-movie star sums are streaming state; each micro-batch upserts the
    changed movies' sums into a sums table, then recomputes the ranking
    from that table and the static catalog (unknown ids pooled, unrated
    movies with a NULL mean) and publishes it as a new version.
    """
    ratings = table_stream(spark, source_dir, "ratings", max_files_per_trigger)
    sums = (
        ratings.select("movie_id", whole_stars("rating").alias("stars"))
        .groupBy("movie_id")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.count("stars").alias("n_stars"), F.sum("stars").alias("sum_stars"))
    )
    sums_path = sink_path(run_dir, "movie_sums")
    ranking_path = sink_path(run_dir, "ranking")
    merge = upsert_by_key(sums_path, ["movie_id"])

    def publish(batch: DataFrame, batch_id: int) -> None:
        merge(batch, batch_id)
        current = _latest(batch.sparkSession, sums_path, batch.schema)
        groups = attach_catalog(current, movies, include_unrated=True).withColumn("avg_rating", mean_of())
        order = [desc_nulls_last("avg_rating"), asc_nulls_last("movie_id"), asc_nulls_last("title")]
        ranking = top_k(groups, order, k).select(F.col("rank").cast("int").alias("rank"), "movie_id", "title", "avg_rating")
        write_version(ranking, ranking_path, batch_id)

    run_to_end(sums.writeStream.outputMode("update").foreachBatch(publish), _checkpoint(run_dir, "top_rated"))
    return _latest(spark, ranking_path, _schema(spark, PUBLISHED_SCHEMA))


def _schema(spark: SparkSession, ddl: str) -> T.StructType:
    return spark.createDataFrame([], ddl).schema
