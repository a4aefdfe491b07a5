"""Streaming jobs: restart from the checkpoint after new files arrive, and match the batch reports."""

from __future__ import annotations

import datetime
import glob
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from reelscope import jobs
from reelscope.plans import reference_sql
from reelscope.sources import tables as T
from reelscope.streaming import jobs as streams
from reelscope.streaming.feeds import read_version, run_to_end, state_on_disk, upsert_by_key
from tests.compare import assert_same_rows

PARTS = 4


@pytest.fixture(scope="module")
def feed(spark, odd_dir):
    """The odd ratings and tags split into arrival-ordered files, to be delivered in two steps."""
    root = tempfile.mkdtemp(prefix="reelscope-feed-")
    staged = os.path.join(root, "staged")
    ratings = T.ratings(spark, odd_dir).orderBy("received_at").repartitionByRange(PARTS, "received_at")
    ratings.write.parquet(os.path.join(staged, "ratings"))
    T.tags(spark, odd_dir).repartition(PARTS).write.parquet(os.path.join(staged, "tags"))
    return root, staged


def _deliver(staged: str, table: str, landing: str, first: int, last: int) -> None:
    files = sorted(f for f in os.listdir(os.path.join(staged, table)) if f.endswith(".parquet"))
    os.makedirs(landing, exist_ok=True)
    for i, f in enumerate(files[first:last], start=first):
        os.link(os.path.join(staged, table, f), os.path.join(landing, f"{table}-{i:03d}.parquet"))


def _two_step(feed, table, run, job):
    root, staged = feed
    landing = tempfile.mkdtemp(prefix=f"landing-{table}-", dir=root)
    run_dir = tempfile.mkdtemp(prefix="run-", dir=root)
    _deliver(staged, table, landing, 0, PARTS // 2)
    job(landing, run_dir)
    _deliver(staged, table, landing, PARTS // 2, PARTS)
    return job(landing, run_dir)


def test_daily_counts_after_restart(spark, feed, odd_dir):
    out = _two_step(feed, "ratings", "daily", lambda src, run: streams.streaming_daily_counts(spark, src, run, 1))
    assert_same_rows(out, reference_sql("streaming_daily_counts"), odd_dir)


def test_latest_rating_upsert_after_restart(spark, feed, odd_dir):
    out = _two_step(feed, "ratings", "upsert", lambda src, run: streams.streaming_latest_rating_upsert(spark, src, run, 1))
    assert_same_rows(out, reference_sql("latest_rating_per_pair"), odd_dir)


def test_dedup_ingest_after_restart(spark, feed, odd_dir):
    out = _two_step(feed, "ratings", "dedup", lambda src, run: streams.streaming_dedup_ingest(spark, src, run, 1))
    assert_same_rows(out, reference_sql("streaming_dedup_ingest"), odd_dir)


def test_merging_streams_remember_nothing_but_their_tables(spark, odd_dir):
    for job in (jobs.streaming_latest_rating_upsert, jobs.streaming_dedup_ingest):
        run = tempfile.mkdtemp(prefix="reelscope-run-")
        job(spark, odd_dir, run)
        (checkpoint,) = os.listdir(os.path.join(run, "_checkpoints"))
        assert "state" not in os.listdir(os.path.join(run, "_checkpoints", checkpoint))


def test_state_lies_on_disk_and_settings_come_back(spark):
    names = ("spark.sql.streaming.stateStore.providerClass", "spark.sql.shuffle.partitions")
    before = [spark.conf.get(name, None) for name in names]
    with state_on_disk(spark):
        assert "RocksDB" in spark.conf.get(names[0])
    assert [spark.conf.get(name, None) for name in names] == before


def test_late_row_routing_after_restart(spark, feed, odd_dir):
    out = _two_step(feed, "ratings", "routing", lambda src, run: streams.streaming_late_row_routing(spark, src, run, 1))
    assert_same_rows(out, reference_sql("streaming_late_row_routing"), odd_dir)


def test_demographic_activity_after_restart(spark, feed, odd_dir):
    users = T.users(spark, odd_dir)
    out = _two_step(feed, "ratings", "demo", lambda src, run: streams.streaming_demographic_activity(spark, src, users, run, 1))
    assert_same_rows(out, reference_sql("streaming_demographic_activity"), odd_dir)


def test_tag_counts_after_restart(spark, feed, odd_dir):
    out = _two_step(feed, "tags", "tags", lambda src, run: streams.streaming_tag_counts(spark, src, run, 1))
    assert_same_rows(out, reference_sql("streaming_tag_counts"), odd_dir)


def test_windowed_counts_drop_rows_behind_the_watermark(spark, feed):
    root, _ = feed
    landing = tempfile.mkdtemp(prefix="landing-late-", dir=root)
    run_dir = tempfile.mkdtemp(prefix="run-", dir=root)
    schema = "user_id bigint, movie_id bigint, rating string, ts bigint, received_at timestamp_ntz"
    hour = 3600
    # Made-up arrivals: two on-time batches, then a row for a window closed long ago.
    batches = [
        [(1, 1, "4", 10 * hour + 5, None), (2, 1, "3", 10 * hour + 50, None)],
        [(3, 1, "5", 40 * hour, None)],
        [(4, 1, "2", 10 * hour + 30, None)],
    ]
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(root, f"late-src-{i}"))
        src = os.path.join(root, f"late-src-{i}")
        f = next(x for x in os.listdir(src) if x.endswith(".parquet"))
        os.link(os.path.join(src, f), os.path.join(landing, f"ratings-{i:03d}.parquet"))
        out = streams.streaming_windowed_counts_watermark(spark, landing, run_dir, lateness="1 hour")
    counts = {(r.window_start.hour, r.movie_id): r.n_rows for r in out.collect()}
    # The 10:00 window closed once the watermark passed 11:00; the late third row is dropped.
    assert counts == {(10, 1): 2}


def test_replayed_upsert_batch_changes_nothing(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="reelscope-upsert-"), "t")
    merge = upsert_by_key(path, ["k"])
    first = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    second = spark.createDataFrame([(2, "c"), (3, "d")], "k int, v string")
    merge(first, 0)
    merge(second, 1)
    once = sorted(read_version(spark, path, first.schema).collect())
    merge(second, 1)
    assert sorted(read_version(spark, path, first.schema).collect()) == once == sorted(
        spark.createDataFrame([(1, "a"), (2, "c"), (3, "d")], "k int, v string").collect()
    )


def test_top_rated_of_an_empty_feed_is_the_unrated_catalog(spark, odd_dir):
    landing = tempfile.mkdtemp(prefix="reelscope-empty-")
    T.ratings(spark, odd_dir).limit(0).write.mode("append").parquet(landing)
    run = tempfile.mkdtemp(prefix="run-")
    found = streams.streaming_top_rated(spark, landing, T.movies(spark, odd_dir), run)
    assert all(r["avg_rating"] is None for r in found.collect())


def test_an_unreadable_stored_file_fails_the_upsert_instead_of_dropping_rows(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="reelscope-damaged-"), "t")
    merge = upsert_by_key(path, ["k"])
    merge(spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string").coalesce(1), 0)
    folder = os.path.join(path, "_version=0")
    file = next(os.path.join(folder, f) for f in os.listdir(folder) if f.endswith(".parquet"))
    with open(file, "rb") as f:
        whole = f.read()
    with open(file, "wb") as f:
        f.write(b"damaged on purpose for this test")
    checksum = os.path.join(folder, f".{os.path.basename(file)}.crc")
    with open(checksum, "rb") as f:
        sums = f.read()
    update = spark.createDataFrame([(3, "c")], "k int, v string")
    with pytest.raises(Exception):
        merge(update, 1)
    with open(file, "wb") as f:
        f.write(whole)
    with open(checksum, "wb") as f:
        f.write(sums)
    merge(update, 1)
    assert {r["k"] for r in read_version(spark, path, update.schema).collect()} == {1, 2, 3}


def test_tags_while_rating_at_the_edges_and_after_a_stop(spark):
    # Made-up feeds around the turn of a year: ratings an hour away, a second farther, repeated, late and too late.
    new_year = 1_104_537_600  # 2005-01-01
    tags = [(1, 7, "calm", new_year - 10), (1, 7, "calm", new_year - 10), (1, 8, None, new_year + 5), (2, 7, "odd", new_year), (3, 7, "", None)]
    ratings = [(1, 7, 3590, 60), (1, 9, 3591, 60), (1, 9, -3610, 60), (1, 9, -3611, 60), (1, 9, -5, 86_400), (1, 9, -5, 86_400), (1, 8, -5, 86_401)]
    tag_rows = spark.createDataFrame(tags, "user_id long, movie_id long, tag string, ts long")
    rating_rows = spark.createDataFrame([(u, m, "4", new_year + at, delay) for u, m, at, delay in ratings], "user_id long, movie_id long, rating string, ts long, delay long")
    received = F.timestamp_add("SECOND", F.col("ts") + F.col("delay"), F.lit("1970-01-01").cast("timestamp_ntz"))
    rating_rows = rating_rows.withColumn("received_at", received).drop("delay")
    expected = {(1, 7, "calm", new_year - 10): (4, True), (1, 8, None, new_year + 5): (4, False), (2, 7, "odd", new_year): (0, False)}
    run_dir = tempfile.mkdtemp(prefix="reelscope-run-")
    for _ in range(2):  # going on in the same folder adds nothing
        found = streams.streaming_tags_while_rating(spark, tag_rows, rating_rows, run_dir).collect()
        assert len(found) == 3 and {tuple(r)[:4]: tuple(r)[4:] for r in found} == expected
    assert streams.streaming_tags_while_rating(spark, tag_rows.limit(0), rating_rows.limit(0), run_dir + "-none").count() == 0


def test_tags_while_rating_stores_only_rows_near_the_end_of_the_increment(spark):
    # Made-up ratings of one user: one in every month of two years, and one in the last hour of the first.
    year_end = 1_104_537_600  # 2005-01-01
    times = [year_end + month * 30 * 86_400 for month in range(-11, 12)] + [year_end - 1800]
    at = F.timestamp_add("SECOND", F.col("ts"), F.lit("1970-01-01").cast("timestamp_ntz"))
    ratings = spark.createDataFrame([(1, 7, "4", ts) for ts in times], "user_id long, movie_id long, rating string, ts long").withColumn("received_at", at)
    tags = spark.createDataFrame([(1, 7, "late hour", year_end + 60), (1, 7, "spring", year_end - 270 * 86_400)], "user_id long, movie_id long, tag string, ts long")
    run_dir = tempfile.mkdtemp(prefix="reelscope-run-")
    found = streams.streaming_tags_while_rating(spark, tags, ratings, run_dir).collect()
    assert {(r["tag"], r["n_ratings"]) for r in found} == {("late hour", 2), ("spring", 1)}
    stored = [spark.read.parquet(os.path.join(run_dir, "still_open", str(n))) for n in range(3)]
    assert [sorted(r["ts"] for r in rows.collect()) for rows in stored] == [[year_end - 1800], [], []]


def test_closed_windows_restart_from_snapshots_and_not_from_all_changes(spark, monkeypatch):
    # Made-up ratings: one that is late for a closed window, one without a time, and one movie without an id.
    schema = "user_id long, movie_id long, rating string, ts long, received_at timestamp_ntz"
    day, at = 86_400, lambda year: datetime.datetime(year, 6, 1)
    first = [(1, 7, "4", 10 * day, at(2001)), (1, 7, "4", 10 * day, at(2001)), (2, None, "4", 10 * day, at(2001)), (3, 7, "4", None, at(2001))]
    later = [(1, 7, "4", 20 * day, at(2002)), (4, 8, "4", 10 * day, at(2003)), (5, 8, "4", 30 * day, at(2003))]
    run_dir = tempfile.mkdtemp(prefix="reelscope-run-")
    # The first year is stored as changes, and the stream goes on from these.
    with monkeypatch.context() as patched:
        patched.setattr(streams, "run_to_end", lambda writer, checkpoint, **_: run_to_end(writer, checkpoint))
        streams.streaming_windowed_counts_by_increment(spark, spark.createDataFrame(first, schema), run_dir)
    state = os.path.join(run_dir, "_checkpoints", "closed_windows", "state")
    before = set(glob.glob(f"{state}/**/*.changelog", recursive=True))
    found = streams.streaming_windowed_counts_by_increment(spark, spark.createDataFrame(first + later, schema), run_dir)
    rows = {((r["window_start"] - datetime.datetime(1970, 1, 1)).days, r["movie_id"]): r["n_rows"] for r in found.collect()}
    assert found.count() == 3 and rows == {(10, 7): 2, (10, None): 1, (20, 7): 1}
    assert before and set(glob.glob(f"{state}/**/*.changelog", recursive=True)) <= before
