"""Writers: day partitions, idempotent file loads and keyed merges."""

import datetime as dt
from pathlib import Path

from pyspark.sql import functions as F

from tagloom import sinks
from tagloom.operators import popularity, ratings as rating_ops
from tagloom.sources.tables import read_table
from tests.helpers import spark_rows


def _ratings(spark, rows):
    return spark.createDataFrame(
        rows, "user_id BIGINT, tag_id BIGINT, rating DOUBLE, rated_at TIMESTAMP_NTZ, ingested_at TIMESTAMP_NTZ"
    )


def test_overwrite_only_days_present(spark, scratch):
    d1, d2 = dt.datetime(2026, 1, 1, 10), dt.datetime(2026, 1, 2, 10)
    first = rating_ops.with_day(_ratings(spark, [(1, 1, 3.0, d1, d1), (2, 2, 4.0, d2, d2), (3, 3, 1.0, None, d2)]))
    sinks.overwrite_partitions(first, f"{scratch}/by_day", "day")
    again = rating_ops.with_day(_ratings(spark, [(9, 9, 5.0, d2, d2)]))
    sinks.overwrite_partitions(again, f"{scratch}/by_day", "day")
    table = sinks.read_partitioned(spark, f"{scratch}/by_day", first.schema)
    got = sorted(((r["user_id"], r["day"]) for r in table.collect()), key=repr)
    assert got == sorted([(1, "2026-01-01"), (3, None), (9, "2026-01-02")], key=repr)


def test_append_new_files_is_idempotent(spark, scratch):
    df = spark.createDataFrame([("posts-1.csv", 1, 5), ("posts-1.csv", 2, 6), ("posts-2.csv", 1, 7)],
                               "file_name STRING, line_no BIGINT, user_id BIGINT")
    assert sinks.append_new_files(spark, df, f"{scratch}/t") == 2
    assert sinks.append_new_files(spark, df, f"{scratch}/t") == 0
    more = df.union(spark.createDataFrame([("posts-3.csv", 1, 8)], df.schema))
    assert sinks.append_new_files(spark, more, f"{scratch}/t") == 1
    assert sinks.read_loaded(spark, f"{scratch}/t").count() == 4
    assert sorted(sinks.read_loaded(spark, f"{scratch}/t").columns) == ["file_name", "line_no", "user_id"]


def test_latest_rating_merges_in_batches(spark, data_dir, scratch):
    ratings = read_table(spark, f"{data_dir}/odd", "tag_ratings")
    parts = ratings.randomSplit([0.3, 0.3, 0.4], seed=5)
    path = f"{scratch}/latest"
    for i, part in enumerate(parts):
        assert sinks.add_changes(spark, rating_ops.latest_rating_state(part), path, f"b{i}")
    # Re-applying a batch leaves the table unchanged.
    assert not sinks.add_changes(spark, rating_ops.latest_rating_state(parts[1]), path, "b1")
    current = lambda: spark_rows(rating_ops.present_latest(rating_ops.reduce_latest_states(sinks.read_changes(spark, path))))
    expected = spark_rows(rating_ops.latest_rating_per_pair(ratings))
    assert current() == expected
    sinks.compact(spark, path, rating_ops.reduce_latest_states)
    assert current() == expected
    assert not sinks.add_changes(spark, rating_ops.latest_rating_state(parts[0]), path, "b0")


def test_post_count_upsert_in_batches(spark, data_dir, scratch):
    media = read_table(spark, f"{data_dir}/odd", "tag_media")
    path = f"{scratch}/counts"
    for i, part in enumerate(reversed(media.randomSplit([0.5, 0.5], seed=3))):
        sinks.add_changes(spark, popularity.post_count_state(part), path, str(i))
    merged = popularity.present_post_counts(popularity.reduce_post_count_states(sinks.read_changes(spark, path)))
    assert spark_rows(merged) == spark_rows(popularity.upsert_post_counts(media))


def test_small_batch_leaves_the_files_of_a_keyed_table_alone(spark, scratch):
    table = Path(scratch) / "kv"
    files = lambda: {f: f.stat().st_mtime_ns for f in table.rglob("*.parquet")}
    rows = lambda: sorted(
        (tuple(r) for r in newest(sinks.read_changes(spark, str(table))).collect()), key=lambda r: (r[0] is None, r)
    )
    newest = lambda changes: changes.groupBy("k").agg(F.max(F.struct("n", "v")).alias("top")).select("k", "top.n", "top.v")
    frame = lambda values: spark.createDataFrame(values, "k INT, n INT, v STRING")

    sinks.add_changes(spark, frame([(1, 0, "a"), (2, 0, "b"), (None, 0, "c")]), str(table), "0")
    before = files()
    update = frame([(2, 1, "z"), (3, 1, "d")])
    sinks.add_changes(spark, update, str(table), "1")
    assert before.items() <= files().items()
    expected = [(1, 0, "a"), (2, 1, "z"), (3, 1, "d"), (None, 0, "c")]
    assert rows() == expected

    after = files()
    assert not sinks.add_changes(spark, update, str(table), "1") and files() == after
    # A write that stopped before its log entry, made up for the test.
    frame([(1, 9, "half")]).write.parquet(f"{table}/part=pinterrupted")
    assert rows() == expected
    sinks.compact(spark, str(table), newest)
    assert rows() == expected and sinks.read_changes(spark, str(table)).count() == 4
    sinks.add_changes(spark, frame([(1, 2, "y")]), str(table), "2")
    assert rows()[0] == (1, 2, "y")
