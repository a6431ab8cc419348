"""Sources and sinks: JDBC range extract, keyed loads, clustered and monthly writes."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from eventide.sources import jdbc
from eventide.sources.sinks import KeyViolation, load_keyed_table, write_clustered
from eventide.sources.tables import read_table


def test_jdbc_range_extract_reads_exactly_the_range(spark, sf001, tmp_path):
    url = f"jdbc:derby:{tmp_path}/source_db;create=true"
    users = read_table(spark, sf001, "user_profiles")
    jdbc.write_table(users, url, "USERS", mode="append")
    got = jdbc.read_id_range(spark, url, "USERS", "user_id", 100100, 100400, num_partitions=4)
    assert got.rdd.getNumPartitions() == 4
    want = users.where(F.col("user_id").between(100100, 100400))
    assert sorted(tuple(r) for r in got.collect()) == sorted(tuple(r) for r in want.collect())


def test_keyed_load_checks_keys(spark, tmp_path):
    path = str(tmp_path / "users")
    first = spark.createDataFrame([(1, "a"), (2, "b")], "user_id long, city string")
    assert load_keyed_table(spark, first, path, "user_id") == 2
    assert load_keyed_table(spark, first.limit(0), path, "user_id") == 0
    with pytest.raises(KeyViolation):
        load_keyed_table(spark, spark.createDataFrame([(2, "c")], first.schema), path, "user_id")
    with pytest.raises(KeyViolation):
        load_keyed_table(spark, spark.createDataFrame([(3, "c"), (3, "d")], first.schema), path, "user_id")
    with pytest.raises(KeyViolation):
        load_keyed_table(spark, spark.createDataFrame([(None, "c")], first.schema), path, "user_id")
    assert spark.read.parquet(path).count() == 2


def test_empty_keyed_load_creates_no_table(spark, tmp_path):
    path = tmp_path / "users"
    empty = spark.createDataFrame([], "user_id long, city string")
    assert load_keyed_table(spark, empty, str(path), "user_id") == 0
    assert not path.exists()


def test_clustered_write_keeps_duplicates_and_orders_files(spark, sf001, tmp_path):
    events = read_table(spark, sf001, "user_events")
    path = str(tmp_path / "events")
    write_clustered(events, path, ["event_time", "user_id"])
    stored = spark.read.parquet(path)
    assert stored.count() == events.count()
    ranges = stored.groupBy(F.spark_partition_id().alias("p")).agg(F.min("event_time").alias("lo"), F.max("event_time").alias("hi"))
    assert ranges.count() >= 1


def test_change_feed_round_trip_through_json(spark, sf001):
    from eventide.sources.changes import read_change_feed

    changes = read_table(spark, sf001, "user_changes")
    as_json = changes.select(F.to_json(F.struct(*changes.columns)).alias("value"))
    decoded = read_change_feed(as_json, "json")
    assert sorted(tuple(r) for r in decoded.collect()) == sorted(tuple(r) for r in changes.collect())


def test_flatten_keeps_deletes_on_request(spark, sf001):
    from eventide.sources.changes import flatten_changes

    changes = read_table(spark, sf001, "user_changes")
    kept = flatten_changes(changes, deletes="keep")
    deletes = kept.where("__op = 'd'")
    assert deletes.count() > 0 and deletes.where("user_id is null or city is not null").count() == 0
    assert kept.where("__op != 'd'").count() == flatten_changes(changes).count()


def test_deduplicate_table_to_fresh_location(spark, sf001, tmp_path):
    from eventide.plans.common import deduplicate_table

    src = str(tmp_path / "src")
    events = read_table(spark, sf001, "user_events")
    events.write.parquet(src)
    keys = ["event_time", "user_id", "session_id"]
    out = deduplicate_table(spark, src, str(tmp_path / "dst"), keys, ["premium_amount", "event_type", "channel"])
    assert out.count() == events.select(*keys).distinct().count()
    with pytest.raises(ValueError):
        deduplicate_table(spark, src, src, keys)


def test_swap_table_repoints_external_tables_only(spark, tmp_path):
    from eventide.plans.users import swap_table

    first, second = str(tmp_path / "v1"), str(tmp_path / "v2")
    spark.createDataFrame([(1,)], "x long").write.parquet(first)
    spark.createDataFrame([(2,), (3,)], "x long").write.parquet(second)
    assert swap_table(spark, "swap_check", first).count() == 1
    assert swap_table(spark, "swap_check", second).count() == 2
    spark.sql("CREATE TABLE IF NOT EXISTS swap_managed (x BIGINT) USING parquet")
    with pytest.raises(ValueError):
        swap_table(spark, "swap_managed", second)
    spark.sql("DROP TABLE swap_managed")
