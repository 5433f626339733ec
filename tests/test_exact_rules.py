"""Rules that must hold on unusual values, interrupted merges and very large tables."""

from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from clicklens.functions.expressions import strict_int
from clicklens.layout import LOG_LAYOUT
from clicklens.operators import profile
from clicklens.plans import landing
from clicklens.plans.training import LARGEST_PARTITION_BYTES, training_partitions
from clicklens.sources.tables import merge_partitions, read_merged, read_table
from clicklens.streaming.dedupe import dedupe_batch


def test_line_breaks_are_not_part_of_an_integer(spark):
    df = spark.createDataFrame([("12",), ("12\r",), ("12\n",), (" -7 ",)], "t string")
    assert [r[0] for r in df.select(strict_int(F.col("t"))).collect()] == [12, None, None, -7]


def test_constant_pairs_have_no_correlation(spark):
    for value in (0.1, 1e9 + 0.1, 3.3):
        rows = [(value, float(i)) for i in range(50)] + [(float(i), None) for i in range(50)]
        df = spark.createDataFrame(rows, "a double, b double").repartition(7)
        assert profile.correlation_matrix(df, ["a", "b"]).first().r is None


def test_empty_strings_count_as_a_value(spark):
    df = spark.createDataFrame([("",), ("a",), ("b",), (None,)], "c string")
    assert round(profile.approx_distinct_counts(df, ["c"]).first()[1]) == 3


def test_training_partitions_stay_small():
    assert training_partitions(1, 8) == 1 and training_partitions(1 << 30, 8) == 32
    huge = 100 << 40
    assert huge / training_partitions(huge, 4000) <= LARGEST_PARTITION_BYTES


@pytest.mark.parametrize("days", [8, 400])
def test_an_impression_is_written_once_however_late_it_returns(spark, tiny, tmp_path, days):
    log = read_table(spark, tiny, "click_log")
    row = spark.createDataFrame(log.limit(1).collect(), log.schema)
    dedupe_batch(spark, row, 0, str(tmp_path))
    dedupe_batch(spark, row.withColumn("ingest_time", F.col("ingest_time") + F.expr(f"INTERVAL {days} DAYS")), 1, str(tmp_path))
    assert spark.read.parquet(str(tmp_path)).count() == 1


def test_corrected_event_day_leaves_one_row(spark, tiny, tmp_path):
    log = read_table(spark, tiny, "click_log").limit(40)
    rows, schema = log.collect(), log.schema
    moved = rows[0].asDict() | {"event_time": rows[0].event_time - timedelta(days=3), "ingest_time": datetime(2026, 4, 1)}
    for name, part in (("one", rows), ("two", [tuple(moved[c] for c in schema.names)])):
        spark.createDataFrame(part, schema).write.parquet(f"{tmp_path}/{name}/click_log.parquet")
    table = str(tmp_path / "current")
    landing.upsert_click_log(spark, f"{tmp_path}/one", table)
    found = landing.upsert_click_log(spark, f"{tmp_path}/two", table).filter(F.col(LOG_LAYOUT.key) == rows[0].impression_id).collect()
    assert [r.event_time for r in found] == [moved["event_time"]]


def test_merge_that_stops_before_publishing_changes_nothing(spark, tmp_path, monkeypatch):
    table, same = str(tmp_path / "t"), lambda frame: frame.groupBy("k", "p").agg(F.max("v").alias("v"))
    rows = lambda *r: spark.createDataFrame(r, "k int, v string, p int")
    merge_partitions(table, rows((1, "a", 1), (2, "b", 2)), "p", same)
    with monkeypatch.context() as m:
        m.setattr("clicklens.sources.tables.write_snapshot", lambda *a: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            merge_partitions(table, rows((3, "c", 1)), "p", same)
    read = lambda: sorted(tuple(r) for r in read_merged(spark, table).select("k", "v", "p").collect())
    assert read() == [(1, "a", 1), (2, "b", 2)]
    merge_partitions(table, rows((3, "c", 1)), "p", same)
    assert read() == [(1, "a", 1), (2, "b", 2), (3, "c", 1)]
