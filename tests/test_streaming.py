"""Streaming jobs over small batches that arrive one after the other."""

import datetime as dt
import glob

import pytest
from pyspark.sql import functions as F

from regwatch.sources.tables import Tables
from regwatch.streaming.alerts import read_penalty_alerts, start_penalty_alerts
from regwatch.streaming.batches import ID_RANGE_WIDTH
from regwatch.streaming.jobs import read_inspection_upserts, start_inspection_upserts


def arrive(spark, folder, rows, schema):
    """Adds the rows to the input folder and returns the stream that reads it."""
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(str(folder))
    return spark.readStream.schema(schema).parquet(str(folder))


@pytest.fixture
def several_tasks(spark):
    """Small shuffles stay in several tasks, as large ones do."""
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "false")
    yield
    spark.conf.set(key, before)


def day(n):
    return dt.datetime(2020, 1, n)


def test_alerts_are_raised_once_and_follow_their_own_instant(spark, tmp_path):
    # made-up citations; the first two batches part rows of the same instant
    schema = "activity_nr bigint, citation_id string, initial_penalty double, load_dt timestamp"
    batches = [
        ([(1, "a", 40.0, day(1)), (1, "b", 60.0, day(2)), (2, "a", 99.0, day(1)), (3, None, 500.0, day(1))], {1: (day(2), 100.0, 2)}),
        ([(1, "b", 70.0, day(2)), (1, "c", 5.0, day(2)), (2, "a", 500.0, day(2))], {1: (day(2), 115.0, 3)}),
        ([(1, "d", 80.0, day(3)), (2, "b", 1.0, day(3))], {1: (day(2), 115.0, 3), 2: (day(3), 100.0, 2)})]
    for rows, expected in batches:
        start_penalty_alerts(arrive(spark, tmp_path / "in", rows, schema), str(tmp_path / "out"), str(tmp_path / "ckpt"), 100.0)
        assert {r.activity_nr: tuple(r)[1:] for r in read_penalty_alerts(spark, str(tmp_path / "out")).collect()} == expected
    reported = spark.read.parquet(f"{tmp_path}/out/alerts").groupBy("activity_nr").count().collect()
    assert {r.activity_nr: r["count"] for r in reported} == {1: 2, 2: 1}
    # inspections are summed up together, in one file for each range of ids, not one by one in a state store
    assert len(glob.glob(f"{tmp_path}/out/citations/batch_id=*/*/*/*.parquet")) == 3
    assert not glob.glob(f"{tmp_path}/ckpt/state/*")


def test_a_stream_without_usable_penalties_raises_no_alert(spark, tmp_path):
    schema = "activity_nr bigint, citation_id string, initial_penalty double, load_dt timestamp"
    start_penalty_alerts(arrive(spark, tmp_path / "in", [(1, None, 500.0, day(1)), (1, "a", None, day(1))], schema),
                         str(tmp_path / "out"), str(tmp_path / "ckpt"))
    assert read_penalty_alerts(spark, str(tmp_path / "out")).isEmpty()


def test_the_keyed_table_has_one_file_for_each_range_a_batch_touches(spark, sf0001, several_tasks, tmp_path):
    # made-up inspections in three ranges of ids, enough of them to be merged by several tasks
    schema = Tables(spark, sf0001).inspection.schema
    rows = spark.range(3000).select(*[
        (F.col("id") % 3 * ID_RANGE_WIDTH + F.col("id") if f.name == "activity_nr" else F.lit(day(1)) if f.name == "load_dt" else F.lit(None))
        .cast(f.dataType).alias(f.name) for f in schema])
    for n in (1, 2):
        rows.withColumn("load_dt", F.lit(day(n))).repartition(8).write.mode("append").parquet(f"{tmp_path}/in")
        start_inspection_upserts(spark.readStream.schema(schema).parquet(f"{tmp_path}/in"), f"{tmp_path}/out", f"{tmp_path}/ckpt")
        table = read_inspection_upserts(spark, f"{tmp_path}/out")
        assert table.where(F.col("load_dt") == day(n)).count() == table.count() == 3000
        assert len(glob.glob(f"{tmp_path}/out/table/*/*/*.parquet")) == 3 * n
