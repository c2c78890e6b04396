"""Landed files: snapshot choice, short history, zipped and plain CSV, typed ingest, shards."""

import datetime as dt
import os
import tempfile
import zipfile
from regwatch.sources.ingest import typed_ingest

D = dt.date
MANIFEST = "dataset string, snapshot_date date, path string, shard int"


def test_typed_ingest_quarantines(spark):
    raw = spark.createDataFrame([("1", "2019-01-02", "x"), ("n/a", "2019-01-02", "y"), ("3", "2019-13-45", "z"),
                                 ("4", "", "w")], "activity_nr string, open_date string, other string")
    good, bad = typed_ingest(raw, ["activity_nr"], ["open_date"])
    assert sorted((r.activity_nr, r.open_date, r.other) for r in good.collect()) == [
        (1, D(2019, 1, 2), "x"), (4, None, "w")]
    assert sorted((r.activity_nr, r.reason) for r in bad.collect()) == [("3", "bad open_date"), ("n/a", "bad activity_nr")]


def test_source_keys(spark):
    from regwatch.functions.dates import numbered_keys, snapshot_stamp, source_key

    df = spark.createDataFrame([("violation", D(2022, 1, 20))], "dataset string, snapshot_date date")
    row = df.select(source_key("enf_%s_%s.csv.zip", "dataset", snapshot_stamp("snapshot_date", 1)).alias("k"),
                    numbered_keys("division-%d.html", 1, 6).alias("urls")).first()
    assert row.k == "enf_violation_20220119.csv.zip"
    assert row.urls == [f"division-{n}.html" for n in range(1, 7)]
