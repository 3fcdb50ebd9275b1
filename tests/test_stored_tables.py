"""Stored tables, exports, merges and streams keep every row and its column types."""

from __future__ import annotations

import os
import time

from pyspark.sql import functions as F

from matchscope import columns as C
from matchscope.operators.association import cramers_v
from matchscope.operators.profiles import latest_version
from matchscope.plans.tables import dedupe_to_table
from matchscope.session import fresh_path
from matchscope.sources.merge import merge_into
from matchscope.sources.tables import export_csv, load_snapshots, read_exported_csv, read_table, save_table
from matchscope.streaming import jobs

from .conftest import SMALL


def test_checkpoint_stays_text_without_end(spark):
    rows = spark.createDataFrame([("300", 1), ("600", 2)], "checkpoint string, n int")
    save_table(rows, "numbered", "checkpoint")
    assert dict(read_table(spark, "numbered").dtypes)["checkpoint"] == "string"
    assert read_table(spark, "numbered").where("checkpoint = 'END'").count() == 0
    save_table(rows.where("n > 5"), "numbered", "checkpoint")
    assert read_table(spark, "numbered").count() == 0


def test_export_round_trip_keeps_spaces(spark):
    rows = load_snapshots(spark, SMALL).select(*C.RAW, "checkpoint").limit(200).withColumn(
        "hero_name", F.concat(F.lit(" "), "hero_name", F.lit("  "))
    ).cache()
    path = fresh_path(spark, "exports", "test")
    export_csv(rows, path)
    back = read_exported_csv(spark, path, rows.schema)
    assert sorted(map(str, back.collect())) == sorted(map(str, rows.collect()))


def test_key_under_two_partitions_of_time(spark):
    path = fresh_path(spark, "exports", "merge")
    for checkpoint, at in (("300", 1), ("END", 2)):
        rows = spark.createDataFrame([(1, 7, checkpoint, at)], "k int, block int, checkpoint string, at int")
        merge_into(spark, path, rows, ["k"], [F.desc("at")], ["block"])
    assert [tuple(r) for r in spark.read.parquet(path).select("k", "checkpoint", "at").collect()] == [(1, "END", 2)]


def test_stream_reads_files_of_any_age(spark, tmp_path):
    rows = load_snapshots(spark, SMALL)
    for n in range(2):
        rows.limit(5).coalesce(1).write.mode("append").parquet(f"{tmp_path}/landing")
    files = sorted(p for p in os.listdir(tmp_path / "landing") if p.endswith(".parquet"))
    old = time.time() - 400 * 86400
    os.utime(tmp_path / "landing" / files[0], (old, old))
    out = str(tmp_path / "out")
    writer = jobs.snapshot_stream(spark, str(tmp_path / "landing")).writeStream.format("parquet").option("path", out)
    jobs.run_available(writer, str(tmp_path / "state"))
    assert spark.read.parquet(out).count() == 10


def test_cramers_v_of_many_rows(spark):
    rows = spark.range(5_000_000).select((F.col("id") % 2).alias("a"), (F.col("id") % 2).alias("b"))
    assert abs(cramers_v(rows, "a", "b").first()["value"] - 1) < 1e-9


def test_latest_versions_are_stored_with_one_shuffle(spark, monkeypatch):
    rows = load_snapshots(spark, SMALL)
    want = latest_version(rows).select(*C.KEY, "source_file").collect()

    def second_shuffle(*_):
        raise AssertionError("rows are dealt a second time")

    monkeypatch.setattr(type(rows), "hint", second_shuffle)
    stored = dedupe_to_table(spark, rows, "latest_in_one_shuffle")
    assert sorted(map(tuple, stored.select(*C.KEY, "source_file").collect())) == sorted(map(tuple, want))
    assert stored.columns[-1] == "checkpoint" and set(stored.columns) == set(rows.columns)
