"""Streaming jobs and keyed merges on rows built here: restarts, replays and late rows."""

from __future__ import annotations

import datetime as dt
import os
import uuid

import pytest
from pyspark.sql import functions as F

from matchscope import columns as C
from matchscope.sources import merge
from matchscope.sources.merge import load_store, merge_latest
from matchscope.sources.tables import read_table
from matchscope.streaming import jobs


def _snapshot_rows(spark, rows):
    """Full snapshot rows from a few given columns; everything else NULL or fixed."""
    fixed = {"human_players": 10, "lobby_type": 7, "game_mode": 22, "leaver_status": 0,
             "match_total_duration": 2400, "hero_name": "a", "win": 1, "duration_percentage": 0.5}
    out = []
    for r in rows:
        full = {**fixed, **r}
        out.append(tuple(full.get(f.name) for f in C.SNAPSHOT_SCHEMA.fields))
    return spark.createDataFrame(out, C.SNAPSHOT_SCHEMA)


def _t(h, m=0):
    return dt.datetime(2020, 3, 1, h, m)


@pytest.fixture
def landing(scratch):
    path = os.path.join(scratch, "landing-" + uuid.uuid4().hex)
    os.makedirs(path)
    return path


def _offer(df, landing):
    df.coalesce(1).write.mode("append").parquet(landing)


def _paths(scratch):
    base = os.path.join(scratch, "streams-" + uuid.uuid4().hex)
    return jobs.StreamPaths(base + "/out", base + "/state", base + "/partials")


def test_ingest_drops_repeats_across_restarts(spark, landing, scratch):
    paths = _paths(scratch)
    a = {"time": 300, "matchId": 1, "player_slot": 0, "source_file": "f1", "checkpoint": "300",
         "file_modified": _t(1), "kills": 1}
    b = {**a, "player_slot": 1}
    rexport = {**a, "source_file": "f1_reexport", "kills": 5, "file_modified": _t(9)}
    _offer(_snapshot_rows(spark, [a, a, b]), landing)
    jobs.run_available(jobs.ingest_snapshots(spark, jobs.snapshot_stream(spark, landing), paths), paths.state)
    _offer(_snapshot_rows(spark, [a, rexport]), landing)
    jobs.run_available(jobs.ingest_snapshots(spark, jobs.snapshot_stream(spark, landing), paths), paths.state)
    jobs.run_available(jobs.ingest_snapshots(spark, jobs.snapshot_stream(spark, landing), paths), paths.state)
    got = sorted((r["player_slot"], r["source_file"], r["kills"])
                 for r in spark.read.parquet(paths.output).collect())
    assert got == [(0, "f1", 1), (0, "f1_reexport", 5), (1, "f1", 1)]


def test_latest_version_ignores_older_late_arrival(spark, landing, scratch):
    paths = _paths(scratch)
    new = {"time": 300, "matchId": 7, "player_slot": 0, "source_file": "b", "checkpoint": "300",
           "file_modified": _t(5), "kills": 9}
    old = {**new, "source_file": "a", "file_modified": _t(2), "kills": 1}
    tie = {**new, "source_file": "c", "kills": 4}
    _offer(_snapshot_rows(spark, [new]), landing)
    jobs.run_available(jobs.latest_version_per_key(spark, jobs.snapshot_stream(spark, landing), paths),
                       paths.state)
    _offer(_snapshot_rows(spark, [old]), landing)
    jobs.run_available(jobs.latest_version_per_key(spark, jobs.snapshot_stream(spark, landing), paths),
                       paths.state)
    assert [r["kills"] for r in spark.read.parquet(paths.output).collect()] == [9]
    _offer(_snapshot_rows(spark, [tie]), landing)
    jobs.run_available(jobs.latest_version_per_key(spark, jobs.snapshot_stream(spark, landing), paths),
                       paths.state)
    assert [r["source_file"] for r in spark.read.parquet(paths.output).collect()] == ["c"]


def test_running_shares_survive_restart(spark, landing, scratch):
    paths = _paths(scratch)
    base = {"time": 300, "player_slot": 0, "source_file": "f", "checkpoint": "300", "file_modified": _t(1)}
    _offer(_snapshot_rows(spark, [{**base, "matchId": 1, "win": 1}, {**base, "matchId": 2, "win": 0}]), landing)
    jobs.run_available(jobs.win_share_by_checkpoint(spark, jobs.snapshot_stream(spark, landing), paths),
                       paths.state)
    late = {**base, "matchId": 3, "win": 1, "file_modified": _t(0)}
    _offer(_snapshot_rows(spark, [late, {**late, "human_players": 9}]), landing)
    jobs.run_available(jobs.win_share_by_checkpoint(spark, jobs.snapshot_stream(spark, landing), paths),
                       paths.state)
    got = {r["win"]: (r["cnt_per_group"], r["perc_of_count_total"])
           for r in spark.read.parquet(paths.output).collect()}
    assert got == {1: (2, pytest.approx(200 / 3)), 0: (1, pytest.approx(100 / 3))}


def test_arrivals_and_late_files(spark, landing, scratch):
    arrivals, late = _paths(scratch), _paths(scratch)
    base = {"time": 300, "player_slot": 0, "checkpoint": "300"}
    first = [{**base, "matchId": 1, "source_file": "x", "file_modified": _t(1, 10)},
             {**base, "matchId": 1, "player_slot": 1, "source_file": "x", "file_modified": _t(1, 10)},
             {**base, "matchId": 2, "source_file": "y", "file_modified": _t(1, 50)}]
    second = [{**base, "matchId": 1, "checkpoint": "600", "source_file": "z",
               "file_modified": _t(1, 10) + dt.timedelta(days=2)}]
    for batch in (first, second):
        _offer(_snapshot_rows(spark, batch), landing)
        jobs.run_available(jobs.arrivals_per_hour(spark, jobs.snapshot_stream(spark, landing), arrivals),
                           arrivals.state)
        jobs.run_available(jobs.late_files(spark, jobs.snapshot_stream(spark, landing), late), late.state)
    hours = {(r["window_start"], r["checkpoint"]): (r["rows"], r["matches"])
             for r in spark.read.parquet(arrivals.output).collect()}
    assert hours == {(_t(1), "300"): (3, 2), (_t(1) + dt.timedelta(days=2), "600"): (1, 1)}
    flagged = [(r["matchId"], r["source_file"], r["lateness_seconds"])
               for r in spark.read.parquet(late.output).collect()]
    assert flagged == [(1, "z", 2 * 86400)]


def test_merge_is_idempotent_and_quarantines_null_keys(spark):
    key = ["checkpoint", "time", "matchId", "player_slot"]
    order = [F.col("file_modified").desc_nulls_last(), F.col("source_file").desc()]
    name = "merge_check_" + uuid.uuid4().hex[:8]
    stored = _snapshot_rows(spark, [
        {"time": 300, "matchId": 1, "player_slot": 0, "checkpoint": "300", "source_file": "a",
         "file_modified": _t(1), "kills": 1},
        {"time": 300, "matchId": 1, "player_slot": 0, "checkpoint": "300", "source_file": "b",
         "file_modified": _t(2), "kills": 2},
    ])
    load_store(spark, name, stored, key, order, quarantine_table=name + "_q")
    updates = _snapshot_rows(spark, [
        {"time": 300, "matchId": 1, "player_slot": 0, "checkpoint": "300", "source_file": "c",
         "file_modified": _t(3), "kills": 3},
        {"time": None, "matchId": 1, "player_slot": 0, "checkpoint": "300", "source_file": "d",
         "file_modified": _t(3), "kills": 4},
    ])
    for _ in range(2):
        merge_latest(spark, name, updates, key, order, quarantine_table=name + "_q")
        assert [r["kills"] for r in read_table(spark, name).collect()] == [3]
        assert [r["kills"] for r in read_table(spark, name + "_q").collect()] == [4]


@pytest.mark.parametrize("most", [0, 1_000_000])
def test_merge_copies_other_rows_without_staging_them(spark, scratch, monkeypatch, most):
    monkeypatch.setattr(merge, "Staged", None)
    monkeypatch.setattr(merge, "BROADCAST_KEYS", most)
    path = os.path.join(scratch, "merged-" + uuid.uuid4().hex)

    def rows(matches, hour, kills):
        return _snapshot_rows(spark, [
            {"time": 300, "matchId": m, "player_slot": 0, "checkpoint": "300", "source_file": f"{hour}",
             "file_modified": _t(hour), "kills": kills} for m in matches])

    order = [F.col("file_modified").desc(), F.col("source_file").desc()]
    for batch in rows([1, 2, 3], 2, 10), rows([2, 4], 3, 20), rows([1, 4], 1, 30):
        merge.merge_into(spark, path, batch, C.KEY, order, ["checkpoint"])
    found = spark.read.parquet(path).select("matchId", "kills").collect()
    assert sorted((r[0], r[1]) for r in found) == [(1, 10), (2, 20), (3, 10), (4, 20)]
