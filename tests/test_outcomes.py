"""Outcome reports on hand-built matches, and slice tables whose every row is checked."""

from __future__ import annotations

import datetime

import pytest

from matchscope import columns as C
from matchscope.operators.cohorts import eligible_snapshots
from matchscope.plans import tables
from matchscope.sources.tables import load_snapshots, read_slice, read_table

from .conftest import SMALL
WRITTEN = datetime.datetime(2020, 2, 1, tzinfo=datetime.timezone.utc)


def player(match, slot, **changes):
    """A final snapshot made up for the test, of an eligible player; the first team wins."""
    row = {"time": 2000, "matchId": match, "player_slot": slot, "win": int(slot < 128), "gold_earned": 100.0,
           "human_players": 10, "lobby_type": 7, "game_mode": 22, "leaver_status": 0, "match_total_duration": 2000,
           "checkpoint": "END", "hero_name": f"h{slot}", "source_file": "a", "file_modified": WRITTEN}
    row.update(changes)
    return tuple(row.get(c) for c in C.SNAPSHOT)


def frame(spark, rows):
    return spark.createDataFrame(rows, C.SNAPSHOT_SCHEMA)


def rows_of(df):
    return sorted(str(tuple(r)) for r in df.select(*C.KEY, *C.MAIN, "checkpoint").collect())


@pytest.mark.parametrize("width", [10, 20])
def test_stored_slices_hold_their_rows(spark, width):
    eligible = eligible_snapshots(load_snapshots(spark, SMALL))
    tables.save_slices(spark, eligible, f"slices_{width}", width)
    for lo in range(0, 101, width):
        inside = eligible.where(f"duration_percentage > {lo / 100}D AND duration_percentage < {(lo + width) / 100}D")
        assert rows_of(read_slice(spark, f"slices_{width}", lo)) == rows_of(inside.where("NOT isnan(duration_percentage)"))


def test_repository_of_several_deliveries(spark):
    snaps = load_snapshots(spark, SMALL)
    parts = [snaps.where("checkpoint = '600'"), snaps.where("checkpoint = '900'").select(*reversed(snaps.columns))]
    repo = tables.build_repository(spark, [*parts, parts[0]], "several")
    expected = eligible_snapshots(parts[0]).union(eligible_snapshots(parts[0])).unionByName(eligible_snapshots(parts[1]))
    assert rows_of(read_table(spark, repo.table)) == rows_of(expected)
    assert read_table(spark, repo.size_table).first()["rows"] == expected.count()
    first = read_table(spark, repo.preview_table).select(*C.KEY, "source_file").collect()
    assert sorted(map(tuple, first)) == sorted(map(tuple, expected.select(*C.KEY, "source_file").collect()))[:20]
