"""Tables kept up to date by deliveries equal tables built afresh from the merged rows."""

from __future__ import annotations

import pytest

from matchscope import columns as C
from matchscope.operators.cohorts import eligible_snapshots, items_view, stats_view
from matchscope.operators.shares import hero_outcome_share, share
from matchscope.operators.slicing import WIDE, progress_slices, wide_progress_slices
from matchscope.plans.refresh import DERIVED, LiveTables
from matchscope.sources.tables import load_parquet, load_snapshots

from .conftest import SMALL, assert_same_rows, spark_rows
from .test_outcomes import frame, player

STORED = ["snapshots", "rejected", "keyless", *DERIVED,
          *[f"{r}_by_{s}" for r in ("win_share", "hero_share", "hero_win_share") for s in ("checkpoint", "wide_slice")]]


def contents(tables: LiveTables) -> dict:
    return {name: sorted(map(str, tables.read(name).collect())) for name in STORED}


def delivery(spark, rows, path="drop/END/made_up.csv"):
    """CSV lines made up for the test from rows as :func:`player` gives them."""
    place = {c: i for i, c in enumerate(C.SNAPSHOT)}
    lines = [";".join(C.RAW)] + [
        ";".join("" if r[place[c]] is None else str(r[place[c]]) for c in C.RAW) for r in rows]
    return spark.createDataFrame([(path, i, line) for i, line in enumerate(lines)],
                                 "path string, line_no int, line string")


def test_refreshed_tables_equal_fresh_ones(spark):
    tables = LiveTables(spark, "kept", block=5_000)
    tables.create(load_snapshots(spark, SMALL))
    lines = load_parquet(spark, SMALL, "snapshot_csv")
    report = tables.deliver(lines).collect()
    merged = tables.read("snapshots")
    assert merged.select("match_block").distinct().count() > 1
    assert sum(r["inserted"] + r["replaced"] + r["kept"] for r in report) == merged.count()
    assert sum(r["replaced"] for r in report) > 0

    eligible = eligible_snapshots(merged)
    stats = eligible.select(*C.KEY, *C.MAIN, "checkpoint")
    wide = wide_progress_slices(eligible)
    for table, fresh in {
        "eligible": eligible, "stats": stats_view(eligible), "items": items_view(eligible),
        "slices": progress_slices(stats), "wide_slices": progress_slices(stats, WIDE),
        "win_share_by_checkpoint": share(eligible, ["win"], ["checkpoint"]),
        "hero_share_by_wide_slice": share(wide, ["hero_name"], ["slice_lo"]),
        "hero_win_share_by_wide_slice": hero_outcome_share(wide, ["slice_lo"]),
    }.items():
        assert_same_rows(spark_rows(tables.read(table).select(*fresh.columns)), spark_rows(fresh))

    before = contents(tables)
    again = tables.deliver(lines.unionByName(lines)).collect()
    assert contents(tables) == before
    assert sum(r["inserted"] for r in again) == 0
