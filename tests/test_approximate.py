"""Approximate reports checked against brute force on the test tables."""

from __future__ import annotations

import math

import numpy as np

from matchscope import columns as C
from matchscope import entrypoints as ep

from .conftest import MEDIUM, duck

ELIGIBLE = (
    "human_players = 10 AND lobby_type IN (0, 2, 5, 6, 7) AND game_mode IN (1, 2, 4, 12, 13, 14, 16, 22) "
    "AND leaver_status = 0 AND match_total_duration > 1200"
)


def test_quartiles_are_within_rank_error(spark):
    got = ep.approx_stat_percentiles(spark, MEDIUM).collect()
    frame = duck(MEDIUM).sql(
        f"SELECT checkpoint, {', '.join(C.STATISTICS)} FROM snapshots WHERE {ELIGIBLE}").df()
    assert len(got) == frame["checkpoint"].nunique() * len(C.STATISTICS)
    for row in got:
        values = frame.loc[frame["checkpoint"] == row["checkpoint"], row["statistic"]].astype(float)
        values = np.sort(values[~values.isna()].to_numpy())
        n = len(values)
        assert row["n"] == n
        if n == 0:
            assert row["p25"] is None and row["p50"] is None and row["p75"] is None
            continue
        assert row["p25"] <= row["p50"] <= row["p75"]
        for q, v in ((0.25, row["p25"]), (0.5, row["p50"]), (0.75, row["p75"])):
            target = math.ceil(q * n)
            lowest = np.searchsorted(values, v, side="left") + 1
            highest = np.searchsorted(values, v, side="right")
            assert lowest <= highest, "result is not a value of the column"
            # Some rank that the value occupies lies within 0.01 n of ceil(q n).
            assert lowest <= target + 0.01 * n and highest >= target - 0.01 * n


def test_distinct_matches_within_five_percent(spark):
    got = {r["checkpoint"]: r["matches"] for r in ep.approx_distinct_matches_by_checkpoint(spark, MEDIUM).collect()}
    exact = dict(duck(MEDIUM).sql(
        "SELECT checkpoint, count(DISTINCT matchId) FROM snapshots GROUP BY checkpoint").fetchall())
    assert set(got) == set(exact)
    for cp, n in exact.items():
        assert abs(got[cp] - n) <= 0.05 * n


def test_exact_size_split_on_table(spark):
    rows = ep.exact_size_split(spark, MEDIUM).collect()
    n = len(rows)
    assert sum(r["side"] == "test" for r in rows) == math.ceil(n * 0.33)


def test_hashed_split_on_table(spark):
    rows = ep.hashed_random_split(spark, MEDIUM).collect()
    sides = {}
    for r in rows:
        sides.setdefault(r["matchId"], set()).add(r["side"])
    assert all(len(s) == 1 for s in sides.values())
