"""Hand-built rows with known answers: eligibility, slice edges, shares, features, encoders, splits, metrics."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from matchscope import columns as C
from matchscope.operators import cohorts, shares, slicing


def _passing(**changes):
    row = {"human_players": 10, "lobby_type": 7, "game_mode": 22, "leaver_status": 0,
           "match_total_duration": 1201}
    row.update(changes)
    return row


ELIGIBILITY_SCHEMA = "human_players int, lobby_type int, game_mode int, leaver_status int, match_total_duration int"


def test_eligibility_rules_each_drop_a_row(spark):
    variants = [_passing(), _passing(human_players=9), _passing(lobby_type=1), _passing(game_mode=23),
                _passing(leaver_status=1), _passing(match_total_duration=1200)]
    variants += [_passing(**{c: None}) for c in ["human_players", "lobby_type", "game_mode",
                                                   "leaver_status", "match_total_duration"]]
    rows = [tuple(v[c] for c in ["human_players", "lobby_type", "game_mode", "leaver_status",
                                  "match_total_duration"]) for v in variants]
    df = spark.createDataFrame(rows, ELIGIBILITY_SCHEMA)
    kept = cohorts.eligible_snapshots(df, drop_rule_columns=False).collect()
    assert len(kept) == 1 and kept[0]["match_total_duration"] == 1201
    assert set(cohorts.eligible_snapshots(df).columns) == {"match_total_duration"}


def test_leaver_team_mates_stay(spark):
    rows = [(10, 7, 22, 1 if slot == 0 else 0, 1500, slot) for slot in range(10)]
    df = spark.createDataFrame(rows, ELIGIBILITY_SCHEMA + ", player_slot int")
    assert cohorts.eligible_snapshots(df).count() == 9


SLICE_EDGES = [
    (0.0, None, None, False), (0.05, 0, 0, False), (0.1, None, 0, False), (0.3, None, 20, False),
    (0.7, None, 60, False), (0.75, 70, 60, True), (0.8, None, None, True), (0.9, None, 80, False),
    (1.0, None, None, False), (1.05, 100, 100, False), (1.15, None, 100, False), (1.2, None, None, False),
    (None, None, None, False), (float("nan"), None, None, False),
]


def test_slice_edges(spark):
    df = spark.createDataFrame([(p, 1300, 2000) for p, *_ in SLICE_EDGES],
                               "duration_percentage double, time int, match_total_duration int")
    got = df.select(slicing.slice_column(10).alias("n"), slicing.slice_column(20).alias("w"),
                    cohorts.progress_between(0.7, 0.9).alias("late")).collect()
    for (p, narrow, wide, late), row in zip(SLICE_EDGES, got):
        assert (row["n"], row["w"], bool(row["late"])) == (narrow, wide, late), p


def test_custom_slice_bounds_are_doubles(spark):
    df = spark.createDataFrame([(0.7,), (0.70001,), (0.9,), (0.89999,)], "duration_percentage double")
    assert sorted(r[0] for r in cohorts.custom_slice(df, 70, 20).collect()) == [0.70001, 0.89999]


def test_share_example(spark):
    df = spark.createDataFrame([("a", 1), ("a", 1), ("a", 0), ("b", 0)], "hero_name string, win int")
    win = {r["win"]: r["perc_of_count_total"] for r in shares.share(df, ["win"]).collect()}
    hero = {r["hero_name"]: r["perc_of_count_total"] for r in shares.share(df, ["hero_name"]).collect()}
    pair = {(r["hero_name"], r["win"]): (r["perc_of_count_total"], r["perc_within_hero"])
            for r in shares.hero_outcome_share(df).collect()}
    assert win == {1: 50.0, 0: 50.0}
    assert hero == {"a": 75.0, "b": 25.0}
    assert pair == {("a", 1): (50.0, pytest.approx(200 / 3)), ("a", 0): (25.0, pytest.approx(100 / 3)),
                    ("b", 0): (25.0, 100.0)}


def test_share_keeps_null_group_and_exact_names(spark):
    df = spark.createDataFrame([("a",), ("a ",), ("A",), (None,)], "hero_name string")
    got = {r["hero_name"]: r["cnt_per_group"] for r in shares.share(df, ["hero_name"]).collect()}
    assert got == {"a": 1, "a ": 1, "A": 1, None: 1}


def test_balance_report_sums_to_100_per_report(spark):
    df = spark.createDataFrame([("1", "a", 1), ("1", "a", 0), ("1", "b", 0), ("2", "b", 1)],
                               "checkpoint string, hero_name string, win int")
    rep = shares.balance_report(df, ["checkpoint"])
    sums = rep.groupBy("report", "checkpoint").agg(F.sum("perc_of_count_total").alias("s")).collect()
    assert len(sums) == 6 and all(math.isclose(r["s"], 100.0) for r in sums)


def test_cramers_v_against_hand_computation(spark):
    from matchscope.operators.association import cramers_v

    rows = [("x", "p")] * 10 + [("x", "q")] * 5 + [("y", "q")] * 15 + [(None, "p")]
    df = spark.createDataFrame(rows, "a string, b string")
    got = cramers_v(df, "a", "b").first()["value"]
    observed = {("x", "p"): 10, ("x", "q"): 5, ("y", "p"): 0, ("y", "q"): 15}
    n = 30
    ra = {"x": 15, "y": 15}
    cb = {"p": 10, "q": 20}
    chi2 = sum((observed[(i, j)] - ra[i] * cb[j] / n) ** 2 / (ra[i] * cb[j] / n) for i in ra for j in cb)
    assert got == pytest.approx(math.sqrt(chi2 / n))
    same = spark.createDataFrame([("x", "p"), ("x", "q")], "a string, b string")
    assert cramers_v(same, "a", "b").first()["value"] is None


def test_read_snapshot_csv_rejects_renamed_header(spark, scratch):
    import os

    from matchscope.sources.csv_files import read_snapshot_csv

    folder = os.path.join(scratch, "csv-check")
    os.makedirs(folder, exist_ok=True)
    header = ";".join(c if c != "kills" else "kill" for c in C.RAW)
    with open(os.path.join(folder, "a.csv"), "w") as fh:
        fh.write(header + "\n")
    with pytest.raises(Exception):
        read_snapshot_csv(spark, folder).collect()
