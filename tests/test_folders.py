"""Folders of CSV files become tables: headers, dirt, inferred types, and runs that stop halfway."""

from __future__ import annotations

import math
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from matchscope import columns as C
from matchscope.operators.nominal import count_pairs, nominal_associations
from matchscope.plans import rebuild
from matchscope.plans.training_tables import save_training_tables
from matchscope.sources.inference import folder_fields, infer_types
from matchscope.sources.table_sets import TableSet
from matchscope.sources.tables import read_table

GOOD = {"human_players": "10", "lobby_type": "7", "game_mode": "22", "leaver_status": "0",
        "match_total_duration": "2000", "time": "600", "matchId": "1", "player_slot": "0", "win": "1",
        "duration_percentage": "0.35", "hero_name": "lone_ranger "}


def line(columns=C.RAW, **changes):
    values = {**GOOD, **changes}
    return ";".join(values.get(c, "") for c in columns)


def write_folders(root):
    """Files made up for the tests: swapped and bad headers, a byte-order mark, cut and foreign lines."""
    swapped = [C.RAW[1], C.RAW[0], *C.RAW[2:]]
    files = {
        "300/a.csv": ["﻿" + ";".join(C.RAW), line(), line(player_slot="1", win="0"), ""],
        "300/b.csv": [";".join(swapped) + "\r", line(swapped, player_slot="2") + "\r"],
        "600/c.csv": [";".join(C.RAW), line()[:-5], line() + ";1", line(kills="n/a"), line(leaver_status="1")],
        "END/d.csv": [";".join(C.RAW[1:]), line()],
        "900/e.csv": [line(), ";".join(C.RAW), line()],
    }
    for name, lines in files.items():
        path = root / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes("\n".join(lines).encode())


def report(df):
    return {(r["stage"], r["part"]): (r["rows"], r["wins"]) for r in df.collect()}


def test_rebuild_counts_and_repeats(spark, tmp_path):
    write_folders(tmp_path / "drop")
    first = report(rebuild.rebuild_tables(spark, str(tmp_path / "drop"), "rebuild_test"))
    assert {p: first["loaded", p] for p in ("300", "600", "900", "END")} == {
        "300": (3, 2), "600": (1, 1), "900": (0, 0), "END": (0, 0)}
    assert first["eligible", "600"] == (0, 0) and first["slice", "30"] == (3, 2) == first["wide_slice", "20"]
    assert len(first) == 2 * 4 + 11 + 6
    stored = TableSet(spark, "rebuild_test")
    assert set(stored.read("eligible").columns) == set(C.RAW) - set(C.ELIGIBILITY) | {"checkpoint", "source_file"}
    assert {r["hero_name"] for r in stored.read("stats").collect()} == {"lone_ranger "}
    assert report(rebuild.rebuild_tables(spark, str(tmp_path / "drop"), "rebuild_test")) == first


def test_headers_of_split_files(spark, tmp_path):
    """A file cut into many splits still has one header, and no line is lost."""
    folder = tmp_path / "drop" / "300"
    folder.mkdir(parents=True)
    lines = [line(matchId=str(n), player_slot=str(n % 5)) for n in range(400)]
    (folder / "long.csv").write_text("\n".join([";".join(C.RAW), *lines]))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "8k")
    try:
        found = report(rebuild.rebuild_tables(spark, str(tmp_path / "drop"), "split_test"))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert found["loaded", "300"] == (400, 400)


def test_stopped_rebuild_keeps_the_old_tables(spark, tmp_path, monkeypatch):
    write_folders(tmp_path / "drop")
    rebuild.rebuild_tables(spark, str(tmp_path / "drop"), "stopped_test")
    before = TableSet(spark, "stopped_test").read("loaded").count()
    (tmp_path / "drop" / "300" / "a.csv").unlink()

    def stop(df):
        raise RuntimeError("stopped halfway")

    with monkeypatch.context() as m:
        m.setattr(rebuild, "items_view", stop)
        with pytest.raises(RuntimeError):
            rebuild.rebuild_tables(spark, str(tmp_path / "drop"), "stopped_test")
    assert TableSet(spark, "stopped_test").read("loaded").count() == before == 4
    rebuild.rebuild_tables(spark, str(tmp_path / "drop"), "stopped_test")
    assert TableSet(spark, "stopped_test").read("loaded").count() == 2


def delivered(spark, values, column="kills", checkpoint="300"):
    rows = [(f"drop/{checkpoint}/x.csv", 0, ";".join(C.RAW))]
    rows += [(f"drop/{checkpoint}/x.csv", n, line(**{column: v})) for n, v in enumerate(values, 1)]
    return spark.createDataFrame(rows, "path string, line_no int, line string")


@pytest.mark.parametrize("values, expected", [
    (["1", "", "-2"], "int"), (["1", "2147483648"], "bigint"), (["1", "2.5e3"], "double"), (["NaN", "7"], "double"),
    (["99999999999999999999"], "double"), (["1", "n/a", "2"], "string"), (["1", " 2"], "string"), ([""], "string"),
    (["true"], "string"), (["nan"], "string"), ([], "string"),
])
def test_narrowest_type(spark, values, expected):
    types = {r["column"]: r["inferred_type"] for r in infer_types(folder_fields(delivered(spark, values))).collect()}
    assert len(types) == 111 and types["kills"] == expected


def test_folders_that_disagree(spark):
    lines = delivered(spark, ["1"]).union(delivered(spark, ["1.5"], checkpoint="600"))
    found = infer_types(folder_fields(lines.union(lines))).where("NOT agrees").collect()
    assert sorted((r["checkpoint"], r["column"], r["inferred_type"]) for r in found) == [
        ("300", "kills", "int"), ("600", "kills", "double")]


def test_training_tables_of_an_empty_table(spark):
    nothing = spark.createDataFrame([], C.SNAPSHOT_SCHEMA)
    rows = [tuple(r) for r in save_training_tables(spark, nothing, "no_training").collect()]
    assert rows == [("forest", 55, 0, 0, 0), ("network", 54, 0, 0, 0), ("explore", 48, 0, 0, 0), ("boost", 45, 0, 0, 0)]
    assert read_table(spark, "no_training_boost").count() == 0


def cramers_v(rows, a, b):
    cells = Counter((r[a], r[b]) for r in rows if r[a] is not None and r[b] is not None)
    n = sum(cells.values())
    left, right = Counter(), Counter()
    for (x, y), k in cells.items():
        left[x] += k
        right[y] += k
    if min(len(left), len(right)) < 2:
        return n, None
    chi2 = sum((cells[x, y] - left[x] * right[y] / n) ** 2 / (left[x] * right[y] / n) for x in left for y in right)
    return n, math.sqrt(chi2 / n / (min(len(left), len(right)) - 1))


def test_nominal_pairs_against_direct_count(spark, monkeypatch):
    rows = [(f"h{n % 7}", n % 3, f"h{n * n % 7}" if n % 5 else None, None, "one") for n in range(300)]
    df = spark.createDataFrame(rows, "d string, c int, b string, a string, e string")
    names = ["d", "c", "b", "a", "e"]
    expected = {tuple(sorted(p)): cramers_v(rows, names.index(p[0]), names.index(p[1])) for p in combinations(names, 2)}
    for data in (df, df.union(df), df.withColumn("d", F.concat(F.lit("x"), "d"))):
        got = {(r["col_a"], r["col_b"]): r for r in nominal_associations(data, names).collect()}
        assert set(got) == set(expected)
        for pair, (n, v) in expected.items():
            assert got[pair]["n_rows"] in (n, 2 * n)
            assert got[pair]["value"] == (None if v is None else pytest.approx(v, abs=1e-7)), pair
    assert nominal_associations(df.limit(0), names).where("n_rows = 0 AND value IS NULL").count() == 10


def test_pair_counts_of_many_values():
    import numpy as np

    ids = np.arange(50, dtype=np.int64)
    (cells,) = count_pairs([(ids, ids + 1000), (ids[::-1].copy(), ids)])
    assert cells.num_rows == 50 and cells.column("a").to_pylist()[0] == 1000 and cells.column("b").to_pylist()[0] == 49
