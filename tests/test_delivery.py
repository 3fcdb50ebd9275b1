"""Delivered CSV lines: header binding by name, stripping, and every rejection reason.

All lines here are made up for the test.
"""

from __future__ import annotations

import uuid

from matchscope import columns as C
from matchscope.sources import ingest

HEADER = ";".join(C.RAW)


def _values(**overrides):
    vals = {}
    for c in C.RAW:
        t = C.RAW_TYPES[c].simpleString()
        vals[c] = {"int": "1", "bigint": "5230000001", "double": "0.5", "string": f"{c}_v"}[t]
    vals.update(overrides)
    return vals


def _line(order, **overrides):
    v = _values(**overrides)
    return ";".join(v[c] for c in order)


def _lines_df(spark, rows):
    return spark.createDataFrame(rows, "path string, line_no int, line string")


def test_many_small_files_are_loaded_in_one_batch(spark, tmp_path):
    folder = tmp_path / "drop" / "300"
    folder.mkdir(parents=True)
    for n in range(120):
        (folder / f"{n}.csv").write_text(f"{HEADER}\n{_line(C.RAW, matchId=str(n))}")
    where = ingest.IncrementalIngest.under(spark, str(tmp_path), f"small_files/{tmp_path.name}-{uuid.uuid4().hex}")
    ingest.incremental_ingest(spark, where)
    rows = ingest.read_store(spark, where).select("matchId", "ingest_batch").collect()
    assert sorted(r["matchId"] for r in rows) == list(range(120))
    assert {r["ingest_batch"] for r in rows} == {0}
