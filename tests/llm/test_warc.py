"""WARC archives: an exact round trip, read in many small splits."""

from __future__ import annotations

import base64
import hashlib
import os
import re
from collections import defaultdict

import pytest

from matchscope.llm import warc
from matchscope.llm.storage import Workspace

from .conftest import prose


def record(payload: str) -> str:
    """A whole record as text, made up for the test, to hide inside a payload."""
    return (f"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:999>\r\nContent-Length: "
            f"{len(payload)}\r\n\r\n{payload}\r\n\r\n")


@pytest.fixture(scope="module")
def pages():
    import random

    rng = random.Random(1)
    html = [None, "", "WARC/1.", "é WARC/1.1\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n", record("x") * 3,
            "\r\n\r\n", "a\r\n\r\n" + record(record("deep")), "same", "same", "same", "<p>" * 30_000]
    html += [prose(rng, rng.randint(1, 200)) for _ in range(300)]
    rows = [(i, f"http://a/{i}", text) for i, text in enumerate(html)]
    return [*rows, (400, None, "same"), (401, "http://WARC/1.1\r\n x", "t"), (7, "http://a/7", "same")]


@pytest.mark.parametrize("split", ["900", "128m"])
def test_round_trip(spark, pages, split):
    path = f"{Workspace(spark, 'test').path}/archives"
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string").repartition(3), path)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", split)
    try:
        rows = warc.capture_index(warc.read_archives(spark, path)).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    latest = defaultdict(int)
    for i, _, text in pages:
        latest[text or ""] = max(latest[text or ""], i)
    want = []
    for i, _, text in pages:
        payload = (text or "").encode()
        first = latest[text or ""]
        want.append((i, len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode(),
                     "response" if first == i else "revisit", None if first == i else first))
    assert sorted(map(str, want)) == sorted(str(tuple(r)[:5]) for r in rows)


def test_archives_are_plain_warc(spark, pages, tmp_path):
    warc.write_archives(
        spark.createDataFrame(pages, "page_id long, url string, html string").coalesce(1), f"{tmp_path}/a"
    )
    name = next(n for n in os.listdir(f"{tmp_path}/a") if n.startswith("part-"))
    with open(f"{tmp_path}/a/{name}", "rb") as f:
        data = f.read()
    at, n = 0, 0
    while at < len(data):
        end = data.index(b"\r\n\r\n", at) + 4
        length = int(re.search(rb"Content-Length: (\d+)", data[at:end])[1])
        assert data[at:].startswith(b"WARC/1.1\r\n") and data[end + length :].startswith(b"\r\n\r\n")
        at, n = end + length + 4, n + 1
    assert n == len(pages)


def test_no_pages(spark, tmp_path):
    warc.write_archives(spark.createDataFrame([], "page_id long, url string, html string"), f"{tmp_path}/a")
    assert warc.read_archives(spark, f"{tmp_path}/a").count() == 0
