"""Write captured pages as WARC archives and read archives back in parallel.

A reading task may start anywhere in a file, where it can only guess at record
starts by the text ``WARC/1.``, which payloads may hold too. So tasks list
every place that looks like a record together with the offset where its
successor would start, and only places that a chain of successors reaches from
the start of the file are records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchscope.llm.storage import Workspace

MAGIC = "WARC/1."
BLANK_LINE = "\r\n\r\n"
_BASE32_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def base32_sha1(data: Column) -> Column:
    """SHA-1 in upper-case base32, as WARC headers state it."""
    digest = F.sha1(data)
    groups = [F.lpad(F.conv(F.substring(digest, at, 5), 16, 32), 4, "0") for at in range(1, 41, 5)]
    return F.translate(F.concat(*groups), *_BASE32_DIGITS)


def write_archives(pages: DataFrame, path: str, captured: str = "1970-01-01T00:00:00Z") -> None:
    """Write one response record per row of page_id, url and html, a file per task.

    The payload is the html in UTF-8; null html is an empty payload, and a null
    page_id or url an empty value. ``captured`` is the date of the capture.
    Spark's text writer commits whole files, so a lost task leaves none behind.
    """
    # A header value must hold neither line ends nor the magic text.
    url = F.regexp_replace(F.regexp_replace(F.coalesce("url", F.lit("")), r"\s", "%20"), "WARC/", "WARC%2F")
    payload = F.coalesce("html", F.lit(""))
    http = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8" + BLANK_LINE
    record = F.concat(
        F.lit(f"WARC/1.1\r\nWARC-Type: response\r\nWARC-Date: {captured}\r\nWARC-Record-ID: <urn:page:"),
        F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit(">\r\nWARC-Target-URI: "), url,
        F.lit("\r\nWARC-Payload-Digest: sha1:"), base32_sha1(payload.cast("binary")),
        F.lit("\r\nContent-Type: application/http;msgtype=response\r\nContent-Length: "),
        (F.octet_length(payload) + len(http)).cast("string"), F.lit(BLANK_LINE + http), payload,
    )
    pages.select(record.alias("value")).write.option("lineSep", BLANK_LINE).text(path)


def header(name: str) -> Column:
    """Value of a header line, empty if there is none."""
    return F.regexp_extract("head", rf"(?i)\r\n{name}: *([^\r\n]*)", 1)


def segments(spark: SparkSession, path: str) -> DataFrame:
    """The archives' bytes between one magic text and the next, with what each looks like.

    Spark's text reader splits files and finds the magic text across the
    splits. ``step`` is how far behind its magic text the next record would
    start, null where no header can be read.
    """
    lines = spark.read.option("lineSep", MAGIC).text(path).select(
        "value", F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("n"),
    )
    return (
        lines.withColumn("head", F.substring_index("value", BLANK_LINE, 1))
        .withColumns({
            "bytes": F.octet_length("value").cast("long"),
            "head_bytes": F.octet_length("head").cast("long"),
            "content": header("Content-Length").try_cast("long"),
        })
        .withColumn("step", F.when(
            F.col("value").rlike("^[01]\r\n") & (F.col("head_bytes") + 4 <= F.col("bytes")),
            len(MAGIC) + F.col("head_bytes") + F.col("content") + 2 * len(BLANK_LINE),
        ))
        .withColumn("whole", F.coalesce(F.col("step") == F.col("bytes") + len(MAGIC), F.lit(False)))
    )


def body(value: Column, head_bytes: Column, content: Column) -> Column:
    """Payload bytes of a record's text: its block without the HTTP header."""
    block = F.substring(value.cast("binary"), (head_bytes + 5).cast("int"), content.cast("int"))
    http = F.octet_length(F.substring_index(block.cast("string"), BLANK_LINE, 1))
    is_http = block.cast("string").startswith("HTTP/")
    return F.when(is_http, F.substring(block, http + 5, F.octet_length(block))).otherwise(block)


def with_offsets(found: DataFrame) -> DataFrame:
    """Add each segment's offset: where its magic text starts in the file.

    Lengths add up within a split of a file first, then over the splits.
    """
    length = F.col("bytes") + len(MAGIC)
    before = F.sum("size").over(
        Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    )
    splits = found.groupBy("file", "block").agg(F.sum(length).alias("size"))
    splits = splits.select("file", "block", F.coalesce(before, F.lit(0)).alias("before"))
    order = Window.partitionBy("file", "block").orderBy("n").rowsBetween(Window.unboundedPreceding, 0)
    return (
        found.withColumn("upto", F.sum(length).over(order)).join(splits, ["file", "block"])
        .withColumn("offset", F.col("before") + F.col("upto") - length - len(MAGIC))
        .drop("before", "upto", "block", "n")
    )


def reachable(places: DataFrame, work: Workspace) -> DataFrame:
    """Rows of (file, offset, next) on the chain of successors from offset 0 of their file.

    Pointer jumping: each round doubles both the distance that pointers span
    and the reached part of the chain, so a file of n records takes log2(n)
    rounds. Every round is stored, which keeps plans short and lets a lost
    executor cost one round at most.
    """
    state = work.keep(
        places.select("file", "offset", F.col("next").alias("jump"), (F.col("offset") == 0).alias("reached")),
        "round-0",
    )
    n = 0
    while state.where("reached AND jump IS NOT NULL").limit(1).count():
        further = state.select("file", F.col("offset").alias("jump"), F.col("jump").alias("further"))
        targets = state.where("reached AND jump IS NOT NULL").select(
            "file", F.col("jump").alias("offset"), F.lit(True).alias("hit")
        )
        state = work.keep(
            state.join(further, ["file", "jump"], "left").join(targets, ["file", "offset"], "left")
            .select("file", "offset", F.col("further").alias("jump"),
                    (F.col("reached") | F.col("hit").isNotNull()).alias("reached")),
            f"round-{n + 1}",
        )
        work.drop(f"round-{n}")
        n += 1
    return state.where("reached").select("file", "offset")


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Records of the uncompressed archives in a folder.

    Returns file, offset, record_id, url, warc_type, payload_bytes and
    payload_digest (base32 SHA-1). Payloads may hold anything, whole records
    included. Where a file is damaged, the records before the damage are
    returned; a last record that the file cuts short is not.
    """
    work = Workspace(spark, "warc")
    found = segments(spark, path)
    payload = F.when(F.col("whole"), body(F.col("value"), F.col("head_bytes"), F.col("content")))
    places = work.keep(with_offsets(
        found.withColumn("payload", payload).select(
            "file", "block", "n", "bytes", "step", "whole", "head_bytes", "content",
            header("WARC-Record-ID").alias("record_id"), header("WARC-Target-URI").alias("url"),
            header("WARC-Type").alias("warc_type"), F.md5(F.col("value").cast("binary")).alias("key"),
            F.octet_length("payload").cast("long").alias("payload_bytes"),
            base32_sha1(F.col("payload")).alias("payload_digest"),
        )
    ), "places")
    chain = reachable(
        places.where("step IS NOT NULL").select("file", "offset", (F.col("offset") + F.col("step")).alias("next")),
        work,
    )
    described = ["file", "offset", "record_id", "url", "warc_type", "payload_bytes", "payload_digest"]
    records = work.keep(places.join(chain, ["file", "offset"], "left_semi"), "records")
    whole = records.where("whole").select(*described)
    if not records.where("NOT whole").limit(1).count():
        return whole
    return whole.unionByName(
        _joined_payloads(found, places, records, work).select(*described)
    )


def _joined_payloads(found: DataFrame, places: DataFrame, records: DataFrame, work: Workspace) -> DataFrame:
    """Records whose payload holds the magic text, put together from their segments."""
    owner = F.last(F.when(F.col("is_record"), F.col("offset")), ignorenulls=True).over(
        Window.partitionBy("file").orderBy("offset").rowsBetween(Window.unboundedPreceding, 0)
    )
    starts = records.select("file", "offset", F.lit(True).alias("is_record"))
    spread = records.where("NOT whole").drop("bytes", "key")
    parts = work.keep(
        places.select("file", "offset", "key").join(starts, ["file", "offset"], "left")
        .select("file", owner.alias("owner"), F.col("offset").alias("at"), "key")
        .join(spread.select("file", F.col("offset").alias("owner")), ["file", "owner"], "left_semi"),
        "parts",
    )
    keys = work.keep(parts.select("key").distinct(), "keys")
    texts = (
        found.select(F.md5(F.col("value").cast("binary")).alias("key"), "value").join(keys, "key", "left_semi")
        .groupBy("key").agg(F.first("value").alias("value"))
    )
    ordered = F.array_sort(F.collect_list(F.struct("at", "value")))
    whole_text = F.array_join(F.transform(ordered, lambda part: part["value"]), MAGIC)
    return (
        parts.join(texts, "key").groupBy("file", "owner").agg(whole_text.alias("text"))
        .withColumnRenamed("owner", "offset").join(spread, ["file", "offset"])
        .where(F.octet_length("text") + len(MAGIC) >= F.col("step"))
        .withColumn("payload", body(F.col("text"), F.col("head_bytes"), F.col("content")))
        .withColumns({
            "payload_bytes": F.octet_length("payload").cast("long"),
            "payload_digest": base32_sha1(F.col("payload")),
        })
    )


def capture_index(records: DataFrame) -> DataFrame:
    """Say which captures repeat the payload of another: page_id, record_type and refers_to.

    Of the pages with equal payloads, the one with the largest page_id is the
    response and the others revisit it. Pages without an id count as smallest.
    """
    pages = records.withColumn("page_id", F.regexp_extract("record_id", r"<urn:page:(-?\d+)>", 1).try_cast("long"))
    latest = pages.groupBy("payload_digest", "payload_bytes").agg(F.max("page_id").alias("latest"))
    revisit = ~F.col("page_id").eqNullSafe(F.col("latest"))
    return pages.join(latest, ["payload_digest", "payload_bytes"]).select(
        "page_id", "payload_bytes", "payload_digest",
        F.when(revisit, "revisit").otherwise("response").alias("record_type"),
        F.when(revisit, F.col("latest")).alias("refers_to"), "url", "file", "offset",
    )
