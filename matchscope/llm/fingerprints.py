"""Bottom-k fingerprints of documents: the k smallest hashes of their word shingles.

Fingerprints merge: the fingerprint of two texts' shingles together follows
from the two fingerprints. All functions work on columns; a fingerprint is an
ascending array of 64-bit hashes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

SHINGLE_WORDS = 5
SKETCH_SIZE = 128
_BLANK = " \t\n\x0b\x0c\r"


def words(text: Column) -> Column:
    """Lower-cased words between white space; none for null or blank text."""
    plain = F.btrim(F.lower(text), F.lit(_BLANK))
    return F.when(F.length(plain) > 0, F.split(plain, r"\s+")).otherwise(
        F.array().cast("array<string>")
    )


def sketch(words_column: str, k: int = SKETCH_SIZE, shingle: int = SHINGLE_WORDS) -> Column:
    """Fingerprint of a words column; fewer words than a shingle count as one shingle.

    The words must be a stored column, not an expression, or they would be
    split again for every shingle.
    """
    last = F.greatest(F.size(words_column) - shingle, F.lit(0))
    hashes = F.transform(
        F.sequence(F.lit(0), last),
        lambda at: F.xxhash64(*[F.get(words_column, at + n) for n in range(shingle)]),
    )
    smallest = F.slice(F.sort_array(F.array_distinct(hashes)), 1, k)
    return F.when(F.size(words_column) > 0, smallest).otherwise(F.array().cast("array<bigint>"))


def merge(a: Column, b: Column, k: int = SKETCH_SIZE) -> Column:
    """Fingerprint of the shingles of both."""
    return F.slice(F.sort_array(F.array_union(a, b)), 1, k)


def resemblance(a: Column, b: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimated Jaccard similarity of the two shingle sets; 1 if both are empty."""

    def share(both: Column) -> Column:
        shared = F.size(F.array_intersect(both, F.array_intersect(a, b)))
        return F.when(F.size(both) == 0, 1.0).otherwise(shared / F.size(both))

    # One step over a single merged fingerprint, so that it is merged once.
    return F.get(F.transform(F.array(merge(a, b, k)), share), 0)


def distinct_shingles(a: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimated number of distinct shingles; exact below k."""
    reached = (F.element_at(a, -1).cast("double") + 2.0**63) / 2.0**64
    return F.when(F.size(a) < k, F.size(a).cast("double")).otherwise((k - 1) / reached)


def containment(a: Column, b: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimated share of a's shingles that b has too; 1 if a has none."""
    shared = resemblance(a, b, k) * distinct_shingles(merge(a, b, k), k)
    return F.when(F.size(a) == 0, 1.0).otherwise(F.least(F.lit(1.0), shared / distinct_shingles(a, k)))


def as_text(a: Column) -> Column:
    """A fingerprint as hexadecimal digits, sixteen for each hash."""
    return F.array_join(F.transform(a, lambda h: F.lpad(F.hex(h), 16, "0")), "")


def in_ranges(docs: DataFrame) -> DataFrame:
    """Deal rows into ranges of doc_id, each with a copy of the first row of the range after it.

    Adds _range and _guest (true for the copies; the last range's guest is the
    first row of all), so that every row's successor is in its own range. The
    driver sees only the bounds of the ranges.
    """
    spark = docs.sparkSession
    n = 3 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    cuts = docs.select(F.percentile_approx("doc_id", [i / n for i in range(1, n)], 10 * n)).first()[0]
    reached = F.lit(0)
    if cuts:
        bounds = F.array(*[F.lit(cut) for cut in sorted(set(cuts))])
        reached = F.coalesce(
            F.when(F.col("doc_id").isNotNull(), F.size(F.filter(bounds, lambda b: b <= F.col("doc_id")))),
            F.lit(0),
        )
    dealt = docs.withColumn("_range", reached)
    first = F.min(F.struct("doc_id")).alias("first")
    firsts = sorted((r["_range"], r["first"]["doc_id"]) for r in dealt.groupBy("_range").agg(first).collect())
    hosts = spark.createDataFrame(
        [(doc_id, firsts[k - 1][0]) for k, (_, doc_id) in enumerate(firsts)],
        T.StructType([T.StructField("_first", docs.schema["doc_id"].dataType), T.StructField("_host", T.IntegerType())]),
    )
    own = F.struct(F.col("_range").alias("r"), F.lit(False).alias("g"))
    visit = F.struct(F.col("_host").alias("r"), F.lit(True).alias("g"))
    return (
        dealt.join(F.broadcast(hosts), F.col("doc_id").eqNullSafe(F.col("_first")), "left")
        .withColumn("_places", F.when(F.col("_host").isNull(), F.array(own)).otherwise(F.array(own, visit)))
        .select(*[F.col(c) for c in docs.columns], F.inline("_places").alias("_range", "_guest"))
        .repartition(n, "_range")
    )


def fingerprint_documents(docs: DataFrame, k: int = SKETCH_SIZE, shingle: int = SHINGLE_WORDS) -> DataFrame:
    """Fingerprint every text, an edited version of it, and compare both with the original.

    The edited text has the last floor(n_chars / 2) characters replaced by the
    first as many (or all) of the next document's, in the order of doc_id; the
    last document is followed by the first. Rows of one doc_id follow each
    other in the order of their text, and a null doc_id comes first. Null text
    counts as empty; two texts without words are alike (1.0). Returns doc_id,
    n_chars, edited_text, fingerprint, edited_fingerprint (arrays), near_edited
    and near_next (estimated Jaccard similarity).
    """
    order = Window.partitionBy("_range").orderBy("_guest", "doc_id", "text")
    half = F.floor(F.col("n_chars") / 2).cast("int")
    return (
        in_ranges(docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")))
        .withColumn("_words", words(F.col("text")))
        .withColumn("fingerprint", sketch("_words", k, shingle)).drop("_words")
        .withColumns({
            "_next": F.lead("text").over(order), "_next_print": F.lead("fingerprint").over(order),
            "n_chars": F.length("text").cast("long"),
        })
        .where(~F.col("_guest"))
        .withColumn("edited_text", F.concat(
            F.substring("text", F.lit(1), F.col("n_chars").cast("int") - half),
            F.substring("_next", F.lit(1), half),
        ))
        .withColumn("_words", words(F.col("edited_text")))
        .withColumn("edited_fingerprint", sketch("_words", k, shingle))
        .select(
            "doc_id", "n_chars", "edited_text", "fingerprint", "edited_fingerprint",
            resemblance(F.col("fingerprint"), F.col("edited_fingerprint"), k).alias("near_edited"),
            resemblance(F.col("fingerprint"), F.col("_next_print"), k).alias("near_next"),
        )
    )
