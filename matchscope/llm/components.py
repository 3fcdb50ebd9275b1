"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchscope.llm.storage import Workspace


def connected_components(links: DataFrame, work: Workspace, name: str) -> DataFrame:
    """Map every end of the links (a, b) to the smallest member of its component: node, root.

    Alternates two steps until nothing changes: every node links its larger
    neighbours, then its smaller ones, to its smallest neighbour. Both take
    minima by key, which combine before the shuffle, so a node with very many
    links is no burden. Each round is stored in the shared folder.
    """
    now = work.keep(
        links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
        f"{name}-0",
    )
    seen, n = None, 0
    while True:
        both = now.union(now.select("b", "a")).toDF("u", "v")
        least = both.groupBy("u").agg(F.min("v").alias("m")).withColumn("m", F.least("u", "m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        large = work.keep(large.where("u != v").distinct(), f"{name}-large-{n}")
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").where("v != m").select(F.col("v").alias("a"), F.col("m").alias("b"))
        after = work.keep(small.union(least).toDF("a", "b").distinct(), f"{name}-{n + 1}")
        work.drop(f"{name}-{n}", f"{name}-large-{n}")
        state = after.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            return after.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                after.select("b", "b").distinct()
            )
        now, seen, n = after, state, n + 1
