"""Column profiles and data-quality checks of the snapshot table.

All of these are single aggregates: partial aggregation on the map side,
one shuffle of group keys, and results that are small by construction
(one row per checkpoint, statistic, rule or offending key).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchscope import columns as C
from matchscope.operators.cohorts import ELIGIBLE_PREDICATE_SQL, eligibility_rules


def finite(col: str | Column) -> Column:
    """The value as a double, with NaN turned into NULL."""
    c = F.col(col) if isinstance(col, str) else col
    d = c.cast("double")
    return F.when(~F.isnan(d), d)


def _unpivot(df: DataFrame, ids: list[str], name_col: str, fields: dict[str, dict[str, Column]]) -> DataFrame:
    """Turn per-name column groups of a (small) aggregate into rows."""
    structs = [
        F.struct(F.lit(name).alias(name_col), *[v.alias(k) for k, v in vals.items()])
        for name, vals in fields.items()
    ]
    return df.select(*ids, F.inline(F.array(*structs)))


def column_ranges(df: DataFrame, cols: list[str] | None = None, within: list[str] | None = None,
                  name_col: str = "column") -> DataFrame:
    """Minimum and maximum of each column over values that are neither NULL nor NaN."""
    cols = cols or C.STATISTICS
    within = list(within or [])
    aggs = []
    for i, c in enumerate(cols):
        aggs += [F.min(finite(c)).alias(f"_mn{i}"), F.max(finite(c)).alias(f"_mx{i}")]
    wide = df.groupBy(*within).agg(*aggs)
    return _unpivot(
        wide, within, name_col,
        {c: {"min_value": F.col(f"_mn{i}"), "max_value": F.col(f"_mx{i}")} for i, c in enumerate(cols)},
    )


def approx_percentiles(df: DataFrame, cols: list[str] | None = None, within: list[str] | None = None,
                       quantiles: tuple[float, ...] = (0.25, 0.5, 0.75), accuracy: int = 1000) -> DataFrame:
    """Approximate quantiles of each column per scope, from mergeable sketches.

    ``accuracy`` bounds the rank error at ``n / accuracy``. Each result is a
    value of the column; NULL when the scope has no finite value.
    """
    cols = cols or C.STATISTICS
    within = list(within or [])
    aggs = []
    for i, c in enumerate(cols):
        aggs += [
            F.count(finite(c)).alias(f"_n{i}"),
            F.percentile_approx(finite(c), list(quantiles), accuracy).alias(f"_q{i}"),
        ]
    wide = df.groupBy(*within).agg(*aggs)
    names = ["p" + str(int(round(q * 100))) for q in quantiles]
    return _unpivot(
        wide, within, "statistic",
        {
            c: {"n": F.col(f"_n{i}"), **{nm: F.col(f"_q{i}")[j] for j, nm in enumerate(names)}}
            for i, c in enumerate(cols)
        },
    )


def approx_distinct(df: DataFrame, col: str, within: list[str], rsd: float = 0.01,
                    alias: str = "matches") -> DataFrame:
    """HyperLogLog++ estimate of distinct values per scope (relative std. error ``rsd``)."""
    return df.groupBy(*within).agg(F.approx_count_distinct(col, rsd).cast("double").alias(alias))


def checkpoint_coverage(df: DataFrame) -> DataFrame:
    """Per checkpoint: all rows, eligible rows and exact distinct matches."""
    from matchscope.operators.cohorts import eligibility_condition

    return df.groupBy("checkpoint").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(eligibility_condition(), F.lit(1))).alias("eligible_rows"),
        F.countDistinct("matchId").alias("matches"),
    )


def eligibility_funnel(df: DataFrame) -> DataFrame:
    """Per checkpoint, rows failing each rule (a row may fail several) and rows passing all."""
    rules = eligibility_rules()
    aggs = [F.count(F.when(~F.coalesce(cond, F.lit(False)), F.lit(1))).alias(f"_r{i}")
            for i, cond in enumerate(rules.values())]
    passing = F.lit(True)
    for cond in rules.values():
        passing = passing & F.coalesce(cond, F.lit(False))
    aggs.append(F.count(F.when(passing, F.lit(1))).alias("_ok"))
    wide = df.groupBy("checkpoint").agg(*aggs)
    fields = {name: {"rows": F.col(f"_r{i}")} for i, name in enumerate(rules)}
    fields["eligible"] = {"rows": F.col("_ok")}
    return _unpivot(wide, ["checkpoint"], "rule", fields)


def match_integrity(df: DataFrame) -> DataFrame:
    """Match checkpoints whose rows are not ten distinct players with exactly five winners.

    The sets collected per group are bounded by the value domains (player
    slots, heroes), not by the number of rows, and are merged map-side.
    """
    g = df.groupBy("matchId", "checkpoint").agg(
        F.count(F.lit(1)).alias("rows"),
        F.size(F.collect_set("player_slot")).cast("bigint").alias("slots"),
        F.size(F.collect_set(F.when(F.col("win") == 1, F.col("player_slot")))).cast("bigint").alias("winners"),
        F.size(F.collect_set("hero_name")).cast("bigint").alias("heroes"),
    )
    return g.where((F.col("slots") != 10) | (F.col("winners") != 5) | (F.col("rows") != F.col("slots")))


def duplicate_keys(df: DataFrame, key: list[str] | None = None) -> DataFrame:
    """Keys with more than one row: their row count and number of distinct full rows.

    Grouping on every column first gives exact version counts (NULL equals
    NULL and NaN equals NaN in grouping) without collecting any group.
    """
    key = key or C.KEY
    per_version = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    return (
        per_version.groupBy(*key)
        .agg(F.sum("_n").alias("rows"), F.count(F.lit(1)).alias("versions"))
        .where(F.col("rows") > 1)
    )


def latest_version(df: DataFrame, key: list[str] | None = None,
                   order: list[str] | None = None) -> DataFrame:
    """One row per key: the latest ``file_modified``, ties to the greatest ``source_file``.

    A rank filter (``row_number() = 1``) lets Spark keep only the best row per
    key on each map task before the shuffle.
    """
    key = key or C.KEY
    order = order or ["file_modified", "source_file"]
    w = Window.partitionBy(*key).orderBy(*[F.col(c).desc_nulls_last() for c in order])
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def stat_drift(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Mean of each statistic per checkpoint and game version, beside the mean of the version before.

    Only versions present at the checkpoint count as before; rows without a
    version are a group of their own, which neither has nor is a predecessor.
    """
    cols = cols or C.STATISTICS
    wide = df.groupBy("checkpoint", "patch").agg(*[
        f(finite(c)).alias(f"{name}{i}") for i, c in enumerate(cols) for name, f in (("_n", F.count), ("_m", F.avg))])
    rows = _unpivot(wide, ["checkpoint", "patch"], "statistic", {
        c: {"n_values": F.col(f"_n{i}"), "mean_value": F.col(f"_m{i}")} for i, c in enumerate(cols)})
    known = F.col("patch").isNotNull()
    versions = Window.partitionBy("checkpoint", "statistic", known).orderBy("patch")
    return rows.withColumn("previous_mean", F.when(known, F.lag("mean_value").over(versions)))


# Equivalent SQL (DuckDB dialect).

def _nan_null(c: str) -> str:
    return f"CASE WHEN isnan(CAST({c} AS DOUBLE)) THEN NULL ELSE CAST({c} AS DOUBLE) END"


COLUMN_RANGES_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS \"column\", min({_nan_null(c)}) AS min_value, max({_nan_null(c)}) AS max_value FROM snapshots"
    for c in C.STATISTICS
)

STAT_RANGES_BY_CHECKPOINT_SQL = " UNION ALL ".join(
    f"SELECT checkpoint, '{c}' AS statistic, min({_nan_null(c)}) AS min_value, max({_nan_null(c)}) AS max_value "
    f"FROM snapshots WHERE {ELIGIBLE_PREDICATE_SQL} GROUP BY checkpoint"
    for c in C.STATISTICS
)

CHECKPOINT_COVERAGE_SQL = (
    "SELECT checkpoint, CAST(count(*) AS BIGINT) AS rows, "
    f"CAST(count(*) FILTER (WHERE {ELIGIBLE_PREDICATE_SQL}) AS BIGINT) AS eligible_rows, "
    "CAST(count(DISTINCT matchId) AS BIGINT) AS matches FROM snapshots GROUP BY checkpoint"
)

_FUNNEL_RULES = {
    "human_players": "human_players = 10",
    "lobby_type": "lobby_type IN (0, 2, 5, 6, 7)",
    "game_mode": "game_mode IN (1, 2, 4, 12, 13, 14, 16, 22)",
    "leaver_status": "leaver_status = 0",
    "match_total_duration": "match_total_duration > 1200",
}

ELIGIBILITY_FUNNEL_SQL = " UNION ALL ".join(
    [
        f"SELECT checkpoint, '{name}' AS rule, CAST(count(*) FILTER (WHERE NOT coalesce({cond}, false)) AS BIGINT) AS rows "
        "FROM snapshots GROUP BY checkpoint"
        for name, cond in _FUNNEL_RULES.items()
    ]
    + [
        "SELECT checkpoint, 'eligible' AS rule, "
        f"CAST(count(*) FILTER (WHERE coalesce({ELIGIBLE_PREDICATE_SQL}, false)) AS BIGINT) AS rows "
        "FROM snapshots GROUP BY checkpoint"
    ]
)

MATCH_INTEGRITY_CHECK_SQL = (
    "SELECT * FROM (SELECT matchId, checkpoint, CAST(count(*) AS BIGINT) AS rows, "
    "CAST(count(DISTINCT player_slot) AS BIGINT) AS slots, "
    "CAST(count(DISTINCT CASE WHEN win = 1 THEN player_slot END) AS BIGINT) AS winners, "
    "CAST(count(DISTINCT hero_name) AS BIGINT) AS heroes FROM snapshots GROUP BY matchId, checkpoint) "
    "WHERE slots <> 10 OR winners <> 5 OR rows <> slots"
)

DUPLICATE_KEY_REPORT_SQL = (
    "SELECT time, matchId, player_slot, CAST(sum(n) AS BIGINT) AS rows, CAST(count(*) AS BIGINT) AS versions "
    "FROM (SELECT " + ", ".join(C.SNAPSHOT) + ", count(*) AS n FROM snapshots GROUP BY ALL) "
    "GROUP BY time, matchId, player_slot HAVING sum(n) > 1"
)

DEDUPE_SNAPSHOTS_SQL = (
    "SELECT time, matchId, player_slot, checkpoint, source_file, file_modified, kills, gold_earned FROM ("
    "SELECT *, row_number() OVER (PARTITION BY time, matchId, player_slot "
    "ORDER BY file_modified DESC, source_file DESC) AS rn FROM snapshots) WHERE rn = 1"
)

STAT_DRIFT_SQL = (
    "WITH m AS (" + " UNION ALL ".join(
        f"SELECT checkpoint, patch, '{c}' AS statistic, count({_nan_null(c)}) AS n_values, avg({_nan_null(c)}) AS mean_value "
        f"FROM snapshots WHERE {ELIGIBLE_PREDICATE_SQL} GROUP BY checkpoint, patch" for c in C.STATISTICS)
    + ") SELECT *, CASE WHEN patch IS NOT NULL THEN lag(mean_value) OVER "
    "(PARTITION BY checkpoint, statistic, patch IS NULL ORDER BY patch) END AS previous_mean FROM m"
)
