"""Count-and-share reports: wins, hero picks and hero outcomes per scope.

The unit is the snapshot row. ``perc_of_count_total`` is
``100 * cnt_per_group / rows in scope``, unrounded; NULL is a group of its
own. Groups are counted with one hash aggregate (partial counts on the map
side, so a hero present in a third of all rows costs no more than any other);
scope totals come from a window over the already aggregated groups, never
from a second pass over the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchscope.operators.cohorts import ELIGIBLE_PREDICATE_SQL
from matchscope.operators.slicing import WIDE, slice_sql


def _scope_window(within: list[str]) -> Window:
    return Window.partitionBy(*within) if within else Window.partitionBy()


def share(df: DataFrame, keys: list[str], within: list[str] | None = None, rows: str | None = None) -> DataFrame:
    """Count rows per ``within + keys`` group and their share of the scope's rows.

    Where ``df`` holds counts already, ``rows`` names their column.
    """
    within = list(within or [])
    count = F.sum(rows) if rows else F.count(F.lit(1))
    counts = df.groupBy(*within, *keys).agg(count.alias("cnt_per_group"))
    total = F.sum("cnt_per_group").over(_scope_window(within))
    return counts.withColumn(
        "perc_of_count_total", F.lit(100.0) * F.col("cnt_per_group") / total
    )


def hero_outcome_share(df: DataFrame, within: list[str] | None = None, rows: str | None = None) -> DataFrame:
    """Share of each (hero, win) pair in its scope, and within the hero's own rows."""
    within = list(within or [])
    out = share(df, ["hero_name", "win"], within, rows)
    hero_rows = F.sum("cnt_per_group").over(Window.partitionBy(*within, "hero_name"))
    return out.withColumn("perc_within_hero", F.lit(100.0) * F.col("cnt_per_group") / hero_rows)


def hero_win_rate(df: DataFrame, within: list[str] | None = None) -> DataFrame:
    """Rows, wins and win rate of each hero in each scope."""
    within = list(within or [])
    return df.groupBy(*within, "hero_name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("win") == 1, F.lit(1))).alias("wins"),
    ).withColumn("win_rate", F.col("wins") / F.col("rows"))


def end_win_rate_by_patch(eligible: DataFrame) -> DataFrame:
    """Each hero's win rate per game patch from final-state snapshots.

    Uses the ``END`` checkpoint of eligible rows, one row per player and match
    (the latest written version of each key, so re-exports and repeated files
    count once). ``players`` counts player-matches; NULL hero and patch are
    groups of their own.
    """
    from matchscope.operators.profiles import latest_version

    final = latest_version(eligible.where(F.col("checkpoint") == F.lit("END")))
    return final.groupBy("patch", "hero_name").agg(
        F.count(F.lit(1)).alias("players"),
        F.count(F.when(F.col("win") == 1, F.lit(1))).alias("wins"),
    ).withColumn("win_rate", F.col("wins") / F.col("players"))


def balance_report(df: DataFrame, within: list[str]) -> DataFrame:
    """The win, hero and hero-outcome reports of every scope, stacked.

    One scan and one aggregate over three grouping sets, (scope, win),
    (scope, hero) and (scope, hero, win); ``grouping()`` tells a NULL that
    stands for "all heroes" from a NULL hero name.
    """
    sets = [[*within, "win"], [*within, "hero_name"], [*within, "hero_name", "win"]]
    counts = df.groupingSets(sets, *within, "hero_name", "win").agg(
        F.count(F.lit(1)).alias("cnt_per_group"),
        F.grouping("hero_name").alias("_all_heroes"),
        F.grouping("win").alias("_all_outcomes"),
    )
    report = F.when(F.col("_all_heroes") == 1, F.lit("win")) \
        .when(F.col("_all_outcomes") == 1, F.lit("hero")).otherwise(F.lit("hero_win"))
    tagged = counts.withColumn("report", report)
    total = F.sum("cnt_per_group").over(Window.partitionBy("report", *within))
    return tagged.select(
        "report", *within, "hero_name", "win",
        F.col("cnt_per_group").cast("bigint").alias("cnt_per_group"),
        (F.lit(100.0) * F.col("cnt_per_group") / total).alias("perc_of_count_total"),
    )


def checkpoint_order(col: str = "checkpoint"):
    """Sort keys that put checkpoints in game-clock order with ``END`` last, without casts."""
    c = F.col(col)
    return [(c == F.lit("END")).asc(), F.length(c).asc(), c.asc()]


# Equivalent SQL (DuckDB dialect) for the reports above.

_ELIGIBLE = f"SELECT * FROM snapshots WHERE {ELIGIBLE_PREDICATE_SQL}"
_WIDE_SLICED = (
    f"SELECT * FROM (SELECT *, {slice_sql(WIDE)} AS slice_lo FROM ({_ELIGIBLE})) "
    "WHERE slice_lo IS NOT NULL"
)


def _share_sql(source: str, scope: str, keys: str, within_hero: bool = False) -> str:
    extra = (
        f", 100.0 * cnt / sum(cnt) OVER (PARTITION BY {scope}, hero_name) AS perc_within_hero"
        if within_hero else ""
    )
    return (
        f"SELECT {scope}, {keys}, CAST(cnt AS BIGINT) AS cnt_per_group, "
        f"100.0 * cnt / sum(cnt) OVER (PARTITION BY {scope}) AS perc_of_count_total{extra} "
        f"FROM (SELECT {scope}, {keys}, count(*) AS cnt FROM ({source}) GROUP BY {scope}, {keys})"
    )


WIN_SHARE_BY_CHECKPOINT_SQL = _share_sql(_ELIGIBLE, "checkpoint", "win")
HERO_SHARE_BY_CHECKPOINT_SQL = _share_sql(_ELIGIBLE, "checkpoint", "hero_name")
HERO_WIN_SHARE_BY_CHECKPOINT_SQL = _share_sql(_ELIGIBLE, "checkpoint", "hero_name, win", True)
WIN_SHARE_BY_WIDE_SLICE_SQL = _share_sql(_WIDE_SLICED, "slice_lo", "win")
HERO_SHARE_BY_WIDE_SLICE_SQL = _share_sql(_WIDE_SLICED, "slice_lo", "hero_name")
HERO_WIN_SHARE_BY_WIDE_SLICE_SQL = _share_sql(_WIDE_SLICED, "slice_lo", "hero_name, win", True)

LATE_GAME_HERO_WIN_SHARE_SQL = (
    "SELECT hero_name, win, CAST(cnt AS BIGINT) AS cnt_per_group, "
    "100.0 * cnt / sum(cnt) OVER () AS perc_of_count_total, "
    "100.0 * cnt / sum(cnt) OVER (PARTITION BY hero_name) AS perc_within_hero FROM ("
    f"SELECT hero_name, win, count(*) AS cnt FROM snapshots WHERE {ELIGIBLE_PREDICATE_SQL} "
    "AND time > 1200 AND duration_percentage > CAST(0.7 AS DOUBLE) "
    "AND duration_percentage < CAST(0.9 AS DOUBLE) AND NOT isnan(duration_percentage) "
    "GROUP BY hero_name, win)"
)

HERO_WIN_RATE_BY_SLICE_SQL = (
    "SELECT slice_lo, hero_name, CAST(count(*) AS BIGINT) AS rows, "
    "CAST(count(*) FILTER (WHERE win = 1) AS BIGINT) AS wins, "
    "CAST(count(*) FILTER (WHERE win = 1) AS DOUBLE) / count(*) AS win_rate "
    f"FROM ({_WIDE_SLICED}) GROUP BY slice_lo, hero_name"
)


def _balance_sql(source: str, scope: str) -> str:
    return (
        f"SELECT report, {scope}, hero_name, win, CAST(cnt AS BIGINT) AS cnt_per_group, "
        f"100.0 * cnt / sum(cnt) OVER (PARTITION BY report, {scope}) AS perc_of_count_total FROM ("
        f"SELECT 'win' AS report, {scope}, CAST(NULL AS VARCHAR) AS hero_name, win, count(*) AS cnt "
        f"FROM ({source}) GROUP BY {scope}, win "
        f"UNION ALL SELECT 'hero', {scope}, hero_name, CAST(NULL AS INTEGER), count(*) "
        f"FROM ({source}) GROUP BY {scope}, hero_name "
        f"UNION ALL SELECT 'hero_win', {scope}, hero_name, win, count(*) "
        f"FROM ({source}) GROUP BY {scope}, hero_name, win)"
    )


CHECKPOINT_BALANCE_REPORT_SQL = _balance_sql(_ELIGIBLE, "checkpoint")
SLICE_BALANCE_REPORT_SQL = _balance_sql(_WIDE_SLICED, "slice_lo")

HERO_END_WIN_RATE_BY_PATCH_SQL = (
    "SELECT patch, hero_name, CAST(count(*) AS BIGINT) AS players, "
    "CAST(count(*) FILTER (WHERE win = 1) AS BIGINT) AS wins, "
    "CAST(count(*) FILTER (WHERE win = 1) AS DOUBLE) / count(*) AS win_rate FROM ("
    "SELECT *, row_number() OVER (PARTITION BY time, matchId, player_slot "
    f"ORDER BY file_modified DESC, source_file DESC) AS rn FROM ({_ELIGIBLE}) WHERE checkpoint = 'END') "
    "WHERE rn = 1 GROUP BY patch, hero_name"
)
