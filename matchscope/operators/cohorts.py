"""Row filters and column projections over snapshot frames.

Every predicate is written on bare columns so that Catalyst pushes it into
the Parquet scan; every projection is a plain ``select`` so that only the
needed columns are read.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchscope import columns as C


def long_match_condition(min_duration: int = C.MIN_DURATION) -> Column:
    """Strictly longer than ``min_duration`` seconds; NULL fails."""
    return F.col("match_total_duration") > F.lit(min_duration)


def eligibility_condition(
    humans: int = C.HUMAN_PLAYERS,
    lobby_types: list[int] = C.LOBBY_TYPES,
    game_modes: list[int] = C.GAME_MODES,
    leaver_status: int = C.LEAVER_STATUS,
    min_duration: int = C.MIN_DURATION,
) -> Column:
    """All five eligibility rules. Evaluates to NULL (treated as false) on NULL input."""
    return (
        (F.col("human_players") == F.lit(humans))
        & F.col("lobby_type").isin(*lobby_types)
        & F.col("game_mode").isin(*game_modes)
        & (F.col("leaver_status") == F.lit(leaver_status))
        & long_match_condition(min_duration)
    )


def eligibility_rules() -> dict[str, Column]:
    """Each rule by the column it tests; a NULL fails its rule."""
    return {
        "human_players": F.col("human_players") == F.lit(C.HUMAN_PLAYERS),
        "lobby_type": F.col("lobby_type").isin(*C.LOBBY_TYPES),
        "game_mode": F.col("game_mode").isin(*C.GAME_MODES),
        "leaver_status": F.col("leaver_status") == F.lit(C.LEAVER_STATUS),
        "match_total_duration": long_match_condition(),
    }


def eligible_snapshots(df: DataFrame, drop_rule_columns: bool = True) -> DataFrame:
    """Rows of eligible players in eligible matches.

    The test is per row: a leaver's team-mates, and the leaver's own rows from
    before leaving, stay. The four eligibility columns are dropped by default.
    """
    out = df.where(eligibility_condition())
    if drop_rule_columns:
        out = out.drop(*C.ELIGIBILITY)
    return out


def long_matches(df: DataFrame, min_duration: int = C.MIN_DURATION) -> DataFrame:
    """Rows of matches longer than ``min_duration`` seconds (strict)."""
    return df.where(long_match_condition(min_duration))


def progress_between(lo: float, hi: float, progress: str = "duration_percentage") -> Column:
    """Open interval ``lo < progress < hi`` on doubles; NULL and NaN never qualify."""
    p = F.col(progress)
    return (p > F.lit(float(lo))) & (p < F.lit(float(hi))) & ~F.isnan(p)


def late_game(
    df: DataFrame,
    min_time: int = 1200,
    lo: float = 0.7,
    hi: float = 0.9,
    min_duration: int = C.MIN_DURATION,
) -> DataFrame:
    """Long matches, past ``min_time`` seconds, strictly between ``lo`` and ``hi`` progress."""
    return df.where(
        long_match_condition(min_duration)
        & (F.col("time") > F.lit(min_time))
        & progress_between(lo, hi)
    )


def custom_slice(df: DataFrame, start_pct: float, width_pct: float) -> DataFrame:
    """Rows with ``start/100 < progress < (start + width)/100``; no duration filter."""
    return df.where(progress_between(start_pct / 100, (start_pct + width_pct) / 100))


def scan_checkpoint(df: DataFrame, checkpoint: str | None = None) -> DataFrame:
    """One checkpoint of a snapshot frame (a partition filter on stored tables)."""
    if checkpoint is None:
        return df
    return df.where(F.col("checkpoint") == F.lit(str(checkpoint)))


def exclude_columns(df: DataFrame, *profiles: str) -> DataFrame:
    """Drop the columns of one or more named profiles; absent names are ignored."""
    names = reduce(lambda acc, p: acc + C.DROP_PROFILES[p], profiles, [])
    return df.drop(*names)


def select_feature_set(df: DataFrame, name: str) -> DataFrame:
    """The full (50), compact (37), numeric (49) or no-totals (46) feature columns."""
    return df.select(*C.FEATURE_SETS[name])


def _with_tag(cols: list[str], df: DataFrame) -> list[str]:
    return cols + (["checkpoint"] if "checkpoint" in df.columns else [])


def stats_view(df: DataFrame) -> DataFrame:
    """Key and the 54 main columns (and ``checkpoint`` when present)."""
    return df.select(*_with_tag(C.KEY + C.MAIN, df))


def abilities_view(df: DataFrame) -> DataFrame:
    """Key and the 31 ability-upgrade slots (and ``checkpoint`` when present)."""
    return df.select(*_with_tag(C.KEY + C.ABILITIES, df))


def items_view(df: DataFrame) -> DataFrame:
    """Key and the 19 inventory slots (and ``checkpoint`` when present)."""
    return df.select(*_with_tag(C.KEY + C.ITEMS, df))


def preview(df: DataFrame, n: int = 20, order: list[str] | None = None) -> DataFrame:
    """First ``n`` rows in key order: a top-k, not a full sort."""
    order = order or [c for c in C.KEY + ["source_file"] if c in df.columns]
    return df.orderBy(*[F.col(c).asc() for c in order]).limit(n)


def row_count(df: DataFrame) -> DataFrame:
    """One row: the number of rows, repeats counted."""
    return df.agg(F.count(F.lit(1)).alias("rows"))


# The eligibility rules as a SQL predicate over the snapshots table.
ELIGIBLE_PREDICATE_SQL = (
    "human_players = 10 AND lobby_type IN (0, 2, 5, 6, 7) "
    "AND game_mode IN (1, 2, 4, 12, 13, 14, 16, 22) "
    "AND leaver_status = 0 AND match_total_duration > 1200"
)

ROW_COUNT_SQL = f"SELECT CAST(count(*) AS BIGINT) AS rows FROM snapshots WHERE {ELIGIBLE_PREDICATE_SQL}"

LONG_MATCHES_SQL = (
    "SELECT time, matchId, player_slot, checkpoint, source_file, match_total_duration "
    "FROM snapshots WHERE match_total_duration > 1200"
)

LATE_GAME_SNAPSHOTS_SQL = (
    "SELECT time, matchId, player_slot, checkpoint, source_file, match_total_duration, "
    "duration_percentage FROM snapshots WHERE match_total_duration > 1200 AND time > 1200 "
    "AND duration_percentage > CAST(0.7 AS DOUBLE) AND duration_percentage < CAST(0.9 AS DOUBLE) "
    "AND NOT isnan(duration_percentage)"
)

CUSTOM_PROGRESS_SLICE_SQL = (
    "SELECT time, matchId, player_slot, checkpoint, source_file, duration_percentage "
    "FROM snapshots WHERE duration_percentage > CAST(0.7 AS DOUBLE) "
    "AND duration_percentage < CAST(0.9 AS DOUBLE) AND NOT isnan(duration_percentage)"
)

READ_CHECKPOINT_SQL = (
    "SELECT time, matchId, player_slot, checkpoint, source_file, file_modified "
    "FROM snapshots WHERE checkpoint = '1200'"
)

FILTER_ELIGIBLE_SNAPSHOTS_SQL = (
    "SELECT time, matchId, player_slot, checkpoint, source_file, match_total_duration "
    f"FROM snapshots WHERE {ELIGIBLE_PREDICATE_SQL}"
)

PREVIEW_ROWS_SQL = (
    "SELECT time, matchId, player_slot, source_file, checkpoint, hero_name, win FROM snapshots "
    "ORDER BY time, matchId, player_slot, source_file LIMIT 20"
)

FEATURE_SET_COLUMNS_SQL = "SELECT " + ", ".join(C.COMPACT_FEATURES) + " FROM snapshots"

ABILITIES_VIEW_SQL = "SELECT " + ", ".join(C.KEY + C.ABILITIES + ["checkpoint"]) + " FROM snapshots"

ITEMS_VIEW_SQL = "SELECT " + ", ".join(C.KEY + C.ITEMS + ["checkpoint"]) + " FROM snapshots"

SPLIT_COLUMN_FAMILIES_SQL = (
    "SELECT " + ", ".join(C.KEY + C.MAIN + ["checkpoint"])
    + f" FROM snapshots WHERE {ELIGIBLE_PREDICATE_SQL}"
)
