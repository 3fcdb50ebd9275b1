"""Column by column, how delivered rows differ from the stored rows of the same key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from matchscope import columns as C
from matchscope.sources.delivery import PARSED_SQL
from matchscope.sources.merge import best_per_key

_VERSION_KEY = ["checkpoint", *C.KEY]
COMPARED = [c for c in C.RAW if c not in C.KEY]


def _differences(name: str) -> Column:
    old, new = F.col(f"stored.{name}"), F.col(f"delivered.{name}")
    mean = F.lit(None).cast("double")
    if not isinstance(C.RAW_TYPES[name], T.StringType):
        a, b = old.cast("double"), new.cast("double")
        mean = F.avg(F.when(~F.isnan(a) & ~F.isnan(b), b - a))
    return F.struct(
        F.lit(name).alias("column"),
        F.count(F.lit(1)).alias("compared"),
        F.count_if(old != new).alias("changed"),
        F.count_if(old.isNull() & new.isNotNull()).alias("filled"),
        F.count_if(old.isNotNull() & new.isNull()).alias("emptied"),
        mean.alias("mean_change"),
    )


def delivery_changes(snapshots: DataFrame, delivered: DataFrame) -> DataFrame:
    """What merging ``delivered`` (rows of ``loaded_rows``) would overwrite in ``snapshots``.

    One row per raw column outside the key: keys that both sides have, values
    that change, are filled in or are emptied, and the mean change of numbers.
    NaN equals NaN and takes no part in means. Only the stored rows of
    delivered keys are ranked by version, so the cost beyond one scan follows
    the size of the delivery.
    """
    newest = best_per_key(delivered, _VERSION_KEY, [F.col("source_file").desc(), F.col("source_line").desc()])
    known = snapshots.join(delivered.select(*_VERSION_KEY).distinct(), _VERSION_KEY, "left_semi")
    latest = best_per_key(known, _VERSION_KEY, [F.col("file_modified").desc_nulls_last(), F.col("source_file").desc()])
    stored, new = (
        rows.select(*_VERSION_KEY, F.struct(*COMPARED).alias(side))
        for rows, side in ((latest, "stored"), (newest, "delivered"))
    )
    totals = stored.join(new, _VERSION_KEY).agg(F.array(*[_differences(c) for c in COMPARED]).alias("columns"))
    return totals.select(F.inline("columns"))


def _differences_sql(name: str) -> str:
    old, new = f's."{name}"', f'd."{name}"'
    mean = "CAST(NULL AS DOUBLE)"
    if not isinstance(C.RAW_TYPES[name], T.StringType):
        a, b = f"CAST({old} AS DOUBLE)", f"CAST({new} AS DOUBLE)"
        mean = f"avg({b} - {a}) FILTER (WHERE NOT isnan({a}) AND NOT isnan({b}))"
    return (
        f"SELECT '{name}' AS \"column\", count(*) AS compared, count(*) FILTER (WHERE {old} <> {new}) AS changed, "
        f"count(*) FILTER (WHERE {old} IS NULL AND {new} IS NOT NULL) AS filled, "
        f"count(*) FILTER (WHERE {old} IS NOT NULL AND {new} IS NULL) AS emptied, {mean} AS mean_change FROM both_sides"
    )


DELIVERY_CHANGES_SQL = (
    PARSED_SQL + ", loaded AS (SELECT *, string_split(path, '/')[-2] AS checkpoint FROM r "
    "WHERE line_no <> 0 AND reason IS NULL), "
    "new_rows AS (SELECT * FROM loaded QUALIFY row_number() OVER (PARTITION BY checkpoint, time, matchId, player_slot "
    "ORDER BY path DESC, line_no DESC) = 1), "
    "old_rows AS (SELECT * FROM snapshots QUALIFY row_number() OVER (PARTITION BY checkpoint, time, matchId, "
    "player_slot ORDER BY file_modified DESC NULLS LAST, source_file DESC NULLS LAST) = 1), "
    "both_sides AS MATERIALIZED (SELECT s, d FROM old_rows s JOIN new_rows d ON s.checkpoint = d.checkpoint "
    "AND s.time = d.time AND s.matchId = d.matchId AND s.player_slot = d.player_slot) "
    + " UNION ALL ".join(_differences_sql(c) for c in COMPARED)
)
