"""Ready-to-train tables: the columns of a named profile, complete rows only."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchscope import columns as C
from matchscope.functions.features import complete_rows
from matchscope.operators.cohorts import ELIGIBLE_PREDICATE_SQL, exclude_columns
from matchscope.sources.tables import read_table, save_table

PROFILES = ["forest", "network", "explore", "boost"]
REPORT = "profile string, n_columns int, n_rows bigint, n_complete bigint, wins bigint"


def save_training_tables(spark: SparkSession, eligible: DataFrame, prefix: str,
                         profiles: list[str] = PROFILES) -> DataFrame:
    """Replace the table ``<prefix>_<profile>`` of each profile; returns what each kept and lost.

    A profile's columns are the row key and the main columns without those it
    drops. Rows with NULL or NaN in any of them are left out. Written rows are
    counted in the stored tables, which takes one column of each.
    (``DataFrame.observe`` would count them on the way, but a session that has
    used it can no longer send fitted forests to its executors.)
    """
    n_rows = eligible.count()
    report = []
    for profile in profiles:
        rows = exclude_columns(eligible.select(*C.KEY, *C.MAIN), profile)
        stored = read_table(spark, save_table(complete_rows(rows, rows.columns), f"{prefix}_{profile}"))
        kept = stored.agg(F.count(F.lit(1)), F.count_if(F.col("win") == 1)).first()
        report.append((profile, len(rows.columns), n_rows, *kept))
    return spark.createDataFrame(report, REPORT)


def _profile_sql(profile: str) -> str:
    kept = [c for c in C.KEY + C.MAIN if c not in C.DROP_PROFILES[profile]]
    complete = " AND ".join(f"{c} IS NOT NULL" if c == "hero_name" else
                            f"{c} IS NOT NULL AND NOT isnan(CAST({c} AS DOUBLE))" for c in kept)
    return (
        f"SELECT '{profile}' AS profile, {len(kept)} AS n_columns, count(*) AS n_rows, "
        f"count(*) FILTER (WHERE {complete}) AS n_complete, "
        f"count(*) FILTER (WHERE {complete} AND win = 1) AS wins FROM snapshots WHERE {ELIGIBLE_PREDICATE_SQL}"
    )


TRAINING_TABLES_SQL = " UNION ALL ".join(_profile_sql(p) for p in PROFILES)
