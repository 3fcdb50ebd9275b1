"""Forecast the winning team of a running match from all ten players together.

Each statistic becomes one figure per match and checkpoint: how far the first
team is ahead of the second, relative to both. A logistic regression on these
leads is trained on older game versions and tested on the newest one.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchscope import columns as C
from matchscope.functions.features import is_finite
from matchscope.functions.metrics import EPS
from matchscope.operators.outcomes import FIRST_TEAM, SECOND_TEAM, latest_by_match


def team_leads(snapshots: DataFrame) -> DataFrame:
    """One row per match and checkpoint with ten sound rows: ``leads``, ``first_team_won`` and ``version``.

    Sound means one eligible row for each of the ten slots, and one team of
    winners. A lead lies between -1 and 1; it is 0 where a statistic is missing
    for a whole team. ``version`` is the greatest patch among all running
    snapshots of the match; matches without one are left out. Final snapshots
    are not used.
    """
    first = F.col("player_slot").isin(FIRST_TEAM)
    sound = F.col("eligible") & (first | F.col("player_slot").isin(SECOND_TEAM)) & F.col("win").isin(0, 1)
    rows = latest_by_match(snapshots, ["checkpoint", "win", "patch", *C.STATISTICS]).where("checkpoint <> 'END'")
    means = [F.avg(F.when(side & is_finite(c), F.col(c))).alias(f"{team}_{c}")
             for c in C.STATISTICS for team, side in (("first", first), ("second", ~first))]
    matches = rows.groupBy("matchId", "checkpoint").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(sound).alias("sound"),
        F.size(F.collect_set("player_slot")).alias("slots"), F.max("patch").alias("patch"),
        F.count_if(first & (F.col("win") == 1)).alias("first_wins"),
        F.count_if(~first & (F.col("win") == 1)).alias("second_wins"), *means)

    def lead(name: str):
        a, b = F.col(f"first_{name}"), F.col(f"second_{name}")
        return F.coalesce(F.try_divide(a - b, F.abs(a) + F.abs(b)), F.lit(0.0))

    version = F.max("patch").over(Window.partitionBy("matchId"))
    return matches.withColumn("version", version).where(
        "rows = 10 AND sound = 10 AND slots = 10 AND abs(first_wins - second_wins) = 5 AND version IS NOT NULL"
    ).select("matchId", "checkpoint", "version", (F.col("first_wins") == 5).cast("int").alias("first_team_won"),
             F.array(*[lead(c) for c in C.STATISTICS]).alias("leads"))


def forecast_winners(leads: DataFrame, regularisation: float = 0.01) -> DataFrame:
    """Chance of a first-team win for the matches of the newest version, learnt from all others.

    ``leads`` (as from :func:`team_leads`) is read several times, so pass a
    stored table. The chance is NULL throughout if no other match exists or
    the same side won them all.
    """
    newest = leads.agg(F.max("version")).first()[0]
    rows = leads.withColumn("features", array_to_vector("leads"))
    older, tested = rows.where(F.col("version") < F.lit(newest)), rows.where(F.col("version") == F.lit(newest))
    outcomes = older.agg(F.min("first_team_won"), F.max("first_team_won")).first()
    keys = ["matchId", "checkpoint", "first_team_won"]
    if outcomes[0] == outcomes[1]:
        return tested.select(*keys, F.lit(None).cast("double").alias("win_probability"))
    model = LogisticRegression(labelCol="first_team_won", regParam=regularisation).fit(older)
    return model.transform(tested).select(*keys, vector_to_array("probability")[1].alias("win_probability"))


def forecast_quality(forecasts: DataFrame) -> DataFrame:
    """Per checkpoint: matches, accuracy, log loss, and the accuracy of always naming the commoner winner.

    Accuracy and log loss are NULL where there are no forecasts.
    """
    won, p = F.col("first_team_won"), F.col("win_probability")
    truth = F.when(won == 1, p).otherwise(1 - p)
    return forecasts.groupBy("checkpoint").agg(
        F.count(F.lit(1)).alias("matches"),
        F.avg(((p > 0.5) == (won == 1)).cast("int")).alias("accuracy"),
        F.avg(-F.log(F.greatest(truth, F.lit(EPS)))).alias("log_loss"),
        F.greatest(F.avg(won), 1 - F.avg(won)).alias("commoner_outcome"))
