"""Feature recipes of the modelling experiments.

* Forest vectors: time, hero one-hot (frequency index, last hero dropped),
  then the statistics; label = win indexed by frequency. Built from Spark ML
  stages so the vector carries attribute metadata for the tree learners.
* Dense matrices (network, boosted trees, importance): numeric columns
  (optionally min-max scaled over the selected rows, a constant column
  becoming 0) and one indicator per hero, all ordered by name in byte order.

Only encoder state reaches the driver: column ranges and the hero
vocabulary, both bounded by the column count and the roster.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchscope import columns as C
from matchscope.functions.derived import DERIVED, REPLACED, add_derived_scores
from matchscope.functions.encoding import fit_ranges, hero_vocabulary, indicator_columns, scaled

ID_COLS = ["time", "matchId", "player_slot", "source_file"]


def is_finite(c: str) -> Column:
    """Neither NULL nor NaN."""
    col = F.col(c)
    return col.isNotNull() & ~F.isnan(col.cast("double"))


def complete_rows(df: DataFrame, cols: list[str]) -> DataFrame:
    """Rows with no NULL (and no NaN) in any of ``cols``; repeats stay."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & (is_finite(c) if c != "hero_name" else F.col(c).isNotNull())
    return df.where(cond)


# Forest vectors ---------------------------------------------------------------

def forest_stat_columns(feature_set: str = "full") -> list[str]:
    return C.FULL_FEATURES if feature_set == "full" else C.COMPACT_FEATURES


def forest_pipeline(stat_cols: list[str], hero_col: str = "hero_name", label_col: str = "win") -> Pipeline:
    """Hero index (by frequency, ties by name) → one-hot with the last hero dropped →
    one vector of time, hero and statistics; label indexed by frequency."""
    return Pipeline(stages=[
        # Both vocabularies come from one pass over the data.
        StringIndexer(inputCols=[hero_col, label_col], outputCols=["hero_index", "label"],
                      stringOrderType="frequencyDesc"),
        OneHotEncoder(inputCols=["hero_index"], outputCols=["hero_vector"], dropLast=True),
        VectorAssembler(inputCols=["time", "hero_vector", *stat_cols], outputCol="features"),
    ])


def forest_inputs(df: DataFrame, feature_set: str = "full") -> DataFrame:
    """Rows the forest recipe can use: all of time, hero, win and the statistics present."""
    stats = forest_stat_columns(feature_set)
    return complete_rows(df, ["time", "hero_name", "win", *stats])


def fit_forest_features(df: DataFrame, feature_set: str = "full") -> tuple[PipelineModel, DataFrame]:
    """Fit the forest encoders on ``df`` (already cleaned) and return the model and vectors.

    With a single hero the one-hot block has no element (H - 1 = 0), so the
    vector is time and the statistics alone.
    """
    stats = forest_stat_columns(feature_set)
    pipeline = forest_pipeline(stats)
    indexer = pipeline.getStages()[0].fit(df)
    if len(indexer.labelsArray[0]) < 2:
        assembler = VectorAssembler(inputCols=["time", *stats], outputCol="features")
        model = PipelineModel(stages=[indexer, assembler])
    else:
        model = Pipeline(stages=pipeline.getStages()[1:]).fit(indexer.transform(df))
        model = PipelineModel(stages=[indexer, *model.stages])
    return model, model.transform(df)


def forest_feature_vectors(df: DataFrame, feature_set: str = "full") -> DataFrame:
    """Feature arrays and labels of the forest recipe, one row per usable row."""
    clean = forest_inputs(df, feature_set)
    _, vec = fit_forest_features(clean, feature_set)
    return vec.select(*ID_COLS, vector_to_array("features").alias("features"), F.col("label").cast("double"))


# Dense matrices -----------------------------------------------------------------

def _numeric_columns(exclude: list[str], derive: bool) -> list[str]:
    base = ["time"] + [c for c in C.MAIN if c not in exclude]
    if derive:
        base = [c for c in base if c not in REPLACED] + DERIVED
    return base


NETWORK_NUMERIC = _numeric_columns(["hero_name", "patch", "win"], derive=True)
BOOST_NUMERIC = _numeric_columns(
    ["hero_name", "patch", "win", "gold_earned", "xp_earned", "gold_spent", "hero_damage",
     "hero_healing", "duration_percentage", "total_strength", "total_agility", "total_intellect"],
    derive=True)
IMPORTANCE_NUMERIC = _numeric_columns(["hero_name", "win"], derive=False)


@dataclass
class FeatureMatrix:
    """Rows with ``features`` (array<double>) and ``label``, and the feature names in order."""
    frame: DataFrame
    names: list[str]
    heroes: list[str]

    def vectors(self) -> DataFrame:
        return self.frame.withColumn("features", array_to_vector("features"))


def dense_matrix(selected: DataFrame, numeric: list[str], scale: bool,
                 label_col: str = "win") -> FeatureMatrix:
    """Numeric columns (scaled or not) plus hero indicators, ordered by name in byte order.

    Ranges and vocabulary come from all selected rows; rows with a NULL or NaN
    feature or a NULL label are left out afterwards.
    """
    heroes = hero_vocabulary(selected, "hero_name")
    if scale:
        ranges = fit_ranges(selected, numeric)
        values = {c: scaled(c, *ranges[c], constant="zero") for c in numeric}
    else:
        values = {c: F.col(c).cast("double") for c in numeric}
    values.update({h: v.cast("double") for h, v in indicator_columns("hero_name", heroes).items()})
    names = sorted(values, key=lambda s: s.encode("utf-8"))
    arr = F.array(*[values[n] for n in names])
    out = selected.select(*ID_COLS, arr.alias("features"), F.col(label_col).cast("double").alias("label"))
    out = out.where(F.col("label").isNotNull()
                    & ~F.exists("features", lambda x: x.isNull() | F.isnan(x)))
    return FeatureMatrix(out, names, heroes)


def network_features(selected: DataFrame) -> FeatureMatrix:
    """Derived scores, min-max scaling and hero indicators (39 + H features)."""
    return dense_matrix(add_derived_scores(selected), NETWORK_NUMERIC, scale=True)


def boost_features(selected: DataFrame) -> FeatureMatrix:
    """Reduced statistics with derived scores, scaled, plus hero indicators (30 + H)."""
    return dense_matrix(add_derived_scores(selected), BOOST_NUMERIC, scale=True)


def importance_features(selected: DataFrame) -> FeatureMatrix:
    """All statistics and match columns, unscaled, plus hero indicators (53 + H)."""
    return dense_matrix(selected, IMPORTANCE_NUMERIC, scale=False)


# Equivalent SQL (DuckDB dialect).

_ELIGIBLE_SQL = (
    "SELECT * FROM snapshots WHERE human_players = 10 AND lobby_type IN (0, 2, 5, 6, 7) "
    "AND game_mode IN (1, 2, 4, 12, 13, 14, 16, 22) AND leaver_status = 0 AND match_total_duration > 1200"
)
_LATE_SQL = (
    f"SELECT * FROM ({_ELIGIBLE_SQL}) WHERE time > 1200 AND duration_percentage > CAST(0.7 AS DOUBLE) "
    "AND duration_percentage < CAST(0.9 AS DOUBLE) AND NOT isnan(duration_percentage)"
)
_DERIVED_SQL = {
    "result_ability_manacost": "ability_manacost * (1.0 - manacost_reduction / 100.0)",
    "result_cooldown": "average_cooldown * (1.0 - cooldown_reduction / 100.0)",
    "result_damage": "average_damage + bonus_damage",
    "result_ability_offensive": "ability_damage + ability_adds + ability_debuff",
    "result_ability_crowd_control": "ability_stun + ability_silence + ability_other_cc + ability_slow",
    "result_ability_support": "ability_healing + ability_buff + ability_evasion",
    "result_sentries": "CAST(observer_wards_placed AS BIGINT) + sentry_wards_placed + wards_purchased + wards_destroyed",
}


def _fin(c: str) -> str:
    return f"CASE WHEN isnan(CAST({c} AS DOUBLE)) THEN NULL ELSE CAST({c} AS DOUBLE) END"


def _dense_sql(selected: str, numeric: list[str], scale: bool, derive: bool) -> str:
    derived = (", " + ", ".join(f"{e} AS {n}" for n, e in _DERIVED_SQL.items())) if derive else ""
    base = f"SELECT *{derived} FROM ({selected})"
    if scale:
        ranges = ", ".join(f"min({_fin(c)}) AS lo_{c}, max({_fin(c)}) AS hi_{c}" for c in numeric)
        values = [
            f"{{'n': '{c}', 'v': CASE WHEN hi_{c} IS NULL OR hi_{c} = lo_{c} THEN "
            f"CASE WHEN {_fin(c)} IS NULL THEN NULL ELSE 0.0 END "
            f"ELSE ({_fin(c)} - lo_{c}) / (hi_{c} - lo_{c}) END}}"
            for c in numeric
        ]
        source = f"(SELECT * FROM s, (SELECT {ranges} FROM s))"
    else:
        values = [f"{{'n': '{c}', 'v': CAST({c} AS DOUBLE)}}" for c in numeric]
        source = "s"
    heroes = ("list_transform((SELECT list(DISTINCT hero_name) FROM s WHERE hero_name IS NOT NULL), "
              "lambda h: {'n': h, 'v': CASE WHEN hero_name = h THEN 1.0 ELSE 0.0 END})")
    pairs = f"list_concat([{', '.join(values)}], {heroes})"
    return (
        f"WITH s AS ({base}), m AS (SELECT time, matchId, player_slot, source_file, "
        f"list_transform(list_sort({pairs}), lambda x: x.v) AS features, CAST(win AS DOUBLE) AS label "
        f"FROM {source}) SELECT * FROM m WHERE label IS NOT NULL "
        "AND NOT list_bool_or(list_transform(features, lambda x: x IS NULL OR isnan(x)))"
    )


NETWORK_FEATURE_MATRIX_SQL = _dense_sql(_LATE_SQL, NETWORK_NUMERIC, scale=True, derive=True)
BOOST_FEATURE_MATRIX_SQL = _dense_sql(_ELIGIBLE_SQL, BOOST_NUMERIC, scale=True, derive=True)
IMPORTANCE_FEATURE_MATRIX_SQL = _dense_sql(_ELIGIBLE_SQL, IMPORTANCE_NUMERIC, scale=False, derive=False)

_FOREST_COLS = ["time", "hero_name", "win", *C.FULL_FEATURES]
FOREST_FEATURE_VECTORS_SQL = (
    f"WITH s AS (SELECT * FROM ({_ELIGIBLE_SQL}) WHERE "
    + " AND ".join(f"{c} IS NOT NULL" if c == "hero_name" else f"{_fin(c)} IS NOT NULL" for c in _FOREST_COLS)
    + "), h AS (SELECT hero_name, row_number() OVER (ORDER BY count(*) DESC, hero_name) - 1 AS idx "
    "FROM s GROUP BY hero_name), n AS (SELECT count(*) AS heroes FROM h), "
    "w AS (SELECT win, row_number() OVER (ORDER BY count(*) DESC, CAST(win AS VARCHAR)) - 1 AS lab "
    "FROM s GROUP BY win) "
    "SELECT s.time, s.matchId, s.player_slot, s.source_file, "
    "list_concat([CAST(s.time AS DOUBLE)], "
    "list_transform(range(n.heroes - 1), lambda i: CASE WHEN h.idx = i THEN 1.0 ELSE 0.0 END), ["
    + ", ".join(f"CAST(s.{c} AS DOUBLE)" for c in C.FULL_FEATURES)
    + "]) AS features, CAST(w.lab AS DOUBLE) AS label FROM s JOIN h USING (hero_name) JOIN w USING (win), n"
)
