"""Runnable jobs: each takes a session and the folder holding the input tables.

Every job reads ``<data_dir>/snapshots.parquet`` (and ``run_grid`` or
``snapshot_csv`` where noted), runs the library operators over the whole
table, and returns a DataFrame with the job's result columns. Jobs that
store tables write them to the session catalog and return what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchscope import columns as C
from matchscope.functions import derived, encoding, metrics
from matchscope.operators import cohorts, outcomes, profiles, shares, slicing, splits
from matchscope.plans import tables as jobs
from matchscope.session import fresh_path
from matchscope.sources.tables import (
    export_csv,
    load_parquet,
    load_snapshots,
    read_exported_csv,
    read_slice,
    read_table,
    save_table,
    table_path,
)

ROW_ID = ["time", "matchId", "player_slot", "source_file"]


def _eligible(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohorts.eligible_snapshots(load_snapshots(spark, data_dir))


def _wide(spark: SparkSession, data_dir: str) -> DataFrame:
    return slicing.wide_progress_slices(_eligible(spark, data_dir))


# Row filters and projections ------------------------------------------------

def row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of eligible snapshot rows, repeats counted."""
    return cohorts.row_count(_eligible(spark, data_dir))


def long_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot rows of matches longer than 1200 s."""
    return cohorts.long_matches(load_snapshots(spark, data_dir)).select(
        *C.KEY, "checkpoint", "source_file", "match_total_duration")


def late_game_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Late-game rows: long matches, past 1200 s, between 70% and 90% progress."""
    return cohorts.late_game(load_snapshots(spark, data_dir)).select(
        *C.KEY, "checkpoint", "source_file", "match_total_duration", "duration_percentage")


def custom_progress_slice(spark: SparkSession, data_dir: str, start_pct: int = 70,
                          width_pct: int = 20) -> DataFrame:
    """Rows whose progress lies strictly inside (start, start + width) percent."""
    return cohorts.custom_slice(load_snapshots(spark, data_dir), start_pct, width_pct).select(
        *C.KEY, "checkpoint", "source_file", "duration_percentage")


def read_checkpoint(spark: SparkSession, data_dir: str, checkpoint: str = "1200") -> DataFrame:
    """All rows of one checkpoint."""
    return cohorts.scan_checkpoint(load_snapshots(spark, data_dir), checkpoint).select(
        *C.KEY, "checkpoint", "source_file", "file_modified")


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first 20 rows in key order."""
    return cohorts.preview(load_snapshots(spark, data_dir), 20, ROW_ID).select(
        *ROW_ID, "checkpoint", "hero_name", "win")


def feature_set_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The compact feature columns of every row."""
    return cohorts.select_feature_set(load_snapshots(spark, data_dir), "compact")


def abilities_view(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohorts.abilities_view(load_snapshots(spark, data_dir))


def items_view(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohorts.items_view(load_snapshots(spark, data_dir))


# Stored tables ---------------------------------------------------------------

def filter_eligible_snapshots(spark: SparkSession, data_dir: str,
                              table: str = "eligible_snapshots") -> DataFrame:
    """Store eligible rows per checkpoint; return the stored rows' identity columns."""
    stored = jobs.filter_eligible(spark, load_snapshots(spark, data_dir), table)
    return stored.select(*C.KEY, "checkpoint", "source_file", "match_total_duration")


def split_column_families(spark: SparkSession, data_dir: str, prefix: str = "snapshot") -> DataFrame:
    """Store the three column families of the eligible rows; return the statistics family."""
    families = jobs.split_families(spark, _eligible(spark, data_dir), prefix)
    return families["stats"].select(*C.KEY, *C.MAIN, "checkpoint")


def build_union_repository(spark: SparkSession, data_dir: str,
                           table: str = "union_repository") -> DataFrame:
    """Store the eligible rows of all checkpoints as one repository table.

    Its number of rows and its first 20 rows are kept beside it, as the tables
    ``<table>_size`` and ``<table>_preview``.
    """
    repo = jobs.build_repository(spark, [load_snapshots(spark, data_dir)], table)
    return read_table(spark, repo.table).select(
        *C.KEY, "checkpoint", "source_file", "match_total_duration")


def save_progress_slices(spark: SparkSession, data_dir: str, table: str = "progress_slices") -> DataFrame:
    """Store the eleven 10-point slices as one table keyed by slice start."""
    stored = jobs.save_slices(spark, _eligible(spark, data_dir), table, slicing.NARROW)
    return stored.select(*C.KEY, *C.MAIN, "checkpoint", "slice_lo")


def save_wide_progress_slices(spark: SparkSession, data_dir: str,
                              table: str = "wide_progress_slices") -> DataFrame:
    """Store the six 20-point slices as one table keyed by slice start."""
    stored = jobs.save_slices(spark, _eligible(spark, data_dir), table, slicing.WIDE)
    return stored.select(*C.KEY, *C.MAIN, "checkpoint", "slice_lo")


def read_stored_slice(spark: SparkSession, data_dir: str, start: int = 70,
                      table: str = "progress_slices_store") -> DataFrame:
    """Build the narrow slice table, then read one slice of long matches from it."""
    jobs.save_slices(spark, _eligible(spark, data_dir), table, slicing.NARROW)
    return read_slice(spark, table, start).select(*C.KEY, *C.MAIN, "checkpoint", "slice_lo")


def read_stored_wide_slice(spark: SparkSession, data_dir: str, start: int = 60,
                           table: str = "wide_progress_slices_store") -> DataFrame:
    """Build the wide slice table, then read one wide slice of long matches from it."""
    jobs.save_slices(spark, _eligible(spark, data_dir), table, slicing.WIDE)
    return read_slice(spark, table, start).select(*C.KEY, *C.MAIN, "checkpoint", "slice_lo")


def dedupe_snapshots(spark: SparkSession, data_dir: str, table: str = "snapshots_latest") -> DataFrame:
    """Store one row per key (its latest version); return the chosen rows' identity columns."""
    stored = jobs.dedupe_to_table(spark, load_snapshots(spark, data_dir), table)
    return stored.select(*C.KEY, "checkpoint", "source_file", "file_modified", "kills", "gold_earned")


def save_training_tables(spark: SparkSession, data_dir: str, prefix: str = "training") -> DataFrame:
    """Store a ready-to-train table per column profile; report the rows that each loses to missing values."""
    from matchscope.plans.training_tables import save_training_tables as save

    return save(spark, _eligible(spark, data_dir), prefix)


def export_long_matches_csv(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Export raw rows of long matches as CSV folders per checkpoint and read them back."""
    target = target or fresh_path(spark, "exports", "long_matches")
    rows = cohorts.long_matches(load_snapshots(spark, data_dir)).select(*C.RAW, "checkpoint")
    export_csv(rows, target)
    back = read_exported_csv(spark, target, rows.schema)
    return back.select(*C.KEY, "checkpoint", "match_total_duration", "kills", "gold_earned")


# Share reports ---------------------------------------------------------------

def win_share_by_checkpoint(spark: SparkSession, data_dir: str) -> DataFrame:
    return shares.share(_eligible(spark, data_dir), ["win"], ["checkpoint"])


def hero_share_by_checkpoint(spark: SparkSession, data_dir: str) -> DataFrame:
    return shares.share(_eligible(spark, data_dir), ["hero_name"], ["checkpoint"])


def hero_win_share_by_checkpoint(spark: SparkSession, data_dir: str) -> DataFrame:
    return shares.hero_outcome_share(_eligible(spark, data_dir), ["checkpoint"])


def win_share_by_wide_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    return shares.share(_wide(spark, data_dir), ["win"], ["slice_lo"])


def hero_share_by_wide_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    return shares.share(_wide(spark, data_dir), ["hero_name"], ["slice_lo"])


def hero_win_share_by_wide_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """In each fifth of a match, the share of eligible snapshots each hero wins and loses."""
    return shares.hero_outcome_share(_wide(spark, data_dir), ["slice_lo"])


def late_game_hero_win_share(spark: SparkSession, data_dir: str) -> DataFrame:
    late = cohorts.late_game(_eligible(spark, data_dir))
    return shares.hero_outcome_share(late, [])


def hero_end_win_rate_by_patch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each hero's final-state win rate per game patch (one row per player and match)."""
    return shares.end_win_rate_by_patch(_eligible(spark, data_dir))


def player_gains_between_checkpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold, experience and scores that each player gained since the snapshot before."""
    return outcomes.player_gains(load_snapshots(spark, data_dir))


def hero_pair_win_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Win rate of every two heroes that played in one team."""
    return outcomes.hero_pairs(load_snapshots(spark, data_dir))


def gold_lead_win_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often the team ahead in gold at each checkpoint wins."""
    return outcomes.gold_leads(load_snapshots(spark, data_dir))


def final_item_win_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Players who hold each item at the end of the match, and their win rate."""
    return outcomes.final_items(load_snapshots(spark, data_dir))


def frequent_item_sets(spark: SparkSession, data_dir: str, table: str = "final_holdings") -> DataFrame:
    """Combinations of items that many players hold together at the end of a match, and how often they win."""
    from matchscope.operators import item_sets

    save_table(item_sets.final_holdings(load_snapshots(spark, data_dir)), table)
    return item_sets.frequent_item_sets(read_table(spark, table))


def hero_skill_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Abilities that each hero's players choose at each upgrade."""
    return outcomes.skill_order(load_snapshots(spark, data_dir))


def hero_win_rate_by_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    return shares.hero_win_rate(_wide(spark, data_dir), ["slice_lo"])


def checkpoint_balance_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Win, hero and hero-outcome shares of every checkpoint, hero reports ordered by hero."""
    rep = shares.balance_report(_eligible(spark, data_dir), ["checkpoint"])
    return rep.orderBy(F.col("report"), *shares.checkpoint_order(), F.col("hero_name"), F.col("win"))


def slice_balance_report(spark: SparkSession, data_dir: str) -> DataFrame:
    rep = shares.balance_report(_wide(spark, data_dir), ["slice_lo"])
    return rep.orderBy("report", "slice_lo", "hero_name", "win")


# Profiles and data quality ---------------------------------------------------

def column_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.column_ranges(load_snapshots(spark, data_dir), C.STATISTICS)


def stat_ranges_by_checkpoint(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.column_ranges(_eligible(spark, data_dir), C.STATISTICS, ["checkpoint"], "statistic")


def approx_stat_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.approx_percentiles(_eligible(spark, data_dir), C.STATISTICS, ["checkpoint"])


def approx_distinct_matches_by_checkpoint(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.approx_distinct(load_snapshots(spark, data_dir), "matchId", ["checkpoint"])


def checkpoint_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.checkpoint_coverage(load_snapshots(spark, data_dir))


def checkpoint_stat_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of every statistic per checkpoint and game version, beside the version before."""
    return profiles.stat_drift(_eligible(spark, data_dir))


def eligibility_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.eligibility_funnel(load_snapshots(spark, data_dir))


def match_integrity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.match_integrity(load_snapshots(spark, data_dir))


def duplicate_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.duplicate_keys(load_snapshots(spark, data_dir))


# Features and encoders -------------------------------------------------------

def derived_ability_features(spark: SparkSession, data_dir: str) -> DataFrame:
    df = derived.add_derived_scores(load_snapshots(spark, data_dir), drop_inputs=False)
    return df.select(*ROW_ID, *derived.DERIVED)


def min_max_scaled(spark: SparkSession, data_dir: str) -> DataFrame:
    df = load_snapshots(spark, data_dir).select(*ROW_ID, *C.STATISTICS)
    return encoding.min_max_scale(df, C.STATISTICS, constant="null")


def hero_dummies(spark: SparkSession, data_dir: str) -> DataFrame:
    df = load_snapshots(spark, data_dir).select(*ROW_ID, "hero_name")
    return encoding.dummy_array(df, "hero_name", "hero_onehot").select(*ROW_ID, "hero_name", "hero_onehot")


def hero_frequency_index(spark: SparkSession, data_dir: str) -> DataFrame:
    return encoding.frequency_index(load_snapshots(spark, data_dir), "hero_name", "hero_index")


def hero_one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    return encoding.hero_one_hot(load_snapshots(spark, data_dir), "hero_name")


def win_label_index(spark: SparkSession, data_dir: str) -> DataFrame:
    return encoding.label_frequency_index(load_snapshots(spark, data_dir), "win", "win_label")


def win_label_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    return encoding.label_encoding(load_snapshots(spark, data_dir), "win", "win_code")


def categorical_slot_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which forest feature slots (time, statistics, patch) are two-valued, and their categories."""
    features = ["time"] + C.FULL_FEATURES
    return encoding.categorical_slots(load_snapshots(spark, data_dir), features, 2)


# Metrics on a fixed stand-in predictor ---------------------------------------

def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.classification_metrics(metrics.rule_based_predictions(_eligible(spark, data_dir)))


def log_loss_score(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.log_loss(metrics.rule_based_predictions(_eligible(spark, data_dir)))


def holdout_r2(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.r2_score(metrics.rule_based_predictions(_eligible(spark, data_dir)))


# Splits ----------------------------------------------------------------------

def hashed_random_split(spark: SparkSession, data_dir: str, train_fraction: float = 0.3,
                        seed: int = 42) -> DataFrame:
    df = load_snapshots(spark, data_dir).select(*ROW_ID)
    return splits.hashed_split(df, train_fraction, seed, ["matchId"])


def exact_size_split(spark: SparkSession, data_dir: str, test_size: float = 0.33, seed: int = 7) -> DataFrame:
    df = load_snapshots(spark, data_dir).select(*ROW_ID)
    return splits.exact_split(df, test_size, seed, ROW_ID)


# Experiment configuration ----------------------------------------------------

def run_grid_check(spark: SparkSession, data_dir: str) -> DataFrame:
    from matchscope.plans.experiments import check_run_grid

    return check_run_grid(load_parquet(spark, data_dir, "run_grid"))


# Feature matrices --------------------------------------------------------------

def forest_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    from matchscope.functions.features import forest_feature_vectors as vectors

    return vectors(_eligible(spark, data_dir), "full")


def network_feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    from matchscope.functions.features import network_features

    return network_features(cohorts.late_game(_eligible(spark, data_dir))).frame


def boost_feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    from matchscope.functions.features import boost_features

    return boost_features(_eligible(spark, data_dir)).frame


def importance_feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    from matchscope.functions.features import importance_features

    return importance_features(_eligible(spark, data_dir)).frame


# Experiments -------------------------------------------------------------------

def _grid(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_parquet(spark, data_dir, "run_grid")


def forest_single_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metrics of one forest on all eligible rows; the fitted model is kept as ``forest_model`` in the warehouse."""
    from matchscope.plans import experiments as X

    return X.forest_single(spark, load_snapshots(spark, data_dir), _grid(spark, data_dir),
                           model_path=table_path(spark, "forest_model"))


def score_new_deliveries(spark: SparkSession, data_dir: str, model: str = "delivery_forest") -> DataFrame:
    """Chance of a win for every delivered snapshot of an eligible player, from a stored forest.

    The forest of all eligible stored rows is fitted and kept as ``model`` in
    the warehouse; the deliveries are scored by what is loaded from there.
    """
    from matchscope.plans import experiments as X
    from matchscope.plans.scoring import predict_outcomes, without_forecast
    from matchscope.sources.delivery import loaded_rows, parse_lines

    path = table_path(spark, model)
    fit = X.forest_single(spark, load_snapshots(spark, data_dir), _grid(spark, data_dir), model_path=path).first()
    rows = cohorts.eligible_snapshots(loaded_rows(parse_lines(load_parquet(spark, data_dir, "snapshot_csv"))))
    scored = predict_outcomes(rows, path) if fit["status"] == "ok" else without_forecast(rows)
    return scored.select("source_file", "source_line", *C.KEY, "win_probability", "predicted_win")


def match_winner_forecast(spark: SparkSession, data_dir: str, table: str = "winner_forecasts") -> DataFrame:
    """Which team wins, forecast at every checkpoint of the newest game version's matches.

    The forecasts are stored, and their accuracy and log loss per checkpoint
    as ``<table>_quality``.
    """
    from matchscope.plans import forecasts as W

    save_table(W.team_leads(load_snapshots(spark, data_dir)), f"{table}_leads")
    save_table(W.forecast_winners(read_table(spark, f"{table}_leads")), table)
    save_table(W.forecast_quality(read_table(spark, table)), f"{table}_quality")
    return read_table(spark, table)


def forest_by_checkpoint(spark: SparkSession, data_dir: str) -> DataFrame:
    from matchscope.plans import experiments as X

    return X.forest_by_checkpoint(spark, load_snapshots(spark, data_dir), _grid(spark, data_dir))


def forest_by_wide_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    from matchscope.plans import experiments as X

    return X.forest_by_wide_slice(spark, load_snapshots(spark, data_dir), _grid(spark, data_dir))


def forest_feature_importance_by_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which features decide the forest of each 20-point slice: early against late in the match."""
    from matchscope.plans import experiments as X

    return X.forest_importance_by_wide_slice(spark, load_snapshots(spark, data_dir), _grid(spark, data_dir))


def forest_slice_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    from matchscope.plans import experiments as X

    return X.forest_grid(spark, load_snapshots(spark, data_dir), _grid(spark, data_dir))


def forest_match_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    from matchscope.plans import experiments as X

    return X.forest_match_holdout(spark, load_snapshots(spark, data_dir))


def accuracy_by_progress_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    from matchscope.plans import experiments as X

    return X.accuracy_by_progress_slice(spark, load_snapshots(spark, data_dir))


def network_late_game(spark: SparkSession, data_dir: str) -> DataFrame:
    from matchscope.plans import experiments as X

    cfg = _grid(spark, data_dir).where(F.col("experiment") == "network_late_game").first()
    test_size = round(1.0 - cfg["train_fraction"], 10) if cfg else 0.30
    seed = int(cfg["seed"]) if cfg and cfg["seed"] is not None else 42
    return X.network_late_game(spark, load_snapshots(spark, data_dir), test_size, seed)


def boosted_trees_experiment(spark: SparkSession, data_dir: str) -> DataFrame:
    from matchscope.plans import experiments as X

    cfg = _grid(spark, data_dir).where(F.col("experiment") == "boosted_trees").first()
    test_size = round(1.0 - cfg["train_fraction"], 10) if cfg else 0.33
    seed = int(cfg["seed"]) if cfg and cfg["seed"] is not None else 7
    return X.boosted_trees_experiment(spark, load_snapshots(spark, data_dir), test_size, seed)


def model_comparison_late_game(spark: SparkSession, data_dir: str) -> DataFrame:
    from matchscope.plans import experiments as X

    return X.model_comparison_late_game(spark, load_snapshots(spark, data_dir))


def network_feature_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    from matchscope.plans import experiments as X

    return X.network_feature_ablation(spark, load_snapshots(spark, data_dir))


def importance_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features by importance; the hold-out R² of the forest goes to the table ``importance_holdout``."""
    from matchscope.plans import experiments as X

    result = X.importance_ranking(spark, load_snapshots(spark, data_dir))
    save_table(spark.createDataFrame([(result.holdout_r2,)], "holdout_r2 double"), "importance_holdout")
    return result.ranking


def hero_patch_association(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cramér's V between hero pick and game patch among eligible snapshots."""
    from matchscope.operators.association import cramers_v

    return cramers_v(_eligible(spark, data_dir), "hero_name", "patch")


def association_nominal_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cramér's V between every two of hero, patch, ability-upgrade slots and item slots."""
    from matchscope.operators.nominal import nominal_associations

    return nominal_associations(_eligible(spark, data_dir))


def association_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    from matchscope.operators.association import reduced_frame_associations

    return reduced_frame_associations(_eligible(spark, data_dir))


# CSV deliveries ----------------------------------------------------------------

def ingest_checkpoint_csv(spark: SparkSession, data_dir: str, table: str = "delivered_snapshots") -> DataFrame:
    """Parse the delivered CSV lines into a typed table partitioned by checkpoint."""
    from matchscope.sources.ingest import ingest_deliveries

    stored = ingest_deliveries(spark, load_parquet(spark, data_dir, "snapshot_csv"), table,
                               quarantine_table=f"{table}_quarantine")
    return read_table(spark, stored.table).select(*INGEST_COLUMNS)


def inferred_types_by_folder(spark: SparkSession, data_dir: str, prefix: str = "inferred") -> DataFrame:
    """Store each delivered checkpoint folder with types found from its values; return those types."""
    from matchscope.sources.inference import store_inferred_folders

    return store_inferred_folders(spark, load_parquet(spark, data_dir, "snapshot_csv"), prefix)


def validate_csv_deliveries(spark: SparkSession, data_dir: str,
                            quarantine_table: str = "delivery_quarantine") -> DataFrame:
    """Quarantine every delivered line that cannot be loaded, with its reason."""
    from matchscope.sources.ingest import validate_deliveries

    stored = validate_deliveries(spark, load_parquet(spark, data_dir, "snapshot_csv"), quarantine_table)
    return read_table(spark, stored.quarantine_table)


INGEST_COLUMNS = [
    "source_file", "source_line", "checkpoint", "time", "matchId", "player_slot", "hero_name",
    "kills", "deaths", "gold_earned", "xp_earned", "gold_spent", "patch", "win",
    "match_total_duration", "duration_percentage", "upgraded_ability_0", "upgraded_ability_30",
    "item_0", "item_neutral", "human_players", "leaver_status",
]


def upsert_redelivered_snapshots(spark: SparkSession, data_dir: str, table: str = "snapshot_store") -> DataFrame:
    """Load the snapshot table into a keyed store, then merge the re-delivered CSV rows into it.

    Key: (checkpoint, time, matchId, player_slot). A parsed CSV row beats any
    stored export (greatest path, then line); otherwise the latest written
    export wins, ties to the greatest file name.
    """
    from matchscope.sources.delivery import loaded_rows, parse_lines
    from matchscope.sources.merge import delivered_first, load_store, merge_latest

    key = ["checkpoint", "time", "matchId", "player_slot"]
    order = delivered_first()
    snapshots = load_snapshots(spark, data_dir).withColumn("source_line", F.lit(None).cast("int"))
    load_store(spark, table, snapshots, key, order, quarantine_table=f"{table}_quarantine")
    parsed = loaded_rows(parse_lines(load_parquet(spark, data_dir, "snapshot_csv")))
    updates = parsed.withColumn("file_modified", F.lit(None).cast("timestamp")).select(*snapshots.columns)
    merge_latest(spark, table, updates, key, order, quarantine_table=f"{table}_quarantine")
    return read_table(spark, table).select(*key, "source_file", "file_modified", "kills", "deaths",
                                     "gold_earned", "xp_earned")


def redelivery_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which stored values the delivered CSV rows would overwrite, column by column; nothing is merged."""
    from matchscope.operators.changes import delivery_changes
    from matchscope.sources.delivery import loaded_rows, parse_lines

    delivered = loaded_rows(parse_lines(load_parquet(spark, data_dir, "snapshot_csv")))
    return delivery_changes(load_snapshots(spark, data_dir), delivered)


def refresh_after_delivery(spark: SparkSession, data_dir: str, name: str = "live") -> DataFrame:
    """Merge the delivered CSV rows into the stored snapshots and bring all derived tables and reports up to date."""
    from matchscope.plans.refresh import LiveTables

    tables = LiveTables(spark, name)
    tables.create(load_snapshots(spark, data_dir))
    return tables.deliver(load_parquet(spark, data_dir, "snapshot_csv"))
