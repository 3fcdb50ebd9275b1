"""Column families of the player-snapshot table and the rules that use them.

A snapshot is one player's statistics at one checkpoint of one match. The raw
table has 111 columns (key, main, ability upgrades, inventory, eligibility);
loaders add ``checkpoint``, ``source_file`` and ``file_modified``.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Export folders: every 300 s of game clock up to 6000 s, plus the final state.
CHECKPOINTS = [str(300 * i) for i in range(1, 21)] + ["END"]

# Row key of a snapshot. Named, but not unique in the raw exports.
KEY = ["time", "matchId", "player_slot"]

# Main columns, in export order: hero, 49 statistics, patch, label and match
# progress columns.
MAIN = [
    "hero_name",
    "level", "kills", "deaths", "assists", "last_hits", "denies",
    "hero_damage", "hero_healing",
    "gold_earned", "gold_per_min", "gold_spent", "xp_earned", "xp_per_min",
    "observer_wards_placed", "sentry_wards_placed", "wards_purchased", "wards_destroyed",
    "ability_adds", "ability_buff", "ability_damage", "ability_debuff", "ability_healing",
    "ability_other_cc", "ability_silence", "ability_slow", "ability_stun",
    "ability_skill_enhancement",
    "total_strength", "total_agility", "total_intellect",
    "average_damage", "bonus_damage", "health", "health_regen", "magic_resist", "armor",
    "movement_speed", "attack_speed", "mana", "mana_regen", "spell_amplify",
    "patch", "win", "match_total_duration",
    "ability_aghanim", "ability_evasion", "ability_manacost", "average_cooldown",
    "manacost_reduction", "cooldown_reduction", "status_resistance", "evasion",
    "duration_percentage",
]

# Columns of MAIN that are not per-player statistics.
_NON_STATISTICS = {"hero_name", "patch", "win", "match_total_duration", "duration_percentage"}

# The 49 numeric statistics, in MAIN order.
STATISTICS = [c for c in MAIN if c not in _NON_STATISTICS]

# Integer-typed statistics; the other statistics are doubles.
INT_STATISTICS = [
    "level", "kills", "deaths", "assists", "last_hits", "denies", "hero_damage",
    "hero_healing", "observer_wards_placed", "sentry_wards_placed", "wards_purchased",
    "wards_destroyed",
]

# Full feature list: the 49 statistics and patch, patch after spell_amplify.
FULL_FEATURES = [c for c in MAIN if c in set(STATISTICS) | {"patch"}]

# Ability-score columns that the compact feature list leaves out.
ABILITY_SCORES = [
    "ability_adds", "ability_buff", "ability_damage", "ability_debuff", "ability_healing",
    "ability_other_cc", "ability_silence", "ability_slow", "ability_stun",
    "ability_skill_enhancement", "ability_aghanim", "ability_evasion", "ability_manacost",
]

# Compact feature list (37): the full list without the ability scores.
COMPACT_FEATURES = [c for c in FULL_FEATURES if c not in ABILITY_SCORES]

# Statistics without the running totals (46).
NO_TOTAL_STATISTICS = [
    c for c in STATISTICS if c not in ("gold_earned", "gold_spent", "xp_earned")
]

FEATURE_SETS = {
    "full": FULL_FEATURES,
    "compact": COMPACT_FEATURES,
    "numeric": STATISTICS,
    "no_totals": NO_TOTAL_STATISTICS,
}

# Ability or talent picked at each level gained.
ABILITIES = [f"upgraded_ability_{i}" for i in range(31)]

# Inventory slots.
ITEMS = (
    [f"item_{i}" for i in range(6)]
    + [f"backpack_{i}" for i in range(3)]
    + [f"additional_{i}" for i in range(6)]
    + [f"additional_backpack_{i}" for i in range(3)]
    + ["item_neutral"]
)

# Match-level columns that decide eligibility.
ELIGIBILITY = ["human_players", "lobby_type", "game_mode", "leaver_status"]

# Eligibility rules: ten human players, a ranked or public lobby, a standard
# game mode, no leaver, and a match longer than twenty minutes.
HUMAN_PLAYERS = 10
LOBBY_TYPES = [0, 2, 5, 6, 7]
GAME_MODES = [1, 2, 4, 12, 13, 14, 16, 22]
LEAVER_STATUS = 0
MIN_DURATION = 1200

# The 111 raw columns in the standard export order.
RAW = KEY + MAIN + ABILITIES + ITEMS + ELIGIBILITY

# Columns the loaders add to every raw row.
LOAD_TAGS = ["checkpoint", "source_file", "file_modified"]

# Stored snapshot table: 114 columns.
SNAPSHOT = RAW + LOAD_TAGS

# Column drops used by the modelling recipes.
DROP_PROFILES = {
    "forest": ["matchId", "player_slot"],
    "importance": ["matchId", "player_slot"] + ITEMS + ABILITIES,
    "network": ["matchId", "player_slot", "patch"],
    "explore": [
        "matchId", "player_slot", "patch", "gold_earned", "xp_earned", "gold_spent",
        "hero_damage", "hero_healing", "duration_percentage",
    ],
    "boost": [
        "matchId", "player_slot", "patch", "gold_earned", "xp_earned", "gold_spent",
        "hero_damage", "hero_healing", "duration_percentage",
        "total_strength", "total_agility", "total_intellect",
    ],
    "no_hero": ["hero_name"],
    "no_attributes": ["total_strength", "total_agility", "total_intellect"],
    "no_scoreboard": [
        "kills", "deaths", "assists", "gold_per_min", "xp_per_min", "last_hits", "denies",
    ],
}


def _raw_type(name: str) -> T.DataType:
    if name == "matchId":
        return T.LongType()
    if name in ("time", "player_slot", "patch", "win", "match_total_duration") or name in ELIGIBILITY:
        return T.IntegerType()
    if name in INT_STATISTICS:
        return T.IntegerType()
    if name in STATISTICS or name == "duration_percentage":
        return T.DoubleType()
    return T.StringType()


# Declared types of the raw export columns.
RAW_TYPES: dict[str, T.DataType] = {c: _raw_type(c) for c in RAW}

RAW_SCHEMA = T.StructType([T.StructField(c, RAW_TYPES[c], True) for c in RAW])

SNAPSHOT_SCHEMA = T.StructType(
    list(RAW_SCHEMA.fields)
    + [
        T.StructField("checkpoint", T.StringType(), True),
        T.StructField("source_file", T.StringType(), True),
        T.StructField("file_modified", T.TimestampType(), True),
    ]
)
