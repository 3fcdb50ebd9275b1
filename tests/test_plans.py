"""Plan shape: filters reach the Parquet scan, scans read only needed columns, no Python UDFs."""

from __future__ import annotations

import pytest

from matchscope import entrypoints as ep

from .conftest import SMALL

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [ep.win_share_by_checkpoint, ep.hero_win_share_by_wide_slice,
                                 ep.checkpoint_balance_report, ep.stat_ranges_by_checkpoint, ep.row_count])
def test_eligibility_filters_are_pushed_to_the_scan(spark, job):
    plan = _plan(job(spark, SMALL))
    assert "PushedFilters" in plan
    for col in ("human_players", "leaver_status", "match_total_duration"):
        assert f"EqualTo({col}" in plan or f"GreaterThan({col}" in plan or f"IsNotNull({col})" in plan


def test_share_report_reads_only_needed_columns(spark):
    plan = _plan(ep.hero_win_share_by_wide_slice(spark, SMALL))
    schema = plan[plan.index("ReadSchema"):].split("\n")[0]
    assert "gold_earned" not in schema and "upgraded_ability_0" not in schema
    assert "hero_name" in schema and "duration_percentage" in schema


@pytest.mark.parametrize("job", [ep.hero_win_share_by_wide_slice, ep.derived_ability_features,
                                 ep.min_max_scaled, ep.hero_dummies, ep.exact_size_split,
                                 ep.categorical_slot_index, ep.dedupe_snapshots])
def test_no_python_in_plans(spark, job):
    plan = _plan(job(spark, SMALL))
    assert not any(node in plan for node in PYTHON_NODES)


def test_checkpoint_filter_prunes_stored_partitions(spark):
    ep.filter_eligible_snapshots(spark, SMALL, table="plan_check_eligible")
    from matchscope.sources.tables import scan_table

    plan = _plan(scan_table(spark, "plan_check_eligible", "1200"))
    assert "PartitionFilters: [isnotnull(checkpoint" in plan and "= 1200)" in plan
