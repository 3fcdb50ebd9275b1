"""Model experiments on the smallest tables: properties, not golden numbers."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F
from matchscope.operators.cohorts import eligible_snapshots
from matchscope.sources.tables import load_parquet, load_snapshots

from .conftest import SMALL


@pytest.fixture(scope="module")
def snaps(spark):
    return load_snapshots(spark, SMALL)


@pytest.fixture(scope="module")
def grid(spark):
    return load_parquet(spark, SMALL, "run_grid")


def _majority(row_counts):
    return max(row_counts) / sum(row_counts)


def test_single_hero_scope_has_no_hero_block(spark, snaps):
    from matchscope.functions.features import forest_feature_vectors

    hero = snaps.where(F.col("hero_name").isNotNull()).groupBy("hero_name").count() \
        .orderBy(F.col("count").desc(), "hero_name").first()["hero_name"]
    one = eligible_snapshots(snaps.where(F.col("hero_name") == hero))
    widths = {len(r["features"]) for r in forest_feature_vectors(one).collect()}
    assert widths == {1 + 50}
