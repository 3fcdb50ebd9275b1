"""Item sets and winner forecasts on hand-built matches."""

from __future__ import annotations

import pytest

from matchscope import entrypoints as ep
from matchscope.plans.forecasts import forecast_quality, forecast_winners, team_leads
from matchscope.sources.tables import read_table

from .conftest import MEDIUM
from .test_outcomes import frame


def test_forecasts_beat_the_commoner_outcome(spark):
    forecasts = ep.match_winner_forecast(spark, MEDIUM)
    quality = read_table(spark, "winner_forecasts_quality").collect()
    matches = sum(r["matches"] for r in quality)
    assert matches == forecasts.count() > 0
    assert sum(r["matches"] * r["accuracy"] for r in quality) > sum(r["matches"] * r["commoner_outcome"] for r in quality)
