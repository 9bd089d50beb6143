"""Daily danger zones against each day's state worked out by itself."""

from __future__ import annotations

import datetime as dt

import pytest

from geozones import jobs
from geozones.operators import history, zones
from geozones.sources import tables
from tests.compare import assert_same_rows, normalise


@pytest.fixture(scope="module")
def found(spark, sf0001):
    return normalise(jobs.danger_zone_history(spark, sf0001).collect())


def test_last_day_is_the_state_after_all_changes(spark, sf0001, found):
    last = max(r[0] for r in found)
    wanted = normalise(jobs.incremental_danger_zones(spark, sf0001).collect())
    assert_same_rows([r[1:] for r in found if r[0] == last], wanted)


def test_no_changes_give_no_days(spark, sf0001):
    feed = tables.read_node_changes(spark, sf0001).limit(0)
    assert history.danger_zone_history(tables.read_osm_elements(spark, sf0001), feed).count() == 0
