"""The minute dashboard against reference SQL, and its updates."""

import pytest
from tests.oracle import assert_matches

from tessera.plans import live_dashboard
from tessera.sources import versioned


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_dashboard_equals_reference(spark, request, which):
    base = request.getfixturevalue(which)
    assert_matches(live_dashboard.shop_minute_dashboard(spark, base), live_dashboard.SHOP_MINUTE_DASHBOARD_SQL, base)


def test_updates_write_changed_minutes(spark, scratch_dir):
    row = lambda minute, orders: spark.sql(f"SELECT timestamp'2026-03-01 00:0{minute}:00' AS minute, {orders}L AS orders")
    table = f"{scratch_dir}/t"
    first, later = row(1, 1).unionByName(row(2, 1)), row(1, 1).unionByName(row(2, 5)).unionByName(row(3, 1))
    assert [live_dashboard.update_dashboard(rows, table) for rows in (first, first, later, later)] == [1, 1, 2, 2]
    assert sorted(map(tuple, versioned.read_version(spark, table, 2).collect())) == sorted(map(tuple, later.collect()))
