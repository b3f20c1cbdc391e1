"""Results that are computed along different paths and must agree with each other."""

from __future__ import annotations

import math

import pytest

from apportion.plans import queries as Q


@pytest.mark.parametrize("tables", ["small", "odd"])
def test_weekly_losses_add_up_to_the_geography_and_national_totals(spark, request, tables):
    folder = request.getfixturevalue(tables)
    last = {}
    for r in Q.weekly_geo_impact(spark, folder).collect():
        if r.statefips not in last or r.endweek > last[r.statefips][0]:
            last[r.statefips] = (r.endweek, r.ephi_change_to_date)
    by_geo = {r.statefips: r.ephi_change for r in Q.geo_impact_local_rates(spark, folder).collect()}
    assert set(last) == set(by_geo)
    for geo, (_, to_date) in last.items():
        if to_date is None or by_geo[geo] is None:
            assert to_date is None and by_geo[geo] is None
        else:
            assert to_date == pytest.approx(by_geo[geo], rel=1e-8)
    (total,) = [r for r in Q.sector_impact(spark, folder).collect() if r.sectorname == "All industries"]
    known = [v for v in by_geo.values() if v is not None]
    if len(known) == len(by_geo) and total.ephi_change is not None:
        assert math.fsum(known) == pytest.approx(total.ephi_change, rel=1e-8)
