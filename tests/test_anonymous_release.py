"""Groups of the anonymous release against its rules, on made-up portfolios."""

from collections import defaultdict

import pytest

from nightledger.plans.anonymous import anonymous_stay_release, city_stays
from portfolios import live, portfolio


@pytest.mark.parametrize(("seed", "bookings", "tenants", "k"), [(1, 400, 60, 4), (2, 300, 9, 3), (3, 0, 5, 2), (4, 60, 200, 30), (5, 80, 90, 1)])
def test_groups_are_large_and_cannot_be_cut(spark, seed, bookings, tenants, k):
    properties, rooms, current = portfolio(spark, seed, 12, bookings, tenants)
    city_of, cities = {p.id: p.property_city for p in properties.collect()}, defaultdict(set)
    for r in rooms.collect():
        if r.property_id in city_of:
            cities[r.id].add(city_of[r.property_id])
    stays = defaultdict(list)
    for b in live(current):
        if b.tenant_id:
            stays[min(cities[b.room_id], default="UNKNOWN")].append((b.check_in_date, (b.check_out_date - b.check_in_date).days, b.tenant_id))

    groups = anonymous_stay_release(current, rooms, properties, k).collect()
    assert {g.city for g in groups} == {c for c, s in stays.items() if len({x[2] for x in s}) >= k}
    found = 0
    for g in groups:
        inside = [s for s in stays[g.city] if g.first_check_in <= s[0] <= g.last_check_in and g.min_nights <= s[1] <= g.max_nights]
        days, lengths, people = zip(*inside)
        assert (min(days), max(days), min(lengths), max(lengths)) == tuple(g)[1:5]
        assert (len(inside), len(set(people))) == (g.bookings, g.tenants) and g.tenants >= k
        for axis in (0, 1):
            for cut in {s[axis] for s in inside}:
                sides = [{s[2] for s in inside if (s[axis] <= cut) == left} for left in (True, False)]
                assert min(map(len, sides)) < k, "the group could be finer"
        for h in groups:
            apart = h.last_check_in < g.first_check_in or g.last_check_in < h.first_check_in or h.max_nights < g.min_nights or g.max_nights < h.min_nights
            assert h is g or h.city != g.city or apart
        found += len(inside)
    assert found == sum(len(stays[c]) for c in {g.city for g in groups})


def test_groups_do_not_depend_on_the_size_of_a_task(spark):
    properties, rooms, current = portfolio(spark, 6, 12, 250, 40)
    alone = anonymous_stay_release(current, rooms, properties, 6)
    together = anonymous_stay_release(current, rooms, properties, 6, stays_in_a_task=15)
    assert alone.count() > 5 and set(alone.collect()) == set(together.collect())


def test_stays_of_a_tenant_in_a_city_stay_together(spark):
    properties, rooms, current = portfolio(spark, 7, 12, 200, 20)
    tenants = city_stays(current, rooms, properties).collect()
    people = {b.tenant_id for b in live(current) if b.tenant_id}
    assert len({t.tenant for t in tenants}) == len(tenants) and len(people) <= len(tenants) <= len(people) * len({t.city for t in tenants})
    assert sum(s.bookings for t in tenants for s in t.stays) == sum(b.tenant_id is not None for b in live(current))
