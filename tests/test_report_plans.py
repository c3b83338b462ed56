"""What reports on bookings compare, join and pass on, on made-up tables."""

from portfolios import STAYS, portfolio

from nightledger.plans import models, quality


def test_groups_of_tenants_are_found_among_their_properties(spark, monkeypatch):
    properties, rooms, stays = portfolio(spark, 4, rooms=20, bookings=400, tenants=200)
    linked = []
    find = models.connected_components
    monkeypatch.setattr(models, "connected_components", lambda edges: linked.extend(edges.distinct().collect()) or find(edges))
    tenants = models.tenant_property_components(stays, rooms, properties).count()
    # There are six property ids, so the graph stays small however many tenants there are.
    assert tenants > 100 and 0 < len(linked) <= 36


def test_profile_counts_one_column_at_a_time(spark):
    # Made-up bookings.
    stays = spark.createDataFrame([("t1", "r1", "u1", None, None, "active", None), ("t2", "r1", None, None, None, "x", None)], STAYS)
    profile = quality.export_profile(stays.select("_id"), stays.select("_id").where("false"), stays)
    assert "Generate" not in profile._jdf.queryExecution().optimizedPlan().toString()
    found = {(r.table_name, r.column_name): tuple(r)[2:] for r in profile.collect()}
    assert found["tenancy_export", "tenant_id"] == (2, 1, 1, 2) and found["tenancy_export", "status"] == (2, 0, 2, 6)
    assert found["room_export", "_id"] == (0, 0, 0, None)


def test_anomaly_scores_move_the_bookings_through_two_joins(spark):
    properties, rooms, stays = portfolio(spark, 5, rooms=6, bookings=40)
    plan, joins = models.booking_anomaly_scores(stays, rooms, properties)._jdf.queryExecution().optimizedPlan(), 0
    # Bookings are on the left of each join.
    while plan.children().nonEmpty():
        joins += plan.nodeName() == "Join"
        plan = plan.children().head()
    assert joins == 2


def test_full_rows_are_compared_only_for_repeated_ids(spark, monkeypatch):
    # Made-up bookings: t1 comes three times in two versions, the other ids once.
    rows = [("t1", "r1", "u1", None, None, s, None) for s in ("active", "active", "cancelled")]
    rows += [(f"t{i}", "r1", "u1", None, None, "active", None) for i in range(2, 30)]
    kept = []
    monkeypatch.setattr(quality, "with_known_size", lambda df: kept.extend(df.collect()) or df)
    found = quality.duplicate_ids(spark.createDataFrame(rows, STAYS), "tenancy_export").collect()
    assert [tuple(r) for r in kept] == [("t1",)]
    assert [tuple(r) for r in found] == [("tenancy_export", "t1", 3, 2)]
