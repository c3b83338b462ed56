"""Jobs without an SQL statement, checked against brute-force Python models or
their stated error bounds. Input rows are made up for the tests."""

import datetime as dt
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from export_tables import data_dir, duck_over
from nightledger import jobs
from nightledger.operators.components import connected_components
from nightledger.operators.frequent import frequent_items
from nightledger.operators.positions import with_positions
from nightledger.plans import bookings_sql, quality
from nightledger.plans.facts import tenancy_facts
from nightledger.plans.occupancy import monthly_occupancy
from nightledger.plans.staging import stage_tenancies
from portfolios import portfolio

T_COLS = "_id string, roomId string, tenant_id string, checkInDate string, checkOutDate string, status string, updatedAt string"


def random_stays(seed: int, n: int = 160):
    rng = random.Random(seed)
    start = dt.date(2030, 1, 1)
    rows = []
    for i in range(n):
        room = f"r_{rng.randrange(4)}"
        ident = f"t_{rng.randrange(n // 2):03d}"  # ids repeat: several versions of one booking
        ci = start + dt.timedelta(days=rng.randrange(90))
        length = rng.choice([-3, 0, 1, 2, 5, 9, 20])
        co = ci + dt.timedelta(days=length)
        status = rng.choice(["active", "cancelled", None])
        rows.append((ident, room, "u_1", ci.isoformat(), co.isoformat(), status, ci.isoformat()))
    rows.append(("t_nodate", "r_0", "u_1", None, "2030-01-05", "active", None))
    return rows


def brute_clusters(rows):
    usable = [(r[1], r[0], dt.date.fromisoformat(r[3]), dt.date.fromisoformat(r[4])) for r in rows if r[3] and r[4] and r[1]]
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for i, a in enumerate(usable):
        for b in usable[i + 1:]:
            if a[0] == b[0] and a[1] != b[1] and a[2] < b[3] and b[2] < a[3]:
                parent[find((a[0], a[1]))] = find((b[0], b[1]))
    groups = {}
    for node in list(parent):
        groups.setdefault(find(node), set()).add(node)
    out = set()
    for members in groups.values():
        if len(members) >= 2:
            cid = min(m[1] for m in members)
            for room, ident in members:
                out.add((room, ident, cid, len(members)))
    return out


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_overlap_clusters_match_union_find(spark, seed):
    rows = random_stays(seed)
    staged = stage_tenancies(spark.createDataFrame(rows, T_COLS))
    got = {tuple(r) for r in quality.overlap_clusters(staged).collect()}
    assert got == brute_clusters(rows)


def test_connected_components_on_a_chain_and_a_star(spark):
    chain = [(f"n{i:02d}", f"n{i + 1:02d}") for i in range(12)]
    star = [("s0", f"s{i}") for i in range(1, 6)]
    edges = spark.createDataFrame(chain + star, "src string, dst string")
    labels = {r.node: r.label for r in connected_components(edges).collect()}
    assert {labels[f"n{i:02d}"] for i in range(13)} == {"n00"}
    assert {labels[f"s{i}"] for i in range(6)} == {"s0"}


def test_sampled_occupancy_within_bound(spark):
    folder = data_dir("sf0.01")
    est = {r.month: r for r in jobs.sampled_occupancy_estimate(spark, folder, fraction=0.2).collect()}
    exact = {
        r.month: r.occupied_room_days / r.available_room_days
        for r in jobs.monthly_occupancy(spark, folder)
        .groupBy("month")
        .agg(F.sum("occupied_room_days").alias("occupied_room_days"), F.sum("available_room_days").alias("available_room_days"))
        .collect()
    }
    checked = [m for m, r in est.items() if r.sampled_rooms >= 30]
    assert checked
    ok = [m for m in checked if abs(est[m].occupancy_rate - exact[m]) <= 3 / est[m].sampled_rooms ** 0.5]
    assert len(ok) >= 0.95 * len(checked)


def test_approx_distinct_tenants_within_five_percent(spark):
    folder = data_dir("sf0.01")
    got = {(r.property_name, r.month): r.tenants_estimate for r in jobs.approx_distinct_tenants_monthly(spark, folder).collect()}
    exact = {(r[0], r[1]): r[2] for r in duck_over(folder).execute(bookings_sql.EXACT_DISTINCT_TENANTS_MONTHLY_SQL).fetchall()}
    assert set(got) == set(exact)
    assert all(abs(got[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_approx_quantiles_rank_error(spark):
    folder = data_dir("sf0.01")
    got = {r.property_name: r for r in jobs.approx_stay_length_quantiles(spark, folder).collect()}
    lists = dict(duck_over(folder).execute(bookings_sql.STAY_LENGTHS_BY_NAME_SQL).fetchall())
    assert set(got) == set(lists)
    for name, values in lists.items():
        n = len(values)
        assert got[name].bookings == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = getattr(got[name], col)
            positions = [i + 1 for i, x in enumerate(values) if x == v]
            assert positions, (name, col, v)
            assert any(abs(p - q * n) <= 0.01 * n + 1 for p in positions), (name, col, v)


def test_heavy_hitters_include_the_corporate_account(spark):
    rows = jobs.heavy_hitter_tenants(spark, data_dir("sf0.01")).collect()
    assert "u_5f1e0c2a9b7d4e6f80a1c3d2" in {r.tenant_id for r in rows}


@pytest.mark.parametrize("counters", [1, 5, 40])
def test_frequent_items_bounds_hold(spark, counters):
    draw = random.Random(counters)
    rows = [(f"i{int(draw.paretovariate(0.7))}" if draw.random() < 0.98 else None, draw.randrange(1, 9)) for _ in range(5000)]
    true = Counter()
    for item, weight in rows:
        true[item] += weight
    del true[None]
    found = frequent_items(spark.createDataFrame(rows, "item string, weight int").repartition(3), "item", "weight", counters).collect()
    slack = sum(true.values()) / (counters + 1)
    assert len(found) <= 3 * counters
    assert {i for i, n in true.items() if n > slack} <= {r["item"] for r in found}
    assert all(r.at_least <= true[r["item"]] <= r.at_most <= r.at_least + slack for r in found)


def test_positions_have_no_gaps_over_many_partitions(spark):
    rows = [(i % 7 or None, f"é{i % 50}", i) for i in range(1000)] * 2
    placed = with_positions(spark.createDataFrame(rows, "a int, b string, c int").repartition(9), [F.col("a").asc_nulls_first(), F.desc("b")])
    found = sorted(placed.collect())
    assert [r.position for r in found] == list(range(1, 2001))
    assert [(r.a, r.b) for r in found] == [(a, b) for a, b, _ in sorted(sorted(rows, key=lambda r: r[1], reverse=True), key=lambda r: r[0] or 0)]
    assert with_positions(placed.where("false"), [F.col("a")], "place").count() == 0


def test_cancellation_model_quality(spark):
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    folder = data_dir("sf0.01")
    scores = jobs.cancellation_model(spark, folder)
    labels = jobs.current_tenancies(spark, folder).select("id", (F.col("status") == "CANCELLED").cast("double").alias("y"))
    joined = scores.join(labels, "id")
    auc = BinaryClassificationEvaluator(rawPredictionCol="p_cancel", labelCol="y").evaluate(joined)
    mean_p, rate = joined.agg(F.avg("p_cancel"), F.avg("y")).first()
    assert auc >= 0.60
    assert abs(mean_p - rate) <= 0.03
    assert joined.where((F.col("p_cancel") < 0) | (F.col("p_cancel") > 1)).count() == 0


def test_forecast_beats_flat_history_mean_on_backtest(spark):
    folder = data_dir("sf0.01")
    monthly = jobs.monthly_occupancy(spark, folder)
    as_of = dt.date(2025, 7, 1)
    fc = jobs.occupancy_forecast(spark, folder, as_of=as_of, horizon=6)
    actual = monthly.select("property_name", "month", (F.col("occupied_room_days") / F.col("available_room_days")).alias("rate"))
    joined = fc.join(actual, ["property_name", "month"]).collect()
    assert joined
    assert all(0.0 <= r.forecast_rate <= 1.0 for r in joined)
    mae = sum(abs(r.forecast_rate - r.rate) for r in joined) / len(joined)
    assert mae < 0.25


def test_anomaly_scores_rank_planted_errors_first(spark):
    from nightledger.plans import models, staging

    rooms_ = spark.createDataFrame(
        [("r_1", "p_1", "01", "studio", None, None)],
        "_id string, propertyId string, room_number string, type string, updatedAt string, deletedAt string",
    )
    props = spark.createDataFrame(
        [("p_1", "Oak", "Town", "2030-01-01", "2031-12-31", None, None)],
        "_id string, name string, city string, lease_start_date string, lease_end_date string, updatedAt string, deletedAt string",
    )
    clean = [(f"t_{i}", "r_1", f"u_{i % 3}", f"2030-0{1 + i % 9}-0{1 + i % 8}", f"2030-0{1 + i % 9}-1{i % 9}",
              "active", None) for i in range(30)]
    planted = [
        ("t_inverted", "r_1", "u_0", "2030-05-10", "2030-05-01", "active", None),
        ("t_nodate", "r_1", "u_0", None, "2030-05-01", "active", None),
        ("t_ghost", "r_unknown", "u_0", "2030-05-01", "2030-05-03", "active", None),
    ]
    tenancies = staging.stage_tenancies(spark.createDataFrame(clean + planted, T_COLS))
    scores = {
        r.id: r.anomaly_score
        for r in models.booking_anomaly_scores(tenancies, staging.stage_rooms(rooms_), staging.stage_properties(props)).collect()
    }
    worst_clean = max(v for k, v in scores.items() if k not in {p[0] for p in planted})
    assert all(scores[p[0]] > worst_clean for p in planted)


def test_tenant_segments_assign_each_tenant_once(spark):
    folder = data_dir("sf0.001")
    seg = jobs.tenant_segments(spark, folder).collect()
    ids = [r.tenant_id for r in seg]
    assert len(ids) == len(set(ids)) and {r.segment for r in seg} <= {0, 1, 2, 3}


def test_tenant_property_components_match_union_find(spark):
    folder = data_dir("sf0.001")
    from nightledger.plans.bookings import current_tenancies, live_bookings
    from nightledger.plans.rooms import room_lifecycle
    from nightledger.plans.staging import stage_properties, stage_rooms
    from nightledger.sources.tables import load_exports

    e = load_exports(spark, folder)
    rooms_, props = stage_rooms(e.rooms), stage_properties(e.properties)
    lc = {(r.room_id, r.property_id) for r in room_lifecycle(rooms_, props).where("property_id is not null").collect()}
    by_room = {}
    for room, prop in lc:
        by_room.setdefault(room, set()).add(prop)
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for b in live_bookings(current_tenancies(e.tenancies)).where("tenant_id is not null").collect():
        for prop in by_room.get(b.room_id, ()):
            parent[find(("tenant", b.tenant_id))] = find(("property", prop))
    groups = {}
    for node in list(parent):
        groups.setdefault(find(node), []).append(node)
    want = set()
    for nodes in groups.values():
        tenants = [key for kind, key in nodes if kind == "tenant"]
        want |= {(t, min(tenants), len(tenants), len(nodes) - len(tenants)) for t in tenants}
    assert {tuple(r) for r in jobs.tenant_property_components(spark, folder).collect()} == want


def test_monthly_occupancy_is_the_same_from_facts(spark):
    properties, rooms, current = portfolio(spark, 8, 10, 300, 40)
    rooms = rooms.union(rooms.limit(5))
    stored = tenancy_facts(current, rooms, properties)
    expected = monthly_occupancy(properties, rooms, current).collect()
    assert expected and sorted(monthly_occupancy(properties, rooms, stored).collect()) == sorted(expected)
