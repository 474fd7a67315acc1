"""Network jobs: a hand-checked toy graph, and the stored tables against SQL."""

from __future__ import annotations

import pytest

from stationlens.operators import graph
from stationlens.plans import graph as graph_plans
from stationlens.plans import graph_sql
from conftest import duck_rows


@pytest.fixture(scope="module")
def toy(spark):
    """Stations A-E; A<->B, B<->C, C->D, and A->X with X unregistered. D is a sink, E isolated."""
    stations = spark.createDataFrame(
        [(s, f"Station {s}", None, None, None, None) for s in "ABCDE"] + [("A", "again", None, None, None, None)],
        "station_id string, name string, lat double, lon double, zone string, transport_type string",
    )
    edges = spark.createDataFrame(
        [("A", "B", 1.0, "L1"), ("B", "A", 1.0, "L1"), ("B", "C", None, "L1"), ("C", "B", 1.0, None),
         ("C", "D", 1.0, "L1"), ("A", "X", 1.0, "L1"), (None, "A", 1.0, "L1"), ("Y", None, 1.0, "L1")],
        "src_station_id string, dst_station_id string, distance_m double, line_id string",
    )
    verts = graph.vertices(stations)
    return verts, edges, graph.valid_edges(edges, verts)


def as_dict(df, value):
    return {r["station_id"]: r[value] for r in df.collect()}


def test_vertices_and_edges(toy):
    verts, edges, valid = toy
    assert sorted(r[0] for r in verts.collect()) == list("ABCDE")
    assert valid.count() == 5
    bad = graph.invalid_edges(edges, verts)
    reasons = sorted(((r["src_station_id"], r["dst_station_id"], r["missing_end"]) for r in bad.collect()), key=str)
    assert reasons == sorted([("A", "X", "dst"), ("Y", None, "both"), (None, "A", "src")], key=str)


def test_degree(toy):
    _, _, valid = toy
    assert as_dict(graph.degree(valid), "degree") == {"A": 2.0, "B": 4.0, "C": 3.0, "D": 1.0}


def test_pagerank_20_rounds(toy):
    verts, _, valid = toy
    got = as_dict(graph.pagerank(verts, valid, num_iter=20), "pagerank")
    want = {"A": 1.071878, "B": 1.710795, "C": 1.071878, "D": 0.800339, "E": 0.345111}
    for k, v in want.items():
        assert got[k] == pytest.approx(v, abs=1e-6)
    assert sum(got.values()) == pytest.approx(5.0)


def test_pagerank_converged(toy):
    verts, _, valid = toy
    got = as_dict(graph.pagerank(verts, valid), "pagerank")
    want = {"A": 1.071932, "B": 1.711331, "C": 1.071932, "D": 0.800188, "E": 0.344617}
    for k, v in want.items():
        assert got[k] == pytest.approx(v, rel=5e-3)


def test_metrics_drop_isolated(toy):
    verts, _, valid = toy
    ranks = graph.pagerank(verts, valid, num_iter=20)
    rows = graph.graph_metrics(graph.degree(valid), ranks).collect()
    assert [r["station_id"] for r in rows] == ["B", "A", "C", "D"]
    every = graph.graph_metrics_all(verts, graph.degree(valid), ranks).collect()
    assert [r["station_id"] for r in every] == ["B", "A", "C", "D", "E"]
    assert every[-1]["degree"] == 0.0


@pytest.mark.parametrize(
    "rounds,decay,want",
    [
        (1, False, {"A": 0.7, "B": 0.225, "C": 0.35, "D": 0.15, "E": 0.8}),
        (5, False, {"A": 0.419676, "B": 0.365529, "C": 0.309522, "D": 0.269962, "E": 0.8}),
        (5, True, {"A": 0.293773, "B": 0.255871, "C": 0.216666, "D": 0.188974, "E": 0.56}),
    ],
)
def test_diffusion(spark, toy, rounds, decay, want):
    verts, _, valid = toy
    snap = spark.createDataFrame([("A", 1.0), ("C", 0.5), ("E", 0.8), ("Z", 9.0)], "station_id string, pollution_index double")
    seeds = graph.seed_vertices(verts, snap)
    got = as_dict(graph.diffusion(seeds, valid, rounds=rounds, initial_decay=decay), "pi_after")
    for k, v in want.items():
        assert got[k] == pytest.approx(v, abs=1e-6)


def test_diffusion_self_loop_and_repeat(spark):
    """A self-loop sends its station two copies of its own value; a repeated row counts again."""
    verts = spark.createDataFrame([("P",), ("Q",)], "station_id string")
    valid = spark.createDataFrame(
        [("P", "P", 0.0, None), ("P", "Q", 1.0, "L1"), ("P", "Q", 1.0, "L1")],
        "src_station_id string, dst_station_id string, distance_m double, line_id string",
    )
    seeds = spark.createDataFrame([("P", 1.0), ("Q", 0.0)], "station_id string, seed double")
    got = as_dict(graph.diffusion(seeds, valid, rounds=1), "pi_after")
    # P receives 1, 1 (self-loop) and 0, 0 (from Q twice): mean 0.5.
    assert got["P"] == pytest.approx(0.7 + 0.3 * 0.5)
    assert got["Q"] == pytest.approx(0.3 * 1.0)
    assert as_dict(graph.degree(valid), "degree") == {"P": 4.0, "Q": 2.0}


EXACT = [
    ("graph_vertices", graph_sql.GRAPH_VERTICES_SQL),
    ("valid_edges", graph_sql.VALID_EDGES_SQL),
    ("invalid_edges", graph_sql.INVALID_EDGES_SQL),
    ("graph_degree", graph_sql.GRAPH_DEGREE_SQL),
    ("graph_pagerank_20_rounds", graph_sql.GRAPH_PAGERANK_20_ROUNDS_SQL),
    ("monitor_drift", graph_sql.MONITOR_DRIFT_SQL),
    ("seed_vertices", graph_sql.SEED_VERTICES_SQL),
    ("graph_diffusion", graph_sql.GRAPH_DIFFUSION_SQL),
    ("graph_diffusion_decay", graph_sql.GRAPH_DIFFUSION_DECAY_SQL),
]


@pytest.mark.parametrize("name,sql", EXACT, ids=[n for n, _ in EXACT])
def test_matches_sql(spark, sf_mid, compare_with_sql, name, sql):
    compare_with_sql(getattr(graph_plans, name)(spark, sf_mid), sf_mid, sql)


def test_drift_of_odd_tables(spark, sf_odd, compare_with_sql):
    compare_with_sql(graph_plans.monitor_drift(spark, sf_odd), sf_odd, graph_sql.MONITOR_DRIFT_SQL)


def test_pagerank_near_fixed_point(spark, sf_mid):
    _, fixed = duck_rows(sf_mid, graph_sql.GRAPH_PAGERANK_FIXED_POINT_SQL)
    want = dict(fixed)
    got = as_dict(graph_plans.graph_pagerank(spark, sf_mid), "pagerank")
    assert set(got) == set(want)
    for k, v in want.items():
        assert got[k] == pytest.approx(v, rel=5e-3)
    metrics = graph_plans.graph_metrics(spark, sf_mid).collect()
    degrees = dict(duck_rows(sf_mid, graph_sql.GRAPH_DEGREE_SQL)[1])
    assert {r["station_id"]: r["degree"] for r in metrics} == degrees
    ranks = [r["pagerank"] for r in metrics]
    assert ranks == sorted(ranks, reverse=True)


@pytest.fixture(scope="module")
def star(spark):
    """A hub with a link to each of 300 stations, two of them repeated, and links back from every third."""
    pairs = [("hub", f"s{i}") for i in range(300)] + [("hub", "s0"), ("hub", "s1")] + [(f"s{i}", "hub") for i in range(0, 300, 3)]
    verts = spark.createDataFrame([("hub",)] + [(f"s{i}",) for i in range(300)], "station_id string")
    return verts, spark.createDataFrame(pairs, "src_station_id string, dst_station_id string")


def test_hub_links_in_parts(star):
    """Splitting the links of busy stations changes no result."""
    verts, valid = star
    whole, parts = (as_dict(graph.pagerank(verts, valid, num_iter=7, links_per_part=n), "pagerank") for n in (10**6, 20))
    assert parts == pytest.approx(whole)
    seeds = verts.selectExpr("station_id", "double(length(station_id)) as seed")
    whole, parts = (as_dict(graph.diffusion(seeds, valid, links_per_part=n), "pi_after") for n in (10**6, 20))
    assert parts == pytest.approx(whole)


def test_rounds_leave_links_in_place(spark, star, scratch):
    """Beyond the broadcast size a round shuffles vertex values to the links, not the links."""
    verts, valid = star
    links = valid.selectExpr("src_station_id as station_id", "dst_station_id as _to")
    values = verts.selectExpr("station_id", "1.0d as value")
    limits = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {k: spark.conf.get(k) for k in limits}
    try:
        for k, v in limits.items():
            spark.conf.set(k, v)
        with graph.stored_links(values, links, scratch, shared=True, links_per_part=20) as (stored, ranks):
            plan = graph.received(stored, ranks)._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    join = next(i for i, line in enumerate(plan.splitlines()) if "Join" in line)
    to_links = plan.splitlines()[join + 1 :]
    first_scan = next(i for i, line in enumerate(to_links) if "FileScan" in line)
    assert "Bucketed: true" in to_links[first_scan]
    assert not any("Exchange" in line for line in to_links[:first_scan])
