"""Network jobs over the station registry and its links: graph construction, degree, PageRank,
network metrics and diffusion of the latest pollution snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stationlens.operators import graph, reports
from stationlens.operators.joins import estimate_distinct, fits_broadcast
from stationlens.plans.batch import latest_snapshot, load_readings
from stationlens.sources.tables import read_edges, read_stations


def load_graph(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Vertices and valid edges; vertex lookups are broadcast when the registry is checked small."""
    stations = read_stations(spark, data_dir)
    verts = graph.vertices(stations)
    small = fits_broadcast(estimate_distinct(stations, ["station_id"]))
    return verts, graph.valid_edges(read_edges(spark, data_dir), verts, broadcast_vertices=small)


def graph_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """One vertex per distinct registered station id."""
    return graph.vertices(read_stations(spark, data_dir))


def valid_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links whose two ends are registered stations."""
    return load_graph(spark, data_dir)[1]


def invalid_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links with an unregistered or missing end, with the end that is missing."""
    stations = read_stations(spark, data_dir)
    verts = graph.vertices(stations)
    small = fits_broadcast(estimate_distinct(stations, ["station_id"]))
    return graph.invalid_edges(read_edges(spark, data_dir), verts, broadcast_vertices=small)


def graph_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of valid link ends at each linked station."""
    return graph.degree(load_graph(spark, data_dir)[1])


def graph_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """PageRank of every station, iterated until no rank moves by 0.0001."""
    verts, valid = load_graph(spark, data_dir)
    return graph.pagerank(verts, valid)


def graph_pagerank_20_rounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """PageRank of every station after exactly twenty rounds."""
    verts, valid = load_graph(spark, data_dir)
    return graph.pagerank(verts, valid, num_iter=20)


def graph_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Degree and PageRank per linked station, highest rank first."""
    verts, valid = load_graph(spark, data_dir)
    return graph.graph_metrics(graph.degree(valid), graph.pagerank(verts, valid))


def graph_metrics_all_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Degree and PageRank for every registered station, linked or not."""
    verts, valid = load_graph(spark, data_dir)
    return graph.graph_metrics_all(verts, graph.degree(valid), graph.pagerank(verts, valid))


def monitor_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly mean PM2.5 of each station against its linked neighbours, to find monitors out of calibration."""
    clean = load_readings(spark, data_dir)
    return reports.monitor_drift(clean, load_graph(spark, data_dir)[1])


def seed_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every station with its pollution index at the latest reading time, or zero."""
    verts = graph.vertices(read_stations(spark, data_dir))
    return graph.seed_vertices(verts, latest_snapshot(spark, data_dir))


def _diffused(spark: SparkSession, data_dir: str, initial_decay: bool) -> DataFrame:
    verts, valid = load_graph(spark, data_dir)
    seeds = graph.seed_vertices(verts, latest_snapshot(spark, data_dir))
    return graph.diffusion(seeds, valid, initial_decay=initial_decay)


def graph_diffusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest pollution snapshot spread over the network for five rounds."""
    return _diffused(spark, data_dir, initial_decay=False)


def graph_diffusion_decay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-round diffusion with the extra initial damping of a message-passing run."""
    return _diffused(spark, data_dir, initial_decay=True)
