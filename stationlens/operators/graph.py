"""The station network as two DataFrames, vertices and directed edges, and the iterative graph
algorithms over them: degree, PageRank and value diffusion.

Vertices are the distinct registered station ids, compared exactly. Iterations are DataFrame
joins and grouped sums, one linear chain per round (each round reads the previous round once),
with the state written to the shared checkpoint folder every few rounds, which cuts the lineage
so plans stay small and a lost executor recomputes at most a few rounds. The links are stored in
buckets by sender once, so a round moves vertex values and partial sums, never the links; a sender
with very many links has them in several parts, each of which receives a copy of its value.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationlens.operators.joins import lookup_join
from stationlens.session import fresh_work_dir, materialize, stored_in_buckets

EDGE_COLUMNS = ["src_station_id", "dst_station_id", "distance_m", "line_id"]

PAGERANK_RESET = 0.15
PAGERANK_TOL = 1e-4
DIFFUSION_ALPHA = 0.7
DIFFUSION_ROUNDS = 5
LINKS_PER_PART = 1_000_000


def vertices(stations: DataFrame) -> DataFrame:
    """One row per distinct registered station id; repeated registrations are one vertex."""
    return stations.select("station_id").where(F.col("station_id").isNotNull()).distinct()


def _mark_known_ends(edges: DataFrame, verts: DataFrame, broadcast_vertices: bool) -> DataFrame:
    def known(end: str) -> DataFrame:
        side = verts.select(F.col("station_id").alias(end), F.lit(True).alias(f"_{end}_known"))
        return F.broadcast(side) if broadcast_vertices else side

    marked = edges.join(known("src_station_id"), "src_station_id", "left").join(
        known("dst_station_id"), "dst_station_id", "left"
    )
    return marked.select(
        *EDGE_COLUMNS,
        F.coalesce(F.col("_src_station_id_known"), F.lit(False)).alias("_src_ok"),
        F.coalesce(F.col("_dst_station_id_known"), F.lit(False)).alias("_dst_ok"),
    )


def valid_edges(edges: DataFrame, verts: DataFrame, broadcast_vertices: bool = False) -> DataFrame:
    """Edge rows whose two ends are registered stations; repeats and self-loops stay."""
    marked = _mark_known_ends(edges, verts, broadcast_vertices)
    return marked.where(F.col("_src_ok") & F.col("_dst_ok")).select(*EDGE_COLUMNS)


def invalid_edges(edges: DataFrame, verts: DataFrame, broadcast_vertices: bool = False) -> DataFrame:
    """Edge rows with an unknown or NULL end, with ``missing_end`` 'src', 'dst' or 'both'."""
    marked = _mark_known_ends(edges, verts, broadcast_vertices)
    src_ok, dst_ok = F.col("_src_ok"), F.col("_dst_ok")
    return marked.where(~(src_ok & dst_ok)).select(
        *EDGE_COLUMNS,
        F.when(~src_ok & ~dst_ok, "both").when(~src_ok, "src").otherwise("dst").alias("missing_end"),
    )


def both_ways(valid: DataFrame) -> DataFrame:
    """Each edge row twice, from ``station_id`` to ``_to``: once from either end."""
    ends = F.array(
        F.struct(F.col("src_station_id").alias("station_id"), F.col("dst_station_id").alias("_to")),
        F.struct(F.col("dst_station_id").alias("station_id"), F.col("src_station_id").alias("_to")),
    )
    return valid.select(F.inline(ends))


def degree(valid: DataFrame) -> DataFrame:
    """In-edges plus out-edges per vertex with at least one edge, as a double; a self-loop counts 2."""
    ends = valid.select(F.explode(F.array("src_station_id", "dst_station_id")).alias("station_id"))
    return ends.groupBy("station_id").agg(F.count(F.lit(1)).cast("double").alias("degree"))


@contextmanager
def stored_links(
    values: DataFrame, links: DataFrame, work: str, shared: bool, links_per_part: int = LINKS_PER_PART
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Links from ``station_id`` to ``_to`` stored by sender, and the vertex ``values`` ready to be sent.

    A link that occurs several times is one row with the weight ``_w``, divided by all links of its sender if
    ``shared``. Every vertex also has a weightless link to itself, which brings its own value along, so that a
    round reads the previous values once and yields every vertex. Vertices are those in ``values``.
    """
    repeats = links.groupBy("station_id", "_to").agg(F.count(F.lit(1)).cast("double").alias("_w"))
    repeats = materialize(repeats, f"{work}/repeats")
    sizes = repeats.groupBy("station_id").agg(
        F.sum("_w").alias("_sent"), F.ceil(F.count(F.lit(1)) / F.lit(links_per_part)).cast("int").alias("_parts")
    )
    senders = materialize(
        values.join(sizes, "station_id", "left").select(
            "station_id", "value", "_sent", F.coalesce("_parts", F.lit(1)).alias("_parts")
        ),
        f"{work}/senders",
    )
    outgoing = lookup_join(repeats, senders.drop("value"), ["station_id"], salt_by=["_to"]).select(
        "station_id",
        F.pmod(F.xxhash64("_to"), "_parts").cast("int").alias("_part"),
        "_to",
        (F.col("_w") / F.col("_sent") if shared else F.col("_w")).alias("_w"),
        F.lit(None).cast("int").alias("_parts"),
    )
    own = senders.select(
        "station_id", F.lit(0).alias("_part"), F.col("station_id").alias("_to"), F.lit(0.0).alias("_w"), "_parts"
    )
    buckets = 1 + repeats.count() // links_per_part
    with stored_in_buckets(outgoing.unionByName(own), f"{work}/links", ["station_id", "_part"], buckets) as stored:
        yield stored, senders.drop("_sent")


def received(links: DataFrame, values: DataFrame) -> DataFrame:
    """Per vertex: weighted sum ``_sum`` and weight ``_weight`` of the values sent to it, and its ``_own`` value."""
    sent = values.select(
        "station_id", "value", F.explode(F.sequence(F.lit(0), F.col("_parts") - 1)).alias("_part")
    )
    return (
        links.join(sent, ["station_id", "_part"])
        .groupBy(F.col("_to").alias("station_id"))
        .agg(
            F.sum(F.col("value") * F.col("_w")).alias("_sum"),
            F.sum("_w").alias("_weight"),
            F.max(F.when(F.col("_parts").isNotNull(), F.col("value"))).alias("_own"),
            F.max("_parts").alias("_parts"),
        )
    )


def pagerank(
    verts: DataFrame,
    valid: DataFrame,
    reset: float = PAGERANK_RESET,
    tol: float | None = PAGERANK_TOL,
    num_iter: int | None = None,
    max_iter: int = 500,
    checkpoint_interval: int = 5,
    links_per_part: int = LINKS_PER_PART,
) -> DataFrame:
    """Unweighted PageRank over the directed edge rows, rescaled to sum to the vertex count.

    ``r(v) = reset + (1 - reset) * sum(r(u) / outdeg(u))`` over edge rows u->v, starting from
    ``reset`` everywhere; rank held by vertices without out-edges is not passed on. With
    ``num_iter`` exactly that many rounds run; otherwise rounds run until no rank moved by more
    than ``tol`` in the last round (checked whenever the ranks are written, every
    ``checkpoint_interval`` rounds). Repeated edge rows count again
    and edge distances play no part.
    """
    work = fresh_work_dir(verts.sparkSession, "pagerank")
    starts = verts.select("station_id", F.lit(reset).alias("value"))
    out_links = valid.select(F.col("src_station_id").alias("station_id"), F.col("dst_station_id").alias("_to"))
    rounds = num_iter if num_iter is not None else max_iter
    with stored_links(starts, out_links, work, shared=True, links_per_part=links_per_part) as (links, ranks):
        for i in range(1, rounds + 1):
            ranks = received(links, ranks).select(
                "station_id", (F.lit(reset) + F.lit(1.0 - reset) * F.col("_sum")).alias("value"), "_own", "_parts"
            )
            if i < rounds and not (checkpoint_interval and i % checkpoint_interval == 0):
                continue
            ranks = materialize(ranks, f"{work}/ranks-{i}")
            if num_iter is None and tol is not None:
                worst = ranks.agg(F.max(F.abs(F.col("value") - F.col("_own")))).first()[0]
                if worst is None or worst < tol:
                    break
                if i == rounds:
                    raise RuntimeError(f"ranks still move by {worst} after {rounds} rounds; raise max_iter")
    totals = ranks.agg(F.count(F.lit(1)).alias("n"), F.sum("value").alias("s")).first()
    scale = (totals["n"] / totals["s"]) if totals["s"] else 1.0
    return ranks.select("station_id", (F.col("value") * F.lit(scale)).alias("pagerank"))


def graph_metrics(degrees: DataFrame, ranks: DataFrame) -> DataFrame:
    """Degree and PageRank per vertex with edges, highest rank first."""
    return degrees.join(ranks, "station_id").select("station_id", "degree", "pagerank").orderBy(
        F.desc("pagerank"), F.asc("station_id")
    )


def graph_metrics_all(verts: DataFrame, degrees: DataFrame, ranks: DataFrame) -> DataFrame:
    """Degree (0.0 without edges) and PageRank for every vertex, highest rank first."""
    return (
        verts.join(degrees, "station_id", "left")
        .join(ranks, "station_id", "left")
        .select("station_id", F.coalesce("degree", F.lit(0.0)).alias("degree"), "pagerank")
        .orderBy(F.desc("pagerank"), F.asc("station_id"))
    )


def seed_vertices(verts: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Every vertex with its snapshot pollution index, or 0.0; unknown snapshot ids are ignored."""
    return verts.join(snapshot.select("station_id", "pollution_index"), "station_id", "left").select(
        "station_id", F.coalesce("pollution_index", F.lit(0.0)).alias("seed")
    )


def diffusion(
    seeds: DataFrame,
    valid: DataFrame,
    alpha: float = DIFFUSION_ALPHA,
    rounds: int = DIFFUSION_ROUNDS,
    initial_decay: bool = False,
    checkpoint_interval: int = 5,
    links_per_part: int = LINKS_PER_PART,
) -> DataFrame:
    """Spread vertex values over the network: ``x' = alpha x + (1 - alpha) mean(messages)``.

    Each edge row carries a value both ways, so both of its ends receive the other's value; a
    vertex without messages keeps its value. ``initial_decay`` multiplies the seeds by ``alpha``
    first, the damping of a message-passing run that applies an initial empty message.
    """
    work = fresh_work_dir(seeds.sparkSession, "diffusion")
    starts = seeds.select("station_id", (F.col("seed") * F.lit(alpha if initial_decay else 1.0)).alias("value"))
    mixed = F.lit(alpha) * F.col("_own") + F.lit(1.0 - alpha) * (F.col("_sum") / F.col("_weight"))
    with stored_links(starts, both_ways(valid), work, shared=False, links_per_part=links_per_part) as (links, x):
        for i in range(1, rounds + 1):
            x = received(links, x).select(
                "station_id", F.when(F.col("_weight") > 0, mixed).otherwise(F.col("_own")).alias("value"), "_parts"
            )
            if i == rounds or (checkpoint_interval and i % checkpoint_interval == 0):
                x = materialize(x, f"{work}/values-{i}")
    return x.select("station_id", F.col("value").alias("pi_after")).orderBy(F.desc("pi_after"), F.asc("station_id"))
