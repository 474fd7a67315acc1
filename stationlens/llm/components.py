"""Connected components of a link table too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationlens.session import materialize


def connected_components(links: DataFrame, work_dir: str, max_rounds: int = 60) -> DataFrame:
    """``node`` and the smallest node it reaches (``component``), for every node of ``links`` (a, b).

    Alternates two steps until nothing changes: every node hands its larger neighbours to its smallest
    neighbour, then its smaller ones. Each step is a grouped minimum and a join, so a node with very many
    links is combined before it is shuffled. The result of each round is written below ``work_dir``.
    """
    pairs = links.filter("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    pairs = materialize(pairs, f"{work_dir}/links-0")
    before = None
    for number in range(1, max_rounds + 1):
        both = pairs.union(pairs.select("v", "u"))
        lowest = both.groupBy("u").agg(F.min("v").alias("m")).withColumn("m", F.least("u", "m"))
        large = both.join(lowest, "u").filter("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).filter("u <> v").distinct()
        lowest = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(lowest, "u").select(F.explode(F.array(F.struct("u", F.col("m").alias("v")), F.struct(F.col("v").alias("u"), F.col("m").alias("v")))).alias("x"))
        pairs = materialize(small.select("x.*").filter("u <> v").distinct(), f"{work_dir}/links-{number}")
        state = tuple(pairs.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())
        if state == before:
            nodes = pairs.select(F.col("u").alias("node"), F.col("v").alias("component"))
            roots = pairs.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
            return nodes.union(roots)
        before = state
    raise RuntimeError(f"components did not settle in {max_rounds} rounds")
