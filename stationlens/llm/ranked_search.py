"""Rank all texts for each of a set of queries by the query's terms that they hold.

Terms are runs of ASCII letters, digits and non-ASCII characters; only A to Z are lower-cased. The rarer a term
in the corpus, the more it weighs, and a term counts more the more often it occurs in a text, less so in longer
texts. All sums are whole numbers, so the ranking does not depend on the order of the work.

Each task takes its texts in blocks. For one query, a bitmap operation for each term marks the texts that hold
it, which gives each text a mask of its matched terms, and texts with equal masks form a group. A group can
score no more than the sum of the highest contributions of its terms in the block. Groups are evaluated from
the highest bound down, until the bound of the next one lies below the lowest score of a full result.

The queries are a stated set, taken against all texts. They go to the tasks in parts of at most ``part_terms``
terms, each with one pass over the texts' occurrences of query terms; the first pass over the texts themselves
finds these occurrences once. Null texts, null queries and those without terms match nothing. Repeated queries
are answered each. Equal scores rank by id. Ids must be unique and not null. Terms are compared by hashes of 64
bits.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stationlens.llm.string_table import offsets_of
from stationlens.llm.text_arrays import Block, blocks, find_runs, range_hashes
from stationlens.session import materialize

IS_TERM = np.zeros(256, dtype=bool)
IS_TERM[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True

PART_TERMS = 200_000
#: Texts that share one set of bitmaps.
BLOCK_TEXTS = 1 << 14


def term_hashes(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """The hashed terms of all texts of a block, and the bounds of each text in them."""
    terms = find_runs(block, IS_TERM[block.data])
    upper = (block.data >= 65) & (block.data <= 90)
    return range_hashes(block.data + upper.astype(np.uint8) * np.uint8(32), terms.starts, terms.ends).view(np.int64), terms.bounds


def _text_terms(texts: DataFrame) -> DataFrame:
    """Distinct terms of every query."""

    def run(batches):
        for batch in batches:
            for block in blocks(batch.column(1)):
                terms, bounds = term_hashes(block)
                distinct = [np.unique(terms[a:b]) for a, b in zip(bounds, bounds[1:])]
                lists = pa.ListArray.from_arrays(pa.array(offsets_of(np.array(list(map(len, distinct)))).astype(np.int32)), pa.array(np.concatenate(distinct)))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(block.first, block.rows), lists], names=["item", "terms"])

    return texts.mapInArrow(run, f"item {texts.dtypes[0][1]}, terms array<long>")


def _occurrences(texts: DataFrame, terms: np.ndarray) -> DataFrame:
    """Length in terms of every text, and how often each of the sorted ``terms`` occurs in it, by its place."""
    shared = texts.sparkSession.sparkContext.broadcast(terms)

    def run(batches):
        wanted = shared.value
        for batch in batches:
            for block in blocks(batch.column(1)):
                found, bounds = term_hashes(block)
                rows = np.repeat(np.arange(block.rows), np.diff(bounds))
                at = np.minimum(np.searchsorted(wanted, found), max(len(wanted) - 1, 0))
                hit = wanted[at] == found if len(wanted) else np.zeros(len(found), bool)
                keys, times = np.unique(rows[hit] * len(wanted) + at[hit], return_counts=True)
                owner, place = np.divmod(keys, max(len(wanted), 1))
                entries = pa.StructArray.from_arrays([pa.array(place.astype(np.int32)), pa.array(times.astype(np.int32))], ["term", "tf"])
                lists = pa.ListArray.from_arrays(pa.array(np.searchsorted(owner, np.arange(block.rows + 1)).astype(np.int32)), entries)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(block.first, block.rows), pa.array(np.diff(bounds)), lists], names=["id", "n", "found"])

    return texts.mapInArrow(run, f"id {texts.dtypes[0][1]}, n long, found array<struct<term:int,tf:int>>")


@dataclass
class Postings:
    """For each term of a block the texts that hold it, in order, and what it adds to their scores."""

    bounds: np.ndarray
    texts: np.ndarray
    parts: np.ndarray
    highest: np.ndarray

    @classmethod
    def of(cls, rows: np.ndarray, terms: np.ndarray, parts: np.ndarray, n_terms: int) -> Postings:
        order = np.argsort(terms, kind="stable")
        bounds = np.searchsorted(terms[order], np.arange(n_terms + 1))
        highest = np.zeros(n_terms, np.int64)
        np.maximum.at(highest, terms, parts)
        return cls(bounds, rows[order], parts[order], highest)

    def scores(self, texts: np.ndarray, terms: np.ndarray) -> np.ndarray:
        total = np.zeros(len(texts), np.int64)
        for term in terms:
            held = slice(self.bounds[term], self.bounds[term + 1])
            own = self.texts[held]
            if len(own):
                at = np.minimum(np.searchsorted(own, texts), len(own) - 1)
                total += np.where(own[at] == texts, self.parts[held][at], 0)
        return total


def best_texts(postings: Postings, terms: np.ndarray, n_texts: int, top: int, floor: int) -> tuple[np.ndarray, np.ndarray]:
    """Texts of a block, in order of score and place, that may be among the ``top`` of a query; scores below ``floor`` cannot."""
    terms = terms[postings.highest[terms] > 0]
    if not len(terms):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    masks = np.zeros((n_texts, len(terms) // 64 + 1), np.uint64)
    for bit, term in enumerate(terms):
        masks[postings.texts[postings.bounds[term] : postings.bounds[term + 1]], bit // 64] |= np.uint64(1 << bit % 64)
    matched = np.flatnonzero(masks.any(axis=1))
    keys = masks[matched]
    distinct, group = np.unique(keys[:, 0] if keys.shape[1] == 1 else keys.view(f"V{8 * keys.shape[1]}").ravel(), return_inverse=True)
    bits = np.unpackbits(distinct.view(np.uint8).reshape(len(distinct), -1), axis=1, bitorder="little")[:, : len(terms)]
    bounds = bits @ postings.highest[terms]

    order = np.argsort(-bounds, kind="stable")
    by_group = matched[np.argsort(group, kind="stable")]
    ends = offsets_of(np.bincount(group, minlength=len(distinct)))
    texts, scores, at, step = np.zeros(0, np.int64), np.zeros(0, np.int64), 0, 1
    while at < len(order) and bounds[order[at]] >= max(floor, 1):
        chosen = order[at : at + step]
        new = np.concatenate([by_group[ends[g] : ends[g + 1]] for g in chosen[bounds[chosen] >= floor]])
        texts, scores = np.concatenate([texts, new]), np.concatenate([scores, postings.scores(new, terms)])
        kept = np.lexsort((texts, -scores))[:top]
        texts, scores = texts[kept], scores[kept]
        if len(texts) == top:
            floor = max(floor, int(scores[-1]))
        at, step = at + step, 2 * step
    good = scores >= max(floor, 1)
    return texts[good], scores[good]


def _ranked(found: DataFrame, queries: list[tuple[int, np.ndarray]], weights: np.ndarray, n_texts: int, n_terms: int, top: int) -> DataFrame:
    """The best texts of each partition for each query (by its place)."""
    shared = found.sparkSession.sparkContext.broadcast((queries, weights))

    def run(batches):
        asked, weight = shared.value
        best = {}
        id_type = None
        for batch in batches:
            for lo in range(0, batch.num_rows, BLOCK_TEXTS):
                part = batch.slice(lo, BLOCK_TEXTS)
                # places follow ids, so that equal scores rank by id
                part = part.take(pc.sort_indices(part.column(0)))
                ids, lists, id_type = part.column(0), part.column(2), part.column(0).type
                entries = lists.flatten()
                rows = np.repeat(np.arange(len(ids)), np.asarray(lists.value_lengths()))
                terms, tf = (np.asarray(entries.field(i), np.int64) for i in (0, 1))
                length = 50 + 50 * np.asarray(part.column(1)) * n_texts // max(n_terms, 1)
                parts = weight[terms] * (1_000_000_000 * tf // (1000 * tf + 20 * length[rows]))
                postings = Postings.of(rows, terms, parts, len(weight))
                for item, own in asked:
                    held = best.get(item)
                    floor = held[1][-1] if held and len(held[1]) == top else 0
                    texts, scores = best_texts(postings, own, len(ids), top, floor)
                    if len(texts):
                        new = (ids.take(pa.array(texts)), scores)
                        best[item] = _merged(held, new, top) if held else new
        if best:
            items = np.repeat(np.fromiter(best, np.int64, len(best)), [len(s) for _, s in best.values()])
            columns = [pa.array(items), pa.concat_arrays([i for i, _ in best.values()]).cast(id_type), pa.array(np.concatenate([s for _, s in best.values()]))]
            yield pa.RecordBatch.from_arrays(columns, names=["item", "id", "score"])

    return found.mapInArrow(run, f"item long, id {found.dtypes[0][1]}, score long")


def _merged(held: tuple, new: tuple, top: int) -> tuple:
    """The best of two rankings, each a pair of ids and scores."""
    ids, scores = pa.concat_arrays([held[0], new[0]]), np.concatenate([held[1], new[1]])
    table = pa.table({"score": scores, "id": ids})
    order = pc.sort_indices(table, [("score", "descending"), ("id", "ascending")])[:top]
    return ids.take(order), scores[np.asarray(order)]


def rank_texts(
    docs: DataFrame,
    queries: DataFrame,
    work_dir: str,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    top: int = 50,
    part_terms: int = PART_TERMS,
) -> DataFrame:
    """``item_col``, ``rank`` (from 1), ``id_col`` and ``score`` of the ``top`` texts for each query."""
    items = _text_terms(queries.select(F.col(item_col).alias("item"), F.col(item_text_col).cast("string"))).filter(F.size("terms") > 0)
    items = materialize(items.select("item", "terms", F.monotonically_increasing_id().alias("place")), f"{work_dir}/queries")
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string"))
    n_parts = math.ceil((items.agg(F.sum(F.size("terms"))).first()[0] or 0) / part_terms)
    results = []
    for part in range(n_parts):
        own = items.filter(F.pmod(F.xxhash64("place"), F.lit(n_parts)) == part).select("place", "terms").collect()
        wanted = np.unique(np.array([t for r in own for t in r["terms"]], np.int64))
        found = materialize(_occurrences(texts, wanted), f"{work_dir}/found-{part}")
        n_texts, n_terms = found.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
        held = dict(found.select(F.explode("found.term").alias("term")).groupBy("term").count().collect())
        weights = np.array([math.floor(1000 * math.log((2 * n_texts + 2) / (2 * held.get(t, 0) + 1))) for t in range(len(wanted))], np.int64)
        asked = [(r["place"], np.searchsorted(wanted, r["terms"])) for r in own]
        results.append(materialize(_ranked(found, asked, weights, n_texts, n_terms, top), f"{work_dir}/best-{part}"))
    if not results:
        return items.join(texts, F.lit(False)).select(F.col("item").alias(item_col), F.lit(1).alias("rank"), F.col("id").alias(id_col), F.lit(0).cast("long").alias("score"))
    best = results[0]
    for more in results[1:]:
        best = best.union(more)
    order = Window.partitionBy("place").orderBy(F.desc("score"), F.asc("id"))
    ranked = best.withColumnRenamed("item", "place").withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)
    return ranked.join(items.select("place", "item"), "place").select(F.col("item").alias(item_col), "rank", F.col("id").alias(id_col), "score")
