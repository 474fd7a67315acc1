"""Group texts whose sets of word shingles are similar, losing no link between different texts.

1. Each text becomes its set of distinct five-word shingles. Texts with equal sets collapse into the one
   with the smallest id, which stands for them from here on.
2. Min-hash bands bring together texts that may be similar: two texts at the threshold miss each other in
   all bands with a probability below one in a million, more similar ones with far less. Texts connected
   through bands form a candidate group.
3. In each candidate group a signature tree finds the pairs that truly reach the threshold, comparing whole
   sets. Groups beyond a size limit are cut into chunks; if linking the chunks' first members does not
   already join the whole group, chunks are compared pair by pair.
4. Connected links give the component of each text, named by its smallest id.

Letters A to Z are lower-cased; words are separated by ASCII white space. A text of fewer words than a
shingle is one shingle as a whole. Null and empty texts have no shingles and are linked with nothing.
Ids must be unique and not null.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationlens.llm.components import connected_components
from stationlens.llm.signature_tree import link_sets
from stationlens.llm.text_arrays import Block, blocks, find_words, inside_one_row, mix, range_hashes, window_hashes
from stationlens.session import materialize

HASH_BITS = 50
BAND_ROWS = 6
BANDS = 48
CHUNK_SHINGLES = 4_000_000

_FACTORS = np.random.default_rng(99).integers(0, 2**31, BANDS * BAND_ROWS, dtype=np.int64).astype(np.uint32) * np.uint32(2) + np.uint32(1)
_OFFSETS = np.random.default_rng(98).integers(0, 2**32, BANDS * BAND_ROWS, dtype=np.int64).astype(np.uint32)


def shingle_sets(block: Block, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of all rows of a block, and their bounds."""
    upper = (block.data >= 65) & (block.data <= 90)
    data = block.data + upper.astype(np.uint8) * np.uint8(32)
    words = find_words(block)
    hashes = range_hashes(data, words.starts, words.ends)
    inside = inside_one_row(words.bounds, width)
    rows = np.repeat(np.arange(block.rows), words.counts)
    shingles, row = window_hashes(hashes, width)[inside], rows[: len(inside)][inside]
    short = np.flatnonzero((words.counts > 0) & (words.counts < width))
    if len(short):
        whole = [window_hashes(hashes[words.bounds[i] : words.bounds[i + 1]], int(words.counts[i]))[0] for i in short]
        shingles = np.concatenate([shingles, mix(np.array(whole, np.uint64) + words.counts[short].astype(np.uint64))])
        row = np.concatenate([row, short])
    keys = (row.astype(np.uint64) << np.uint64(HASH_BITS)) | (shingles >> np.uint64(64 - HASH_BITS))
    keys.sort()
    keys = keys[np.concatenate(([True], keys[1:] != keys[:-1]))] if len(keys) else keys
    bounds = np.append(np.searchsorted(keys, np.arange(block.rows, dtype=np.uint64) << np.uint64(HASH_BITS)), len(keys))
    return keys & np.uint64((1 << HASH_BITS) - 1), bounds


def band_keys(shingles: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One key for each band and non-empty set; sets with equal keys may be similar."""
    starts = bounds[:-1][np.diff(bounds) > 0]
    if not len(starts):
        return np.zeros((0, BANDS), np.int64)
    short = mix(shingles).astype(np.uint32)
    keys = np.zeros((len(starts), BANDS), np.uint64)
    for i, (factor, offset) in enumerate(zip(_FACTORS, _OFFSETS)):
        lowest = np.minimum.reduceat((short ^ offset) * factor, starts)
        band = i // BAND_ROWS
        keys[:, band] = mix(keys[:, band] + lowest + np.uint64(band + 1))
    return keys.view(np.int64)


def _set_table(docs: DataFrame, width: int) -> DataFrame:
    def run(batches):
        for batch in batches:
            for block in blocks(batch.column(1)):
                shingles, bounds = shingle_sets(block, width)
                sizes = np.diff(bounds)
                sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(shingles + np.uint64(1)))))
                more = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(shingles + np.uint64(1 << 60)))))
                keys = band_keys(shingles, bounds)
                offsets = np.concatenate(([0], np.cumsum(np.where(sizes > 0, BANDS, 0)))).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(block.first, block.rows),
                        pa.array(sizes.astype(np.int64)),
                        *(pa.array((s[bounds[1:]] - s[bounds[:-1]]).view(np.int64)) for s in (sums, more)),
                        pa.ListArray.from_arrays(pa.array(offsets), pa.array(keys.ravel())),
                    ],
                    names=["id", "n_shingles", "sum_a", "sum_b", "keys"],
                )

    return docs.mapInArrow(run, f"id {dict(docs.dtypes)['id']}, n_shingles long, sum_a long, sum_b long, keys array<long>")


def _verified_links(rows: DataFrame, percent: int, width: int) -> DataFrame:
    """Links within each (grp, part, other) task; ``rows`` also have id, side, label and text."""
    id_type = dict(rows.dtypes)["id"]
    columns = ["grp", "part", "other", "id", "side", "label", "_text"]

    def links(table: pa.Table):
        sets = []
        for block in blocks(table["_text"]):
            shingles, bounds = shingle_sets(block, width)
            sets += [shingles[a:b] for a, b in zip(bounds, bounds[1:])]
        task = np.stack([np.asarray(table[c]) for c in ("grp", "part", "other")])
        cuts = np.concatenate(([0], np.flatnonzero((task[:, 1:] != task[:, :-1]).any(axis=0)) + 1, [table.num_rows]))
        side, label, ids = np.asarray(table["side"]), np.asarray(table["label"]), np.asarray(table["id"])
        pairs = []
        for lo, hi in zip(cuts.tolist(), cuts[1:].tolist()):
            split = int((side[lo:hi] == 0).sum())
            own = link_sets(sets[lo:hi], label[lo:hi], percent, split if split < hi - lo else None) if hi - lo > 1 else []
            pairs += [(ids[lo + i], ids[lo + j]) for i, j in own]
        a, b = zip(*pairs) if pairs else ((), ())
        return pa.RecordBatch.from_arrays([pa.array(a, table["id"].type), pa.array(b, table["id"].type)], names=["a", "b"])

    def run(batches):
        held = []
        for batch in batches:
            if not batch.num_rows:
                continue
            held.append(batch)
            table = pa.Table.from_batches(held)
            last = [table[c][-1].as_py() for c in columns[:3]]
            # rows are sorted by task; the last task may go on in the next batch
            start = table.num_rows
            same = np.logical_and.reduce([np.asarray(table[c]) == v for c, v in zip(columns[:3], last)])
            start -= int(same.sum())
            if start:
                yield links(table.slice(0, start))
                held = table.slice(start).combine_chunks().to_batches()
        if held:
            yield links(pa.Table.from_batches(held))

    dealt = rows.select(*columns).repartition("grp", "part", "other").sortWithinPartitions("grp", "part", "other", "side")
    return dealt.mapInArrow(run, f"a {id_type}, b {id_type}")


def similar_texts(
    docs: DataFrame, work_dir: str, *, id_col: str = "doc_id", text_col: str = "text", width: int = 5, percent: int = 80, chunk_shingles: int = CHUNK_SHINGLES
) -> DataFrame:
    """``id_col``, ``n_shingles`` and ``component_id`` (smallest id reachable by links) of every text."""
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("_text"))
    sets = materialize(_set_table(texts, width), f"{work_dir}/sets")
    same = ["n_shingles", "sum_a", "sum_b"]
    copies = sets.filter("n_shingles > 0").groupBy(*same).agg(F.min("id").alias("rep"), F.count("*").alias("n")).filter("n > 1").drop("n")
    plain = sets.select("id", *same)
    classes = plain.join(copies, same, "left").select("id", "n_shingles", F.coalesce("rep", "id").alias("rep"))
    classes = materialize(classes, f"{work_dir}/classes")

    keyed = sets.join(classes.filter("id <> rep").select("id"), "id", "left_anti").select("id", F.explode("keys").alias("key"))
    shared = keyed.groupBy("key").agg(F.min("id").alias("a"), F.max("id").alias("z")).filter("a < z").drop("z")
    near = keyed.join(shared, "key").filter("id <> a").select("a", F.col("id").alias("b")).distinct()
    groups = connected_components(near, f"{work_dir}/candidates").withColumnsRenamed({"node": "id", "component": "grp"})
    groups = groups.join(classes.filter("id = rep").select("id", "n_shingles"), "id")
    parts = groups.groupBy("grp").agg(F.ceil(F.sum("n_shingles") / chunk_shingles).cast("int").alias("parts"))
    members = groups.join(parts, "grp").select("id", "grp", "parts", F.pmod(F.xxhash64("id"), "parts").cast("int").alias("part"))
    members = materialize(members.join(texts, "id"), f"{work_dir}/members")

    alone = members.select("grp", "part", F.col("part").alias("other"), "id", F.lit(0).alias("side"), F.col("id").alias("label"), "_text")
    links = materialize(_verified_links(alone, percent, width), f"{work_dir}/links")
    split = members.filter("parts > 1")
    if not split.isEmpty():
        links = links.union(_links_across(split, links, percent, width, work_dir))
    found = connected_components(links, f"{work_dir}/components").withColumnRenamed("node", "rep")
    result = classes.join(found, "rep", "left")
    return result.select(F.col("id").alias(id_col), "n_shingles", F.coalesce("component", "rep").alias("component_id"))


def _links_across(split: DataFrame, links: DataFrame, percent: int, width: int, work_dir: str) -> DataFrame:
    """Links between the chunks of groups too large for one task."""

    def labelled(known: DataFrame, name: str) -> DataFrame:
        labels = connected_components(known, f"{work_dir}/{name}").withColumnsRenamed({"node": "id", "component": "label"})
        rows = split.join(labels, "id", "left")
        return materialize(rows.withColumn("label", F.coalesce("label", "id")), f"{work_dir}/{name}-labels")

    rows = labelled(links, "within")
    firsts = rows.groupBy("grp", "part").agg(F.min("label").alias("id"))
    firsts = split.join(firsts, ["grp", "part", "id"]).select("grp", F.lit(-1).alias("part"), F.lit(-1).alias("other"), "id", F.lit(0).alias("side"), F.col("id").alias("label"), "_text")
    first_links = materialize(_verified_links(firsts, percent, width), f"{work_dir}/first-links")
    rows = labelled(links.union(first_links), "joined")
    open_groups = rows.groupBy("grp").agg(F.min("label").alias("x"), F.max("label").alias("y")).filter("x < y").select("grp")
    others = F.expr("filter(sequence(0, parts - 1), x -> x <> part)")
    pairs = rows.join(open_groups, "grp").select("*", F.explode(others).alias("with"))
    pairs = pairs.select(
        "grp", F.least("part", "with").alias("part"), F.greatest("part", "with").alias("other"), "id", (F.col("part") > F.col("with")).cast("int").alias("side"), "label", "_text"
    )
    return first_links.union(materialize(_verified_links(pairs, percent, width), f"{work_dir}/cross-links"))
