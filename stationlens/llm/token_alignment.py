"""Align the tokens of two tokenizers over the same texts.

Both tokenizers cut the bytes of a text, a byte-level BPE (A) and a piece model (B). Each token points to the
token of the other side that overlaps it and reaches farthest to the right, or to itself if none reaches
farther. Following these pointers from any token leads to the place where tokens of both sides end together.
Instead of walking, all pointers of a block of texts jump to their targets' targets at once until none moves,
which takes as many steps as the longest chain has binary digits. Tokens with the same terminal token form a
group, the smallest stretch of bytes that both tokenizers cut out as a whole.

Two tokens are linked where their byte ranges overlap. How often two ids are linked in the whole corpus tells
which token of A a token of B stands for; ``alignment_scores`` measures each text by these counts.

B puts a space before every text, so A encodes the text with a space as well. Strings of special tokens are
plain text. Null and empty texts, and texts that a tokenizer doesn't give back byte for byte, have no tokens.
Repeated texts are counted each.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from stationlens.llm.byte_bpe import byte_letters
from stationlens.llm.string_table import StringTable, offsets_of, row_digests
from stationlens.llm.text_arrays import blocks
from stationlens.llm.token_ids import TextEncoder
from stationlens.operators.joins import lookup_join
from stationlens.session import materialize

BLOCK_BYTES = 1 << 20
#: Bits of a pair's key that hold the id of B.
ID_BITS = 24


class TokenPair:
    """Both tokenizers with the bytes of their tokens."""

    _loaded: dict[tuple[str, str], TokenPair] = {}

    @classmethod
    def of(cls, bpe_path: str, piece_path: str) -> TokenPair:
        """The worker's pair for these files, kept between tasks."""
        if (bpe_path, piece_path) not in cls._loaded:
            cls._loaded[bpe_path, piece_path] = cls(bpe_path, piece_path)
        return cls._loaded[bpe_path, piece_path]

    def __init__(self, bpe_path: str, piece_path: str):
        self.bpe = TextEncoder.of(bpe_path, special_as_text=True)
        self.pieces = SentencePieceProcessor(model_file=piece_path)
        numbers = {letter: byte for byte, letter in enumerate(byte_letters())}
        library = self.bpe.tokenizer
        names = [library.id_to_token(i) or "" for i in range(library.get_vocab_size())]
        self.a_bytes = StringTable([bytes(numbers[c] for c in name) for name in names])
        self.b_bytes = StringTable([_piece_bytes(self.pieces.id_to_piece(i)) for i in range(self.pieces.get_piece_size())])
        # ids as text with each mark that may follow one
        self.marks = {side: StringTable([b"%d%s" % (i, mark) for mark in (b",", b"|" if side == "a" else b";", b"") for i in range(len(table.sizes))]) for side, table in (("a", self.a_bytes), ("b", self.b_bytes))}

    def encode(self, column: pa.Array):
        """For each block of texts: its rows, and ids and row bounds of both sides."""
        spaced = pc.binary_join_element_wise(pa.scalar(" ", pa.large_string()), pc.fill_null(column.cast(pa.large_string()), ""), pa.scalar("", pa.large_string()))
        for block in blocks(spaced, BLOCK_BYTES):
            a, a_bounds = self.bpe.encode(block)
            a = np.delete(a, a_bounds[1:] - 1).astype(np.int64)  # without the end id of each text
            a_bounds = a_bounds - np.arange(block.rows + 1)
            found = self.pieces.encode([block.text(row)[1:] for row in range(block.rows)], num_threads=1)
            b, b_bounds = np.concatenate([np.array(ids, np.int64) for ids in found]), offsets_of(np.array([len(ids) for ids in found]))
            usable = np.diff(block.offsets) > 1
            for ids, bounds, table in ((a, a_bounds, self.a_bytes), (b, b_bounds, self.b_bytes)):
                usable &= _same_rows(table.join(ids), offsets_of(table.sizes[ids])[bounds], block.data, block.offsets)
            yield block, *(x for ids, bounds in ((a, a_bounds), (b, b_bounds)) for x in _rows_kept(ids, bounds, usable))


def _piece_bytes(piece: str) -> bytes:
    byte = re.fullmatch(r"<0x([0-9A-F]{2})>", piece)
    return bytes([int(byte[1], 16)]) if byte else piece.replace("▁", " ").encode()


def _same_rows(data: np.ndarray, offsets: np.ndarray, other: np.ndarray, other_offsets: np.ndarray) -> np.ndarray:
    """Which rows hold the same bytes on both sides."""
    same = np.diff(offsets) == np.diff(other_offsets)
    if same.all() and np.array_equal(data, other):
        return same
    for row in np.flatnonzero(same):
        same[row] = np.array_equal(data[offsets[row] : offsets[row + 1]], other[other_offsets[row] : other_offsets[row + 1]])
    return same


def _rows_kept(ids: np.ndarray, bounds: np.ndarray, kept: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    sizes = np.diff(bounds)
    return ids[np.repeat(kept, sizes)], offsets_of(sizes * kept)


def group_tokens(a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The group of each token of A and of B, numbered from the left, by pointer jumping.

    Both sides cut the same bytes, and the ends of their tokens rise.
    """
    n_a = len(a_ends)
    # the other side's token that holds a token's last byte overlaps it and reaches farthest
    to_b = np.searchsorted(b_ends, a_ends)
    to_a = np.searchsorted(a_ends, b_ends)
    itself = np.arange(len(b_ends)) + n_a
    target = np.concatenate((to_b + n_a, np.where(a_ends[to_a] > b_ends, to_a, itself)))
    while True:
        farther = target[target]
        if np.array_equal(farther, target):
            break
        target = farther
    terminal = np.zeros(len(b_ends) + 1, np.int64)
    terminal[1:] = np.cumsum(target[n_a:] == itself)
    groups = terminal[target - n_a]
    return groups[:n_a], groups[n_a:]


def linked_tokens(a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of the overlapping tokens of A and B: one link for each stretch between ends of either side."""
    ends = np.union1d(a_ends, b_ends)
    return np.searchsorted(a_ends, ends), np.searchsorted(b_ends, ends)


def _group_texts(pair: TokenPair, a: np.ndarray, a_groups: np.ndarray, b: np.ndarray, b_groups: np.ndarray, a_rows: np.ndarray, b_rows: np.ndarray, rows: int) -> list[str]:
    """SHA-256 of each row's groups, written as ``a1,a2|b1;a3|b2``; empty for a row without tokens."""

    def marked(ids: np.ndarray, groups: np.ndarray, own: np.ndarray, table: StringTable, side: str) -> tuple[np.ndarray, np.ndarray]:
        last = np.append(groups[1:] != groups[:-1], True)[: len(groups)]
        mark = last.astype(np.int64)
        if side == "b":
            mark[np.append(own[1:] != own[:-1], True)[: len(own)]] = 2
        keys = ids + mark * (len(table.sizes) // 3)
        return table.join(keys), table.sizes[keys]

    texts = [marked(ids, groups, own, pair.marks[side], side) for ids, groups, own, side in ((a, a_groups, a_rows, "a"), (b, b_groups, b_rows, "b"))]
    # the groups of both sides take turns
    n = int(a_groups[-1]) + 1 if len(a_groups) else 0
    sizes = np.stack([np.bincount(groups, size, n).astype(np.int64) for (_, size), groups in zip(texts, (a_groups, b_groups))], axis=1)
    sources = np.stack([np.cumsum(sizes[:, 0]) - sizes[:, 0], len(texts[0][0]) + np.cumsum(sizes[:, 1]) - sizes[:, 1]], axis=1)
    flat, start = sizes.ravel(), sources.ravel()
    data = np.concatenate([t for t, _ in texts])[np.repeat(start - np.cumsum(flat) + flat, flat) + np.arange(flat.sum())]
    lengths = np.bincount(a_rows, texts[0][1], rows) + np.bincount(b_rows, texts[1][1], rows)
    return [digest if length else "" for digest, length in zip(row_digests(data, offsets_of(lengths.astype(np.int64))), lengths)]


def align_tokens(docs: DataFrame, bpe_path: str, piece_path: str, *, id_col: str = "doc_id", text_col: str = "text", with_groups: bool = False) -> DataFrame:
    """Tokens, groups and links of every text.

    ``pairs`` lists the linked id pairs, each once with how often it is linked; ``pair_ids`` takes a pair's key
    apart. With ``with_groups`` the ids of each group follow, else only their digest.
    """
    counts = ["n_a", "n_b", "n_groups", "n_links"]

    def run(batches):
        pair = TokenPair.of(bpe_path, piece_path)
        for batch in batches:
            for block, a, a_bounds, b, b_bounds in pair.encode(batch.column(1)):
                rows = np.arange(block.rows)
                a_rows, b_rows = np.repeat(rows, np.diff(a_bounds)), np.repeat(rows, np.diff(b_bounds))
                a_ends, b_ends = np.cumsum(pair.a_bytes.sizes[a]), np.cumsum(pair.b_bytes.sizes[b])
                a_groups, b_groups = group_tokens(a_ends, b_ends)
                link_a, link_b = linked_tokens(a_ends, b_ends)
                link_rows = a_rows[link_a]
                group_rows = a_rows[np.flatnonzero(np.diff(a_groups, prepend=-1))]
                columns = [np.bincount(r, minlength=block.rows) for r in (a_rows, b_rows, group_rows, link_rows)]
                digests = _group_texts(pair, a, a_groups, b, b_groups, a_rows, b_rows, block.rows)

                keys = a[link_a] << ID_BITS | b[link_b]
                order = np.lexsort((keys, link_rows))
                keys, own = keys[order], link_rows[order]
                first = np.flatnonzero(np.append(True, (keys[1:] != keys[:-1]) | (own[1:] != own[:-1]))[: len(keys)])
                times = np.diff(first, append=len(keys))
                entries = pa.StructArray.from_arrays([pa.array(keys[first]), pa.array(times)], ["pair", "n"])
                arrays = [pa.array(c) for c in columns] + [pa.array(digests), _lists(entries, own[first], block.rows)]
                if with_groups:
                    sides = [_lists(_lists(pa.array(ids), groups, int(groups[-1]) + 1 if len(groups) else 0), group_rows, block.rows) for ids, groups in ((a, a_groups), (b, b_groups))]
                    arrays += sides
                names = ["_id", *counts, "groups_sha256", "pairs", *(["a_groups", "b_groups"] if with_groups else [])]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(block.first, block.rows), *arrays], names=names)

    source = docs.select(F.col(id_col).alias("_id"), F.col(text_col).cast("string"))
    schema = f"_id {source.dtypes[0][1]}, {', '.join(f'{c} long' for c in counts)}, groups_sha256 string, pairs array<struct<pair:long,n:long>>"
    aligned = source.mapInArrow(run, schema + (", a_groups array<array<long>>, b_groups array<array<long>>" if with_groups else ""))
    return aligned.withColumnRenamed("_id", id_col)


def _lists(values: pa.Array, owners: np.ndarray, n: int) -> pa.Array:
    """Lists of the values that each of ``n`` owners has; the owners rise."""
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(owners, np.arange(n + 1)).astype(np.int32)), values)


def pair_ids(pair: str = "pair") -> list[F.Column]:
    """The ids of A and B behind a pair's key."""
    return [F.shiftright(pair, ID_BITS).cast("int").alias("a_id"), F.col(pair).bitwiseAND((1 << ID_BITS) - 1).cast("int").alias("b_id")]


def link_counts(aligned: DataFrame) -> DataFrame:
    """How often each ``pair`` of ids is linked in all texts (``count``), and whether no other id of A is linked more often with its id of B (``best``)."""
    counts = aligned.select(F.inline("pairs")).groupBy("pair").agg(F.sum("n").alias("count"))
    counts = counts.withColumn("b_id", pair_ids()[1])
    highest = counts.groupBy("b_id").agg(F.max("count").alias("highest"))
    return counts.join(highest, "b_id").select("pair", "count", (F.col("count") == F.col("highest")).alias("best"))


def alignment_scores(aligned: DataFrame, work_dir: str, *, id_col: str = "doc_id", max_broadcast_pairs: int = 1_000_000) -> DataFrame:
    """The columns of ``aligned`` but its lists, with ``n_best`` and ``count_sum`` over the links of each text.

    ``n_best`` counts links whose pair is the most frequent one of its id of B, and ``count_sum`` adds up the
    counts of all links. More than ``max_broadcast_pairs`` different pairs are joined by a shuffle, in which the
    texts' ids spread the most frequent ones.
    """
    aligned = materialize(aligned, f"{work_dir}/aligned")
    counts = materialize(link_counts(aligned), f"{work_dir}/counts")
    links = aligned.select(F.col(id_col).alias("_id"), F.inline("pairs"))
    links = lookup_join(links, counts, ["pair"], broadcast_small=counts.count() <= max_broadcast_pairs, salt_by=["_id"])
    scores = links.groupBy("_id").agg(F.sum(F.when(F.col("best"), F.col("n")).otherwise(0)).alias("n_best"), F.sum(F.col("n") * F.col("count")).alias("count_sum"))
    texts = aligned.drop("pairs")
    scored = texts.join(scores, texts[id_col] == scores["_id"], "left").drop("_id")
    return scored.withColumns({c: F.coalesce(c, F.lit(0)) for c in ("n_best", "count_sum")})
