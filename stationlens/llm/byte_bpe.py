"""Byte-level BPE from a rank file: texts to token ids with character offsets, and ids back to bytes.

A split pattern cuts a text into pieces, and each piece is encoded by itself. The tokenizers library works on
characters, so every byte stands in its vocabulary as a printable character. Each Arrow batch hands the library
only pieces not met before by the worker; ids of the others are looked up.

Token offsets count characters: the map from bytes to characters gives, for each token, the character that its
first byte belongs to and the one after its last byte's. Tokens that share a character split by the vocabulary
both cover it. Decoding turns ids into bytes by the reversed byte table. Bytes of adjoining parts of a text can
be joined even where a character was cut; as text, a cut character shows as U+FFFD at both sides.

Null and empty texts have no tokens; null ids decode to no bytes. Special tokens do not exist here: their
strings are plain text. Repeated texts get equal ids.
"""

from __future__ import annotations

import base64
import os
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers
from tokenizers.models import BPE

from stationlens.llm.string_table import StringTable, offsets_of
from stationlens.llm.text_arrays import Block, blocks

#: Contractions, words, numbers and other runs, each with one space before it, and white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Ids of remembered pieces beyond which a worker starts anew.
MAX_HELD_IDS = 1_500_000
BLOCK_BYTES = 1 << 19


def byte_letters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b if b in printable else next(spare)) for b in range(256)]


_LETTERS = dict(enumerate(byte_letters()))


def read_ranks(path: str) -> dict[bytes, int]:
    """Tokens and their ranks, which are their ids, from lines of base64 text and number."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


def spelled(token: bytes) -> str:
    """A token as the vocabulary spells it."""
    return token.decode("latin-1").translate(_LETTERS)


@lru_cache(maxsize=4)
def token_bytes(path: str) -> StringTable:
    """The bytes of each id: its spelling in the vocabulary by the reversed byte table."""
    names = {rank: spelled(token) for token, rank in read_ranks(path).items()}
    numbers = {ord(letter): byte for byte, letter in _LETTERS.items()}
    return StringTable([names.get(i, "").translate(numbers).encode("latin-1") for i in range(max(names, default=-1) + 1)])


class ByteBpe:
    """Encodes and decodes whole blocks of text by one rank file."""

    _loaded: dict[tuple[str, str], ByteBpe] = {}

    @classmethod
    def of(cls, path: str, pattern: str = SPLIT_PATTERN) -> ByteBpe:
        """The worker's codec for ``path``, kept between tasks."""
        if (path, pattern) not in cls._loaded:
            cls._loaded[path, pattern] = cls(path, pattern)
        return cls._loaded[path, pattern]

    def __init__(self, path: str, pattern: str = SPLIT_PATTERN):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        ranks = read_ranks(path)
        # adjoining parts merge whenever they form a token, the lowest rank first
        merges = [(spelled(t[:i]), spelled(t[i:])) for t in sorted(ranks, key=ranks.get) for i in range(1, len(t)) if t[:i] in ranks and t[i:] in ranks]
        self.library = Tokenizer(BPE(vocab={spelled(t): r for t, r in ranks.items()}, merges=merges, ignore_merges=True))
        self.library.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.split = regex.compile(pattern).findall
        self.tokens = token_bytes(path)
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.starts, self.sizes, self.ids = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int32)

    def _remember(self, pieces: list[str]) -> None:
        found = [e.ids for e in self.library.encode_batch_fast(pieces, add_special_tokens=False)]
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        self.known.update(zip(pieces, range(len(self.sizes), len(self.sizes) + len(pieces))))
        self.starts = np.concatenate([self.starts, len(self.ids) + np.cumsum(sizes) - sizes])
        self.sizes = np.concatenate([self.sizes, sizes])
        self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(found), np.int32, int(sizes.sum()))])

    def encode(self, block: Block) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts of a block, and the bounds of each text in them."""
        texts = [self.split(block.text(row)) for row in range(block.rows)]
        pieces = list(chain.from_iterable(texts))
        if len(self.ids) > MAX_HELD_IDS:
            self._forget()
        new = set(pieces).difference(self.known)
        if new:
            self._remember(list(new))
        places = np.fromiter(map(self.known.__getitem__, pieces), np.int64, len(pieces))
        sizes = self.sizes[places]
        ends = offsets_of(sizes)
        ids = self.ids[np.repeat(self.starts[places] - ends[:-1], sizes) + np.arange(ends[-1])]
        return ids, ends[offsets_of(np.fromiter(map(len, texts), np.int64, len(texts)))]

    def character_offsets(self, block: Block, ids: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First character of each token, and the one after its last, counted from the start of its text."""
        ends = np.cumsum(self.tokens.sizes[ids])
        starts = ends - self.tokens.sizes[ids]
        character = np.cumsum((block.data & 0xC0) != 0x80) - 1  # continuation bytes belong to the character before
        first = np.repeat(character[np.minimum(block.offsets[:-1], len(character) - 1)] if len(character) else np.zeros(block.rows, int), np.diff(bounds))
        return (character[starts] - first).astype(np.int32), (character[ends - 1] + 1 - first).astype(np.int32)


def _lists(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(values))


def encode_texts(
    docs: DataFrame, ranks_path: str, *, id_col: str = "doc_id", text_col: str = "text", pattern: str = SPLIT_PATTERN, with_offsets: bool = False
) -> DataFrame:
    """``id_col`` and ``ids`` of every text; with offsets also ``starts`` and ``ends``, in characters."""
    names = [id_col, "ids", *(["starts", "ends"] if with_offsets else [])]

    def run(batches):
        codec = ByteBpe.of(ranks_path, pattern)
        for batch in batches:
            for block in blocks(batch.column(1), BLOCK_BYTES):
                ids, bounds = codec.encode(block)
                columns = [ids, *(codec.character_offsets(block, ids, bounds) if with_offsets else [])]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(block.first, block.rows), *(_lists(c, bounds) for c in columns)], names=names)

    source = docs.select(F.col(id_col), F.col(text_col).cast("string"))
    return source.mapInArrow(run, ", ".join([f"`{id_col}` {source.dtypes[0][1]}", *(f"{n} array<int>" for n in names[1:])]))


def decode_ids(tokens: DataFrame, ranks_path: str, *, ids_col: str = "ids") -> DataFrame:
    """All columns of ``tokens`` and ``decoded``, the bytes that the ids stand for.

    ``decoded_text`` makes text of them. An id that the rank file lacks is an error.
    """
    source = tokens.drop("decoded")
    place, names = source.columns.index(ids_col), [*source.columns, "decoded"]

    def run(batches):
        table = token_bytes(ranks_path)
        for batch in batches:
            column = batch.column(place)
            sizes = np.array(column.value_lengths().fill_null(0), np.int64)
            ids = np.array(column.flatten(), np.int64)
            if len(ids) and (ids.min() < 0 or ids.max() >= len(table.sizes)):
                raise ValueError("an id is not in the vocabulary")
            ends = offsets_of(table.sizes[ids])[offsets_of(sizes)]
            data = pa.Array.from_buffers(pa.large_binary(), batch.num_rows, [None, pa.py_buffer(ends), pa.py_buffer(table.join(ids))])
            yield pa.RecordBatch.from_arrays([*batch.columns, data.cast(pa.binary())], names=names)

    return source.mapInArrow(run, ", ".join([*(f"`{c}` {t}" for c, t in source.dtypes), "decoded binary"]))


def decoded_text(column: str = "decoded") -> F.Column:
    """Decoded bytes as text, with U+FFFD in place of characters that were cut."""
    return F.make_valid_utf8(F.col(column).cast("string"))
