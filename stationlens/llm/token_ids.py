"""Token ids of whole text columns, each distinct word encoded once per worker.

Byte-level BPE never merges across the start of a run of white space, nor between ASCII letters,
digits and punctuation, so a text's ids are the ids of the pieces between such places, each with the
white space before it. A piece met earlier is looked up.
A text where other Unicode white space runs into ASCII white space could be split differently, and is
encoded whole. So is a text that holds the string of a special token, which becomes that token's id unless
the encoder is told to take it as ordinary text.
"""

from __future__ import annotations

import os
import re

import numpy as np
from tokenizers import Tokenizer

from stationlens.llm.text_arrays import IS_SPACE, Block, range_hashes

END_ID = 0
MAX_PIECES = 2_000_000
RECENT_BITS = 20

_KIND = np.zeros(256, dtype=np.uint8)
_KIND[[*range(0x41, 0x5B), *range(0x61, 0x7B)]] = 1
_KIND[[*range(0x30, 0x3A)]] = 2
_KIND[[b for b in range(0x21, 0x7F) if not chr(b).isalnum() and chr(b) != "'"]] = 3  # an apostrophe may join a word


_WIDE_SPACE_LAST = np.zeros(256, dtype=bool)
_WIDE_SPACE_LAST[[*range(0x80, 0x8B), 0x9F, 0xA0, 0xA8, 0xA9, 0xAF]] = True
_WIDE_SPACE_BEFORE = np.zeros(256, dtype=bool)
_WIDE_SPACE_BEFORE[[0x80, 0x81, 0x9A, 0xC2]] = True


def _byte_letters() -> dict[int, str]:
    """The printable stand-in for each byte in byte-level vocabularies."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}


def _pieces(block: Block) -> tuple[np.ndarray, np.ndarray]:
    data = block.data
    cut = np.zeros(len(data) + 1, dtype=bool)
    if len(data):
        space, kind = IS_SPACE[data], _KIND[data]
        cut[1:-1] = (space[1:] & ~space[:-1]) | ((kind[1:] != kind[:-1]) & (kind[1:] > 0) & (kind[:-1] > 0))
        cut[block.offsets] = True
    at = np.flatnonzero(cut)
    return at[:-1], at[1:]


class TextEncoder:
    """Encodes blocks of text with one tokenizer file, remembering up to ``MAX_PIECES`` pieces."""

    _loaded: dict[tuple[str, bool], TextEncoder] = {}

    @classmethod
    def of(cls, path: str, special_as_text: bool = False) -> TextEncoder:
        """The worker's encoder for ``path``, kept between tasks."""
        key = path, special_as_text
        if key not in cls._loaded:
            cls._loaded[key] = cls(*key)
        return cls._loaded[key]

    def __init__(self, path: str, special_as_text: bool = False):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = special_as_text
        special = [] if special_as_text else [t.content.encode() for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.special = re.compile(b"|".join(map(re.escape, special))) if special else None
        self.model = self.tokenizer.model
        self.letters = _byte_letters()
        self._forget()

    def _forget(self) -> None:
        self.keys = np.zeros(0, np.uint64)
        self.places = np.zeros(0, np.int32)
        self.starts = np.zeros(1 << 16, np.int64)
        self.sizes = np.zeros(1 << 16, np.int32)
        self.ids = np.zeros(1 << 18, np.uint32)
        self.ids[0], self.sizes[0] = END_ID, 1  # piece 0 is the end of a text
        self.n_pieces, self.n_ids = 1, 1
        self.recent_keys = np.zeros(1 << RECENT_BITS, np.uint64)
        self.recent_places = np.zeros(1 << RECENT_BITS, np.int32)

    def _piece_ids(self, piece: bytes) -> list[int]:
        text = piece.decode("utf-8", "replace")
        if text[text[:1] == " " :].isalpha():
            return [t.id for t in self.model.tokenize(piece.decode("latin-1").translate(self.letters))]
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _remember(self, keys: np.ndarray, pieces: list[bytes]) -> None:
        found = [self._piece_ids(p) for p in pieces]
        sizes = np.fromiter(map(len, found), np.int32, len(found))
        flat = np.fromiter((i for ids in found for i in ids), np.uint32, int(sizes.sum()))
        for name, used, extra in (("starts", self.n_pieces, len(found)), ("sizes", self.n_pieces, len(found)), ("ids", self.n_ids, len(flat))):
            held = getattr(self, name)
            if used + extra > len(held):
                setattr(self, name, np.concatenate([held, np.zeros(max(len(held), extra), held.dtype)]))
        new = slice(self.n_pieces, self.n_pieces + len(found))
        self.sizes[new] = sizes
        self.starts[new] = self.n_ids + np.cumsum(sizes) - sizes
        self.ids[self.n_ids : self.n_ids + len(flat)] = flat
        at = np.searchsorted(self.keys, keys)
        self.keys = np.insert(self.keys, at, keys)
        self.places = np.insert(self.places, at, np.arange(new.start, new.stop, dtype=np.int32))
        self.n_pieces, self.n_ids = new.stop, self.n_ids + len(flat)

    def encode(self, block: Block) -> tuple[np.ndarray, np.ndarray]:
        """All ids of a block with the end id after each text, and the offsets of its rows in them."""
        if self.n_pieces > MAX_PIECES:
            self._forget()
        starts, ends = _pieces(block)
        keys = range_hashes(block.data, starts, ends)
        slots = (keys >> np.uint64(64 - RECENT_BITS)).astype(np.int64)
        places = self.recent_places[slots]
        missed = np.flatnonzero(self.recent_keys[slots] != keys)
        if len(missed):
            places[missed] = self._look_up(block, keys[missed], starts[missed], ends[missed])
            self.recent_keys[slots[missed]] = keys[missed]
            self.recent_places[slots[missed]] = places[missed]

        row_ends = np.searchsorted(starts, block.offsets[1:])
        pieces = np.insert(places, row_ends, 0)
        sizes = self.sizes[pieces]
        totals = np.concatenate(([0], np.cumsum(sizes)))
        offsets = np.concatenate(([0], totals[row_ends + np.arange(1, block.rows + 1)]))
        flat = self.ids[np.repeat(self.starts[pieces] - totals[:-1], sizes) + np.arange(totals[-1])]
        return self._whole(block, flat, offsets)

    def _look_up(self, block: Block, keys: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        keys, index, inverse = np.unique(keys, return_index=True, return_inverse=True)
        at = np.searchsorted(self.keys, keys)
        new = np.ones(len(keys), bool)
        inside = at < len(self.keys)
        new[inside] = self.keys[at[inside]] != keys[inside]
        if new.any():
            raw = block.data.tobytes()
            self._remember(keys[new], [raw[a:b] for a, b in zip(starts[index[new]].tolist(), ends[index[new]].tolist())])
        return self.places[np.searchsorted(self.keys, keys)][inverse]

    def _whole(self, block: Block, flat: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Re-encode the texts with special tokens, or with white space beyond ASCII before ASCII white space."""
        data, rows = block.data, set()
        for at in np.flatnonzero(_WIDE_SPACE_BEFORE[data[:-2]] & _WIDE_SPACE_LAST[data[1:-1]] & IS_SPACE[data[2:]]):
            if data[max(0, at - 1) : at + 2].tobytes().decode("utf-8", "ignore")[-1:].isspace():
                rows.add(int(np.searchsorted(block.offsets, at, side="right")) - 1)
        for match in self.special.finditer(data) if self.special else ():
            rows.add(int(np.searchsorted(block.offsets, match.start(), side="right")) - 1)
        if not rows:
            return flat, offsets
        parts = [flat[offsets[i] : offsets[i + 1]] for i in range(block.rows)]
        for row in rows:
            ids = self.tokenizer.encode(block.text(row), add_special_tokens=False).ids
            parts[row] = np.array([*ids, END_ID], np.uint32)
        return np.concatenate(parts), np.concatenate(([0], np.cumsum([len(p) for p in parts])))
