"""Score text quality with a factorisation machine learnt from labelled texts.

The features of a text are its hashed distinct words (log-scaled counts, unit length) and a few
structure statistics with its length as metadata. A factorisation machine adds to the linear score
an interaction of every pair of features, weighted by the inner product of their factor vectors.
The sum over all pairs equals half of (square of the sum minus sum of the squares) for each factor,
so a text is scored in time linear in its words.

Null and empty texts have no words and are scored from their structure alone; equal texts get equal
scores. Without labelled rows of both kinds every text gets the score 0.5.
"""

from __future__ import annotations

import pickle
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationlens.llm.quality_divergence import repeated_lines, repeated_window_words
from stationlens.llm.samples import sampled_rows
from stationlens.llm.text_arrays import Block, blocks, find_words, range_hashes, row_sums

BUCKET_BITS = 16
FACTORS = 8

_CLASSES = [b"#*$%&|<>", b"0123456789", b".,;:?!", b"!", bytes(range(65, 91)), b"\n"]
_TABLES = np.zeros((len(_CLASSES), 256), dtype=bool)
for _i, _members in enumerate(_CLASSES):
    _TABLES[_i, list(_members)] = True
N_STRUCTURE = len(_CLASSES) + 6


@dataclass
class Features:
    """Hashed words as (row, bucket, value) triples, and one row of structure statistics per text."""

    rows: np.ndarray
    buckets: np.ndarray
    values: np.ndarray
    structure: np.ndarray


def text_features(block: Block) -> Features:
    words = find_words(block)
    hashes = range_hashes(block.data, words.starts, words.ends)
    counts = words.counts
    rows = np.repeat(np.arange(block.rows, dtype=np.int64), counts)
    keys = (rows << BUCKET_BITS) | (hashes >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)
    keys.sort()
    first = np.flatnonzero(np.concatenate((np.ones(min(len(keys), 1), bool), keys[1:] != keys[:-1])))
    times = np.diff(np.append(first, len(keys)))
    keys = keys[first]
    rows, buckets = keys >> BUCKET_BITS, keys & ((1 << BUCKET_BITS) - 1)
    values = np.log1p(times)
    norms = np.sqrt(np.bincount(rows, values**2, minlength=block.rows))
    values = values / np.maximum(norms[rows], 1e-9)

    n_bytes = np.diff(block.offsets)
    per_byte = np.maximum(n_bytes, 1)
    per_word = np.maximum(counts, 1)
    shares = [row_sums(t[block.data], block.offsets) / per_byte for t in _TABLES]
    structure = np.column_stack([
        *[np.sqrt(s) for s in shares],
        np.log1p(counts) / 10,
        np.log1p(n_bytes) / 10,
        row_sums(words.ends - words.starts, words.bounds) / per_word / 10,
        np.bincount(rows, minlength=block.rows) / per_word,
        repeated_window_words(hashes, words.bounds) / per_word,
        repeated_lines(block, words.starts) / (1 + row_sums(block.data == 0x0A, block.offsets)),
    ])
    return Features(rows, buckets, values, np.clip(structure, 0, 3))


@dataclass
class FactorisationMachine:
    bias: float
    linear: np.ndarray
    factors: np.ndarray
    centre: np.ndarray
    scale: np.ndarray

    def scores(self, f: Features) -> np.ndarray:
        """Probability of the label 1 for each text."""
        return 1 / (1 + np.exp(-np.clip(self._raw(f)[0], -30, 30)))

    def _raw(self, f: Features) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        n, dense = len(f.structure), (f.structure - self.centre) / self.scale
        size = 1 << BUCKET_BITS
        raw = self.bias + np.bincount(f.rows, f.values * self.linear[f.buckets], minlength=n) + dense @ self.linear[size:]
        totals = dense @ self.factors[size:]
        squares = dense**2 @ self.factors[size:] ** 2
        for k in range(self.factors.shape[1]):
            part = f.values * self.factors[f.buckets, k]
            totals[:, k] += np.bincount(f.rows, part, minlength=n)
            squares[:, k] += np.bincount(f.rows, part**2, minlength=n)
        return raw + 0.5 * (totals**2 - squares).sum(axis=1), totals, dense


def _take(f: Features, chosen: np.ndarray, bounds: np.ndarray) -> Features:
    sizes = bounds[chosen + 1] - bounds[chosen]
    at = np.repeat(bounds[chosen] - np.concatenate(([0], np.cumsum(sizes)[:-1])), sizes) + np.arange(sizes.sum())
    return Features(np.repeat(np.arange(len(chosen)), sizes), f.buckets[at], f.values[at], f.structure[chosen])


def fit_machine(texts: list[str], labels: np.ndarray, weights: np.ndarray, epochs: int = 12, batch: int = 64, rate: float = 0.05, decay: float = 1e-4) -> FactorisationMachine:
    """Adagrad on the weighted logistic loss, in a fixed order."""
    parts, base = [], 0
    for block in blocks(pa.array(texts, pa.large_string())):
        part = text_features(block)
        parts.append(Features((part.rows + base).astype(np.int32), part.buckets.astype(np.int32), part.values.astype(np.float32), part.structure))
        base += block.rows
    f = Features(*(np.concatenate([getattr(p, name) for p in parts]) for name in ("rows", "buckets", "values", "structure")))
    bounds = np.searchsorted(f.rows, np.arange(len(texts) + 1))
    rng = np.random.default_rng(7)
    size = (1 << BUCKET_BITS) + N_STRUCTURE
    model = FactorisationMachine(0.0, np.zeros(size), rng.normal(0, 0.05, (size, FACTORS)), f.structure.mean(axis=0), f.structure.std(axis=0) + 0.05)
    seen_linear, seen_factors = np.full(size, 1e-2), np.full((size, FACTORS), 1e-2)
    for _ in range(epochs):
        order = rng.permutation(len(texts))
        for lo in range(0, len(order), batch):
            chosen = order[lo : lo + batch]
            g = _take(f, chosen, bounds)
            raw, totals, dense = model._raw(g)
            error = (1 / (1 + np.exp(-np.clip(raw, -30, 30))) - labels[chosen]) * weights[chosen] / len(chosen)
            used, slot = np.unique(g.buckets, return_inverse=True)
            pull = error[g.rows] * g.values
            linear = np.bincount(slot, pull, minlength=len(used))
            own = model.factors[g.buckets]
            inner = pull[:, None] * (totals[g.rows] - g.values[:, None] * own)
            factors = np.column_stack([np.bincount(slot, inner[:, k], minlength=len(used)) for k in range(FACTORS)])
            structure = model.factors[1 << BUCKET_BITS :]
            structure_factors = dense.T @ (error[:, None] * totals) - (dense**2 * error[:, None]).sum(axis=0)[:, None] * structure
            at = np.concatenate([used, np.arange(1 << BUCKET_BITS, size)])
            for values, seen, gradient in (
                (model.linear, seen_linear, np.concatenate([linear, dense.T @ error])),
                (model.factors, seen_factors, np.concatenate([factors, structure_factors])),
            ):
                gradient = gradient + decay * values[at]
                seen[at] += gradient**2
                values[at] -= rate * gradient / np.sqrt(seen[at])
            model.bias -= rate * error.sum()
    return model


def learn_quality(
    docs: DataFrame, usable: Column, *, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality", per_label: int = 4000, max_chars: int = 50_000
) -> FactorisationMachine | None:
    """Fit on at most about ``per_label`` usable rows of each label; None if a label is missing.

    Rows are weighted back to the labels' true shares, so that scores remain probabilities. One task fits
    the machine, as the sample is bounded; only the machine comes back.
    """
    sample = sampled_rows(docs, id_col, text_col, label_col, usable, per_label, max_chars)
    shares = {int(r[0]): r[1] for r in docs.filter(usable & F.col(label_col).isNotNull()).groupBy(label_col).count().collect()}
    total = sum(shares.values())

    def fit(batches):
        rows = sorted((draw, text, int(label)) for b in batches for text, label, draw in zip(*(c.to_pylist() for c in b.columns)))
        labels = np.array([label for _, _, label in rows])
        if len(np.unique(labels)) > 1:
            weights = np.array([shares[y] / total / np.mean(labels == y) for y in labels])
            machine = fit_machine([text for _, text, _ in rows], labels, weights)
            yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(machine)])], names=["machine"])

    found = sample.repartition(1).mapInArrow(fit, "machine binary").collect()
    return pickle.loads(found[0][0]) if found else None


def score_quality(docs: DataFrame, model: FactorisationMachine | None, *, text_col: str = "text", threshold: float = 0.3, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The columns ``keep`` of every row with ``score`` (0 to 1) and ``predicted`` (1 from ``threshold`` on)."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    source = docs.select(*keep, *([] if text_col in keep else [text_col]))
    place, n_kept = source.columns.index(text_col), len(keep)

    def run(batches):
        machine = shared.value
        for batch in batches:
            scores = [machine.scores(text_features(b)) if machine else np.full(b.rows, 0.5) for b in blocks(batch.column(place))]
            score = np.concatenate(scores) if scores else np.zeros(0)
            arrays = [*batch.columns[:n_kept], pa.array(score), pa.array((score >= threshold).astype(np.int32))]
            yield pa.RecordBatch.from_arrays(arrays, names=[*keep, "score", "predicted"])

    types = dict(source.dtypes)
    return source.mapInArrow(run, ", ".join([*(f"`{c}` {types[c]}" for c in keep), "score double", "predicted int"]))
