"""Label every word of a text with its language by a linear-chain conditional random field.

Texts that switch languages need labels per word, not per text. Each word is described by its
prefixes, suffixes, letter trigrams and itself as a lexicon entry; learned transitions between the
labels of neighbouring words tie them together, and forward-backward gives each word's label
probabilities over the whole text. Training sequences are spliced from spans of texts in different
languages, so that the model sees switches.

A text's language is the one with the greatest mean probability over its words. Null texts and texts
without a letter get the language ``und`` and the score 0. Repeated rows are labelled alike.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from stationlens.llm.samples import labelled_sample
from stationlens.llm.text_arrays import Block, blocks, find_words, range_hashes, row_sums

BUCKET_BITS = 17
PREFIXES = (1, 2, 3)
SUFFIXES = (1, 2, 3, 4)
SEGMENT = 32

_LETTER = np.zeros(256, dtype=bool)
_LETTER[[*range(65, 91), *range(97, 123)]] = True


@dataclass
class WordFeatures:
    """Hashed features of distinct words: affixes and the word itself, and letter trigrams as (word, bucket)."""

    fixed: np.ndarray
    trigram_words: np.ndarray
    trigrams: np.ndarray
    trigram_counts: np.ndarray


def _flatten(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    return np.repeat(starts - (np.cumsum(sizes) - sizes), sizes) + np.arange(int(sizes.sum()))


def word_features(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> WordFeatures:
    sizes = ends - starts
    data = data[_flatten(starts, sizes)]
    data = data + ((data >= 65) & (data <= 90)).astype(np.uint8) * np.uint8(32)
    ends = np.cumsum(sizes)
    starts = ends - sizes

    def bucket(a, b, kind):
        return ((range_hashes(data, a, b) * np.uint64(2 * kind + 1)) >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)

    fixed = [bucket(starts, np.minimum(starts + n, ends), n) for n in PREFIXES]
    fixed += [bucket(np.maximum(ends - n, starts), ends, 10 + n) for n in SUFFIXES]
    fixed.append(bucket(starts, ends, 20))
    counts = np.maximum(sizes - 2, 0)
    at = _flatten(starts, counts)
    return WordFeatures(np.stack(fixed, axis=1), np.repeat(np.arange(len(starts)), counts), bucket(at, at + 3, 30), counts)


@dataclass
class LanguageModel:
    labels: list[str]
    weights: np.ndarray
    transitions: np.ndarray

    def emissions(self, f: WordFeatures) -> np.ndarray:
        """Log potential of each label for each distinct word."""
        n = len(f.fixed)
        out = self.weights[f.fixed].sum(axis=1)
        share = 1 / np.maximum(f.trigram_counts, 1)
        for label in range(len(self.labels)):
            out[:, label] += np.bincount(f.trigram_words, self.weights[f.trigrams, label], minlength=n) * share
        return out


def forward_backward(emissions: np.ndarray, bounds: np.ndarray, transitions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward and backward messages of every word, each scaled to sum 1.

    ``emissions`` are potentials (not logs) of the words of all sequences; sequence i holds the words
    bounds[i] to bounds[i + 1] and follows a word of unknown label. Sequences are cut into segments
    whose transfer matrices are multiplied in step for all segments; messages then pass from segment
    to segment and back into each one, which gives exact results without a loop over words.
    """
    n_labels = emissions.shape[1]
    sizes = np.diff(bounds)
    per_row = -(-sizes // SEGMENT)
    first = np.cumsum(per_row) - per_row
    total = int(per_row.sum())
    alpha, beta = np.zeros_like(emissions), np.zeros_like(emissions)
    if not total:
        return alpha, beta
    within = np.arange(total) - np.repeat(first, per_row)
    starts = np.repeat(bounds[:-1], per_row) + within * SEGMENT
    lengths = np.minimum(SEGMENT, np.repeat(bounds[1:], per_row) - starts)
    steps = [(np.flatnonzero(lengths > k), k) for k in range(SEGMENT)]

    transfer = np.broadcast_to(np.eye(n_labels), (total, n_labels, n_labels)).copy()
    for live, k in steps:
        now = (transfer[live].reshape(-1, n_labels) @ transitions).reshape(-1, n_labels, n_labels) * emissions[starts[live] + k][:, None, :]
        transfer[live] = now / now.max(axis=(1, 2), keepdims=True) if k % 8 == 7 else now

    def scaled(x):
        return x / x.sum(axis=-1, keepdims=True)

    into = np.full((total, n_labels), 1 / n_labels)
    back = np.full((total, n_labels), 1 / n_labels)
    rows = np.argsort(-per_row, kind="stable")
    longest_first = per_row[rows]
    for step in range(1, int(per_row.max())):
        live = rows[: np.searchsorted(-longest_first, -step, side="left")]
        at = first[live] + step
        into[at] = scaled(np.einsum("si,sij->sj", into[at - 1], transfer[at - 1]))
        at = first[live] + per_row[live] - step
        back[at - 1] = scaled(np.einsum("sij,sj->si", transfer[at], back[at]))

    for live, k in steps:
        into[live] = scaled((into[live] @ transitions) * emissions[starts[live] + k])
        alpha[starts[live] + k] = into[live]
    for live, k in reversed(steps):
        at = starts[live] + k
        beta[at] = back[live]
        back[live] = scaled((emissions[at] * back[live]) @ transitions.T)
    return alpha, beta


def _potentials(logs: np.ndarray) -> np.ndarray:
    return np.exp(np.maximum(logs - logs.max(axis=1, keepdims=True), -12))


def word_probabilities(model: LanguageModel, block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Label probabilities of every word of a block, and the word bounds of its rows."""
    words = find_words(block)
    if not len(words.starts):
        return np.zeros((0, len(model.labels))), words.bounds
    _, index, inverse = np.unique(range_hashes(block.data, words.starts, words.ends), return_index=True, return_inverse=True)
    order = np.argsort(index)
    place = np.empty_like(order)
    place[order] = np.arange(len(order))
    distinct = _potentials(model.emissions(word_features(block.data, words.starts[index[order]], words.ends[index[order]])))
    alpha, beta = forward_backward(distinct[place[inverse]], words.bounds, model.transitions)
    both = alpha * beta
    return both / both.sum(axis=1, keepdims=True), words.bounds


def _spliced(texts: list[list[bytes]], labels: np.ndarray, rng, n_sequences: int) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """Training sequences made of spans from several texts, with the label of each word."""
    words, tags, bounds = [], [], [0]
    for _ in range(n_sequences):
        for _ in range(int(rng.integers(1, 5))):
            i = int(rng.integers(len(texts)))
            size = int(rng.integers(3, 40))
            at = int(rng.integers(max(1, len(texts[i]) - size + 1)))
            span = texts[i][at : at + size]
            words += span
            tags += [labels[i]] * len(span)
        bounds.append(len(words))
    return words, np.array(tags), np.array(bounds)


def fit_languages(sample: list[tuple[str, str]], sequences: int = 3000, rounds: int = 40, rate: float = 0.5, decay: float = 1e-6) -> LanguageModel | None:
    """Maximise the conditional likelihood of the labels of spliced sequences with Adagrad."""
    sample = [(text.encode().split(), label) for text, label in sample if text.split()]
    labels = sorted({label for _, label in sample})
    if not labels:
        return None
    rng = np.random.default_rng(11)
    words, tags, bounds = _spliced([w for w, _ in sample], np.array([labels.index(y) for _, y in sample]), rng, sequences)
    distinct, inverse = np.unique(np.array(words, dtype=object), return_inverse=True)
    ends = np.cumsum([len(w) for w in distinct])
    features = word_features(np.frombuffer(b"".join(distinct), np.uint8), ends - [len(w) for w in distinct], ends)
    n = len(labels)
    model = LanguageModel(labels, np.zeros((1 << BUCKET_BITS, n)), np.full((n, n), 1 / n))
    logs = np.zeros((n, n))
    seen, seen_logs = np.full(model.weights.shape, 1e-1), np.full((n, n), 1e-1)
    truth = np.eye(n)[tags]
    inner = np.ones(len(tags), dtype=bool)
    inner[bounds[:-1]] = False
    after = np.flatnonzero(inner)
    share = 1 / np.maximum(features.trigram_counts, 1)
    for _ in range(rounds):
        potentials = _potentials(model.emissions(features))[inverse]
        alpha, beta = forward_backward(potentials, bounds, model.transitions)
        both = alpha * beta
        error = both / both.sum(axis=1, keepdims=True) - truth
        pairs = alpha[after - 1][:, :, None] * model.transitions * (potentials[after] * beta[after])[:, None, :]
        expected = (pairs / pairs.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
        change = (expected - truth[after - 1].T @ truth[after]) / len(tags)
        seen_logs += change**2
        logs -= rate * change / np.sqrt(seen_logs)
        model.transitions = np.exp(logs - logs.max())
        by_word = np.column_stack([np.bincount(inverse, error[:, y], minlength=len(distinct)) for y in range(n)]) / len(tags) * 100
        gradient = decay * model.weights
        for y in range(n):
            for column in features.fixed.T:
                gradient[:, y] += np.bincount(column, by_word[:, y], minlength=len(gradient))
            gradient[:, y] += np.bincount(features.trigrams, (by_word[:, y] * share)[features.trigram_words], minlength=len(gradient))
        seen += gradient**2
        model.weights -= rate * gradient / np.sqrt(seen)
    return model


def learn_languages(
    docs: DataFrame, usable: Column, *, id_col: str = "doc_id", text_col: str = "text", label_col: str = "lang", per_label: int = 250, max_chars: int = 20_000
) -> LanguageModel | None:
    """Fit on at most about ``per_label`` usable texts of each label; None without any."""
    return fit_languages(labelled_sample(docs, id_col, text_col, label_col, usable, per_label, max_chars))


def _has_letter(block: Block) -> np.ndarray:
    found = row_sums(_LETTER[block.data], block.offsets) > 0
    for row in np.flatnonzero(~found & (row_sums(block.data >= 0x80, block.offsets) > 0)):
        found[row] = any(c.isalpha() for c in block.text(row))
    return found


def label_languages(docs: DataFrame, model: LanguageModel | None, *, text_col: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The columns ``keep`` of every row with its language, score and spans of words in one language."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    source = docs.select(*keep, docs[text_col].alias("_text"))
    types = dict(source.dtypes)
    columns = [*keep, "lang_pred", "score", "spans"]
    span = pa.struct([("first_word", pa.int32()), ("n_words", pa.int32()), ("lang", pa.string())])

    def run(batches):
        crf = shared.value
        names = np.array([*crf.labels, "und"] if crf else ["und"], dtype=object)
        for batch in batches:
            for block in blocks(batch.column(len(keep))):
                known = _has_letter(block) if crf else np.zeros(block.rows, bool)
                best, score = np.full(block.rows, -1), np.zeros(block.rows)
                offsets, values = np.zeros(block.rows + 1, np.int32), pa.array([], span)
                if known.any():
                    shares, bounds = word_probabilities(crf, block)
                    means = np.stack([_sums(shares[:, y], bounds) for y in range(shares.shape[1])], axis=1) / np.maximum(np.diff(bounds), 1)[:, None]
                    best = np.where(known, means.argmax(axis=1), -1)
                    score = np.where(known, np.clip(means.max(axis=1), 0, 1), 0.0)
                    tags = shares.argmax(axis=1)
                    new = np.concatenate(([True], tags[1:] != tags[:-1]))
                    new[bounds[:-1][np.diff(bounds) > 0]] = True
                    at = np.flatnonzero(new)
                    row = np.searchsorted(bounds, at, side="right") - 1
                    offsets = np.searchsorted(at, bounds).astype(np.int32)
                    fields = [(at - bounds[row]).astype(np.int32), np.diff(np.append(at, len(tags))).astype(np.int32)]
                    langs = pa.DictionaryArray.from_arrays(pa.array(tags[at].astype(np.int32)), pa.array(crf.labels)).cast(pa.string())
                    values = pa.StructArray.from_arrays([*map(pa.array, fields), langs], fields=list(span))
                arrays = [batch.column(i).slice(block.first, block.rows) for i in range(len(keep))]
                arrays += [pa.array(names[best].tolist(), pa.string()), pa.array(score), pa.ListArray.from_arrays(pa.array(offsets), values)]
                yield pa.RecordBatch.from_arrays(arrays, names=columns)

    spans = "spans array<struct<first_word:int,n_words:int,lang:string>>"
    return source.mapInArrow(run, ", ".join([*(f"`{c}` {types[c]}" for c in keep), "lang_pred string", "score double", spans]))


def _sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    sums = np.concatenate(([0.0], np.cumsum(values)))
    return sums[bounds[1:]] - sums[bounds[:-1]]
