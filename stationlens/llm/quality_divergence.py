"""Filter texts whose character and word statistics lie far from those of ordinary prose.

Every text gets two histograms: the share of each character class (lower case, upper case, digits,
white space, punctuation, symbols, other letters) and the share of each common function word. Both
are compared with the average histograms of each language by Jensen-Shannon distance; the text is
judged against the nearest language. Languages without a list of function words are a reference for their own
texts only; texts of a language with too few texts for a reference are not judged by distance. Short texts have unreliable histograms, so each comparison
applies only from a minimum length on. Simple length and repetition rules come first.

Null and empty texts have no words and fail the length rule. Repeated rows are judged alike.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationlens.llm.language_words import COMMON_WORDS
from stationlens.llm.text_arrays import (
    blocks,
    covered,
    find_runs,
    find_words,
    inside_one_row,
    range_hashes,
    repeated,
    row_keys,
    row_sums,
    window_hashes,
)
from stationlens.session import materialize

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 5
CHARACTER_CLASSES = {
    "lower": bytes(range(ord("a"), ord("z") + 1)),
    "upper": bytes(range(ord("A"), ord("Z") + 1)),
    "digit": b"0123456789",
    "space": bytes([0x20, *range(0x09, 0x0E)]),
    "punctuation": b".,;:?!'\"()-",
    "other_letter": bytes(range(0xC2, 0xF5)),
}
LEXICON = sorted({w for words in COMMON_WORDS.values() for w in words.split()})

STATISTICS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"
FEATURES = f"{STATISTICS}, classes array<int>, common array<int>"


def _byte_table(members: bytes) -> np.ndarray:
    table = np.zeros(256, dtype=bool)
    table[list(members)] = True
    return table


def _lower(data: np.ndarray) -> np.ndarray:
    upper = (data >= 65) & (data <= 90)
    return data + upper.astype(np.uint8) * np.uint8(32)


def _lexicon_hashes() -> tuple[np.ndarray, np.ndarray]:
    encoded = [w.encode() for w in LEXICON]
    ends = np.cumsum([len(w) for w in encoded])
    starts = ends - [len(w) for w in encoded]
    hashes = range_hashes(np.frombuffer(b"".join(encoded), np.uint8), starts, ends)
    order = np.argsort(hashes)
    return hashes[order], order


def repeated_window_words(hashes: np.ndarray, bounds: np.ndarray, width: int = REPEAT_WINDOW) -> np.ndarray:
    """Per row, the words lying in a window of ``width`` words that occurs at least twice in the row."""
    inside = inside_one_row(bounds, width)
    if not len(inside):
        return np.zeros(len(bounds) - 1, np.int64)
    rows = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    keys = row_keys(window_hashes(hashes, width), rows[: len(inside)])
    at = np.flatnonzero(inside)
    marks = np.zeros(len(inside), dtype=bool)
    marks[at] = repeated(keys[at])
    return row_sums(covered(marks, width, len(hashes)), bounds)


def repeated_lines(block, word_starts: np.ndarray) -> np.ndarray:
    """Per row, the lines with a word that equal an earlier line of the row."""
    lines = find_runs(block, block.data != 0x0A)
    filled = np.searchsorted(word_starts, lines.ends) > np.searchsorted(word_starts, lines.starts)
    rows = np.repeat(np.arange(block.rows), lines.counts)[filled]
    keys = row_keys(range_hashes(block.data, lines.starts[filled], lines.ends[filled]), rows)
    _, first = np.unique(keys, return_index=True)
    again = np.ones(len(keys), dtype=bool)
    again[first] = False
    return np.bincount(rows[again], minlength=block.rows)


def text_features(docs: DataFrame, id_col: str, text_col: str, *keep: str) -> DataFrame:
    """Statistics and histograms of every text, beside the columns ``id_col`` and ``keep``."""
    source = docs.select(id_col, *keep, F.col(text_col).alias("_text"))
    kept = [c for c in source.columns if c != "_text"]
    lead = np.array([(b & 0xC0) != 0x80 for b in range(256)])
    classes = [_byte_table(members) for members in CHARACTER_CLASSES.values()]
    symbols = _byte_table(SYMBOLS)

    def run(batches):
        known, order = _lexicon_hashes()
        for batch in batches:
            for block in blocks(batch.column(len(kept))):
                words = find_words(block)
                hashes = range_hashes(block.data, words.starts, words.ends)
                n_chars = row_sums(lead[block.data], block.offsets)
                counts = np.stack([row_sums(c[block.data], block.offsets) for c in classes], axis=1)
                counts = np.column_stack([counts, n_chars - counts.sum(axis=1)])
                plain = range_hashes(_lower(block.data), words.starts, words.ends)
                at = np.minimum(np.searchsorted(known, plain), len(known) - 1)
                hit = known[at] == plain
                rows = np.repeat(np.arange(block.rows), words.counts)
                common = np.bincount(rows[hit] * len(known) + order[at[hit]], minlength=block.rows * len(known))
                columns = {
                    "n_words": words.counts,
                    "word_chars": n_chars - counts[:, 3],
                    "n_symbols": row_sums(symbols[block.data], block.offsets),
                    "n_dup_lines": repeated_lines(block, words.starts),
                    "n_repeat_words": repeated_window_words(hashes, words.bounds),
                }
                arrays = [batch.column(i).slice(block.first, block.rows) for i in range(len(kept))]
                arrays += [pa.array(v.astype(np.int64)) for v in columns.values()]
                arrays += [_lists(counts), _lists(common.reshape(block.rows, len(known)))]
                yield pa.RecordBatch.from_arrays(arrays, names=[*kept, *columns, "classes", "common"])

    types = dict(source.dtypes)
    schema = ", ".join(f"`{c}` {types[c]}" for c in kept) + ", " + FEATURES
    return source.mapInArrow(run, schema)


def _lists(values: np.ndarray) -> pa.Array:
    offsets = np.arange(0, values.size + 1, values.shape[1], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values.ravel().astype(np.int32)))


def _matrix(column: pa.Array) -> np.ndarray:
    return np.asarray(column.flatten()).reshape(len(column), -1).astype(np.float64)


def _shares(counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """Histograms as shares of ``totals``, with what the listed entries leave over as a last entry."""
    shares = counts / np.maximum(totals, 1)[:, None]
    return np.column_stack([shares, np.clip(1 - shares.sum(axis=1), 0, 1)])


def language_references(features: DataFrame, lang_col: str, min_texts: int) -> dict[str, tuple[np.ndarray, np.ndarray]]:
    """Average histograms per language over all rows of ``features`` that pass the simple rules.

    Partial sums leave the executors, one row per language and batch. Languages without a list of
    common words need ``min_texts`` texts; the result has one row per language.
    """
    n_classes = len(CHARACTER_CLASSES) + 2

    def run(batches):
        for batch in batches:
            if not batch.num_rows:
                continue
            langs, classes, common, words = (batch.column(i) for i in range(4))
            classes = _matrix(classes)
            shares = np.column_stack([_shares(classes, classes.sum(axis=1)), _shares(_matrix(common), np.asarray(words))])
            names = np.array(langs.to_pylist())
            for name in np.unique(names):
                own = names == name
                yield pa.RecordBatch.from_arrays(
                    [pa.array([str(name)]), pa.array([int(own.sum())]), pa.array([shares[own].sum(axis=0).tolist()])],
                    names=["lang", "texts", "sums"],
                )

    usable = features.filter(F.col(lang_col).isNotNull() & (F.col("n_words") >= 50) & (5 * F.col("n_repeat_words") <= F.col("n_words")))
    partial = usable.select(lang_col, "classes", "common", "n_words").mapInArrow(run, "lang string, texts long, sums array<double>")
    size = n_classes + len(LEXICON) + 1
    sums = partial.groupBy("lang").agg(F.sum("texts").alias("texts"), *[F.sum(F.col("sums")[i]).alias(f"s{i}") for i in range(size)])
    sums = sums.filter(F.col("lang").isin(list(COMMON_WORDS)) | (F.col("texts") >= min_texts))
    found = {}
    for row in sums.collect():
        mean = np.array(row[2:]) / row["texts"]
        found[row["lang"]] = (mean[:n_classes], mean[n_classes:])
    return found


def jensen_shannon(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """Jensen-Shannon distance (0 to 1) of each row of ``p`` to the distribution ``q``."""
    m = (p + q) / 2

    def divergence(a):
        with np.errstate(divide="ignore", invalid="ignore"):
            return np.where(a > 0, a * np.log2(a / m), 0).sum(axis=1)

    return np.sqrt(np.clip((divergence(p) + divergence(np.broadcast_to(q, p.shape))) / 2, 0, 1))


def filter_by_divergence(
    docs: DataFrame,
    work_dir: str,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
    min_words: int = 10,
    max_repeat_percent: int = 20,
    min_chars_for_classes: int = 200,
    max_class_distance: float = 0.27,
    min_words_for_common: int = 100,
    max_total_distance: float = 0.43,
    min_reference_texts: int = 20,
) -> DataFrame:
    """One row per text: its statistics, its distances to the nearest language and the verdict.

    ``base_failed`` marks texts that are too short or repeat themselves; ``kept`` is false for them
    and for texts whose character distance alone, or whose two distances together, pass a limit. The features are written to ``work_dir`` once and read
    for both the references and the verdicts. Without any reference language no text is rejected
    for its distance.
    """
    features = materialize(text_features(docs, id_col, text_col, lang_col), work_dir)
    references = language_references(features, lang_col, min_reference_texts)
    kept = [id_col, *(f.split()[0] for f in STATISTICS.split(", "))]

    def run(batches):
        for batch in batches:
            if not batch.num_rows:
                continue
            n_words, repeats = np.asarray(batch.column(1)), np.asarray(batch.column(5))
            classes = _matrix(batch.column(len(kept)))
            n_chars = classes.sum(axis=1)
            shares, common = _shares(classes, n_chars), _shares(_matrix(batch.column(len(kept) + 1)), n_words)
            nearest = np.full(batch.num_rows, -1)
            best = np.full((batch.num_rows, 2), np.inf)
            langs = np.array(batch.column(len(kept) + 2).to_pylist(), dtype=object)
            for i, (name, (of_classes, of_words)) in enumerate(references.items()):
                own = np.arange(len(langs)) if name in COMMON_WORDS else np.flatnonzero(langs == name)
                distances = np.column_stack([jensen_shannon(shares[own], of_classes), jensen_shannon(common[own], of_words)])
                closer = distances.sum(axis=1) < best[own].sum(axis=1)
                best[own[closer]], nearest[own[closer]] = distances[closer], i
            far = (n_chars >= min_chars_for_classes) & (best[:, 0] > max_class_distance)
            far |= (n_words >= min_words_for_common) & (best.sum(axis=1) > max_total_distance)
            far &= np.array([name is None or name in references for name in langs], dtype=bool)
            failed = (n_words < min_words) | (100 * repeats > max_repeat_percent * n_words)
            names = np.array([*references, None], dtype=object)
            arrays = [batch.column(i) for i in range(len(kept))]
            arrays += [pa.array(failed), pa.array(~failed & ~(far & (nearest >= 0)))]
            arrays += [pa.array(names[nearest].tolist(), pa.string())]
            arrays += [pa.array(best[:, i], mask=nearest < 0) for i in range(2)]
            yield pa.RecordBatch.from_arrays(arrays, names=[*kept, "base_failed", "kept", "nearest_lang", "class_distance", "word_distance"])

    id_type = dict(features.dtypes)[id_col]
    schema = f"`{id_col}` {id_type}, {STATISTICS}, base_failed boolean, kept boolean, nearest_lang string, class_distance double, word_distance double"
    return features.select(*kept, "classes", "common", F.col(lang_col).cast("string")).mapInArrow(run, schema)
