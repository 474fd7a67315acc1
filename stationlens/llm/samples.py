"""Bounded samples of labelled texts for fitting small classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SCALE = 1 << 30


def sampled_rows(
    docs: DataFrame, id_col: str, text_col: str, label_col: str, usable: Column, per_label: int, max_chars: int, max_labels: int = 64
) -> DataFrame:
    """About ``per_label`` rows (text, label, draw) of each label, chosen by ``draw``, a hash of the id.

    Rows without text or label, and texts over ``max_chars`` characters, take no part. The labels
    are counted first, so the sample's size does not depend on the size of ``docs``. More than
    ``max_labels`` labels are an error.
    """
    rows = docs.filter(usable & F.col(label_col).isNotNull() & F.col(text_col).isNotNull() & (F.length(text_col) <= max_chars))
    counts = rows.groupBy(label_col).count().limit(max_labels + 1).collect()
    if len(counts) > max_labels:
        raise ValueError(f"{label_col} has more than {max_labels} values")
    draw = F.pmod(F.xxhash64(F.col(id_col)), F.lit(_SCALE))
    chosen = F.lit(False)
    for value, count in counts:
        chosen = chosen | ((F.col(label_col) == F.lit(value)) & (draw < int(_SCALE * min(1.0, per_label / count))))
    return rows.filter(chosen).select(F.col(text_col).alias("text"), F.col(label_col).alias("label"), draw.alias("draw"))


def labelled_sample(*args, **kwargs) -> list[tuple[str, object]]:
    """The (text, label) pairs of ``sampled_rows`` in a fixed order."""
    return [(r[0], r[1]) for r in sorted(sampled_rows(*args, **kwargs).collect(), key=lambda r: (r[2], r[0]))]
