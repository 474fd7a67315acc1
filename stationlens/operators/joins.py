"""Size-checked lookup joins.

Per-key statistics (one row per station, per line, ...) are joined back to the readings they were
computed from. Broadcasting them avoids shuffling the readings, but only when the number of keys
is known to be small: the key count is estimated first with a HyperLogLog sketch over the key
column alone (a pruned, partially aggregated scan), and the broadcast is used only when that
estimate, with a safety margin, stays under ``max_broadcast_rows``. Beyond it the join is a
salted shuffle join: every big-side row gets a salt from a hash of other columns (for example its
time), the per-key rows are replicated once per salt value, and the join runs on (key, salt), so
one hot key is spread over ``salt_buckets`` tasks instead of one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Default bound on rows of a broadcast lookup table (per-station statistics are ~100 bytes a row).
DEFAULT_MAX_BROADCAST_ROWS = 2_000_000
# The sketch's relative error is ~1-2% at its default precision; keep a wide margin.
_ESTIMATE_MARGIN = 1.25


def estimate_distinct(df: DataFrame, keys: Sequence[str]) -> int:
    """Approximate number of distinct key tuples in ``df`` (one small aggregation job)."""
    expr = F.struct(*keys) if len(keys) > 1 else F.col(keys[0])
    row = df.select(F.approx_count_distinct(expr).alias("n")).first()
    return int(row["n"] or 0)


def fits_broadcast(estimated_rows: int | None, max_rows: int = DEFAULT_MAX_BROADCAST_ROWS) -> bool:
    return estimated_rows is not None and estimated_rows * _ESTIMATE_MARGIN <= max_rows


# Salt values per key in the shuffle-join fallback.
DEFAULT_SALT_BUCKETS = 32
_SALT = "_salt"


def lookup_join(
    big: DataFrame,
    small: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    broadcast_small: bool = False,
    salt_by: Sequence[str] = (),
    salt_buckets: int = DEFAULT_SALT_BUCKETS,
) -> DataFrame:
    """Join per-key rows ``small`` onto ``big``.

    ``small`` is broadcast when the caller checked its size. Otherwise, with ``salt_by`` columns,
    the join is salted: ``small`` is replicated ``salt_buckets`` times and ``big`` rows are spread
    by a hash of ``salt_by``, so a hot key does not land in a single task. Without ``salt_by`` it
    is a plain shuffle join.
    """
    keys = list(on)
    if broadcast_small:
        return big.join(F.broadcast(small), keys, how)
    if not salt_by or salt_buckets <= 1:
        return big.join(small, keys, how)
    salted_big = big.withColumn(_SALT, F.pmod(F.xxhash64(*[F.col(c) for c in salt_by]), F.lit(salt_buckets)))
    salts = F.sequence(F.lit(0).cast("long"), F.lit(salt_buckets - 1).cast("long"))
    replicated = small.withColumn(_SALT, F.explode(salts))
    return salted_big.join(replicated, keys + [_SALT], how).drop(_SALT)
