"""Join helpers: null-safe equi-joins and broadcasts behind a size check."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest number of rows a computed or stored side may have to be broadcast.
# Lookups above it fall back to a shuffle join (adaptive execution then
# handles skewed keys); below it the big side is never shuffled.
BROADCAST_MAX_ROWS = 2_000_000


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS, cache: bool = True) -> DataFrame:
    """Broadcast ``df`` only when it has at most ``max_rows`` rows.

    The side is persisted first (when ``cache``), so counting it and joining
    it compute it once. Stored tables may pass ``cache=False``: counting a
    columnar table reads only footers.
    """
    if cache:
        df = df.persist(StorageLevel.MEMORY_AND_DISK)
    n = df.count()
    return F.broadcast(df) if n <= max_rows else df


def null_safe_join(left: DataFrame, right: DataFrame, keys: list[str], how: str = "left") -> DataFrame:
    """Equi-join on ``keys`` where null matches null; the key columns of ``left`` are kept."""
    renamed = right.select(
        *[F.col(k).alias(f"_r_{k}") for k in keys], *[c for c in right.columns if c not in keys]
    )
    cond = [left[k].eqNullSafe(renamed[f"_r_{k}"]) for k in keys]
    out = left.join(renamed, cond, how)
    return out.drop(*[f"_r_{k}" for k in keys])
