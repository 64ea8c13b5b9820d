"""Joins against small dimension tables.

A side is broadcast only after its rows and bytes have been checked against bounds;
above either the join is left to a shuffle, where adaptive execution can
still split a skewed key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabgrade.settings import BROADCAST_MAX_BYTES, BROADCAST_MAX_ROWS


def fits_broadcast(small: DataFrame, max_rows: int = BROADCAST_MAX_ROWS,
                   max_bytes: int = BROADCAST_MAX_BYTES) -> bool:
    """True when ``small`` has at most ``max_rows`` rows (reads at most max_rows + 1) and
    ``max_bytes`` bytes, counted as the rows' text plus a word for each field."""
    text = F.octet_length(F.to_json(F.struct(*small.columns))) + 8 * len(small.columns)
    rows, size = small.limit(max_rows + 1).agg(F.count(F.lit(1)), F.sum(text)).first()
    return rows <= max_rows and (size or 0) <= max_bytes


def join_dimension(large: DataFrame, small: DataFrame, on, how: str = "inner",
                   max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Join ``large`` with a dimension ``small``, broadcasting it when its size is proven small."""
    if fits_broadcast(small, max_rows):
        small = F.broadcast(small)
    return large.join(small, on, how)
