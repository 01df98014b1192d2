"""Fixed-size filters of hashes, to leave rows out before a shuffle.

A filter never misses a hash it was built from.  It may pass others, the more
of them the fuller it is, so what it lets through still has to be checked.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# 16 MB, whatever the size of the data.
FILTER_BITS = 27
BITMAP_BYTES = 4096


def collect_filter(hashes: DataFrame, column: str) -> np.ndarray:
    """Filter of the whole-number column ``column``, as the bytes of one bitmap."""
    place = F.pmod(F.col(column), F.lit(1 << FILTER_BITS)) + 1
    rows = hashes.select(F.bitmap_bucket_number(place).alias("bucket"), F.bitmap_bit_position(place).alias("bit")) \
        .groupBy("bucket").agg(F.bitmap_construct_agg("bit").alias("bits"))
    found = np.zeros((1 << FILTER_BITS) // 8, np.uint8)
    for bucket, bits in rows.toLocalIterator():
        found[(bucket - 1) * BITMAP_BYTES:bucket * BITMAP_BYTES] = np.frombuffer(bits, np.uint8)
    return found


def passes(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether each unsigned hash passes the filter."""
    at = (hashes & hashes.dtype.type((1 << FILTER_BITS) - 1)).astype(np.int64)
    return (bits[at >> 3] >> (at & 7).astype(np.uint8) & 1).astype(bool)
