"""Quality rules: counts of symbols and repeats, and compression bands.

Text that zstandard shrinks too well repeats itself; text that it hardly
shrinks is noise, such as base64.  (Hexadecimal digits shrink as far as prose and
pass.)  How far honest prose shrinks depends on its length, so each length has its
own band.  The whole text must lie in its band, and so must most of its fixed-size
chunks, which finds a repetitive or random half that the whole text's ratio hides.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskatlas.llm.batches import in_small_batches

WHITE_SPACE = b" \t\n\v\f\r"
SYMBOLS = b"#*$%&|<>"
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
WINDOW_WORDS = 5

# (bytes from, least ratio, greatest ratio) of uncompressed to compressed size.
# From 256 bytes the least ratios lie above those of base64 and random characters
# and below those of prose.  Under that the two overlap in some languages, but
# encoded data so short has too few words to be kept.
BANDS = ((0, 0.0, 2.0), (128, 0.8, 2.2), (256, 1.13, 2.2), (320, 1.16, 2.2), (384, 1.21, 2.2),
         (512, 1.24, 2.8), (700, 1.28, 2.8), (1024, 1.33, 2.8), (2048, 1.4, 3.6),
         (8192, 1.45, 4.5), (65536, 1.45, 6.0))
CHUNK_BYTES = 4096
MAX_BAD_CHUNK_SHARE = 0.3

COLUMNS = {"n_words": "long", "word_chars": "long", "n_symbols": "long", "n_dup_lines": "long",
           "n_repeat_words": "long", "base_failed": "boolean", "compression_ratio": "double",
           "bad_chunk_share": "double", "kept": "boolean"}


def repeated_words(words: list[bytes]) -> int:
    """Number of words inside a five-word window that occurs at least twice."""
    n = len(words) - WINDOW_WORDS + 1
    if n < 2:
        return 0
    hashes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    windows = np.zeros(n, np.uint64)
    for k in range(WINDOW_WORDS):
        windows = windows * np.uint64(0x9E3779B97F4A7C15) + hashes[k:k + n]
    order = np.argsort(windows, kind="stable")
    ordered = windows[order]
    same = ordered[1:] == ordered[:-1]
    if not same.any():
        return 0
    twice = np.zeros(n, bool)
    twice[order[1:][same]] = True
    twice[order[:-1][same]] = True
    edges = np.zeros(len(words) + 1, np.int64)
    edges[:n] += twice
    edges[WINDOW_WORDS:WINDOW_WORDS + n] -= twice
    return int((np.cumsum(edges) > 0).sum())


def repeated_lines(data: bytes) -> int:
    """Number of lines that hold a word and equal an earlier line."""
    lines = [line for line in data.split(b"\n") if line.strip(WHITE_SPACE)]
    return len(lines) - len(set(lines))


def in_band(size: int, ratio: float) -> bool:
    """Whether ``ratio`` is usual for a text of ``size`` bytes."""
    low, high = next((lo, hi) for start, lo, hi in reversed(BANDS) if size >= start)
    return low <= ratio <= high


def compression(data: bytes, packer: zstandard.ZstdCompressor) -> tuple[float, float]:
    """Ratio of the whole text, and the share of its bytes in chunks outside
    their band.  A shorter rest at the end joins the last chunk."""
    if not data:
        return 0.0, 0.0
    whole = len(data) / len(packer.compress(data))
    starts = range(0, max(len(data) - CHUNK_BYTES + 1, 1), CHUNK_BYTES)
    ends = [*starts[1:], len(data)]
    if len(starts) == 1:
        return whole, float(not in_band(len(data), whole))
    bad = sum(e - s for s, e in zip(starts, ends)
              if not in_band(e - s, (e - s) / len(packer.compress(data[s:e]))))
    return whole, bad / len(data)


def assess(text: str | None, packer: zstandard.ZstdCompressor) -> tuple:
    """The values of COLUMNS for one whole text."""
    data = (text or "").encode()
    words = data.split()
    spaces = len(data) - len(data.translate(None, WHITE_SPACE))
    repeated = repeated_words(words)
    failed = len(words) < MIN_WORDS or 100 * repeated > MAX_REPEATED_PERCENT * len(words)
    ratio, bad_share = compression(data, packer)
    kept = not failed and in_band(len(data), ratio) and bad_share <= MAX_BAD_CHUNK_SHARE
    return (len(words), len(text or "") - spaces, len(data) - len(data.translate(None, SYMBOLS)),
            repeated_lines(data), repeated, failed, ratio, bad_share, kept)


def with_quality(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the columns of COLUMNS; ``kept`` is the verdict.  Existing columns of
    these names are replaced.  An empty or null text fails the word minimum."""
    @F.pandas_udf(", ".join(f"{n} {t}" for n, t in COLUMNS.items()))
    def assessed(texts: pd.Series) -> pd.DataFrame:
        packer = zstandard.ZstdCompressor(level=3)
        return pd.DataFrame([assess(t, packer) for t in texts], columns=list(COLUMNS))

    packed = in_small_batches(docs).withColumn("_quality", assessed(F.col(text)))
    return packed.withColumns({n: F.col("_quality")[n] for n in COLUMNS}).drop("_quality")
