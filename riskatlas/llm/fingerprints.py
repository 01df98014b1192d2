"""Document fingerprints from content-defined chunks.

A text's UTF-8 bytes are cut where a gear hash of the last 32 bytes matches a
mask, so an edit moves only the cuts beside it and all other chunks keep their
digests.  Cutting is normalised: a strict mask applies up to the usual chunk
size and a loose one beyond it, which keeps sizes near that size.  Chunks that begin
in the first FINE_BYTES of a text are much smaller, so that short texts have several
and still share some after an edit.

A fingerprint is the sorted list of the text's chunks with repeats, each written as 12 hex
digits of its digest and 2 of its length less one, without separators.  The
containment of one fingerprint in another is the share of the first one's chunk
bytes that the other holds as well.  An empty text has the empty fingerprint,
which is contained wholly in an empty one and not at all in any other.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Sequence
from functools import lru_cache

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskatlas.llm.batches import in_small_batches

MIN_CHUNK, USUAL_CHUNK, MAX_CHUNK = 16, 64, 256
STRICT_BITS, LOOSE_BITS = 8, 4
FINE_BYTES = 128
FINE_MIN_CHUNK, FINE_USUAL_CHUNK, FINE_MAX_CHUNK = 4, 12, 32
FINE_STRICT_BITS, FINE_LOOSE_BITS = 3, 2
DIGEST_CHARS = 12
ENTRY_CHARS = DIGEST_CHARS + 2

# One random-looking 32-bit word for each byte value.
GEAR = np.array([xxhash.xxh32_intdigest(bytes([b]), 1) for b in range(256)], np.uint32)


def gear_hashes(data: bytes) -> np.ndarray:
    """The gear hash at each byte: sum of GEAR[byte j back] << j over 32 bytes.

    Doubling the window five times replaces the byte-by-byte recurrence."""
    hashes = GEAR[np.frombuffer(data, np.uint8)]
    for step in (1, 2, 4, 8, 16):
        if len(hashes) > step:
            older = hashes[:-step] << np.uint32(step)
            hashes = hashes.copy()
            hashes[step:] += older
    return hashes


def _cuts(hashes: np.ndarray, strict_bits: int, loose_bits: int) -> tuple[list[int], list[int]]:
    """Offsets behind the bytes whose hash matches the strict and the loose mask."""
    loose = np.flatnonzero(hashes >> np.uint32(32 - loose_bits) == 0)
    strict = loose[hashes[loose] >> np.uint32(32 - strict_bits) == 0]
    return (strict + 1).tolist(), (loose + 1).tolist()


def chunk_ends(data: bytes) -> list[int]:
    """End offsets of the chunks of ``data``."""
    hashes = gear_hashes(data)
    coarse = (*_cuts(hashes, STRICT_BITS, LOOSE_BITS), MIN_CHUNK, USUAL_CHUNK, MAX_CHUNK)
    # The lowest 8 bits depend on the last 8 bytes only, so cuts recover soon after an edit.
    fine = (*_cuts(hashes[:FINE_BYTES + FINE_MAX_CHUNK] << np.uint32(24), FINE_STRICT_BITS, FINE_LOOSE_BITS),
            FINE_MIN_CHUNK, FINE_USUAL_CHUNK, FINE_MAX_CHUNK)
    ends, start, size = [], 0, len(data)
    while start < size:
        strict, loose, least, usual, most = fine if start < FINE_BYTES else coarse
        end = min(start + most, size)
        k = bisect_left(strict, start + least)
        if k < len(strict) and strict[k] < start + usual:
            end = min(strict[k], end)
        else:
            k = bisect_left(loose, start + usual)
            if k < len(loose):
                end = min(loose[k], end)
        ends.append(end)
        start = end
    return ends


def fingerprint(text: str | None) -> str:
    """Fingerprint of one whole text."""
    data = (text or "").encode()
    entries, start = [], 0
    for end in chunk_ends(data):
        digest = xxhash.xxh3_64_hexdigest(data[start:end])
        entries.append(f"{digest[:DIGEST_CHARS]}{end - start - 1:02x}")
        start = end
    return "".join(sorted(entries))


def _entries(print_: str) -> Counter[str]:
    return Counter(print_[i:i + ENTRY_CHARS] for i in range(0, len(print_), ENTRY_CHARS))


def _bytes(entries: Counter[str]) -> int:
    return sum(n * (int(e[DIGEST_CHARS:], 16) + 1) for e, n in entries.items())


def containment(inner: str, outer: str) -> float:
    """Share (0 to 1) of the chunk bytes of ``inner`` that ``outer`` holds."""
    if inner == outer:
        return 1.0
    own = _entries(inner)
    return _bytes(own & _entries(outer)) / _bytes(own) if own else 0.0


def with_fingerprints(docs: DataFrame, text: str = "text",
                      others: Sequence[str] = ()) -> DataFrame:
    """Add ``fingerprint`` of column ``text`` and, for each column X of
    ``others``, ``X_fingerprint`` and ``X_containment`` (of ``text`` in X).
    Columns of these names are replaced."""
    fields = ["fingerprint string"]
    for name in others:
        fields += [f"`{name}_fingerprint` string", f"`{name}_containment` double"]

    @F.pandas_udf(", ".join(fields))
    def compare(own: pd.Series, *rest: pd.Series) -> pd.DataFrame:
        # In sorted input a text often returns as its neighbour's other text.
        cached = lru_cache(maxsize=16)(fingerprint)
        rows = []
        for texts in zip(own, *rest):
            first, *others_ = map(cached, texts)
            rows.append([first, *(v for o in others_ for v in (o, containment(first, o)))])
        names = ["fingerprint"]
        for name in others:
            names += [f"{name}_fingerprint", f"{name}_containment"]
        return pd.DataFrame(rows, columns=names)

    found = compare(F.col(text), *(F.col(c) for c in others))
    names = ["fingerprint", *(f"{c}_{k}" for c in others for k in ("fingerprint", "containment"))]
    packed = in_small_batches(docs).withColumn("_chunk_prints", found)
    return packed.withColumns({n: F.col("_chunk_prints")[n] for n in names}).drop("_chunk_prints")
