"""Packing token sequences without crossing documents, by powers of two.

A document of n tokens is cut into pieces whose lengths are the binary digits
of n, after as many pieces of the greatest length as fit.  Every piece is a
sequence of its own, and pieces of one length share a bucket, so batches need no
padding and no sequence mixes documents.

Tokens of a word are remembered, because texts repeat words far more often than
a tokenizer splits fast.  This holds for tokenizers whose tokens never span
white space and that ignore the case of A-Z, as the word-level BPE vocabulary does.
"""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from riskatlas.llm.batches import in_small_batches
from riskatlas.llm.places import free_name

MAX_LENGTH = 2048
END_ID = 1
MAX_REMEMBERED_WORDS = 900_000
BATCH_TEXTS = 256


class _WordNumbers(dict):
    """Numbers words in the order they are first asked for, and lists new ones."""

    def __init__(self):
        super().__init__()
        self.new: list[bytes] = []

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        self.new.append(word)
        return number


class WordEncoder:
    """Token ids of whole texts as little-endian unsigned 32-bit bytes."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.numbers, self.ids = _WordNumbers(), []
        self.packed = [i.to_bytes(4, "little") for i in range(self.tokenizer.get_vocab_size())]

    def _plain(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _mixed(self, words: list[bytes]) -> list[bytes]:
        """Encode words of any kind in one text and cut its tokens at their starts."""
        texts = [w.decode() for w in words]
        encoding = self.tokenizer.encode("\n".join(texts), add_special_tokens=False)
        packed = np.array(encoding.ids, "<u4").tobytes()
        at = np.array(encoding.offsets, np.int64).reshape(-1, 2)[:, 0]
        cuts = np.searchsorted(at, np.cumsum([0, *(len(t) + 1 for t in texts)])).tolist()
        return [packed[4 * a:4 * b] for a, b in zip(cuts, cuts[1:])]

    def _learn(self) -> None:
        """Encode the new words.  One of ASCII letters alone is a single piece to
        the tokenizer, so its merges apply directly, and a full stop or comma
        after such a word is a piece of its own."""
        tokenize, marks = self.tokenizer.model.tokenize, {m: self._plain(chr(m)) for m in b".,"}
        packed, found = self.packed, []
        others = []
        for word in self.numbers.new:
            mark = marks.get(word[-1], b"")
            letters = word[:-1] if mark else word
            if letters.isalpha():
                found.append(b"".join([packed[t.id] for t in tokenize(letters.decode())]) + mark)
            else:
                found.append(None)
                others.append(word)
        rest = iter(self._mixed(others) if others else ())
        self.ids += [next(rest) if ids is None else ids for ids in found]
        self.numbers.new.clear()

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text.  Texts that may spell a special token are encoded
        directly, since its case and place matter."""
        if len(self.numbers) > MAX_REMEMBERED_WORDS:
            self.numbers, self.ids = _WordNumbers(), []
        numbers = self.numbers
        numbered = [None if "<|" in t else [numbers[w] for w in t.encode().lower().split()] for t in texts]
        if numbers.new:
            self._learn()
        ids = self.ids
        return [self._plain(t) if n is None else b"".join([ids[k] for k in n]) for t, n in zip(texts, numbered)]


@lru_cache(maxsize=2)
def _encoder(path: str) -> WordEncoder:
    return WordEncoder(path)


def piece_lengths(n_tokens: int, max_length: int = MAX_LENGTH) -> list[int]:
    """Powers of two that add up to ``n_tokens``, longest first."""
    full, rest = divmod(n_tokens, max_length)
    return [max_length] * full + [1 << b for b in reversed(range(rest.bit_length())) if rest >> b & 1]


def pack_documents(docs: DataFrame, tokenizer_path: str, text: str = "text",
                   max_length: int = MAX_LENGTH) -> DataFrame:
    """One row per piece: the columns of ``docs`` but the text, and ``ids`` (the
    tokens as little-endian unsigned 32-bit integers), ``start`` (the document's tokens before it), ``length``,
    ``doc_tokens``, ``bucket`` (log2 of the length) and ``sequence_id``.

    A document's tokens end with END_ID, so an empty or null text gives one
    piece of one token.  ``max_length`` must be a power of two.
    """
    if max_length & (max_length - 1) or max_length < 1:
        raise ValueError("max_length must be a power of two")

    @F.pandas_udf("array<struct<ids:binary,start:long,length:long,doc_tokens:long>>")
    def pieces(texts: pd.Series) -> pd.Series:
        encoder, end, found = _encoder(tokenizer_path), np.array([END_ID], "<u4").tobytes(), []
        for i in range(0, len(texts), BATCH_TEXTS):
            for ids in encoder.encode([t or "" for t in texts[i:i + BATCH_TEXTS]]):
                ids += end
                start, total, own = 0, len(ids) // 4, []
                for length in piece_lengths(total, max_length):
                    own.append({"ids": ids[4 * start:4 * (start + length)], "start": start,
                                "length": length, "doc_tokens": total})
                    start += length
                found.append(own)
        return pd.Series(found, dtype=object)

    new = ("ids", "start", "length", "doc_tokens", "bucket", "sequence_id")
    kept, piece = [F.col(f"`{c}`") for c in docs.columns if c != text and c not in new], free_name(docs, "piece")
    cut = in_small_batches(docs).select(*kept, F.explode(pieces(F.col(text))).alias(piece))
    return cut.select(*kept, f"{piece}.*", F.log2(f"{piece}.length").cast("int").alias("bucket"),
                      F.monotonically_increasing_id().alias("sequence_id"))
