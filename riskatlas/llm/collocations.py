"""Phrases whose words belong together, mined from a weighted de Bruijn graph.

Texts are read as overlapping windows of up to MAX_WORDS words.  A window is an
edge between the phrases it starts and ends with, and its weight is the number
of times it occurs.  A shorter phrase occurs as often as the edges that leave it
together, plus the times a piece of text ends before a whole window fits; these
are counted as shorter windows.  So each position is counted once, not once for
every length.

A phrase that always goes on with the same word lies on an unbranched path.
Such paths are compacted: only the longest phrase of each stays.

Most pairs of words are too rare to be part of any phrase.  A first pass counts
hashes of one to three words, and a window ends where the next word would make
too rare a pair or triple.  The filter between the passes has a fixed size and
never stops a frequent one, so counts stay exact.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskatlas.llm.hash_filters import collect_filter, passes
from riskatlas.session import cut_lineage

MAX_WORDS = 5
HASHED_WORDS = 3
MIN_COUNT = 100
TOP_PHRASES = 2_000
NO_LANGUAGE = "und"

# A byte that UTF-8 never uses stands for the end of a piece.
PIECE_END = b"\xff"
TO_PIECES = bytes.maketrans(b".,;:!?\n\x0b\x0c\r", PIECE_END * 10)
BLOCK_BYTES = 1 << 20
SLICE_WORDS = 1 << 19
MAX_REMEMBERED_WORDS = 200_000
MAX_COUNTED_PHRASES = 300_000


class _Vocabulary(dict):
    """Numbers words in the order they are first asked for; 0 ends a piece."""

    def __init__(self):
        super().__init__({PIECE_END: 0})
        self.words = [PIECE_END]
        self.hashed = np.zeros(1, np.uint64)

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self.words)
        self.words.append(word)
        return number

    def hashes(self) -> np.ndarray:
        """Hash of each numbered word."""
        new = [xxhash.xxh64_intdigest(w) for w in self.words[len(self.hashed):]]
        self.hashed = np.append(self.hashed, np.array(new, np.uint64))
        return self.hashed

    def read(self, text: bytes) -> list[np.ndarray]:
        """Numbers of the words of one text, A-Z lower-cased, with a closing 0."""
        found, at = [], 0
        while at < len(text):
            end = text.find(b" ", at + BLOCK_BYTES)
            end = len(text) if end < 0 else end
            words = text[at:end].lower().translate(TO_PIECES).replace(PIECE_END, b" \xff ").split()
            found.append(np.fromiter(map(self.__getitem__, words), np.int32, len(words)))
            at = end
        return [*found, np.zeros(1, np.int32)]


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, _Vocabulary, np.ndarray, int]]:
    """(language, vocabulary, word numbers, n): windows start at the first n
    numbers, and those after them only complete windows."""
    vocabulary, texts, held = _Vocabulary(), {}, 0

    def cut() -> Iterator[tuple[str, _Vocabulary, np.ndarray, int]]:
        for lang, parts in texts.items():
            numbers = np.concatenate(parts)
            for at in range(0, len(numbers), SLICE_WORDS):
                part = numbers[at:at + SLICE_WORDS + MAX_WORDS]
                yield lang, vocabulary, np.append(part, np.zeros(MAX_WORDS, np.int32)), min(len(part), SLICE_WORDS)
        texts.clear()

    for batch in batches:
        for lang, text in zip(*batch.columns):
            parts = vocabulary.read(text.as_py())
            texts.setdefault(lang.as_py(), []).extend(parts)
            held += sum(map(len, parts))
            if held >= SLICE_WORDS:
                yield from cut()
                held = 0
                if len(vocabulary) > MAX_REMEMBERED_WORDS:
                    vocabulary = _Vocabulary()
    yield from cut()


def _gram_hashes(lang: str, hashes: np.ndarray, numbers: np.ndarray) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """For phrases of 1 to HASHED_WORDS words: the 32-bit hash of that which starts
    at each place, and whether there is one before the piece ends."""
    own = hashes[numbers] ^ np.uint64(xxhash.xxh64_intdigest(lang))
    mixed, inside = own, numbers > 0
    grams, whole = [own], [inside]
    for k in range(1, HASHED_WORDS):
        mixed = mixed[:-1] * np.uint64(0x9E3779B97F4A7C15) + own[k:]
        mixed ^= mixed >> np.uint64(29)
        inside = inside[:-1] & (numbers[k:] > 0)
        grams.append(mixed)
        whole.append(inside)
    return [(g >> np.uint64(32)).astype(np.uint32) for g in grams], whole


def _count_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for lang, vocabulary, numbers, n in _slices(batches):
        for grams, whole in zip(*_gram_hashes(lang, vocabulary.hashes(), numbers)):
            found, counts = np.unique(grams[:n][whole[:n]], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int32)), pa.array(counts)], ["hash", "n"])


def _windows(lang: str, vocabulary: _Vocabulary, numbers: np.ndarray, n: int,
             bits: np.ndarray) -> Iterator[tuple[str | None, int]]:
    """(phrase, count) of the windows of one slice; null counts all words."""
    grams, whole = _gram_hashes(lang, vocabulary.hashes(), numbers)
    yield None, int(whole[0][:n].sum())
    often = [w & passes(bits, g) for g, w in zip(grams, whole)]
    length, going = np.zeros(n, np.int8), np.ones(n, bool)
    for k in range(MAX_WORDS):
        # The phrases that end with the window's next word.
        for size, places in enumerate(often[:k + 1]):
            going &= places[k - size:k - size + n]
        length += going
    for k in range(1, MAX_WORDS + 1):
        at = np.flatnonzero(length == k)
        grams, counts = np.unique(numbers[at[:, None] + np.arange(k)], axis=0, return_counts=True)
        for gram, count in zip(grams.tolist(), counts.tolist()):
            yield b" ".join([vocabulary.words[i] for i in gram]).decode(), count


def count_phrases(docs: DataFrame, min_count: int = MIN_COUNT, text: str = "text",
                  lang: str = "lang") -> tuple[DataFrame, DataFrame]:
    """Two tables: (lang, phrase, n_words, f) for each phrase of 1 to MAX_WORDS
    words that occurs ``min_count`` times or more in a language, and (lang, n)
    with all words of each.  Occurrences may overlap, but not span pieces."""
    spark = docs.sparkSession
    read = docs.select(F.coalesce(lang, F.lit(NO_LANGUAGE)), F.coalesce(text, F.lit("")).cast("binary"))
    hashes = read.mapInArrow(_count_hashes, "hash int, n long").groupBy("hash").agg(F.sum("n").alias("n"))
    bits = spark.sparkContext.broadcast(collect_filter(hashes.where(F.col("n") >= min_count), "hash"))

    def count_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[tuple] = Counter()

        def counted() -> pa.RecordBatch:
            langs, phrases = zip(*counts) if counts else ((), ())
            return pa.RecordBatch.from_arrays(
                [pa.array(langs, pa.string()), pa.array(phrases, pa.string()), pa.array(counts.values(), pa.int64())],
                ["lang", "phrase", "n"])

        for own_lang, *part in _slices(batches):
            for phrase, n in _windows(own_lang, *part, bits.value):
                counts[own_lang, phrase] += n
            if len(counts) > MAX_COUNTED_PHRASES:
                yield counted()
                counts.clear()
        yield counted()

    windows = cut_lineage(read.mapInArrow(count_windows, "lang string, phrase string, n long")
                          .groupBy("lang", "phrase").agg(F.sum("n").alias("n")))
    starts = windows.where("phrase is not null").select("lang", "n", "phrase", F.explode(
        F.sequence(F.lit(1), F.size(F.split("phrase", " ")))).alias("n_words"))
    phrases = starts.groupBy("lang", F.expr("substring_index(phrase, ' ', n_words)").alias("phrase"), "n_words").agg(
        F.sum("n").alias("f")).where(F.col("f") >= min_count)
    return cut_lineage(phrases), windows.where("phrase is null").select("lang", "n")


def phrase_collocations(docs: DataFrame, min_count: int = MIN_COUNT, top: int = TOP_PHRASES,
                        text: str = "text", lang: str = "lang") -> DataFrame:
    """The ``top`` phrases of 2 to MAX_WORDS words in each language.

    A phrase is cut in two where its parts, of counts l and r, explain it best;
    its score is 1000 times its own count a over the count to expect of parts that
    met by chance, l * r / n, rounded down.  Rows hold lang, rank (from 1), phrase,
    a, l, r, n and score, ordered by score, then a, then phrase.  A-Z count as
    lower case.  Texts without a language form one of their own; null and empty
    texts hold no words.
    """
    counted, totals = count_phrases(docs, min_count, text, lang)
    longer = counted.where("n_words > 2")
    inner = longer.select("lang", F.explode(F.array(
        F.expr("substring_index(phrase, ' ', n_words - 1)"), F.expr("substring_index(phrase, ' ', 1 - n_words)")))
        .alias("phrase"), "f")
    branching = counted.where("n_words > 1").join(inner, ["lang", "phrase", "f"], "left_anti")

    part = lambda name: counted.select("lang", F.col("phrase").alias(f"{name}_part"), F.col("f").alias(name))
    cuts = branching.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("n_words") - 1))).withColumns({
        "l_part": F.expr("substring_index(phrase, ' ', k)"),
        "r_part": F.expr("substring_index(phrase, ' ', k - n_words)")})
    cuts = cuts.join(part("l"), ["lang", "l_part"]).join(part("r"), ["lang", "r_part"]).join(totals, "lang")
    number = lambda c: F.col(c).cast("decimal(19,0)")
    cuts = cuts.withColumns({"above": number("f") * 1000 * number("n"), "below": number("l") * number("r")})
    scored = cuts.withColumn("score", F.expr("above div below")).groupBy("lang", "phrase").agg(
        F.min(F.struct("score", "k", F.col("f").alias("a"), "l", "r", "n")).alias("cut"))
    best = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("cut.a"), "phrase")
    return scored.withColumn("rank", F.row_number().over(best).cast("long")).where(F.col("rank") <= top).select(
        "lang", "rank", "phrase", "cut.a", "cut.l", "cut.r", "cut.n", "cut.score")
