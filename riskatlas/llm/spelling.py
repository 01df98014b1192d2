"""Spelling variants: words that differ by one letter, found in dense tiles.

Words that differ by one inserted, deleted or replaced code point agree before
it and after it, so one of them starts or ends with half of the other.  Words
are sorted by such halves.  Neighbouring blocks of the sorted words are then
compared as padded matrices of code points: where the common start and the
common end of two words together reach the longer length minus one, they differ
by a single edit.  Tiles only meet where their blocks share a half, and the
words of a very common half are dealt over several tasks, pair of blocks by
pair of blocks, so no comparison is left out.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskatlas.session import cut_lineage

MIN_LETTERS = 6
MIN_COUNT = 5
# A variant is traced to a word at least this many times as frequent.
MIN_RATIO = 5

LETTERS = re.compile("[A-Za-zÀ-ÿ]+")
BLOCK_CHARS = 1 << 20
MAX_COUNTED_WORDS = 300_000
TILE_ROWS = 256
TILE_CELLS = 1 << 20
# Words of one half that a single task compares.
MAX_SHARED = 8_192


def _words(text: str) -> Iterator[list[str]]:
    """The runs of letters in a whole text, A-Z lower-cased, in lists of bounded size."""
    at = 0
    while at < len(text):
        end = at + BLOCK_CHARS
        if end < len(text) and (rest := LETTERS.match(text, end)):
            end = rest.end()
        yield LETTERS.findall(text[at:end].encode().lower().decode())
        at = end


def count_words(docs: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT,
                text: str = "text") -> DataFrame:
    """(word, n) of the words of at least ``min_letters`` letters that occur
    ``min_count`` times or more in all texts together; null texts hold none."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()

        def counted() -> pa.RecordBatch:
            long = [(w, n) for w, n in counts.items() if len(w) >= min_letters]
            return pa.RecordBatch.from_arrays(
                [pa.array([w for w, _ in long], pa.string()), pa.array([n for _, n in long], pa.int64())], ["word", "n"])

        for batch in batches:
            for value in batch.column(0):
                for words in _words(value.as_py() or ""):
                    counts.update(words)
                if len(counts) > MAX_COUNTED_WORDS:
                    yield counted()
                    counts.clear()
        yield counted()

    counts = docs.select(text).mapInArrow(count, "word string, n long")
    return counts.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def _matrix(words: list[str], width: int, right: bool) -> np.ndarray:
    """Code points, one word a row, padded at the right or, if ``right``, at the left."""
    padded = [w.rjust(width, "\0") if right else w.ljust(width, "\0") for w in words]
    return np.array(padded, f"<U{width}").view("<u4").reshape(len(words), width)


def _common(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each row of ``a`` and each of ``b``, how many leading columns agree."""
    common, going = np.zeros((len(a), len(b)), np.int32), np.ones((len(a), len(b)), bool)
    for i in range(a.shape[1]):
        going &= a[:, None, i] == b[None, :, i]
        if not going.any():
            break
        common += going
    return common


def near_in_tile(a: list[str], b: list[str]) -> np.ndarray:
    """Whether each distinct pair of a word of ``a`` and one of ``b`` differs by a single edit."""
    width = max(map(len, a + b))
    sizes = [np.array([len(w) for w in words], np.int32) for words in (a, b)]
    longer = np.maximum(sizes[0][:, None], sizes[1][None, :])
    # Padding also agrees, but only in words of one length, which then are equal.
    start = _common(_matrix(a, width, False), _matrix(b, width, False))
    end = _common(_matrix(a, width, True)[:, ::-1], _matrix(b, width, True)[:, ::-1])
    like = np.abs(sizes[0][:, None] - sizes[1][None, :]) <= 1
    return like & (start < width) & (np.minimum(start, longer) + np.minimum(end, longer) >= longer - 1)


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Near pairs among words sorted by key, each found once."""
    held: list[tuple] = []

    def pairs(first: list[tuple], second: list[tuple], same: bool) -> Iterator[tuple]:
        near = near_in_tile([r[1] for r in first], [r[1] for r in second])
        for i, j in zip(*np.nonzero(np.triu(near, 1) if same else near)):
            (key, a, n, part), (other, b, m, other_part) = first[i], second[j]
            if key != other or max(len(a), len(b)) != key[1] or key[3] != key[4] and part == other_part:
                continue
            # Words that share their first half as well are found under that.
            if key[0] == "end" and a[:key[1] // 2] == b[:key[1] // 2]:
                continue
            yield a, n, b, m

    def tiles(rows: list[tuple], last: bool) -> Iterator[tuple]:
        """Compare each block with itself and those after it that share its last
        key; rows whose partners may still come are held."""
        held.clear()
        at = 0
        while at < len(rows):
            width = max(len(r[1]) for r in rows[at:at + TILE_ROWS])
            height = max(1, min(TILE_ROWS, int((TILE_CELLS / width) ** 0.5)))
            block = rows[at:at + height]
            after = at + len(block)
            if not last and rows[-1][0] == block[-1][0]:
                held.extend(rows[at:])
                return
            yield from pairs(block, block, True)
            shared = [r for r in block if r[0] == block[-1][0]]
            while after < len(rows) and rows[after][0] == block[-1][0]:
                yield from pairs(shared, rows[after:after + height], False)
                after += height
            at += len(block)

    def batch_of(found: list[tuple]) -> pa.RecordBatch:
        columns = list(zip(*found)) or [()] * 4
        kinds = (pa.string(), pa.int64(), pa.string(), pa.int64())
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["a", "a_n", "b", "b_n"])

    for batch in batches:
        side, size, half, i, j, word, n, part = (c.to_pylist() for c in batch.columns)
        rows = [*held, *zip(zip(side, size, half, i, j), word, n, part)]
        yield batch_of(list(tiles(rows, False)))
    yield batch_of(list(tiles(list(held), True)))


def near_words(words: DataFrame, max_shared: int = MAX_SHARED) -> DataFrame:
    """(a, a_n, b, b_n) for each pair of the distinct words in ``words`` (word, n)
    that differ by exactly one inserted, deleted or replaced code point."""
    length = F.char_length("word")
    keys = []
    for grown in (0, 1):
        # The pair's longer length is the word's own or one more.
        size = (length + grown).cast("int")
        half = F.floor(size / 2).cast("int")
        keys += [F.struct(F.lit("start").alias("side"), size.alias("size"), F.substring("word", F.lit(1), half).alias("half")),
                 F.struct(F.lit("end").alias("side"), size.alias("size"), F.right("word", size - half).alias("half"))]
    keyed = words.select("word", "n", F.explode(F.array(*keys)).alias("key")).select("key.*", "word", "n")
    key = ["side", "size", "half"]
    crowded = keyed.groupBy(*key).count().where(F.col("count") > max_shared).select(
        *key, F.ceil(F.col("count") / max_shared).cast("int").alias("parts"))
    # A crowded half is dealt into parts, and every pair of parts is a task's share.
    dealt = keyed.join(crowded, key, "left").withColumn("parts", F.coalesce("parts", F.lit(1))).withColumn(
        "part", F.pmod(F.xxhash64("word"), F.col("parts")).cast("int")).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    dealt = dealt.select(*key, F.least("part", "other").alias("i"), F.greatest("part", "other").alias("j"),
                         "word", "n", "part")
    place = [*key, "i", "j"]
    return dealt.repartition(*place).sortWithinPartitions(*place).mapInArrow(
        _compare, "a string, a_n long, b string, b_n long")


def spelling_variants(docs: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT,
                      min_ratio: int = MIN_RATIO, text: str = "text") -> DataFrame:
    """Words of all texts with the more frequent word each may be a variant of.

    ``form`` is the most frequent word that differs by one code point (the first
    in code-point order among equals), if it occurs ``min_ratio`` times as often,
    else null; ``root`` is reached by following forms to the last.  ``n_near``
    counts the words one code point away.  Null, empty and wordless texts add
    nothing, and no text at all gives no rows.
    """
    words = cut_lineage(count_words(docs, min_letters, min_count, text))
    pairs = near_words(words)
    ways = pairs.select(F.explode(F.array(
        F.struct(F.col("a").alias("word"), F.col("b").alias("near"), F.col("b_n").alias("near_n")),
        F.struct(F.col("b").alias("word"), F.col("a").alias("near"), F.col("a_n").alias("near_n")))).alias("way"))
    best = ways.select("way.*").groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("rank"), "near")).alias("best"))
    known = words.join(best, "word", "left").withColumn("form_n", -F.col("best.rank"))
    has_form = F.col("form_n") >= min_ratio * F.col("n")
    known = cut_lineage(known.select(
        "word", F.when(has_form, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long")
        .alias("n_near"), F.when(has_form, F.col("form_n")).alias("form_n")))

    # Each round doubles the steps that a word has taken towards its root.
    steps = known.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        further = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = cut_lineage(steps.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"),
                                                                       F.col("next").isNotNull().alias("on")))
        steps = moved.select("word", "root")
        if moved.where("on").isEmpty():
            break
    return known.join(steps, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
