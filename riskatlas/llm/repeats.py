"""Removing passages that occur elsewhere in the corpus, byte by byte.

A window of MIN_BYTES bytes is repeated if the same bytes also start anywhere
else.  Each window picks an anchor: the part of ANCHOR_BYTES bytes in it with the
least hash.  Equal windows pick equal anchors, so only texts around equal
anchors can share a window.  Windows in a row mostly pick the same anchor; they
and their bytes form one context, a few hundred bytes long.

Contexts are first compared by digest: a whole context that occurs again is
repeated.  Only where an anchor has different contexts do their bytes meet in one
task, copies merged before.  There, suffixes are sorted twice.  Sorted backwards from the anchor, they show
where texts begin to agree; sorted forwards from these places, neighbours show
how far they go on to agree.  What reaches MIN_BYTES is a repeated passage.

An anchor with very many different contexts, such as a common sentence, is not
gathered in a task: its windows are counted by their hashes instead.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskatlas.llm.hash_filters import collect_filter, passes
from riskatlas.llm.places import free_name, with_place
from riskatlas.llm.suffixes import PartHashes, sort_suffixes
from riskatlas.session import cut_lineage

MIN_BYTES = 200
ANCHOR_BYTES = 50
SLICE_BYTES = 1 << 19
# Different contexts of one anchor that a single task sorts.
MAX_CONTEXTS = 20_000
SORTED_TOGETHER = 20_000
PLACE_BITS = np.uint64(21)


def _least(keys: np.ndarray, n: int) -> np.ndarray:
    """Least key among each n in a row."""
    blocks = np.append(keys, np.full(-len(keys) % n, np.iinfo(np.uint64).max)).reshape(-1, n)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    back = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(back[:len(keys) - n + 1], ahead[n - 1:len(keys)])


def contexts(texts: list[bytes]) -> Iterator[tuple[int, int, int, int, bytes]]:
    """(text number, start, anchor hash, anchor's place in the context, context)
    for all windows of some texts, each in exactly one context."""
    sizes = np.array([len(t) for t in texts])
    ends = np.cumsum(sizes)
    data = b"".join(texts)
    if len(data) < MIN_BYTES:
        return
    array = np.frombuffer(data, np.uint8)
    hashes = PartHashes(array).of(np.arange(len(array) - ANCHOR_BYTES + 1), ANCHOR_BYTES)
    hashes = (hashes ^ hashes >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    # The place in the low bits makes the first of equal hashes the least.
    keys = hashes >> PLACE_BITS << PLACE_BITS | np.arange(len(hashes)).astype(np.uint64)
    anchors = (_least(keys, MIN_BYTES - ANCHOR_BYTES + 1) & np.uint64((1 << 21) - 1)).astype(np.int64)
    text_of = np.repeat(np.arange(len(texts)), sizes)
    whole = np.flatnonzero(np.arange(len(anchors)) + MIN_BYTES <= ends[text_of[:len(anchors)]])
    if not len(whole):
        return
    cuts = np.flatnonzero(np.diff(anchors[whole]) != 0) + 1
    first, last = whole[np.append(0, cuts)], whole[np.append(cuts - 1, len(whole) - 1)]
    at, number = anchors[first], text_of[first]
    starts = first - (ends - sizes)[number]
    for t, s, h, a, i, j in zip(number.tolist(), starts.tolist(), hashes[at].view(np.int64).tolist(),
                                (at - first).tolist(), first.tolist(), (last + MIN_BYTES).tolist()):
        yield t, s, h, a, data[i:j]


def _all_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[list[tuple]]:
    """Lists of (place, start, anchor hash, anchor's place, context), for slices of
    bounded size.  Columns are the text and its place."""
    held: list[tuple] = []

    def found() -> list[tuple]:
        return [(held[t][1], held[t][2] + s, *more) for t, s, *more in contexts([h[0] for h in held])]

    size = 0
    for batch in batches:
        for text, place in zip(*batch.columns):
            data = text.as_py()
            # Windows start in one slice each and may end in the next.
            for at in range(0, len(data) - MIN_BYTES + 1, SLICE_BYTES):
                held.append((data[at:at + SLICE_BYTES + MIN_BYTES - 1], place, at))
                size += len(held[-1][0])
                if size >= SLICE_BYTES:
                    yield found()
                    held.clear()
                    size = 0
    yield found()


def _repeated_runs(groups: list[int], at: list[int], texts: list[bytes]) -> Iterator[tuple[int, int, int]]:
    """(context number, start, end) of what contexts have in common with others of
    their group, for at least MIN_BYTES bytes.  Groups are ascending numbers."""
    data = np.frombuffer(b"".join(texts), np.uint8)
    ends = np.cumsum([len(t) for t in texts])
    begins = ends - [len(t) for t in texts]
    anchor, group, n = begins + at, np.array(groups), len(data)
    order, common = sort_suffixes(np.ascontiguousarray(data[::-1]), n - anchor, n - begins, group)
    # How far back from its anchor a context agrees with each set of others.
    owners, backs, shared = [], [], np.ones(len(order), np.int64)
    for back in sorted(set(common[common >= 0].tolist()), reverse=True):
        cut = np.append(0, np.cumsum(common[:-1] < back))
        now = np.bincount(cut)[cut]
        more = now > shared
        owners.append(order[more])
        backs.append(np.full(int(more.sum()), back))
        shared = now
    if not owners:
        return
    owner, starts = np.concatenate(owners), anchor[np.concatenate(owners)] - np.concatenate(backs)
    by_group = np.argsort(group[owner], kind="stable")
    owner, starts = owner[by_group], starts[by_group]
    order, common = sort_suffixes(data, starts, ends[owner], group[owner])
    longest = np.maximum(common, np.append(-1, common[:-1]))
    for i, length in zip(order[longest >= MIN_BYTES].tolist(), longest[longest >= MIN_BYTES].tolist()):
        start = int(starts[i] - begins[owner[i]])
        yield int(owner[i]), start, start + length


def _compare_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeated runs in the contexts of each anchor; rows come sorted by anchor."""
    held: list[tuple] = []

    def solved(rows: list[tuple]) -> pa.RecordBatch:
        runs = []
        _, number, counts = np.unique([r[0] for r in rows], return_inverse=True, return_counts=True)
        mixed = [(g, r) for g, r in zip(number.tolist(), rows) if counts[g] > 1]
        if mixed:
            groups, kept = zip(*mixed)
            runs = [(*kept[i][:2], s, e) for i, s, e in _repeated_runs(groups, [r[2] for r in kept], [r[3] for r in kept])]
        columns = list(zip(*runs)) or [()] * 4
        kinds = (pa.int64(), pa.binary(), pa.int64(), pa.int64())
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["anchor", "digest", "run_start", "run_end"])

    for batch in batches:
        for row in zip(*(c.to_pylist() for c in batch.columns)):
            if len(held) >= SORTED_TOGETHER and row[0] != held[-1][0]:
                yield solved(held)
                held.clear()
            held.append(row)
    if held:
        yield solved(held)


def _windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each window of each context by its 128-bit hash."""
    for batch in batches:
        for anchor, digest, text in zip(*(c.to_pylist() for c in batch.columns)):
            starts = range(len(text) - MIN_BYTES + 1)
            yield pa.RecordBatch.from_pydict({
                "anchor": [anchor] * len(starts), "digest": [digest] * len(starts), "run_start": list(starts),
                "window": [xxhash.xxh3_128_digest(text[i:i + MIN_BYTES]) for i in starts]})


def repeated_runs(texts: DataFrame, max_contexts: int = MAX_CONTEXTS) -> DataFrame:
    """(place, start, end) of passages of ``texts`` (text binary, place) that also
    start elsewhere, end exclusive.  Passages of one text may overlap."""
    spark, place_type = texts.sparkSession, texts.schema["place"].dataType.simpleString()

    def anchor_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _all_contexts(batches):
            yield pa.RecordBatch.from_arrays([pa.array([r[2] for r in rows], pa.int64()), pa.array(
                np.array([xxhash.xxh3_64_intdigest(r[4]) for r in rows], np.uint64).view(np.int64))], ["anchor", "digest"])

    anchors = cut_lineage(texts.mapInArrow(anchor_rows, "anchor long, digest long").groupBy("anchor").agg(
        F.count("*").alias("n"), (F.min("digest") != F.max("digest")).alias("mixed")).where("n > 1"))
    again = spark.sparkContext.broadcast(collect_filter(anchors, "anchor"))
    mixed = spark.sparkContext.broadcast(collect_filter(anchors.where("mixed"), "anchor"))

    def passing(batches: Iterator[pa.RecordBatch], bits: np.ndarray) -> Iterator[tuple[list[tuple], dict]]:
        for rows in _all_contexts(batches):
            keep = passes(bits, np.array([r[2] for r in rows], np.int64).view(np.uint64))
            if rows := [r for r, k in zip(rows, keep) if k]:
                yield rows, {"anchor": pa.array([r[2] for r in rows], pa.int64()),
                             "digest": pa.array([xxhash.xxh3_128_digest(r[4]) for r in rows], pa.binary())}

    def with_places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, keys in passing(batches, again.value):
            yield pa.RecordBatch.from_pydict(keys | {
                "place": pa.array([r[0].as_py() for r in rows], rows[0][0].type),
                "start": pa.array([r[1] for r in rows], pa.int64()), "size": pa.array([len(r[4]) for r in rows], pa.int64())})

    def with_bytes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, keys in passing(batches, mixed.value):
            yield pa.RecordBatch.from_pydict(keys | {
                "at": pa.array([r[3] for r in rows], pa.int32()), "context": pa.array([r[4] for r in rows], pa.binary())})

    owned = cut_lineage(texts.mapInArrow(
        with_places, f"anchor long, digest binary, place {place_type}, start long, size long"))
    different = owned.groupBy("anchor", "digest").agg(F.count("*").alias("n"), F.first("size").alias("size"))
    runs = different.where("n > 1").select("anchor", "digest", F.lit(0).cast("long").alias("run_start"), F.col("size").alias("run_end"))
    crowded = cut_lineage(different.groupBy("anchor").count().where(F.col("count") > max_contexts).select("anchor"))

    rows = texts.mapInArrow(with_bytes, "anchor long, digest binary, at int, context binary").groupBy(
        "anchor", "digest").agg(F.first("at").alias("at"), F.first("context").alias("context"))
    runs = runs.union(rows.join(crowded, "anchor", "left_anti").repartition("anchor").sortWithinPartitions("anchor").mapInArrow(
        _compare_contexts, "anchor long, digest binary, run_start long, run_end long"))
    if not crowded.isEmpty():
        windows = cut_lineage(rows.join(crowded, "anchor", "left_semi").select("anchor", "digest", "context").mapInArrow(
            _windows, "anchor long, digest binary, run_start long, window binary"))
        found = windows.groupBy("window").count().where("count > 1").select("window")
        runs = runs.union(windows.join(found, "window").select(
            "anchor", "digest", "run_start", F.col("run_start") + MIN_BYTES))
    return owned.join(runs, ["anchor", "digest"]).select(
        "place", (F.col("start") + F.col("run_start")).alias("start"), (F.col("start") + F.col("run_end")).alias("end"))


def remove_repeats(docs: DataFrame, text: str = "text", max_contexts: int = MAX_CONTEXTS) -> DataFrame:
    """Add ``kept`` (the bytes of column ``text`` in UTF-8 without repeated
    passages), ``n_removed`` and ``n_spans``, replacing columns of these names.

    Every byte in a string of MIN_BYTES bytes that also starts elsewhere is removed,
    all copies alike, in the same text or in another.  Null texts are empty, shorter
    texts stay whole.  A cut may fall inside a character, hence the bytes.
    """
    place = free_name(docs, "place")
    placed = with_place(docs, place)
    binary = F.coalesce(F.col(text), F.lit("")).cast("binary")
    runs = repeated_runs(placed.select(binary.alias("text"), F.col(place).alias("place")), max_contexts)
    found = free_name(placed, "runs")
    runs = runs.groupBy(F.col("place").alias(place)).agg(F.collect_set(F.struct("start", "end")).alias(found))

    @F.pandas_udf("struct<kept:binary,n_removed:long,n_spans:long>")
    def cut(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
        rows = []
        for data, own in zip(texts, spans):
            kept, done, n = [], 0, 0
            for start, end in sorted((s["start"], s["end"]) for s in (() if own is None else own)):
                if start > done or not n:
                    kept.append(data[done:start])
                    n += 1
                done = max(done, end)
            kept = b"".join([*kept, data[done:]])
            rows.append((kept, len(data) - len(kept), n))
        return pd.DataFrame(rows, columns=["kept", "n_removed", "n_spans"])

    result = free_name(placed, "cut")
    new = ("kept", "n_removed", "n_spans")
    return placed.join(runs, place, "left").withColumn(result, cut(binary, F.col(found))).select(
        *(F.col(f"`{c}`") for c in docs.columns if c not in new), *(F.col(f"{result}.{c}") for c in new))
