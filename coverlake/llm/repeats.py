"""Which windows of a text also start in an earlier document, exactly and without comparing pairs.

A text is a sequence of units (words or bytes). Only some short grams are
compared across documents at first: in each window the one with the smallest
hash, so equal windows always choose the same gram. The stretch of windows
that share a gram is compared as a whole. Only where a gram is shared but the
stretch around it differs are single windows compared.

Documents are dealt into blocks by a hash of their id. A block asks about each
distinct key once, in packed arrays, and gets the smallest document id that
holds the key. A passage found in a third of all documents therefore costs one
entry per block, not one per document, and no task gathers its documents.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_ODD = 0x9E3779B97F4A7C15  # an odd multiplier, so its powers can be undone modulo 2**64
_MASK = (1 << 64) - 1
PLACE_BITS = 25  # of a gram's packed hash and place; longer sequences are searched piece by piece
UNIT_HASH = np.random.default_rng(11).integers(0, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_powers: dict[int, np.ndarray] = {}


def powers(base: int, size: int) -> np.ndarray:
    """1, base, base**2, ... modulo 2**64."""
    known = _powers.get(base)
    if known is None or len(known) < size:
        steps = np.full(max(size, 1 << 20), base & _MASK, dtype=np.uint64)
        steps[0] = 1
        known = _powers[base] = np.multiply.accumulate(steps)
    return known[:size]


def scramble(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


class Rolling:
    """Hashes of any stretches of a unit sequence in constant time each."""

    def __init__(self, units: np.ndarray):
        self.sums = np.zeros(len(units) + 1, dtype=np.uint64)
        np.cumsum(units * powers(_ODD, len(units)), out=self.sums[1:])
        self.undo = powers(pow(_ODD, -1, 1 << 64), len(units) + 1)

    def of(self, start: np.ndarray | slice, end: np.ndarray | slice) -> np.ndarray:
        return (self.sums[end] - self.sums[start]) * self.undo[start]


def word_bounds(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of bytes that are not ASCII white space."""
    inside = np.zeros(len(data) + 2, dtype=np.int8)
    inside[1:-1] = ~((data == 32) | ((data >= 9) & (data <= 13)))
    turns = np.flatnonzero(np.diff(inside))
    return turns[::2], turns[1::2]


@dataclass
class Stretches:
    """Runs of windows that share their smallest gram: first and last start, document, keys."""

    first: np.ndarray
    last: np.ndarray
    doc: np.ndarray
    gram: np.ndarray
    whole: np.ndarray
    rolling: Rolling


def smallest_grams(hashes: np.ndarray, width: int) -> np.ndarray:
    """For every run of ``width`` grams, the place of the one with the smallest hash.

    Hash and place share 64 bits, so pieces are no longer than the places that fit; they overlap by a run.
    """
    mask = np.uint64((1 << PLACE_BITS) - 1)
    step = (1 << PLACE_BITS) - width + 1
    places = []
    for start in range(0, len(hashes) - width + 1, step):
        piece = hashes[start:start + step + width - 1]
        least, span = (piece & ~mask) | np.arange(len(piece), dtype=np.uint64), 1
        while span * 2 <= width:
            least = np.minimum(least[:-span], least[span:])
            span *= 2
        if span < width:
            least = np.minimum(least[:len(least) - (width - span)], least[width - span:])
        places.append((least & mask).astype(np.int64) + start)
    return places[0] if len(places) == 1 else np.concatenate(places)


def stretches(units: np.ndarray, lengths: np.ndarray, window: int, gram: int) -> Stretches | None:
    """All windows of all documents of a block, gathered by their smallest gram."""
    if len(units) < window:
        return None
    rolling = Rolling(units)
    count = len(units) - gram + 1
    hashes = scramble(rolling.of(slice(0, count), slice(gram, gram + count)))
    place = smallest_grams(hashes, window - gram + 1)
    ends = np.cumsum(lengths)
    owner = np.repeat(np.arange(len(lengths)), lengths)[:len(place)]
    starts = np.flatnonzero(np.arange(len(place)) + window <= ends[owner])
    if not len(starts):
        return None
    place = place[starts]
    new = np.flatnonzero(np.diff(place, prepend=-1))
    first, last = starts[new], starts[np.append(new[1:], len(starts)) - 1]
    whole = rolling.of(first, last + window) + scramble(
        (place[new] - first).astype(np.uint64) * np.uint64(1 << 32) + (last - first).astype(np.uint64))
    return Stretches(first, last, owner[first], hashes[place[new]], scramble(whole), rolling)


def _dealt(block: int, buckets: int, keys: np.ndarray, docs: np.ndarray, spread: np.ndarray, group: np.ndarray | None):
    """Distinct keys with their smallest document, and as one packed row per bucket."""
    if not len(keys):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), []
    order = np.lexsort((docs, keys))
    keep = order[np.flatnonzero(np.diff(keys[order], prepend=keys[order[0]] + np.uint64(1)))]
    bucket = (spread[keep] >> np.uint64(34)).astype(np.int64) % buckets
    by_bucket = np.lexsort((docs[keep], bucket))
    keep, bucket = keep[by_bucket], bucket[by_bucket]
    cuts = np.flatnonzero(np.diff(bucket, prepend=-1))
    rows = []
    for a, b in zip(cuts, [*cuts[1:], len(keep)], strict=True):
        part = keep[a:b]
        rows.append((int(bucket[a]), block, keys[part].tobytes(), planes(docs[part]),
                     b"" if group is None else group[part].astype(np.uint32).tobytes()))
    return keep, bucket, rows


def planes(values: np.ndarray) -> bytes:
    """Numbers byte by byte of equal weight, so that shuffles compress their common high bytes."""
    return np.ascontiguousarray(values.view(np.uint8).reshape(len(values), -1).T).tobytes()


def from_planes(data: bytes, kind: type) -> np.ndarray:
    width = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(width, -1).T).view(kind).ravel()


ASKED = "bucket int, block int, keys binary, docs binary, grams binary"
TOLD = "block int, bucket int, level int, place binary, docs binary, mixed binary"


def _answer(level: int):
    """Task: for one bucket of keys, the smallest document of each, told to the blocks that asked."""

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("block")
        parts = [np.frombuffer(k, np.uint64) for k in rows["keys"]]
        keys, docs = np.concatenate(parts), np.concatenate([from_planes(d, np.int64) for d in rows["docs"]])
        order = np.lexsort((docs, keys))
        new = np.diff(keys[order], prepend=keys[order[0]] + np.uint64(1)) != 0
        first = np.empty_like(docs)
        first[order] = docs[order][np.flatnonzero(new)][np.cumsum(new) - 1]
        mixed = np.zeros(len(keys), dtype=bool)
        if level == 1:
            grams = np.concatenate([np.frombuffer(g, np.uint32) for g in rows["grams"]])
            heads = order[new]  # one entry for each distinct stretch
            _, kind, count = np.unique(grams[heads], return_inverse=True, return_counts=True)
            mixed[order] = (count[kind] > 1)[np.cumsum(new) - 1]
        out, at = [], 0
        for block, bucket, part in zip(rows["block"], rows["bucket"], parts, strict=True):
            mine = slice(at, at + len(part))
            at += len(part)
            news = np.flatnonzero(mixed[mine] | (first[mine] != docs[mine])).astype(np.uint32)
            if len(news):
                out.append((block, bucket, level, planes(news), planes(first[mine][news]), mixed[mine][news].tobytes()))
        return pd.DataFrame(out, columns=["block", "bucket", "level", "place", "docs", "mixed"])

    return run


class Block:
    """The documents of one block, and what other blocks told about their keys."""

    def __init__(self, table: pa.Table, by_word: bool, window: int, gram: int, buckets: int):
        table = table.combine_chunks()
        self.number = table.column("block")[0].as_py()
        self.buckets, self.window, self.by_word = buckets, window, by_word
        self.ids = table.column("doc_id").to_numpy()
        self.texts = [(t or "").encode("utf-8", "surrogatepass") for t in table.column("text").to_pylist()]
        data = np.frombuffer(b"\n".join([*self.texts, b""]) if by_word else b"".join(self.texts), dtype=np.uint8)
        sizes = np.array([len(t) + by_word for t in self.texts])
        if by_word:
            starts, ends = word_bounds(data)
            units = scramble(Rolling(UNIT_HASH[data]).of(starts, ends))
            self.lengths = np.diff(np.searchsorted(starts, np.cumsum(sizes)), prepend=0)
        else:
            units, self.lengths = UNIT_HASH[data], sizes
        self.found = stretches(units, self.lengths, window, gram)

    def ask_stretches(self):
        s = self.found
        return _dealt(self.number, self.buckets, s.whole, self.ids[s.doc], s.gram, s.gram)

    def hear(self, keep: np.ndarray, bucket: np.ndarray, keys: np.ndarray, docs: np.ndarray, told: pa.Table, level: int):
        """For every key: the smallest document that holds it, and whether its gram has other stretches too."""
        first, mixed = docs[keep].copy(), np.zeros(len(keep), dtype=bool)
        for row in told.to_pylist():
            if row["level"] == level:
                at = np.searchsorted(bucket, row["bucket"]) + from_planes(row["place"], np.uint32)
                first[at] = from_planes(row["docs"], np.int64)
                mixed[at] = np.frombuffer(row["mixed"], bool)
        order = np.argsort(keys[keep])
        where = order[np.searchsorted(keys[keep], keys, sorter=order)]
        return first[where], mixed[where]

    def ask_windows(self, told: pa.Table):
        """Single windows of stretches that start here but share their gram with others."""
        s = self.found
        keep, bucket, _ = self.ask_stretches()
        docs = self.ids[s.doc]
        first, mixed = self.hear(keep, bucket, s.whole, docs, told, 1)
        open_ = np.flatnonzero(mixed & (first == docs))
        sizes = s.last[open_] - s.first[open_] + 1
        starts = np.repeat(s.first[open_] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        keys = scramble(s.rolling.of(starts, starts + self.window))
        owner = np.repeat(docs[open_], sizes)
        return first < docs, starts, keys, owner, _dealt(self.number, self.buckets, keys, owner, keys, None)

    def covered(self, told: pa.Table) -> np.ndarray:
        """For every unit, whether an earlier document has a window that covers it."""
        change = np.zeros(int(self.lengths.sum()) + 1, dtype=np.int64)
        if self.found is not None:
            s = self.found
            repeated, starts, keys, owner, (keep, bucket, _) = self.ask_windows(told)
            np.add.at(change, s.first[repeated], 1)
            np.add.at(change, s.last[repeated] + self.window, -1)
            if len(keys):
                first, _ = self.hear(keep, bucket, keys, owner, told, 2)
                np.add.at(change, starts[first < owner], 1)
                np.add.at(change, starts[first < owner] + self.window, -1)
        return np.cumsum(change[:-1]) > 0


def remove_repeats(docs: DataFrame, by_word: bool, window: int, gram: int, finish: Callable, schema: str,
                   id_column: str = "doc_id", text_column: str = "text", block_bytes: int = 3 << 20) -> DataFrame:
    """Apply ``finish(ids, texts, covered, lengths)`` to every block of documents.

    ``covered`` says of each unit whether a window over it also starts in a
    document with a smaller id. ``finish`` returns an Arrow table of ``schema``.
    """
    rows = docs.select(F.col(id_column).cast("bigint").alias("doc_id"), F.col(text_column).alias("text")).filter(
        F.col("doc_id").isNotNull())
    total = rows.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = int(total // block_bytes) + 1
    rows = rows.withColumn("block", F.pmod(F.xxhash64("doc_id"), F.lit(blocks)).cast("int"))
    names = [f.split()[0] for f in ASKED.split(", ")]
    types = [pa.int32(), pa.int32(), pa.binary(), pa.binary(), pa.binary()]

    def packed(asked: list[tuple]) -> pa.Table:
        columns = zip(*asked, strict=True) if asked else [[]] * len(names)
        return pa.Table.from_arrays([pa.array(list(c), t) for c, t in zip(columns, types, strict=True)], names)

    def load(table: pa.Table) -> Block:
        return Block(table, by_word, window, gram, blocks)

    def ask_first(table: pa.Table) -> pa.Table:
        block = load(table)
        return packed(block.ask_stretches()[2] if block.found else [])

    def ask_second(table: pa.Table, told: pa.Table) -> pa.Table:
        block = load(table) if len(table) and len(told) else None
        return packed(block.ask_windows(told)[4][2] if block and block.found else [])

    def last(table: pa.Table, told: pa.Table) -> pa.Table:
        block = load(table)
        return finish(block.ids, block.texts, block.covered(told), block.lengths)

    grouped = rows.groupBy("block")
    told = grouped.applyInArrow(ask_first, ASKED).groupBy("bucket").applyInPandas(_answer(1), TOLD)
    asked = grouped.cogroup(told.groupBy("block")).applyInArrow(ask_second, ASKED)
    both = told.unionAll(asked.groupBy("bucket").applyInPandas(_answer(2), TOLD))
    return grouped.cogroup(both.groupBy("block")).applyInArrow(last, schema)
