"""Link documents whose sets of word shingles are nearly equal, exactly.

Two sets with a Jaccard similarity of at least t differ in at most H shingles,
H growing with their size. The universe of shingles is split by hash into
segments, so many per size band that at least one segment differs by one
shingle at most. Such a segment is found either by its parts (two of three
equal parts) or by its one-deletion neighbourhood; what is cheaper for the
band's sizes and number of sets is used. Sets that share a key are compared in
full, so no link is lost and none is wrong. Near copies share most of their
keys; keys that cannot be the only meeting of a linked pair form no group.

Equal sets are folded into one first. In each key's group all sets are compared
with the smallest id; other pairs are compared only if the links found so far
leave them in different components. Texts travel only for pairs whose parity
sketches, which never overstate how many shingles differ, allow a link, and to
each block of partners once, never to one task per group.

Odd rows: NULL, blank and empty texts have an empty set and link with nothing.
Rows with a NULL id are left out. Rows sharing an id count as one document of
all their shingles' rows, linked with whatever any of them links. Other columns
are ignored.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coverlake.llm.repeats import UNIT_HASH, Rolling, from_planes, planes, scramble, word_bounds
from coverlake.operators.graph import connected_components
from coverlake.session import cut_lineage

LOWER_HASH = UNIT_HASH.copy()
LOWER_HASH[65:91] = UNIT_HASH[97:123]


def shingles(text: str | None, size: int) -> np.ndarray:
    """Distinct hashed shingles of the lower-cased words, sorted."""
    data = np.frombuffer((text or "").encode("utf-8", "surrogatepass"), dtype=np.uint8)
    starts, ends = word_bounds(data)
    if not len(starts):
        return np.zeros(0, dtype=np.uint64)
    words = Rolling(scramble(Rolling(LOWER_HASH[data]).of(starts, ends)))
    size = min(size, len(starts))
    first = np.arange(len(starts) - size + 1)
    return np.unique(scramble(words.of(first, first + size)))


def sketch(members: np.ndarray) -> bytes:
    """Whether each of about as many hash classes as there are members holds an odd number of them.

    Sets differ in at least as many members as their sketches in bits, however
    long they are. A longer sketch folds to a shorter one's length.
    """
    classes = max(256, 1 << len(members).bit_length())
    held = np.bincount((members & np.uint64(classes - 1)).astype(np.int64), minlength=classes)
    return np.packbits(held & 1).tobytes()


def _folded(bits: bytes, length: int) -> np.ndarray:
    return np.bitwise_xor.reduce(np.frombuffer(bits, np.uint64).reshape(-1, length // 8), axis=0)


def _may_link(percent: int, differ: np.ndarray, x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Whether sets of sizes x and y that differ in at least ``differ`` members can be similar."""
    return (100 + percent) * np.maximum(differ, np.abs(x - y)) <= (100 - percent) * (x + y)


def _possible(percent: int):
    """Task: the pairs whose sizes and sketches allow a link."""

    def run(frames):
        for rows in frames:
            lengths = np.minimum(rows["sketch"].map(len), rows["other_sketch"].map(len))
            differ = [np.bitwise_count(_folded(a, n) ^ _folded(b, n)).sum(dtype=np.int64)
                      for a, b, n in zip(rows["sketch"], rows["other_sketch"], lengths, strict=True)]
            x, y = rows["n_shingles"].to_numpy(np.int64), rows["other_size"].to_numpy(np.int64)
            yield rows.loc[_may_link(percent, np.array(differ, np.int64), x, y), ["doc_id", "other"]]

    return run


def _open_pairs(percent: int):
    """Task: pairs that share a group, lie in different components and may be similar, each once; not those with a group's head."""

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("number")
        texts = rows.groupby(["doc_id", "content"]).ngroup().to_numpy()  # an id may have several
        _, first, members = np.unique(texts, return_index=True, return_inverse=True)
        docs, component, sizes = (rows[c].to_numpy(np.int64)[first] for c in ("doc_id", "component", "n_shingles"))
        bits = rows["sketch"].iloc[first].tolist()
        lengths = np.array([len(b) for b in bits])
        at_length = {n: np.stack([_folded(b, n) if len(b) >= n else np.zeros(n // 8, np.uint64) for b in bits])
                     for n in np.unique(lengths).tolist()}
        groups_of = [[] for _ in docs]
        for repeated in np.split(members, np.flatnonzero(np.diff(rows["number"].to_numpy())) + 1):
            group = np.unique(repeated)
            for place, i in enumerate(group[2:].tolist(), 2):
                groups_of[i].append(group[1:place])
        found = []
        for i, groups in enumerate(groups_of):
            met = np.zeros(i, bool)
            for group in groups:
                met[group] = True
            others = np.flatnonzero(met & (component[:i] != component[i]))
            shared, differ = np.minimum(lengths[others], lengths[i]), np.zeros(len(others), np.int64)
            for n, folded in at_length.items():
                now = np.flatnonzero(shared == n)
                differ[now] = np.bitwise_count(folded[others[now]] ^ folded[i]).sum(1, dtype=np.int64)
            found += [(docs[i], docs[j]) for j in others[_may_link(percent, differ, sizes[others], sizes[i])]]
        return pd.DataFrame(found, columns=["doc_id", "other"], dtype="int64")

    return run


# Marks of a key. A linked pair meets in the band of its smaller set, where a segment of one equals the other's or
# the other's without one member. So of each such pair one set is of the key's own band, and one has the segment whole.
OWN, WHOLE = np.uint64(1), np.uint64(2)


class Segments:
    """Keys of a set, for its own size band and the one below."""

    def __init__(self, percent: int, counts: dict[int, int] | None = None, largest: int = 1):
        self.percent, self.edges = percent, [1]
        while self.edges[-1] <= largest:
            self.edges.append(self.edges[-1] * 100 // percent + 1)
        self.counts = counts or {}
        self.plans = {b: self._plan(b) for b in range(-1, len(self.edges))}

    def band(self, size: int) -> int:
        return int(np.searchsorted(self.edges, size, side="right")) - 1

    def _plan(self, band: int) -> tuple[int, bool]:
        """Number of segments, and whether parts beat one-deletion neighbourhoods."""
        top = self.edges[band + 1] - 1 if -1 < band < len(self.edges) - 1 else 1
        most = (100 - self.percent) * top // self.percent
        if not most:  # only equal sets link, and those are folded already
            return 0, False
        count = (most + 2) // 2
        sets = self.counts.get(band, 0) + self.counts.get(band + 1, 0)
        # Keys per set, and chance meetings of sets whose segment or parts are both empty.
        parts = 3 * count + 5 * sets * 3 * count * np.exp(-4 * top / count / 3)
        neighbours = top + count + 5 * sets * count * np.exp(-2 * (top / count - 1))
        return count, bool(parts <= neighbours)

    def keys(self, members: np.ndarray, marked: bool = False) -> np.ndarray:
        """The distinct keys; with ``marked``, their lowest bits are ``OWN`` and ``WHOLE``."""
        own = self.band(len(members))
        found = []
        for band in (own - 1, own):
            if band >= 0:
                keys, whole = self._keys(members, band)
                if marked:
                    keys &= ~(OWN | WHOLE)
                    keys[:whole] |= WHOLE
                    keys |= OWN * np.uint64(band == own)
                found.append(keys)
        return np.unique(np.concatenate(found))

    def _keys(self, members: np.ndarray, band: int) -> tuple[np.ndarray, int]:
        """Keys for one band, and how many of them, the first ones, stand for a segment or parts without a deletion."""
        count, by_parts = self.plans[band]
        if not count:
            return np.zeros(0, np.uint64), 0
        width = count * 3 if by_parts else count
        segment = (scramble(members + np.uint64(band)) >> np.uint64(32)).astype(np.int64) % width
        order = np.argsort(segment)
        sums = np.append(np.uint64(0), np.cumsum(members[order]))
        at = np.searchsorted(segment[order], np.arange(width + 1))
        total = sums[at[1:]] - sums[at[:-1]]
        name = scramble(np.arange(width, dtype=np.uint64) * np.uint64(4) + np.uint64((band + 1) << 32))
        if by_parts:
            a, b, c = scramble(total + name).reshape(count, 3).T
            return np.concatenate([scramble(a + scramble(b)), scramble(a + scramble(c)), scramble(b + scramble(c))]), 3 * count
        return np.concatenate([scramble(total + name), scramble(total[segment] - members + name[segment])]), count


KEY_BYTES = 5
MEMBERS_TOGETHER = 1 << 19  # members of overlapping groups that one task takes


def _short(keys: np.ndarray) -> bytes:
    """The low bytes of each key. Keys of a bucket that differ above them only add pairs to compare."""
    return np.ascontiguousarray(keys).view(np.uint8).reshape(-1, 8)[:, :KEY_BYTES].tobytes()


def _widened(data: bytes) -> np.ndarray:
    out = np.zeros((len(data) // KEY_BYTES, 8), np.uint8)
    out[:, :KEY_BYTES] = np.frombuffer(data, np.uint8).reshape(-1, KEY_BYTES)
    return out.view(np.uint64).ravel()


def _groups(rows: pd.DataFrame) -> pd.DataFrame:
    """Task: the documents of one bucket that share a key, as the distinct groups they form.

    Groups whose marks rule out a pair that must meet here are left out: its
    documents meet under another key if they are similar.
    """
    marked = np.concatenate([_widened(k) for k in rows["keys"]])
    docs = np.concatenate([from_planes(d, np.int64) for d in rows["docs"]])
    keys = marked & ~(OWN | WHOLE)
    order = np.lexsort((docs, keys))
    keys, docs = keys[order], docs[order]
    at = np.flatnonzero(np.diff(keys, prepend=keys[0] + np.uint64(4)))
    size = np.diff(np.append(at, len(keys)))
    needed = (size > 1) & (np.bitwise_or.reduceat(marked[order], at) & (OWN | WHOLE) == OWN | WHOLE)
    found = {docs[a:a + n].tobytes() for a, n in zip(at[needed], size[needed], strict=True)}
    return pd.DataFrame({"members": [np.frombuffer(m, np.int64) for m in found]}, columns=["members"])


def link_similar(docs: DataFrame, percent: int = 85, size: int = 4, id_column: str = "doc_id", text_column: str = "text",
                 block_bytes: int = 3 << 20) -> DataFrame:
    """Per document ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id reachable by links.

    Documents link if their shingle sets have ``percent`` percent of their union in common.
    """
    rows = docs.select(F.col(id_column).cast("bigint").alias("doc_id"), F.col(text_column).alias("text")).filter(
        F.col("doc_id").isNotNull())
    blocks = int((rows.agg(F.sum(F.length("text"))).first()[0] or 0) // block_bytes) + 1

    def block_of(doc_id: str):
        return F.pmod(F.xxhash64(doc_id), F.lit(blocks)).cast("int")

    def measure(batches):
        for batch in batches:
            sets = [shingles(t, size) for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([len(s) for s in sets], pa.int64()),
                 pa.array([int(np.bitwise_xor.reduce(scramble(s)).view(np.int64)) if len(s) else 0 for s in sets], pa.int64()),
                 pa.array([sketch(s) for s in sets], pa.binary())],
                ["doc_id", "n_shingles", "content", "sketch"])

    sets = cut_lineage(rows.mapInArrow(measure, "doc_id bigint, n_shingles bigint, content bigint, sketch binary"))
    filled = sets.filter("n_shingles > 0")
    folded = filled.groupBy("n_shingles", "content").agg(F.min("doc_id").alias("first"))
    one_each = folded.select(F.col("first").alias("doc_id"), "n_shingles").withColumn("block", block_of("doc_id"))
    scale = Segments(percent, largest=int(sets.agg(F.max("n_shingles")).first()[0] or 1))
    edges = F.array(*[F.lit(e) for e in scale.edges])
    band = F.size(F.filter(edges, lambda e: e <= F.col("n_shingles"))) - 1
    counts = {r[0]: r[1] for r in one_each.groupBy(band).count().collect()}  # a few dozen size bands
    segments = Segments(percent, counts, scale.edges[-1] - 1)
    texts = rows.withColumn("block", block_of("doc_id")).groupBy("block")

    def ask(table: pa.Table, chosen: pa.Table) -> pa.Table:
        wanted, keys, ids = set(chosen.column("doc_id").to_pylist()), [], []
        for doc_id, text in zip(table.column("doc_id").to_pylist(), table.column("text").to_pylist(), strict=True):
            if doc_id in wanted and len(members := shingles(text, size)):
                keys.append(segments.keys(members, marked=True))
                ids.append(np.full(len(keys[-1]), doc_id))
        out = []
        if keys:
            keys, ids = np.concatenate(keys), np.concatenate(ids)
            bucket = (keys >> np.uint64(8 * KEY_BYTES)).astype(np.int64) % blocks
            order = np.lexsort((ids, bucket))
            cuts = np.searchsorted(bucket[order], np.arange(blocks + 1))
            out = [(b, _short(keys[order[i:j]]), planes(ids[order[i:j]]))
                   for b, (i, j) in enumerate(zip(cuts, cuts[1:], strict=False)) if i < j]
        columns = list(zip(*out, strict=True)) or [[], [], []]
        return pa.table({"bucket": pa.array(columns[0], pa.int32()), "keys": pa.array(columns[1], pa.binary()),
                         "docs": pa.array(columns[2], pa.binary())})

    asked = texts.cogroup(one_each.groupBy("block")).applyInArrow(ask, "bucket int, keys binary, docs binary")
    groups = cut_lineage(asked.groupBy("bucket").applyInPandas(_groups, "members array<bigint>"))

    def send(table: pa.Table, wanted: pa.Table) -> pa.Table:
        text = dict(zip(table.column("doc_id").to_pylist(), table.column("text").to_pylist(), strict=True))
        ids = wanted.column("other").to_pylist()
        return pa.table({"block": wanted.column("to").cast(pa.int32()), "doc_id": pa.nulls(len(ids), pa.int64()),
                         "other": pa.array(ids, pa.int64()), "text": pa.array([text.get(i) for i in ids], pa.string())})

    def compare(table: pa.Table, notes: pa.Table) -> pa.Table:
        sent, pairs = {}, []
        for doc_id, other, text in zip(*(notes.column(c).to_pylist() for c in ("doc_id", "other", "text")), strict=True):
            if doc_id is None:
                sent[other] = shingles(text, size)
            else:
                pairs.append((doc_id, other))
        mine = {d for d, _ in pairs}
        own = {d: shingles(t, size) for d, t in zip(table.column("doc_id").to_pylist(), table.column("text").to_pylist(),
                                                    strict=True) if d in mine}
        links = []
        for a, b in pairs:
            x, y = own[a], sent[b]
            if 100 * min(len(x), len(y)) >= percent * max(len(x), len(y)):
                both = np.count_nonzero(x[np.minimum(np.searchsorted(x, y), len(x) - 1)] == y)
                if 100 * both >= percent * (len(x) + len(y) - both):
                    links.append((a, b))
        return pa.table({"doc_id": pa.array([a for a, _ in links], pa.int64()), "via": pa.array([b for _, b in links], pa.int64())})

    def linked(pairs: DataFrame) -> DataFrame:
        """The pairs (``doc_id``, ``other``) that are similar."""
        pairs = cut_lineage(pairs.distinct().withColumn("block", block_of("doc_id")))
        wanted = pairs.select(block_of("other").alias("block"), F.col("block").alias("to"), "other").distinct()
        schema = "block int, doc_id bigint, other bigint, text string"
        sent = texts.cogroup(wanted.groupBy("block")).applyInArrow(send, schema)
        notes = sent.unionAll(pairs.select("block", "doc_id", "other", F.lit(None).cast("string")))
        return cut_lineage(texts.cogroup(notes.groupBy("block")).applyInArrow(compare, "doc_id bigint, via bigint"))

    equal = filled.join(folded, ["n_shingles", "content"]).select("doc_id", F.col("first").alias("via"))
    member = F.explode("members").alias("doc_id")
    heads = groups.select(member, F.element_at("members", 1).alias("other")).filter("doc_id <> other").distinct()
    traits = filled.select("doc_id", "n_shingles", "sketch")
    of_other = traits.select(F.col("doc_id").alias("other"), F.col("n_shingles").alias("other_size"),
                             F.col("sketch").alias("other_sketch"))
    links = linked(heads.join(of_other, "other").join(traits, "doc_id").mapInPandas(
        _possible(percent), "doc_id bigint, other bigint"))

    def components(links: DataFrame) -> DataFrame:
        return connected_components(links.unionAll(links.select("via", "via").distinct()), "doc_id", "via")

    so_far = components(links)
    larger = cut_lineage(groups.filter(F.size("members") > 2).distinct().withColumn("number", F.monotonically_increasing_id()))
    open_groups = larger.select("number", member).join(
        so_far, "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id"))
    open_groups = cut_lineage(open_groups)
    several = open_groups.groupBy("number").agg(
        F.min("component").alias("a"), F.max("component").alias("b"), F.count("*").alias("n")).filter("a <> b")
    # Groups around one component overlap: together, a pair that many of them hold is looked at once.
    parts = several.groupBy("a").agg((F.sum("n") / MEMBERS_TOGETHER).cast("bigint").alias("more"))
    dealt = several.join(parts, "a").select("number", F.xxhash64("a", F.pmod("number", F.col("more") + 1)).alias("around"))
    described = open_groups.join(dealt, "number").join(filled, "doc_id")
    pairs = described.groupBy(F.pmod("around", F.lit(blocks * 8))).applyInPandas(
        _open_pairs(percent), "doc_id bigint, other bigint")
    return sets.join(components(links.unionAll(linked(pairs)).unionAll(equal)), "doc_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
