"""Byte pair encoding and decoding with segment trees.

Each word is a row of symbols, at first its bytes. The leaves of its segment
tree hold the ranks of adjacent pairs and every inner node the lowest rank
below it, so the root names the lowest rank, and going left wherever it occurs
finds its first place. A merge changes three leaves and the nodes above them.
This repeats until the root holds no rank. Trees of equal width advance
together in numpy, and each distinct piece of a batch of texts is encoded once.

Encoding is a column function: rows are neither moved nor grouped, memory is
bounded by the batch, and a lost task is simply redone.
"""

from __future__ import annotations

import json
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

from coverlake.llm.pieces import cut_texts, gather, portions

# How byte-level tokenizers split a text into words before merging.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
ONE_WORD = r"^ ?[A-Za-z\x{C0}-\x{D6}\x{D8}-\x{F6}\x{F8}-\x{24F}]+$"
PORTION_BYTES = 1 << 22
TREE_CELLS = 1 << 19
NO_RANK = np.int32(2**31 - 1)


def byte_letters() -> list[str]:
    """The letter that stands for each byte in vocabulary files: visible Latin-1 characters for themselves, U+0100 and up for the rest."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in visible]
    return [chr(256 + hidden.index(b)) if b in hidden else chr(b) for b in range(256)]


class PairMerger:
    """The merge rules of a byte-level ``tokenizers`` file; its truncation and padding are not used."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            rules = json.load(file)
        model, split = rules["model"], rules["pre_tokenizer"] or {}
        plain = not any(model.get(k) for k in ("dropout", "continuing_subword_prefix", "end_of_word_suffix", "ignore_merges"))
        if (model["type"], split.get("type"), split.get("use_regex", True), split.get("add_prefix_space")) != (
                "BPE", "ByteLevel", True, False) or rules["normalizer"] or not plain:
            raise ValueError(f"{path} holds no plain byte-level pair merging")
        letters, vocabulary = byte_letters(), model["vocab"]
        byte_of = {c: b for b, c in enumerate(letters)}
        added = {t["content"]: t for t in rules["added_tokens"]}
        if any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in added.values()):
            raise ValueError(f"{path} has added tokens that take neighbouring text along")
        self.added = {content: t["id"] for content, t in added.items()}
        self.added_pattern = regex.compile("|".join(map(regex.escape, sorted(self.added, key=len, reverse=True))) or r"(?!)")
        self.first = np.array([vocabulary[c] for c in letters], dtype=np.int32)
        pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        keys = np.array([vocabulary[a] << 32 | vocabulary[b] for a, b in pairs], dtype=np.int64)
        self.merged = np.array([vocabulary[a + b] for a, b in pairs], dtype=np.int32)
        order = np.argsort(keys, kind="stable")
        self.keys, self.ranks = keys[order], order.astype(np.int32)
        texts = {i: bytes(byte_of[c] for c in t) for t, i in vocabulary.items() if all(c in byte_of for c in t)}
        texts |= {i: t.encode() for t, i in self.added.items()}
        self.bytes_of = pa.array([texts.get(i, b"") for i in range(max(texts) + 1)], pa.large_binary())

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair of symbols, ``NO_RANK`` where the pair never merges (-1 stands for no symbol)."""
        key = left.astype(np.int64) << 32 | right.astype(np.int64) & 0xFFFFFFFF
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where((self.keys[at] == key) & (left >= 0) & (right >= 0), self.ranks[at], NO_RANK)

    def merge(self, symbols: np.ndarray) -> np.ndarray:
        """Merge the rows of ``symbols`` (padded with -1 to a power of two) as far as the rules go; -1 marks what merged away."""
        count, width = symbols.shape
        symbol = np.full((count, width + 1), -1, dtype=np.int32)  # the last column stands for "no neighbour"
        symbol[:, :width] = symbols
        after = np.broadcast_to(np.minimum(np.arange(1, width + 2), width), (count, width + 1)).copy()
        before = np.broadcast_to(np.where(np.arange(width + 1) > 0, np.arange(-1, width), width), (count, width + 1)).copy()
        tree = np.full((count, 2 * width), NO_RANK, dtype=np.int32)
        tree[:, width:] = self.rank(symbol[:, :-1], symbol[:, 1:])
        level = width // 2
        while level:
            tree[:, level:2 * level] = np.minimum(tree[:, 2 * level:4 * level:2], tree[:, 2 * level + 1:4 * level:2])
            level //= 2
        root = 1 if width > 1 else 0
        row = np.arange(count)
        while True:
            row = row[tree[row, root] < NO_RANK]
            if not len(row):
                return symbol[:, :width]
            lowest = tree[row, root]
            node = np.ones(len(row), dtype=np.int64)
            for _ in range(width.bit_length() - 1):
                node = 2 * node + (tree[row, 2 * node] != lowest)
            left = node - width
            right = after[row, left]
            following, previous = after[row, right], before[row, left]
            symbol[row, left], symbol[row, right] = self.merged[lowest], -1
            after[row, left] = following
            before[row, following] = left
            tree[row, width + right] = NO_RANK
            tree[row, width + left] = self.rank(symbol[row, left], symbol[row, following])
            has = previous < width
            tree[row[has], width + previous[has]] = self.rank(symbol[row[has], previous[has]], symbol[row[has], left[has]])
            rows = np.concatenate([row, row, row[has]])
            nodes = width + np.concatenate([left, right, previous[has]])
            for _ in range(width.bit_length() - 1):
                nodes = nodes >> 1
                tree[rows, nodes] = np.minimum(tree[rows, 2 * nodes], tree[rows, 2 * nodes + 1])

    def encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words joined, and where each word's begin (one more entry than words)."""
        words = words.cast(pa.large_binary())
        _, offsets, data = words.buffers()
        at = np.frombuffer(offsets, dtype=np.int64)[words.offset:words.offset + len(words) + 1] if len(words) else np.zeros(1, np.int64)
        raw = np.frombuffer(data or b"", dtype=np.uint8)
        length = np.diff(at)
        width = np.where(length > 2, 1 << np.ceil(np.log2(np.maximum(length, 1))).astype(np.int64), 2)
        counts, found = np.zeros(len(words), dtype=np.int64), []
        for w in np.unique(width).tolist():
            alike = np.flatnonzero(width == w)
            for i in range(0, len(alike), max(1, TREE_CELLS // w)):
                some = alike[i:i + max(1, TREE_CELLS // w)]
                inside = np.arange(w) < length[some, None]
                place = np.where(inside, at[some, None] + np.arange(w), 0)
                merged = self.merge(np.where(inside, self.first[raw[place]], -1) if len(raw) else np.full((len(some), w), -1))
                kept = merged >= 0
                counts[some] = kept.sum(axis=1)
                found.append((some, merged[kept]))
        begin = np.concatenate([[0], np.cumsum(counts)])
        ids = np.empty(begin[-1], dtype=np.int32)
        for some, part in found:
            n = counts[some]
            ids[np.repeat(begin[some] - (np.cumsum(n) - n), n) + np.arange(len(part))] = part
        return ids, begin

    def _encode_plain(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of texts without added tokens, joined, and where each text's begin."""
        pieces, first = cut_texts(texts)
        distinct = pieces.dictionary
        single = pc.match_substring_regex(distinct, ONE_WORD).to_numpy(zero_copy_only=False)
        several = [WORDS.findall(p) for p in distinct.filter(pa.array(~single)).to_pylist()]
        words = pa.concat_arrays([distinct.filter(pa.array(single)), pa.array([w for p in several for w in p], pa.large_string())])
        ids, begin = self.encode_words(words)
        # The pieces of one word come first among the words, then the words of the others.
        n_single = int(single.sum())
        ends = np.concatenate([begin[:n_single + 1], begin[n_single + np.cumsum([len(p) for p in several], dtype=np.int64)]])
        place = np.empty(len(distinct), dtype=np.int64)
        place[single], place[~single] = np.arange(n_single), np.arange(n_single, len(distinct))
        values = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(distinct), [None, pa.py_buffer(4 * ends), pa.py_buffer(ids)])
        data, at = gather(pieces, values.take(pa.array(place)))
        return np.frombuffer(data, dtype=np.int32), at[first] // 4

    def encode(self, texts: pa.Array) -> pa.Array:
        """The ids of every text, as a list array. NULL counts as empty."""
        out = []
        for part in portions(texts, texts, PORTION_BYTES):
            part = pc.fill_null(part, "")
            holds = np.zeros(len(part), dtype=bool)
            for content in self.added:
                holds |= pc.match_substring(part, content).to_numpy(zero_copy_only=False)
            if holds.any():
                out.append(self._encode_mixed(part.to_pylist()))
            else:
                ids, at = self._encode_plain(part)
                out.append(pa.ListArray.from_arrays(pa.array(at, pa.int32()), pa.array(ids)))
        return pa.concat_arrays(out) if out else pa.array([], pa.list_(pa.int32()))

    def _encode_mixed(self, texts: list[str]) -> pa.Array:
        """Texts of which some hold added tokens: these get their own ids, and the text between them is encoded alone."""
        between, tokens, shape = [], [], []
        for text in texts:
            at = 0
            for hit in self.added_pattern.finditer(text):
                between.append(text[at:hit.start()])
                tokens.append([self.added[hit.group()]])
                at = hit.end()
            between.append(text[at:])
            tokens.append([])
            shape.append(len(between))
        ids, at = self._encode_plain(pa.array(between, pa.large_string()))
        parts = [np.concatenate([ids[a:b], np.array(t, dtype=np.int32)]) for a, b, t in zip(at, at[1:], tokens)]
        return pa.array([np.concatenate(parts[a:b]) for a, b in zip([0, *shape], shape)], pa.list_(pa.int32()))

    def decode(self, ids: pa.Array) -> pa.Array:
        """The text of every list of ids; bytes that are no valid text become U+FFFD, and unknown ids nothing."""
        out = []
        for i in range(len(ids)):
            part = ids[i].values
            if part is None or not len(part):
                out.append("")
                continue
            known = part.to_numpy(zero_copy_only=False)
            known = known[(known >= 0) & (known < len(self.bytes_of))]
            _, offsets, data = self.bytes_of.take(pa.array(known)).buffers()
            out.append(bytes(data or b"").decode("utf-8", "replace"))
        return pa.array(out, pa.string())


@lru_cache(maxsize=2)
def merger(path: str) -> PairMerger:
    """The rules of ``path``, read once per Python worker."""
    return PairMerger(path)


def encode(text: Column, tokenizer: str) -> Column:
    """The token ids of a text as ``array<int>``, by the rules of the ``tokenizers`` file ``tokenizer``.

    NULL and empty texts give an empty array. Added tokens such as an
    end-of-text mark are recognised in the text; none is added.
    """

    @F.arrow_udf("array<int>")
    def ids(texts: pa.Array) -> pa.Array:
        from coverlake.llm import pair_merging

        return pair_merging.merger(tokenizer).encode(texts)

    # Spark would evaluate a deterministic function again wherever its result is used.
    return ids.asNondeterministic()(text)


def decode(ids: Column, tokenizer: str) -> Column:
    """The text that an array of token ids stands for, added tokens included. NULL gives an empty text."""

    @F.arrow_udf("string")
    def texts(values: pa.Array) -> pa.Array:
        from coverlake.llm import pair_merging

        return pair_merging.merger(tokenizer).decode(values)

    return texts(ids)
