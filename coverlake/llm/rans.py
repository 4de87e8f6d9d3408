"""Range asymmetric numeral system over token ids, with interleaved lanes.

A block of ids is dealt over ``LANES`` states that numpy advances together.
All blocks share one table of frequencies. Every ``CHECKPOINT_STEPS`` steps the
states and the place in the word stream are kept, so a reader can start there.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

PRECISION = 20
LANES = 2048
CHECKPOINT_STEPS = 256
_LOW = np.uint64(1 << 31)
_BITS = np.uint64(PRECISION)
_WORD = np.uint64(32)
_SLOTS = np.uint64((1 << PRECISION) - 1)


@dataclass(frozen=True)
class FrequencyTable:
    """Frequencies that sum to 2**PRECISION; every id that occurs has at least 1."""

    freq: np.ndarray
    start: np.ndarray
    symbol: np.ndarray

    @classmethod
    def from_counts(cls, counts: np.ndarray) -> FrequencyTable:
        size = 1 << PRECISION
        counts = np.asarray(counts, dtype=np.float64)
        seen = counts > 0
        if seen.sum() > size:
            raise ValueError("more distinct ids than the table has slots")
        freq = np.zeros(len(counts), dtype=np.int64)
        if seen.any():
            freq[seen] = np.maximum(1, np.floor(counts[seen] * size / counts.sum())).astype(np.int64)
            order = np.argsort(-freq, kind="stable")
            spare = size - int(freq.sum())
            while spare < 0:  # take from the most frequent ids what rare ids got for free
                can = np.minimum(freq[order] - 1, np.maximum(1, freq[order] // 16))
                can = np.minimum(can, np.maximum(0, -spare - (np.cumsum(can) - can)))
                freq[order] -= can
                spare += int(can.sum())
            freq[order[0]] += spare
        return cls.from_frequencies(freq)

    @classmethod
    def from_frequencies(cls, freq: np.ndarray) -> FrequencyTable:
        start = np.cumsum(freq) - freq
        return cls(freq.astype(np.uint64), start.astype(np.uint64), np.repeat(np.arange(len(freq)), freq))


def encode(ids: np.ndarray, table: FrequencyTable) -> tuple[bytes, bytes]:
    """The word stream of ``ids`` and the checkpoints needed to read it."""
    steps = -(-len(ids) // LANES)
    state = np.full(LANES, _LOW, dtype=np.uint64)
    words, points = [], []
    for step in range(steps - 1, -1, -1):
        now = ids[step * LANES:(step + 1) * LANES]
        freq, x = table.freq[now], state[:len(now)]
        full = x >= (freq << np.uint64(63 - PRECISION))
        words.append(x[full].astype(np.uint32))
        x = np.where(full, x >> _WORD, x)
        quotient = x // freq
        state[:len(now)] = (quotient << _BITS) + (x - quotient * freq) + table.start[now]
        if step % CHECKPOINT_STEPS == 0:
            points.append((len(words), state.copy()))
    total = sum(map(len, words))
    placed, seen, at = [], 0, 0
    for count, saved in points:
        seen += sum(map(len, words[at:count]))
        at = count
        placed.append(np.concatenate([[np.uint64(total - seen)], saved]))
    stream = np.concatenate(words[::-1]) if words else np.zeros(0, np.uint32)
    marks = np.concatenate(placed[::-1]) if placed else np.zeros(0, np.uint64)
    return stream.astype("<u4").tobytes(), marks.astype("<u8").tobytes()


def decode(stream: bytes, marks: bytes, count: int, table: FrequencyTable, checkpoint: int = 0,
           checkpoints: int | None = None) -> np.ndarray:
    """The ids from ``checkpoint`` on: all of them, or those of the next ``checkpoints`` stretches."""
    steps = -(-count // LANES)
    words = np.frombuffer(stream, dtype="<u4")
    saved = np.frombuffer(marks, dtype="<u8").reshape(-1, LANES + 1)
    first = checkpoint * CHECKPOINT_STEPS
    last = steps if checkpoints is None else min(steps, first + checkpoints * CHECKPOINT_STEPS)
    if first >= last:
        return np.zeros(0, dtype=np.int64)
    at, state = int(saved[checkpoint, 0]), saved[checkpoint, 1:].astype(np.uint64)
    out = np.empty(min(count, last * LANES) - first * LANES, dtype=np.int64)
    for step in range(first, last):
        width = min(LANES, count - step * LANES)
        x = state[:width]
        slot = x & _SLOTS
        now = table.symbol[slot]
        x = table.freq[now] * (x >> _BITS) + slot - table.start[now]
        need = np.flatnonzero(x < _LOW)
        x[need] = (x[need] << _WORD) | words[at:at + len(need)]
        at += len(need)
        state[:width] = x
        out[(step - first) * LANES:(step - first) * LANES + width] = now
    return out
