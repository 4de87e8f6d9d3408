"""Texts cut into short pieces that byte-level tokenizers encode independently.

Most pieces are words with the space before them, so a batch of texts has few
distinct ones. They are found and numbered by whole-array operations; only the
distinct pieces are then encoded, and their results are gathered in text order.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_LETTER = np.zeros(256, dtype=bool)
_LETTER[65:91] = _LETTER[97:123] = True
_BYTE = np.arange(256)
# Bytes that begin a character which is surely no white space: visible ASCII, and U+00C0 to U+07FF.
_VISIBLE = ((_BYTE > 32) & (_BYTE < 127)) | ((_BYTE >= 0xC3) & (_BYTE < 0xE0))
_ASCII_OTHER = (_BYTE < 128) & ~_LETTER


def portions(rows, texts: pa.Array, size: int) -> Iterator:
    """``rows`` (a batch or an array beside ``texts``) in slices of about ``size`` bytes of text, so that long texts take no more memory than short ones."""
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
    portion = np.cumsum(sizes, dtype=np.int64) // size
    cuts = np.flatnonzero(np.diff(portion, prepend=-1)).tolist()
    for first, end in zip(cuts, [*cuts[1:], len(texts)], strict=True):
        yield rows.slice(first, end - first)


def cut_texts(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """The pieces of all ``texts`` in order, and where each text's pieces begin (one more entry than texts).

    A text is cut before a space that a visible character follows, and after
    an ASCII letter that another ASCII character follows. Split patterns of
    byte-level tokenizers never reach across these places. NULL counts as empty.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    low, high = int(ends[0]), int(ends[-1])
    raw = np.frombuffer(data, dtype=np.uint8)[low:high] if high > low else np.zeros(0, np.uint8)
    cut = np.zeros(len(raw) + 1, dtype=bool)
    if len(raw):
        cut[1:-1] = _LETTER[raw[:-1]] & _ASCII_OTHER[raw[1:]]
        cut[:-2] |= (raw[:-1] == 32) & _VISIBLE[raw[1:]]
    cut[ends - low] = True
    places = np.flatnonzero(cut)
    pieces = pa.LargeStringArray.from_buffers(len(places) - 1, pa.py_buffer(places.astype(np.int64)), pa.py_buffer(raw))
    return pieces.dictionary_encode(), np.searchsorted(places, ends - low)


def gather(pieces: pa.DictionaryArray, values: list[bytes] | pa.Array) -> tuple[memoryview, np.ndarray]:
    """``values`` of the distinct pieces joined in the order of ``pieces``, and where each one begins (and the last ends)."""
    joined = (values if isinstance(values, pa.Array) else pa.array(values, pa.large_binary())).take(pieces.indices)
    _, offsets, data = joined.buffers()
    return memoryview(data or b""), np.frombuffer(offsets, dtype=np.int64)[:len(joined) + 1]
