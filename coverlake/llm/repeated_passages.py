"""Remove passages of words that an earlier document already has, by doubling window lengths.

Windows of half the length are compared first, and only those found in several
places are extended to the full length; a passage that is unique at the half
length is never looked at again.

Odd rows: NULL or blank text has no words and nothing to remove. Rows with a
NULL id are left out. Rows sharing an id count as one document. Texts shorter
than the window are kept whole. Other columns are ignored.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from coverlake.llm.repeats import remove_repeats


def remove_repeated_passages(docs: DataFrame, window: int = 50, **columns: str) -> DataFrame:
    """Per document ``doc_id``, ``n_words``, ``n_removed`` and ``kept``: the remaining words joined by one space."""

    def finish(ids: np.ndarray, texts: list[bytes], covered: np.ndarray, lengths: np.ndarray) -> pa.Table:
        removed, kept, at = [], [], 0
        for text, size in zip(texts, lengths, strict=True):
            gone = covered[at:at + size]
            at += size
            words = text.split()
            removed.append(int(gone.sum()))
            kept.append(b" ".join(words if not removed[-1] else [words[i] for i in np.flatnonzero(~gone)]))
        return pa.table({"doc_id": pa.array(ids, pa.int64()), "n_words": pa.array(lengths, pa.int64()),
                         "n_removed": pa.array(removed, pa.int64()), "kept": pa.array(kept, pa.binary())})

    return remove_repeats(docs, True, window, window // 2, finish,
                          "doc_id bigint, n_words bigint, n_removed bigint, kept binary", **columns)
