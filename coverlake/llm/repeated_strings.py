"""Remove byte strings that an earlier document already has, keeping the first copy.

Odd rows: NULL text counts as empty. Rows with a NULL id are left out. Rows
sharing an id count as one document. Texts shorter than the string length are
kept whole. Other columns are ignored.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from coverlake.llm.repeats import remove_repeats


def remove_repeated_strings(docs: DataFrame, size: int = 50, **columns: str) -> DataFrame:
    """Per document ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept``: the remaining bytes."""

    def finish(ids: np.ndarray, texts: list[bytes], covered: np.ndarray, lengths: np.ndarray) -> pa.Table:
        removed, spans, kept, at = [], [], [], 0
        for text, length in zip(texts, lengths, strict=True):
            gone = covered[at:at + length]
            at += length
            removed.append(int(gone.sum()))
            spans.append(int(np.count_nonzero(np.diff(gone.astype(np.int8), prepend=0) == 1)))
            kept.append(np.frombuffer(text, np.uint8)[~gone].tobytes() if removed[-1] else text)
        return pa.table({"doc_id": pa.array(ids, pa.int64()), "n_bytes": pa.array(lengths, pa.int64()),
                         "n_removed": pa.array(removed, pa.int64()), "n_spans": pa.array(spans, pa.int64()),
                         "kept": pa.array(kept, pa.binary())})

    return remove_repeats(docs, False, size, 2 * size // 5, finish,
                          "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary", **columns)
