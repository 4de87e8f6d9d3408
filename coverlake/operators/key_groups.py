"""Small helpers over all rows of one key, called for many keys in one batch.

A grouped pandas function costs milliseconds for every group, which is most of
the time where keys are many and have few rows each. Here Spark brings the rows
of a key together and sorts them, and Arrow batches hold as many keys as fit.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

ARROW = {int: pa.int64(), float: pa.float64(), str: pa.string()}
SPARK = {int: T.LongType(), float: T.DoubleType(), str: T.StringType()}


def _starts(table: pa.Table, keys: Sequence[str]) -> np.ndarray:
    """The rows at which a new key begins; missing keys are equal."""
    new = np.zeros(table.num_rows, dtype=bool)
    new[0] = True
    for key in keys:
        codes = table[key].combine_chunks().dictionary_encode(null_encoding="encode").indices.to_numpy()
        new[1:] |= codes[1:] != codes[:-1]
    return np.flatnonzero(new)


def _whole_groups(batches: Iterable[pa.RecordBatch], keys: Sequence[str]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Tables of whole groups with the row at which each begins. What is held back is the last group seen."""
    held: list[pa.Table] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch])
        if held and held[0].select(keys).slice(0, 1).to_pylist() == table.select(keys).slice(table.num_rows - 1).to_pylist():
            held.append(table)
            continue
        table = pa.concat_tables([*held, table])
        starts = _starts(table, keys)
        if len(starts) > 1:
            yield table.slice(0, starts[-1]), starts[:-1]
        held = [table.slice(starts[-1])]
    if held:
        yield pa.concat_tables(held), np.zeros(1, dtype=np.int64)


def map_groups(rows: DataFrame, keys: Sequence[str], order: Sequence[str], run: Callable[..., list[tuple]], returns: dict[str, type]) -> DataFrame:
    """For each key, the rows that ``run`` returns for its values: ``keys`` and the columns of ``returns``.

    ``run`` gets one numpy array for each other column of ``rows``, which must
    be numbers or text without NULL, sorted by ``order``. A task holds one batch and the
    rows of one key at a time.
    """
    keys = list(keys)
    values = [c for c in rows.columns if c not in keys]

    def batches_of(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, starts in _whole_groups(batches, keys):
            columns = [table[c].to_numpy() for c in values]
            found, counts = [], []
            for begin, end in zip(starts.tolist(), [*starts[1:].tolist(), table.num_rows]):
                out = run(*[c[begin:end] for c in columns])
                found += out
                counts.append(len(out))
            if found:
                of_key = table.select(keys).take(pa.array(np.repeat(starts, counts)))
                for (name, kind), column in zip(returns.items(), zip(*found)):
                    of_key = of_key.append_column(name, pa.array(column, ARROW[kind]))
                yield from of_key.combine_chunks().to_batches()

    schema = T.StructType([*[rows.schema[k] for k in keys], *[T.StructField(name, SPARK[kind]) for name, kind in returns.items()]])
    return rows.repartition(*keys).sortWithinPartitions(*keys, *order).mapInArrow(batches_of, schema)
