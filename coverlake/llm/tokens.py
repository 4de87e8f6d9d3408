"""Token ids of a corpus in a compact, checked binary table.

``write_tokens`` encodes every text, orders documents by id and packs whole
documents into blocks of about a million ids. Each block is entropy coded on
its own with one frequency table counted over all ids, and carries a checksum.
``read_tokens`` decodes the blocks in parallel, and checks them.

The table is written by Spark (Parquet rows of coded blocks beside the
frequency table), so it works on every file system and a lost task is redone.
Driver and tasks share only the frequency table, which has one number per id
of the vocabulary.

Odd rows: NULL text counts as empty and gives the end id alone; rows with a
NULL id come first; rows sharing an id stay separate documents; an empty table
gives an empty token table. Other columns are ignored.
"""

from __future__ import annotations

import ctypes
import gc
import os
import zlib
from array import array
from contextlib import contextmanager
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coverlake.llm import rans
from coverlake.llm.pieces import cut_texts, gather, portions

BLOCK_IDS = 1 << 20
BATCH_CHARS = 1 << 24
NEW_PIECES = 1 << 13
TEXT_BYTES, BLOCK_BYTES = 1 << 24, 1 << 22

BLOCK_SCHEMA = "shard int, block int, doc_ids array<bigint>, lengths array<bigint>, ids binary"
CODED_SCHEMA = ("shard int, block int, doc_ids array<bigint>, lengths array<bigint>, n_ids bigint, crc bigint, "
                "stream binary, marks binary")


def default_tokenizer() -> str:
    """``byte_bpe_50k.json`` in the folder that ``$TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


class PieceEncoder:
    """Encodes texts piece by piece, remembering the ids of up to ``remember`` pieces.

    Tokenizers that do not split where :func:`cut_texts` cuts, and texts with an
    added token, take the plain path over the whole text.
    """

    def __init__(self, path: str, remember: int = 400_000):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        added = list(self.tokenizer.get_added_tokens_decoder().values())
        self.added = [t.content for t in added]
        self.known: dict[str, bytes] = {}
        self.remember = remember
        probe = "It's  a\n\nprobe,isn't it? \t12 a1b2 x-y_z (caf\u00e9) <|x|> Don'ts. "
        pieces, _ = cut_texts(pa.array([probe]))
        self.by_piece = self._ids(probe) == [i for p in pieces.to_pylist() for i in self._ids(p)] and not (
            self.tokenizer.normalizer and any(t.normalized for t in added))  # those are found in normalized text only

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _values(self, pieces: list[str]) -> list[bytes]:
        """The ids of distinct pieces; those not met before are encoded a few thousand at a time."""
        new, fresh = [p for p in pieces if p not in self.known], {}
        for i in range(0, len(new), NEW_PIECES):
            some = new[i:i + NEW_PIECES]
            coded = self.tokenizer.encode_batch_fast(some, add_special_tokens=False)
            fresh.update((p, array("I", c.ids).tobytes()) for p, c in zip(some, coded, strict=True))
        known = self.known
        values = [known[p] if p in known else fresh[p] for p in pieces]
        if len(known) < self.remember:  # frequent pieces come early
            known.update(fresh)
        return values

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """The ids of every text."""
        whole = np.full(len(texts), not self.by_piece)
        for content in self.added:
            whole |= pc.fill_null(pc.match_substring(texts, content), False).to_numpy(zero_copy_only=False)
        pieces, first = cut_texts(pc.if_else(pa.array(whole), "", texts) if whole.any() else texts)
        data, at = gather(pieces, self._values(pieces.dictionary.to_pylist()))
        ids, ends = np.frombuffer(data, dtype="<u4"), (at[first] // 4).tolist()
        out = [ids[a:b] for a, b in zip(ends, ends[1:])]
        for i in np.flatnonzero(whole).tolist():
            out[i] = np.array(self._ids(texts[i].as_py() or ""), dtype="<u4")
        return out


@lru_cache(maxsize=1)
def _encoder(path: str) -> PieceEncoder:
    """One encoder per Python worker, which serves many tasks."""
    return PieceEncoder(path)


def _free_encoder() -> None:
    """Drop what encoding left in a Python worker that goes on to other stages, and hand the memory back."""
    from coverlake.llm import tokens

    if tokens._encoder.cache_info().currsize:
        tokens._encoder.cache_clear()
        gc.collect()
        pa.default_memory_pool().release_unused()
        trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # the GNU C library keeps freed memory otherwise
        if trim:
            trim(0)


def _blocks(path: str, end_id: int):
    """Task: documents in order to blocks of ids."""

    def run(batches):
        from pyspark import TaskContext

        from coverlake.llm import tokens

        encoder, shard = tokens._encoder(path), TaskContext.get().partitionId()
        number, docs, lengths, ids, size = 0, [], [], [], 0
        end = np.array([end_id], dtype="<u4")

        def block():
            row = [[shard], [number], [docs], [lengths], [np.concatenate(ids).astype("<u4").tobytes()]]
            types = [pa.int32(), pa.int32(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary()]
            return pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(row, types, strict=True)],
                                              ["shard", "block", "doc_ids", "lengths", "ids"])

        for batch in batches:
            for part in portions(batch, batch.column(1), BATCH_CHARS):
                for doc_id, coded in zip(part.column(0).to_pylist(), encoder.encode(part.column(1)), strict=True):
                    docs.append(doc_id)
                    lengths.append(len(coded) + 1)
                    ids += [coded, end]
                    size += lengths[-1]
                    if size >= BLOCK_IDS:
                        yield block()
                        number, docs, lengths, ids, size = number + 1, [], [], [], 0
        if docs:
            yield block()

    return run


def _count_ids(batches):
    """Task: how often each id occurs in its blocks."""
    _free_encoder()
    total = np.zeros(0, dtype=np.int64)
    for batch in batches:
        for value in batch.column(0):
            count = np.bincount(np.frombuffer(value.as_py(), dtype="<u4"))
            if len(count) > len(total):
                total = np.pad(total, (0, len(count) - len(total)))
            total[:len(count)] += count
    seen = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(seen, pa.int64()), pa.array(total[seen], pa.int64())], ["id", "n"])


def _coded(frequencies: np.ndarray):
    """Task: blocks of ids to coded blocks."""

    def run(frames):
        _free_encoder()
        table = rans.FrequencyTable.from_frequencies(frequencies)
        for frame in frames:
            for row in frame.itertuples(index=False):
                ids = np.frombuffer(row.ids, dtype="<u4")
                stream, marks = rans.encode(ids.astype(np.int64), table)
                yield pd.DataFrame({"shard": [row.shard], "block": [row.block], "doc_ids": [row.doc_ids],
                                    "lengths": [row.lengths], "n_ids": [len(ids)], "crc": [zlib.crc32(row.ids)],
                                    "stream": [stream], "marks": [marks]})

    return run


@contextmanager
def _batches_of(spark: SparkSession, size: int):
    """Python workers get rows in batches of about ``size`` bytes: a few long texts or blocks of ids are already large."""
    name = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(name, None)
    spark.conf.set(name, str(size))
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, before)


def write_tokens(docs: DataFrame, path: str, tokenizer: str, end_id: int = 2, id_column: str = "doc_id",
                 text_column: str = "text", shards: int | None = None) -> None:
    """Write the token table of ``docs`` to the new folder ``path``.

    ``shards`` is the number of id ranges that are encoded at the same time; by
    default the session's number of shuffle partitions.
    """
    spark = docs.sparkSession
    shards = shards or int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(F.col(id_column).cast("bigint").alias("doc_id"), F.col(text_column).alias("text"))
    ordered = rows.repartitionByRange(shards, "doc_id").sortWithinPartitions("doc_id")
    with _batches_of(spark, TEXT_BYTES):
        ordered.mapInArrow(_blocks(tokenizer, end_id), BLOCK_SCHEMA).write.option("compression", "zstd").parquet(f"{path}/ids")
    with _batches_of(spark, BLOCK_BYTES):
        ids = spark.read.parquet(f"{path}/ids")
        counts = ids.select("ids").mapInArrow(_count_ids, "id bigint, n bigint").groupBy("id").agg(F.sum("n").alias("n"))
        found = counts.toPandas()  # one row per id of the vocabulary
        by_id = np.zeros(int(found["id"].max()) + 1 if len(found) else 1, dtype=np.int64)
        by_id[found["id"]] = found["n"]
        frequencies = rans.FrequencyTable.from_counts(by_id).freq.astype(np.int64)
        spark.createDataFrame([(frequencies.tolist(),)], "frequencies array<bigint>").coalesce(1).write.parquet(f"{path}/table")
        ids.mapInPandas(_coded(frequencies), CODED_SCHEMA).write.option("compression", "none").parquet(f"{path}/blocks")


def _decoded(frequencies: np.ndarray, checksum: bool):
    """Task: coded blocks to one row per document."""

    def run(frames):
        table = rans.FrequencyTable.from_frequencies(frequencies)
        for frame in frames:
            for row in frame.itertuples(index=False):
                ids = rans.decode(row.stream, row.marks, row.n_ids, table).astype("<u4")
                if zlib.crc32(ids.tobytes()) != row.crc:
                    raise ValueError(f"block {row.block} of shard {row.shard} is damaged")
                ends = np.cumsum(row.lengths)
                parts = [ids[e - n:e].tobytes() for e, n in zip(ends, row.lengths, strict=True)]
                yield pd.DataFrame({"doc_id": pd.array(row.doc_ids, dtype="Int64"), "shard": row.shard, "block": row.block,
                                    "before": ends - row.lengths, "n_tokens": row.lengths,
                                    "ids": [zlib.crc32(p) for p in parts] if checksum else parts})

    return run


def read_tokens(spark: SparkSession, path: str, checksum: bool = False) -> DataFrame:
    """Documents of a token table: ``doc_id``, ``start``, ``n_tokens`` and ``ids`` (little-endian 32-bit).

    With ``checksum``, ``ids`` is the crc32 of those bytes, taken where they are decoded.

    ``start`` counts the ids of all documents before it. It adds a document's
    place in its block to the ids of earlier blocks and shards, so only one row
    per block is ordered.
    """
    frequencies = np.array(spark.read.parquet(f"{path}/table").first()[0], dtype=np.int64)
    blocks = spark.read.parquet(f"{path}/blocks")
    docs = blocks.mapInPandas(_decoded(frequencies, checksum), "doc_id bigint, shard int, block int, before bigint, "
                              f"n_tokens bigint, ids {'bigint' if checksum else 'binary'}")
    sizes = blocks.select("shard", "block", "n_ids")
    in_shard = sizes.withColumn("earlier", F.sum("n_ids").over(Window.partitionBy("shard").orderBy("block")) - F.col("n_ids"))
    shards = sizes.groupBy("shard").agg(F.sum("n_ids").alias("n"))
    shards = shards.withColumn("base", F.sum("n").over(Window.orderBy("shard")) - F.col("n"))
    offsets = in_shard.join(shards, "shard").select("shard", "block", (F.col("earlier") + F.col("base")).alias("offset"))
    return docs.join(offsets, ["shard", "block"]).select(
        "doc_id", (F.col("offset") + F.col("before")).alias("start"), "n_tokens", "ids")
