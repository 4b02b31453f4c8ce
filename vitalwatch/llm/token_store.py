"""A token file that gives any token without decoding those around it.

Ids are stored as directly addressable codes. Each id is split into 8-bit chunks. The lowest chunks
of all ids lie side by side in the first level; a bitmap tells which ids go on, and only those have a
chunk in the next level. A directory of bit counts turns a place in one level into the place in the
next. The file is a Parquet table with one row per block of whole documents, in doc_id order.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitalwatch.llm.tokens import text_encoder, vocabulary
from vitalwatch.llm.workspace import read_corpus
from vitalwatch.session import run_folder

END_OF_DOCUMENT = 2

#: A block is closed once it holds this many tokens; a document is never split.
BLOCK_TOKENS = 1 << 20
_RANK_BITS = 512  # bits that one entry of the rank directory covers

_LEVEL = "struct<chunks: binary, more: binary, ranks: binary>"
_BLOCK = "part int, block int, doc_ids binary, lengths binary, n_tokens long, levels array<" + _LEVEL + ">, unnamed long"


class Level(NamedTuple):
    """One chunk of each id that reaches this level, a bit for each that goes on, and bit counts."""

    chunks: bytes
    more: bytes
    ranks: bytes


def encode_levels(ids: np.ndarray) -> list[Level]:
    """Directly addressable codes of ``ids``; at least one level."""
    rest, levels = ids.astype(np.uint32), []
    while True:
        higher = rest >> np.uint32(8)
        goes_on = higher > 0
        bits = np.packbits(goes_on, bitorder="little")
        bits = np.pad(bits, (0, -len(bits) % (_RANK_BITS // 8)))
        counts = np.bitwise_count(bits).reshape(-1, _RANK_BITS // 8).sum(axis=1, dtype=np.uint32)
        ranks = np.concatenate([[0], np.cumsum(counts)])[:-1].astype("<u4") if len(counts) else np.zeros(0, "<u4")
        levels.append(Level(rest.astype(np.uint8).tobytes(), bits.tobytes(), ranks.tobytes()))
        rest = higher[goes_on]
        if not len(rest):
            return levels


def decode_levels(levels: list[Level]) -> np.ndarray:
    """All ids of a block."""
    ids = np.zeros(0, np.uint32)
    for chunks, more, _ in reversed(levels):
        low = np.frombuffer(chunks, np.uint8).astype("<u4")
        goes_on = np.unpackbits(np.frombuffer(more, np.uint8), count=len(low), bitorder="little").view(bool)
        low[goes_on] |= ids << np.uint32(8)
        ids = low
    return ids


def token_at(levels: list[Level], places: np.ndarray) -> np.ndarray:
    """The ids at some places of a block, read without decoding any other id."""
    places = np.asarray(places, np.int64)
    found, open_ids = np.zeros(len(places), np.uint32), np.arange(len(places))
    for depth, (chunks, more, ranks) in enumerate(levels):
        found[open_ids] |= np.frombuffer(chunks, np.uint8)[places].astype(np.uint32) << np.uint32(8 * depth)
        bits = np.frombuffer(more, np.uint8)
        goes_on = (bits[places >> 3] >> (places & 7).astype(np.uint8)) & 1 == 1
        open_ids, places = open_ids[goes_on], places[goes_on]
        # Set bits before a place: the directory's count, whole bytes since, and bits of its own byte.
        blocks = bits.reshape(-1, _RANK_BITS // 8)[places // _RANK_BITS]
        before = np.arange(_RANK_BITS // 8) < ((places % _RANK_BITS) >> 3)[:, None]
        own = bits[places >> 3] & ((1 << (places & 7)) - 1).astype(np.uint8)
        counts = np.frombuffer(ranks, "<u4")[places // _RANK_BITS].astype(np.int64)
        places = counts + (np.bitwise_count(blocks) * before).sum(axis=1, dtype=np.int64) + np.bitwise_count(own)
    return found


def write_tokens(docs: DataFrame, content: str, path: str) -> None:
    """Write the ids of all documents, each with ``END_OF_DOCUMENT`` after it, in doc_id order.

    Null texts have the end id alone. A null doc_id sorts first; repeated rows are written as often
    as they come. Columns other than doc_id and text are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(content)

    def blocks(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, part, number = text_encoder(shared.value), TaskContext.get().partitionId(), 0
        doc_ids, ids, size, unnamed = [], [], 0, 0

        def block() -> pd.DataFrame:
            levels = [level._asdict() for level in encode_levels(np.concatenate(ids))]
            lengths = np.array([len(x) for x in ids], "<i8").tobytes()
            row = (part, number, np.array(doc_ids, "<i8").tobytes(), lengths, size, levels, unnamed)
            return pd.DataFrame([row], columns=["part", "block", "doc_ids", "lengths", "n_tokens", "levels", "unnamed"])

        for frame in frames:
            for begin in range(0, len(frame), 256):
                some = frame.iloc[begin : begin + 256]
                for doc_id, found in zip(some["doc_id"], encoder.encode(list(some["text"]))):
                    unnamed += bool(pd.isna(doc_id))
                    doc_ids.append(0 if pd.isna(doc_id) else int(doc_id))
                    ids.append(np.append(found, np.uint32(END_OF_DOCUMENT)))
                    size += len(ids[-1])
                    if size >= BLOCK_TOKENS:
                        yield block()
                        doc_ids, ids, size, unnamed, number = [], [], 0, 0, number + 1
        if ids:
            yield block()

    ordered = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInPandas(blocks, _BLOCK).write.parquet(path)


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Each document of a token file: (doc_id, start, n_tokens, ids_crc32).

    ``start`` counts the ids of all documents before it; the checksum is over its ids as
    little-endian unsigned 32-bit integers.
    """
    def documents(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for row in frame.itertuples():
                ids = decode_levels([Level(x["chunks"], x["more"], x["ranks"]) for x in row.levels])
                lengths = np.frombuffer(row.lengths, "<i8")
                ends = np.cumsum(lengths)
                doc_ids = pd.array(np.frombuffer(row.doc_ids, "<i8"), "Int64")
                doc_ids[: row.unnamed] = pd.NA  # null ids come first
                yield pd.DataFrame({
                    "part": row.part, "block": row.block, "doc_id": doc_ids, "start": ends - lengths, "n_tokens": lengths,
                    "ids_crc32": [zlib.crc32(ids[a:b]) for a, b in zip(ends - lengths, ends)],
                })

    blocks = spark.read.schema(_BLOCK).parquet(path)
    found = blocks.mapInPandas(documents, "part int, block int, doc_id long, start long, n_tokens long, ids_crc32 long")
    # One small row per block of a million tokens.
    earlier = Window.orderBy("part", "block").rowsBetween(Window.unboundedPreceding, -1)
    begins = blocks.select("part", "block", F.coalesce(F.sum("n_tokens").over(earlier), F.lit(0)).alias("before"))
    return found.join(begins, ["part", "block"]).select(
        "doc_id", (F.col("before") + F.col("start")).alias("start"), "n_tokens", "ids_crc32"
    )


def document_tokens(spark: SparkSession, tables: str) -> DataFrame:
    """Every document as read back from a token file of the whole table."""
    path = run_folder(spark, "token-file")
    write_tokens(read_corpus(spark, tables), vocabulary("word_bpe_49k.json"), path)
    return read_documents(spark, path)
