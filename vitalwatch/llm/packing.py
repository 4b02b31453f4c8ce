"""Pack documents into training sequences of a fixed number of tokens, by best-two-fit.

Documents longer than a sequence are cut so that all pieces but the first fill one. The rest is
packed in groups chosen by id hash, each of a size that one task handles well: a sequence is filled
greedily, largest piece first; then its smallest piece gives way to two unpacked ones if they fill
the room better.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalwatch.llm.tokens import text_encoder, vocabulary
from vitalwatch.llm.workspace import read_corpus, stored

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 0

#: Pieces packed together, on average. Larger groups waste less room, but fewer tasks share the work.
GROUP_PIECES = 20_000


def cut_documents(docs: DataFrame, content: str, room: int = SEQUENCE_TOKENS) -> DataFrame:
    """Token pieces of each document: (doc_id, piece, start, length, ids_crc32).

    A document's ids end with ``END_OF_DOCUMENT``; a null text has that id alone.
    """
    shared = docs.sparkSession.sparkContext.broadcast(content)

    def cut(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = text_encoder(shared.value)
        for frame in frames:
            rows = []
            for begin in range(0, len(frame), 256):
                some = frame.iloc[begin : begin + 256]
                for doc_id, found in zip(some["doc_id"], encoder.encode(list(some["text"]))):
                    ids = np.append(found, np.uint32(END_OF_DOCUMENT)).astype("<u4")
                    edges = [0, *range(len(ids) % room or room, len(ids) + 1, room)]
                    for piece, (start, end) in enumerate(zip(edges, edges[1:])):
                        rows.append((doc_id, piece, start, end - start, zlib.crc32(ids[start:end])))
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"])
        encoder.known.clear()  # the worker stays for other work, which may need the memory

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInPandas(
        cut, f"doc_id {id_type}, piece int, start long, length long, ids_crc32 long"
    )


def best_two_fit(lengths: np.ndarray, room: int) -> tuple[np.ndarray, np.ndarray]:
    """The sequence and the offset in it of each piece; no piece may be longer than ``room``."""
    left = np.bincount(lengths, minlength=room + 1)
    order = np.argsort(lengths, kind="stable")
    next_of = np.concatenate([[0], np.cumsum(left)])[:-1]  # the next unpacked piece of each length, in order
    sequence, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    sizes = np.arange(room + 1)
    n_sequences, unpacked = 0, len(lengths)
    while unpacked:
        # For each size, the largest unpacked length up to it (0: none).
        fitting = np.maximum.accumulate(np.where(left > 0, sizes, 0))
        chosen, gap = [], room
        while size := int(fitting[gap]):
            times = min(int(left[size]), gap // size)
            chosen += [size] * times
            gap -= size * times
            left[size] -= times
            if not left[size]:
                fitting[size:] = np.where(fitting[size:] == size, fitting[size - 1], fitting[size:])
        if gap:
            chosen = _replace_smallest(chosen, gap, left, fitting)
        for at, size in zip(np.cumsum([0, *chosen]), chosen):
            item = order[next_of[size]]
            next_of[size] += 1
            sequence[item], offset[item] = n_sequences, at
        unpacked -= len(chosen)
        n_sequences += 1
    return sequence, offset


def _replace_smallest(chosen: list[int], gap: int, left: np.ndarray, fitting: np.ndarray) -> list[int]:
    """Swap the smallest piece for the two unpacked ones that fill its room best, if they fill more."""
    smallest = chosen[-1]
    room = gap + smallest
    one = np.flatnonzero(left[:room])
    if not len(one):
        return chosen
    other = fitting[room - one]
    alone = (other == one) & (left[one] == 1)  # a length that one piece has can't be used twice
    other = np.where(alone, fitting[one - 1], other)
    total = np.where(other > 0, one + other, 0)
    best = int(total.argmax())
    if total[best] <= smallest:
        return chosen
    pair = [int(one[best]), int(other[best])]
    left[smallest] += 1
    for size in pair:
        left[size] -= 1
    return [*chosen[:-1], *sorted(pair, reverse=True)]


def pack_documents(docs: DataFrame, content: str, room: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pieces with their place: those of :func:`cut_documents` with sequence_id and offset.

    Each sequence is filled from 0 without gaps. Columns other than doc_id and text are ignored, and
    repeated rows are packed as often as they come. An empty table gives an empty result.
    """
    pieces = stored(cut_documents(docs, content, room), "packing-pieces")
    groups = max(1, round(pieces.count() / GROUP_PIECES))

    def pack(group: pd.DataFrame) -> pd.DataFrame:
        ordered = group.sort_values(["doc_id", "piece"], kind="stable")
        sequence, offset = best_two_fit(ordered["length"].to_numpy(), room)
        return ordered.assign(sequence_id=sequence * groups + ordered["part"], offset=offset).drop(columns="part")

    spread = pieces.withColumn("part", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)))
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return spread.groupBy("part").applyInPandas(
        pack, f"doc_id {id_type}, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"
    )


def packed_sequences(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's pieces and their places in sequences."""
    packed = pack_documents(read_corpus(spark, tables), vocabulary("byte_bpe_50k.json"))
    return packed.select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
