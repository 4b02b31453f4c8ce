"""Remove passages that occur more than once in a corpus, by longest previous factors.

In the order of all suffixes, with ties by position, a suffix repeats an earlier passage of ``length``
bytes if the entry before it shares that many bytes: that entry is the previous smaller position, and
the next smaller one can't match more. So a sort finds, for each suffix, whether an earlier match of
that length exists, and where the first one is.

Sorting all suffixes of a corpus would move each byte hundreds of times. Instead each window of
``length`` bytes is assigned to an anchor in it, the short string with the smallest fingerprint. Equal
windows have equal anchors, so windows whose anchor is unique are done, and the suffixes of one anchor
are sorted in one task. Neighbouring windows that share an anchor travel together as one stretch, and
equal stretches are handled once. An anchor with very many different stretches is settled by counting
single windows instead, so no task receives an unbounded group.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalwatch.llm.hashing import running_hash, slice_hash
from vitalwatch.llm.workspace import read_corpus, stored

PASSAGE_BYTES = 200
ANCHOR_BYTES = 64

#: Different stretches of one anchor that a task sorts; larger groups are counted window by window.
MOST_STRETCHES = 4_000

_PIECE = 1 << 21  # window starts handled at a time, so that a very long text needs no more memory
_PLACE = np.uint64((1 << 22) - 1)


def stretches(data: np.ndarray, length: int, anchor: int) -> Iterator[tuple[np.ndarray, ...]]:
    """First and last start of windows that share an anchor, and fingerprints of anchor and stretch."""
    for begin in range(0, len(data) - length + 1, _PIECE):
        part = data[begin : begin + _PIECE + length - 1]
        sums = running_hash(part)
        at = np.arange(len(part) - anchor + 1)
        grams = slice_hash(sums, at, at + anchor)
        # The smallest fingerprint of each window, the leftmost of equal ones, with its place.
        least, width = (grams & ~_PLACE) | at.astype(np.uint64), 1
        span = length - anchor + 1
        while 2 * width <= span:
            least = np.minimum(least[:-width], least[width:])
            width *= 2
        least = np.minimum(least[: len(part) - length + 1], least[span - width :][: len(part) - length + 1])
        place = (least & _PLACE).astype(np.int64)
        first = np.flatnonzero(np.concatenate([[True], place[1:] != place[:-1]]))
        last = np.append(first[1:], len(place)) - 1
        yield first + begin, last + begin, grams[place[first]].view(np.int64), slice_hash(sums, first, last + length).view(np.int64)


def _stretch_table(docs: DataFrame, length: int, anchor: int) -> DataFrame:
    def cut(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            parts, size = [], 0
            for doc_id, text in zip(frame["doc_id"], frame["text"]):
                for first, last, gram, stretch in stretches(np.frombuffer(text.encode(), np.uint8), length, anchor):
                    parts.append((np.full(len(first), doc_id), first, last, gram, stretch))
                    size += len(first)
                    if size > 500_000:
                        yield pd.DataFrame(dict(zip(names, map(np.concatenate, zip(*parts)))))
                        parts, size = [], 0
            if parts:
                yield pd.DataFrame(dict(zip(names, map(np.concatenate, zip(*parts)))))

    names = ("doc_id", "first", "last", "anchor", "stretch")
    return docs.where(F.octet_length("text") >= length).mapInPandas(cut, "doc_id long, first int, last int, anchor long, stretch long")


def _sorted_matches(length: int):
    """Find repeated windows of stretches that arrive in order of their anchors."""
    def match(rows: pd.DataFrame) -> pd.DataFrame:
        data = np.frombuffer(b"".join(rows["bytes"]), np.uint8)
        sizes = rows["bytes"].str.len().to_numpy()
        windows = sizes - length + 1
        owner = np.repeat(np.arange(len(rows)), windows)
        start = np.arange(len(owner)) - np.repeat(np.cumsum(windows) - windows, windows)
        suffixes = np.lib.stride_tricks.sliding_window_view(data, length)[start + np.repeat(np.cumsum(sizes) - sizes, windows)]
        doc, place = rows["doc_id"].to_numpy()[owner], rows["first"].to_numpy()[owner] + start
        by_position = np.lexsort((place, doc))
        keys = np.ascontiguousarray(suffixes[by_position]).view(f"S{length}").ravel()
        order = by_position[np.argsort(keys, kind="stable")]
        in_order = suffixes[order]
        new = np.concatenate([[True], (in_order[1:] != in_order[:-1]).any(axis=1)])
        run = np.cumsum(new) - 1
        copies = np.bincount(run, rows["copies"].to_numpy()[owner[order]])
        found = order[copies[run] > 1]
        earliest = order[np.flatnonzero(new)][run[copies[run] > 1]]
        back = np.argsort(found, kind="stable")
        found, earliest = found[back], earliest[back]
        # Neighbouring windows whose first occurrences are neighbours too are one match.
        shift = place[earliest] - start[found]
        joins = (owner[found][1:] == owner[found][:-1]) & (start[found][1:] == start[found][:-1] + 1)
        joins &= (doc[earliest][1:] == doc[earliest][:-1]) & (shift[1:] == shift[:-1])
        head = np.flatnonzero(np.concatenate([[True], ~joins])) if len(found) else np.zeros(0, int)
        tail = np.append(head[1:], len(found)) - 1 if len(found) else head
        of = rows.iloc[owner[found[head]]]
        return pd.DataFrame({
            "anchor": of["anchor"].to_numpy(), "stretch": of["stretch"].to_numpy(), "begin": start[found[head]],
            "end": start[found[tail]] + 1, "first_doc": doc[earliest[head]], "first_start": place[earliest[head]],
        })

    def batches(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting = None
        for frame in frames:
            frame = frame if waiting is None else pd.concat([waiting, frame], ignore_index=True)
            # The last anchor may go on in the next frame; whole anchors are handled some at a time.
            anchors = frame["anchor"].to_numpy()
            edges = np.append(np.flatnonzero(np.diff(anchors)) + 1, 0 if not len(anchors) else len(anchors))
            begin = 0
            for edge, following in zip(edges, edges[1:]):
                if following - begin > 400 or edge == edges[-2]:
                    yield match(frame.iloc[begin:edge])
                    begin = edge
            waiting = frame.iloc[begin:]
        if waiting is not None and len(waiting):
            yield match(waiting)

    return batches


_MATCH = "anchor long, stretch long, begin int, end int, first_doc long, first_start int"


def repeated_windows(docs: DataFrame, length: int = PASSAGE_BYTES, anchor: int = ANCHOR_BYTES) -> DataFrame:
    """Window starts that occur more than once: (doc_id, begin, end, first_doc, first_start).

    Windows of ``length`` bytes that start in [begin, end) of a document also start elsewhere; the
    first of all occurrences, by doc_id and place, begins at ``first_start`` of ``first_doc``.
    """
    all_stretches = stored(_stretch_table(docs, length, anchor), "passage-stretches")
    repeated = all_stretches.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").select("anchor")
    shared = stored(all_stretches.join(stored(repeated, "passage-anchors"), "anchor"), "passage-shared")
    kinds = stored(
        shared.groupBy("anchor", "stretch").agg(F.count("*").alias("copies"), F.min(F.struct("doc_id", "first", "last")).alias("at"))
        .select("anchor", "stretch", "copies", "at.*"),
        "passage-kinds",
    )
    variety = kinds.groupBy("anchor").agg(F.count("*").alias("variety"))
    # One kind of stretch: all of its windows repeat, and nothing else has them.
    alone = kinds.join(variety.where("variety = 1"), "anchor").select(
        "anchor", "stretch", F.lit(0).alias("begin"), (F.col("last") - F.col("first") + 1).alias("end"),
        F.col("doc_id").alias("first_doc"), F.col("first").alias("first_start"),
    )
    open_kinds = kinds.join(variety.where("variety > 1"), "anchor")
    by_document = open_kinds.groupBy(F.col("doc_id").alias("of")).agg(
        F.collect_list(F.struct("anchor", "stretch", "copies", "first", "last", "variety")).alias("kinds")
    )
    texts = docs.join(by_document, docs["doc_id"] == by_document["of"]).select(
        "doc_id", F.col("text").cast("binary").alias("data"), F.explode("kinds").alias("kind")
    )
    read = F.substring("data", F.col("kind.first") + 1, F.col("kind.last") - F.col("kind.first") + length)
    filled = stored(texts.select("doc_id", "kind.*", read.alias("bytes")), "passage-bytes")
    sorted_here = filled.where(F.col("variety") <= MOST_STRETCHES).repartition("anchor").sortWithinPartitions("anchor")
    matched = sorted_here.select("anchor", "stretch", "copies", "doc_id", "first", "bytes").mapInPandas(_sorted_matches(length), _MATCH)

    single = filled.where(F.col("variety") > MOST_STRETCHES).select(
        "anchor", "stretch", "copies", "doc_id", "first", "bytes", F.explode(F.sequence(F.lit(0), F.col("last") - F.col("first"))).alias("begin")
    ).select(
        "anchor", "stretch", "copies", "begin", F.struct("doc_id", (F.col("first") + F.col("begin")).alias("start")).alias("at"),
        F.xxhash64(F.substring("bytes", F.col("begin") + 1, F.lit(length))).alias("window"),
    )
    counted = single.groupBy("window").agg(F.sum("copies").alias("times"), F.min("at").alias("earliest")).where("times > 1")
    hot = single.join(counted, "window").select(
        "anchor", "stretch", "begin", (F.col("begin") + 1).alias("end"), "earliest.doc_id", "earliest.start"
    )
    matches = stored(alone.union(matched).union(hot), "passage-matches")
    return shared.join(matches, ["anchor", "stretch"]).select(
        "doc_id", (F.col("first") + F.col("begin")).alias("begin"), (F.col("first") + F.col("end")).alias("end"), "first_doc", "first_start"
    )


def cut_out(data: bytes, begins: list[int], ends: list[int], length: int) -> tuple[bytes, int]:
    """``data`` without the bytes under windows that start in any [begin, end), and the runs removed."""
    parts, done, runs = [], 0, 0
    for begin, end in sorted(zip(begins, ends)):
        if begin > done or not runs:
            parts.append(data[done:begin])
            runs += 1
        done = max(done, end - 1 + length)
    return b"".join([*parts, data[done:]]), runs


def remove_repeats(docs: DataFrame, length: int = PASSAGE_BYTES, keep_first: bool = True) -> DataFrame:
    """Each document without repeated passages: (doc_id, n_bytes, n_removed, n_spans, kept).

    A byte goes if it lies in a string of ``length`` bytes that also starts at an earlier place of the
    corpus, the same document included, or, without ``keep_first``, at any other place. All strings
    are judged on the input. ``kept`` holds the remaining UTF-8 bytes, which may cut a character.

    Null texts count as empty. Documents need an integer doc_id of their own; rows without one stay
    whole. Columns other than doc_id and text are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    found = repeated_windows(texts.where("doc_id is not null"), length)
    if keep_first:
        found = found.where("doc_id <> first_doc or begin <> first_start")
    spans = found.groupBy(F.col("doc_id").alias("of")).agg(F.collect_list(F.struct("begin", "end")).alias("spans"))

    def cut(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for doc_id, text, begins, ends in zip(frame["doc_id"], frame["text"], frame["begins"], frame["ends"]):
                data = text.encode()
                kept, runs = (data, 0) if begins is None else cut_out(data, list(begins), list(ends), length)
                rows.append((doc_id, len(data), len(data) - len(kept), runs, kept))
            yield pd.DataFrame(rows, columns=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return texts.join(spans, texts["doc_id"] == spans["of"], "left").select(
        "doc_id", "text", F.col("spans.begin").alias("begins"), F.col("spans.end").alias("ends")
    ).mapInPandas(cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def repeated_passages(spark: SparkSession, tables: str) -> DataFrame:
    """What is left of every document once all passages that occur twice are gone."""
    cleaned = remove_repeats(read_corpus(spark, tables), keep_first=False)
    return cleaned.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
