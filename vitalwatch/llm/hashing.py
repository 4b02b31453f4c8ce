"""Vectorised 64-bit fingerprints of byte strings, words and word shingles.

A text's bytes are mapped to random 64-bit values and summed with powers of an odd number, so the
fingerprint of any slice comes from two entries of one running sum. All functions take whole
batches of texts at once; nothing crosses from one text into the next.
"""

from __future__ import annotations

import numpy as np

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_BYTE_VALUES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
_powers: dict[str, np.ndarray] = {}

#: The bytes that separate words: space, tab, line feed, vertical tab, form feed, carriage return.
SEPARATORS = b" \t\n\x0b\x0c\r"
_IS_SEPARATOR = np.zeros(256, bool)
_IS_SEPARATOR[list(SEPARATORS)] = True


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit result (an invertible mix)."""
    x = values.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _power(kind: str, base: np.uint64, n: int) -> np.ndarray:
    """The first ``n`` powers of ``base``; the table grows and is kept."""
    table = _powers.get(kind)
    if table is None or len(table) < n:
        factors = np.full(max(n, 1 << 16), base, np.uint64)
        factors[0] = 1
        table = _powers[kind] = np.multiply.accumulate(factors)
    return table[:n]


def running_hash(data: np.ndarray) -> np.ndarray:
    """Running sums over ``data`` (uint8), one longer than it, for :func:`slice_hash`."""
    sums = np.empty(len(data) + 1, np.uint64)
    sums[0] = 0
    np.cumsum(_BYTE_VALUES[data] * _power("up", _BASE, len(data)), out=sums[1:])
    return sums


def slice_hash(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Fingerprints of the byte slices [start, end)."""
    return mix((sums[ends] - sums[starts]) * _power("down", _BASE_INVERSE, len(sums))[starts])


def concatenated(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """All texts as one byte array, a line feed after each, and where each begins (and the end)."""
    parts = [b"" if t is None else t.encode("utf-8", "surrogatepass") for t in texts]
    begins = np.zeros(len(parts) + 1, np.int64)
    np.cumsum([len(p) + 1 for p in parts], out=begins[1:])
    return np.frombuffer(b"\n".join([*parts, b""]), np.uint8), begins


def word_hashes(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints of all words of all texts, and the index of the text that each belongs to."""
    data, begins = concatenated(texts)
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    gap = np.concatenate([[True], _IS_SEPARATOR[data]])
    edges = np.flatnonzero(gap[1:] != gap[:-1])  # word starts and ends in turn; the last byte is a gap
    starts, ends = edges[::2], edges[1::2]
    return slice_hash(running_hash(data), starts, ends), np.searchsorted(begins, starts, "right") - 1


def shingle_hashes(texts: list[str | None], width: int) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints of every run of ``width`` words, and each one's text index.

    A text with fewer words gives one shingle of all its words; a text without words gives none.
    """
    words, owner = word_hashes(texts)
    counts = np.bincount(owner, minlength=len(texts)) if len(owner) else np.zeros(len(texts), np.int64)
    first = np.concatenate([[0], np.cumsum(counts)])[:-1]
    steps = _power("up", _BASE, width)
    n = max(len(words) - width + 1, 0)
    whole = np.zeros(n, np.uint64)
    for i in range(width):
        whole += words[i : i + n] * steps[i]
    inside = owner[:n] == owner[width - 1 :][:n]
    short = np.flatnonzero((counts > 0) & (counts < width))
    partial = np.zeros(len(short), np.uint64)
    for i in range(width - 1):
        has = counts[short] > i
        partial[has] += words[first[short[has]] + i] * steps[i]
    hashes = np.concatenate([mix(whole[inside]), mix(partial)])
    owners = np.concatenate([owner[:n][inside], short])
    order = np.argsort(owners, kind="stable") if len(short) else slice(None)
    return hashes[order], owners[order]
