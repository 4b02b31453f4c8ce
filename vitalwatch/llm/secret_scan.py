"""Find credentials in whole texts.

An Aho-Corasick automaton finds keywords in one pass; regular expressions run only where a keyword
begins. Token formats that embed a checksum count only if the checksum is right. Long hexadecimal
strings have no keyword and are searched for directly.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterable, Iterator
from functools import cache

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from vitalwatch.llm.spans import Span, byte_view, digest, joined, to_code_points
from vitalwatch.llm.workspace import read_corpus

#: Kinds by pattern alone, then those with an embedded checksum.
PLAIN_KINDS = ("assign", "access", "hex")
CHECKED_KINDS = ("code_host", "package_host")
KINDS = PLAIN_KINDS + CHECKED_KINDS

_ASSIGN = re.compile(r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{24,}")
_CODE_HOST = re.compile(r"gh[pousr]_([0-9A-Za-z]{30})([0-9A-Za-z]{6})(?![0-9A-Za-z])")
_PACKAGE_HOST = re.compile(r"npm_([0-9A-Za-z]{30})([0-9A-Za-z]{6})(?![0-9A-Za-z])")
_KEYWORDS = {
    **dict.fromkeys(("password", "passwd", "secret", "token", "apikey", "api_key"), "assign"),
    "akia": "access",
    **dict.fromkeys(("ghp_", "gho_", "ghu_", "ghs_", "ghr_"), "code_host"),
    "npm_": "package_host",
}
_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"


@cache
def _automaton() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for word, kind in _KEYWORDS.items():
        found.add_word(word, (kind, len(word)))
    found.make_automaton()
    return found


def checksum_text(body: str) -> str:
    """The six base-62 digits that such tokens end with: the CRC-32 of what comes before."""
    value, digits = zlib.crc32(body.encode()), ""
    for _ in range(6):
        value, digit = divmod(value, 62)
        digits = _DIGITS[digit] + digits
    return digits


def _matched(kind: str, view: str, start: int) -> tuple[int, bool]:
    """Where the kind's pattern ends if it matches at ``start`` (else -1), and whether that counts."""
    pattern = {"assign": _ASSIGN, "access": _ACCESS, "code_host": _CODE_HOST, "package_host": _PACKAGE_HOST}[kind]
    match = pattern.match(view, start)
    if match is None:
        return -1, False
    if kind == "assign":
        return match.end(), len(match[1]) >= 6
    if kind == "access":
        return match.end(), match.end() - start >= 20
    return match.end(), checksum_text(match[1]) == match[2]


def find_secrets(text: str | None) -> list[Span]:
    """All secrets of a text; those of one kind don't overlap. Null and empty texts have none."""
    if not text:
        return []
    view = byte_view(text)
    hits = sorted((end - length + 1, kind) for end, (kind, length) in _automaton().iter(view.lower() if view.isascii() else _lower(view)))
    spans, free_from = [], dict.fromkeys(KINDS, 0)
    for start, kind in hits:
        if start >= free_from[kind]:
            end, counts = _matched(kind, view, start)
            free_from[kind] = max(free_from[kind], end)
            if counts:
                spans.append(Span(kind, start, end))
    spans += [Span("hex", m.start(), m.end()) for m in _HEX.finditer(view)]
    return to_code_points(view, text, spans)


def _lower(view: str) -> str:
    """ASCII letters lowered, everything else in its place."""
    return view.encode("latin-1").lower().decode("latin-1")


def scan_secrets(docs: DataFrame) -> DataFrame:
    """Secrets of each document, one row per input row; columns other than doc_id and text are ignored.

    (doc_id, n_assign, n_access, n_hex, base_sha256, spans): counts by plain kind, the digest of the
    plain kinds' spans, and all spans as ``kind:start:end``.
    """
    def scan(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for doc_id, text in zip(frame["doc_id"], frame["text"]):
                spans = find_secrets(text)
                plain = [s for s in spans if s.kind in PLAIN_KINDS]
                counts = [sum(s.kind == k for s in plain) for k in PLAIN_KINDS]
                rows.append((doc_id, *counts, digest(joined(plain, KINDS)), joined(spans, KINDS)))
            yield pd.DataFrame(rows, columns=["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInPandas(
        scan, f"doc_id {id_type}, n_assign long, n_access long, n_hex long, base_sha256 string, spans string"
    )


def document_secrets(spark: SparkSession, tables: str) -> DataFrame:
    """Secrets of every document."""
    return scan_secrets(read_corpus(spark, tables))
