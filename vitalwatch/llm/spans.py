"""Spans found in a text: offsets in code points, and the digests that results carry."""

from __future__ import annotations

import hashlib
from typing import NamedTuple


class Span(NamedTuple):
    """A finding: its kind and its place in the text, end exclusive."""

    kind: str
    start: int
    end: int


def byte_view(text: str) -> str:
    """The text's UTF-8 bytes as one character each: ASCII patterns keep their meaning and cost."""
    return text if text.isascii() else text.encode("utf-8", "surrogatepass").decode("latin-1")


def to_code_points(view: str, text: str, spans: list[Span]) -> list[Span]:
    """Move spans from a :func:`byte_view` to the text itself."""
    if not spans or len(view) == len(text):
        return spans
    places, done, chars = {}, 0, 0
    for at in sorted({x for s in spans for x in (s.start, s.end)}):
        chars += sum(not "\x80" <= c < "\xc0" for c in view[done:at])  # all but continuation bytes
        places[at], done = chars, at
    return [Span(s.kind, places[s.start], places[s.end]) for s in spans]


def joined(spans: list[Span], kinds: tuple[str, ...]) -> str:
    """``kind:start:end`` of all spans, comma-joined, by start and then in the order of ``kinds``."""
    ordered = sorted(spans, key=lambda s: (s.start, kinds.index(s.kind), s.end))
    return ",".join(f"{s.kind}:{s.start}:{s.end}" for s in ordered)


def digest(text: str) -> str:
    """Lowercase hex SHA-256 of a text."""
    return hashlib.sha256(text.encode()).hexdigest()
