"""Find personal data in whole texts with a skip-chain conditional random field.

Well-formed e-mail addresses, IP addresses, card numbers and phone numbers are found by pattern.
The random field adds what the patterns miss, such as a number written in another way: it labels
the tokens of a text jointly, with potentials between neighbours and between distant tokens that are
the same or share their digits. Such like tokens meet in one shared node, so that one clear mention
decides all others, wherever they stand. Loopy message passing gives each token's probabilities.

Only tokens with a digit or an at sign are open questions; all others are known to be no personal
data. The field's weights are fitted piece by piece on what the patterns find in a bounded sample.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalwatch.llm.spans import Span, byte_view, digest, joined, to_code_points
from vitalwatch.llm.workspace import read_corpus

PATTERN_KINDS = ("email", "ip", "card", "phone")
FIELD_KINDS = tuple(f"likely_{k}" for k in PATTERN_KINDS)
KINDS = PATTERN_KINDS + FIELD_KINDS
LABELS = ("none", *PATTERN_KINDS)

#: About this many documents are used to fit the random field.
FIT_DOCUMENTS = 5_000

#: A token counts as personal data from this probability on.
LEAST_PROBABILITY = 0.95

#: Messages have settled when none changes by more than this log probability.
SETTLED = 0.01
_CERTAIN = 50.0  # log weight of a label that a pattern has found

_LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_OPEN_TOKEN = re.compile(r"(?<![^\x20\x09-\x0D])[^\x20\x09-\x0D0-9@]*+[0-9@][^\x20\x09-\x0D]*")
_NOT_DIGIT = re.compile(r"[^0-9]+")


def _emails(view: str) -> Iterator[Span]:
    free_from, at = 0, view.find("@")
    while at >= 0:
        start = at
        while start > free_from and view[start - 1] in _LOCAL_PART:
            start -= 1
        match = _DOMAIN.match(view, at) if start < at else None
        if match:
            free_from = match.end()
            yield Span("email", start, free_from)
        # Up to the next at sign the local part can't reach back over this one.
        free_from = max(free_from, at + 1)
        at = view.find("@", free_from)


def _luhn(digits: str) -> bool:
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def find_by_pattern(view: str) -> list[Span]:
    """Well-formed personal data in a byte view; spans of one kind don't overlap."""
    spans = list(_emails(view))
    for m in _IP.finditer(view):
        if all(len(x := part.lstrip("0")) <= 3 and int(x or 0) <= 255 for part in m[0].split(".")):
            spans.append(Span("ip", m.start(), m.end()))
    for m in _CARD.finditer(view):
        digits = _NOT_DIGIT.sub("", m[0])
        if 12 <= len(digits) <= 19 and _luhn(digits):
            spans.append(Span("card", m.start(), m.end()))
    for m in _PHONE.finditer(view):
        if 9 <= len(_NOT_DIGIT.sub("", m[0])) <= 15:
            spans.append(Span("phone", m.start(), m.end()))
    return spans


@dataclass(frozen=True)
class Tokens:
    """The open tokens of a text: places, features, those with an adjacent next one, and groups of like ones."""

    starts: np.ndarray
    ends: np.ndarray
    features: np.ndarray
    neighbours: np.ndarray
    groups: np.ndarray

    def alike(self) -> np.ndarray:
        """Each token with the next one like it."""
        order = np.argsort(self.groups, kind="stable")
        same = self.groups[order[1:]] == self.groups[order[:-1]]
        return np.column_stack([order[:-1][same], order[1:][same]])


def _shape(word: str) -> tuple[float, ...]:
    digits = sum(c.isdigit() for c in word)
    return (
        1.0, "@" in word, word.count(".") == 3, word.count(".") in (1, 2), word[0] == "+", "(" in word or ")" in word,
        "-" in word, digits == len(word), digits == 0, digits in (1, 2), digits in (3, 4), 5 <= digits <= 11, digits >= 12,
        digits > 0 and any(c.isalpha() for c in word), len(word) > 12, "=" in word or "/" in word,
    )


FEATURES = 3 * len(_shape("0"))


def open_tokens(view: str) -> Tokens:
    """Tokens that may be personal data, with their neighbours and those like them."""
    found = list(_OPEN_TOKEN.finditer(view))
    shapes = np.array([_shape(m[0]) for m in found], float).reshape(len(found), FEATURES // 3)
    adjacent = np.array([b.start() - a.end() == 1 for a, b in zip(found, found[1:])], bool)
    nothing = np.zeros((1, FEATURES // 3))
    before = np.vstack([nothing, shapes[:-1] * adjacent[:, None]]) if len(found) else shapes
    after = np.vstack([shapes[1:] * adjacent[:, None], nothing]) if len(found) else shapes
    seen: dict[str, int] = {}
    groups = []
    for m in found:
        digits = _NOT_DIGIT.sub("", m[0])
        key = m[0].strip(".,;:!?()\"'").lower() if "@" in m[0] or len(digits) < 4 else digits
        groups.append(seen.setdefault(key, len(seen)))
    return Tokens(
        np.array([m.start() for m in found], int), np.array([m.end() for m in found], int),
        np.hstack([shapes, before, after]), np.flatnonzero(adjacent), np.array(groups, int),
    )


def _token_labels(tokens: Tokens, spans: list[Span]) -> np.ndarray:
    labels = np.zeros(len(tokens.starts), int)
    for s in spans:
        labels[np.searchsorted(tokens.ends, s.start, "right") : np.searchsorted(tokens.starts, s.end)] = LABELS.index(s.kind)
    return labels


@dataclass(frozen=True)
class RandomField:
    """Log potentials: features by label, label by next label, label by the like token's label."""

    unary: np.ndarray
    chain: np.ndarray
    skip: np.ndarray


def _agreement(pairs: np.ndarray) -> np.ndarray:
    """Log odds of two labels meeting against chance, from their (smoothed) counts."""
    joint = pairs + 1.0
    joint /= joint.sum()
    return np.log(joint / np.outer(joint.sum(axis=1), joint.sum(axis=0)))


def _evidence(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Counts of (features, label) and of labels that meet, for the texts of one task."""
    n = len(LABELS)
    seen: dict[tuple[bytes, int], int] = {}
    chain, skip = np.zeros((n, n)), np.zeros((n, n))
    for frame in frames:
        for text in frame["text"]:
            view = byte_view(text)
            tokens = open_tokens(view)
            labels = _token_labels(tokens, find_by_pattern(view))
            for bits, label in zip(np.packbits(tokens.features.astype(bool), axis=1), labels):
                key = (bits.tobytes(), int(label))
                seen[key] = seen.get(key, 0) + 1
            np.add.at(chain, (labels[tokens.neighbours], labels[tokens.neighbours + 1]), 1)
            alike = tokens.alike()
            np.add.at(skip, (labels[alike[:, 0]], labels[alike[:, 1]]), 1)
    rows = [("token", bits, label, count) for (bits, label), count in seen.items()]
    rows += [(name, b"", i, int(c)) for name, m in (("chain", chain), ("skip", skip)) for i, c in enumerate(m.ravel()) if c]
    yield pd.DataFrame(rows, columns=["part", "bits", "label", "n"])


def fit_field(docs: DataFrame, most: int = FIT_DOCUMENTS) -> RandomField:
    """Fit the field on about ``most`` documents chosen by id hash, labelled by the patterns.

    Token weights come from logistic regression on distinct feature rows, pair potentials from how
    often labels meet. Without any document all tokens are undecided, so the field finds nothing.
    """
    share = most / max(docs.count(), 1)
    sample = docs.where("text is not null").where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000)
    evidence = (
        sample.select("text").mapInPandas(_evidence, "part string, bits binary, label int, n long")
        .groupBy("part", "bits", "label").agg(F.sum("n").alias("n")).toPandas()
    )
    size = len(LABELS)
    pairs = {}
    for name in ("chain", "skip"):
        part = evidence[evidence["part"] == name]
        pairs[name] = np.bincount(part["label"], part["n"], size * size).reshape(size, size)
    tokens = evidence[evidence["part"] == "token"]
    weights = np.zeros((FEATURES, size))
    if len(tokens):
        x = np.unpackbits(np.array([list(b) for b in tokens["bits"]], np.uint8), axis=1)[:, :FEATURES].astype(float)
        truth, times = np.eye(size)[tokens["label"]], np.sqrt(tokens["n"].to_numpy(float))[:, None]
        momentum = np.zeros_like(weights)
        for _ in range(1500):
            guess = np.exp(scores := x @ weights - (x @ weights).max(axis=1, keepdims=True))
            slope = x.T @ (times * (guess / guess.sum(axis=1, keepdims=True) - truth)) / times.sum() + 1e-5 * weights
            momentum = 0.9 * momentum - 1.0 * slope
            weights = weights + momentum
    return RandomField(weights, _agreement(pairs["chain"]), _agreement(pairs["skip"]))


def token_probabilities(tokens: Tokens, field: RandomField, known: np.ndarray | None = None) -> np.ndarray:
    """Each open token's label probabilities after loopy message passing, given the labels ``known`` (0: open).

    Every group of like tokens has a node of its own, linked with each of them. Where a pattern has
    found one of the group, its label is the node's. Steps get smaller with time, so messages settle.
    """
    n, sizes = len(tokens.starts), np.bincount(tokens.groups)
    shared = np.flatnonzero(sizes[tokens.groups] > 1)
    unary = np.vstack([tokens.features @ field.unary, np.zeros((len(sizes), len(LABELS)))])
    if known is not None:
        found = np.flatnonzero(known)
        np.add.at(unary, (found, known[found]), _CERTAIN)
        np.add.at(unary, (n + tokens.groups[found], known[found]), _CERTAIN)
    left = np.concatenate([tokens.neighbours, n + tokens.groups[shared]])
    right = np.concatenate([tokens.neighbours + 1, shared])
    source, target, half = np.concatenate([left, right]), np.concatenate([right, left]), len(left)
    weights = np.exp(np.stack([field.chain, field.skip, field.chain.T, field.skip.T]))
    pair = weights[np.repeat([0, 1, 2, 3], [len(tokens.neighbours), len(shared)] * 2)]
    messages, belief, step, change = np.zeros((2 * half, len(LABELS))), unary, 1.0, np.inf
    while half and step * change > SETTLED:
        out = belief[source] - np.concatenate([messages[half:], messages[:half]])
        out = np.log(np.einsum("ei,eij->ej", np.exp(out - out.max(axis=1, keepdims=True)), pair))
        out -= out.max(axis=1, keepdims=True)
        change = np.abs(out - messages).max()
        messages = messages + step * (out - messages)
        step *= 0.95
        belief = unary.copy()
        np.add.at(belief, target, messages)
    odds = np.exp(belief[:n] - belief[:n].max(axis=1, keepdims=True))
    return odds / odds.sum(axis=1, keepdims=True)


def find_personal_data(text: str | None, field: RandomField) -> list[Span]:
    """Personal data of a text by pattern and by the field; the field's spans touch no pattern's."""
    if not text:
        return []
    view = byte_view(text)
    tokens = open_tokens(view)
    if not len(tokens.starts):
        return []
    spans = find_by_pattern(view)
    known = _token_labels(tokens, spans)
    if known.all():
        return to_code_points(view, text, spans)
    odds = token_probabilities(tokens, field, known)
    label = odds.argmax(axis=1)
    new = (label > 0) & (odds.max(axis=1) >= LEAST_PROBABILITY) & (known == 0)
    for i in np.flatnonzero(new):
        spans.append(Span(FIELD_KINDS[label[i] - 1], int(tokens.starts[i]), int(tokens.ends[i])))
    return to_code_points(view, text, spans)


def scan_personal_data(docs: DataFrame, field: RandomField) -> DataFrame:
    """Personal data of each document, one row per input row; other columns than doc_id and text are ignored.

    (doc_id, n_email, n_ip, n_card, n_phone, base_sha256, spans): counts by pattern, the digest of
    the patterns' spans, and all spans as ``kind:start:end``. Null and empty texts have none.
    """
    shared = docs.sparkSession.sparkContext.broadcast(field)

    def scan(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for doc_id, text in zip(frame["doc_id"], frame["text"]):
                spans = find_personal_data(text, shared.value)
                plain = [s for s in spans if s.kind in PATTERN_KINDS]
                counts = [sum(s.kind == k for s in plain) for k in PATTERN_KINDS]
                rows.append((doc_id, *counts, digest(joined(plain, KINDS)), joined(spans, KINDS)))
            yield pd.DataFrame(rows, columns=["doc_id", *(f"n_{k}" for k in PATTERN_KINDS), "base_sha256", "spans"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    counts = ", ".join(f"n_{k} long" for k in PATTERN_KINDS)
    return docs.select("doc_id", "text").mapInPandas(scan, f"doc_id {id_type}, {counts}, base_sha256 string, spans string")


def masked(text: str | None, field: RandomField) -> str | None:
    """The text with each piece of personal data replaced by its kind, such as ``<email>``."""
    spans = sorted(find_personal_data(text, field), key=lambda s: (s.start, -s.end))
    parts, done = [], 0
    for s in spans:
        if s.start >= done:
            parts += [text[done : s.start], f"<{s.kind.removeprefix('likely_')}>"]
        done = max(done, s.end)
    return "".join([*parts, text[done:]]) if spans else text


def mask_documents(docs: DataFrame, field: RandomField) -> DataFrame:
    """``docs`` with personal data masked in ``text``; all other columns and all rows stay."""
    shared = docs.sparkSession.sparkContext.broadcast(field)

    @F.pandas_udf("string")
    def mask(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: masked(t, shared.value), na_action="ignore")

    return docs.withColumn("text", mask("text"))


def document_personal_data(spark: SparkSession, tables: str) -> DataFrame:
    """Personal data of every document."""
    docs = read_corpus(spark, tables)
    return scan_personal_data(docs, fit_field(docs))
