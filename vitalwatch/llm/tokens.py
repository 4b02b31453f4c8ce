"""Token ids of whole texts, by the tokenizers library.

Most of a corpus is the same words over and over. A text is cut at single spaces and line feeds, where the splitting rules of byte-level and word-level vocabularies always cut too, and
the ids of each piece are kept, so that the library encodes each distinct piece about once a worker.
"""

from __future__ import annotations

import os
import re
import unicodedata
from codecs import charmap_decode
from functools import cache

import numpy as np
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import WhitespaceSplit

#: Pieces whose ids a worker keeps before it starts afresh, and the longest piece that is kept.
MOST_PIECES = 1_000_000
LONGEST_PIECE = 48

_CUT = re.compile(r"(?<=\S)(?=[ \n]\S)")
#: Latin and Cyrillic letters that composing leaves alone and that have one small letter each; ASCII marks but the apostrophe.
_LETTER = "[A-Za-zÀ-ÖØ-öø-įıĲ-ſЀ-џ]"
_MARK = r"[!-&(-/:-@\[-`{-~]"
_MARKS = re.compile(f"{_MARK}+")
#: Printable bytes of Latin-1 stand for themselves, the others for the letters from 256 on; line feeds stay.
_PRINTABLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
_OTHERS = {b: 256 + i for i, b in enumerate(b for b in range(256) if b not in _PRINTABLE)} | {10: 10}
_BYTES = "".join(chr(_OTHERS.get(b, b)) for b in range(256))
_GROUP = 64  # texts cut at a time
_JOINED = 256  # new words encoded in one go


def vocabulary(file: str, folder: str | None = None) -> str:
    """The content of a tokenizer file, in ``folder`` or else the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], file), encoding="utf-8") as f:
        return f.read()


class TextEncoder:
    """Encodes texts as the library does by default: the name of a special token in a text is that token."""

    def __init__(self, content: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark gives each worker one core
        self.tokenizer = Tokenizer.from_str(content)
        names = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.special = re.compile("|".join(map(re.escape, names)) or r"(?!)")
        self.known: dict[str, bytes] = {}
        self.stops = dict(zip(".,", self._encode([".", ","])))
        # Simple words need none of the vocabulary's costly splitting rules: its merges encode them alone.
        self.merges = Tokenizer(self.tokenizer.model)
        self.merges.pre_tokenizer = WhitespaceSplit()
        self.simple, self.lead, self.folds = self._simple_words()

    def _encode(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(e.ids, np.uint32).tobytes() for e in found]

    def _split(self, text: str) -> list[str]:
        """``text`` as the vocabulary's own rules change and split it."""
        normalizer, splitter = self.tokenizer.normalizer, self.tokenizer.pre_tokenizer
        text = normalizer.normalize_str(text) if normalizer else text
        return [part for part, _ in splitter.pre_tokenize_str(text)] if splitter else [text]

    def _simple_words(self) -> tuple[re.Pattern, str, bool]:
        """Which pieces ``merges`` can encode, what the splitting rules leave before a word, and whether they fold case."""
        word, marks = "abcXYZabcéÉж", "".join(chr(c) for c in range(33, 127) if re.match(_MARK, chr(c)))
        rules = self._split(f" {word}{marks}")
        for lead, folds in (("", False), ("", True), (" ", False), (" ", True)):
            own = _byte_letters(f"{lead}{word.lower() if folds else word}{marks}").split("\n")
            if rules == own and len(self.merges.encode("0").ids) == 1:
                line = r"\n?" if self._split(f"\n{word}{marks}") == rules else ""
                return re.compile(f"{line}{_LETTER}+{_MARK}*"), lead, folds
        return re.compile(r"(?!)"), "", False

    def _learn_simple(self, pieces: list[str]) -> dict[str, bytes]:
        """Ids of pieces that ``simple`` matches, encoded as one list: the zeros between them part the ids."""
        text = " ".join(pieces).replace("\n", "")
        text = (text.lower() if self.folds else text).replace(" ", f"\n0\n{self.lead}")
        ids = np.array(self.merges.encode_batch_fast([_byte_letters(f"{self.lead}{text}\n0")])[0].ids, np.uint32)
        ends, found = (4 * np.flatnonzero(ids == ids[-1])).tolist(), ids.tobytes()
        return {p: found[a + 4 : b] for p, a, b in zip(pieces, [-4, *ends], ends)}

    def _encode_plain(self, words: list[str]) -> dict[str, bytes]:
        """Ids of words of letters only, encoded as one list: the commas between them part the ids."""
        ids = np.array(self.tokenizer.encode_batch_fast([f" {', '.join(words)},"], add_special_tokens=False)[0].ids, np.uint32)
        commas = np.flatnonzero(ids == np.frombuffer(self.stops[","], np.uint32)[0]).tolist()
        if len(commas) != len(words):
            return {}
        return {w: ids[a + 1 : b].tobytes() for w, a, b in zip(words, [-1, *commas], commas)}

    def _learn(self, pieces: set[str]) -> dict[str, bytes]:
        """Ids of other pieces, which follow a space or begin with a line feed."""
        # A full stop or comma after a letter is a token of its own.
        stopped = {p for p in pieces if p[-1] in self.stops and _all_letters(p[-2:-1])}
        words = (pieces - stopped).union(p[:-1] for p in stopped).difference(self.known)
        plain = [w for w in words if _all_letters(w)]
        new = {}
        for begin in range(0, len(plain), _JOINED):
            new.update(self._encode_plain(plain[begin : begin + _JOINED]))
        others = list(words.difference(new))
        new.update(zip(others, self._encode([w if w[0] == "\n" else f" {w}" for w in others])))
        for p in stopped:
            new[p] = (new[p[:-1]] if p[:-1] in new else self.known[p[:-1]]) + self.stops[p[-1]]
        return new

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """The ids (uint32) of each text; none for null and empty texts."""
        out = []
        for begin in range(0, len(texts), _GROUP):
            group = [t or "" for t in texts[begin : begin + _GROUP]]
            special = {i: t for i, t in enumerate(group) if self.special.search(t)}
            group = ["" if i in special else t for i, t in enumerate(group)]
            cut = [t.replace("\n", " \n").split(" ") for t in group]
            heads = [parts.pop(0) for parts in cut]
            if len(self.known) > MOST_PIECES:
                self.known.clear()
            new = set().union(*cut).difference(self.known)
            simple = list(filter(self.simple.fullmatch, new))
            for begin in range(0, len(simple), _JOINED):
                self.known.update(self._learn_simple(simple[begin : begin + _JOINED]))
            new.difference_update(simple)
            if runs := {p for p in new if _in_run(p)}:
                for i, text in enumerate(group):
                    if not runs.isdisjoint(cut[i]):
                        heads[i], *rest = _CUT.split(text)
                        cut[i] = [p.removeprefix(" ") for p in rest]
                new = set().union(*cut).difference(self.known)
            learnt = self._learn(new)
            long = {p for p in [*simple, *learnt] if len(p) > LONGEST_PIECE or p[-1].isspace()}
            self.known.update(learnt)
            for i, text in special.items():
                heads[i] = text
            for head, parts in zip(self._encode(heads), cut):
                out.append(np.frombuffer(head + b"".join(map(self.known.__getitem__, parts)), np.uint32))
            for p in long:
                del self.known[p]
        return out


def _byte_letters(text: str) -> str:
    """``text`` with the letter that byte-level vocabularies have for each byte, and each run of marks on a new line."""
    return charmap_decode(_MARKS.sub(r"\n\g<0>", text).encode(), "strict", _BYTES)[0]


def _all_letters(word: str) -> bool:
    """Whether a word is letters only, also once composed and in lower case, which may split marks off some."""
    return word.isalpha() and (word.isascii() or unicodedata.normalize("NFC", word).lower().isalpha())


def _in_run(piece: str) -> bool:
    """Whether a piece shows that its text has white space beside white space, which must stay whole."""
    inner = piece.removeprefix("\n")
    return not inner or inner[0].isspace() or inner[-1].isspace()


@cache
def text_encoder(content: str) -> TextEncoder:
    """This worker's encoder for a vocabulary."""
    return TextEncoder(content)
