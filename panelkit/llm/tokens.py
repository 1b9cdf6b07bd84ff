"""Encoding texts with a public tokenizer, remembering the ids of words already seen."""

from __future__ import annotations

import os
import re
from array import array
from functools import lru_cache

from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

# Letters, marks and spaces whose class no Unicode version disputes; texts with other characters are encoded whole.
_LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
_MARKS = "!-/:-@\\[-`{-~"
_UNUSUAL = re.compile(f"[^{_LETTERS}{_MARKS}0-9 \n\t\r]")
_ENDINGS = "'s|'t|'re|'ve|'m|'ll|'d"
# (pattern of the pieces that a tokenizer never merges across, whether it lower-cases them)
_SPLITS = (
    (
        re.compile(
            f"{_ENDINGS}| ?[{_LETTERS}]+| ?[0-9]+| ?[{_MARKS}]+|[ \n\t\r]+(?![^ \n\t\r])|[ \n\t\r]+"
        ),
        False,
    ),
    (re.compile(f"{_ENDINGS}|[{_LETTERS}]+|[0-9]|[{_MARKS}]+"), True),
)
_PROBE = "It's a probe:  don't we'll  split 12 words.\nÉté, NAÏVE (x)!\n\n end "
_REMEMBERED = 250_000
SPACE_MARK = "\u2581"  # stands for a space in piece vocabularies


def _byte_letters() -> dict[int, str]:
    """The printable letter that byte-level vocabularies use for each byte."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}


def tokenizer_path(name: str) -> str:
    """A file of the tokenizer folder named by TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class TextEncoder:
    """Ids of whole texts as little-endian unsigned 32-bit bytes, with an end id appended.

    Merges never cross the pieces that the tokenizer first splits a text into,
    so each distinct piece is tokenized once and looked up afterwards.  The
    splitting rule is chosen by comparing it with the tokenizer itself on a
    probe text; a tokenizer that fits none, and any text with unusual
    characters, is encoded whole.

    The tokenizer's special tokens keep their own ids where a text holds their
    strings; with `special_as_text` these strings are ordinary text.
    """

    def __init__(self, path: str, end_id: int, special_as_text: bool = False):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.encode_special_tokens = special_as_text
        added = [] if special_as_text else [t.content for t in self._tokenizer.get_added_tokens_decoder().values()]
        self._added = added
        self._model = self._tokenizer.model
        self._letters = _byte_letters()
        self._end = array("I", [end_id]).tobytes()
        self._known: dict[str, bytes] = {}
        self._split = None
        for split in _SPLITS:
            self._split, self._known = split, {}
            if self._by_pieces(_PROBE) == self._whole(_PROBE):
                break
        else:
            self._split = None

    def spellings(self) -> list[bytes]:
        """The bytes that each id of a byte-level vocabulary stands for."""
        values = {letter: byte for byte, letter in self._letters.items()}
        words = [self._tokenizer.id_to_token(i) or "" for i in range(self._tokenizer.get_vocab_size())]
        return [bytes(values[c] for c in w) if all(c in values for c in w) else w.encode() for w in words]

    def _whole(self, text: str) -> bytes:
        return array("I", self._tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def _by_pieces(self, text: str) -> bytes:
        pattern, lower = self._split
        pieces = pattern.findall(text.lower() if lower else text)
        known = self._known
        try:
            return b"".join([known[p] for p in pieces])
        except KeyError:
            if len(known) > _REMEMBERED:
                known.clear()
            for piece in set(pieces).difference(known):
                letters = piece.encode().decode("latin-1").translate(self._letters)
                known[piece] = array("I", [t.id for t in self._model.tokenize(letters)]).tobytes()
            return b"".join([known[p] for p in pieces])

    def encode(self, text: str | None) -> bytes:
        if not text:
            return self._end
        if self._split is None or _UNUSUAL.search(text) or any(a in text for a in self._added):
            return self._whole(text) + self._end
        return self._by_pieces(text) + self._end


@lru_cache(maxsize=2)
def encoder(path: str, end_id: int) -> TextEncoder:
    """The worker process's own encoder, loaded once."""
    return TextEncoder(path, end_id)


class PieceEncoder:
    """Ids of whole texts by a piece vocabulary that marks spaces, as little-endian unsigned 32-bit bytes.

    Where no piece holds a line break or goes on after a space, the parts between them
    are encoded on their own and remembered; all other texts are encoded whole.
    """

    _PARTS = re.compile(r" +[^ \n]*|\n|[^ \n]+")

    def __init__(self, path: str):
        self._model = SentencePieceProcessor(model_file=path)
        self._known: dict[str, bytes] = {}
        pieces = [self._model.id_to_piece(i) for i in range(self._model.get_piece_size())]
        self._apart = not any("\n" in p or SPACE_MARK in p.lstrip(SPACE_MARK) for p in pieces)
        self._apart = self._apart and self._by_parts(_PROBE) == self._whole(_PROBE)

    def spellings(self) -> list[bytes]:
        """The bytes that each id stands for."""
        model = self._model
        pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())]
        return [
            bytes([int(p[3:5], 16)]) if model.is_byte(i) else p.replace(SPACE_MARK, " ").encode() for i, p in enumerate(pieces)
        ]

    def _whole(self, text: str) -> bytes:
        return array("I", self._model.encode(text)).tobytes()

    def _part(self, part: str) -> bytes:
        if part == " ":
            return array("I", [self._model.piece_to_id(SPACE_MARK)]).tobytes()
        if part[0] == " ":  # the model puts a space before every text
            return self._whole(part[1:])
        return self._whole("\n" + part)[8:]

    def _by_parts(self, text: str) -> bytes:
        parts = self._PARTS.findall(" " + text)
        known = self._known
        try:
            return b"".join([known[p] for p in parts])
        except KeyError:
            if len(known) > _REMEMBERED:
                known.clear()
            known.update((p, self._part(p)) for p in set(parts).difference(known))
            return b"".join([known[p] for p in parts])

    def encode(self, text: str) -> bytes:
        if not self._apart or _UNUSUAL.search(text):
            return self._whole(text)
        return self._by_parts(text)
