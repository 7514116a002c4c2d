"""Token ids of whole texts as little-endian bytes, with a memory of words seen before.

The ids are those of ``Tokenizer.encode(text, add_special_tokens=False)``. Most
words of a corpus repeat, so each word is encoded once per process and its ids
are kept, up to a bounded number of words. A text is cut only where the
tokenizer itself always cuts, before white space that follows a word; a text
with rarer white space or with a special token's string is encoded in one go.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer, pre_tokenizers

MOST_WORDS = 1_000_000
_LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
_MARK_SET = ".,;:!?%*#$&|"
_MARKS = f"[{_MARK_SET}]*"
_PLAIN = re.compile(rf"( ?[{_LETTERS}]+)({_MARKS})(?:\n([{_LETTERS}]+)({_MARKS}))?")
_PROBE = "The of inonth, une équipe. Größe!! señal*** ALL%%% And Ñu&&& by; a: Öl? x| École#### to$$$".split()
_LINES = ["on.\nThe", "né\nà,"]


class _Memory(dict):
    """The results of a function, each computed when it is first asked for."""

    def __init__(self, compute: Callable[[str], bytes]):
        super().__init__()
        self.compute = compute

    def __missing__(self, key: str) -> bytes:
        value = self[key] = self.compute(key)
        return value


class TokenBytes:
    """Encodes texts to the bytes of their ids, unsigned 32-bit little-endian."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        special = [re.escape(t.content) for t in self.tokenizer.get_added_tokens_decoder().values()]
        # Does the tokenizer keep white space as part of the ids?
        self.keeps_space = self._direct("a b") != self._direct("a\tb")
        odd = [r"[\x1c-\x1f]", *special] + ([r"\s\s", r"^\s", r"\s$"] if self.keeps_space else [])
        self.uncut = re.compile("|".join(odd))
        self.tokenize = self.tokenizer.model.tokenize
        self.ids = [i.to_bytes(4, "little") for i in range(self.tokenizer.get_vocab_size())]
        self.pieces: dict[str, bytes] = {}
        self.words = _Memory(self._word)
        self.map_bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        normalizer = self.tokenizer.normalizer
        self.normalize = normalizer.normalize_str if normalizer else str
        self.line_feed = self._direct("\n")
        self.mapped = self._mapped_letters()
        self.splits_plain = True
        probes = [lead + w for w in _PROBE + _LINES * self.keeps_space for lead in (("", " ") if self.keeps_space else ("",))]
        self.splits_plain = all(self._word(w) == self._direct(w) for w in probes)

    def _direct(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()

    def _mapped_letters(self) -> dict[int, str]:
        """What the model sees for each letter; empty if the tokenizer treats a letter by its neighbours."""
        letters = [c for c in map(chr, range(256)) if re.match(f"[{_LETTERS}]", c)] + [" "] * self.keeps_space
        mapped = {ord(c): self._mapped(c) for c in letters}
        run = "".join(letters[::-1] + letters)
        return mapped if self._mapped(run) == run.translate(mapped) else {}

    def _mapped(self, text: str) -> str:
        return self.map_bytes(self.normalize(text))[0][0]

    def _piece(self, text: str, letters: bool) -> bytes:
        """Ids of a run of letters or of punctuation, which the tokenizer never cuts or joins."""
        ids = self.pieces.get(text)
        if ids is None:
            mapped = text.translate(self.mapped) if letters and self.mapped else self._mapped(text)
            ids = b"".join([self.ids[t.id] for t in self.tokenize(mapped)])
            self.pieces[text] = ids
        return ids

    def _word(self, word: str) -> bytes:
        # The most common form first: ASCII letters, then perhaps marks.
        letters = word.rstrip(_MARK_SET)
        if self.splits_plain and letters.isascii() and (letters.isalpha() or (self.keeps_space and letters[:1] == " " and letters[1:].isalpha())):
            ids = self._piece(letters, True)
            return ids if len(letters) == len(word) else ids + self._piece(word[len(letters) :], False)
        plain = _PLAIN.fullmatch(word) if self.splits_plain else None
        if plain is None:
            return self._direct(word)
        letters, marks, more, more_marks = plain.groups()
        ids = self._piece(letters, True) + (self._piece(marks, False) if marks else b"")
        if more:
            ids += self.line_feed + self._piece(more, True) + (self._piece(more_marks, False) if more_marks else b"")
        return ids

    def encode(self, text: str) -> bytes:
        if not text:
            return b""
        if self.uncut.search(text):
            return self._direct(text)
        if self.keeps_space:
            first, *rest = text.split(" ")
            words = [first, *[" " + w for w in rest]]
        else:
            words = text.split()
        if len(self.words) > MOST_WORDS:
            self.words.clear()
            self.pieces.clear()
        return b"".join(map(self.words.__getitem__, words))


@lru_cache(maxsize=4)
def token_bytes(path: str) -> TokenBytes:
    """The encoder of a tokenizer file, kept for the life of the Python process."""
    return TokenBytes(path)
