"""Token ids of many texts by a public tokenizer file.

The tokenizer drops white space and treats what lies between on its own, so
each distinct piece between white space is encoded once and remembered. Most
pieces are a word with or without a closing mark; those parts are remembered by
themselves and go straight to the tokenizer's merges. Ids are held as bytes,
four for each, little-endian.
"""

from __future__ import annotations

import os
from functools import lru_cache
from unicodedata import is_normalized

from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

#: Pieces and words remembered by a Python worker before it starts afresh.
REMEMBERED = 400_000

_MARKS = ".,;:!?"


class TokenIds:
    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        self._model = self.tokenizer.model
        self._as_letters = ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        self._pieces: dict[bytes, bytes] = {}
        self._words: dict[str, bytes] = {"": b""}

    def _word(self, word: str) -> bytes:
        """Ids of a lower-case run of letters, or of marks."""
        found = self._words.get(word)
        if found is None:
            letters = word if word.isascii() else self._as_letters(word)[0][0]
            found = b"".join([t.id.to_bytes(4, "little") for t in self._model.tokenize(letters)])
            self._words[word] = found
        return found

    def _piece(self, piece: bytes) -> bytes:
        text = piece.decode()
        word = text.rstrip(_MARKS)
        lower = word.lower()
        # A capital sigma's lower case depends on its place in the word, and
        # that of some letters isn't one letter.
        if word.isalpha() and (word.isascii() or lower.isalpha() and is_normalized("NFC", word) and "Σ" not in word):
            return self._word(lower) + self._word(text[len(word):])
        ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        return b"".join([i.to_bytes(4, "little") for i in ids])

    def encode(self, texts: list[bytes | None]) -> list[bytes]:
        """The ids of each UTF-8 text; none for a null one."""
        if len(self._pieces) + len(self._words) > REMEMBERED:
            self._pieces.clear()
            self._words = {"": b""}
        known, out = self._pieces, []
        for text in texts:
            pieces = (text or b"").split()
            for piece in set(pieces).difference(known):
                known[piece] = self._piece(piece)
            out.append(b"".join([known[p] for p in pieces]))
        return out

    def sentence_ends(self) -> list[int]:
        """Ids of the tokens that end a sentence."""
        return [i for token, i in self.tokenizer.get_vocab().items()
                if token.endswith("</w>") and token[:-4].rstrip("\"')]")[-1:] in (".", "!", "?")]


@lru_cache(1)
def token_ids(path: str) -> TokenIds:
    """The one instance of a Python worker, which its tasks share."""
    return TokenIds(path)
