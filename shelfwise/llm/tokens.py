"""Token ids of whole texts by a public vocabulary file, with repeated words encoded once.

The vocabulary drops white space and never joins characters across it, so a
text's ids are the ids of its words in order.  Each distinct word is encoded
once per worker and its ids reused; the ids always equal those of
``Tokenizer.encode`` over the whole text.
"""

from __future__ import annotations

import os
import unicodedata

import numpy as np
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

WORD_VOCABULARY = "word_bpe_49k.json"
END_OF_DOCUMENT = 1
# str.split also cuts at these; the vocabulary treats them as characters.
SEPARATORS = ("\x1c", "\x1d", "\x1e", "\x1f")


def vocabulary_path(folder: str | None = None, name: str = WORD_VOCABULARY) -> str:
    """The vocabulary file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class WordIds(dict):
    """Ids by word, as little-endian unsigned 32-bit bytes; a missing word is encoded on first use.

    Words of letters alone need no splitting and, in lower case, no
    normalisation, so they go straight to the vocabulary's merges.  A final
    full stop or comma is encoded apart only if the word before it is all
    letters once normalised; a mark left by that would join the stop.
    """

    def __init__(self, path: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.letters = Tokenizer.from_file(path)
        self.letters.normalizer = None
        self.letters.pre_tokenizer = ByteLevel(add_prefix_space=False, use_regex=False)

    def whole(self, text: str) -> bytes:
        """The ids of a text encoded in one piece."""
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()

    def __missing__(self, word: str) -> bytes:
        if word[-1:] in (".", ",") and unicodedata.normalize("NFC", word[:-1]).lower().isalpha():
            ids = self[word[:-1]] + self[word[-1]]
        elif word.isascii() and word.isalpha():
            ids = np.array([token.id for token in self.model.tokenize(word.lower())], dtype="<u4").tobytes()
        elif word.isalpha() and word == word.lower() and unicodedata.is_normalized("NFC", word):
            ids = np.array(self.letters.encode(word, add_special_tokens=False).ids, dtype="<u4").tobytes()
        else:
            ids = self.whole(word)
        self[word] = ids
        return ids


class TextEncoder:
    """Encodes texts, remembering the ids of at most about ``max_words`` words."""

    def __init__(self, path: str, max_words: int = 1_000_000):
        self.words = WordIds(path)
        self.max_words = max_words

    def encode(self, text: str | None) -> bytes:
        """The ids of one text, four bytes each; null counts as empty."""
        if not text:
            return b""
        if any(mark in text for mark in SEPARATORS):
            return self.words.whole(text)
        if len(self.words) > self.max_words:
            self.words.clear()
        words = (text.lower() if text.isascii() else text).split()
        return b"".join(map(self.words.__getitem__, words))


_ENCODERS: dict[str, TextEncoder] = {}


def encoder(path: str) -> TextEncoder:
    """The worker process's encoder for a vocabulary file, kept between tasks."""
    if path not in _ENCODERS:
        _ENCODERS[path] = TextEncoder(path)
    return _ENCODERS[path]
