"""Fast encoders for the vocabularies of two public kinds of byte-pair tokenizers.

Both read a ``tokenizer.json`` and give the token ids that the ``tokenizers``
library gives with it. They run the merges in ``tiktoken``, which is several
times faster.
"""

from __future__ import annotations

import json
import re
from functools import lru_cache

import numpy as np
import regex
import tiktoken
from tokenizers import Tokenizer

# How the byte-level tokenizer splits text into words before merging.
BYTE_LEVEL_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# The same for the tokenizer that drops white space and marks word ends.
WORD_SPLIT = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
_WORD_END = "</w>"
# Characters that Python takes for white space and the tokenizer doesn't.
_SEPARATORS = "\x1c\x1d\x1e\x1f"
# Characters beyond plain European letters.
_UNUSUAL = r"[^\n!-~¡-įı-ňŊ-ž]"
# Longer words would take the merge loop long.
_LONG_WORD = 1000
_CACHED_WORDS = 500_000


def _byte_values() -> dict[str, int]:
    """The byte behind each character of a vocabulary entry: printable ones stand for themselves."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


def _special(model: dict) -> dict[str, int]:
    return {t["content"]: t["id"] for t in model["added_tokens"]}


@lru_cache(maxsize=2)
def byte_level_encoding(tokenizer_json: str) -> tiktoken.Encoding:
    """Encoding of a byte-level vocabulary, whose ids rank its merges."""
    model, value = json.loads(tokenizer_json), _byte_values()
    special = _special(model)
    ranks = {bytes(value[c] for c in token): i for token, i in model["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding("bytes", pat_str=BYTE_LEVEL_SPLIT, mergeable_ranks=ranks, special_tokens=special)


class WordEncoder:
    """Encoder of a vocabulary with word ends, for lower-cased text without white space.

    Words are encoded once and remembered. In the merge table a space stands
    for the end of a word. Words with rare characters or special tokens go
    through the ``tokenizers`` library itself.
    """

    def __init__(self, tokenizer_json: str) -> None:
        model, value = json.loads(tokenizer_json), _byte_values()
        special = _special(model)
        ranks = {}
        for token, i in model["model"]["vocab"].items():
            if token not in special:
                end = len(token) > len(_WORD_END) and token.endswith(_WORD_END)
                ranks[bytes(value[c] for c in token.removesuffix(_WORD_END if end else "")) + b" " * end] = i
        self._rare = re.compile("|".join([_UNUSUAL, *map(re.escape, special)]))
        self._merges = tiktoken.Encoding("words", pat_str=r"[^ \n]+ |\n", mergeable_ranks=ranks, special_tokens={})
        self._line_break = ranks[b"\n"]
        self._library = Tokenizer.from_str(tokenizer_json)
        self._library.no_truncation()
        self._library.no_padding()
        self._words: dict[str, bytes] = {}

    def _encode(self, text: str) -> bytes:
        return np.array(self._library.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()

    def _learn(self, words: list[str]) -> None:
        """Encode new words, all plain ones in one go with line breaks between them."""
        joined = "\n".join(words)
        if self._rare.search(joined) or max(map(len, words), default=0) > _LONG_WORD:
            rare = {word for word in words if len(word) > _LONG_WORD or self._rare.search(word)}
            self._words |= {word: self._encode(word) for word in rare}
            words = [word for word in words if word not in rare]
            joined = "\n".join(words)
        if words:
            ids = self._merges.encode_to_numpy(WORD_SPLIT.sub(r"\g<0> ", joined.lower())).astype("<u4")
            ends = (np.flatnonzero(ids == self._line_break) * 4).tolist()
            data, starts = ids.tobytes(), [0, *(end + 4 for end in ends)]
            pieces = (data[a:b] for a, b in zip(starts, [*ends, len(data)], strict=True))
            self._words.update(zip(words, pieces, strict=True))

    def encode(self, texts: list[str]) -> list[bytes]:
        """Token ids of each text as little-endian unsigned 32-bit numbers."""
        if len(self._words) > _CACHED_WORDS:
            self._words.clear()
        words = [None if any(c in text for c in _SEPARATORS) else text.split() for text in texts]
        self._learn(list(set().union(*filter(None, words)).difference(self._words)))
        known = self._words.__getitem__
        return [self._encode(t) if w is None else b"".join(map(known, w)) for t, w in zip(texts, words, strict=True)]


@lru_cache(maxsize=2)
def word_encoder(tokenizer_json: str) -> WordEncoder:
    return WordEncoder(tokenizer_json)
