"""Byte-level BPE token ids, with the bytes that each token covers."""

from __future__ import annotations

import json
import os
from functools import lru_cache

import numpy as np
import tiktoken

VOCABULARY = "byte_bpe_50k.json"
_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Longer texts are encoded in pieces, cut where no token can reach across.
_PIECE_CHARS = 1_000_000


def tokenizer_path(path: str | None = None) -> str:
    """``path``, or the default vocabulary in the folder that TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def _byte_of_symbol() -> dict[str, int]:
    """The byte that each symbol of a byte-level vocabulary file stands for.

    Printable Latin-1 characters stand for themselves; the rest follow from U+0100 on.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(others)}


class ByteTokenizer:
    """Token ids of whole texts under a byte-level BPE vocabulary file (tokenizers' JSON).

    The vocabulary must list its tokens in merge order, so that ids are ranks; special
    tokens written in a text become their ids, as they do when the file is loaded by
    its own library.
    """

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        symbol = _byte_of_symbol()
        ranks = {bytes(map(symbol.__getitem__, token)): i for token, i in spec["model"]["vocab"].items() if token not in special}
        self._encoding = tiktoken.Encoding("bytes", pat_str=_PATTERN, mergeable_ranks=ranks, special_tokens=special)
        self.lengths = np.zeros(max([*ranks.values(), *special.values()]) + 1, dtype=np.int64)
        for token, i in [*ranks.items(), *((t.encode(), i) for t, i in special.items())]:
            self.lengths[i] = len(token)

    def encode(self, text: str | None) -> np.ndarray:
        """The ids of a text; none for a null or empty one."""
        text, ids, start = text or "", [], 0
        while len(text) - start > _PIECE_CHARS:
            end = start + _PIECE_CHARS
            # A line break between two letters always separates tokens.
            while end < len(text) and not (text[end] == "\n" and text[end - 1].isalpha() and text[end + 1 : end + 2].isalpha()):
                end += 1
            ids.append(self._encode(text[start:end]))
            start = end
        return np.concatenate([*ids, self._encode(text[start:])])

    def _encode(self, text: str) -> np.ndarray:
        return np.array(self._encoding.encode(text, allowed_special="all"), dtype=np.uint32)


@lru_cache(maxsize=2)
def load_tokenizer(path: str) -> ByteTokenizer:
    return ByteTokenizer(path)
