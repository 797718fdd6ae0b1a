"""Byte-level BPE with the ids that the ``tokenizers`` library gives for the same file."""

from __future__ import annotations

import json
import os
from functools import lru_cache

import numpy as np
import tiktoken
from tokenizers import Tokenizer

VOCABULARY = "byte_bpe_50k.json"

# How byte-level BPE splits a text before merging: contractions, letters, numbers, other signs, white space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def vocabulary_path(folder: str | None = None) -> str:
    """Path of the vocabulary in ``folder``, by default the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY)


def _byte_of_sign() -> dict[str, int]:
    """Vocabulary files spell bytes as printable signs; the others follow from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(0x100 + i): b for i, b in enumerate(others)}


@lru_cache(maxsize=1)
def _tokenizer(path: str) -> Tokenizer:
    return Tokenizer.from_file(path)


class Bpe:
    """Encodes text to ids and back; strings of special tokens in a text become their ids."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        sign = _byte_of_sign()
        ranks = {bytes(sign[c] for c in token): i for token, i in spec["model"]["vocab"].items()
                 if token not in special}
        self._path = path
        self._bpe = tiktoken.Encoding("byte-bpe", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)

    def encode(self, text: str) -> np.ndarray:
        try:
            return self._bpe.encode_to_numpy(text, allowed_special="all", disallowed_special=())
        except ValueError:  # its split pattern runs out of stack on very long runs of white space
            return np.array(_tokenizer(self._path).encode(text, add_special_tokens=False).ids, np.uint32)

    def decode(self, ids: np.ndarray) -> str:
        return self._bpe.decode_bytes(ids.tolist()).decode("utf-8", errors="replace")


@lru_cache(maxsize=2)
def load_bpe(path: str) -> Bpe:
    """The tokenizer of a vocabulary file, loaded once in each Python process."""
    return Bpe(path)
