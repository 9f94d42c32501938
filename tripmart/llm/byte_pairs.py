"""Byte-level BPE token ids from a tokenizer's JSON file."""

from __future__ import annotations

import json
from functools import cache

import tiktoken

#: How this family of tokenizers splits a text before merging bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _byte_of_letter() -> dict[str, int]:
    """The byte that each letter of the vocabulary stands for: printable ones themselves, others from 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


@cache
def load(path: str) -> tiktoken.Encoding:
    """The tokenizer stored at ``path``, loaded once per process.

    Strings of its special tokens count as those tokens wherever they stand.
    """
    with open(path, encoding="utf-8") as f:
        spec = json.load(f)
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    of = _byte_of_letter()
    ranks = {bytes(of[c] for c in piece): i for piece, i in spec["model"]["vocab"].items() if piece not in special}
    return tiktoken.Encoding(path, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=special)


def encode(path: str, text: str) -> list[int]:
    """Token ids of one text, with no token added."""
    return load(path).encode(text, allowed_special="all") if text else []
