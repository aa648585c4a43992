"""Token ids of texts by a byte-level vocabulary."""

from __future__ import annotations

import base64
import json
from functools import cached_property

import numpy as np
import tiktoken
from tokenizers import Tokenizer

# Splits words as the vocabulary was made for.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_bpe(ranks: bytes) -> tiktoken.Encoding:
    """The byte-level tokenizer of a file of ranks, with its one special token."""
    merges = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("byte_bpe", pat_str=PATTERN, mergeable_ranks=merges, special_tokens={"<|endoftext|>": len(merges)})


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a vocabulary file: visible ones for themselves, the rest from U+0100 on."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(0x100 + i): b for i, b in enumerate(hidden)}


class ByteEncoder:
    """Encodes texts as the ``tokenizers`` library does with the given vocabulary file.

    ``tiktoken`` gives the same ids several times as fast, but refuses texts with
    very long runs of white space.  The library itself encodes those.
    """

    def __init__(self, vocabulary: bytes):
        self.vocabulary = vocabulary
        described, letters = json.loads(vocabulary), byte_letters()
        special = {t["content"]: t["id"] for t in described["added_tokens"]}
        ranks = {bytes(letters[c] for c in token): i for token, i in described["model"]["vocab"].items() if token not in special}
        self.quick = tiktoken.Encoding("byte_bpe", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=special)

    @cached_property
    def patient(self) -> Tokenizer:
        return Tokenizer.from_buffer(self.vocabulary)

    def __call__(self, text: str) -> np.ndarray:
        try:
            return self.quick.encode_to_numpy(text, allowed_special="all")
        except ValueError:
            return np.array(self.patient.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.uint32)
