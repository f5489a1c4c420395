"""Token ids of texts under a byte-level BPE vocabulary."""

from __future__ import annotations

import base64
import os
from functools import lru_cache

import numpy as np
import tiktoken

# How text is split before merging; belongs to the vocabulary.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

# The vocabulary's only token that isn't merged from bytes; its id follows theirs.
END_OF_TEXT = "<|endoftext|>"


def vocabulary_path(folder: str | None = None) -> str:
    """The rank file in ``folder``, or in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@lru_cache(maxsize=2)
def encoding(path: str) -> tiktoken.Encoding:
    """The encoding of a rank file, loaded once per Python worker."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("byte_bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: len(ranks)})


def token_ids(text: str | None, path: str) -> np.ndarray:
    """Ids of ``text``; none for null.  A text that spells out ``END_OF_TEXT`` has its one id there."""
    return np.array(encoding(path).encode(text, allowed_special="all") if text else [], dtype="<u4")
