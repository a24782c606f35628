"""Byte-level BPE vocabulary, with encoders for single words and full texts."""

import base64
import heapq
import os
import re
from array import array
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import regex
import tiktoken

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
MULTILINGUAL_VOCAB_FILE = "byte_bpe_multi_50k.tiktoken"

# The pre-tokenizer pattern that the public byte-level rank files were trained with.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_WORD_CACHE_SIZE = 1 << 17
_SAFE_PIECE_CHARS = 1 << 14


@dataclass(frozen=True)
class Vocabulary:
    """BPE merge ranks, which also serve as token ids, and the pre-tokenizer pattern."""

    ranks: Mapping[bytes, int]
    pattern: str = SPLIT_PATTERN

    def __post_init__(self) -> None:
        if not all(bytes([byte]) in self.ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for every single byte"
            )

    def token_bytes(self) -> list[bytes | None]:
        """Return token bytes indexed by id, with None for unused ids."""
        tokens = {rank: token for token, rank in self.ranks.items()}
        return [tokens.get(rank) for rank in range(max(tokens) + 1)]


def read_vocabulary(
    name: str = MULTILINGUAL_VOCAB_FILE, folder: str | None = None
) -> Vocabulary:
    """Read a file of ``base64-token rank`` lines from ``folder``, by default ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get(TOKENIZER_DIR_ENV_VAR)
    if not folder:
        raise ValueError(
            f"pass the folder of the vocabulary files, or set {TOKENIZER_DIR_ENV_VAR}"
        )
    entries = (
        line.split() for line in Path(folder, name).read_bytes().splitlines() if line
    )
    return Vocabulary({base64.b64decode(token): int(rank) for token, rank in entries})


def merge_word(word: bytes, ranks: Mapping[bytes, int]) -> list[int]:
    """Encode a word by repeatedly merging the lowest-ranked adjacent pair, leftmost first.

    A heap of candidate merges keeps this O(n log n), even for a word of a million bytes.
    """
    if word in ranks:
        return [ranks[word]]
    size = len(word)
    # ends[i] is the end offset of the token starting at i, or 0 once merged into its predecessor.
    ends = list(range(1, size + 2))
    prev_starts = list(range(-1, size))
    merge_heap = [
        (rank, pos, pos + 1, pos + 2)
        for pos in range(size - 1)
        if (rank := ranks.get(word[pos : pos + 2])) is not None
    ]
    heapq.heapify(merge_heap)
    while merge_heap:
        _, start, middle, end = heapq.heappop(merge_heap)
        if ends[start] != middle or ends[middle] != end:
            continue
        ends[start], ends[middle], prev_starts[end] = end, 0, start
        if start and (rank := ranks.get(word[prev_starts[start] : end])) is not None:
            heapq.heappush(merge_heap, (rank, prev_starts[start], start, end))
        if end < size and (rank := ranks.get(word[start : ends[end]])) is not None:
            heapq.heappush(merge_heap, (rank, start, end, ends[end]))
    return [ranks[word[start:end]] for start, end in enumerate(ends[:size]) if end]


def make_text_encoder(
    ranks: Mapping[bytes, int], pattern: str, special_tokens: Sequence[str]
) -> Callable[[str], np.ndarray]:
    """Build a text encoder. Each of ``special_tokens`` is a single token with the next free id.

    tiktoken is several times faster than ``merge_word``, but its regex engine overflows on very
    long runs of one character class. Long segments between special tokens therefore fall back to
    ``merge_word``, which produces the same ids.
    """
    special_ids = {
        text: n for n, text in enumerate(special_tokens, start=max(ranks.values()) + 1)
    }
    longest_first = sorted(special_tokens, key=len, reverse=True)
    split_on_special_tokens = re.compile(
        f"({'|'.join(map(re.escape, longest_first))})"
    ).split
    pre_tokenize = regex.compile(pattern).findall
    encode_word = lru_cache(_WORD_CACHE_SIZE)(
        lambda word: merge_word(word.encode(), ranks)
    )
    encoding = tiktoken.Encoding(
        "texts", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )

    def encode(text: str) -> np.ndarray:
        ids = array("i")
        for piece in filter(None, split_on_special_tokens(text)):
            if piece in special_ids:
                ids.append(special_ids[piece])
            elif len(piece) <= _SAFE_PIECE_CHARS:
                ids.frombytes(
                    encoding.encode_to_numpy(piece, disallowed_special=()).tobytes()
                )
            else:
                ids.extend(chain.from_iterable(map(encode_word, pre_tokenize(piece))))
        return np.frombuffer(ids, np.int32)

    return encode
