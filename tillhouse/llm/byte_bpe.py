"""Executor-side byte-level BPE tokenization from a merge ranks file. Any text can be encoded losslessly."""

from __future__ import annotations

import base64
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
import tiktoken

from tillhouse.llm import arrays
from tillhouse.llm.vocabulary import WordEncoder

# Pre-tokenization pattern expected by the public ranks files.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# tiktoken's pre-tokenizer overflows its stack on very long runs of whitespace.
_MAX_TIKTOKEN_LENGTH = 100_000
_SPACE = ord(" ")
_VISIBLE_ASCII = np.array([_SPACE < byte < 127 for byte in range(256)])


def load_encoding(ranks_file: bytes, pattern: str = SPLIT_PATTERN) -> tiktoken.Encoding:
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, ranks_file.splitlines())
    }
    return tiktoken.Encoding(
        "ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


class ByteBpe:
    """Byte-level BPE tokenizer. ``end_of_text`` is the first token id after the vocabulary; no text encodes to it."""

    def __init__(self, ranks_file: bytes) -> None:
        encoding = load_encoding(ranks_file)
        get_unsplit_encoding = cache(lambda: load_encoding(ranks_file, "(?s).+"))

        def encode_word(word: bytes) -> list[int]:
            text = word.decode(errors="replace")
            if len(text) <= _MAX_TIKTOKEN_LENGTH:
                return encoding.encode_ordinary(text)
            return list(
                chain.from_iterable(
                    map(
                        get_unsplit_encoding().encode_ordinary,
                        regex.findall(SPLIT_PATTERN, text),
                    )
                )
            )

        self.end_of_text = encoding.n_vocab
        self._words = WordEncoder(encode_word)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Tokenize ``texts`` and return the flat token ids and their offsets."""
        content, offsets = arrays.flatten_bytes(texts)
        # The pattern always splits before a space that has a visible character on either side.
        spaces = np.flatnonzero(content == _SPACE)
        next_is_visible = _VISIBLE_ASCII[
            content.take(spaces + 1, mode="clip")
        ] & ~np.isin(spaces + 1, offsets, kind="table")
        return self._words.encode(
            content,
            offsets,
            spaces[next_is_visible | _VISIBLE_ASCII[content[spaces - 1]]],
        )
