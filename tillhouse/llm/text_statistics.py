"""Byte- and word-level text features for any whitespace-delimited language, computed on executors."""

from __future__ import annotations

import string
from itertools import pairwise

import numpy as np
import pyarrow as pa

from tillhouse.llm import arrays, hashing

_PROSE_PUNCTUATION = ".,;:?'\"()-"
_BYTE_CLASSES = {
    "capitals": string.ascii_uppercase,
    "digits": string.digits,
    "spaces": string.whitespace,
    "line_ends": "\n",
    "prose_marks": _PROSE_PUNCTUATION,
    "symbols": set(string.punctuation) - set(_PROSE_PUNCTUATION),
}
_WORD_STATISTICS = (
    "log_words",
    "log_length",
    "short_words",
    "stutters",
    "top_word",
    "repeated_words",
    "repeated_pairs",
)
STATISTICS = (*_BYTE_CLASSES, *_WORD_STATISTICS)

_BYTE_CLASS_MATRIX = np.array(
    [[chr(byte) in chars for chars in _BYTE_CLASSES.values()] for byte in range(256)],
    float,
)
_WORD_BYTES = np.array([chr(byte) not in string.whitespace for byte in range(256)])
_SHORT_WORD_LENGTH = 3
# Smoothing terms added to the denominators so that very short texts don't produce extreme ratios.
_SPARE_BYTES, _SPARE_WORDS = 16, 2


def text_statistics(texts: pa.Array) -> np.ndarray:
    """Compute one row of ``STATISTICS`` per text, without truncation. Null and empty texts return zeros."""
    content, offsets = arrays.flatten_bytes(texts)
    class_counts = np.array(
        [
            np.bincount(content[start:stop], minlength=256) @ _BYTE_CLASS_MATRIX
            for start, stop in pairwise(offsets)
        ]
    )
    starts, lengths, word_offsets = hashing.find_word_spans(
        _WORD_BYTES[content], offsets
    )
    word_hashes = hashing.hash_spans(content, starts, lengths)
    word_stats = [
        _compute_word_statistics(word_hashes[start:stop], lengths[start:stop])
        for start, stop in pairwise(word_offsets)
    ]
    return np.hstack(
        [class_counts / (np.diff(offsets)[:, None] + _SPARE_BYTES), word_stats]
    )


def _compute_word_statistics(
    word_hashes: np.ndarray, lengths: np.ndarray
) -> list[float]:
    if not len(word_hashes):
        return [0.0] * len(_WORD_STATISTICS)
    frequencies = np.diff(
        arrays.find_run_starts(np.sort(word_hashes)), append=len(word_hashes)
    )
    bigram_hashes = np.sort(word_hashes[:-1] * hashing.GOLDEN_GAMMA + word_hashes[1:])
    counts = (
        np.count_nonzero(lengths <= _SHORT_WORD_LENGTH),
        np.count_nonzero(word_hashes[1:] == word_hashes[:-1]),
        frequencies.max() - 1,
        len(word_hashes) - len(frequencies),
        np.count_nonzero(bigram_hashes[1:] == bigram_hashes[:-1]),
    )
    ratios = [count / (len(word_hashes) + _SPARE_WORDS) for count in counts]
    return [
        np.log1p(len(word_hashes)),
        np.log1p(lengths.sum() / len(word_hashes)),
        *ratios,
    ]
