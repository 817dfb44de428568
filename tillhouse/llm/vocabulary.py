"""Shared tokenizer utilities: vocabulary loading and cached word encoding."""

from __future__ import annotations

import os
from array import array
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from tillhouse.llm import arrays
from tillhouse.storage import Folder

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
_REMEMBERED_WORDS = 400_000
_LONGEST_REMEMBERED = 64


def read_vocabulary(spark: SparkSession, path: str | None, default_name: str) -> bytes:
    """Read a tokenizer file from ``path``, defaulting to ``default_name`` under ``TOKENIZER_DIR``.

    Paths with a URI scheme are read through Spark's file systems; other paths are local to the
    submitting machine. The content is shipped to executors with the job.
    """
    if not path and TOKENIZER_DIR_ENV_VAR not in os.environ:
        raise ValueError(
            f"Name the tokenizer's file, or set {TOKENIZER_DIR_ENV_VAR} to a folder that holds {default_name}"
        )
    path = path or os.path.join(os.environ[TOKENIZER_DIR_ENV_VAR], default_name)
    folder, _, file_name = (
        path if "://" in path else f"file://{os.path.abspath(path)}"
    ).rpartition("/")
    return bytes(Folder(spark, f"{folder}/").read(file_name))


class WordEncoder(dict[bytes, bytes]):
    """Encode texts word by word using a bounded cache. Tokens never span word boundaries."""

    def __init__(self, encode_word: Callable[[bytes], list[int]]) -> None:
        super().__init__()
        self._encode_word = encode_word

    def __missing__(self, word: bytes) -> bytes:
        token_ids = array("i", self._encode_word(word)).tobytes()
        if len(self) >= _REMEMBERED_WORDS:
            self.clear()
        if len(word) <= _LONGEST_REMEMBERED:
            self[word] = token_ids
        return token_ids

    def encode(
        self, content: np.ndarray, offsets: np.ndarray, word_starts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Split the texts at ``word_starts`` and return their token ids with per-text offsets."""
        is_boundary = np.zeros(len(content) + 1, bool)
        is_boundary[word_starts] = is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = arrays.to_binary_array(content, boundaries).dictionary_encode()
        encoded = pa.array(
            list(
                map(self.__getitem__, words.dictionary.to_numpy(zero_copy_only=False))
            ),
            pa.binary(),
        )
        token_ids, byte_offsets = arrays.flatten_bytes(encoded.take(words.indices))
        return (
            token_ids.view(np.int32),
            byte_offsets[np.searchsorted(boundaries, offsets)] // np.int32().itemsize,
        )
