"""Executor-side SentencePiece wrapper for encoding whole texts or individual chunks.

The state at a chunk boundary is the piece that covers the first character after it. A unigram model
allows every state transition, and its encoding is the path with the highest total score. For BPE, a
piece sequence is the encoding if and only if every adjacent pair is the BPE encoding of its own
text (Berglund and van der Merwe, 2023). All other transitions score negative infinity, so the best
path again matches the model's own encoding.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from functools import cache, cached_property, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from tillhouse.llm import arrays
from tillhouse.llm.vocabulary import WordEncoder

SPACE_MARK = "▁"
# Appending this protobuf message to a model disables its normalizer: no character map, dummy prefix
# or whitespace trimming. Fragments of already normalized text are then encoded as is.
_WITHOUT_NORMALIZER = b"\x1a\x06\x12\x00\x18\x00\x20\x00"
_WORD_START = re.compile(f"(?<=[^{SPACE_MARK}]){SPACE_MARK}")
_MARK_BYTES = SPACE_MARK.encode()

Span = tuple[int, int]
SpanEncoder = Callable[[int, int], list[int]]


class Chunk(NamedTuple):
    """The slice ``text[start:stop]``. ``text`` overlaps each adjacent chunk by up to the maximum piece length."""

    text: str
    start: int
    stop: int


class PieceModel:
    """A BPE or unigram model. Byte fallback is required so that any text can be encoded."""

    def __init__(self, model_proto: bytes) -> None:
        self._whole = processor = SentencePieceProcessor(model_proto=model_proto)
        self._fragments = SentencePieceProcessor(
            model_proto=model_proto + _WITHOUT_NORMALIZER
        )
        if not processor.is_byte(processor.piece_to_id("<0xFF>")):
            raise ValueError(
                "The model has no byte fallback, so it would lose the characters that it doesn't know"
            )
        ids = list(range(processor.get_piece_size()))
        self._pieces = processor.id_to_piece(ids)
        self._scores = np.array(processor.get_score(ids))
        self._known = set(self._pieces)
        self.longest = max(map(len, self._pieces))
        self._keeps_to_words = not any(map(_WORD_START.search, self._pieces))
        self._adds_space = processor.normalize("a").startswith(SPACE_MARK)
        self._merges = not _supports_nbest_encoding(processor)
        self._words = WordEncoder(self._fragments.encode)

    def encode(self, texts: pa.Array) -> pa.Array:
        """Normalize whole texts and encode them as token ids."""
        return self._encode_normalized(
            [
                self._whole.normalize(text)
                for text in texts.to_numpy(zero_copy_only=False)
            ]
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token ids to bytes, removing the dummy prefix space added by the model."""
        ids, offsets = arrays.flatten_lists(id_lists)
        content, piece_offsets = arrays.flatten_bytes(self._spellings.take(ids))
        offsets = piece_offsets[offsets]
        text_starts = offsets[:-1][np.diff(offsets) > 0]
        first_pieces = (
            self._pieces[piece_id]
            for piece_id in ids[
                np.searchsorted(piece_offsets, text_starts, "right") - 1
            ]
        )
        prefix_indices = text_starts[
            np.array(
                [self._adds_space and piece[0] == SPACE_MARK for piece in first_pieces],
                bool,
            )
        ]
        return arrays.to_binary_array(
            np.delete(content, prefix_indices),
            offsets - np.searchsorted(prefix_indices, offsets),
        )

    def chunks(self, text: bytes, length: int) -> list[Chunk]:
        """Normalize the text and split it into one or more chunks, increasing ``length`` if needed to fit two pieces."""
        text = self._whole.normalize(text).decode()
        length = max(length, 2 * self.longest)
        chunks = []
        for start in range(0, max(len(text), 1), length):
            overlap_start = max(start - self.longest, 0)
            stop = min(start + length, len(text))
            chunks.append(
                Chunk(
                    text[overlap_start : stop + self.longest],
                    start - overlap_start,
                    stop - overlap_start,
                )
            )
        return chunks

    def transfer_matrix(self, chunk: Chunk) -> np.ndarray:
        """Compute the chunk's best score from each entry state to each exit state, up to an additive constant."""
        text, start, stop = self._without_middle(chunk)
        encode_span = cache(lambda begin, end: self._fragments.encode(text[begin:end]))
        if self._merges:
            encode_span = cache(partial(self._with_other_ending, encode_span, stop))
        score_span = cache(
            lambda begin, end: self._scores[encode_span(begin, end)].sum()
        )

        def is_valid_transition(entry_span: Span, exit_span: Span) -> bool:
            prefix = encode_span(*entry_span)
            ids = encode_span(entry_span[0], exit_span[1])
            suffix = encode_span(*exit_span)
            return (
                ids[: len(prefix)] == prefix and ids[len(ids) - len(suffix) :] == suffix
            )

        entry_spans = self._states(text, start)
        exit_spans = self._states(text, stop)
        return np.array(
            [
                [
                    (
                        score_span(a[0], b[0])
                        if not self._merges or is_valid_transition(a, b)
                        else -np.inf
                    )
                    for b in exit_spans
                ]
                for a in entry_spans
            ]
        )

    def trace(
        self, chunks: list[Chunk], entry_states: list[int], exit_states: list[int]
    ) -> pa.Array:
        """Encode each chunk from its entry state's piece up to, but excluding, its exit state's piece."""
        fragments = [
            text[
                self._states(text, start)[entry_state][0] : self._states(text, stop)[
                    exit_state
                ][0]
            ].encode()
            for (text, start, stop), entry_state, exit_state in zip(
                chunks, entry_states, exit_states
            )
        ]
        return self._encode_normalized(fragments)

    def _with_other_ending(
        self, encode_span: SpanEncoder, stop: int, begin: int, end: int
    ) -> list[int]:
        """BPE-encode ``begin:end``, reusing the cached encoding up to the nearby ``stop`` if only the suffix differs.

        Two encodings that overlap in a piece can be spliced into the encoding of the combined span.
        """
        for split in range(
            max(begin, stop - 4 * self.longest), min(end, stop - 3 * self.longest)
        ):
            cached_ids = encode_span(begin, stop)
            old_suffix = encode_span(split, stop)
            if (
                cached_ids[-len(old_suffix) :] == old_suffix
                and encode_span(split, end)[0] == old_suffix[0]
            ):
                return cached_ids[: -len(old_suffix)] + encode_span(split, end)
        return encode_span(begin, end)

    def _states(self, text: str, pos: int) -> list[Span]:
        """Return the spans of all pieces that can cover ``pos``, or a single empty span at either end of the text."""
        if pos in (0, len(text)):
            return [(pos, pos)]
        starts = range(max(pos - self.longest + 1, 0), pos + 1)
        spans = (
            (start, stop)
            for start in starts
            for stop in range(pos + 1, min(start + self.longest, len(text)) + 1)
        )
        return [
            (start, stop)
            for start, stop in spans
            if stop - start == 1 or text[start:stop] in self._known
        ]

    def _without_middle(self, chunk: Chunk) -> Chunk:
        """Drop the whole words in the chunk's interior, since every path encodes them identically."""
        text, start, stop = chunk
        word_starts = [
            match.start()
            for match in _WORD_START.finditer(
                text, start + self.longest, stop - self.longest
            )
        ]
        if not word_starts or not self._keeps_to_words:
            return chunk
        return Chunk(
            text[: word_starts[0]] + text[word_starts[-1] :],
            start,
            stop - (word_starts[-1] - word_starts[0]),
        )

    def _encode_normalized(self, texts: list[bytes]) -> pa.Array:
        content, offsets = arrays.flatten_bytes(pa.array(texts, pa.binary()))
        mark_offsets = np.flatnonzero(
            (content[:-2] == _MARK_BYTES[0]) & self._keeps_to_words
        )
        mark_offsets = mark_offsets[
            (content[mark_offsets + 1] == _MARK_BYTES[1])
            & (content[mark_offsets + 2] == _MARK_BYTES[2])
        ]
        word_starts = mark_offsets[
            np.diff(mark_offsets, prepend=-1 - len(_MARK_BYTES)) > len(_MARK_BYTES)
        ]
        return arrays.to_list_array(*self._words.encode(content, offsets, word_starts))

    @cached_property
    def _spellings(self) -> pa.Array:
        return pa.array(
            [self._spelling(*id_and_piece) for id_and_piece in enumerate(self._pieces)],
            pa.binary(),
        )

    def _spelling(self, piece_id: int, piece: str) -> bytes:
        if self._whole.is_byte(piece_id):
            return bytes([int(piece[1:-1], 16)])
        if self._whole.is_control(piece_id) or self._whole.is_unknown(piece_id):
            return self._whole.decode([piece_id]).encode()
        return piece.replace(SPACE_MARK, " ").encode()


def _supports_nbest_encoding(processor: SentencePieceProcessor) -> bool:
    """Return whether the model supports n-best encoding, which only unigram models do."""
    try:
        return bool(processor.nbest_encode_as_ids("a", 2))
    except RuntimeError:
        return False
