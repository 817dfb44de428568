"""Pack token ids into fixed-length training sequences, splitting only documents that exceed the context length."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import monotonically_increasing_id
from pyspark.sql.pandas.types import from_arrow_schema

from tillhouse.llm import arrays
from tillhouse.llm.best_fit import best_fit_decreasing
from tillhouse.llm.byte_bpe import ByteBpe
from tillhouse.llm.corpus import doc_id, read_documents, text_bytes
from tillhouse.llm.vocabulary import read_vocabulary
from tillhouse.operators.frames import spread
from tillhouse.workspace import make_scratch_path

CONTEXT_LENGTH = 2_048
POOL_TOKENS = 4_000_000
RANKS_FILE = "byte_bpe_50k.tiktoken"

_SEQUENCES_SCHEMA = pa.schema(
    {
        "n_tokens": pa.int32(),
        "dtype": pa.string(),
        "input_ids": pa.binary(),
        "position_ids": pa.binary(),
        "cu_seqlens": pa.list_(pa.int32()),
        "doc_ids": pa.list_(pa.int64()),
        "doc_offsets": pa.list_(pa.int64()),
    }
)


class _Segment(NamedTuple):
    doc_id: int | None
    offset: int
    ids: np.ndarray


def pack_tokens(
    docs: DataFrame,
    context: int = CONTEXT_LENGTH,
    ranks_path: str | None = None,
    pool_tokens: int = POOL_TOKENS,
) -> DataFrame:
    """Tokenize documents and pack them into one row per ``context``-token sequence using best-fit decreasing.

    Each document ends with an end-of-text token. Documents longer than ``context`` are split into full
    segments plus a remainder, so no tokens are dropped. Each task packs its input in buffers of about
    ``pool_tokens`` tokens, which bounds memory and avoids shuffling large tables. Output columns:

    - ``sequence_id``, unique but not consecutive, and ``n_tokens``, the token count excluding padding;
    - ``input_ids`` and ``position_ids``, each a binary array of ``context`` values of NumPy type
      ``dtype``. Positions reset for each segment. Padding uses the end-of-text token with position 0;
    - ``cu_seqlens``, cumulative segment lengths starting at 0, as expected by variable-length attention;
    - ``doc_ids`` and ``doc_offsets``, each segment's document id and token offset within that document.

    Null or empty text produces a single end-of-text token. Null ids and duplicate rows are preserved.
    Segments of equal length are packed in input order. Other columns are ignored.
    """
    if context < 1:
        raise ValueError("A sequence must hold at least one id")
    ranks = docs.sparkSession.sparkContext.broadcast(
        read_vocabulary(docs.sparkSession, ranks_path, RANKS_FILE)
    )
    pack = partial(_pack_batches, ranks=ranks, context=context, pool_tokens=pool_tokens)
    packed = (
        spread(docs)
        .select(doc_id(), text_bytes().alias("text"))
        .mapInArrow(pack, from_arrow_schema(_SEQUENCES_SCHEMA))
    )
    return packed.select(monotonically_increasing_id().alias("sequence_id"), "*")


def write_packed(packed: DataFrame, path: str) -> DataFrame:
    """Write sequences to a new path as Parquet and read them back."""
    packed.write.parquet(path)
    return packed.sparkSession.read.schema(packed.schema).parquet(path)


def as_matrix(
    sequences: pa.Table | pa.RecordBatch, column: str = "input_ids"
) -> np.ndarray:
    """Return token or position ids as a matrix with one row per sequence, for training loops that read with PyArrow."""
    content, _ = arrays.flatten_bytes(sequences[column])
    return content.view(sequences["dtype"][0].as_py()).reshape(sequences.num_rows, -1)


def packed_sequences(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Write all documents as packed sequences of 2,048 token ids and return the written data."""
    return write_packed(
        pack_tokens(read_documents(spark, data_dir)),
        output_path or make_scratch_path(spark, "sequences"),
    )


def _pack_batches(
    batches: Iterator[pa.RecordBatch], ranks: Broadcast, context: int, pool_tokens: int
) -> Iterator[pa.RecordBatch]:
    tokenizer = ByteBpe(ranks.value)
    buffer, token_count = [], 0
    for segment in _tokenize_to_segments(batches, tokenizer, context):
        buffer.append(segment)
        token_count += len(segment.ids)
        if token_count >= pool_tokens:
            yield _build_sequence_batch(buffer, context, tokenizer.end_of_text)
            buffer, token_count = [], 0
    if buffer:
        yield _build_sequence_batch(buffer, context, tokenizer.end_of_text)


def _tokenize_to_segments(
    batches: Iterator[pa.RecordBatch], tokenizer: ByteBpe, context: int
) -> Iterator[_Segment]:
    for batch in arrays.split_batches(batches, "text"):
        ids, offsets = tokenizer.encode(batch["text"])
        ids = np.insert(ids, offsets[1:], tokenizer.end_of_text)
        offsets = offsets + np.arange(len(offsets))
        for document_id, (start, stop) in zip(
            batch["doc_id"].to_pylist(), pairwise(offsets.tolist())
        ):
            for segment_start in range(start, stop, context):
                yield _Segment(
                    document_id,
                    segment_start - start,
                    ids[segment_start : min(segment_start + context, stop)],
                )


def _build_sequence_batch(
    buffer: Sequence[_Segment], context: int, pad_token_id: int
) -> pa.RecordBatch:
    bins = best_fit_decreasing([len(segment.ids) for segment in buffer], context)
    sequences = [[buffer[i] for i in indices] for indices in bins]
    dtype = np.min_scalar_type(max(pad_token_id, context)).newbyteorder("<")
    input_ids = np.full((len(sequences), context), pad_token_id, dtype)
    position_ids = np.zeros((len(sequences), context), dtype)
    positions = np.arange(context, dtype=dtype)
    cu_seqlens = [[0] for _ in sequences]
    for row, (segments, ends) in enumerate(zip(sequences, cu_seqlens)):
        for segment in segments:
            span = slice(ends[-1], ends[-1] + len(segment.ids))
            input_ids[row, span], position_ids[row, span] = (
                segment.ids,
                positions[: len(segment.ids)],
            )
            ends.append(span.stop)
    offsets = np.arange(len(sequences) + 1) * context
    columns = [
        [ends[-1] for ends in cu_seqlens],
        [dtype.str] * len(sequences),
        arrays.to_binary_array(input_ids.ravel(), offsets),
        arrays.to_binary_array(position_ids.ravel(), offsets),
        cu_seqlens,
        [[segment.doc_id for segment in segments] for segments in sequences],
        [[segment.offset for segment in segments] for segments in sequences],
    ]
    return pa.record_batch(columns, schema=_SEQUENCES_SCHEMA)
