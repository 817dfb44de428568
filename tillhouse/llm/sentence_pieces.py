"""SentencePiece encoding and decoding, with large documents parallelised across tasks."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import chain

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    flatten,
    make_valid_utf8,
    monotonically_increasing_id,
    octet_length,
    size,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tillhouse.llm import arrays, max_plus
from tillhouse.llm.corpus import doc_id, read_documents, text_bytes
from tillhouse.llm.piece_model import Chunk, PieceModel
from tillhouse.llm.vocabulary import read_vocabulary
from tillhouse.operators.frames import spread
from tillhouse.workspace import materialize_with_metrics

MODEL_FILE = "piece_bpe_32k.model"
LARGE_TEXT_BYTES = 1 << 15
CHUNK_CHARACTERS = 1 << 13

_CHUNKS_SCHEMA = pa.schema(
    {
        "chain": pa.int64(),
        "doc_id": pa.int64(),
        "text_hash": pa.int64(),
        "link": pa.int64(),
        "text": pa.string(),
        "start": pa.int64(),
        "stop": pa.int64(),
    }
)


class SentencePieces:
    """SentencePiece tokenizer backed by a broadcast model file, read from ``TOKENIZER_DIR`` by default."""

    def __init__(self, spark: SparkSession, model_path: str | None = None) -> None:
        self._shared = spark.sparkContext.broadcast(
            read_vocabulary(spark, model_path, MODEL_FILE)
        )

    def encode(
        self,
        docs: DataFrame,
        giant_bytes: int = LARGE_TEXT_BYTES,
        chunk_characters: int = CHUNK_CHARACTERS,
        fan_in: int = max_plus.FAN_IN,
        decoded: bool = False,
    ) -> DataFrame:
        """Return ``doc_id``, ``text_hash`` and ``token_ids`` for each row, matching the model's native output.

        Texts larger than ``giant_bytes`` are split into chunks at arbitrary character boundaries. Each
        chunk yields a transfer matrix of scores between its entry and exit states. A max-plus scan
        resolves those states, then each chunk is backtracked independently. Smaller texts are encoded
        as a single chunk in the task that reads them. The size parameters never affect the token ids.
        Set ``decoded`` to add a ``decoded`` text column, which is cheaper than calling ``decode`` afterwards.

        Null and empty texts produce no tokens, and invalid UTF-8 is read as U+FFFD. Rows with null ids
        and duplicate rows are preserved. Other columns are ignored.
        """
        texts_df = spread(docs).select(
            doc_id(),
            xxhash64(text_bytes()).alias("text_hash"),
            text_bytes().alias("text"),
        )
        is_large = octet_length("text") > giant_bytes
        small_df = texts_df.filter(~is_large)
        encoded_large_df = self._scan(
            texts_df.filter(is_large), chunk_characters, fan_in
        )
        schema = _schema_with_token_ids(small_df.drop("text"))
        if decoded:
            schema = f"{schema}, decoded string"
            encoded_large_df = encoded_large_df.withColumn(
                "decoded", self.decode("token_ids")
            )
        encoded_small_df = small_df.mapInArrow(
            partial(_encode_whole_texts, shared=self._shared, decoded=decoded), schema
        )
        return encoded_small_df.unionByName(encoded_large_df)

    def decode(self, token_ids: Column | str) -> Column:
        """Decode an array of token ids to text. A null array decodes to an empty string.

        The round trip is lossless, except that SentencePiece treats U+2581 as a space.
        """
        model_broadcast = self._shared

        @arrow_udf("binary")
        def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            model = PieceModel(model_broadcast.value)
            for ids in batches:
                ranges = arrays.split_ranges_by_size(
                    arrays.get_lengths(ids), arrays.SLICE_LENGTH
                )
                yield pa.concat_arrays(
                    [model.decode(ids[start:stop]) for start, stop in ranges]
                )

        return make_valid_utf8(decode_batches(token_ids).cast("string"))

    def _scan(self, texts_df: DataFrame, length: int, fan_in: int) -> DataFrame:
        indexed_df = texts_df.withColumn("chain", monotonically_increasing_id())
        split_df = indexed_df.mapInArrow(
            partial(_split_into_chunks, shared=self._shared, length=length),
            from_arrow_schema(_CHUNKS_SCHEMA),
        )
        chunks_df, metrics = materialize_with_metrics(
            split_df, "chunks", last=F.max("link")
        )
        # Distribute each document's chunks across tasks. The join with their states reuses this partitioning.
        chunks_df = chunks_df.repartition("chain", "link")
        matrices_df = chunks_df.mapInArrow(
            partial(_compute_transfer_matrices, shared=self._shared),
            "chain bigint, link bigint, matrix array<array<double>>",
        )
        resolved_df = chunks_df.join(
            max_plus.resolve_chains(matrices_df, (metrics["last"] or 0) + 1, fan_in),
            ["chain", "link"],
        )
        tokens_df = resolved_df.mapInArrow(
            partial(_backtrack_token_ids, shared=self._shared),
            _schema_with_token_ids(chunks_df.drop(*Chunk._fields)),
        )
        sorted_chunks = sort_array(collect_list(struct("link", "token_ids")))
        encoded_df = tokens_df.groupBy("chain", "doc_id", "text_hash").agg(
            flatten(sorted_chunks["token_ids"]).alias("token_ids")
        )
        return encoded_df.drop("chain")


def encode_and_verify(docs: DataFrame, model_path: str | None = None) -> DataFrame:
    """Return ``doc_id``, ``token_ids``, ``n_tokens`` and ``round_trip`` (whether decoding restores the text)."""
    encoded_df = SentencePieces(docs.sparkSession, model_path).encode(
        docs, decoded=True
    )
    return encoded_df.select(
        "doc_id",
        "token_ids",
        size("token_ids").cast("bigint").alias("n_tokens"),
        (xxhash64("decoded") == col("text_hash")).alias("round_trip"),
    )


def piece_encodings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece token ids and whether they decode to the original text."""
    return encode_and_verify(read_documents(spark, data_dir))


def _schema_with_token_ids(df: DataFrame) -> str:
    return ", ".join([*map(" ".join, df.dtypes), "token_ids array<int>"])


def _iter_batches_with_model(
    batches: Iterator[pa.RecordBatch], shared: Broadcast
) -> Iterator[tuple[pa.RecordBatch, PieceModel]]:
    """Yield ``(batch, model)`` pairs with bounded ``text`` size. Empty partitions skip loading the model."""
    batches = arrays.split_batches(batches, "text")
    for first_batch in batches:
        model = PieceModel(shared.value)
        yield from ((batch, model) for batch in chain([first_batch], batches))


def _batch_to_chunks(batch: pa.RecordBatch) -> list[Chunk]:
    return [Chunk(**row) for row in batch.select(Chunk._fields).to_pylist()]


def _encode_whole_texts(
    batches: Iterator[pa.RecordBatch], shared: Broadcast, decoded: bool
) -> Iterator[pa.RecordBatch]:
    for batch, model in _iter_batches_with_model(batches, shared):
        encoded = batch.drop_columns("text").append_column(
            "token_ids", model.encode(batch["text"])
        )
        yield (
            encoded.append_column(
                "decoded", model.decode(encoded["token_ids"]).cast("utf8")
            )
            if decoded
            else encoded
        )


def _split_into_chunks(
    batches: Iterator[pa.RecordBatch], shared: Broadcast, length: int
) -> Iterator[pa.RecordBatch]:
    for batch, model in _iter_batches_with_model(batches, shared):
        rows = [
            {**row, "link": chunk_idx, **chunk._asdict()}
            for row in batch.to_pylist()
            for chunk_idx, chunk in enumerate(model.chunks(row["text"], length))
        ]
        yield pa.RecordBatch.from_pylist(rows, _CHUNKS_SCHEMA)


def _compute_transfer_matrices(
    batches: Iterator[pa.RecordBatch], shared: Broadcast
) -> Iterator[pa.RecordBatch]:
    for batch, model in _iter_batches_with_model(batches, shared):
        matrices = [
            model.transfer_matrix(chunk).tolist() for chunk in _batch_to_chunks(batch)
        ]
        yield batch.select(["chain", "link"]).append_column(
            "matrix", pa.array(matrices, max_plus.MATRIX_TYPE)
        )


def _backtrack_token_ids(
    batches: Iterator[pa.RecordBatch], shared: Broadcast
) -> Iterator[pa.RecordBatch]:
    for batch, model in _iter_batches_with_model(batches, shared):
        token_ids = model.trace(
            _batch_to_chunks(batch),
            batch["entry"].to_pylist(),
            batch["exit"].to_pylist(),
        )
        yield batch.select(["chain", "doc_id", "text_hash", "link"]).append_column(
            "token_ids", token_ids
        )
