"""Encode a corpus into BPE token ids and decode it back. Rows are independent, so no shuffle is needed."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.llm.batches import slice_by_bytes
from tillcast.llm.bpe_streams import Decoder, Encoder
from tillcast.llm.bpe_vocabulary import Vocabulary, load_vocabulary
from tillcast.llm.frames import with_struct_fields

_SLICE_BYTES = 2**20
_CHUNK_LENGTH = 2**14


def _process_in_chunks(codec: Encoder | Decoder, sequence: Sequence) -> Iterator:
    """Process a text or its token ids in chunks, so that working memory does not grow with input length."""
    for start in range(0, len(sequence), _CHUNK_LENGTH):
        yield codec.feed(
            sequence[start : start + _CHUNK_LENGTH],
            start + _CHUNK_LENGTH >= len(sequence),
        )


def _broadcast_vocabulary(df: DataFrame, tokenizer_path: str) -> Broadcast:
    """Broadcast the vocabulary, which takes a few MB regardless of corpus size. Only the driver needs the file."""
    return df.sparkSession.sparkContext.broadcast(
        tuple(load_vocabulary(tokenizer_path))
    )


def encode_texts(
    docs_df: DataFrame,
    tokenizer_path: str,
    packed: bool = False,
    round_trip: bool = False,
) -> DataFrame:
    """Add ``token_ids`` and ``n_tokens`` for each full text. A null text is treated as empty and has no tokens.

    Special tokens are recognized in the text but never added. The ids are an array or, with ``packed``, a buffer
    of little-endian 32-bit integers that training jobs can memory-map. ``round_trip`` also adds the
    ``decoded_text`` column of ``decode_tokens`` without a second Python UDF pass.
    """
    broadcast_vocab = _broadcast_vocabulary(docs_df, tokenizer_path)
    schema = (
        f"token_ids {'binary' if packed else 'array<int>'}, n_tokens long"
        + ", decoded_text string" * round_trip
    )

    @F.arrow_udf(schema)
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        vocabulary = Vocabulary(*broadcast_vocab.value)
        encoder = Encoder(vocabulary)
        decoder = Decoder(vocabulary)
        for texts in batches:
            for row_slice in slice_by_bytes(texts, _SLICE_BYTES):
                buffers = [
                    b"".join(_process_in_chunks(encoder, text or ""))
                    for text in texts[row_slice].to_pylist()
                ]
                ids = [np.frombuffer(buffer, np.int32) for buffer in buffers]
                fields = {
                    "token_ids": (
                        pa.array(buffers, pa.binary())
                        if packed
                        else pa.array(ids, pa.list_(pa.int32()))
                    ),
                    "n_tokens": pa.array(map(len, ids), pa.int64()),
                }
                if round_trip:
                    fields["decoded_text"] = pa.array(
                        [
                            "".join(_process_in_chunks(decoder, row_ids.data))
                            for row_ids in ids
                        ]
                    )
                yield pa.StructArray.from_arrays(fields.values(), list(fields))

    return with_struct_fields(docs_df, encode("text"))


def decode_tokens(
    encoded_df: DataFrame, tokenizer_path: str, readable: bool = False
) -> DataFrame:
    """Add ``decoded_text`` from packed or array ``token_ids``. Null gives an empty string; unknown ids are skipped.

    If the tokenizer file defines no decoder, the result is the raw token strings joined by spaces. Set
    ``readable`` to get the text they represent instead.
    """
    broadcast_vocab = _broadcast_vocabulary(encoded_df, tokenizer_path)

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decoder = Decoder(Vocabulary(*broadcast_vocab.value), readable)
        for batch in batches:
            rows = (row.as_py() or [] for row in batch)
            unpacked = (
                np.frombuffer(ids, np.int32).data if isinstance(ids, bytes) else ids
                for ids in rows
            )
            yield pa.array(
                ["".join(_process_in_chunks(decoder, ids)) for ids in unpacked],
                pa.string(),
            )

    return encoded_df.withColumn("decoded_text", decode("token_ids"))
