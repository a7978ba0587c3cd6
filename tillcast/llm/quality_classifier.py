"""Train a text quality classifier on labelled documents and use it to score a corpus."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.llm.batches import slice_by_bytes, lengths_to_offsets, concat_ranges
from tillcast.llm.byte_network import (
    CHUNK_SIZE,
    ByteNetwork,
    Chunks,
    Example,
    train_network,
)
from tillcast.llm.frames import with_struct_fields

_SLICE_BYTES = 2**22


def _evenly_spaced_chunks(text: Column, max_chunks: int) -> Column:
    """Sample up to ``max_chunks`` evenly spaced chunks per text, as a (``symbols``, ``weights``) struct."""

    @F.arrow_udf("symbols array<short>, weights array<float>")
    def sample_chunks(texts: pa.Array) -> pa.Array:
        chunks = Chunks(texts)
        n_sampled = np.minimum(chunks.counts, max_chunks)
        positions = (
            concat_ranges(np.zeros_like(n_sampled), n_sampled) + 0.5
        ) * np.repeat(chunks.counts / n_sampled, n_sampled)
        indices = np.repeat(
            lengths_to_offsets(chunks.counts)[:-1], n_sampled
        ) + positions.astype(np.int64)
        offsets = lengths_to_offsets(n_sampled).astype(np.int32)
        symbols = pa.ListArray.from_arrays(
            offsets * CHUNK_SIZE, chunks.symbols(indices).ravel()
        )
        weights = pa.ListArray.from_arrays(offsets, chunks.weights[indices])
        return pa.StructArray.from_arrays([symbols, weights], ["symbols", "weights"])

    return sample_chunks(text)


def fit_quality_classifier(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 4000,
    max_chunks: int = 16,
    steps: int = 800,
    seed: int = 0,
) -> ByteNetwork:
    """Train a binary classifier on ``labels`` (``doc_id``, ``quality``) to predict the probability of label 1.

    Training uses a hash-based sample of up to ``max_documents`` labelled rows, with up to ``max_chunks`` evenly
    spaced chunks from each. Only this sample is collected to the driver (17 MB with the defaults). The result
    is deterministic for the same rows and seed, regardless of partitioning.

    Labels other than 0 and 1, or without a matching document, are ignored. Conflicting labels for an id are
    averaged. With fewer than two distinct labels the prediction is constant; with no labels it is 0.5.
    """
    sample_hash = F.xxhash64(F.lit(seed), "doc_id")
    sampled_labels = (
        labels.filter(F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("target"))
        .join(docs.select("doc_id").distinct(), "doc_id")
        .orderBy(sample_hash)
        .limit(max_documents)
    )
    sample = (
        docs.select("doc_id", "text")
        .join(F.broadcast(sampled_labels), "doc_id")
        .withColumns(
            {
                "draw": F.xxhash64(sample_hash, "text"),
                "cut": _evenly_spaced_chunks(F.col("text"), max_chunks),
            }
        )
        .select("draw", "cut", "target")
        .orderBy("draw")
        .limit(max_documents)
        .select("draw", "cut.symbols", "cut.weights", "target")
        .toArrow()
        .sort_by("draw")
    )
    examples = [
        Example(
            symbols.values.to_numpy().reshape(-1, CHUNK_SIZE),
            weights.values.to_numpy(),
            target.as_py(),
        )
        for symbols, weights, target in zip(
            sample["symbols"], sample["weights"], sample["target"]
        )
    ]
    return train_network(examples, steps, seed)


def _score_column(network: ByteNetwork) -> Column:
    @F.arrow_udf("double")
    def predict_quality(texts: pa.Array) -> pa.Array:
        scores = np.empty(len(texts))
        for rows in slice_by_bytes(texts, _SLICE_BYTES):
            scores[rows] = network.probabilities(texts[rows])
        return pa.array(scores)

    return predict_quality("text")


def score_quality(
    docs: DataFrame, network: ByteNetwork, threshold: float = 0.5
) -> DataFrame:
    """Add ``score`` (the predicted probability for the full text) and ``accepted`` (``score >= threshold``).

    Null text is treated as empty. Each row is scored independently from its text alone, without a
    shuffle.
    """
    scored = with_struct_fields(docs, F.struct(_score_column(network).alias("score")))
    return scored.withColumn("accepted", F.col("score") >= threshold)


def filter_accepted(
    docs: DataFrame, network: ByteNetwork, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that ``score_quality`` accepts, without adding columns."""
    return docs.filter(_score_column(network) >= threshold)
