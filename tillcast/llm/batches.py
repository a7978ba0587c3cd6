"""Executor-side helpers to slice Arrow string arrays into bounded batches and view them as NumPy bytes."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def slice_by_bytes(texts: pa.Array, max_bytes: int) -> Iterator[slice]:
    """Return consecutive row slices, each with at most ``max_bytes`` bytes of text excluding its last row."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)
    starts = np.unique((np.cumsum(sizes) - sizes) // max_bytes, return_index=True)[
        1
    ].tolist()
    return map(slice, starts, [*starts[1:], len(texts)])


def utf8_view(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their ``len(texts) + 1`` offsets, treating nulls as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split_words(texts: pa.Array) -> pa.ListArray:
    """Split each text on ASCII whitespace, returning null for texts with no words."""
    trimmed = pc.ascii_trim_whitespace(texts.cast(pa.large_string()))
    return pc.ascii_split_whitespace(
        pc.if_else(pc.equal(trimmed, ""), pa.scalar(None, pa.large_string()), trimmed)
    )


def join_words(words: pa.Array, counts: np.ndarray) -> pa.Array:
    """Join consecutive groups of words with single spaces, using ``counts`` as the group sizes."""
    return pc.binary_join(
        pa.LargeListArray.from_arrays(lengths_to_offsets(counts), words),
        pa.scalar(" ", words.type),
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each pair of start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


@dataclass(frozen=True)
class Words:
    """The flattened words of a batch of texts, with the word count of each text."""

    flat: pa.Array
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        word_lists = split_words(texts)
        return cls(
            word_lists.flatten(),
            pc.list_value_length(word_lists).fill_null(0).to_numpy().astype(np.int64),
        )

    @property
    def firsts(self) -> np.ndarray:
        """The index of each text's first word."""
        return lengths_to_offsets(self.counts)[:-1]

    def phrases(self, starts: np.ndarray, lengths: np.ndarray) -> Iterator[bytes]:
        """Return the space-joined n-gram for each start index and word count, as UTF-8 bytes."""
        joined = utf8_view(join_words(self.flat, np.array([len(self.flat)])))[
            0
        ].tobytes()
        offsets = utf8_view(self.flat)[1] + np.arange(len(self.flat) + 1)
        return map(
            joined.__getitem__,
            map(slice, offsets[starts].data, (offsets[starts + lengths] - 1).data),
        )
