"""Sample suffixes for the suffix trees and partition them into groups by variable-length prefix.

Not every suffix is needed. Among the suffixes whose first few words fit inside a window, only the one with the
lowest prefix hash (the minimizer) is selected. Identical windows select the same offset, so no duplicate is missed,
and adjacent windows usually share a minimizer, so about one suffix in eight is selected. Each selected suffix is
shuffled with only the span of words its windows cover: some preceding words and at most one window of the suffix.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
import zstandard

from tillcast.llm.batches import Words, concat_ranges

# The location of a word span. Its suffix starts at word offset ``lead``; ``settled`` flags a known duplicate.
LOCATION_DTYPE = np.dtype(
    [
        ("id", "<i8"),
        ("variant", "<i8"),
        ("start", "<i4"),
        ("length", "<i2"),
        ("lead", "<i2"),
        ("settled", "?"),
    ]
)
_MINIMIZER_WORDS = 5
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_32_MASK = np.uint64(2**32 - 1)


def minimizer_length(window_size: int) -> int:
    """Return the minimizer length in words. These words fit inside every window that selects the suffix."""
    return min(_MINIMIZER_WORDS, window_size)


def _extend_prefix_hashes(
    prefix_hashes: np.ndarray | int, word_hashes: np.ndarray
) -> np.ndarray:
    mixed = (prefix_hashes + word_hashes) * _ODD_MULTIPLIER
    return mixed ^ (mixed >> np.uint64(29))


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values


def corpus_ranks(locations: np.ndarray) -> np.ndarray:
    """Return the dense rank of each suffix by corpus position. Suffixes from duplicate rows share a rank."""
    sort_keys = np.stack(
        [locations["start"] + locations["lead"], locations["variant"], locations["id"]]
    )
    order = np.lexsort(sort_keys)
    ranks = np.zeros(len(order), np.int64)
    ranks[order[1:]] = np.cumsum(np.diff(sort_keys[:, order]).any(axis=0))
    return ranks


def deduplicate_suffixes(
    locations: np.ndarray, spans: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks: one first occurrence of each distinct span, and its strictly later duplicates.

    Identical spans would share a leaf. This partial aggregation keeps a passage found in every document from
    skewing its group.
    """
    span_ids = pa.array(spans, pa.large_binary()).dictionary_encode().indices.to_numpy()
    ranks = corpus_ranks(locations)
    rank_order = np.argsort(ranks)
    first_indices = rank_order[np.unique(span_ids[rank_order], return_index=True)[1]][
        span_ids
    ]
    return first_indices == np.arange(len(locations)), ranks > ranks[first_indices]


class MinimizerSuffixes:
    """The minimizer-sampled suffixes of a batch of texts. Positions are word offsets into the concatenated texts."""

    def __init__(self, texts: pa.Array, window_size: int):
        self._words = Words.of(texts)
        self._window = window_size
        encoded_words = self._words.flat.cast(pa.large_binary()).dictionary_encode()
        vocab_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, encoded_words.dictionary.to_numpy(False)),
            np.uint64,
        )
        self._hashes = vocab_hashes[encoded_words.indices.to_numpy()]

        ngram_size = minimizer_length(window_size)
        hashes = 0
        n_candidates = max(len(self._hashes) - ngram_size + 1, 0)
        for offset in range(ngram_size):
            hashes = _extend_prefix_hashes(
                hashes, self._hashes[offset : offset + n_candidates]
            )
        minima = _sliding_minimum(
            hashes & ~_LOW_32_MASK | np.arange(n_candidates, dtype=np.uint64),
            window_size - ngram_size + 1,
        )
        window_starts = concat_ranges(
            self._words.firsts, np.maximum(self._words.counts - window_size + 1, 0)
        )
        minimizer_starts = (minima[window_starts] & _LOW_32_MASK).astype(np.int64)
        run_starts = np.flatnonzero(np.diff(minimizer_starts, prepend=-1))
        self.starts = minimizer_starts[run_starts]
        self._first_window = window_starts[run_starts]
        self._n_windows = np.diff(run_starts, append=len(window_starts))

    def _prefixes_at(self, starts: np.ndarray, max_length: int) -> Iterator[np.ndarray]:
        hashes = 0
        for offset in range(max_length):
            hashes = _extend_prefix_hashes(hashes, self._hashes[starts + offset])
            yield hashes.view(np.int64)

    def prefixes(self) -> Iterator[np.ndarray]:
        """Yield the prefix hashes of all suffixes for each length from one word up to the minimizer length."""
        return self._prefixes_at(self.starts, minimizer_length(self._window))

    def _partition(self, hot_prefixes: np.ndarray) -> tuple[np.ndarray, ...]:
        """Key each suffix by its shortest prefix not in ``hot_prefixes``; return (prefix, span start, length, lead).

        If even the full minimizer is a hot prefix, the suffix is replaced by the suffixes at the start of each of
        its windows, which use the whole window as their prefix.
        """
        prefix_hashes = np.zeros(len(self.starts), np.int64)
        is_hot = np.ones(len(self.starts), bool)
        for extended_hashes in self.prefixes():
            prefix_hashes[is_hot] = candidates = extended_hashes[is_hot]
            is_hot[is_hot] = np.searchsorted(
                hot_prefixes, candidates, "right"
            ) > np.searchsorted(hot_prefixes, candidates)
        span_starts = self._first_window
        minimizer_fields = (
            prefix_hashes,
            span_starts,
            self._n_windows + self._window - 1,
            self.starts - span_starts,
        )
        hot_starts = concat_ranges(span_starts[is_hot], self._n_windows[is_hot])
        *_, window_hashes = self._prefixes_at(hot_starts, self._window)
        window_fields = (
            window_hashes,
            hot_starts,
            np.full_like(hot_starts, self._window),
            np.zeros_like(hot_starts),
        )
        return tuple(
            np.concatenate([field[~is_hot], fallback])
            for field, fallback in zip(minimizer_fields, window_fields)
        )

    def parcels(
        self,
        documents: pa.StructArray,
        hot_prefixes: np.ndarray,
        n_groups: int,
        dictionary: bytes = b"",
    ) -> pa.RecordBatch:
        """Build one compressed block (``group``, ``places``, ``stretches``) for each non-empty group."""
        prefix_hashes, starts, lengths, leads = self._partition(hot_prefixes)
        doc_indices = np.searchsorted(self._words.firsts, starts, "right") - 1
        locations = np.zeros(len(starts), LOCATION_DTYPE)
        for name in ("id", "variant"):
            locations[name] = documents.field(name).to_numpy()[doc_indices]
        locations["start"], locations["length"], locations["lead"] = (
            starts - self._words.firsts[doc_indices],
            lengths,
            leads,
        )
        spans = np.fromiter(self._words.phrases(starts, lengths), object, len(starts))

        is_first, is_duplicate = deduplicate_suffixes(locations, spans)
        locations["settled"], spans[is_duplicate] = is_duplicate, b""
        # Known duplicates are only passed through, so they can go to any group.
        group_ids = (
            np.where(
                is_duplicate, locations["variant"] ^ locations["id"], prefix_hashes
            )
            % n_groups
        )
        output_indices = np.flatnonzero(is_first | is_duplicate)
        output_indices = output_indices[
            np.argsort(group_ids[output_indices], kind="stable")
        ]
        groups, group_offsets = np.unique(group_ids[output_indices], return_index=True)
        group_rows = [
            output_indices[start:end]
            for start, end in pairwise([*group_offsets, len(output_indices)])
        ]
        compress = zstandard.ZstdCompressor().compress
        compress_words = zstandard.ZstdCompressor(
            dict_data=zstandard.ZstdCompressionDict(dictionary)
        ).compress
        return pa.record_batch(
            {
                "group": groups.astype(np.int32),
                "places": pa.array(
                    [compress(locations[rows].tobytes()) for rows in group_rows],
                    pa.binary(),
                ),
                "stretches": pa.array(
                    [compress_words(b"\n".join(spans[rows])) for rows in group_rows],
                    pa.binary(),
                ),
            }
        )


def build_compression_dictionary(samples: list[bytes]) -> bytes:
    """Train a shared Zstandard dictionary. With many groups, each block is too small to compress well alone."""
    try:
        return zstandard.train_dictionary(2**16, samples).as_bytes()
    except zstandard.ZstdError:
        # An input too small to train a dictionary on does not need one.
        return b""


def decompress_blocks(
    blocks: pa.RecordBatch, dictionary: bytes = b""
) -> tuple[np.ndarray, np.ndarray]:
    """Decompress a batch of blocks into locations and word spans."""
    decompress = zstandard.ZstdDecompressor().decompress
    decompress_words = zstandard.ZstdDecompressor(
        dict_data=zstandard.ZstdCompressionDict(dictionary)
    ).decompress
    locations = np.frombuffer(
        b"".join(map(decompress, blocks["places"].to_pylist())), LOCATION_DTYPE
    )
    spans = (
        line
        for block in blocks["stretches"]
        for line in decompress_words(block.as_py()).split(b"\n")
    )
    return locations, np.fromiter(spans, object, len(locations))
