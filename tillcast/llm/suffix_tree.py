"""Build word-level suffix subtrees for one group of prefixes and extract maximal repeats from their deep nodes."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tillcast.llm.batches import Words
from tillcast.llm.suffixes import corpus_ranks, minimizer_length

ROOT = 0


def _split(
    class_ids: np.ndarray, symbols: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Refine equivalence classes by symbol. Return each member's new class, and each new class's parent and size."""
    keys, new_class_ids, sizes = np.unique(
        class_ids << 32 | symbols, return_inverse=True, return_counts=True
    )
    return new_class_ids, keys >> 32, sizes


@dataclass(frozen=True)
class SuffixTree:
    """A path-compressed suffix tree. Each internal node has a ``parent`` and a ``depth`` in words. Each suffix is
    a leaf whose parent node is stored in ``home``."""

    parent: np.ndarray
    depth: np.ndarray
    home: np.ndarray

    @classmethod
    def build(
        cls, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> "SuffixTree":
        """Build the tree of the suffixes ``symbols[start : start + length]`` top-down, one level at a time.

        A node's edge is extended while all its suffixes have the same next word. Where they diverge, each word
        shared by multiple suffixes creates a child node, and a suffix with a unique next word becomes a leaf.
        """
        parent, depth, size = np.zeros((3, len(starts) + 1), np.int64)
        leaf_parent = np.full(len(starts), ROOT)
        active = np.arange(len(starts))
        n_nodes = 1
        for level in range(lengths.max(initial=0)):
            active = active[lengths[active] > level]
            branch, node, count = _split(
                leaf_parent[active], symbols[starts[active] + level]
            )
            is_new_node = (count > 1) & (count != size[node])
            children = n_nodes + np.arange(is_new_node.sum())
            parent[children], size[children] = node[is_new_node], count[is_new_node]
            node[is_new_node], n_nodes = children, n_nodes + len(children)
            depth[node[count > 1]] = level + 1
            is_shared = count[branch] > 1
            active = active[is_shared]
            leaf_parent[active] = node[branch[is_shared]]
        return cls(parent[:n_nodes], depth[:n_nodes], leaf_parent)

    def leaves_of_deep_nodes(self, min_depth: int) -> tuple[np.ndarray, np.ndarray]:
        """Return (nodes, leaves), pairing each internal node at least ``min_depth`` words deep with each leaf below."""
        pairs = np.stack([self.home, np.arange(len(self.home))])
        results = []
        while True:
            pairs = pairs[:, self.depth[pairs[0]] >= min_depth]
            results.append(pairs)
            if not pairs.size:
                return tuple(np.concatenate(results, axis=1))
            pairs = np.stack([self.parent[pairs[0]], pairs[1]])


def _has_earlier_occurrence(class_ids: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    min_ranks = np.full(class_ids.max(initial=0) + 1, np.iinfo(np.int64).max)
    np.minimum.at(min_ranks, class_ids, ranks)
    return ranks > min_ranks[class_ids]


def maximal_repeats(
    locations: np.ndarray, segments: np.ndarray, window: int
) -> np.ndarray:
    """Return the locations of repeats of at least ``window`` words in these suffixes, excluding first occurrences.

    The path to an internal node is a right-maximal repeat. Each leaf below it is then extended to the left
    for as long as it matches an earlier leaf of that node, which makes the repeat maximal within the leaf's
    text segment. Words are compared exactly, so hash collisions cannot cause false positives.
    """
    words = Words.of(pa.array(segments, pa.large_binary()).view(pa.large_string()))
    symbols = words.flat.dictionary_encode().indices.to_numpy()
    ranks = corpus_ranks(locations)
    left_context_lengths = locations["lead"]
    starts = words.firsts + locations["lead"]
    tree = SuffixTree.build(symbols, starts, locations["length"] - left_context_lengths)
    nodes, leaves = tree.leaves_of_deep_nodes(minimizer_length(window))

    left_extension = np.full(len(nodes), -1)
    active = np.arange(len(nodes))
    class_ids = nodes
    step = 0
    while len(active):
        left_extension[
            active[_has_earlier_occurrence(class_ids, ranks[leaves[active]])]
        ] = step
        step += 1
        can_extend = left_context_lengths[leaves[active]] >= step
        class_ids, _, sizes = _split(
            class_ids[can_extend], symbols[starts[leaves[active[can_extend]]] - step]
        )
        is_shared = sizes[class_ids] > 1
        active = active[can_extend][is_shared]
        class_ids = class_ids[is_shared]

    lengths = left_extension + tree.depth[nodes]
    meets_min_length = lengths >= window
    repeats = locations[leaves[meets_min_length]]
    repeats["start"] += repeats["lead"] - left_extension[meets_min_length]
    repeats["length"] = lengths[meets_min_length]
    return repeats
