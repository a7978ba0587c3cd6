"""Tests for suffix trees, prefix partitioning and substring deduplication against brute-force references."""

import os
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import create_documents_df, generate_text, words_of
from tests.support import collect_sorted
from tillcast.llm.substring_dedup import frequent_prefixes, remove_repeats
from tillcast.llm.suffix_tree import SuffixTree
from tillcast.llm.suffixes import MinimizerSuffixes, decompress_blocks


def reference_substring_dedup(texts: list[str | None], window: int) -> list[tuple]:
    seen, results = set(), []
    for doc_id, words in enumerate(map(words_of, texts)):
        removed = set()
        for start in range(len(words) - window + 1):
            if (ngram := tuple(words[start : start + window])) in seen:
                removed.update(range(start, start + window))
            seen.add(ngram)
        kept_text = " ".join(
            word for index, word in enumerate(words) if index not in removed
        )
        results.append((doc_id, len(words), len(removed), kept_text))
    return results


def generate_overlapping_texts() -> list[str | None]:
    """Generate exact and near duplicates, a widely shared passage, periodic texts and overlaps of about 20 words."""
    rng = random.Random(2)
    passage = generate_text(0, 45)
    source = generate_text(1, 400).split()
    texts = [
        None,
        "",
        "too short",
        " ".join(source),
        "\n".join(source),
        "la " * 90,
        "do re mi " * 40,
        "la " * 20,
    ]
    texts += [
        f"{generate_text(n, 25)} {passage} {generate_text(-n, n % 7)}"
        for n in range(10, 70)
    ]
    texts += [f"<{n} {' '.join(source[5 * n : 6 * n])} {n}>" for n in range(15, 26)]
    texts += [
        " ".join(word if rng.random() > 0.04 else "É" for word in source)
        for _ in range(5)
    ]
    texts += [" ".join(rng.choices("ab", [9, 1], k=150)) for _ in range(10)]
    return rng.sample(texts, len(texts))


def test_lowest_common_ancestor_depth_equals_common_prefix_length():
    symbols = np.random.default_rng(0).integers(2, size=80)
    starts = np.arange(len(symbols))
    lengths = np.minimum(len(symbols) - starts, 3 + starts % 7)
    tree = SuffixTree.build(symbols, starts, lengths)
    nodes, leaves = tree.leaves_of_deep_nodes(1)
    suffixes = [
        symbols[start : start + length].tolist()
        for start, length in zip(starts, lengths)
    ]
    for i, j in combinations(starts, 2):
        common_ancestors = np.intersect1d(nodes[leaves == i], nodes[leaves == j])
        assert tree.depth[common_ancestors].max(initial=0) == len(
            os.path.commonprefix([suffixes[i], suffixes[j]])
        )
    assert (np.bincount(np.concatenate([tree.parent[1:], tree.home])) >= 2).all()


@pytest.mark.parametrize(
    ("window", "group_size"), [(20, 100_000), (20, 8), (7, 60), (3, 200), (50, 100)]
)
def test_dedup_matches_brute_force(spark, tiny_tasks, window, group_size):
    texts = generate_overlapping_texts()
    deduped_df = remove_repeats(
        create_documents_df(spark, enumerate(texts)).repartition(6), window, group_size
    )
    assert collect_sorted(
        deduped_df, "doc_id", "n_words", "n_removed", "kept_text"
    ) == reference_substring_dedup(texts, window)


def test_identical_rows_do_not_dedup_each_other_and_null_ids_rank_last(spark):
    text = generate_text(1, 30)
    docs_df = create_documents_df(
        spark, [(None, text), (5, text), (5, text), (6, text), (6, text), (7, None)]
    ).repartition(3)
    assert collect_sorted(remove_repeats(docs_df), "doc_id", "n_removed") == [
        (None, 30),
        (5, 0),
        (5, 0),
        (6, 30),
        (6, 30),
        (7, 0),
    ]


def test_frequent_words_phrases_and_passages_do_not_skew_groups(spark):
    phrase = generate_text(0, 12)
    passage = generate_text(1, 40)
    texts = [
        f"{generate_text(n, 30)} {phrase} {generate_text(-n, 30).replace(' ', ' the ')} {passage}"
        for n in range(2, 900)
    ]
    hot_prefixes, n_suffixes = frequent_prefixes(
        create_documents_df(spark, enumerate(texts)).repartition(7), 20, limit=50
    )

    suffixes = MinimizerSuffixes(pa.array(texts), 20)
    counts = Counter(np.concatenate([*suffixes.prefixes()]).tolist())
    assert n_suffixes == len(suffixes.starts)
    assert (
        set()
        < {prefix for prefix, count in counts.items() if count > 50}
        <= set(hot_prefixes.tolist())
    )

    keys = pa.StructArray.from_arrays(
        [np.arange(len(texts)), np.zeros(len(texts), np.int64)], ["id", "variant"]
    )
    shuffle_blocks = suffixes.parcels(keys, hot_prefixes, n_groups=100)
    sizes = [
        len(decompress_blocks(shuffle_blocks.slice(row, 1))[0])
        for row in range(len(shuffle_blocks))
    ]
    assert max(sizes) < 2 * np.mean(sizes)
