"""Tests for SimHash fingerprints, covering masks and connected components against brute-force references."""

import random
from itertools import combinations

import pytest
import xxhash
from pyspark.sql import functions as F

from tests.llm.support import (
    EDGE_CASE_ROWS,
    create_documents_df,
    lowercase_ascii,
    generate_text,
    words_of,
)
from tests.support import create_df, collect_sorted
from tillcast.llm import queries
from tillcast.llm.components import connected_components
from tillcast.llm.covering import build_covering_masks, find_hamming_edges
from tillcast.llm.simhash import drop_near_duplicates, near_duplicate_groups, simhash


def reference_fingerprint(text: str | None, shingle_size: int = 4) -> int:
    words = words_of(lowercase_ascii(text or ""))
    shingles = [
        words[i : i + shingle_size]
        for i in range(max(len(words) - shingle_size + 1, min(len(words), 1)))
    ]
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_component_roots(edges) -> dict[int, int]:
    """Map each non-root node to its root, the smallest node in its connected component."""
    components: dict[int, set[int]] = {}
    for src, dst in edges:
        merged = components.get(src, {src}) | components.get(dst, {dst})
        components.update(dict.fromkeys(merged, merged))
    return {
        node: min(component)
        for node, component in components.items()
        if node != min(component)
    }


def find_near_pairs(fingerprints, radius: int = 4):
    return [
        pair
        for pair in combinations(fingerprints, 2)
        if ((pair[0] ^ pair[1]) % 2**64).bit_count() <= radius
    ]


@pytest.mark.parametrize("length", [1, 4])
def test_fingerprints_match_reference(spark, length):
    rows = [*EDGE_CASE_ROWS, (20, "A b"), (21, "a\tB  c d\ne")]
    for text, actual in (
        create_documents_df(spark, rows)
        .select("text", simhash(F.col("text"), length))
        .collect()
    ):
        assert actual % 2**64 == reference_fingerprint(text, length)


def test_masks_cover_every_four_bit_difference():
    masks = build_covering_masks(4)
    masks_by_bit = [
        sum((mask >> bit & 1) << n for n, mask in enumerate(masks)) for bit in range(64)
    ]
    assert len(masks) == 31 and min((mask % 2**64).bit_count() for mask in masks) >= 32
    assert all(
        a | b | c | d != 2**31 - 1 for a, b, c, d in combinations(masks_by_bit, 4)
    )


def test_refined_masks_cover_free_bits_and_strictly_extend_fixed_mask():
    fixed_mask = build_covering_masks(4)[7]
    while len(free_bits := [bit for bit in range(64) if not fixed_mask >> bit & 1]) > 4:
        masks = build_covering_masks(4, fixed_mask)
        assert all(mask & fixed_mask == fixed_mask != mask for mask in masks)
        assert all(
            any(not mask & sum(1 << bit for bit in bits) for mask in masks)
            for bits in combinations(free_bits, 4)
        )
        fixed_mask = masks[3]


@pytest.mark.parametrize(("radius", "max_bucket"), [(4, 4096), (4, 16), (2, 4)])
def test_hamming_edges_yield_same_components_as_brute_force(spark, radius, max_bucket):
    rng = random.Random(3)
    centres = [rng.getrandbits(64) - 2**63 for _ in range(40)]
    flips = [
        sum(1 << bit for bit in rng.sample(range(63), rng.randint(1, 6)))
        for _ in range(500)
    ]
    fingerprints = {
        centres[0 if n < 300 else n % 40] ^ flip for n, flip in enumerate(flips)
    } | set(centres)
    edges = collect_sorted(
        find_hamming_edges(
            create_df(spark, "fingerprint long", zip(fingerprints)), radius, max_bucket
        )
    )
    assert reference_component_roots(edges) == reference_component_roots(
        find_near_pairs(fingerprints, radius)
    )


def test_bucket_can_span_arrow_batches(spark, tiny_tasks):
    edges = collect_sorted(
        find_hamming_edges(
            create_df(spark, "fingerprint long", zip(range(0, 3000, 7))), 1
        )
    )
    assert reference_component_roots(edges) == reference_component_roots(
        find_near_pairs(range(0, 3000, 7), 1)
    )


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(4)
    chain = rng.sample(range(-100, 0), 60)
    random_edges = [
        (rng.randrange(1000, 1150), rng.randrange(1000, 1150)) for _ in range(100)
    ]
    edges = [
        *zip(chain, chain[1:]),
        *((500, leaf) for leaf in range(300, 700)),
        *random_edges,
    ]
    assert dict(
        collect_sorted(connected_components(create_df(spark, "a long, b long", edges)))
    ) == reference_component_roots(edges)


def test_groups_and_deduplicates_edge_case_rows(spark):
    text = generate_text(1, 2000)
    rows = [
        (7, text),
        (7, text),
        (None, text.upper()),
        (9, text + " more"),
        (3, None),
        (2, " "),
        (None, generate_text(2, 50)),
    ]
    docs = create_documents_df(spark, rows)
    groups = collect_sorted(near_duplicate_groups(docs), "doc_id", "component_id")
    assert groups == [(None, None), (None, 7), (2, 2), (3, 2), (7, 7), (7, 7), (9, 7)]
    assert collect_sorted(drop_near_duplicates(docs), "doc_id", "text") == [
        rows[-1],
        (2, " "),
        (7, text),
    ]


def test_simhash_groups_query_matches_brute_force(spark, sample_dir):
    docs = collect_sorted(
        queries.read(spark, sample_dir, "documents"), "doc_id", "text"
    )
    fingerprints = {doc_id: reference_fingerprint(text) for doc_id, text in docs}
    roots = reference_component_roots(
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 4
    )
    expected = [
        (doc_id, f"{fingerprint:016x}", roots.get(doc_id, doc_id))
        for doc_id, fingerprint in fingerprints.items()
    ]
    assert (
        roots and collect_sorted(queries.simhash_groups(spark, sample_dir)) == expected
    )
