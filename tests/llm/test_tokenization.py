"""Tests for the streaming encoder and decoder against non-streaming output from Hugging Face tokenizers."""

import random
import struct
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from tests.llm.support import (
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_text,
    get_tokenizer_path,
)
from tests.support import create_df, collect_sorted
from tillcast.llm.bpe_streams import LATIN, Decoder, Encoder
from tillcast.llm.bpe_vocabulary import load_vocabulary, compute_lookahead
from tillcast.llm.tokenization import decode_tokens, encode_texts

EDGE_CASE_FRAGMENTS = [
    *"aAsStl'' \n\t.!1²é\u0301\u0323\u00a0\u0085\u001cİΣ漢🙂\u1100\u1161\u11a8<|>",
    *(
        "'ll",
        "'re",
        "  ",
        "<|endoftext|>",
        "<|startoftext|>",
        "<|endof",
        "</w>",
        "the",
        "\u0338",
    ),
]
TEXT_STRATEGY = st.lists(
    st.sampled_from(EDGE_CASE_FRAGMENTS) | st.characters(codec="utf-8"), max_size=40
).map("".join)


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def tokenizer(request):
    path = get_tokenizer_path(request.param)
    return load_vocabulary(path), Tokenizer.from_file(path)


def feed_in_chunks(transducer, sequence, chunk_size: int) -> list:
    outputs = [
        transducer.feed(sequence[offset : offset + chunk_size], False)
        for offset in range(0, len(sequence), chunk_size)
    ]
    return [*outputs, transducer.feed(sequence[:0], True)]


def encode(vocabulary, text: str, chunk_size: int) -> list[int]:
    return np.frombuffer(
        b"".join(feed_in_chunks(Encoder(vocabulary), text, chunk_size)), "<u4"
    ).tolist()


@settings(max_examples=400, deadline=None, database=None)
@given(text=TEXT_STRATEGY, size=st.sampled_from([1, 2, 3, 7, 20, 1000]))
def test_streaming_matches_reference_for_any_text_and_chunk_size(tokenizer, text, size):
    vocabulary, reference = tokenizer
    ids = reference.encode(text, add_special_tokens=False).ids
    assert encode(vocabulary, text, size) == ids
    assert "".join(feed_in_chunks(Decoder(vocabulary), ids, size)) == reference.decode(
        ids, skip_special_tokens=False
    )


def test_encoding_matches_reference_for_every_latin_character(tokenizer):
    vocabulary, reference = tokenizer
    encoder = Encoder(vocabulary)
    for character in filter(LATIN.fullmatch, map(chr, range(2**16))):
        text = "a_b _ 1_!__'_  _".replace("_", character)
        ids = reference.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(encoder.feed(text, True), "<u4").tolist() == ids


@pytest.mark.parametrize(
    "unit",
    [
        "a",
        "ha",
        "!",
        " ",
        "1",
        "漢字",
        "🙂",
        "a.",
        generate_text(1, 300).replace(" ", ""),
    ],
    ids=len,
)
def test_encodes_very_long_word_in_constant_memory(tokenizer, unit):
    vocabulary, reference = tokenizer
    text = unit * (6000 // len(unit)) + "s"
    encoder = Encoder(vocabulary)
    output = b""
    for offset in range(0, len(text), 97):
        output += encoder.feed(text[offset : offset + 97], False)
        assert encoder.held_back < 4 * vocabulary.lookahead
    ids = reference.encode(text, add_special_tokens=False).ids
    assert output + encoder.feed("", True) == struct.pack(f"<{len(ids)}I", *ids)


def test_chained_merges_propagate_from_last_character_to_first_token(tmp_path):
    letters = "abcdefghij"
    merges = list(zip(letters, letters[1:]))[::-1]
    assert (compute_lookahead(merges), compute_lookahead(merges[::-1])) == (9, 1)
    tokens = [*pre_tokenizers.ByteLevel.alphabet(), *map("".join, merges)]
    reference = Tokenizer(
        models.BPE({token: token_id for token_id, token in enumerate(tokens)}, merges)
    )
    reference.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    reference.save(path := str(tmp_path / "chain.json"))
    for shift, length in product(range(25), (9, 10)):
        text = "z" * shift + letters[:length] * 5
        assert encode(load_vocabulary(path), text, 1) == reference.encode(text).ids


def test_lookahead_is_sufficient_for_random_merge_lists():
    def reference_bpe(text: str, merges) -> list[str]:
        delimited = "".join(f"<{letter}>" for letter in text)
        for left, right in merges:
            delimited = delimited.replace(f"<{left}><{right}>", f"<{left}{right}>")
        return delimited[1:-1].split("><")

    rng = random.Random(0)
    for _ in range(300):
        tokens, merges = list("abc"), []
        while len(merges) < 6:
            if "".join(pair := rng.choices(tokens, k=2)) not in tokens:
                merges.append(pair)
                tokens.append("".join(pair))
        text, lookahead = "".join(rng.choices(tokens, k=15)), compute_lookahead(merges)
        for prefix_length in range(1, len(text)):
            prefix_tokens = reference_bpe(text[:prefix_length], merges)
            n_stable = sum(
                np.cumsum([*map(len, prefix_tokens)]) <= prefix_length - lookahead
            )
            assert prefix_tokens[:n_stable] == reference_bpe(text, merges)[:n_stable]


def test_rejects_non_streamable_tokenizers(tmp_path):
    with pytest.raises(ValueError, match="before making it"):
        compute_lookahead([("ab", "a"), ("a", "b")])
    Tokenizer(models.WordPiece()).save(path := str(tmp_path / "other.json"))
    with pytest.raises(ValueError, match="a plain BPE model"):
        load_vocabulary(path)


def test_decoding_invalid_utf8_and_unknown_ids_matches_reference(tokenizer):
    vocabulary, reference = tokenizer
    ids = [70_000, *random.Random(1).choices([*range(90, 400), 70_000], k=500)]
    assert "".join(feed_in_chunks(Decoder(vocabulary), ids, 1)) == reference.decode(
        ids, skip_special_tokens=False
    )


def test_round_trip_of_edge_case_rows_matches_reference(spark):
    reference = Tokenizer.from_file(get_tokenizer_path())
    for row in encode_texts(
        create_documents_df(spark, EDGE_CASE_ROWS),
        get_tokenizer_path(),
        round_trip=True,
    ).collect():
        ids = reference.encode(row.text or "", add_special_tokens=False).ids
        assert (row.token_ids, row.n_tokens) == (ids, len(ids))
        assert row.decoded_text == reference.decode(ids, skip_special_tokens=False)


@pytest.mark.parametrize("packed", [False, True])
def test_byte_level_round_trip_is_lossless(spark, packed):
    path = get_tokenizer_path("byte_bpe_50k.json")
    decoded_df = decode_tokens(
        encode_texts(create_documents_df(spark, EDGE_CASE_ROWS), path, packed), path
    )
    assert all(row.decoded_text == (row.text or "") for row in decoded_df.collect())


def test_readable_decoding_replaces_end_of_word_markers_with_spaces(spark):
    ids = (
        Tokenizer.from_file(get_tokenizer_path())
        .encode("Größe  漢字!", add_special_tokens=False)
        .ids
    )
    encoded_df = create_df(
        spark, "token_ids array<int>", [([*ids, None, -1],), (None,)]
    )
    assert collect_sorted(
        decode_tokens(encoded_df, get_tokenizer_path(), readable=True), "decoded_text"
    ) == [("",), ("größe 漢字 ! ",)]
