"""Load a byte-level BPE tokenizer file and compute the maximum lookahead of its merges."""

import json
from collections import Counter
from collections.abc import Sequence
from pathlib import Path
from typing import NamedTuple

import regex
from tokenizers import Tokenizer
from tokenizers.normalizers import Normalizer
from tokenizers.pre_tokenizers import PreTokenizer

# Normalizers that give the same result on chunked input as on the full text.
_LOCAL_NORMALIZERS = {"NFC", "Lowercase"}
_COLLAPSE_SPACE = {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}
# Default split pattern for byte-level tokenizers that do not define their own.
_BYTE_LEVEL_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)


class Vocabulary(NamedTuple):
    """Tokenizer lookup tables. ``inner_ids`` and ``final_ids`` map bytes to ids inside a piece and at its end."""

    inner_ids: list[int]
    final_ids: list[int]
    added_ids: dict[str, int]
    ranks: dict[tuple[int, int], int]
    products: list[int]
    lengths: dict[int, int]
    lookahead: int
    normalizer: Normalizer | None
    lowercases: bool
    splitter: PreTokenizer
    split_pattern: "regex.Pattern"
    spellings: dict[int, bytes]
    contents: dict[int, bytes]
    decodes_bytes: bool


def compute_lookahead(merges: Sequence[Sequence[str]]) -> int:
    """Return the number of bytes that must follow a token before further input can no longer change it.

    Tokens next to unread input are unstable, and that propagates left one merge at a time: if ``b``
    is unstable when the merge (``a``, ``b``) is applied, then so are the preceding ``a`` and the merged
    ``ab``. Merges apply in rank order, so one pass finds how far from the unread input each token can
    start and still be unstable. The bound follows the chains of Berglund and van der Merwe (2023).

    That order holds only if no merge produces a token that an earlier merge consumes; other lists raise ``ValueError``.
    """
    lookaheads: Counter[str] = Counter()
    consumed: set[str] = set()
    for left, right in merges:
        if left + right in consumed:
            raise ValueError(
                f"The merge list uses {left + right!r} before making it, so its lookahead has no bound."
            )
        consumed.update((left, right))
        lookaheads[left] = max(lookaheads[left], lookaheads[right] + len(left))
        lookaheads[left + right] = max(lookaheads[left + right], lookaheads[left])
    return max(lookaheads.values(), default=0)


def _build_char_to_byte_map() -> dict[str, int]:
    """Map the byte-level alphabet to bytes: visible Latin-1 maps to itself, and the rest is numbered from U+0100."""
    visible_bytes = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != ord(" ")
    ]
    remapped_bytes = [byte for byte in range(256) if byte not in visible_bytes]
    return {chr(byte): byte for byte in visible_bytes} | {
        chr(256 + i): byte for i, byte in enumerate(remapped_bytes)
    }


def _get_component_steps(component: dict | None, sequence_key: str) -> list[dict]:
    return component.get(sequence_key, [component]) if component else []


def _get_split_patterns(config: dict) -> list[str | None]:
    """Return the regex whose matches each splitting step keeps, or None for steps that split another way."""
    patterns = []
    for step in _get_component_steps(config["pre_tokenizer"], "pretokenizers"):
        if step["type"] == "ByteLevel":
            patterns += [_BYTE_LEVEL_PATTERN] * step["use_regex"]
        else:
            keeps_matches = step.get("invert") and step["behavior"] == "Removed"
            patterns.append(step["pattern"].get("Regex") if keeps_matches else None)
    return patterns


def _check_supported(config: dict) -> None:
    pre_tokenizers = _get_component_steps(config["pre_tokenizer"], "pretokenizers")
    drops_whitespace = any(step.get("behavior") == "Removed" for step in pre_tokenizers)
    unsupported_options = ("dropout", "continuing_subword_prefix", "ignore_merges")
    unsupported_flags = ("single_word", "lstrip", "rstrip", "normalized")
    requirements = {
        "a plain BPE model": config["model"]["type"] == "BPE"
        and not any(map(config["model"].get, unsupported_options)),
        "byte-level pieces without an added space": any(
            step["type"] == "ByteLevel" and not step["add_prefix_space"]
            for step in pre_tokenizers
        ),
        "one split pattern": list(map(bool, _get_split_patterns(config))) == [True],
        "normalization that needs no distant context": all(
            step["type"] in _LOCAL_NORMALIZERS
            or (step == _COLLAPSE_SPACE and drops_whitespace)
            for step in _get_component_steps(config["normalizer"], "normalizers")
        ),
        "added tokens that match as written": not any(
            token[flag]
            for token in config["added_tokens"]
            for flag in unsupported_flags
        ),
        "a byte-level decoder or none": not config["decoder"]
        or config["decoder"]["type"] == "ByteLevel",
    }
    if unmet := [
        requirement for requirement, is_met in requirements.items() if not is_met
    ]:
        raise ValueError(f"Streaming needs a tokenizer with {', '.join(unmet)}.")


def load_vocabulary(path: str) -> Vocabulary:
    """Load a vocabulary from a ``tokenizers`` JSON file.

    Character classes and lowercasing depend on that library's Unicode tables, so its normalizer and
    pre-tokenizer are kept for non-Latin text. Its merging and decoding are never used.
    """
    raw_json = Path(path).read_text(encoding="utf-8")
    config = json.loads(raw_json)
    _check_supported(config)
    vocab = config["model"]["vocab"]
    suffix = config["model"].get("end_of_word_suffix") or ""
    merges = [
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in config["model"]["merges"]
    ]
    added_ids = {token["content"]: token["id"] for token in config["added_tokens"]}
    added_bytes = {token_id: token.encode() for token, token_id in added_ids.items()}
    char_to_byte = _build_char_to_byte_map()
    tokenizer = Tokenizer.from_str(raw_json)

    def decode_token(token: str) -> bytes:
        stem = token.removesuffix(suffix)
        return bytes(map(char_to_byte.__getitem__, stem)) + b" " * (stem != token)

    return Vocabulary(
        inner_ids=[vocab[char] for char in sorted(char_to_byte, key=char_to_byte.get)],
        final_ids=[
            vocab[char + suffix] for char in sorted(char_to_byte, key=char_to_byte.get)
        ],
        added_ids=added_ids,
        ranks={
            (vocab[left], vocab[right]): rank
            for rank, (left, right) in enumerate(merges)
        },
        products=[vocab[left + right] for left, right in merges],
        lengths={
            token_id: len(token.removesuffix(suffix))
            for token, token_id in vocab.items()
        },
        lookahead=compute_lookahead(merges),
        normalizer=tokenizer.normalizer,
        lowercases={"type": "Lowercase"}
        in _get_component_steps(config["normalizer"], "normalizers"),
        splitter=tokenizer.pre_tokenizer,
        split_pattern=regex.compile(*_get_split_patterns(config)),
        spellings={
            token_id: b" " + token.encode()
            for token, token_id in (vocab | added_ids).items()
        },
        contents={
            token_id: decode_token(token)
            for token, token_id in vocab.items()
            if token not in added_ids
        }
        | added_bytes,
        decodes_bytes=config["decoder"] is not None,
    )
