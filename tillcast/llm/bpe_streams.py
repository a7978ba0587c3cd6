"""Streaming BPE transducers that take text or ids in chunks of any size and emit output once it is stable.

``feed(chunk, final=True)`` ends the current text and resets the transducer for the next one.
"""

import codecs
import re
import struct
import unicodedata
from collections.abc import Callable, Iterable
from itertools import repeat

from tillcast.llm.bpe_vocabulary import Vocabulary

# Byte-level split patterns match runs of one character class, and contractions of at most this many characters.
_SPLIT_LOOKAHEAD = 3
# Matches up to the last space that follows a word. No token spans that boundary.
_WHOLE_WORDS = re.compile(r".*\S(?= )", re.DOTALL)
# Latin letters and common punctuation: already normalized, and classified the same in every Unicode version.
LATIN = re.compile("[\x00-\u024f\u2010-\u2027]*+")
_MEMO_ENTRIES, _MEMO_KEY_LENGTH = 2**19, 64


class _BoundedCache(dict):
    """Memoizes a function for short string keys, clearing the cache when it is full."""

    def __init__(self, function: Callable[[str], bytes]):
        self._function = function

    def __missing__(self, key: str) -> bytes:
        value = self._function(key)
        if len(self) >= _MEMO_ENTRIES:
            self.clear()
        if len(key) <= _MEMO_KEY_LENGTH:
            self[key] = value
        return value


def _pack_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class PieceMerger:
    """Applies BPE merges to a piece (pre-token) of any length, in a window a few times the vocabulary's lookahead."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._inner_id = vocabulary.inner_ids.__getitem__
        self._window = 2 * vocabulary.lookahead + max(vocabulary.lengths.values())
        self.pending = b""

    def feed(self, data: bytes, final: bool) -> bytes:
        """Consume a chunk of bytes and return the newly stable token ids as little-endian 32-bit integers."""
        data = self.pending + data
        start = 0
        stable_ids = []
        # Always buffer the last byte, since it may turn out to end the word.
        while len(data) - start > self._window:
            stable_end = start + self._window - self._vocabulary.lookahead
            for token_id in self._merge(
                [*map(self._inner_id, data[start : start + self._window])]
            ):
                if start + self._vocabulary.lengths[token_id] > stable_end:
                    break
                stable_ids.append(token_id)
                start += self._vocabulary.lengths[token_id]
        if final:
            stable_ids += self._merge(
                [
                    *map(self._inner_id, data[start:-1]),
                    self._vocabulary.final_ids[data[-1]],
                ]
            )
        self.pending = b"" if final else data[start:]
        return _pack_ids(stable_ids)

    def _merge(self, ids: list[int]) -> list[int]:
        """Repeatedly apply the lowest-rank merge, leftmost first, until none applies."""
        get_rank = self._vocabulary.ranks.get
        merged_ids = self._vocabulary.products
        no_merge_rank = len(merged_ids)
        ranks = [*map(get_rank, zip(ids, ids[1:]), repeat(no_merge_rank))]
        while ranks and (min_rank := min(ranks)) < no_merge_rank:
            i = ranks.index(min_rank)
            del ids[i], ranks[i]
            ids[i] = merged_id = merged_ids[min_rank]
            if i:
                ranks[i - 1] = get_rank((ids[i - 1], merged_id), no_merge_rank)
            if i < len(ranks):
                ranks[i] = get_rank((merged_id, ids[i + 1]), no_merge_rank)
        return ids


def _combines_with_previous(character: str) -> bool:
    """Check if normalization may compose or reorder this with the previous character (marks, Hangul vowels/finals)."""
    return (
        unicodedata.category(character)[0] == "M" or "\u1160" <= character <= "\u11ff"
    )


class Encoder:
    """Encodes text to token ids in four stages: added-token matching, normalization, pre-tokenization and merging.

    Each stage buffers only what later input could change. Buffer sizes are bounded, except that normalization
    needs a complete run of combining marks. Pieces repeat often, so the output for short ones is cached.
    """

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        added_tokens = sorted(vocabulary.added_ids, key=len, reverse=True)
        self._added = re.compile("|".join(map(re.escape, added_tokens)) or "(?!)")
        self._added_length = max(map(len, added_tokens), default=0)
        self._unmatched = self._unnormalized = self._unsplit = ""
        self._merger = merger = PieceMerger(vocabulary)
        self._pieces = _BoundedCache(lambda piece: merger.feed(piece.encode(), True))

    @property
    def held_back(self) -> int:
        """The number of characters or bytes buffered until more input arrives."""
        return len(self._unmatched + self._unnormalized + self._unsplit) + len(
            self._merger.pending
        )

    def feed(self, text: str, final: bool) -> bytes:
        """Consume a chunk of text and return the newly stable token ids as little-endian 32-bit integers."""
        if final or not (prefix_match := _WHOLE_WORDS.match(text)):
            return self._match_added(text, final)
        return self._match_added(prefix_match[0], True) + self._match_added(
            text[prefix_match.end() :], False
        )

    def _match_added(self, text: str, final: bool) -> bytes:
        text = self._unmatched + text
        offset = 0
        output = []
        stable_end = len(text) if final else len(text) - self._added_length
        while (
            match := self._added.search(text, offset)
        ) and match.start() < stable_end:
            output.append(self._normalize(text[offset : match.start()], True))
            output.append(_pack_ids([self._vocabulary.added_ids[match[0]]]))
            offset = match.end()
        stable_end = max(stable_end, offset)
        self._unmatched = text[stable_end:]
        return b"".join(output) + self._normalize(text[offset:stable_end], final)

    def _normalize(self, text: str, final: bool) -> bytes:
        if self._vocabulary.normalizer is None:
            return self._split(text, final)
        text = self._unnormalized + text
        stable_end = len(text)
        if not final:
            stable_end = next(
                (
                    i
                    for i in reversed(range(len(text)))
                    if not _combines_with_previous(text[i])
                ),
                0,
            )
        text, self._unnormalized = text[:stable_end], text[stable_end:]
        if not LATIN.fullmatch(text):
            return self._split(self._vocabulary.normalizer.normalize_str(text), final)
        return self._split(text.lower() if self._vocabulary.lowercases else text, final)

    def _split(self, text: str, final: bool) -> bytes:
        text, self._unsplit, output = self._unsplit + text, "", []
        if final and not self._merger.pending and LATIN.fullmatch(text):
            return b"".join(
                map(
                    self._pieces.__getitem__,
                    self._vocabulary.split_pattern.findall(text),
                )
            )
        for _, (start, end) in self._vocabulary.splitter.pre_tokenize_str(text):
            piece = text[start:end]
            if final or end <= len(text) - _SPLIT_LOOKAHEAD:
                output.append(
                    self._merger.feed(piece.encode(), True)
                    if self._merger.pending
                    else self._pieces[piece]
                )
                continue
            # This piece may continue in the next chunk. Feed its prefix to the merger and buffer enough to rematch it.
            stable_end = max(start, len(text) - 2 * _SPLIT_LOOKAHEAD)
            output.append(self._merger.feed(text[start:stable_end].encode(), False))
            self._unsplit = text[stable_end:]
            break
        return b"".join(output)


class Decoder:
    """Decodes token ids to text, tracking only a partial UTF-8 character and whether a token has been seen.

    With ``readable``, or if the tokenizer has a byte-level decoder, tokens decode to their original bytes,
    end-of-word suffixes to spaces, and invalid bytes to U+FFFD. Otherwise raw token strings are joined by spaces.
    Unknown ids are skipped.
    """

    def __init__(self, vocabulary: Vocabulary, readable: bool = False):
        self._spelt = not (readable or vocabulary.decodes_bytes)
        self._bytes_of = (
            vocabulary.spellings if self._spelt else vocabulary.contents
        ).get
        self._characters = codecs.getincrementaldecoder("utf-8")("replace")
        self._begun = False

    def feed(self, ids: Iterable[int], final: bool) -> str:
        """Consume a chunk of token ids and return the fully decoded characters."""
        data = b"".join(map(self._bytes_of, ids, repeat(b"")))
        strip_leading_space = self._spelt and not self._begun
        self._begun = not final and (self._begun or bool(data))
        return self._characters.decode(data[1:] if strip_leading_space else data, final)
