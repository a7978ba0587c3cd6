"""Identify a text's language by comparing compressed sizes under per-language Zstandard dictionaries."""

import math
from collections.abc import Iterator, Mapping

import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillcast.llm.batches import slice_by_bytes
from tillcast.llm.frames import with_struct_fields

UNDETERMINED = "und"

_SLICE_BYTES = 2**22
# The compressor quickly adapts to its input. Short blocks make every part of a long text rely on the dictionary.
_BLOCK_BYTES = 2048
# Difference in compressed size, in bytes, that makes one language e times as likely as another.
_BYTES_PER_NAT = 2.0


def _normalize_texts(texts: pa.Array) -> list[bytes]:
    """Lowercase each text and collapse runs of non-letters to one space. Texts with no letters become empty."""
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\pL\pM]{2,}|[^\pL\pM ]", " "
    )
    has_letters = pc.match_substring_regex(normalized, r"\pL").fill_null(False)
    return pc.if_else(has_letters, normalized, "").cast(pa.large_binary()).to_pylist()


def fit_dictionaries(
    labelled_docs: DataFrame,
    excerpts: int = 1000,
    excerpt_chars: int = 200,
    max_languages: int = 500,
) -> dict[str, bytes]:
    """Build a raw-content dictionary of concatenated excerpts for each ``lang``, most frequent language first.

    Samples up to ``excerpts`` rows per language by a hash of id and text, and collects the middle ``excerpt_chars``
    characters of each. Rows with a null language or no letters are ignored. Raises ``ValueError`` for more than
    ``max_languages`` languages, which bounds the data collected to the driver and later broadcast.
    """
    valid_docs = labelled_docs.filter(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
    )
    sample_hash = F.xxhash64("doc_id", "text")
    languages = valid_docs.groupBy("lang").agg(
        F.approx_count_distinct(sample_hash).alias("size")
    )
    doc_counts = dict(languages.orderBy(F.desc("size"), "lang").take(max_languages + 1))
    if len(doc_counts) > max_languages:
        raise ValueError(
            f"lang has more than {max_languages} values; raise max_languages if they are all meant."
        )
    if not doc_counts:
        return {}
    n_docs = F.map_from_arrays(
        F.lit(list(doc_counts)), F.lit(list(doc_counts.values()))
    )[F.col("lang")]
    excerpt_start = (
        F.greatest(((F.length("text") - excerpt_chars) / 2).cast("int"), F.lit(0)) + 1
    )
    # Downsample each language to about twice the sample size to avoid shuffling all of its rows to one task.
    sample = (
        valid_docs.filter(F.pmod(sample_hash, n_docs) < 2 * excerpts + 100)
        .select(
            "lang",
            F.substring("text", excerpt_start, excerpt_chars).alias("excerpt"),
            sample_hash.alias("draw"),
        )
        .distinct()
        .withColumn(
            "rank", F.row_number().over(Window.partitionBy("lang").orderBy("draw"))
        )
        .filter(F.col("rank") <= excerpts)
    )
    excerpts_by_lang: dict[str, list[bytes]] = {lang: [] for lang in doc_counts}
    rows = sample.toArrow().sort_by("rank")
    for lang, excerpt in zip(
        rows["lang"].to_pylist(), _normalize_texts(rows["excerpt"])
    ):
        excerpts_by_lang[lang].append(excerpt)
    return {
        lang: b" ".join(dict.fromkeys(parts))
        for lang, parts in excerpts_by_lang.items()
        if parts
    }


def _build_compressor(content: bytes) -> zstandard.ZstdCompressor:
    # Short matches carry the language signal, so search for four-byte matches across the whole dictionary.
    params = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_DFAST,
        window_log=20,
        hash_log=17,
        chain_log=17,
        search_log=1,
        min_match=4,
    )
    dictionary = zstandard.ZstdCompressionDict(
        content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=params)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=params)


def _score_languages(
    text: bytes, compressors: Mapping[str, zstandard.ZstdCompressor]
) -> dict:
    if not text or not compressors:
        return {"best_lang": UNDETERMINED, "score": 0.0, "margin": 0.0}
    blocks = [
        text[start : start + _BLOCK_BYTES]
        for start in range(0, len(text), _BLOCK_BYTES)
    ]
    sizes = {
        lang: sum(map(len, map(compressor.compress, blocks)))
        for lang, compressor in compressors.items()
    }
    best_size, *other_sizes = sorted(sizes.values())
    return {
        "best_lang": min(sizes, key=sizes.get),
        "score": 1
        / sum(math.exp((best_size - size) / _BYTES_PER_NAT) for size in sizes.values()),
        "margin": 1 - best_size / other_sizes[0] if other_sizes else 1.0,
    }


def identify_language(
    docs: DataFrame, dictionaries: Mapping[str, bytes], min_margin: float = 0.02
) -> DataFrame:
    """Compress each full text with every dictionary and add these columns:

    ``best_lang``      the language with the smallest compressed size; ties go to the first in ``dictionaries``
    ``score``          its probability, from a softmax over the differences in compressed size
    ``margin``         the fraction of bytes saved relative to the second-best language
    ``detected_lang``  ``best_lang``, or ``und`` if the margin is below ``min_margin``

    If the text is null or has no letters, or ``dictionaries`` is empty, both language columns are ``und`` and
    ``score`` and ``margin`` are 0. Each row is scored independently, using only its text.
    """
    broadcast_dicts = docs.sparkSession.sparkContext.broadcast(dict(dictionaries))
    result_type = pa.struct(
        {"best_lang": pa.string(), "score": pa.float64(), "margin": pa.float64()}
    )

    @F.arrow_udf("best_lang string, score double, margin double")
    def predict_language(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        compressors = {
            lang: _build_compressor(content)
            for lang, content in broadcast_dicts.value.items()
        }
        for texts in batches:
            normalized = (
                text
                for rows in slice_by_bytes(texts, _SLICE_BYTES)
                for text in _normalize_texts(texts[rows])
            )
            yield pa.array(
                [_score_languages(text, compressors) for text in normalized],
                result_type,
            )

    detected_lang = F.when(F.col("margin") >= min_margin, F.col("best_lang")).otherwise(
        UNDETERMINED
    )
    return with_struct_fields(docs, predict_language("text")).withColumn(
        "detected_lang", detected_lang
    )
