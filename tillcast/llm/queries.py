"""Queries that run each corpus operator on a data directory with production settings and return compact results."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.llm.html_extraction import extract_text
from tillcast.llm.language_id import fit_dictionaries, identify_language
from tillcast.llm.line_dedup import drop_frequent_lines
from tillcast.llm.mixing import cyclic_weights, plan_mix
from tillcast.llm.neighbours import nearest_neighbours
from tillcast.llm.quality_classifier import fit_quality_classifier, score_quality
from tillcast.llm.quality_rules import BASE_RULES, apply_policy, save_rule_results
from tillcast.llm.simhash import near_duplicate_groups
from tillcast.llm.substring_dedup import remove_repeats
from tillcast.llm.tokenization import encode_texts
from tillcast.session import new_workspace

SOURCE_WEIGHTS = (5, 2, 1)
TOKENIZER_FILE = "word_bpe_49k.json"


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def held_out() -> Column:
    """Flag the third of all ids that is held out from training. Null ids are never held out."""
    return (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1).alias("held_out")


def _sha256(col_name: str) -> Column:
    return F.sha2(F.coalesce(F.col(col_name), F.lit("")), 256)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a quality classifier trained without the held-out labels."""
    docs = read(spark, data_dir, "documents")
    network = fit_quality_classifier(
        docs, read(spark, data_dir, "labels").filter(~held_out())
    )
    predicted = F.col("accepted").cast("int").alias("predicted")
    return score_quality(docs, network).select("doc_id", held_out(), "score", predicted)


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint and the smallest id in its near-duplicate group."""
    groups = near_duplicate_groups(read(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's metrics, its failed rules, and whether the latest policy keeps it."""
    rule_results = save_rule_results(
        read(spark, data_dir, "documents"), new_workspace(spark, "rule-ledger")
    )
    base_failed = (F.col("failures").bitwiseAND(BASE_RULES) != 0).alias("base_failed")
    metric_cols = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return apply_policy(rule_results).select(
        "doc_id", *metric_cols, base_failed, "kept", "failures", "policy_version"
    )


def tokenize_with_digests(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Add packed ``token_ids``, ``n_tokens``, and SHA-256 digests of the token ids and the decoded text.

    ``tokenizer_dir`` defaults to the environment variable ``TOKENIZER_DIR``.
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    digests = {
        "ids_sha256": F.sha2("token_ids", 256),
        "decoded_sha256": _sha256("decoded_text"),
    }
    return (
        encode_texts(docs, path, packed=True, round_trip=True)
        .withColumns(digests)
        .drop("decoded_text")
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's BPE token count and digests of its token ids and decoded text."""
    tokenized = tokenize_with_digests(read(spark, data_dir, "documents"))
    return tokenized.select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256")


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate passages and return each document's word counts and a digest of the remaining text."""
    cleaned = remove_repeats(read(spark, data_dir, "documents"))
    return cleaned.select(
        "doc_id", "n_words", "n_removed", _sha256("kept_text").alias("kept_sha256")
    )


def frequent_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop boilerplate lines and return each document's line counts and a digest of the remaining text."""
    cleaned = drop_frequent_lines(read(spark, data_dir, "documents"))
    return cleaned.select(
        "doc_id", "n_lines", "n_dropped", _sha256("kept_text").alias("kept_sha256")
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each web page's title and visible text."""
    return extract_text(read(spark, data_dir, "pages")).select(
        "page_id", "url", "title", "text"
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the 20 nearest neighbours, by inner product, of every twentieth id."""
    embeddings = read(spark, data_dir, "embeddings")
    return nearest_neighbours(
        embeddings, embeddings.filter(F.col("vec_id") % 20 == 0), k=20
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, setting ``rejected`` if ambiguous. Training excludes held-out documents."""
    docs = read(spark, data_dir, "documents")
    return identify_language(docs, fit_dictionaries(docs.filter(~held_out()))).select(
        "doc_id",
        held_out(),
        F.col("best_lang").alias("lang_pred"),
        "score",
        "margin",
        (F.col("detected_lang") != F.col("best_lang")).alias("rejected"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the mix, with its source's size and target."""
    plan = plan_mix(read(spark, data_dir, "documents"), cyclic_weights(SOURCE_WEIGHTS))
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )
