"""Corpus preprocessing pipeline: filter, deduplicate, mix and tokenize raw documents for training.

Each stage consumes the previous stage's output. Results are checkpointed to Parquet and read back, so
an executor failure or an interrupted run only requires recomputing the current stage.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.llm.line_dedup import strip_frequent_lines
from tillcast.llm.mixing import cyclic_weights, mix_sources
from tillcast.llm.quality_classifier import fit_quality_classifier, filter_accepted
from tillcast.llm.queries import SOURCE_WEIGHTS, held_out, read, tokenize_with_digests
from tillcast.llm.simhash import drop_near_duplicates
from tillcast.session import build_session, new_workspace
from tillcast.sources.publications import Publication


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the training labels in ``sf_dir`` and drop the documents it rejects."""
    labels = read(spark, sf_dir, "labels").filter(~held_out())
    return filter_accepted(docs, fit_quality_classifier(docs, labels))


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove boilerplate lines and recompute ``n_chars``. Documents that become empty are retained."""
    return strip_frequent_lines(docs).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest ID in each group of near-duplicates."""
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source according to its weight. Copies of a document share its ID."""
    return mix_sources(docs, cyclic_weights(SOURCE_WEIGHTS))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its packed token IDs and digests of the IDs and the decoded text."""
    return tokenize_with_digests(docs).drop("text")


STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", deduplicate_lines),
    ("simhash_near_dedup", deduplicate_documents),
    ("source_mixing", mix),
    ("bpe_encoding", tokenize),
]


def run(
    spark: SparkSession,
    sf_dir: str,
    output: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the final stage's output.

    Each stage overwrites ``output/<stage name>``; ``output`` defaults to a new path in the shared directory. Rerun
    with the same ``output`` and ``run_id`` to resume an interrupted run after its last completed stage.
    """
    output = output or new_workspace(spark, "corpus")
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage_output = Publication(spark, f"{output}/{name}")
        if not stage_output.is_at(run_id):
            stage_output.replace(stage(spark, docs, sf_dir), run_id)
        docs = stage_output.read()
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "--data",
        required=True,
        metavar="PATH",
        help="holds documents.parquet and labels.parquet",
    )
    parser.add_argument(
        "--output", required=True, metavar="PATH", help="gets a folder for each stage"
    )
    parser.add_argument(
        "--run-id",
        help="name this run; started again under that name, it skips its finished stages",
    )
    args = parser.parse_args(argv)
    run(build_session(), args.data, args.output, args.run_id)


if __name__ == "__main__":
    main()
