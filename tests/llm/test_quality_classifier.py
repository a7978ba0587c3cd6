"""Tests for the byte-level quality classifier and its training."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.support import create_documents_df, generate_text
from tests.support import create_df, collect_sorted
from tillcast.llm import queries
from tillcast.llm.byte_network import (
    PADDING,
    STRIDE,
    WIDTH,
    ByteNetwork,
    Chunks,
    Example,
)
from tillcast.llm.quality_classifier import (
    fit_quality_classifier,
    filter_accepted,
    score_quality,
)

LABELS_SCHEMA = "doc_id bigint, quality int"


def make_random_network() -> ByteNetwork:
    rng = np.random.default_rng(1)
    return ByteNetwork(
        *(rng.normal(0, 0.2, param.shape) for param in ByteNetwork.untrained(rng, 0.5))
    )


def make_example(text: str, target: float) -> Example:
    chunks = Chunks(pa.array([text]))
    return Example(chunks.symbols(slice(None)), chunks.weights, target)


def corrupt_text(text: str) -> str:
    """Insert symbols between words to simulate low-quality text."""
    return text.replace(" ", "$$$ ")


@pytest.mark.parametrize("length", [0, 1, STRIDE - 1, STRIDE, STRIDE + 1, 1000])
def test_chunks_cover_each_ngram_once(length):
    text = generate_text(0, 400)[:length]
    ngrams = [
        tuple(row[i : i + WIDTH])
        for row in make_example(text, 1).symbols
        for i in range(STRIDE)
    ]
    padded = [*text.encode(), *[PADDING] * WIDTH]
    assert [ngram for ngram in ngrams if ngram[0] != PADDING] == [
        tuple(padded[i : i + WIDTH]) for i in range(length)
    ]


def test_gradient_matches_finite_differences():
    network = make_random_network()
    rng = np.random.default_rng(2)
    batch = [
        make_example(generate_text(1, 60), 1.0),
        make_example(corrupt_text(generate_text(2, 30)), 0.0),
        make_example("", 0.5),
    ]
    for name, gradient in network.loss_and_gradient(batch)[1]._asdict().items():
        perturbation = rng.normal(0, 1e-6, gradient.shape)
        loss_plus, loss_minus = (
            network._replace(
                **{name: getattr(network, name) + sign * perturbation}
            ).loss_and_gradient(batch)[0]
            for sign in (1, -1)
        )
        assert (loss_plus - loss_minus) / 2 == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-4
        ), name


def test_score_uses_full_text_and_is_independent_of_batch():
    network = make_random_network()
    text = generate_text(3, 5000)
    single_score = network.probabilities(pa.array([text]))[0]
    batch_scores = network.probabilities(
        pa.array(["before", None, text, "", text + "###"])[1:]
    )
    assert batch_scores[1] == pytest.approx(single_score, abs=1e-12)
    assert batch_scores[3] != single_score
    assert batch_scores[0] == batch_scores[2]
    assert -np.log(single_score) == pytest.approx(
        network.loss_and_gradient([make_example(text, 1.0)])[0], rel=1e-5
    )


def test_rejects_corrupted_text_with_clean_prefix(spark):
    docs = create_documents_df(
        spark,
        [
            (n, generate_text(n, 80) if n % 2 else corrupt_text(generate_text(n, 80)))
            for n in range(60)
        ],
    )
    labels = create_df(spark, LABELS_SCHEMA, [(n, n % 2) for n in range(60)])
    network = fit_quality_classifier(docs, labels, max_documents=40, steps=60)
    retrained = fit_quality_classifier(
        docs.repartition(5), labels.union(labels), max_documents=40, steps=60
    )
    assert all(map(np.array_equal, network, retrained))

    unseen_df = create_documents_df(
        spark,
        [
            (1, generate_text(100, 9000)),
            (2, generate_text(101, 1000) + corrupt_text(generate_text(102, 8000))),
        ],
    )
    assert collect_sorted(filter_accepted(unseen_df, network)) == collect_sorted(
        unseen_df.filter("doc_id = 1")
    )


@pytest.mark.parametrize(
    ("labels", "score"), [([], 0.5), ([(1, 1), (2, 1), (3, 7), (99, 0)], 0.75)]
)
def test_falls_back_to_prior_when_a_class_is_missing(spark, labels, score):
    docs = create_documents_df(spark, [(1, "a"), (2, None), (3, "c")])
    scored_df = score_quality(
        docs, fit_quality_classifier(docs, create_df(spark, LABELS_SCHEMA, labels))
    )
    assert (
        collect_sorted(scored_df, "score", "accepted")
        == [(pytest.approx(score), True)] * 3
    )


def test_accuracy_on_held_out_labels(spark, fleet_dir):
    scores = queries.quality_scores(spark, fleet_dir).filter("held_out")
    labelled_df = scores.join(queries.read(spark, fleet_dir, "labels"), "doc_id")
    acceptance_rates = dict(
        collect_sorted(labelled_df.groupBy("quality").agg(F.avg("predicted")))
    )
    assert acceptance_rates[1] >= 0.97 and acceptance_rates[0] <= 0.1
