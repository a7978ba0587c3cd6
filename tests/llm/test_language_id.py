"""Tests for language identification on synthetic languages and held-out documents."""

import pytest
from pyspark.sql import functions as F

from tests.llm.support import create_documents_df, generate_text
from tests.support import collect_sorted
from tillcast.llm import queries
from tillcast.llm.language_id import fit_dictionaries, identify_language

SYLLABLES = {"soft": "la li lu ma mi mu na ne", "hard": "krz brt gsk tch prö dzü"}


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [
        (n, generate_text(n, 60, syllables), lang)
        for n in range(80)
        for lang, syllables in SYLLABLES.items()
    ]
    return create_documents_df(
        spark,
        [
            *rows,
            (900, generate_text(0, 60), None),
            (901, "123", "digits"),
            (902, None, "silent"),
        ],
    )


def test_dictionaries_are_bounded_and_deterministic(labelled):
    dictionaries = fit_dictionaries(labelled, excerpts=10, excerpt_chars=50)
    assert dictionaries.keys() == SYLLABLES.keys()
    assert all(
        400 < len(content.decode()) < 10 * 51 for content in dictionaries.values()
    )
    assert (
        fit_dictionaries(labelled.repartition(5), excerpts=10, excerpt_chars=50)
        == dictionaries
    )
    with pytest.raises(ValueError, match="max_languages"):
        fit_dictionaries(labelled, max_languages=1)


def test_detects_language_from_full_text(spark, labelled):
    soft_text, hard_text = (
        generate_text(500, 3000, syllables) for syllables in SYLLABLES.values()
    )
    texts = [
        soft_text[:60],
        hard_text[:60].upper(),
        soft_text[:4000] + hard_text,
        None,
        "",
        "12 + 3 🙂 \u0301",
    ]
    result_df = identify_language(
        create_documents_df(spark, enumerate(texts)), fit_dictionaries(labelled)
    )
    predictions = [
        row[1:]
        for row in collect_sorted(
            result_df, "doc_id", "detected_lang", F.round("score", 1)
        )
    ]
    assert predictions == [
        ("soft", 1),
        ("hard", 1),
        ("hard", 1),
        ("und", 0),
        ("und", 0),
        ("und", 0),
    ]


def test_low_margin_prediction_is_undetermined(spark):
    docs = create_documents_df(spark, [(1, generate_text(1, 50))])
    content = generate_text(2, 500).encode()
    columns = ("best_lang", "score", "margin", "detected_lang")
    assert collect_sorted(
        identify_language(docs, {"b": content, "a": content}), *columns
    ) == [("b", 0.5, 0.0, "und")]
    assert collect_sorted(identify_language(docs, {"a": b"k"}), *columns) == [
        ("a", 1.0, 1.0, "a")
    ]
    assert collect_sorted(identify_language(docs, {}), *columns) == [
        ("und", 0.0, 0.0, "und")
    ]


def test_accuracy_on_held_out_documents(spark, fleet_dir):
    predictions = queries.language_predictions(spark, fleet_dir).filter("held_out")
    joined_df = predictions.join(queries.read(spark, fleet_dir, "documents"), "doc_id")
    assert (
        joined_df.agg(F.avg((F.col("lang_pred") == F.col("lang")).cast("int"))).first()[
            0
        ]
        >= 0.97
    )
